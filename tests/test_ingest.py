"""Ingesting CSV exports: every export keeps its own rows."""

from cellscope.plans.csv_ingest import ingest_csv, read_measurements

HEADER = "log_id,hour,operator,network,provider,activity,postal_code,signal,precission,status,description\n"
ROW = "{},2026-03-02 10:00:00,op,4G,gps,STILL,04410,-80,5,0,ok\n"


def test_exports_that_share_an_hour_both_stay(spark, tmp_path):
    for name, ids in (("one", (1, 2)), ("two", (3,)), ("one", (1, 2))):
        path = tmp_path / f"{name}.csv"
        path.write_text(HEADER + "".join(ROW.format(i) for i in ids))
        ingest_csv(spark, str(path), str(tmp_path / "table"))
    assert sorted(r.log_id for r in read_measurements(spark, str(tmp_path / "table")).collect()) == [1, 2, 3]
