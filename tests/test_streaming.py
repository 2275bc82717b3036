"""Bounded runs of the streaming jobs against row-by-row versions of their rules."""

import datetime as dt
import math

import pytest

from brute_force import clean_rows, group, load, mean
from cellscope.streaming import kpi_job as kpi_job_module
from cellscope.streaming import runs
from compare import assert_same_rows, spark_rows

FOLDER = "sf0.001"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def _floor(ts, seconds):
    us = int((_utc(ts) - EPOCH) / dt.timedelta(microseconds=1))
    return EPOCH + dt.timedelta(microseconds=(us // (seconds * 1_000_000)) * seconds * 1_000_000)


def _event_time(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ"):
        try:
            if len(text) == (19 if fmt.endswith("S") else 20):
                return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)
        except ValueError:
            pass
    return None


@pytest.fixture(scope="module")
def kpi_job(spark, data_root):
    return runs.kpi_job_run(spark, f"{data_root}/{FOLDER}")


@pytest.fixture(scope="module")
def clean(data_root):
    return clean_rows(f"{data_root}/{FOLDER}")


def test_fanout_per_batch_kpis(kpi_job, clean):
    expected = [
        {"batch_start": k[0], "operator": k[1], "postal_code": k[2],
         "avg_signal_strength": mean([r["signal"] for r in g]), "avg_precision": mean([r["precision"] for r in g])}
        for k, g in group(clean, lambda r: (_floor(r["arrival_ts"], 30), r["operator"], r["postal_code"])).items()
    ]
    df = kpi_job.read_kpis()
    assert_same_rows(spark_rows(df), expected, df.columns)


def test_fanout_network_status(kpi_job, clean):
    expected = [
        {"batch_start": k[0], "postal_code": k[1], "status": k[2], "status_count": len(g)}
        for k, g in group(clean, lambda r: (_floor(r["arrival_ts"], 30), r["postal_code"], r["status"])).items()
    ]
    df = kpi_job.read_status()
    assert_same_rows(spark_rows(df), expected, df.columns)


def test_batch_metrics_account_for_every_row(kpi_job, data_root, clean):
    records = load(f"{data_root}/{FOLDER}", "stream_records")
    per = group(records, lambda r: _floor(r["arrival_ts"], 30))
    per_clean = group(clean, lambda r: _floor(r["arrival_ts"], 30))
    expected = []
    for start, g in per.items():
        c = per_clean.get(start, [])
        expected.append({
            "batch_start": start, "rows": len(g), "clean_rows": len(c),
            "kpi_rows": len({(r["operator"], r["postal_code"]) for r in c}),
            "status_rows": len({(r["postal_code"], r["status"]) for r in c}),
        })
    df = kpi_job.read_metrics()
    assert_same_rows(spark_rows(df), expected, df.columns)
    assert sum(r["rows"] for r in spark_rows(df)) == len(records)


def test_lake_layout_has_hour_and_batch_folders(kpi_job):
    files = kpi_job.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.parquet").load(kpi_job.lake_root).select("path").collect()
    assert files
    for row in files:
        assert "/year=" in row.path and "/month=" in row.path and "/batch_id=" in row.path
        assert row.path.endswith(".snappy.parquet")


def test_event_time_windows_and_quarantine(spark, data_root, clean):
    job = runs.event_time_run(spark, f"{data_root}/{FOLDER}")
    kept, quarantined = [], []
    for r in clean:
        et = _event_time(r["timestamp"])
        if et is None:
            quarantined.append({"seq_no": r["seq_no"], "arrival_ts": r["arrival_ts"], "event_time": None,
                                "lateness_s": None, "reason": "no_time"})
            continue
        lag = (_utc(r["arrival_ts"]) - et).total_seconds()
        if lag > 600:
            quarantined.append({"seq_no": r["seq_no"], "arrival_ts": r["arrival_ts"], "event_time": et,
                                "lateness_s": math.floor(lag), "reason": "late"})
        else:
            kept.append(dict(r, event_time=et))
    expected = [
        {"window_start": k[0], "operator": k[1], "rows": len(g),
         "avg_signal_strength": mean([r["signal"] for r in g]), "avg_precision": mean([r["precision"] for r in g])}
        for k, g in group(kept, lambda r: (_floor(r["event_time"], 300), r["operator"])).items()
    ]
    df = job.read_windows()
    assert_same_rows(spark_rows(df), expected, df.columns)
    q = job.read_quarantine()
    assert_same_rows(spark_rows(q), quarantined, q.columns)


def test_status_totals_equal_whole_stream_counts(spark, data_root, clean):
    df = runs.run_stream_status_totals(spark, f"{data_root}/{FOLDER}")
    expected = [{"postal_code": k[0], "status": k[1], "status_count": len(g)}
                for k, g in group(clean, lambda r: (r["postal_code"], r["status"])).items()]
    assert_same_rows(spark_rows(df), expected, df.columns)


def _resend_rule(records):
    once = {}
    for r in records:
        once.setdefault(r["seq_no"], r)
    kept, last = [], {}
    for seq in sorted(once):
        r = once[seq]
        prev = last.get(r["data"])
        if prev is None or (_utc(r["arrival_ts"]) - _utc(prev)).total_seconds() > 120:
            kept.append(r)
        last[r["data"]] = r["arrival_ts"]
    return kept


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dedup_stream_and_batch_agree_with_rule(spark, data_root, folder):
    from cellscope.operators.stream_audit import run_stream_dedup_records
    expected = _resend_rule(load(f"{data_root}/{folder}", "stream_records"))
    batch = run_stream_dedup_records(spark, f"{data_root}/{folder}")
    assert_same_rows(spark_rows(batch), expected, batch.columns)
    stream = runs.run_stream_dedup_records(spark, f"{data_root}/{folder}")
    assert_same_rows(spark_rows(stream), expected, batch.columns)


def test_raw_archive_once_per_seq_no(spark, data_root):
    records = load(f"{data_root}/{FOLDER}", "stream_records")
    once = {}
    for r in records:
        once.setdefault(r["seq_no"], r)
    expected = [dict(r, arrival_date=_utc(r["arrival_ts"]).date()) for r in once.values()]
    df = runs.run_stream_raw_archive(spark, f"{data_root}/{FOLDER}")
    assert_same_rows(spark_rows(df), expected, df.columns)


def test_current_upsert_keeps_latest_batch(spark, data_root, clean):
    per_batch = group(clean, lambda r: (r["operator"], r["postal_code"], _floor(r["arrival_ts"], 30)))
    latest = {}
    for (op, pc, start), g in per_batch.items():
        cur = latest.get((op, pc))
        entry = (start, mean([r["signal"] for r in g]), mean([r["precision"] for r in g]))
        latest[(op, pc)] = (max(cur[0], entry, key=lambda e: e[0]), cur[1] + 1) if cur else (entry, 1)
    expected = [{"operator": k[0], "postal_code": k[1], "avg_signal_strength": v[0][1], "avg_precision": v[0][2],
                 "updated_at": v[0][0], "batches": v[1]} for k, v in latest.items()]
    df = runs.run_stream_kpi_current_upsert(spark, f"{data_root}/{FOLDER}")
    assert_same_rows(spark_rows(df), expected, df.columns)


def test_sql_average_signal_sees_folders_written_after_registration(spark, data_root, clean):
    from cellscope.plans.catalog import run_sql_avg_signal
    df = run_sql_avg_signal(spark, f"{data_root}/{FOLDER}")
    expected = [{"operator": op, "avg_signal_strength": mean([r["signal"] for r in g])}
                for op, g in group(clean, lambda r: r["operator"]).items()]
    assert_same_rows(spark_rows(df), expected, df.columns)
    parts = spark.sql("SHOW PARTITIONS cellscope_lake.kpi_operator_files").count()
    assert parts > 0


def test_batch_without_operator_field_writes_no_kpi_files(spark, scratch):
    from cellscope.sources.lake import list_parquet_files
    from cellscope.sources.stream import file_stream
    from cellscope.streaming.kpi_job import KpiStreamJob, run_bounded
    # Made-up records whose payloads name the field 'Operator', not 'operator'.
    ts = dt.datetime(2026, 3, 2, 10, 0, 5)
    rows = [(i, "shard-0", "x", ts + dt.timedelta(seconds=i),
             b'{"Operator":"x","postal_code":"04410","signal":-80.0,"precision":5.0,"status":"0"}')
            for i in range(3)]
    src = f"{scratch}/records"
    spark.createDataFrame(rows, "seq_no long, shard_id string, partition_key string, arrival_ts timestamp, data binary") \
        .write.parquet(src)
    job = KpiStreamJob(spark, f"{scratch}/lake", f"{scratch}/ck", f"{scratch}/audit")
    run_bounded(job, file_stream(spark, src))
    assert list_parquet_files(spark, f"{scratch}/lake").count() == 0
    metrics = job.read_metrics().collect()
    assert sum(r.rows for r in metrics) == 3 and all(r.clean_rows == 0 for r in metrics)


def test_all_cores_decode_records_that_come_in_one_split(spark, monkeypatch):
    splits = []

    def counted(records, fine_rows=kpi_job_module.fine_rows):
        splits.append(records.rdd.getNumPartitions())
        return fine_rows(records)

    monkeypatch.setattr(kpi_job_module, "fine_rows", counted)
    # Payloads made up for the test.
    rows = [(EPOCH + dt.timedelta(seconds=i), bytearray(f'{{"operator": "a{i % 3}"}}', "utf-8")) for i in range(90)]
    records = spark.createDataFrame(rows, "arrival_ts timestamp, data binary").coalesce(1)
    sums = kpi_job_module.interval_sums(records)
    assert splits == [spark.sparkContext.defaultParallelism]
    assert sums.agg({"n": "sum"}).first()[0] == 90
