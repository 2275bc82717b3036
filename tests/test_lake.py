"""Lake readers and writers on small folders built by the tests (rows invented for the tests)."""

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellscope.sources.lake import (
    hour_range_read, list_parquet_files, read_batches, read_lake_table, read_parquet_tolerant, read_table_history,
    write_batches,
)
from cellscope.plans.lake_schema import lake_schema_report
from cellscope.schema import KPI_DDL

ROWS = [("a", "04410", -80.0, 5.0, 7, dt.datetime(2024, 3, 5, 7, 0, 0)),
        ("b", "01204", -90.0, 9.0, 8, dt.datetime(2024, 3, 5, 8, 30, 0))]
SCHEMA = "operator string, postal_code string, avg_signal_strength double, avg_precision double, batch_id long, batch_clock timestamp"


def test_batches_land_in_clock_folders_and_replays_replace(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    root = f"{scratch}/kpi-operator"
    write_batches(df, root)
    write_batches(df, root)
    assert os.path.isdir(f"{root}/year=2024/month=03/day=05/hour=07/batch_id=7")
    back = read_lake_table(spark, root)
    assert back.count() == 2
    files = [p for p in list_parquet_files(spark, root).collect()]
    assert all(r.path.endswith(".snappy.parquet") for r in files) and len(files) == 2


def test_batch_written_again_takes_the_place_of_its_file(spark, scratch):
    df, root = spark.createDataFrame(ROWS, SCHEMA), f"{scratch}/kpi-operator"
    write_batches(df, root)
    before = {r.path for r in list_parquet_files(spark, root).collect()}
    write_batches(df.withColumn("avg_precision", F.lit(1.5)), root)
    assert {r.path for r in list_parquet_files(spark, root).collect()} == before
    assert [r.avg_precision for r in read_lake_table(spark, root).collect()] == [1.5, 1.5]


def test_batch_replaces_files_of_another_writer(spark, scratch):
    folder = f"{scratch}/kpi-operator/year=2024/month=03/day=05/hour=07/batch_id=7"
    df = spark.createDataFrame(ROWS, SCHEMA)
    df.select("operator", "postal_code", "avg_signal_strength", "avg_precision").write.parquet(folder)
    write_batches(df, f"{scratch}/kpi-operator")
    back = read_lake_table(spark, f"{scratch}/kpi-operator")
    assert sorted((r.operator, r.batch_id) for r in back.collect()) == [("a", 7), ("b", 8)]


def test_hour_range_prunes_folders(spark, scratch):
    root = f"{scratch}/kpi-operator"
    write_batches(spark.createDataFrame(ROWS, SCHEMA), root)
    got = hour_range_read(spark, root, "2024-03-05 08:00", "2024-03-05 09:00").collect()
    assert [r.operator for r in got] == ["b"]


def test_history_read_of_a_folder_without_parquet_is_none(spark, scratch):
    os.makedirs(f"{scratch}/empty/year=2024")
    with open(f"{scratch}/empty/year=2024/notes.txt", "w") as fh:
        fh.write("not a table file\n")
    assert read_table_history(spark, f"{scratch}/empty") is None
    assert list_parquet_files(spark, f"{scratch}/does-not-exist").count() == 0


def test_history_read_merges_extra_columns_and_rejects_type_conflicts(spark, scratch):
    spark.createDataFrame([("x", 1)], "postal_code string, status_count long").write.parquet(f"{scratch}/t/hour=00")
    spark.createDataFrame([("y", 2, "v2")], "postal_code string, status_count long, source_job string") \
        .write.parquet(f"{scratch}/t/hour=01")
    rows = {r.postal_code: r.source_job for r in read_table_history(spark, f"{scratch}/t").collect()}
    assert rows == {"x": None, "y": "v2"}
    spark.createDataFrame([("z", "three")], "postal_code string, status_count string").write.parquet(f"{scratch}/t/hour=02")
    with pytest.raises(Exception):
        read_table_history(spark, f"{scratch}/t").collect()


def test_tolerant_read_skips_a_corrupt_file(spark, scratch):
    spark.createDataFrame([("x", 1)], "postal_code string, status_count long").write.parquet(f"{scratch}/t")
    with open(f"{scratch}/t/part-99999-broken.parquet", "wb"):
        pass
    assert read_parquet_tolerant(spark, f"{scratch}/t").count() == 1


def test_schema_report_counts_files_by_column(spark, scratch):
    spark.createDataFrame([("x", 1)], "name string, n long").repartition(1).write.parquet(f"{scratch}/lake/t/hour=00")
    spark.createDataFrame([("y", 2.0, "v2")], "name string, n double, job string").write.parquet(f"{scratch}/lake/t/hour=01")
    spark.createDataFrame([(1.5,)], "value double").repartition(1).write.parquet(f"{scratch}/lake/an other table")
    for name in ("part-9-empty.parquet", "notes.txt"):
        with open(f"{scratch}/lake/t/hour=00/{name}", "w"):
            pass
    files = len([n for n in os.listdir(f"{scratch}/lake/t/hour=01") if n.endswith(".parquet")])
    got = {tuple(r) for r in lake_schema_report(spark, f"{scratch}/lake").collect()}
    assert got == {("t", "name", "string", True, 1 + files), ("t", "n", "bigint | double", True, 1 + files),
                   ("t", "job", "string", True, files), ("an other table", "value", "double", True, 1)}


def _many_batches(spark, root, batches=40):
    """One hour with a folder for each batch."""
    for batch in range(batches):
        os.makedirs(f"{root}/year=2024/month=03/day=05/hour=07/batch_id={batch}")
        pq.write_table(pa.table({"operator": ["a"], "postal_code": ["04410"], "avg_signal_strength": [-80.0 - batch],
                                 "avg_precision": [5.0]}), f"{root}/year=2024/month=03/day=05/hour=07/batch_id={batch}/part-0.parquet")


def _tasks(spark, build):
    """Number of tasks in each stage that ``build`` starts."""
    group, tracker = uuid.uuid4().hex, spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, "listing")
    build()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    return [tracker.getStageInfo(stage).numTasks for stage in stages]


@pytest.mark.parametrize("read", [
    read_table_history, read_parquet_tolerant, list_parquet_files, read_lake_table,
    lambda spark, root: read_batches(spark, root, KPI_DDL),
    lambda spark, root: hour_range_read(spark, root, "2024-03-05 07:00", "2024-03-05 08:00", KPI_DDL),
], ids=["history", "tolerant", "listing", "table", "batches", "hours"])
def test_listing_a_table_takes_few_tasks_however_many_batches_it_has(spark, scratch, read):
    _many_batches(spark, f"{scratch}/kpi-operator")
    assert max(_tasks(spark, lambda: read(spark, f"{scratch}/kpi-operator")), default=0) <= 2 * spark.sparkContext.defaultParallelism
    assert read(spark, f"{scratch}/kpi-operator").count() == 40


def test_schema_report_lists_files_in_its_own_tasks(spark, scratch):
    _many_batches(spark, f"{scratch}/kpi-operator")
    os.makedirs(f"{scratch}/kpi-operator/.hour=07.old")
    pq.write_table(pa.table({"retired": [1]}), f"{scratch}/kpi-operator/.hour=07.old/part-0.parquet")
    assert _tasks(spark, lambda: lake_schema_report(spark, scratch)) == []
    assert {(r.column_name, r.files) for r in lake_schema_report(spark, scratch).collect()} == {
        (name, 40) for name in ("operator", "postal_code", "avg_signal_strength", "avg_precision")}
