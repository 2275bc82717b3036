"""Batch clock ledger: the clock time of each micro-batch, fixed on first write.

Lake folders carry the processing time of a batch.  A retried batch, or one
written again when more of its records arrive, must land in the same folder,
so its clock time is recorded before any data is written and looked up on
every later attempt.  Entries are only ever added; the earliest one counts.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.streaming.batch_table import path_exists

LEDGER_SCHEMA = "batch_id bigint, clock timestamp"


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _recorded(spark: SparkSession, ledger_root: str, days: list) -> DataFrame:
    paths = [path for path in (f"{ledger_root}/day={day}" for day in days) if path_exists(spark, path)]
    if not paths:
        return spark.createDataFrame([], "batch_id bigint, batch_clock timestamp")
    entries = spark.read.schema(LEDGER_SCHEMA).parquet(*paths)
    return entries.groupBy("batch_id").agg(F.min("clock").alias("batch_clock"))


def record_clocks(batches: DataFrame, ledger_root: str, clock, days: list) -> DataFrame:
    """``batch_id, batch_clock`` of the given ``batch_id, day`` rows; unrecorded ones get ``clock()``.

    Only the folders of ``days``, the days of these batches, are read.
    """
    spark = batches.sparkSession
    now = clock()
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    new = batches.join(_recorded(spark, ledger_root, days), "batch_id", "left_anti")
    entries = new.select("batch_id", F.lit(now).alias("clock"), "day").coalesce(spark.sparkContext.defaultParallelism)
    entries.write.mode("append").partitionBy("day").parquet(ledger_root)
    return _recorded(spark, ledger_root, days)
