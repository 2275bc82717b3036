"""Batch ingest of CSV log exports into an hourly partitioned measurement table.

Rows the producer would reject are quarantined with their reason; every
other row becomes one measurement, partitioned by its UTC measurement hour
(rows without a readable time in a partition of their own).  Both tables are
written with dynamic partition overwrite, so a rerun of the same input
replaces its partitions and never duplicates rows.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.numbers import parse_number
from cellscope.functions.timeparts import parse_event_time, utc_hour
from cellscope.plans.producer import publish_rejects, reject_reason
from cellscope.sources.csv import read_csv_text
from cellscope.sources.lake import join_path

MEASUREMENT_COLUMNS = [
    "log_id", "timestamp", "operator", "network", "provider", "activity", "postal_code",
    "signal", "precision", "status", "event_hour",
]


def measurements(logs: DataFrame) -> DataFrame:
    """Accepted rows as typed measurements with their event hour."""
    kept = logs.withColumn("_reason", reject_reason(logs)).filter(F.col("_reason").isNull())
    return kept.select(
        "log_id", F.col("hour").alias("timestamp"), "operator", "network", "provider", "activity",
        "postal_code", parse_number("signal").alias("signal"), parse_number("precission").alias("precision"),
        "status", utc_hour(parse_event_time("hour")).alias("event_hour"),
    )


def _hour_text(ts):
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH")


def ingest_csv(spark: SparkSession, csv_path: str, table_root: str, export: str | None = None) -> None:
    """Validate, quarantine and write one export into the measurement table.

    ``export`` names the export, by default after its path. Ingesting it again
    replaces its own rows and leaves those of other exports alone.
    """
    export = export or re.sub(r"[^0-9A-Za-z._-]+", "-", csv_path).strip("-")
    logs = read_csv_text(spark, csv_path)
    m = measurements(logs).withColumn("event_hour_utc", _hour_text(F.col("event_hour")))
    (
        # Range partitioning on (hour, log_id) splits a busy hour over several
        # tasks and keeps each task to a few hours, so files stay large and few.
        m.drop("event_hour").withColumn("export", F.lit(export)).repartitionByRange("event_hour_utc", "log_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("export", "event_hour_utc")
        .parquet(join_path(table_root, "measurements"))
    )
    (
        publish_rejects(logs).withColumn("export", F.lit(export)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("export")
        .parquet(join_path(table_root, "quarantine"))
    )


def read_measurements(spark: SparkSession, table_root: str) -> DataFrame:
    df = spark.read.schema(
        "log_id bigint, timestamp string, operator string, network string, provider string, activity string, "
        "postal_code string, signal double, precision double, status string, event_hour_utc string"
    ).parquet(join_path(table_root, "measurements"))
    hour = F.try_to_timestamp(F.concat(F.col("event_hour_utc"), F.lit(":00:00 +0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss Z"))
    return df.withColumn("event_hour", hour).select(*MEASUREMENT_COLUMNS)


def read_quarantine(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.schema("log_id bigint, reason string, value string, export string").parquet(
        join_path(table_root, "quarantine")).drop("export")
