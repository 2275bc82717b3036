"""Hourly KPIs from the lake's batches, with each average weighted by the rows behind it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.timeparts import folder_time, time_folder_values
from cellscope.schema import TIME_PARTITIONS
from cellscope.session import new_run_dir
from cellscope.sources.lake import join_path
from cellscope.sources.tables import read_table

HOURLY_DDL = ("hour_start timestamp, operator string, postal_code string, row_count bigint, batches bigint, "
              "avg_signal_strength double, avg_precision double")


def hourly_rollup(batches: DataFrame) -> DataFrame:
    """KPI rows of batches (with ``row_count``, folder times and ``file_path``) as one row per hour and key.

    A batch that was written again counts once, by the copy in the earliest hour
    folder, then with the smallest ``file_path``; all its rows belong to its earliest hour.
    """
    copies = batches.withColumn("folder", folder_time())
    entries = copies.groupBy("batch_id", "operator", "postal_code").agg(
        F.min_by(F.struct("row_count", "avg_signal_strength", "avg_precision"), F.struct("folder", "file_path")).alias("kpi"),
        F.min("folder").alias("folder"))
    # Entries of one batch are few: one for each operator and postal code.
    hour = F.min("folder").over(Window.partitionBy("batch_id"))
    entries = entries.select(hour.alias("hour_start"), "batch_id", "operator", "postal_code", "kpi.*")
    weighted = [(F.sum(F.col(c) * F.col("row_count")) / F.sum("row_count")).alias(c) for c in ("avg_signal_strength", "avg_precision")]
    return entries.groupBy("hour_start", "operator", "postal_code").agg(
        F.sum("row_count").cast("long").alias("row_count"), F.count("*").alias("batches"), *weighted)


def write_hourly_rollup(hourly: DataFrame, table_root: str) -> None:
    """Write hourly rows into hour folders; an hour that is written again replaces its rows."""
    rows = hourly.withColumns(time_folder_values(F.col("hour_start")))
    (
        rows.repartition(2 * hourly.sparkSession.sparkContext.defaultParallelism, *TIME_PARTITIONS)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*TIME_PARTITIONS).parquet(table_root)
    )


def read_hourly_rollup(spark: SparkSession, table_root: str) -> DataFrame:
    folders = ", ".join(f"{c} string" for c in TIME_PARTITIONS)
    return spark.read.schema(f"{HOURLY_DDL}, {folders}").parquet(table_root).drop(*TIME_PARTITIONS)


def run_kpi_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counted KPI batches rolled up to hours, written as a table and read back."""
    table_root = join_path(new_run_dir(spark, "hourly-rollup"), "kpi-hourly")
    write_hourly_rollup(hourly_rollup(read_table(spark, data_dir, "kpi_counted_history")), table_root)
    return read_hourly_rollup(spark, table_root)


# ---------------------------------------------------------------- reference SQL (DuckDB)

KPI_HOURLY_ROLLUP_SQL = """
WITH c AS (
  SELECT *, make_timestamp(year, month, day, hour, 0, 0) AS folder FROM kpi_counted_history),
e AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, operator, postal_code ORDER BY folder, file_path) AS copy,
         MIN(folder) OVER (PARTITION BY batch_id) AS hour_start
  FROM c)
SELECT hour_start, operator, postal_code, SUM(row_count) AS row_count, COUNT(*) AS batches,
       SUM(avg_signal_strength * row_count) / SUM(row_count) AS avg_signal_strength,
       SUM(avg_precision * row_count) / SUM(row_count) AS avg_precision
FROM e WHERE copy = 1 GROUP BY 1, 2, 3
"""
