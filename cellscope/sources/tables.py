"""Reading the named Parquet tables of a data folder."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.text import null_token_to_null
from cellscope.schema import LOG_TEXT_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; Catalyst prunes its columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it yields fewer splits than cores.

    A small table stored as one row group is read by one task, which would
    leave the per-row parsing to one core; large inputs have many splits and
    are returned untouched, so they never pay for an extra shuffle.  Rows are
    dealt by their number: without a key, Spark sorts each split in memory first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, F.monotonically_increasing_id()) if df.rdd.getNumPartitions() < cores else df


def with_null_token_as_null(df: DataFrame, columns=None) -> DataFrame:
    """Replace the export's null token by NULL in the given text columns."""
    columns = [c for c in (columns or LOG_TEXT_COLUMNS) if c in df.columns]
    return df.withColumns({c: null_token_to_null(F.col(c)) for c in columns})


def read_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log table with the null token read as NULL, as a CSV read gives it."""
    return with_null_token_as_null(spread(read_table(spark, data_dir, "mobile_logs")))


def read_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw stream records as a bounded table, spread for per-row decoding."""
    return spread(read_table(spark, data_dir, "stream_records"))


# The raw log with the null token read as NULL, as a DuckDB subquery over ``mobile_logs``.
RAW_LOGS_SQL = "(SELECT log_id, " + ", ".join(
    f"NULLIF({c}, 'empty_values') AS {c}" for c in LOG_TEXT_COLUMNS
) + " FROM mobile_logs)"
