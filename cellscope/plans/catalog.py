"""SQL access to the lake: partitioned external tables and the documented query.

Tables are declared with their partition column types (folder times as
text, so '03' stays '03'), and partitions are recovered from the folders, so
hour folders written after registration appear after a refresh without
recreating the table.  Hours may be compacted: a batch table is a view over its
files that reads both layouts.  Neither KPI table keeps raw signals, so the job also
lands clean measurements (signal as ``signal_strength``) in hour folders for
the documented average-signal query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.timeparts import floor_seconds, time_folder_values
from cellscope.operators.cleaning import clean_measurements
from cellscope.schema import BATCH_SECONDS, KPI_DDL, KPI_TABLE, STATUS_DDL, STATUS_TABLE
from cellscope.session import new_run_dir
from cellscope.sources.lake import join_path, write_batches
from cellscope.sources.stream import decode_records
from cellscope.sources.tables import read_stream_records
from cellscope.streaming.kpi_job import fine_aggregate, fine_rows, interval_outputs

MEASUREMENT_TABLE = "measurements"

FOLDER_COLUMNS_DDL = "year STRING, month STRING, day STRING, hour STRING, batch_id BIGINT"
HOUR_COLUMNS_DDL = "year STRING, month STRING, day STRING, hour STRING"
TABLE_DDL = {
    KPI_TABLE: KPI_DDL,
    STATUS_TABLE: STATUS_DDL,
    MEASUREMENT_TABLE: (
        "timestamp STRING, operator STRING, network STRING, provider STRING, activity STRING, "
        "postal_code STRING, signal_strength FLOAT, precision FLOAT, status STRING, batch_id BIGINT"
    ),
}

# The documented query: average signal strength per operator.
AVG_SIGNAL_SQL = """
SELECT operator, AVG(CAST(signal_strength AS DOUBLE)) AS avg_signal_strength
FROM {table}
GROUP BY operator
"""


def sql_name(folder: str) -> str:
    """SQL table name of a lake folder (hyphens become underscores)."""
    return folder.replace("-", "_")


LAKE_DATABASE = "cellscope_lake"
FILES_SUFFIX = "_files"


# A batch table over its files: rows of batch folders, and compacted rows of batches without a folder of their own.
ONE_LAYOUT_SQL = """
CREATE OR REPLACE VIEW {name} AS
SELECT {columns}, year, month, day, hour, batch_id FROM {files} WHERE batch_id IS NOT NULL
UNION ALL
SELECT {columns}, year, month, day, hour, compacted_batch_id AS batch_id FROM {files} AS c
WHERE batch_id IS NULL AND NOT EXISTS (
  SELECT 1 FROM {files} AS o WHERE o.batch_id = c.compacted_batch_id
    AND o.year = c.year AND o.month = c.month AND o.day = c.day AND o.hour = c.hour)
"""


def register_table(spark: SparkSession, lake_root: str, folder: str, database: str = LAKE_DATABASE) -> str:
    """Make ``<lake_root>/<folder>`` a SQL table, if it isn't one yet, and return its name.

    Folder values are declared as text, so '03' stays '03' instead of being
    inferred as the integer 3; batch tables add a bigint ``batch_id``.
    Tables live in their own database, so they never collide with others.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{database}.{sql_name(folder)}"
    location = join_path(lake_root, folder)
    batches = folder != MEASUREMENT_TABLE
    files = name + FILES_SUFFIX if batches else name
    columns = f"{TABLE_DDL[folder]}, " + (f"compacted_batch_id BIGINT, {FOLDER_COLUMNS_DDL}" if batches else HOUR_COLUMNS_DDL)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {files} ({columns}) USING parquet "
        f"PARTITIONED BY (year, month, day, hour{', batch_id' if batches else ''}) LOCATION '{location}'"
    )
    if batches:
        spark.sql(ONE_LAYOUT_SQL.format(name=name, files=files, columns=", ".join(c.split()[0] for c in TABLE_DDL[folder].split(", "))))
    refresh_table(spark, name)
    return name


def refresh_table(spark: SparkSession, name: str) -> None:
    """Pick up hour folders written or compacted since the last refresh."""
    files = name + FILES_SUFFIX if spark.catalog.tableExists(name + FILES_SUFFIX) else name
    spark.sql(f"MSCK REPAIR TABLE {files} SYNC PARTITIONS")
    spark.catalog.refreshTable(files)


def unregister_table(spark: SparkSession, folder: str, database: str = LAKE_DATABASE) -> None:
    """Forget a registration, if there is one; no file is touched."""
    name = f"{database}.{sql_name(folder)}"
    if spark.catalog.tableExists(name + FILES_SUFFIX):
        spark.sql(f"DROP VIEW IF EXISTS {name}")
        spark.sql(f"DROP TABLE {name}{FILES_SUFFIX}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_measurements(clean: DataFrame, lake_root: str) -> None:
    """Land clean rows in hour folders of their batch, signal exposed as signal_strength."""
    start = floor_seconds("arrival_ts", BATCH_SECONDS)
    rows = clean.select(
        "timestamp", "operator", "network", "provider", "activity", "postal_code",
        F.col("signal").alias("signal_strength"), "precision", "status",
        F.floor(F.unix_seconds(start) / BATCH_SECONDS).cast("long").alias("batch_id"),
        *[v.alias(k) for k, v in time_folder_values(start).items()],
    )
    (
        rows.repartitionByRange("year", "month", "day", "hour", "batch_id").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", "day", "hour")
        .parquet(join_path(lake_root, MEASUREMENT_TABLE))
    )


def write_kpi_backfill(records: DataFrame, lake_root: str) -> None:
    """Per-batch KPI tables computed in batch from stored records (clock = batch start)."""
    kpi, status, _ = interval_outputs(fine_aggregate(fine_rows(records)))
    write_batches(kpi.withColumnRenamed("batch_start", "batch_clock"), join_path(lake_root, KPI_TABLE))
    write_batches(status.withColumnRenamed("batch_start", "batch_clock"), join_path(lake_root, STATUS_TABLE))


def run_sql_avg_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the lake in two steps around registration, refresh, and answer the documented SQL."""
    lake_root = new_run_dir(spark, "sql-lake")
    records = read_stream_records(spark, data_dir)
    cut = F.to_timestamp(F.lit("2026-03-06 00:00:00 +0000"), "yyyy-MM-dd HH:mm:ss Z")
    before, after = records.filter(F.col("arrival_ts") < cut), records.filter(F.col("arrival_ts") >= cut)
    # Registrations of an earlier run point at its folders.
    for folder in (KPI_TABLE, STATUS_TABLE, MEASUREMENT_TABLE):
        unregister_table(spark, folder)
    write_kpi_backfill(before, lake_root)
    write_measurements(clean_measurements(decode_records(before)), lake_root)
    names = [register_table(spark, lake_root, f) for f in (KPI_TABLE, STATUS_TABLE, MEASUREMENT_TABLE)]
    write_kpi_backfill(after, lake_root)
    write_measurements(clean_measurements(decode_records(after)), lake_root)
    for name in names:
        refresh_table(spark, name)
    return spark.sql(AVG_SIGNAL_SQL.format(table=f"{LAKE_DATABASE}.{sql_name(MEASUREMENT_TABLE)}"))
