"""Repair of micro-batches that a failed write lost from the lake.

The raw stream tells which batches must exist, the lake's folders which do.  Only
the batches that either KPI table lacks are computed again and written, under the
hour that the other table has them in, so the files of intact batches stay as they are.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.timeparts import folder_time
from cellscope.schema import BATCH_SECONDS, KPI_DDL, KPI_TABLE, STATUS_DDL, STATUS_TABLE
from cellscope.session import stored
from cellscope.sources.lake import join_path, read_batches, write_batches
from cellscope.streaming.batch_table import path_exists
from cellscope.streaming.kpi_job import interval_outputs, interval_sums
from cellscope.streaming.ledger import utc_now

REPAIRS_DDL = "batch_id bigint, missing_from array<string>, batch_clock timestamp, repaired_at timestamp"


def _present(spark: SparkSession, lake_root: str, table: str, schema: str) -> DataFrame:
    """``batch_id`` and hour of the batches that a table holds."""
    if not path_exists(spark, join_path(lake_root, table)):
        return spark.createDataFrame([], "batch_id bigint, hour timestamp")
    return read_batches(spark, join_path(lake_root, table), schema).groupBy("batch_id").agg(F.min(folder_time()).alias("hour"))


def lost_batches(sums: DataFrame, lake_root: str) -> DataFrame:
    """Batches with clean rows that a KPI table lacks: ``batch_id, missing_from, hour``.

    ``hour`` is that of the table which has the batch, NULL if neither has it.
    """
    spark = sums.sparkSession
    kpi = _present(spark, lake_root, KPI_TABLE, KPI_DDL).toDF("batch_id", "kpi_hour")
    status = _present(spark, lake_root, STATUS_TABLE, STATUS_DDL).toDF("batch_id", "status_hour")
    found = sums.where("clean").select("batch_id").distinct().join(kpi, "batch_id", "left").join(status, "batch_id", "left")
    missing = F.array_compact(F.array(F.when(F.col("kpi_hour").isNull(), KPI_TABLE), F.when(F.col("status_hour").isNull(), STATUS_TABLE)))
    return found.select("batch_id", missing.alias("missing_from"), F.coalesce("kpi_hour", "status_hour").alias("hour")).where(
        F.size("missing_from") > 0)


def repair_lake(records: DataFrame, lake_root: str, audit_root: str, clock=utc_now, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Recompute the batches of ``records`` that the lake has lost; return them with the tables that lacked them.

    A batch that neither table has goes into the hour that ``clock`` gives.  The list
    is stored before any batch is written, so a repair that stops midway is on record,
    and the next run does the rest.  A run that finds nothing lost writes nothing.
    """
    spark = records.sparkSession
    sums = stored(interval_sums(records, batch_seconds), "backfill-sums")
    now = F.lit(clock())
    lost = stored(lost_batches(sums, lake_root).select(
        "batch_id", "missing_from", F.coalesce("hour", now).alias("batch_clock"), now.alias("repaired_at")), "backfill-lost")
    if lost.isEmpty():
        return lost
    lost.write.mode("append").parquet(join_path(audit_root, "repaired-batches"))
    clocks = lost.select("batch_id", "batch_clock")
    kpi, status, _ = interval_outputs(sums.join(clocks.select("batch_id"), "batch_id", "left_semi"), batch_seconds)
    write_batches(kpi.join(clocks, "batch_id").drop("batch_start"), join_path(lake_root, KPI_TABLE))
    write_batches(status.join(clocks, "batch_id").drop("batch_start"), join_path(lake_root, STATUS_TABLE))
    return lost


def read_repairs(spark: SparkSession, audit_root: str) -> DataFrame:
    """Every repair on record, an interrupted one and its repetition included."""
    path = join_path(audit_root, "repaired-batches")
    return spark.read.schema(REPAIRS_DDL).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], REPAIRS_DDL)
