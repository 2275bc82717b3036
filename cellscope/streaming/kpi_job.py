"""Streaming KPI job: keyed measurement records to per-batch KPI tables in the lake.

A micro-batch of the job is every record whose arrival time falls in one
30-second interval aligned to the epoch; ``batch_id`` is the interval's
number and ``batch_start`` its start.  The plan:

1. decode payloads with the fixed nine-field schema and flag clean rows;
2. count and sum per (interval, operator, postal_code, status) and store these
   partial sums under the trigger's label;
3. derive both KPI tables and the audit row of every interval the trigger
   touched from all partial sums stored for it, and write them under the hour
   folder of the batch clock, replacing only that batch's folders.

So it does not matter how Spark cuts the stream into triggers, or in which order
records arrive: a late record completes its interval.  A retried trigger rewrites
identical folders, and a restart resumes from the checkpoint.
"""

import datetime as dt
import logging
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.timeparts import interval_number, utc_date
from cellscope.operators.cleaning import is_clean
from cellscope.schema import BATCH_SECONDS, KPI_DDL, KPI_TABLE, LAKE_PARTITIONS, STATUS_DDL, STATUS_TABLE
from cellscope.sources.lake import join_path, read_batches, write_batches
from cellscope.sources.stream import decode_records
from cellscope.sources.tables import spread
from cellscope.streaming.batch_table import BatchTable, batch_label
from cellscope.streaming.ledger import record_clocks, utc_now

log = logging.getLogger(__name__)

FINE_KEYS = ["operator", "postal_code", "status"]
PARTIAL_SCHEMA = (
    "batch_id bigint, clean boolean, operator string, postal_code string, status string, "
    "n bigint, s_signal double, s_precision double"
)


def fine_rows(records: DataFrame) -> DataFrame:
    """Decoded records reduced to the columns the KPIs need, unclean rows keyless."""
    decoded = decode_records(records, keep=("arrival_ts",))
    clean = F.coalesce(is_clean(), F.lit(False))
    return decoded.select(
        "arrival_ts",
        clean.alias("clean"),
        *[F.when(clean, F.col(k)).alias(k) for k in FINE_KEYS],
        F.when(clean, F.col("signal").cast("double")).alias("signal"),
        F.when(clean, F.col("precision").cast("double")).alias("precision"),
    )


def fine_aggregate(rows: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Count and sums per interval and fine key."""
    return rows.where("arrival_ts is not null").groupBy(
        interval_number("arrival_ts", batch_seconds).alias("batch_id"), "clean", *FINE_KEYS
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("signal").alias("s_signal"),
        F.sum("precision").alias("s_precision"),
    )


def interval_sums(records: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Count and sums of raw records, with the ``day`` of their interval.

    All cores decode, even if the records come in one split. The sums lie in a few
    partitions for each core, since each partition adds a file to every day it has.
    """
    day = utc_date(F.timestamp_seconds(F.col("batch_id") * batch_seconds))
    sums = fine_aggregate(fine_rows(spread(records)), batch_seconds).withColumn("day", day)
    return sums.coalesce(2 * records.sparkSession.sparkContext.defaultParallelism)


def merged_sums(fine: DataFrame) -> DataFrame:
    """Partial sums of the same interval and keys added up."""
    return fine.groupBy("batch_id", "clean", *FINE_KEYS, "day").agg(
        *[F.sum(c).alias(c) for c in ("n", "s_signal", "s_precision")])


def interval_outputs(fine: DataFrame, batch_seconds: int = BATCH_SECONDS):
    """(kpi, status, metrics) frames of whole intervals, from one or more partial sums of each key."""
    base = fine.withColumn("batch_start", F.timestamp_seconds(F.col("batch_id") * batch_seconds))
    clean = base.filter(F.col("clean"))
    kpi = clean.groupBy("batch_id", "batch_start", "operator", "postal_code").agg(
        (F.sum("s_signal") / F.sum("n")).alias("avg_signal_strength"),
        (F.sum("s_precision") / F.sum("n")).alias("avg_precision"),
        F.sum("n").cast("long").alias("row_count"),
    )
    status = clean.groupBy("batch_id", "batch_start", "postal_code", "status").agg(
        F.sum("n").cast("long").alias("status_count")
    )
    metrics = base.groupBy("batch_id", "batch_start").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("clean"), F.col("n")).otherwise(0)).cast("long").alias("clean_rows"),
        F.count_distinct(F.when(F.col("clean"), F.struct("operator", "postal_code"))).alias("kpi_rows"),
        F.count_distinct(F.when(F.col("clean"), F.struct("postal_code", "status"))).alias("status_rows"),
    )
    return kpi, status, metrics


class KpiStreamJob:
    """The streaming KPI job: one checkpoint, one lake root, one audit root.

    ``clock`` gives the processing time of a batch (UTC); ``on_error`` is
    ``"raise"`` (the batch fails and the query stops, to be retried on
    restart) or ``"skip"`` (the failure is recorded in the audit table and the
    stream goes on).  ``after_kpi_write`` is called between the two table
    writes of a batch, which lets operators test recovery from a crash there.
    ``current_table``, if given, is merged with each batch's
    KPI rows after the lake writes.
    """

    def __init__(self, spark: SparkSession, lake_root: str, checkpoint_dir: str, audit_root: str,
                 clock=utc_now, on_error: str = "raise", batch_seconds: int = BATCH_SECONDS,
                 after_kpi_write=None, current_table=None):
        if on_error not in ("raise", "skip"):
            raise ValueError("on_error must be 'raise' or 'skip'")
        self.spark = spark
        self.lake_root = lake_root
        self.checkpoint_dir = checkpoint_dir
        self.audit_root = audit_root
        self.ledger_root = join_path(audit_root, "batch-clock")
        self.partials = BatchTable(spark, join_path(audit_root, "partial-sums"), PARTIAL_SCHEMA, merge=merged_sums)
        self.clock = clock
        self.on_error = on_error
        self.batch_seconds = batch_seconds
        self.after_kpi_write = after_kpi_write
        self.current_table = current_table

    # -------------------------------------------------------------- start
    def start(self, records: DataFrame, trigger=None, query_name=None):
        """Start the query; ``trigger`` defaults to one batch every 30 seconds."""
        missing = {"arrival_ts", "data"} - set(records.columns)
        if missing:
            raise ValueError(f"record stream lacks columns {sorted(missing)}")
        writer = (
            records.select("arrival_ts", "data").writeStream
            .option("checkpointLocation", self.checkpoint_dir)
            .foreachBatch(self.process_batch)
        )
        if query_name:
            writer = writer.queryName(query_name)
        writer = writer.trigger(**(trigger or {"processingTime": f"{self.batch_seconds} seconds"}))
        return writer.start()

    # -------------------------------------------------------------- batch
    def process_batch(self, records: DataFrame, epoch_id: int) -> None:
        try:
            self.write_intervals(records, batch_label(epoch_id))
        except Exception as exc:
            if self.on_error == "raise":
                raise
            log.error("batch %s failed: %s", epoch_id, exc)
            self._record_failure(epoch_id, exc)

    def write_intervals(self, records: DataFrame, label: str) -> None:
        """Add the records to their intervals and write the KPI tables and audit rows of these."""
        sums = interval_sums(records, self.batch_seconds).persist()
        fine = None
        try:
            days = self.partials.write(sums, label)
            if not days:
                return
            touched = sums.select("batch_id", "day").distinct()
            fine = self.partials.read(days).where(F.col("label") <= label).join(
                touched.select("batch_id"), "batch_id", "left_semi").persist()
            clocks = record_clocks(touched, self.ledger_root, self.clock, days)
            kpi, status, metrics = interval_outputs(fine, self.batch_seconds)
            write_batches(kpi.join(clocks, "batch_id").drop("batch_start"), join_path(self.lake_root, KPI_TABLE))
            if self.after_kpi_write is not None:
                self.after_kpi_write(label)
            write_batches(status.join(clocks, "batch_id").drop("batch_start"), join_path(self.lake_root, STATUS_TABLE))
            (
                metrics.withColumn("label", F.lit(label)).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy("label")
                .parquet(join_path(self.audit_root, "batch-metrics"))
            )
            if self.current_table is not None:
                keys = ["batch_id", "operator", "postal_code"]
                seen = fine.where("clean").groupBy(*keys).agg((F.min("label") == label).alias("is_new"))
                self.current_table.merge(kpi.join(seen, keys), label)
            self.partials.fold()
        finally:
            sums.unpersist()
            if fine is not None:
                fine.unpersist()

    def _record_failure(self, epoch_id: int, exc: Exception) -> None:
        row = [(int(epoch_id), dt.datetime.now(dt.timezone.utc), type(exc).__name__, str(exc),
                traceback.format_exc())]
        (
            self.spark.createDataFrame(
                row, "epoch_id bigint, failed_at timestamp, error_type string, message string, trace string"
            ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch_id")
            .parquet(join_path(self.audit_root, "failed-batches"))
        )

    # -------------------------------------------------------------- read back
    def read_kpis(self) -> DataFrame:
        return read_kpi_lake(self.spark, self.lake_root, self.batch_seconds)

    def read_status(self) -> DataFrame:
        return read_status_lake(self.spark, self.lake_root, self.batch_seconds)

    def read_metrics(self) -> DataFrame:
        """One audit row per batch: the fullest, if more of its rows arrived later."""
        df = self.spark.read.parquet(join_path(self.audit_root, "batch-metrics"))
        row = F.struct("rows", "clean_rows", "kpi_rows", "status_rows")
        df = df.groupBy("batch_id").agg(F.max_by(row, "rows").alias("m")).select("batch_id", "m.*")
        return df.select(
            F.timestamp_seconds(F.col("batch_id") * self.batch_seconds).alias("batch_start"),
            "rows", "clean_rows", "kpi_rows", "status_rows",
        )

    def read_failures(self) -> DataFrame:
        return self.spark.read.parquet(join_path(self.audit_root, "failed-batches"))


def _with_batch_start(rows: DataFrame, batch_seconds: int) -> DataFrame:
    start = F.timestamp_seconds(F.col("batch_id") * batch_seconds).alias("batch_start")
    return rows.select(start, *[c for c in rows.columns if c not in LAKE_PARTITIONS])


def read_kpi_lake(spark: SparkSession, lake_root: str, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """kpi-operator rows read back with the start of their batch."""
    return _with_batch_start(read_batches(spark, join_path(lake_root, KPI_TABLE), KPI_DDL), batch_seconds)


def read_status_lake(spark: SparkSession, lake_root: str, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """network-status rows read back with the start of their batch."""
    return _with_batch_start(read_batches(spark, join_path(lake_root, STATUS_TABLE), STATUS_DDL), batch_seconds)


def run_bounded(job: KpiStreamJob, records: DataFrame) -> None:
    """Process everything the source holds now."""
    job.start(records, trigger={"availableNow": True}).awaitTermination()
