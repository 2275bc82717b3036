"""KPI tables for years of history: one folder for each trigger, and one for each finished day.

The KPI job's lake has a folder for every 30-second batch, as other tools expect
them. This job keeps the same rows as sums for each batch, which it folds day by day,
so reading and writing stay fast however old the tables are. KPIs, status counts and
the audit rows of the batches all follow from these sums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.schema import BATCH_SECONDS
from cellscope.sources.lake import join_path
from cellscope.streaming.batch_table import BatchTable, batch_label, is_folded
from cellscope.streaming.kpi_job import PARTIAL_SCHEMA, interval_outputs, interval_sums, merged_sums


class KpiHistoryJob:
    """Streaming job that adds each trigger's sums and folds the days that are over."""

    def __init__(self, spark: SparkSession, root: str, checkpoint_dir: str, batch_seconds: int = BATCH_SECONDS):
        self.checkpoint_dir = checkpoint_dir
        self.batch_seconds = batch_seconds
        self.sums = BatchTable(spark, join_path(root, "kpi-sums"), PARTIAL_SCHEMA, merge=merged_sums)

    def start(self, records: DataFrame, trigger=None):
        """Start the query; ``trigger`` defaults to one batch every 30 seconds."""
        return (
            records.select("arrival_ts", "data").writeStream.option("checkpointLocation", self.checkpoint_dir)
            .foreachBatch(self.process_batch)
            .trigger(**(trigger or {"processingTime": f"{self.batch_seconds} seconds"})).start()
        )

    def process_batch(self, records: DataFrame, epoch_id: int) -> None:
        sums = interval_sums(records, self.batch_seconds).persist()
        try:
            self.sums.write(sums, batch_label(epoch_id))
        finally:
            sums.unpersist()
        self.sums.fold()

    def read(self, days=None) -> tuple:
        """KPI, status and audit rows of all batches, or of some days; ``folded`` tells which stand in a snapshot."""
        sums = self.sums.read(days)
        folded = sums.groupBy("batch_id").agg(F.bool_and(is_folded()).alias("folded"))
        return tuple(rows.join(folded, "batch_id").drop("batch_id") for rows in interval_outputs(sums, self.batch_seconds))
