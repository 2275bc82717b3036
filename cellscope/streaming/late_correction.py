"""Five-minute KPIs that late measurements correct.

The event-time job publishes a window from the rows that arrive in time.  This job
keeps counting: late rows are merged into their windows, and each window tells what
was published and what it is now.  Sums are stored by trigger, so a batch that is
replayed replaces itself and no late row counts twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.timeparts import floor_seconds, utc_date
from cellscope.operators.cleaning import clean_measurements
from cellscope.sources.lake import join_path
from cellscope.sources.stream import decode_records
from cellscope.sources.tables import spread
from cellscope.streaming.batch_table import BatchTable, batch_label
from cellscope.streaming.event_time import LATENESS_S, WINDOW_S, with_event_time

SUMS = ["rows", "late_rows", "s_published", "s_signal", "s_precision"]
SUMS_DDL = ("window_start timestamp, operator string, rows bigint, late_rows bigint, s_published double, "
            "s_signal double, s_precision double")


def merged_sums(sums: DataFrame) -> DataFrame:
    """Partial sums of the same window and operator added up."""
    return sums.groupBy("window_start", "operator", "day").agg(*[F.sum(c).alias(c) for c in SUMS])


class LateCorrectionJob:
    """Streaming job whose windows take in late rows, however late."""

    def __init__(self, spark: SparkSession, out_root: str, checkpoint_dir: str,
                 window_s: int = WINDOW_S, lateness_s: int = LATENESS_S):
        self.checkpoint_dir = checkpoint_dir
        self.window_s = window_s
        self.lateness_s = lateness_s
        self.sums = BatchTable(spark, join_path(out_root, "window-sums"), SUMS_DDL, merge=merged_sums)

    def start(self, records: DataFrame, trigger=None):
        return (
            records.writeStream.option("checkpointLocation", self.checkpoint_dir).foreachBatch(self.process_batch)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start()
        )

    def process_batch(self, records: DataFrame, epoch_id: int) -> None:
        timed = with_event_time(clean_measurements(decode_records(spread(records)))).where("event_time is not null")
        late, signal = F.col("lag_s") > self.lateness_s, F.col("signal").cast("double")
        sums = timed.groupBy(floor_seconds("event_time", self.window_s).alias("window_start"), "operator").agg(
            F.count("*").alias("rows"), F.count_if(late).alias("late_rows"), F.sum(F.when(~late, signal)).alias("s_published"),
            F.sum(signal).alias("s_signal"), F.sum(F.col("precision").cast("double")).alias("s_precision"),
        ).withColumn("day", utc_date("window_start")).persist()
        try:
            self.sums.write(sums, batch_label(epoch_id))
        finally:
            sums.unpersist()
        self.sums.fold()

    def read_windows(self) -> DataFrame:
        """Each window as it stands, with the mean signal published before late rows came; NULL if all came late."""
        rows = self.sums.read().groupBy("window_start", "operator").agg(*[F.sum(c).alias(c) for c in SUMS])
        on_time = F.nullif(F.col("rows") - F.col("late_rows"), F.lit(0))
        return rows.select(
            "window_start", "operator", "rows", "late_rows", (F.col("s_published") / on_time).alias("published_signal"),
            (F.col("s_signal") / F.col("rows")).alias("avg_signal_strength"),
            (F.col("s_precision") / F.col("rows")).alias("avg_precision"))
