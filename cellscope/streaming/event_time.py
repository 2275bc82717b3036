"""Event-time KPIs: five-minute windows of measurement time per operator.

Rows arriving more than ten minutes after their measurement time are left
out explicitly (and land in the quarantine side table), so lateness is a
property of each row rather than of how the stream was cut.  Each trigger
stores its partial sums per window, and readers add them up: no row is lost to
a watermark, whatever order rows arrive in and however far ahead a device's
clock runs.  A window is closed once the arrival clock has passed its end by
the allowed lateness; the trigger that closes it appends it to the table of final
windows, once.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.timeparts import floor_seconds, parse_event_time, seconds_between, utc_date
from cellscope.operators.cleaning import clean_measurements
from cellscope.sources.lake import join_path
from cellscope.sources.stream import decode_records
from cellscope.sources.tables import spread
from cellscope.streaming.batch_table import BatchTable, batch_label

WINDOW_S = 300
LATENESS_S = 600
WINDOW_SCHEMA = (
    "window_start timestamp, operator string, rows bigint, s_signal double, s_precision double, last_arrival timestamp"
)
FINAL_SCHEMA = "window_start timestamp, operator string, rows bigint, avg_signal_strength double, avg_precision double"
QUARANTINE_SCHEMA = "seq_no bigint, arrival_ts timestamp, event_time timestamp, lateness_s bigint, reason string"


def with_event_time(clean: DataFrame) -> DataFrame:
    """Clean rows with their parsed UTC event time and lateness in seconds."""
    return clean.withColumns({
        "event_time": parse_event_time("timestamp"),
    }).withColumn("lag_s", seconds_between("arrival_ts", "event_time"))


def late_quarantine(timed: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Rows the event-time KPIs leave out: no readable time, or too late."""
    reason = F.when(F.col("event_time").isNull(), F.lit("no_time")).when(
        F.col("lag_s") > lateness_s, F.lit("late")
    )
    return timed.select(
        "seq_no", "arrival_ts", "event_time",
        F.floor("lag_s").cast("long").alias("lateness_s"), reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def on_time(timed: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    return timed.filter(F.col("event_time").isNotNull() & (F.col("lag_s") <= lateness_s))


def window_sums(rows: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Count and sums per event-time window and operator, and the latest arrival among them."""
    return rows.groupBy(floor_seconds("event_time", window_s).alias("window_start"), "operator").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("signal").cast("double")).alias("s_signal"),
        F.sum(F.col("precision").cast("double")).alias("s_precision"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def merged_windows(sums: DataFrame) -> DataFrame:
    """Partial sums of the same window and operator added up."""
    return sums.groupBy("window_start", "operator", "day").agg(
        *[F.sum(c).alias(c) for c in ("rows", "s_signal", "s_precision")], F.max("last_arrival").alias("last_arrival"))


class EventTimeJob:
    """Streaming job writing partial sums of windows and the quarantine side table."""

    def __init__(self, spark: SparkSession, out_root: str, checkpoint_dir: str,
                 window_s: int = WINDOW_S, lateness_s: int = LATENESS_S):
        self.checkpoint_dir = checkpoint_dir
        self.window_s = window_s
        self.open_us = (window_s + lateness_s) * 1_000_000
        self._clock = None
        self.lateness_s = lateness_s
        self.windows = BatchTable(spark, join_path(out_root, "windows"), WINDOW_SCHEMA, merge=merged_windows)
        self.final = BatchTable(spark, join_path(out_root, "final-windows"), FINAL_SCHEMA)
        self.quarantine = BatchTable(spark, join_path(out_root, "late-quarantine"), QUARANTINE_SCHEMA)

    def start(self, records: DataFrame, trigger=None):
        return (
            records.writeStream.option("checkpointLocation", self.checkpoint_dir).foreachBatch(self.process_batch)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start()
        )

    def process_batch(self, records: DataFrame, epoch_id: int) -> None:
        timed = with_event_time(clean_measurements(decode_records(spread(records)))).select(
            "seq_no", "arrival_ts", "event_time", "lag_s", "operator", "signal", "precision").persist()
        try:
            sums = window_sums(on_time(timed, self.lateness_s), self.window_s)
            self.windows.write(sums.withColumn("day", utc_date("window_start")), batch_label(epoch_id))
            late = late_quarantine(timed, self.lateness_s)
            self.quarantine.write(late.withColumn("day", utc_date("arrival_ts")), batch_label(epoch_id))
            self._append_closed(on_time(timed, self.lateness_s), batch_label(epoch_id))
            self.windows.fold()
            self.final.fold()
            self.quarantine.fold()
        finally:
            timed.unpersist()

    def _append_closed(self, rows: DataFrame, label: str) -> None:
        """Append the windows that this batch's arrivals have closed."""
        now = rows.agg(F.max(F.unix_micros("arrival_ts"))).first()[0]
        if now is None:
            return
        if self._clock is None:  # the first batch since the start
            earlier = self.windows.read().where(F.col("label") < label)
            self._clock = earlier.agg(F.max(F.unix_micros("last_arrival"))).first()[0] or 0
        if now > self._clock:
            closing = F.unix_micros("window_start") + self.open_us
            closed = self._means(self.windows.read(self._days_closing(now))).where((closing > self._clock) & (closing <= now))
            self.final.write(closed.withColumn("day", utc_date("window_start")), label)
            self._clock = now

    def _days_closing(self, now: int):
        """Days of the windows that close between the last batch and ``now``; None, for all, after the first one."""
        if not self._clock:
            return None
        first, last = ((us - self.open_us) // 86_400_000_000 for us in (self._clock, now))
        return [dt.date(1970, 1, 1) + dt.timedelta(days=n) for n in range(first, last + 1)]

    def _means(self, sums: DataFrame) -> DataFrame:
        merged = sums.groupBy("window_start", "operator").agg(
            F.sum("rows").alias("rows"), F.sum("s_signal").alias("s_signal"), F.sum("s_precision").alias("s_precision"))
        return merged.select(
            "window_start", "operator", "rows",
            (F.col("s_signal") / F.col("rows")).alias("avg_signal_strength"),
            (F.col("s_precision") / F.col("rows")).alias("avg_precision"),
        )

    def read_windows(self) -> DataFrame:
        """Windows of all rows so far."""
        return self._means(self.windows.read())

    def read_final(self) -> DataFrame:
        """Windows that the arrival clock has closed, as they were appended."""
        return self.final.read().drop("day", "label")

    def read_quarantine(self) -> DataFrame:
        return self.quarantine.read().drop("day", "label")
