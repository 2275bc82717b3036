"""Stateful stream jobs: running totals, re-send removal, raw archive, current KPIs.

Each keeps its progress in a Structured Streaming checkpoint, so a restart
continues where the last committed batch ended and a replayed batch is
applied once.  What earlier batches brought is looked up in the stored table,
so records may arrive late and in any order.
"""

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.timeparts import utc_date
from cellscope.operators.cleaning import clean_measurements
from cellscope.operators.stream_audit import RESEND_HORIZON_S, flag_resends
from cellscope.sources.lake import join_path
from cellscope.sources.stream import decode_records
from cellscope.streaming.batch_table import BatchTable, batch_label

DAY_US = 86_400_000_000
RECORD_COLUMNS = ["seq_no", "shard_id", "partition_key", "arrival_ts", "data"]
RECORD_DDL = "seq_no bigint, shard_id string, partition_key string, arrival_ts timestamp, data binary"


# ------------------------------------------------------------------ running totals

def start_status_totals(records: DataFrame, out_root: str, checkpoint_dir: str, trigger=None):
    """Running clean-row counts per postal code and status, kept in streaming state.

    Update mode emits the keys a batch changed; each batch's updates land in
    their own folder, and the current totals are the newest update per key.
    """
    totals = clean_measurements(decode_records(records)).groupBy("postal_code", "status").agg(
        F.count(F.lit(1)).alias("status_count")
    )

    def write(df, epoch):
        (
            df.withColumn("epoch", F.lit(int(epoch)).cast("long")).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("epoch")
            .parquet(join_path(out_root, "updates"))
        )

    return (
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write).trigger(**(trigger or {"processingTime": "30 seconds"})).start()
    )


def read_status_totals(spark: SparkSession, out_root: str) -> DataFrame:
    updates = spark.read.parquet(join_path(out_root, "updates"))
    return updates.groupBy("postal_code", "status").agg(
        F.max_by("status_count", "epoch").alias("status_count")
    )


# ------------------------------------------------------------------ re-send removal

def _seen_records(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, join_path(path, "records"), f"{RECORD_DDL}, resend boolean", day="arrival_date")


def _found_later(spark: SparkSession, path: str) -> BatchTable:
    """Records whose earlier copy arrived after they had been stored."""
    return BatchTable(spark, join_path(path, "found-later"), "seq_no bigint", day="arrival_date")


def _dates(low_us: int, high_us: int) -> list:
    """UTC dates that a range of microseconds touches."""
    return [dt.date(1970, 1, 1) + dt.timedelta(days=n) for n in range(low_us // DAY_US, high_us // DAY_US + 1)]


def start_dedup(records: DataFrame, out_path: str, checkpoint_dir: str, trigger=None):
    """Mark re-sends and leave out re-read rows; ``read_deduplicated`` gives what is kept.

    A batch is compared with itself and with the stored records that arrived up to
    120 seconds before or after it, so a look-back never grows with the stream.
    A record that arrives late is judged against its neighbours like any other, and
    so are they against it: those that turn out to be its re-sends are noted.
    """
    seen, found_later = _seen_records(records.sparkSession, out_path), _found_later(records.sparkSession, out_path)

    def process(batch, epoch):
        low, high = batch.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
        if low is None:
            return
        low, high = low - RESEND_HORIZON_S * 1_000_000, high + RESEND_HORIZON_S * 1_000_000
        near = seen.read(_dates(low, high)).where(
            F.unix_micros("arrival_ts").between(low, high) & (F.col("label") != batch_label(epoch)))
        new = batch.select(*RECORD_COLUMNS).dropDuplicates(["seq_no"]).join(near.select("seq_no"), "seq_no", "left_anti")
        both = new.withColumn("known", F.lit(None).cast("boolean")).unionByName(
            near.select(*RECORD_COLUMNS, F.col("resend").alias("known")))
        judged = flag_resends(both).withColumn("arrival_date", utc_date("arrival_ts")).persist()
        try:
            seen.write(judged.where("known is null").select(*RECORD_COLUMNS, "resend", "arrival_date"), batch_label(epoch))
            found_later.write(judged.where("resend and not known").select("seq_no", "arrival_date"), batch_label(epoch))
        finally:
            judged.unpersist()
        seen.fold()
        found_later.fold()

    return _each_batch(records, process, checkpoint_dir, trigger)


def read_deduplicated(spark: SparkSession, out_path: str) -> DataFrame:
    kept = _seen_records(spark, out_path).read().where(~F.col("resend")).select(*RECORD_COLUMNS)
    return kept.join(_found_later(spark, out_path).read().select("seq_no"), "seq_no", "left_anti")


def _each_batch(records: DataFrame, process, checkpoint_dir: str, trigger):
    return (
        records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
        .trigger(**(trigger or {"processingTime": "30 seconds"})).start()
    )


# ------------------------------------------------------------------ raw archive

def _archive(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, RECORD_DDL, day="arrival_date")


def start_raw_archive(records: DataFrame, out_path: str, checkpoint_dir: str, trigger=None):
    """Land raw records once per seq_no, partitioned by UTC arrival date.

    Re-reads of one record share its arrival time, so a batch is compared with
    the stored records of its own arrival dates only.
    """
    archive = _archive(records.sparkSession, out_path)

    def process(batch, epoch):
        dated = batch.select(*RECORD_COLUMNS, utc_date("arrival_ts").alias("arrival_date"))
        low, high = batch.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
        if low is None:
            return
        stored = archive.read(_dates(low, high)).where(F.col("label") != batch_label(epoch)).select("seq_no")
        archive.write(dated.dropDuplicates(["seq_no"]).join(stored, "seq_no", "left_anti"), batch_label(epoch))
        archive.fold()

    return _each_batch(records, process, checkpoint_dir, trigger)


def read_raw_archive(spark: SparkSession, out_path: str) -> DataFrame:
    return _archive(spark, out_path).read().drop("label")


# ------------------------------------------------------------------ current KPI table

CURRENT_SCHEMA = (
    "operator string, postal_code string, avg_signal_strength double, avg_precision double, "
    "updated_at timestamp, batches bigint"
)


class CurrentKpiTable:
    """A keyed table with one row per operator and postal code, merged per batch.

    Each merge writes a new snapshot version (copy-on-write) from the previous
    snapshot and the batch's KPI rows, then publishes it by creating a new
    pointer file; readers take the newest pointer, so a reader sees either the
    old snapshot or the new one.  A row is replaced by a batch at least as new
    as its own; a batch that was the last to be merged is not merged again, so
    replaying it changes nothing.  The table size is bounded by the number of
    keys, not by time.
    """

    POINTER = "_pointer-"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._made = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _pointers(self):
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(root)]
        return sorted(n for n in names if n.startswith(self.POINTER))

    def _version(self):
        pointers = self._pointers()
        if not pointers:
            return None
        fs, jvm = self._fs()
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(join_path(self.root, pointers[-1])))
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine()
        finally:
            stream.close()

    def _publish(self, version: str) -> None:
        fs, jvm = self._fs()
        name = f"{self.POINTER}{time.time_ns():020d}"
        out = fs.create(jvm.org.apache.hadoop.fs.Path(join_path(self.root, name)), False)
        out.write(bytearray(version.encode("utf-8")))
        out.close()
        self._made.append(name)

    def read(self) -> DataFrame:
        version = self._version()
        if version is None:
            return self.spark.createDataFrame([], CURRENT_SCHEMA)
        return self.spark.read.schema(CURRENT_SCHEMA).parquet(join_path(self.root, version))

    def merge(self, updates: DataFrame, version: str) -> None:
        """Merge per-batch KPI rows (operator, postal_code, averages, batch_start, is_new).

        ``is_new`` is false where an earlier merge has counted the batch for the pair.
        """
        keys = ["operator", "postal_code"]
        old = self._version()
        if old is not None and old.startswith(f"v={version}-"):
            return
        latest = updates.groupBy(*keys).agg(
            F.max_by(F.struct("avg_signal_strength", "avg_precision", "batch_start"), "batch_start").alias("r"),
            F.count_if("is_new").alias("new_batches"),
        )
        newer = F.col("r").isNotNull() & (F.col("updated_at").isNull() | (F.col("r.batch_start") >= F.col("updated_at")))
        merged = self.read().join(latest, keys, "full_outer").select(
            *keys,
            *[F.when(newer, F.col(f"r.{new}")).otherwise(F.col(name)).alias(name) for name, new in (
                ("avg_signal_strength", "avg_signal_strength"), ("avg_precision", "avg_precision"),
                ("updated_at", "batch_start"))],
            (F.coalesce("batches", F.lit(0)) + F.coalesce("new_batches", F.lit(0))).cast("long").alias("batches"),
        )
        target = f"v={version}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("overwrite").parquet(join_path(self.root, target))
        self._publish(target)
        self._made.append(target)
        # Remove what this object made and no longer needs: older snapshots and pointers.
        fs, jvm = self._fs()
        path = jvm.org.apache.hadoop.fs.Path
        if old is not None and old in self._made:
            fs.delete(path(join_path(self.root, old)), True)
            self._made.remove(old)
        for name in [n for n in self._made if n.startswith(self.POINTER)][:-1]:
            fs.delete(path(join_path(self.root, name)), False)
            self._made.remove(name)
