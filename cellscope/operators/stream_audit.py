"""Audits of the raw record stream: shard skew, delivery lag, dead letters, re-sends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.codec import json_object
from cellscope.functions.timeparts import parse_event_time, seconds_between, utc_hour
from cellscope.operators.quantiles import group_stats, interpolated, positions_at
from cellscope.session import stored
from cellscope.sources.stream import decode_records
from cellscope.sources.tables import read_stream_records

RESEND_HORIZON_S = 120


def stream_shard_load(records: DataFrame) -> DataFrame:
    """Records, distinct keys and share of the hour per shard and arrival hour."""
    per = records.groupBy("shard_id", utc_hour("arrival_ts").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("partition_key").alias("keys")
    )
    return per.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("arrival_hour")))


def arrival_lag_profile(decoded: DataFrame) -> DataFrame:
    """Delivery lag per arrival hour: median, 95th percentile, maximum, late share.

    Percentiles interpolate at 0-based position (n - 1) * p of the sorted
    lags, found by distributed rank selection rather than per-hour sorting.
    """
    # The ranks take several passes, so the decoded lags are stored between them.
    lags = stored(decoded.select(
        utc_hour("arrival_ts").alias("arrival_hour"),
        seconds_between("arrival_ts", parse_event_time("timestamp")).alias("lag_s"),
    ).filter(F.col("lag_s").isNotNull()), "arrival-lags")
    base = lags.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("lag_s").alias("max_lag"),
        (F.count_if(F.col("lag_s") > 600) / F.count(F.lit(1))).alias("late_share"),
    )
    stats = group_stats(lags, ["arrival_hour"], value="lag_s")
    positions = positions_at(stats, ["arrival_hour"], [
        ("p50", (F.col("n") - 1) * F.lit(0.5)), ("p95", (F.col("n") - 1) * F.lit(0.95)),
    ])
    q = interpolated(lags, ["arrival_hour"], positions, value="lag_s", stats=stats).groupBy("arrival_hour").pivot(
        "name", ["p50", "p95"]
    ).agg(F.first("value"))
    return base.join(q, "arrival_hour").select("arrival_hour", "n", "p50", "p95", "max_lag", "late_share")


def decode_quarantine(records: DataFrame) -> DataFrame:
    """Records whose payload is not one JSON object, with the reason.

    'empty' for no bytes, 'not_utf8' for invalid UTF-8, 'not_object' for any
    other text than exactly one JSON object.
    """
    text = F.col("data").cast("string")
    reason = (
        F.when(F.length("data") == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(json_object(text).isNull(), F.lit("not_object"))
    )
    return records.select("seq_no", "arrival_ts", "partition_key", "data", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def flag_resends(records: DataFrame, horizon_s: int = RESEND_HORIZON_S) -> DataFrame:
    """Records (one per seq_no) with ``resend``: whether a producer sent them again within the horizon.

    A record is a re-send when an earlier record (smaller seq_no; arrival
    never decreases with seq_no) with byte-identical data arrived at most
    ``horizon_s`` seconds before it.  Groups are (payload, horizon bucket), so
    a payload repeated all over the stream, such as an empty one, is split by
    time instead of landing in one task; the one look-back across a bucket
    edge comes from the previous bucket's last arrival.
    """
    bucketed = records.withColumn("bucket", F.floor(F.unix_micros("arrival_ts") / (horizon_s * 1_000_000)).cast("long"))
    w = Window.partitionBy("data", "bucket").orderBy("seq_no")
    with_prev = bucketed.withColumn("prev_arrival", F.lag("arrival_ts").over(w))
    last_per_bucket = bucketed.groupBy("data", "bucket").agg(F.max("arrival_ts").alias("edge_arrival")).select(
        "data", (F.col("bucket") + 1).alias("bucket"), "edge_arrival"
    )
    joined = with_prev.join(last_per_bucket, ["data", "bucket"], "left")
    earlier = F.coalesce("prev_arrival", "edge_arrival")
    resend = F.coalesce(seconds_between("arrival_ts", earlier) <= horizon_s, F.lit(False))
    return joined.withColumn("resend", resend).drop("bucket", "prev_arrival", "edge_arrival")


def drop_resends(records: DataFrame, horizon_s: int = RESEND_HORIZON_S) -> DataFrame:
    """Remove re-read rows (same seq_no) and producer re-sends within the horizon."""
    kept = flag_resends(records.dropDuplicates(["seq_no"]), horizon_s).where("not resend")
    return kept.select("seq_no", "shard_id", "partition_key", "arrival_ts", "data")


# ---------------------------------------------------------------- jobs over a data folder

def run_stream_shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_shard_load(read_stream_records(spark, data_dir))


def run_arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_lag_profile(decode_records(read_stream_records(spark, data_dir)))


def run_stream_decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_quarantine(read_stream_records(spark, data_dir))


def run_stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_resends(read_stream_records(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_SHARD_LOAD_SQL = """
SELECT shard_id, time_bucket(INTERVAL 1 HOUR, arrival_ts) AS arrival_hour, COUNT(*) AS records,
       COUNT(DISTINCT partition_key) AS keys,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, arrival_ts)) AS share
FROM stream_records GROUP BY 1, 2
"""
