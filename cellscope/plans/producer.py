"""Producer job: raw log rows to JSON measurement records keyed by operator.

Each row either becomes one record or one reject with its reason, so
published plus rejected rows account for the whole input.  The job is a
single projection over the log, written as a bulk Spark job rather than one
call per row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.codec import encode_measurement
from cellscope.functions.numbers import is_bad_number, number_rule_sql, parse_number
from cellscope.functions.text import has_non_blank
from cellscope.session import new_run_dir
from cellscope.sources.stream import decode_records
from cellscope.sources.tables import RAW_LOGS_SQL, read_raw_logs


def reject_reason(logs: DataFrame):
    """First failing test: 'signal', then 'precision', then 'operator'; NULL when kept."""
    op = F.col("operator")
    bad_operator = op.isNull() | ~has_non_blank(op)
    return (
        F.when(is_bad_number("signal"), F.lit("signal"))
        .when(is_bad_number("precission"), F.lit("precision"))
        .when(bad_operator, F.lit("operator"))
    )


def _with_reason(logs: DataFrame) -> DataFrame:
    return logs.withColumn("_reason", reject_reason(logs))


def publish_rejects(logs: DataFrame) -> DataFrame:
    """Skipped rows with the reason and the offending text as stored."""
    tagged = _with_reason(logs)
    value = (
        F.when(F.col("_reason") == "signal", F.col("signal"))
        .when(F.col("_reason") == "precision", F.col("precission"))
        .otherwise(F.col("operator"))
    )
    return tagged.filter(F.col("_reason").isNotNull()).select(
        "log_id", F.col("_reason").alias("reason"), value.alias("value")
    )


def record_fields(df: DataFrame) -> dict:
    """The nine measurement fields built from log columns."""
    return {
        "timestamp": F.col("hour"),
        "operator": F.col("operator"),
        "network": F.col("network"),
        "provider": F.col("provider"),
        "activity": F.col("activity"),
        "postal_code": F.col("postal_code").cast("string"),
        "signal": parse_number("signal"),
        "precision": parse_number("precission"),
        "status": F.col("status").cast("string"),
    }


def publish_records(logs: DataFrame) -> DataFrame:
    """One keyed record per kept row: (log_id, partition_key, data)."""
    kept = _with_reason(logs).filter(F.col("_reason").isNull())
    return kept.select(
        "log_id", F.col("operator").alias("partition_key"), encode_measurement(record_fields(kept)).alias("data")
    )


def send_records(records: DataFrame, fmt: str, path: str = None, options=None, mode: str = "append",
                 key_value: bool = False) -> None:
    """Send keyed records to a stream connector or a folder in the given format.

    With ``key_value`` (for connectors whose writer takes ``key`` and
    ``value``) the partition key and payload go under those names; a file
    format gets the records as they are.  No shuffle on the key: few
    operators would make it a skewed one, and the stream partitions by key.
    """
    writer_df = records
    if key_value:
        writer_df = records.select(F.col("partition_key").alias("key"), F.col("data").alias("value"))
    writer = writer_df.write.format(fmt).options(**(options or {}))
    if path is None:
        writer.mode(mode).save()
    else:
        writer.mode(mode).save(path)


def publish_decode_roundtrip(logs: DataFrame) -> DataFrame:
    """Publish rows, decode the payloads again: log_id plus the nine decoded fields."""
    return decode_records(publish_records(logs), keep=("log_id",))


def publish_job(spark: SparkSession, logs: DataFrame, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Send the records to a folder in ``fmt`` and report every skipped row beside them.

    Returns the sent records read back from the folder.
    """
    send_records(publish_records(logs), fmt, path=f"{out_root}/records", mode="overwrite")
    publish_rejects(logs).write.mode("overwrite").parquet(f"{out_root}/rejects")
    return spark.read.format(fmt).load(f"{out_root}/records")


def run_publish_logs_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_job(spark, read_raw_logs(spark, data_dir), new_run_dir(spark, "publish"))


def run_publish_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_rejects(read_raw_logs(spark, data_dir))


def run_publish_decode_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_decode_roundtrip(read_raw_logs(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_WS_RE2 = r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _bad_number_sql(c: str) -> str:
    return (f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '{_WS_RE2}*') "
            f"AND ({number_rule_sql(c)}) IS NULL)")


PUBLISH_REJECTS_SQL = f"""
SELECT log_id, reason, CASE reason WHEN 'signal' THEN signal WHEN 'precision' THEN precission ELSE operator END AS value
FROM (SELECT *, CASE WHEN {_bad_number_sql('signal')} THEN 'signal'
                     WHEN {_bad_number_sql('precission')} THEN 'precision'
                     WHEN operator IS NULL OR regexp_full_match(operator, '{_WS_RE2}*') THEN 'operator' END AS reason
      FROM {RAW_LOGS_SQL} l) t
WHERE reason IS NOT NULL
"""
