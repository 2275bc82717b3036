"""Network KPIs: signal strength, location precision and status counts.

Two families exist.  The streaming KPIs run on cleaned stream measurements
and keep texts exactly (case, spaces, Unicode form); the notebook KPIs run on
the raw log, uncleaned.  Both are plain grouped aggregates, so Spark combines
map-side before the shuffle and a hot key costs one partial row per task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.numbers import number_rule_sql, parse_number
from cellscope.functions.text import canonical_name, has_non_blank
from cellscope.functions.timeparts import parse_event_time, utc_date, utc_hour
from cellscope.operators.cleaning import clean_measurements
from cellscope.session import ship_package
from cellscope.sources.stream import decode_records
from cellscope.sources.tables import (
    RAW_LOGS_SQL, read_raw_logs, read_stream_records, read_table, with_null_token_as_null,
)


def _wide(c: str):
    return F.col(c).cast("double")


# ---------------------------------------------------------------- streaming KPIs

def operator_postal_kpis(clean: DataFrame) -> DataFrame:
    """Mean signal and precision per exact operator and postal code."""
    return clean.groupBy("operator", "postal_code").agg(
        F.avg(_wide("signal")).alias("avg_signal_strength"),
        F.avg(_wide("precision")).alias("avg_precision"),
    )


def status_counts(clean: DataFrame) -> DataFrame:
    """Number of clean measurements per exact postal code and status text."""
    return clean.groupBy("postal_code", "status").agg(F.count(F.lit(1)).alias("status_count"))


def status_share_by_postal(clean: DataFrame) -> DataFrame:
    """Share of each status among a postal code's clean measurements."""
    counts = clean.groupBy("postal_code", "status").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("postal_code"))
    return counts.withColumn("share", F.col("rows") / total)


def top_postal_codes(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` postal codes with the most clean rows, ranked 1..k (ties by code)."""
    counts = clean.groupBy("postal_code").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), F.asc("postal_code")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("postal_code")))
    return top.select(rank.cast("int").alias("rank"), "postal_code", "rows")


def canonical_operator_kpis(clean: DataFrame) -> DataFrame:
    """KPIs per canonical operator name and postal code.

    The canonical name (trimmed of Unicode white space, NFC, lower case) needs
    Unicode normalisation, which Spark lacks; so rows are first reduced to one
    partial row per raw spelling and postal code, the small Python helper runs
    on those partials only, and the partials are merged per canonical name.
    """
    # A canonical name is empty exactly when the spelling is all white space;
    # testing that on the JVM first keeps any filter on the Python helper's
    # output from being pushed below the partial aggregate.
    ship_package(clean.sparkSession)
    partial = clean.filter(has_non_blank("operator")).groupBy("operator", "postal_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_wide("signal")).alias("s_signal"),
        F.sum(_wide("precision")).alias("s_precision"),
    )
    named = partial.withColumn("canonical", canonical_name(F.col("operator")))
    return (
        named.groupBy("canonical", "postal_code")
        .agg(
            F.sum("n").alias("rows"),
            (F.sum("s_signal") / F.sum("n")).alias("avg_signal_strength"),
            (F.sum("s_precision") / F.sum("n")).alias("avg_precision"),
        )
    )


def operator_signal_trend(clean: DataFrame) -> DataFrame:
    """Mean signal per canonical operator, postal code and day, and its change from the day before.

    ``change`` is NULL unless the pair has rows on the calendar day before.
    Names are made canonical on partial rows, as in ``canonical_operator_kpis``.
    """
    ship_package(clean.sparkSession)
    timed = clean.filter(has_non_blank("operator")).withColumn("day", utc_date(parse_event_time("timestamp")))
    partial = timed.filter(F.col("day").isNotNull()).groupBy("operator", "postal_code", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_wide("signal")).alias("s_signal"))
    daily = partial.withColumn("canonical", canonical_name(F.col("operator"))).groupBy(
        "canonical", "postal_code", "day").agg(
        F.sum("n").alias("rows"), (F.sum("s_signal") / F.sum("n")).alias("avg_signal_strength"))
    before = Window.partitionBy("canonical", "postal_code").orderBy("day")
    follows = F.lag("day").over(before) == F.date_sub("day", 1)
    change = F.when(follows, F.col("avg_signal_strength") - F.lag("avg_signal_strength").over(before))
    return daily.withColumn("change", change)


def operator_coverage_ranking(clean: DataFrame) -> DataFrame:
    """Operators of each area ranked by mean signal, best first, equal ones by name.

    An area is a postal code with lost leading zeros put back; rows with any other
    postal code, or without a finite signal, are left out. Names are made canonical on
    partial rows, as in ``canonical_operator_kpis``.
    """
    ship_package(clean.sparkSession)
    digits = F.regexp_extract("postal_code", r"^([0-9]{1,5})(\.0)?\z", 1)
    signal = _wide("signal")
    partial = clean.where(has_non_blank("operator") & (digits != "") & (F.abs(signal) < float("inf"))).groupBy(
        "operator", F.lpad(digits, 5, "0").alias("area")).agg(F.count("*").alias("n"), F.sum(signal).alias("s_signal"))
    named = partial.withColumn("canonical", canonical_name(F.col("operator"))).groupBy("area", "canonical").agg(
        F.sum("n").alias("rows"), (F.sum("s_signal") / F.sum("n")).alias("avg_signal_strength"))
    place = F.row_number().over(Window.partitionBy("area").orderBy(F.desc("avg_signal_strength"), "canonical"))
    return named.select("area", "canonical", place.alias("rank"), "rows", "avg_signal_strength")


def hourly_operator_kpis(clean: DataFrame) -> DataFrame:
    """Mean signal and precision per UTC measurement hour and exact operator."""
    timed = clean.withColumn("event_time", parse_event_time("timestamp")).filter(
        F.col("event_time").isNotNull()
    )
    return timed.groupBy(utc_hour("event_time").alias("event_hour"), "operator").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(_wide("signal")).alias("avg_signal_strength"),
        F.avg(_wide("precision")).alias("avg_precision"),
    )


# Signal-strength bands in dBm, from the strongest: excellent at -70 or above, good
# down to -85, fair down to -100, poor below -100.
SIGNAL_BANDS = [("excellent", -70.0), ("good", -85.0), ("fair", -100.0)]


def signal_quality_bands(clean: DataFrame) -> DataFrame:
    """Clean measurements per operator and signal band, with the band's share.

    Infinite signals fall in the band their sign points to; the share is of
    the operator's clean rows.
    """
    sig = F.col("signal").cast("double")
    band = F.when(sig >= F.lit(SIGNAL_BANDS[0][1]), F.lit(SIGNAL_BANDS[0][0]))
    for name, floor in SIGNAL_BANDS[1:]:
        band = band.when(sig >= F.lit(floor), F.lit(name))
    band = band.otherwise(F.lit("poor"))
    counts = clean.groupBy("operator", band.alias("band")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("operator")))


# ---------------------------------------------------------------- notebook KPIs

def avg_signal_by_operator(logs: DataFrame) -> DataFrame:
    """Mean signal per operator as stored on the raw log (NULL is a group)."""
    return logs.groupBy("operator").agg(F.avg(parse_number("signal")).alias("avg_signal_strength"))


def avg_gps_precision(logs: DataFrame) -> DataFrame:
    """Mean precision of rows whose provider is exactly ``gps``, per lower-cased operator."""
    return (
        logs.filter(F.col("provider") == F.lit("gps"))
        .groupBy(F.lower("operator").alias("operator_lower"))
        .agg(F.avg(parse_number("precission")).alias("avg_gps_precision"))
    )


def status_counts_raw(logs: DataFrame) -> DataFrame:
    """Rows per postal code and status as stored, NULL keys counted."""
    return logs.groupBy("postal_code", "status").agg(F.count(F.lit(1)).alias("status_count"))


def operator_gps_report(logs: DataFrame) -> DataFrame:
    """Mean signal and mean GPS precision per lower-cased operator, joined.

    Both sides are aggregated from the same rows keyed on ``lower(operator)``,
    so the join matches spellings that differ only in case; operators with no
    ``gps`` row and the NULL operator drop out of the inner join.  One scan
    computes both means with conditional aggregation, so no join shuffle is
    needed at all.
    """
    lowered = logs.select(
        F.lower("operator").alias("operator"),
        parse_number("signal").alias("signal"),
        parse_number("precission").alias("precision"),
        (F.col("provider") == F.lit("gps")).alias("is_gps"),
    )
    agg = lowered.filter(F.col("operator").isNotNull()).groupBy("operator").agg(
        F.avg("signal").alias("avg_signal_strength"),
        F.avg(F.when(F.col("is_gps"), F.col("precision"))).alias("avg_gps_precision"),
        F.max(F.col("is_gps").cast("int")).alias("has_gps"),
    )
    return agg.filter(F.col("has_gps") == 1).drop("has_gps")


# ---------------------------------------------------------------- jobs over a data folder

def clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded, cleaned measurements of the whole stream table."""
    return clean_measurements(decode_records(read_stream_records(spark, data_dir)))


def run_clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_stream(spark, data_dir)


def run_operator_postal_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return operator_postal_kpis(clean_stream(spark, data_dir))


def run_status_counts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts(clean_stream(spark, data_dir))


def run_status_share_by_postal(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_share_by_postal(clean_stream(spark, data_dir))


def run_top_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_postal_codes(clean_stream(spark, data_dir))


def run_canonical_operator_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_operator_kpis(clean_stream(spark, data_dir))


def run_operator_signal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return operator_signal_trend(clean_stream(spark, data_dir))


def run_operator_coverage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return operator_coverage_ranking(clean_stream(spark, data_dir))


def run_signal_quality_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_quality_bands(clean_stream(spark, data_dir))


def run_hourly_operator_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_operator_kpis(clean_stream(spark, data_dir))


def run_avg_signal_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_signal_by_operator(read_raw_logs(spark, data_dir))


def run_avg_gps_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    # 'gps' is not the null token, so filtering the stored text first means the
    # same and lets the Parquet scan skip row groups without GPS rows.
    logs = with_null_token_as_null(read_table(spark, data_dir, "mobile_logs").filter(F.col("provider") == "gps"))
    return avg_gps_precision(logs)


def run_status_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts_raw(read_raw_logs(spark, data_dir))


def run_stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_records(read_stream_records(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each text states what its query returns, over the tables registered as views
# under their own names.  The number rule and the null token are spelt out.

AVG_SIGNAL_BY_OPERATOR_SQL = f"""
SELECT operator, AVG({number_rule_sql('signal')}) AS avg_signal_strength
FROM {RAW_LOGS_SQL} l GROUP BY operator
"""

AVG_GPS_PRECISION_SQL = f"""
SELECT lower(operator) AS operator_lower, AVG({number_rule_sql('precission')}) AS avg_gps_precision
FROM {RAW_LOGS_SQL} l WHERE provider = 'gps' GROUP BY lower(operator)
"""

STATUS_COUNTS_RAW_SQL = f"""
SELECT postal_code, status, COUNT(*) AS status_count FROM {RAW_LOGS_SQL} l GROUP BY postal_code, status
"""
