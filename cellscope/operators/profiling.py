"""Profiling of the raw log: distinct values, descriptions and data-quality counts.

Per-column profiles are computed by unpivoting the profiled columns into
(column_name, value) pairs and grouping once, so one scan serves every
column and the work spreads over (column, value) keys.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.numbers import finite_or_null, is_bad_number, number_rule_sql, parse_number
from cellscope.functions.text import canonical_name, has_non_blank, is_blank
from cellscope.schema import LOG_TEXT_COLUMNS, NULL_TOKEN
from cellscope.session import ship_package
from cellscope.sources.tables import RAW_LOGS_SQL, read_raw_logs, read_table

PROFILED_COLUMNS = ["network", "operator", "activity"]
COUNTED_COLUMNS = ["network", "operator", "activity", "description"]
MEASURE_COLUMNS = ["signal", "precission"]


def _melt(df: DataFrame, columns) -> DataFrame:
    return df.select(*columns).unpivot([], list(columns), "column_name", "value")


def distinct_values(logs: DataFrame, columns=PROFILED_COLUMNS) -> DataFrame:
    """Each column's distinct values as exact text, NULL listed once."""
    return _melt(logs, columns).distinct()


def distinct_counts(logs: DataFrame, columns=COUNTED_COLUMNS) -> DataFrame:
    """Exact number of distinct values per column, NULL counted as one value."""
    melted = _melt(logs, columns)
    per_value = melted.select("column_name", "value").distinct()
    return per_value.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))


def describe_basic(logs: DataFrame, columns=LOG_TEXT_COLUMNS) -> DataFrame:
    """count, mean, sample stddev, min and max of each text column.

    Mean and stddev are over the values that read as numbers; min and max
    compare the texts themselves, in code point order.  All columns are
    described side by side: grouping by column would sort every value first,
    as Spark keeps no smallest text in a hash table.
    """
    values = logs.select(*columns, *[parse_number(c).alias(f"{c}_number") for c in columns])
    described = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("count"),
            F.avg(f"{c}_number").alias("mean"),
            F.stddev_samp(f"{c}_number").alias("stddev"),
            F.min(c).alias("min"),
            F.max(c).alias("max"),
        )
        for c in columns
    ]
    whole = values.agg(F.count(F.lit(1)).alias("rows"), F.array(*described).alias("described"))
    return whole.where("rows > 0").select(F.inline("described"))


def data_quality_profile(logs_raw: DataFrame, columns=LOG_TEXT_COLUMNS, row_key=None) -> DataFrame:
    """Missing, null-token, empty, blank and bad-number counts per text column.

    ``logs_raw`` is the log as stored, with the null token still text.
    ``repeated_rows`` is the number of rows minus the number of distinct whole
    rows, the same on every output row.  When rows that agree on ``row_key``
    are known to be copies, distinct rows are counted on that key alone, which
    shuffles one column instead of whole rows.
    """
    melted = _melt(logs_raw, columns)
    v = F.col("value")
    is_measure = F.col("column_name").isin(*MEASURE_COLUMNS)
    profile = melted.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null_rows"),
        F.count_if(v == F.lit(NULL_TOKEN)).alias("token_rows"),
        F.count_if(v == F.lit("")).alias("empty_rows"),
        F.count_if((v != F.lit("")) & is_blank(v)).alias("blank_rows"),
        F.count_if(is_measure & (v != F.lit(NULL_TOKEN)) & is_bad_number(v)).alias("bad_number_rows"),
    )
    distinct_rows = (logs_raw.select(row_key) if row_key else logs_raw).distinct()
    total = logs_raw.select(F.count(F.lit(1))).scalar()
    n_distinct = distinct_rows.select(F.count(F.lit(1))).scalar()
    return profile.select(
        "column_name", "rows", "null_rows", "token_rows", "empty_rows", "blank_rows",
        F.when(is_measure, F.col("bad_number_rows")).cast("long").alias("bad_number_rows"),
        (total - n_distinct).alias("repeated_rows"),
    )


def postal_code_damage(logs_raw: DataFrame) -> DataFrame:
    """Classify raw postal codes into valid and the known kinds of damage."""
    p = F.col("postal_code")
    cls = (
        F.when(p.isNull() | (p == F.lit(NULL_TOKEN)), F.lit("missing"))
        .when(~has_non_blank(p), F.lit("blank"))
        .when(p.rlike(r"^[0-9]{5}\z"), F.lit("valid"))
        .when(p.rlike(r"^[0-9]{1,4}\z"), F.lit("lost_zero"))
        .when(p.rlike(r"^[0-9]{1,5}\.0\z"), F.lit("float_text"))
        .when(F.lower(p) == F.lit("nan"), F.lit("nan"))
        .otherwise(F.lit("other"))
    )
    per_value = logs_raw.groupBy(cls.alias("class"), p.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("class").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_values")
    )


def operator_name_variants(logs: DataFrame) -> DataFrame:
    """Spellings of each operator that differ only in case, outer space or composition.

    Rows are first counted per raw spelling; the canonical-name helper then
    runs once per distinct spelling, never per row.
    """
    ship_package(logs.sparkSession)
    spellings = (
        logs.filter(F.col("operator").isNotNull() & has_non_blank("operator"))
        .groupBy(F.col("operator").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", canonical_name(F.col("spelling")))
    )
    w = Window.partitionBy("canonical")
    return spellings.select(
        "canonical", "spelling", "rows",
        F.count(F.lit(1)).over(w).alias("variants"),
        F.sum("rows").over(w).alias("canonical_rows"),
    )


def network_mix_by_operator(logs: DataFrame) -> DataFrame:
    """Share of each radio technology in each operator's rows."""
    counts = logs.groupBy("operator", "network").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("operator")))


def activity_signal_profile(logs: DataFrame) -> DataFrame:
    """Signal and precision per device activity, over finite measures only."""
    sig = parse_number("signal")
    pre = parse_number("precission")
    rows = logs.select("activity", finite_or_null(sig).alias("s"), finite_or_null(pre).alias("p"))
    return rows.groupBy("activity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("s").alias("signal_rows"),
        F.avg("s").alias("avg_signal"),
        F.count("p").alias("precision_rows"),
        F.avg("p").alias("avg_precision"),
    )


def preview_head(logs: DataFrame, n: int = 10, order=("log_id",)) -> DataFrame:
    """The first ``n`` rows in log order (a top-k, not a full sort)."""
    return logs.orderBy(*order).limit(n)


# ---------------------------------------------------------------- jobs over a data folder

def run_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_values(read_raw_logs(spark, data_dir))


def run_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_counts(read_raw_logs(spark, data_dir))


def run_describe_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_basic(read_raw_logs(spark, data_dir))


def run_data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows of the log that agree on log_id are copies of one export line.
    return data_quality_profile(read_table(spark, data_dir, "mobile_logs"), row_key="log_id")


def run_postal_code_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return postal_code_damage(read_table(spark, data_dir, "mobile_logs"))


def run_operator_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return operator_name_variants(read_raw_logs(spark, data_dir))


def run_network_mix_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_mix_by_operator(read_raw_logs(spark, data_dir))


def run_activity_signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_signal_profile(read_raw_logs(spark, data_dir))


def run_preview_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_head(read_table(spark, data_dir, "mobile_logs"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# ---------------------------------------------------------------- reference SQL (DuckDB)

# White space as Python's str.isspace sees it, as an RE2 character class.
_WS_RE2 = r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

DISTINCT_VALUES_SQL = f"""
SELECT DISTINCT 'network' AS column_name, network AS value FROM {RAW_LOGS_SQL} a
UNION ALL SELECT DISTINCT 'operator', operator FROM {RAW_LOGS_SQL} b
UNION ALL SELECT DISTINCT 'activity', activity FROM {RAW_LOGS_SQL} c
"""

DISTINCT_COUNTS_SQL = f"""
SELECT 'network' AS column_name, COUNT(DISTINCT network) + MAX(CASE WHEN network IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM {RAW_LOGS_SQL} a
UNION ALL SELECT 'operator', COUNT(DISTINCT operator) + MAX(CASE WHEN operator IS NULL THEN 1 ELSE 0 END) FROM {RAW_LOGS_SQL} b
UNION ALL SELECT 'activity', COUNT(DISTINCT activity) + MAX(CASE WHEN activity IS NULL THEN 1 ELSE 0 END) FROM {RAW_LOGS_SQL} c
UNION ALL SELECT 'description', COUNT(DISTINCT description) + MAX(CASE WHEN description IS NULL THEN 1 ELSE 0 END) FROM {RAW_LOGS_SQL} d
"""

DESCRIBE_BASIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({number_rule_sql(c)}) AS mean, "
    f"STDDEV_SAMP({number_rule_sql(c)}) AS stddev, MIN({c}) AS min, MAX({c}) AS max FROM {RAW_LOGS_SQL} t"
    for c in LOG_TEXT_COLUMNS
)

DATA_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"COUNT(*) FILTER (WHERE {c} = 'empty_values') AS token_rows, COUNT(*) FILTER (WHERE {c} = '') AS empty_rows, "
    f"COUNT(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '{_WS_RE2}+')) AS blank_rows, "
    + (f"COUNT(*) FILTER (WHERE {c} <> 'empty_values' AND NOT regexp_full_match({c}, '{_WS_RE2}*') "
       f"AND ({number_rule_sql(c)}) IS NULL)" if c in MEASURE_COLUMNS else "CAST(NULL AS BIGINT)")
    + " AS bad_number_rows, (SELECT COUNT(*) FROM mobile_logs) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM mobile_logs) d)"
    f" AS repeated_rows FROM mobile_logs"
    for c in LOG_TEXT_COLUMNS
)

POSTAL_CODE_DAMAGE_SQL = f"""
WITH c AS (
  SELECT postal_code AS v, CASE
    WHEN postal_code IS NULL OR postal_code = 'empty_values' THEN 'missing'
    WHEN regexp_full_match(postal_code, '{_WS_RE2}*') THEN 'blank'
    WHEN regexp_full_match(postal_code, '[0-9]{{5}}') THEN 'valid'
    WHEN regexp_full_match(postal_code, '[0-9]{{1,4}}') THEN 'lost_zero'
    WHEN regexp_full_match(postal_code, '[0-9]{{1,5}}\\.0') THEN 'float_text'
    WHEN lower(postal_code) = 'nan' THEN 'nan'
    ELSE 'other' END AS class
  FROM mobile_logs)
SELECT class, COUNT(*) AS rows,
       COUNT(DISTINCT v) + MAX(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS distinct_values
FROM c GROUP BY class
"""

NETWORK_MIX_SQL = f"""
SELECT operator, network, COUNT(*) AS rows,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY operator) AS share
FROM {RAW_LOGS_SQL} l GROUP BY operator, network
"""

ACTIVITY_SIGNAL_SQL = f"""
WITH m AS (
  SELECT activity,
         CASE WHEN isfinite(s) THEN s END AS s, CASE WHEN isfinite(p) THEN p END AS p
  FROM (SELECT activity, {number_rule_sql('signal')} AS s, {number_rule_sql('precission')} AS p
        FROM {RAW_LOGS_SQL} l) x)
SELECT activity, COUNT(*) AS rows, COUNT(s) AS signal_rows, AVG(s) AS avg_signal,
       COUNT(p) AS precision_rows, AVG(p) AS avg_precision
FROM m GROUP BY activity
"""

PREVIEW_HEAD_SQL = "SELECT * FROM mobile_logs ORDER BY log_id LIMIT 10"


def row_count(logs: DataFrame) -> DataFrame:
    """Number of rows, repeats included (one partial count per task)."""
    return logs.agg(F.count(F.lit(1)).alias("rows"))


def run_log_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_count(read_table(spark, data_dir, "mobile_logs"))


LOG_ROW_COUNT_SQL = "SELECT COUNT(*) AS rows FROM mobile_logs"
