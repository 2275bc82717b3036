"""Approximate KPIs for very large streams: distinct counts, quantiles, heavy hitters.

Each runs in one pass with mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna summary behind ``percentile_approx``), so a hot operator
costs one small sketch per task instead of a shuffle of its rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.numbers import finite_or_null
from cellscope.operators.kpis import clean_stream


def approx_distinct_postal_per_operator(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct postal codes per operator, with the exact row count."""
    return clean.groupBy("operator").agg(
        F.approx_count_distinct("postal_code", rsd).alias("postal_codes"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_signal_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of finite signals per operator."""
    sig = finite_or_null(F.col("signal").cast("double"))
    vals = clean.select("operator", sig.alias("s")).filter(F.col("s").isNotNull())
    agg = vals.groupBy("operator").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("s", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select("operator", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p95"))


def heavy_postal_codes(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Postal codes holding at least ``share`` of all rows, with their row counts.

    Counting per code is itself a map-side-combined aggregate, so the counts
    are exact at no extra cost; the total comes in as a scalar subquery.
    """
    counts = clean.groupBy("postal_code").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = clean.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("rows_estimate") >= F.lit(share) * total)


def run_approx_distinct_postal_per_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_postal_per_operator(clean_stream(spark, data_dir))


def run_approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_signal_quantiles(clean_stream(spark, data_dir))


def run_approx_top_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_postal_codes(clean_stream(spark, data_dir))
