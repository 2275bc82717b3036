"""Robust mean: iterative three-sigma trimming of signals per operator.

Rounds are data-dependent, so the loop runs on the driver, but each round is
a distributed job over a compact table of (operator, value, count): signals
repeat heavily, so the table is far smaller than the rows, and a hot operator
is spread over its distinct values.  The kept set of an operator is always a
contiguous run of its sorted values, so the state between rounds is just a
[lo, hi] range per operator; that tiny state is checkpointed each round so
lineage stays short.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.numbers import finite_or_null
from cellscope.operators.kpis import clean_stream
from cellscope.session import ensure_checkpoint_dir


def _round_stats(values: DataFrame, bounds: DataFrame) -> DataFrame:
    """Count, mean and sample std of each operator's kept values, in one pass.

    Values are shifted by the midpoint of the operator's current range before
    summing, which keeps the sum of squares small enough for an accurate
    variance without a second pass.
    """
    kept = values.join(bounds.select("operator", "lo", "hi"), "operator").filter(
        (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
    ).withColumn("d", F.col("v") - (F.col("lo") + F.col("hi")) / 2)
    stats = kept.groupBy("operator", "lo", "hi").agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("d")).alias("s1"),
        F.sum(F.col("c") * F.col("d") * F.col("d")).alias("s2"),
    )
    n = F.col("n").cast("double")
    return kept, stats.select(
        "operator", "n",
        ((F.col("lo") + F.col("hi")) / 2 + F.col("s1") / n).alias("mean"),
        F.when(F.col("n") >= 2, F.sqrt(F.greatest(F.col("s2") - F.col("s1") * F.col("s1") / n, F.lit(0.0))
                                         / (n - 1))).alias("std"),
    )


def iterative_outlier_trim(clean: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """kept, removed, rounds, mean and std per operator after trimming to convergence."""
    ensure_checkpoint_dir(clean.sparkSession)
    sig = finite_or_null(F.col("signal").cast("double"))
    values = (
        clean.select("operator", sig.alias("v")).filter(F.col("v").isNotNull())
        .groupBy("operator", "v").agg(F.count(F.lit(1)).alias("c"))
        .checkpoint(eager=True)
    )
    bounds = values.groupBy("operator").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("c").alias("total"),
        F.lit(0).alias("rounds"),
    ).checkpoint(eager=True)

    while True:
        kept, stats = _round_stats(values, bounds)
        near = F.abs(F.col("v") - F.col("mean")) <= F.lit(sigmas) * F.col("std")
        step = kept.join(stats.select("operator", "mean", "std"), "operator").groupBy("operator").agg(
            F.sum(F.when(F.col("std").isNull() | near, F.lit(0)).otherwise(F.col("c"))).alias("removed_now"),
            F.min(F.when(F.col("std").isNull() | near, F.col("v"))).alias("new_lo"),
            F.max(F.when(F.col("std").isNull() | near, F.col("v"))).alias("new_hi"),
        )
        nxt = bounds.join(step, "operator", "left").select(
            "operator", "total",
            F.when(F.col("removed_now") > 0, F.col("new_lo")).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("removed_now") > 0, F.col("new_hi")).otherwise(F.col("hi")).alias("hi"),
            (F.col("rounds") + F.when(F.col("removed_now") > 0, 1).otherwise(0)).alias("rounds"),
            F.coalesce("removed_now", F.lit(0)).alias("removed_now"),
        ).checkpoint(eager=True)
        changed = nxt.filter(F.col("removed_now") > 0).isEmpty() is False
        bounds = nxt.drop("removed_now")
        if not changed:
            break

    _, stats = _round_stats(values, bounds)
    out = bounds.join(stats, "operator", "left")
    return out.select(
        "operator",
        F.coalesce("n", F.lit(0)).cast("long").alias("kept"),
        (F.col("total") - F.coalesce("n", F.lit(0))).cast("long").alias("removed"),
        F.col("rounds").cast("int").alias("rounds"),
        "mean", "std",
    )


def run_iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return iterative_outlier_trim(clean_stream(spark, data_dir))
