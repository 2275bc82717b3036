"""Mixing text sources to target weights.

Every document gets a random key from a hash. Within a source the documents are
taken in key order until the source's budget of words is met exactly; a source
whose budget exceeds its size is taken whole first, and then again from the
start. Prefix sums are distributed: sums per key range first, then a running sum
inside each range, so no source is ever sorted in one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellscope.llm.common import WorkTables, count_words
from cellscope.sources.tables import read_table

WEIGHTS = (3, 1, 2)
KEY_RANGES = 1024


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """Word budget of each source: ``source, source_size, target``.

    Sources in code-point order (NULL last) take the weights in turn and split
    ``share`` times all words by weight. No source gets over ``most_repeats``
    times its size; what it can't use goes to the others by weight. The sources
    that reach their limit are those with the lowest limit per weight, so one
    pass in that order finds the final split.
    """
    listed = W.orderBy(F.col("source").asc_nulls_last())
    order = W.orderBy("per_weight", F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    after = order.rowsBetween(W.currentRow, W.unboundedFollowing)
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(listed) - 1) % len(weights)]
    df = sizes.withColumn("weight", turn.cast("double")).withColumn("most", most_repeats * F.col("source_size"))
    df = df.withColumn("per_weight", F.col("most") / F.col("weight"))
    rest = share * F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    df = df.withColumn("level", rest / F.sum("weight").over(after))
    free = F.max(F.when(F.col("level") <= F.col("per_weight"), F.col("level"))).over(W.partitionBy())
    target = F.least(F.col("most"), F.coalesce(free, F.lit(float("inf"))) * F.col("weight"))
    return df.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, seed: int = 42, **options) -> DataFrame:
    """Words that the mix takes of every document, repeats counted.

    Returns ``doc_id, source, size, source_size, target, taken``, one row per
    input row; ``options`` go to ``source_targets``. A source's taken words sum to
    its target, rounded; the document at the cut is taken in part. NULL sources
    form one source, NULL and empty texts have size 0, repeated rows count each
    time, and an empty table gives an empty result. Reruns give the same mix.
    """
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = WorkTables(docs.sparkSession, "mixing").keep(
        sized.withColumns({"key": key, "range": F.pmod(F.shiftright(key, 32), F.lit(KEY_RANGES))}), "sizes")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), **options)
    earlier = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    ranges = ranges.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("in_source"), F.col("range").alias("in_range"), "range_start", "source_size", "target")

    joined = sized.join(ranges, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("range") == F.col("in_range")))
    inside = W.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    part = F.least(F.col("size"), F.greatest(F.lit(0), budget - whole * F.col("source_size") - start))
    return joined.select("doc_id", "source", "size", "source_size", "target",
                         (whole * F.col("size") + part).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 42, **options) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: a document appears as often as it is taken.

    The document at a source's cut is kept whole if at least half of it fits.
    Documents without words cost nothing and appear once.
    """
    takes = mix_sources(docs, seed, **options)
    times = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(1)
    takes = takes.groupBy(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"), F.col("size").alias("taken_size")).agg(
        F.sum(times).alias("times"), F.count("*").alias("rows"))
    # As one struct, the documents' columns can't clash with those of the mix.
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    same = (F.col("doc.doc_id").eqNullSafe(F.col("taken_id")) & F.col("doc.source").eqNullSafe(F.col("taken_source"))
            & (count_words(F.col("doc.text")) == F.col("taken_size")))
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("times") / F.col("rows")))).alias("copy")
    return rows.join(takes, same).where("times > 0").select("doc", copies).select("doc.*")


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when its sources are mixed 3 : 1 : 2 to 150% of all words."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
