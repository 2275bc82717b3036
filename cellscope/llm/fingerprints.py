"""Document fingerprints by one-permutation MinHash.

Each five-word shingle of a text is hashed once. The top bits of the hash name a
bin, and every bin keeps its smallest hash. An empty bin borrows from a filled
one, picked by an order of the bins that is random but the same for all texts
(optimal densification), so equal bins stay as likely as the texts are alike.
Only the low bits are stored, and likeness is corrected for chance agreement.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellscope.llm.common import lower_ascii
from cellscope.sources.tables import read_table

WORDS = 5
BINS = 128
BIN_SHIFT = 57
LOW_BITS = 8
LOW_MASK = (1 << LOW_BITS) - 1


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: for each bin the low bits of the smallest shingle hash of column ``text``.

    Words are runs of anything but ASCII white space, A to Z lower-cased. A text
    of fewer than five words is one shingle; a text without words gets an empty
    array.
    """
    words = F.array_remove(F.split(lower_ascii(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    df = df.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    word = F.col(name)
    whole = F.slice(F.array(F.xxhash64(word)), 1, F.least(F.size(word), F.lit(1)))
    rolling = F.transform(F.slice(word, 1, F.greatest(F.size(word) - (WORDS - 1), F.lit(0))),
                          lambda w, i: F.xxhash64(w, *[F.get(word, i + k) for k in range(1, WORDS)]))
    df = df.withColumn(name, F.sort_array(F.when(F.size(word) < WORDS, whole).otherwise(rolling)))

    def bin_of(x):
        return F.shiftrightunsigned(x, BIN_SHIFT)

    ordered = F.col(name)
    df = df.withColumn(name, F.filter(ordered, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(ordered, i - 1)))))
    least, filled = F.col(name), f"{name}_bins"
    df = df.withColumn(filled, F.transform(name, bin_of))

    def value(j):
        borrowed = F.array_min(F.transform(least, lambda x: F.xxhash64(j, bin_of(x)).bitwiseAND(~LOW_MASK).bitwiseOR(
            x.bitwiseAND(LOW_MASK))))
        own = F.array_position(F.col(filled), j).cast("int")
        return F.when(own > 0, F.get(least, own - 1)).otherwise(borrowed).bitwiseAND(LOW_MASK).cast("short")

    bins = F.when(F.size(least) > 0, F.array(*[F.lit(j).cast("long") for j in range(BINS)])).otherwise(
        F.array().cast("array<bigint>"))
    return df.withColumn(name, F.transform(bins, value)).drop(filled)


def packed(fingerprint: Column) -> Column:
    """A fingerprint as text: two hex digits a bin."""
    digits = F.array(*[F.lit(f"{v:02x}") for v in range(LOW_MASK + 1)])
    return F.array_join(F.transform(fingerprint, lambda v: F.get(digits, v.cast("int"))), "")


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard likeness of two fingerprinted texts, 0 to 1.

    Two texts without words are alike; one without words is unlike any other.
    """
    same = F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda x: x)) / BINS
    chance = 1 / (LOW_MASK + 1)
    return (F.when(left == right, 1.0).when((F.size(left) == 0) | (F.size(right) == 0), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance))))


def with_next_row(df: DataFrame, key: str, columns: list[str], ties: str) -> DataFrame:
    """Add ``next_<column>`` from the row with the next ``key``; the last row gets the first one's.

    Rows are dealt to key ranges that start at existing keys. The first rows of a
    range also go to the end of the range before, so each range finds all its
    neighbours by itself. NULL keys come first and equal keys follow ``ties``.
    """
    spark = df.sparkSession
    df = df.withColumn("order__", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = [i / ranges for i in range(ranges)]
    found = df.agg(F.percentile_approx("order__", parts, 100 * ranges), F.min("order__")).first()
    starts = sorted({*(found[0] or []), found[1] if found[1] is not None else 0})

    # Two short searches instead of one long: first the block of starts, then the start in it.
    step = isqrt(len(starts)) + 1
    blocks = [starts[i:i + step] for i in range(0, len(starts), step)]

    def longs(values):
        return F.array(*[F.lit(v).cast("long") for v in values])

    block = F.size(F.filter(longs(b[0] for b in blocks), lambda s: s <= F.col("order__"))) - 1
    df = df.withColumn("block__", block)
    inside = F.get(F.array(*map(longs, blocks)), F.col("block__"))
    df = df.withColumn("range__", F.col("block__") * step + F.size(F.filter(inside, lambda s: s <= F.col("order__"))) - 1)
    is_start = F.array_contains(F.get(F.array(*map(longs, blocks)), F.col("block__")), F.col("order__"))
    before = F.pmod(F.col("range__") - 1, F.lit(len(starts)))
    dealt = F.when(is_start, F.array(F.struct(F.col("range__").alias("to"), F.lit(False).alias("guest")),
                                     F.struct(before.alias("to"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(F.col("range__").alias("to"), F.lit(False).alias("guest"))))
    df = df.withColumn("dealt__", F.explode(dealt))
    order = W.partitionBy("dealt__.to").orderBy("dealt__.guest", "order__", ties)
    df = df.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return df.where("not dealt__.guest").drop("order__", "block__", "range__", "dealt__")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited one: ``doc_id, n_chars, edited_sha256, fingerprint, ...``.

    The edited text ends in the start of the next document's text instead of its
    own last quarter. ``near_edited`` and ``near_next`` are the likeness of the
    text to its edited form and to the next text. NULL texts count as empty,
    repeated rows follow each other, other columns are ignored, and an empty table
    gives an empty result.
    """
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    df = with_next_row(with_fingerprint(df, "text", "fingerprint"), "doc_id", ["text", "fingerprint"], "text")
    df = df.withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substr("next_text", F.lit(1), cut))
    df = df.select("doc_id", "n_chars", edited.alias("edited"), "fingerprint", "next_fingerprint")
    df = with_fingerprint(df, "edited", "edited_fingerprint")
    return df.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), packed(F.col("fingerprint")).alias("fingerprint"),
        packed(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def run_fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table's texts and of their edited forms."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
