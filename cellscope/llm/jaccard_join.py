"""Joining near-duplicate texts by the Jaccard similarity of their word shingles.

A text's shingles are put in one order that all texts share, the more common ones
last. Two similar texts share one of their first shingles, so an index of just
these finds every pair. Positions and sizes in the index rule out most pairs
unseen. The texts of an index list are compared with its first one before all others;
what they link shares its answers, and only pairs between different groups are
compared after that, a few of each text at a time. So a list of a thousand near
copies costs a thousand comparisons and not their square.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellscope.llm.common import WorkTables
from cellscope.llm.components import connected_components
from cellscope.llm.text_hashes import KeySieve, PartHasher, mixed, text_chunks, word_shingles
from cellscope.session import ship_package
from cellscope.sources.tables import read_table

COUNTED_AT_ONCE = 4_000_000
COMMON_FROM = 16


def set_key(shingles: np.ndarray) -> int | None:
    """Number that identifies a set of shingles; None for the empty set."""
    return int(mixed((shingles * (shingles | np.uint64(1))).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else None


def _repeated_shingles(docs: DataFrame) -> DataFrame:
    """Shingles that many texts share: ``shingle, n``. Those met once within a task's stretch are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = PartHasher(fold_case=True), [], 0

        def repeated():
            found, n = np.unique(np.concatenate(held), return_counts=True)
            again = n > 1
            return pa.record_batch({"shingle": found[again].view(np.int64), "n": n[again]})

        for batch in batches:
            for _, data, starts in text_chunks(batch.column(0)):
                held += word_shingles(hasher, data, starts)
                size += len(data) // 6
                if size > COUNTED_AT_ONCE:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()

    partial = docs.select("text").mapInArrow(count, "shingle long, n long")
    return partial.groupBy("shingle").agg(F.sum("n").alias("n"))


def _index_texts(docs: DataFrame, common: list[KeySieve]) -> DataFrame:
    """Each text's ``doc_id, n_shingles, text_set`` and its first shingles in the shared order.

    ``text_set`` identifies the set of shingles, NULL for none. A set's ``first``
    shingles are listed once per task, however often the text is repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, common, listed = PartHasher(fold_case=True), shared.value, set()
        for batch in batches:
            for at, data, starts in text_chunks(batch.column(1)):
                sizes, keys, firsts = [], [], []
                for own in word_shingles(hasher, data, starts):
                    n = len(own)
                    key = set_key(own)
                    first = None
                    if n and key not in listed:
                        listed.add(key)
                        order = np.argsort(sum(sieve.holds(own).astype(np.int8) for sieve in common), kind="stable")
                        first = own[order[:n - (4 * n + 4) // 5 + 1]].view(np.int64)
                    sizes.append(n)
                    keys.append(key)
                    firsts.append(first)
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(at, len(sizes)), "n_shingles": pa.array(sizes, pa.int64()),
                    "text_set": pa.array(keys, pa.int64()), "first": pa.array(firsts, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        index, "doc_id long, n_shingles long, text_set long, first array<long>")


def _whole_sets(docs: DataFrame, wanted: KeySieve) -> DataFrame:
    """Shingles of the sets in the sieve: ``text_set, items``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, wanted, given = PartHasher(fold_case=True), shared.value, set()
        for batch in batches:
            for _, data, starts in text_chunks(batch.column(0)):
                own = {set_key(x): x for x in word_shingles(hasher, data, starts) if len(x)}
                keys = np.fromiter(own, np.int64, len(own))
                keys = [k for k in keys[wanted.holds(keys.view(np.uint64))].tolist() if k not in given]
                given.update(keys)
                yield pa.record_batch({
                    "text_set": pa.array(keys, pa.int64()),
                    "items": pa.array([own[k].view(np.int64) for k in keys], pa.list_(pa.int64()))})

    found = docs.select("text").mapInArrow(collect, "text_set long, items array<long>")
    return found.groupBy("text_set").agg(F.first("items").alias("items"))


def _may_link(left: str, right: str) -> Column:
    """Whether sizes and places in the shared order leave room for enough common shingles."""
    n, m, i, j = (F.col(f"{side}.{name}") for name in ("n", "at") for side in (left, right))
    return 9 * (F.least(i, j) + F.least(n - i, m - j)) >= 4 * (n + m)


def _enough_met(met: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that met under enough of their first shingles to link.

    ``met`` has a row per shingle with the structs ``one`` and ``two``. What a set has
    past its first shingles is under 80% of it, so the rest must have been met.
    """
    swap = F.col("one.id") > F.col("two.id")
    low, high = F.when(swap, F.col("two")).otherwise(F.col("one")), F.when(swap, F.col("one")).otherwise(F.col("two"))
    pairs = met.select(low.alias("a"), high.alias("b")).groupBy("a.id", F.col("b.id").alias("other")).agg(
        F.count("*").alias("met"), F.min("a.n").alias("n"), F.min("b.n").alias("m"))
    largest = F.greatest("n", "m")
    return pairs.where(9 * (F.col("met") + F.floor((4 * largest + 4) / 5) - 1) >= 4 * (F.col("n") + F.col("m"))).select(
        F.col("id").alias("a"), F.col("other").alias("b"))


def _link_groups(pairs: DataFrame, links: DataFrame, groups: DataFrame, docs: DataFrame, work: WorkTables,
                 name: str) -> tuple[DataFrame, DataFrame]:
    """Compare the pairs ``a, b`` of sets that no group joins yet; return all links and groups then known.

    Two sets link if their intersection holds at least 80% of their union. In each
    turn a set is compared with four times as many others as before, then pairs
    that have come into one group are left out.
    """
    pairs = work.keep(pairs, f"{name}-pairs")
    wanted = KeySieve(pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")
    sets, turn = work.keep(_whole_sets(docs, wanted), f"{name}-sets"), 0
    while True:
        for side in ("a", "b"):
            own = groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
            pairs = pairs.join(own, side, "left").withColumn(f"group_{side}", F.coalesce(f"group_{side}", side))
        nth = F.row_number().over(W.partitionBy("b").orderBy("a"))
        pairs = work.keep(pairs.where("group_a <> group_b").select("a", "b", nth.alias("nth")), f"{name}-open-{turn}")
        if pairs.isEmpty():
            work.drop(f"{name}-sets")
            return links, groups
        now = pairs.where(F.col("nth") <= 4 ** turn).select("a", "b")
        both = now.join(sets.toDF("a", "in_a"), "a").join(sets.toDF("b", "in_b"), "b")
        shared = F.size(F.array_intersect("in_a", "in_b"))
        found = work.keep(both.where(9 * shared >= 4 * (F.size("in_a") + F.size("in_b"))).select("a", "b"), f"{name}-{turn}")
        if not found.isEmpty():
            links = links.union(found)
            groups = connected_components(links, work, f"{name}-groups-{turn}")
        pairs = pairs.where(F.col("nth") > 4 ** turn).select("a", "b")
        turn += 1


def near_duplicate_groups(docs: DataFrame, common_from: int = COMMON_FROM) -> DataFrame:
    """Group texts that links of 80% common five-word shingles connect: ``doc_id, n_shingles, component_id``.

    One row per input row. Words are runs of anything but ASCII white space, A to Z
    lower-cased; a text of fewer than five words is one shingle. ``component_id``
    is the smallest ``doc_id`` that links reach. NULL texts and texts without words
    have no shingles and stand alone, and so do no others: equal texts are always
    linked. Other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "jaccard-join")
    common = work.keep(_repeated_shingles(docs).where(F.col("n") >= common_from), "common")
    sieves = [KeySieve(common, "shingle")]
    sieves += [KeySieve(common.where(F.col("n") >= common_from * 4 ** i), "shingle", bits=24) for i in range(1, 6)]
    texts = work.keep(_index_texts(docs, sieves), "texts")

    # The index lists: every shingle's sets by size. Lists of one set can't link anything.
    entries = texts.where("first is not null").select(
        F.col("text_set").alias("id"), F.col("n_shingles").alias("n"), F.posexplode("first").alias("at", "shingle"))
    entry, order = F.struct("id", "n", "at"), W.partitionBy("shingle").orderBy("id", "n")
    lists = entries.select("shingle", entry.alias("own"), F.first(entry).over(order).alias("pivot"),
                           F.lag("id").over(order).alias("last"), F.lead("id").over(order).alias("next"))
    lists = work.keep(lists.where("last <> own.id or next <> own.id"), "lists")

    nothing = spark.createDataFrame([], "a long, b long")
    near = lists.where("pivot.id <> own.id").where(_may_link("own", "pivot"))
    links, groups = _link_groups(_enough_met(near.select(F.col("own").alias("one"), F.col("pivot").alias("two"))),
                                 nothing, nothing.toDF("node", "component"), docs, work, "near")

    # Only pairs between different groups can still add something.
    grouped = lists.select("shingle", "own", F.col("own.id").alias("node")).join(groups, "node", "left").select(
        "shingle", "own", F.coalesce("component", "node").alias("group"))
    whole = W.partitionBy("shingle")
    open_lists = work.keep(grouped.withColumns({"low": F.min("group").over(whole), "high": F.max("group").over(whole)})
                           .where("low < high").select("shingle", "own", "group"), "open-lists")
    left, right = open_lists.toDF("shingle", "one", "group_one"), open_lists.toDF("shingle", "two", "group_two")
    across = left.join(right, "shingle").where("group_one < group_two").where(_may_link("one", "two"))
    _, groups = _link_groups(_enough_met(across.select("one", "two")), links, groups, docs, work, "across")

    own = texts.select("doc_id", "n_shingles", F.col("text_set").alias("node")).join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("group"))
    first = own.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    return own.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group, that with the smallest ``doc_id``.

    Rows without a ``doc_id`` stay.
    """
    groups = near_duplicate_groups(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
