"""Removing lines that a corpus has had before, even with a few characters edited.

A line is cut into one segment more than the edits allowed, so one segment stays
whole. With so many edits before it as there are segments before it, it can only
have moved a little, and so a line looks up the few substrings that may be another
line's segment. A long substring is looked up by the smallest hash of its pieces,
which most of the moved substrings share. Only lines that meet somewhere are
compared, first with the earliest line they meet, by banded edit distance. The edits
allowed grow with the root of a line's length, which keeps the number of lookups in
proportion to the text.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.common import WorkTables, returning_memory, with_hits
from cellscope.llm.text_hashes import KeySieve, PartHasher, characters, mixed, text_chunks
from cellscope.session import ship_package
from cellscope.sources.tables import read_table

COUNTED = "etaonis "
PIECE = 16
CHUNK_BYTES = 1 << 17
STARS = 2


def allowed_edits(length: Column, edits: int | None = None) -> Column:
    """Edits by which a line may differ from one of that length: ``edits``, or half the root of the length."""
    return F.lit(edits) if edits is not None else F.floor(F.sqrt(length) / 2).cast("int")


def _shapes(lengths: np.ndarray, edits: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ways to cut the lines that may be near each line and no longer: line, number of edits, size of the segments.

    Near lengths mostly share them.
    """
    def most(n: np.ndarray) -> np.ndarray:
        return np.full(len(n), edits) if edits is not None else np.floor(np.sqrt(n) / 2).astype(np.int64)

    allowed, last, found = most(lengths), np.full((2, len(lengths)), -1), []
    for shorter in range(int(allowed.max(initial=-1)) + 1):
        rows = np.flatnonzero((allowed >= shorter) & (lengths > shorter))
        own = most(lengths[rows] - shorter)
        size = np.maximum((lengths[rows] - shorter) // (own + 1), 1)
        shape = np.array([own, np.where(size < PIECE, size, size - size % 4)])
        new = (shape != last[:, rows]).any(axis=0)
        last[:, rows] = shape
        found.append([rows[new], *shape[:, new]])
    return tuple(np.concatenate([part[i] for part in found] or [np.zeros(0, np.int64)]) for i in range(3))


def _numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows that are repeated so many times: the row, and the number of the repetition."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def _least_pieces(hasher: PartHasher, begins: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash among ``counts`` pieces of 16 characters from each place on."""
    at = np.arange(max(length - PIECE + 1, 0))
    least, found, level = hasher.parts(at, at + PIECE), np.zeros(len(begins), np.uint64), np.log2(counts).astype(int)
    for power in range(int(level.max(initial=-1)) + 1):
        own = np.flatnonzero(level == power)
        found[own] = np.minimum(least[begins[own]], least[begins[own] + counts[own] - (1 << power)])
        least = np.minimum(least[:-(1 << power)], least[1 << power:])
    return found


def line_keys(lines: pa.Array, edits: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the lines, as (row, key) arrays; lines within the allowed edits share one."""
    hasher = PartHasher()
    for first, data, starts in text_chunks(lines, CHUNK_BYTES):
        codes, starts = characters(data, starts)
        hasher.load(codes)
        lengths = np.diff(starts)
        line, most, size = _shapes(lengths, edits)
        shape, segment = _numbered(most + 1)
        reach = np.minimum(segment, most[shape] - segment)
        # The first half is placed from the line's start, the rest from its end.
        begin = np.where(2 * segment <= most[shape], segment * size[shape],
                         lengths[line[shape]] - (most[shape] + 1 - segment) * size[shape])
        slot, move = _numbered(2 * reach + 1)
        begin = begin[slot] + move - reach[slot]
        long = size[shape[slot]]
        inside = (begin >= 0) & (begin + long <= lengths[line[shape[slot]]])
        slot, begin, long = slot[inside], begin[inside], long[inside]
        rows = line[shape[slot]]
        begin = begin + starts[rows]
        hashes = np.zeros(len(begin), np.uint64)
        short = long <= PIECE
        hashes[short] = hasher.parts(begin[short], begin[short] + long[short])
        hashes[~short] = _least_pieces(hasher, begin[~short], long[~short] - PIECE + 1, len(codes))
        place = mixed((most[shape[slot]] << 40 | segment[slot] << 20).astype(np.uint64) + long.astype(np.uint64))
        keys = mixed(hashes + place)
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (slot[1:] != slot[:-1])
        yield first + rows[new], keys[new]


def _keyed(edits: int | None, wanted: Broadcast | None = None) -> Callable:
    """Rows of an id and a line as rows of ``key`` and the id; only keys that may be wanted, if some are given."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, keys in line_keys(batch.column(1), edits):
                if wanted is not None:
                    held = wanted.value.holds(keys)
                    rows, keys = rows[held], keys[held]
                yield pa.record_batch({"key": keys.view(np.int64), "id": batch.column(0).take(pa.array(rows))})

    return returning_memory(scan)


def _with_wanted_keys(edits: int | None, wanted: Broadcast) -> Callable:
    """Those of the rows whose line, the second column, has a key that may be wanted."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [rows[wanted.value.holds(keys)] for rows, keys in line_keys(batch.column(1), edits)]
            yield batch.take(pa.array(np.unique(np.concatenate(held or [np.zeros(0, np.int64)])), pa.int64()))

    return returning_memory(scan)


def _letter_counts(line: Column) -> Column:
    """Counts of some letters, up to 255, a byte each; an edit changes at most two of them by one."""
    counts = [F.least(F.length(line) - F.length(F.replace(line, F.lit(c))), F.lit(255)).cast("long") for c in COUNTED]
    return sum((F.shiftleft(n, 8 * i) for i, n in enumerate(counts[1:], 1)), counts[0])


def _near_pairs(pairs: DataFrame, texts: DataFrame, edits: int | None) -> DataFrame:
    """Those of the pairs ``a, b`` whose lines differ by no more edits than allowed."""
    one, two = (texts.select(F.col("no").alias(x), F.struct("line", "letters").alias(f"of_{x}")) for x in "ab")
    most = allowed_edits(F.least(F.length("of_a.line"), F.length("of_b.line")), edits)
    apart = sum(F.abs(F.shiftrightunsigned("of_a.letters", 8 * i).bitwiseAND(255) - F.shiftrightunsigned("of_b.letters", 8 * i).bitwiseAND(255))
                for i in range(len(COUNTED)))
    close = (F.abs(F.length("of_a.line") - F.length("of_b.line")) <= most) & (apart <= 2 * most)
    distance = F.when(close, F.call_function("levenshtein", F.col("of_a.line"), F.col("of_b.line"), most))
    return pairs.join(one, "a").join(two, "b").where(distance >= 0).select("a", "b")


def _near_lines(lines: DataFrame, work: WorkTables, edits: int | None) -> DataFrame:
    """``line_id`` of the lines that differ by few edits from an earlier line that stays."""
    ship_package(lines.sparkSession)
    # Half of an id is enough to tell whether several lines have a key.
    keys = lines.select("line_id", "line").mapInArrow(_keyed(edits), "key long, id long")
    half = F.shiftright("id", 32).cast("int")
    met = work.keep(keys.groupBy("key").agg(F.min(half).alias("a"), F.max(half).alias("b")).where("a <> b").select("key"), "met")
    # Shared by all tasks: within each task's function, workers would hold it twice.
    wanted = lines.sparkSession.sparkContext.broadcast(KeySieve(met, "key"))
    rows = lines.select("line_id", "line", "place")
    open_lines = rows.mapInArrow(_with_wanted_keys(edits, wanted), rows.schema)
    texts = open_lines.groupBy("line_id").agg(F.min("line").alias("line"), F.min("place").alias("first"))
    texts = work.keep(texts.orderBy("first").select(
        F.monotonically_increasing_id().alias("no"), "line", "line_id", _letter_counts(F.col("line")).alias("letters")), "texts")

    members = texts.select("no", "line").mapInArrow(_keyed(edits, wanted), "key long, no long").join(met, "key")
    members, gone = work.keep(members, "members"), []
    # The earliest line under all its keys stays. Once its near lines are out, it has met all it could meet.
    for turn in range(STARS):
        earliest = members.groupBy("key").agg(F.min("no").alias("a"))
        stars = work.keep(members.join(earliest, "key").select("a", F.col("no").alias("b")).distinct(), f"stars-{turn}")
        stay = work.keep(stars.groupBy("b").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low = b and high = b").select(
            F.col("b").alias("no")), f"stay-{turn}")
        pairs = stars.where("a <> b").join(stay.toDF("a"), "a", "left_semi")
        gone.append(work.keep(_near_pairs(pairs, texts, edits).select(F.col("b").alias("no")).distinct(), f"gone-{turn}"))
        members = work.keep(members.join(stay.union(gone[-1]), "no", "left_anti"), f"members-{turn}")

    one, two = members.toDF("key", "a"), members.toDF("key", "b")
    pairs = one.join(two, "key").where("a < b").select("a", "b").distinct()
    near = work.keep(_near_pairs(pairs, texts, edits), "near")
    while not near.isEmpty():
        turn = len(gone)
        stay = near.select("a").distinct().join(near.select(F.col("b").alias("a")), "a", "left_anti")
        gone.append(work.keep(near.join(stay, "a", "left_semi").select(F.col("b").alias("no")).distinct(), f"gone-{turn}"))
        near = near.join(stay, "a", "left_anti").join(gone[-1].toDF("a"), "a", "left_anti").join(gone[-1].toDF("b"), "b", "left_anti")
        near = work.keep(near.select("a", "b"), f"near-{turn}")
    every = gone[0]
    for more in gone[1:]:
        every = every.union(more)
    return texts.join(every, "no", "left_semi").select("line_id")


def repeated_lines(docs: DataFrame, least_chars: int = 20, edits: int | None = None) -> DataFrame:
    """Lines that an earlier one equals or nearly equals: ``doc_id, text_id, dropped`` (line numbers from 0).

    Lines come in order of ``doc_id``, then of place. Lines under ``least_chars``
    characters go only if they are equal, blank lines never. ``text_id`` is a hash
    of the text.
    """
    work = WorkTables(docs.sparkSession, "line-dedup")
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.where(F.col("line").rlike(r"\S")).select(
        "doc_id", "text_id", F.struct("doc_id", "text_id", "place").alias("place"), "line", F.xxhash64("line").alias("line_id"))
    known = work.keep(lines.groupBy("line_id").agg(
        F.min("place").alias("first"), F.count("*").alias("n")), "lines")

    near = _near_lines(lines.where(F.length("line") >= least_chars), work, edits)
    repeated = known.join(near.withColumn("near", F.lit(True)), "line_id", "left").where("n > 1 or near")
    found = lines.select("line_id", "doc_id", "text_id", "place").join(repeated.select("line_id", "first", "near"), "line_id")
    late = found.where(F.col("near").isNotNull() | ~F.col("first").eqNullSafe(F.col("place")))
    return work.keep(late.groupBy("doc_id", "text_id").agg(F.collect_set("place.place").alias("dropped")), "repeated")


def without_repeated_lines(docs: DataFrame, least_chars: int = 20, edits: int | None = None) -> DataFrame:
    """The documents without lines that an earlier document or line has had.

    The first of several equal or nearly equal lines stays. Nearly equal lines differ
    by at most ``edits`` characters, by default more in longer lines. A document of which
    nothing is left is dropped; NULL, empty and blank texts stay as they are. Rows
    with the same ``doc_id`` and text count as one document. ``n_chars``, if there
    is one, follows the new text; other columns stay.
    """
    lines = repeated_lines(docs, least_chars, edits).select(
        F.col("doc_id").alias("in_doc"), F.col("text_id").alias("in_text"), F.col("dropped").alias("dropped_lines"))
    # Only texts that may have such lines are shuffled.
    columns = docs.columns
    docs = docs.select(F.struct(*columns).alias("doc"), F.xxhash64("doc_id", F.xxhash64("text")).alias("id"))
    docs = with_hits(docs, "id", lines.select(F.xxhash64("in_doc", "in_text").alias("id")), "id")
    same = F.col("doc.doc_id").eqNullSafe(F.col("in_doc")) & (F.xxhash64("doc.text") == F.col("in_text"))
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains(F.col("dropped_lines"), i)), "\n")
    joined = docs.where("hit").join(lines, same, "left").withColumn("kept", F.when(F.col("dropped_lines").isNotNull(), kept))
    joined = joined.where(F.col("dropped_lines").isNull() | F.col("kept").rlike(r"\S"))
    joined = joined.withColumn("doc", F.col("doc").withField("text", F.coalesce("kept", "doc.text")))
    if "n_chars" in columns:
        joined = joined.withColumn("doc", F.col("doc").withField("n_chars", F.coalesce(F.length("kept").cast("long"), "doc.n_chars")))
    return docs.where("not hit").select("doc.*").union(joined.select("doc.*"))


def run_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without lines that occurred before."""
    return without_repeated_lines(read_table(spark, data_dir, "documents"))
