"""Removing byte strings that occur more than once anywhere in a corpus.

A string counts as repeated from ``LENGTH`` bytes on. Sorting every suffix would
need many times the corpus on disk, so only some positions are named and compared,
at growing lengths, and whatever is unique at one length is dropped before the
next. Each window of LENGTH bytes is tied to the position in it whose following
CORE bytes have the smallest hash. Equal windows have theirs at the same place,
so it is enough to compare windows tied to equal positions: first by those CORE
bytes, then in blocks of neighbouring windows, and byte by byte only at the edges
of a repeat.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellscope.llm.common import WorkTables
from cellscope.llm.text_hashes import KeySieve, PartHasher, mixed, text_chunks
from cellscope.session import ship_package
from cellscope.sources.tables import read_table

LENGTH = 400
REACH = 256
CORE = LENGTH - REACH + 1
BLOCK = 32


def tied_windows(hasher: PartHasher, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions that windows are tied to: ``place, core hash, first window, last window, text number``."""
    hasher.load(data)
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none.view(np.uint64), none, none, none
    at = np.arange(len(data) - CORE + 1)
    cores = hasher.parts(at, at + CORE)
    bits = np.uint64(len(data).bit_length())
    least = (cores >> bits << bits) | at.astype(np.uint64)
    width = 1
    while width < REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    whole = np.zeros(len(least) + 1, np.int64)
    for first, last in zip(starts[:-1], starts[1:] - LENGTH + 1, strict=True):
        if last > first:
            whole[first] += 1
            whole[last] -= 1
    windows = np.flatnonzero(np.cumsum(whole[:-1]))
    if not len(windows):
        return none, none.view(np.uint64), none, none, none
    places = (least[windows] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    first, last = windows[new], windows[np.concatenate([new[1:] - 1, [len(windows) - 1]])]
    return places[new], cores[places[new]], first, last, np.searchsorted(starts, first, "right") - 1


def _blocks(places, first, last):
    """Cut each place's windows into blocks that start at fixed distances from it: ``index, low, high, top``."""
    near, far = (places - last) // BLOCK, (places - first) // BLOCK
    n = far - near + 1
    index = np.repeat(np.arange(len(places)), n)
    block = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + near[index]
    top = places[index] - BLOCK * block
    return index, np.maximum(first[index], top - BLOCK + 1), np.minimum(last[index], top), top


def _repeated_here(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice in the array, and which stand for their first occurrence."""
    _, first, back, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(keys), bool)
    leads[first] = True
    return n[back] > 1, leads


def _runs(text: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs of windows that follow each other in the same text."""
    order = np.argsort(low, kind="stable")
    text, low, high = text[order], low[order], high[order]
    new = np.flatnonzero(np.concatenate([[True], (low[1:] > high[:-1] + 1) | (text[1:] != text[:-1])])[:len(low)])
    return text[new], low[new], high[np.concatenate([new[1:] - 1, [len(low) - 1]])[:len(new)]]


def _cores(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PartHasher()
        for batch in batches:
            for _, data, starts in text_chunks(batch.column(1)):
                keys, n = np.unique(tied_windows(hasher, data, starts)[1], return_counts=True)
                yield pa.record_batch({"core": keys.view(np.int64), "n": n})

    return docs.mapInArrow(find, "core long, n long").groupBy("core").agg(F.sum("n").alias("n")).where("n > 1")


def _block_rows(docs: DataFrame, repeated: KeySieve) -> DataFrame:
    """Blocks of windows near repeated cores.

    ``common`` names the bytes that all windows of the block share, ``whole`` those
    that they cover together within the text. Of blocks met twice in one stretch only
    the first is listed, as ``sure``; where they all are is told by rows without names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, repeated = PartHasher(), shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, data, starts in text_chunks(batch.column(1)):
                places, cores, first, last, text = tied_windows(hasher, data, starts)
                keep = repeated.holds(cores)
                index, low, high, top = _blocks(places[keep], first[keep], last[keep])
                text = text[keep][index]
                common = hasher.parts(top, top - BLOCK + 1 + LENGTH)
                begin = np.maximum(top - BLOCK + 1, starts[text])
                end = np.minimum(top + LENGTH, starts[text + 1])
                cut = (begin - top + BLOCK) * (2 * LENGTH) + end - top
                whole = mixed(hasher.parts(begin, end) + cut.astype(np.uint64))
                sure, leads = _repeated_here(whole)
                yield _with_runs(ids[at + text], text, low, high, starts, sure, leads, common=common, whole=whole)

    return docs.mapInArrow(find, "text_id long, low long, high long, sure boolean, common long, whole long")


def _with_runs(ids, text, low, high, starts, sure, leads, **names) -> pa.RecordBatch:
    """Rows to compare with other stretches, and the runs of those that are sure already."""
    id_of = dict(zip(text.tolist(), ids.tolist(), strict=True))
    in_text, first, last = _runs(text[sure], low[sure], high[sure])
    known = np.fromiter((id_of[t] for t in in_text.tolist()), np.int64, len(in_text))
    columns = {
        "text_id": np.concatenate([ids[leads], known]),
        "low": np.concatenate([(low - starts[text])[leads], first - starts[in_text]]),
        "high": np.concatenate([(high - starts[text])[leads], last - starts[in_text]]),
        "sure": np.concatenate([sure[leads], np.ones(len(known), bool)])}
    for name, values in names.items():
        columns[name] = pa.concat_arrays([pa.array(values[leads].view(np.int64)), pa.nulls(len(known), pa.int64())])
    return pa.record_batch(columns)


def _single_windows(docs: DataFrame, repeated: KeySieve, open_blocks: KeySieve) -> DataFrame:
    """Single windows of the blocks that are repeated in part, listed like blocks and named by ``bytes``."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((repeated, open_blocks))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (repeated, open_blocks) = PartHasher(), shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, data, starts in text_chunks(batch.column(1)):
                places, cores, first, last, text = tied_windows(hasher, data, starts)
                keep = repeated.holds(cores)
                index, low, high, top = _blocks(places[keep], first[keep], last[keep])
                keep_block = open_blocks.holds(hasher.parts(top, top - BLOCK + 1 + LENGTH))
                low, high, text = low[keep_block], high[keep_block], text[keep][index[keep_block]]
                n = high - low + 1
                windows = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
                text = np.repeat(text, n)
                found = hasher.parts(windows, windows + LENGTH)
                sure, leads = _repeated_here(found)
                yield _with_runs(ids[at + text], text, windows, windows, starts, sure, leads, bytes=found)

    return docs.mapInArrow(find, "text_id long, low long, high long, sure boolean, bytes long")


def repeated_windows(docs: DataFrame, work: WorkTables) -> DataFrame:
    """Runs of window starts whose LENGTH bytes also start elsewhere: ``text_id, runs`` of ``low, high``."""
    repeated = KeySieve(_cores(docs), "core")
    blocks = work.keep(_block_rows(docs, repeated), "blocks")
    same, near = W.partitionBy("common", "whole"), W.partitionBy("common")
    judged = blocks.where("common is not null").repartition("common").withColumn("found", F.col("sure") | (F.count("*").over(same) > 1))
    judged = judged.withColumns({"n": F.count("*").over(near), "all_found": F.min("found").over(near)}).where("found or n > 1")
    judged = work.keep(judged.select("text_id", "low", "high", "common", "found", "all_found"), "judged")
    open_blocks = KeySieve(judged.where("not all_found").select("common"), "common")
    singles = work.keep(_single_windows(docs, repeated, open_blocks), "singles")
    twice = singles.where("bytes is not null").withColumn("n", F.count("*").over(W.partitionBy("bytes"))).where("n > 1")
    found = [blocks.where("common is null"), judged.where("found"), singles.where("bytes is null"), twice]
    found = [rows.select("text_id", F.struct("low", "high").alias("run")) for rows in found]
    runs = found[0].union(found[1]).union(found[2]).union(found[3]).groupBy("text_id").agg(F.sort_array(F.collect_set("run")).alias("runs"))
    runs = work.keep(runs, "runs")
    work.drop("blocks", "judged", "singles")
    return runs


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of LENGTH bytes that also starts anywhere else.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, with
    ``with_text``, ``kept`` (the remaining bytes), one row per input row. Texts are
    judged as they came in, as UTF-8 bytes; matches never cross texts, but may
    overlap each other. A repeated row is a repeat like any other. NULL texts count
    as empty, other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "repeats")
    texts = docs.select(F.xxhash64("text").alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_windows(texts, work)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data, kept, end, removed, spans = text.as_buffer().to_pybytes() if text.is_valid else b"", [], 0, 0, 0
                for run in found.as_py() or ():
                    start, stop = run["low"], run["high"] + LENGTH
                    if start > end or not spans:
                        kept.append(data[end:start])
                        spans += 1
                        end = start
                    removed += max(stop - end, 0)
                    end = max(stop, end)
                kept = b"".join([*kept, data[end:]])
                rows.append((len(data), removed, spans, sha256(kept).hexdigest(), kept if with_text else None))
            names, kinds = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"), (pa.int64(),) * 3 + (pa.string(), pa.binary())
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch({"doc_id": batch.column(0)} | {n: pa.array(c, t) for n, t, c in zip(names, kinds, columns, strict=True)})

    joined = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_id")).join(runs, "text_id", "left")
    result = joined.select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return result if with_text else result.drop("kept")


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the ``documents`` table's texts without strings of 400 bytes that occur twice."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
