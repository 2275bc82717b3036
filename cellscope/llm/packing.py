"""Packing tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a shorter first
one. Pieces are packed best-fit decreasing in partitions. A dual-feasible lower
bound tells how many sequences a partition needs at least; partitions that use
more put their half-empty sequences' pieces together and pack those anew, until
the bounds are met or another round gains nothing.
"""

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellscope.llm.common import WorkTables, returning_memory
from cellscope.session import ship_package
from cellscope.sources.tables import read_table

# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_SPACE = re.compile(r"\s\s\s")
PLAIN_WORD = r"^ ?[^\pZ\x00-\x20\x{85}]+$"  # no white space, apart from a leading space
TOGETHER = 8_000_000
PIECES = "piece int, start long, length long, ids_crc32 long, ids binary"


def _byte_of_character() -> dict[str, int]:
    """Bytes that the characters of a byte-level vocabulary stand for.

    Printable bytes stand for themselves; the others follow from code point 256.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids of whole texts by a byte-level BPE file, as little-endian 32-bit integers.

    Merges never cross a word's leading space or a line break, so each distinct word
    of many texts is encoded once. Texts that hold a special token go to the tokenizer
    itself, and those with longer runs of white space, whose splits look further, are
    encoded in one piece.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        byte = _byte_of_character()
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in self.tokenizer.get_vocab().items() if t not in special}
        self.merges = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.line_break = ranks[b"\n"]

    def _encode(self, text: str) -> bytes:
        return self.merges.encode_to_numpy(text).astype("<u4").tobytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of each word. Those without inner white space are encoded together, a line break between them."""
        plain = pc.match_substring_regex(words, PLAIN_WORD)
        lines, others = words.filter(plain), words.filter(pc.invert(plain))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines), "\n")
        ids = self.merges.encode_to_numpy(joined[0].as_py())
        breaks = np.flatnonzero(ids == self.line_break)
        ends = np.append(breaks - np.arange(len(breaks)), len(ids) - len(breaks))
        offsets = np.append(0, 4 * ends).astype(np.int32)
        data = ids[ids != self.line_break].astype("<u4")
        found = pa.Array.from_buffers(pa.binary(), len(lines), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        found = pa.concat_arrays([found, pa.array(map(self._encode, others.to_pylist()), pa.binary())])
        plain = plain.to_numpy(zero_copy_only=False)
        return found.take(pa.array(np.where(plain, np.cumsum(plain) - 1, len(lines) + np.cumsum(~plain) - 1)))

    def __call__(self, texts: list[str]) -> list[bytes]:
        out, split = [b""] * len(texts), []
        for i, text in enumerate(texts):
            if self.special.search(text):
                out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            elif "\0" in text or text[-2:].isspace() or LONG_SPACE.search(text):
                out[i] = self._encode(text)
            elif text:
                split.append(i)
        marked = pa.array([texts[i].replace(" ", "\0 ").replace("\n", "\0\n\0") for i in split], pa.string())
        lists = pc.split_pattern(marked, "\0")
        words = lists.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        offsets, data = np.frombuffer(ids.buffers()[1], np.int32), memoryview(ids.buffers()[2] or b"")
        starts = offsets[lists.offsets.to_numpy()].tolist() if split else []
        for i, start, stop in zip(split, starts, starts[1:]):
            out[i] = bytes(data[start:stop])
        return out


def _stretches(texts: list[str]) -> Iterator[slice]:
    """Consecutive texts of some ``TOGETHER`` characters; a longer text stands alone."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TOGETHER:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    yield slice(first, len(texts))


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, ``end_id`` after its last token.

    Returns ``row_id, doc_id, piece, start, length, ids_crc32, ids``; the first
    piece may be shorter. ``ids`` stays NULL unless ``with_ids`` is set.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenize, end = WordTokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in (b[part] for b in batches for part in _stretches(b["text"].fillna("").tolist())):
            out = []
            texts = tokenize(batch["text"].fillna("").tolist())
            for row_id, doc_id, ids in zip(batch["row_id"], batch["doc_id"], texts):
                ids += end
                total = len(ids) // 4
                start, stop = 0, (total - 1) % capacity + 1
                for piece in range(-(-total // capacity)):
                    part = ids[4 * start:4 * stop]
                    out.append((row_id, doc_id, piece, start, stop - start, zlib.crc32(part), part if with_ids else None))
                    start, stop = stop, stop + capacity
            columns = ["row_id", "doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(returning_memory(cut), "row_id long, doc_id long, " + PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first, each where it leaves the least room.

    Open sequences stand in one stack per remaining room; a bit mask finds the
    tightest stack that fits.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    stacks, rooms, opened = [[] for _ in range(capacity + 1)], 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = stacks[room].pop()
            if not stacks[room]:
                rooms ^= 1 << room
        else:
            room, at, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = at, capacity - room
        if left := room - size:
            stacks[left].append(at)
            rooms |= 1 << left
    return sequence, offset


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences that the pieces need, by dual-feasible functions.

    For each threshold t, pieces over ``capacity - t`` count as full sequences,
    those under t as nothing and the rest as their length.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    tokens = counts * np.arange(capacity + 1)
    n, total = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(tokens)])
    t = np.arange(capacity // 2 + 1)
    large = n[-1] - n[capacity - t + 1]
    rest = total[capacity - t + 1] - total[t]
    return int((large + -(-rest // capacity)).max())


def _pack(pieces: DataFrame, groups: int, capacity: int, salt: int) -> DataFrame:
    """Pack each of ``groups`` random partitions; ``open`` marks sequences that another round may repack."""
    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["row_id", "piece"], ignore_index=True)
        lengths = pdf["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        used = np.bincount(sequence, lengths)
        wasteful = len(used) > fewest_sequences(lengths, capacity)
        part = int(pdf["part"].iloc[0])
        return pdf[["row_id", "piece", "length"]].assign(
            sequence_id=(salt << 56) + (part << 28) + sequence, offset=offset,
            open=wasteful & (used < capacity)[sequence])

    part = F.pmod(F.xxhash64("row_id", "piece", F.lit(salt)), F.lit(groups))
    return pieces.select("row_id", "piece", "length", part.alias("part")).groupBy("part").applyInPandas(
        pack, "row_id long, piece int, length long, sequence_id long, offset long, open boolean")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 1024,
                   per_group: int = 200_000, most_rounds: int = 5, with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset`` and, with ``with_ids``, ``ids`` (little-endian 32-bit integers).
    NULL and empty texts are one piece of just ``end_id``. Repeated rows are packed
    each time, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "packing")
    pieces = work.keep(tokenize_pieces(docs, tokenizer_path, end_id, capacity, with_ids), "pieces")
    full = pieces.where(F.col("length") == capacity).select(
        "row_id", "piece", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest, placed = pieces.where(F.col("length") < capacity), [full]
    left, sequences = rest.count(), None
    for salt in range(most_rounds):
        packed = work.keep(_pack(rest, -(-left // per_group) or 1, capacity, salt), f"round-{salt}")
        placed.append(packed.where("not open").select("row_id", "piece", "sequence_id", "offset"))
        rest = packed.where("open")
        now = rest.agg(F.count("*").alias("left"), F.countDistinct("sequence_id").alias("sequences")).first()
        last = not now["left"] or left <= per_group or sequences is not None and now["sequences"] >= sequences
        if last or salt == most_rounds - 1:
            placed.append(rest.select("row_id", "piece", "sequence_id", "offset"))
            break
        left, sequences = now["left"], now["sequences"]
    places = placed[0]
    for more in placed[1:]:
        places = places.unionByName(more)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["ids"] * with_ids
    return pieces.join(places, ["row_id", "piece"]).select(*names)


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
