"""Hashes of parts of many texts at once, for operators that compare texts piecewise."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
SPACES = [9, 10, 11, 12, 13, 32]
WORDS = 5


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``size`` bytes: number of the first, their bytes, and where each starts.

    The starts end with the length of the bytes. A longer text stands alone; NULL
    counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pa.array(texts.fill_null(""), pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        starts = offsets[first:last + 1]
        yield first, data[starts[0]:starts[-1]], starts - starts[0]
        first = last


def characters(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 bytes, a number each, and where each text starts among them."""
    first = (data & 0xC0) != 0x80
    begins = np.flatnonzero(first)
    widths = np.diff(np.append(begins, len(data)))
    codes = data[begins].astype(np.uint64)
    for more in (1, 2, 3):
        at = np.flatnonzero(widths > more)
        codes[at] |= data[begins[at] + more].astype(np.uint64) << np.uint64(8 * more)
    return codes, np.concatenate([[0], np.cumsum(first)])[starts]


class PartHasher:
    """Hashes any parts of a string of bytes or 64-bit numbers after one pass over it."""

    def __init__(self, fold_case: bool = False):
        self.values = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
        if fold_case:
            self.values[ord("A"):ord("Z") + 1] = self.values[ord("a"):ord("z") + 1]
        self.powers = self.inverses = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(self.powers) <= len(data):
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
                steps = np.full(len(data) + len(data) // 4 + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        codes = self.values[data] if data.dtype == np.uint8 else mixed(data)
        np.cumsum(codes * self.powers[:len(data)], out=self.sums[1:])

    def parts(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:stop]`` for each pair."""
        return mixed((self.sums[stops] - self.sums[starts]) * self.inverses[starts])


def word_shingles(hasher: PartHasher, data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's five-word shingles; fewer words are one shingle."""
    hasher.load(data)
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~np.isin(data, SPACES)
    cut = starts[1:-1]
    # A text's first word starts anew even if the text before ends in a word.
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    inner = cut[(cut > 0) & (cut < len(data))]
    begins[inner] = inside[1:-1][inner]
    ends[inner - 1] = inside[1:-1][inner - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    words = hasher.parts(begins, ends)
    first = np.searchsorted(begins, starts)
    factors = mixed(np.arange(1, WORDS + 1, dtype=np.uint64))
    rolling = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for k, factor in enumerate(factors):
        rolling += words[k:k + len(rolling)] * factor
    rolling = mixed(rolling)
    found = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= WORDS:
            own = np.sort(rolling[a:b - WORDS + 1])
            found.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            found.append(mixed((words[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words[:0])
    return found


class KeySieve:
    """A bitmap of fixed size that holds 64-bit hashes: no false misses, some false finds.

    It costs the same at any amount of data, so it may go to every executor. Use it
    only where a false find costs work and not the result.
    """

    def __init__(self, keys: DataFrame, column: str, bits: int = 27):
        self.shift = np.uint64(64 - bits)
        place = F.shiftrightunsigned(column, 64 - bits)
        rows = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))).alias("word")).toArrow()
        self.words = np.zeros(1 << (bits - 6), np.uint64)
        self.words[rows["at"].to_numpy()] = rows["word"].to_numpy().astype(np.uint64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> self.shift
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
