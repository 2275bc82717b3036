"""Quality of documents, judged by what their lines are.

A linear-chain conditional random field marks each line as content or boilerplate.
It weighs a line's own look (letters, symbols, capitals, repetition) against the
marks of its neighbours, and Viterbi decoding finds the best marks of a whole text
at once. A document stays if enough of it is content and it passes two plain rules.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.common import WorkTables
from cellscope.llm.text_hashes import SPACES, text_chunks
from cellscope.session import ship_package
from cellscope.sources.tables import read_table

LABELLED = 1000
PIECE_LINES = 16
SYMBOLS = b"#*$%&|<>"
KINDS = [bytes(range(ord("A"), ord("Z") + 1)), b"0123456789", SYMBOLS, b".,;:?", b"!\"'()+-/=@[\\]^_`{}~"]
FEATURES = len(KINDS) + 6


def _numbered(data: np.ndarray, kept: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A number for each piece of the bytes, the same for equal pieces; only the kept bytes count."""
    offsets = np.append((np.cumsum(kept) - kept)[begins], kept.sum()).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data[kept])])
    return pieces.dictionary_encode().indices.to_numpy().astype(np.int64)


def _in_repeated_windows(words: np.ndarray, texts: np.ndarray, size: int = 3) -> np.ndarray:
    """Which words stand in a window of three words that their text holds more than once."""
    marked = np.zeros(len(words), bool)
    if len(words) < size:
        return marked
    many = int(words.max()) + 1
    pairs = words[:-1] * many + words[1:]
    if many >= 1 << 21:  # three numbers of words no longer fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    at = np.flatnonzero(texts[:-2] == texts[2:])
    keys = (pairs[:-1] * many + words[2:])[at]
    # A stable sort leaves equal windows in the order of their texts.
    order = np.argsort(keys, kind="stable")
    same = (keys[order][1:] == keys[order][:-1]) & (texts[at][order][1:] == texts[at][order][:-1])
    twice = at[np.union1d(order[1:][same], order[:-1][same])]
    for i in range(size):
        marked[twice + i] = True
    return marked


class TextLines:
    """The lines of some texts, with what the rules and the model need to know about each."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        texts = len(starts) - 1
        inside, characters = ~np.isin(data, SPACES), (data & 0xC0) != 0x80
        begins = np.union1d(np.flatnonzero(data == 10) + 1, starts[:-1])
        self.begins = begins[begins < len(data)]
        self.text = np.searchsorted(starts, self.begins, "right") - 1

        before = np.concatenate([[False], inside[:-1]])[:len(data)]
        before[starts[:-1][starts[:-1] < len(data)]] = False
        word_begins = np.flatnonzero(inside & ~before)
        line = np.searchsorted(self.begins, word_begins, "right") - 1
        self.words = np.bincount(line, minlength=len(self.begins))
        repeated = _in_repeated_windows(_numbered(data, inside, word_begins), self.text[line])
        repeated = np.bincount(line[repeated], minlength=len(self.begins))

        keys = self.text * (len(self.begins) + 1) + _numbered(data, data != 10, self.begins)
        earlier = np.ones(len(keys), bool)
        earlier[np.unique(keys, return_index=True)[1]] = False
        earlier &= self.words > 0

        def by_line(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, self.begins, dtype=np.int64) if len(self.begins) else np.zeros(0, np.int64)

        self.characters = by_line(characters & inside)
        kinds = [by_line(np.isin(data, list(kind))) for kind in KINDS]
        all_words, all_characters = np.maximum(self.words, 1), np.maximum(self.characters, 1)
        self.features = np.column_stack([
            np.ones(len(self.begins)), np.log1p(self.words) / 4, np.minimum(self.characters / all_words, 50) / 10,
            repeated / all_words, earlier, self.words < 5, *[kind / all_characters for kind in kinds]])

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(self.text, values, texts).astype(np.int64)

        self.counts = {"n_words": by_text(self.words), "word_chars": by_text(self.characters),
                       "n_symbols": by_text(kinds[KINDS.index(SYMBOLS)]), "n_dup_lines": by_text(earlier),
                       "n_repeat_words": by_text(repeated)}


class LineModel:
    """A linear-chain conditional random field with two marks: 0 is boilerplate, 1 is content."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def marks(self, features: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """The most probable marks of the lines, each text by itself (Viterbi decoding)."""
        (stay0, up), (down, stay1) = self.moves.tolist()
        lead, ways, last = 0.0, [], None
        for gain, text in zip((features @ self.weights).tolist(), texts.tolist(), strict=True):
            if text != last:
                ways.append((lead > 0, lead > 0))  # whatever comes next, the text before ends at its best
                lead, last = gain, text
            else:
                ways.append((lead + down > stay0, lead + stay1 > up))
                lead = gain + max(up, lead + stay1) - max(stay0, lead + down)
        marks, mark = np.zeros(len(ways), bool), lead > 0
        for at in range(len(ways) - 1, -1, -1):
            marks[at] = mark
            mark = ways[at][mark]
        return marks


def trained_model(features: np.ndarray, lengths: np.ndarray, content: np.ndarray, steps: int = 200,
                  rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Fit the model to pieces of texts, (line, piece, feature), all lines of a piece marked alike.

    Without examples of both marks, every line counts as content.
    """
    if not len(content) or content.all() or not content.any():
        return LineModel(np.eye(features.shape[-1])[0], np.zeros((2, 2)))
    size, pieces, _ = features.shape
    real = np.arange(size)[:, None] < lengths
    linked = real[1:]
    scale = features[real].std(axis=0)
    scale[scale == 0] = 1
    features = features / scale
    seen = np.zeros((2, 2))
    seen[0, 0], seen[1, 1] = (linked & ~content).sum(), (linked & content).sum()
    params = np.zeros(features.shape[-1] + 4)
    mean, spread = np.zeros((2, len(params)))
    for step in range(1, steps + 1):
        weights, moves = params[:-4], params[-4:].reshape(2, 2)
        gains = np.zeros((size, pieces, 2))
        gains[..., 1] = features @ weights
        ahead, behind = np.zeros((2, size, pieces, 2))
        ahead[0] = gains[0]
        for t in range(1, size):
            ways = ahead[t - 1][:, :, None] + moves
            ahead[t] = np.where(linked[t - 1][:, None], np.logaddexp(ways[:, 0], ways[:, 1]) + gains[t], ahead[t - 1])
        for t in range(size - 2, -1, -1):
            ways = moves + (behind[t + 1] + gains[t + 1])[:, None, :]
            behind[t] = np.where(linked[t][:, None], np.logaddexp(ways[:, :, 0], ways[:, :, 1]), 0.0)
        total = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total) * real
        pairs = ahead[:-1, :, :, None] + moves + (behind[1:] + gains[1:])[:, :, None, :] - total[:, None, None]
        expected = (np.exp(np.where(linked[..., None, None], pairs, -np.inf))).sum(axis=(0, 1))
        slope = np.concatenate([np.einsum("tp,tpf->f", content * real - chance, features), (seen - expected).ravel()])
        slope = slope / real.sum() - decay * params
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        params = params + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(params[:-4] / scale, params[-4:].reshape(2, 2))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, starts in text_chunks(batch.column(2)):
            lines = TextLines(data, starts)
            used = np.flatnonzero(lines.words > 0)
            text = lines.text[used]
            place = np.arange(len(used)) - np.searchsorted(text, text)
            cuts = np.flatnonzero(place % PIECE_LINES == 0)
            rows = pa.array(first + text[cuts])
            offsets = pa.array(np.append(cuts, len(used)).astype(np.int32) * FEATURES)
            yield pa.record_batch({
                "doc_id": batch.column(0).take(rows), "quality": batch.column(1).take(rows), "piece": place[cuts] // PIECE_LINES,
                "lines": pa.ListArray.from_arrays(offsets, pa.array(lines.features[used].ravel()))})


def line_model(docs: DataFrame, labels: DataFrame, sample: int = LABELLED) -> LineModel:
    """Learn the marks from ``labels`` (``doc_id, quality``): lines of a good document are content, others boilerplate.

    At most ``sample`` documents and as many pieces of 16 lines of each quality are used.
    """
    chance = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null")
    some = known.where("quality = 1").orderBy(chance, "doc_id").limit(sample).union(
        known.where("quality = 0").orderBy(chance, "doc_id").limit(sample)).dropDuplicates(["doc_id"]).select("doc_id", "quality")
    texts = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    work = WorkTables(docs.sparkSession, "line-model")
    pieces = work.keep(texts.mapInArrow(_pieces, f"{_id_field(docs)}, quality int, piece long, lines array<double>"), "pieces")
    order = [F.xxhash64("doc_id", "piece"), F.col("doc_id"), F.col("piece")]
    rows = [row for quality in (0, 1) for row in
            pieces.where(F.col("quality") == quality).orderBy(*order).limit(sample).select("quality", "lines").collect()]
    features = np.zeros((PIECE_LINES, len(rows), FEATURES))
    lengths = np.array([len(row["lines"]) // FEATURES for row in rows])
    for at, row in enumerate(rows):
        features[:lengths[at], at] = np.reshape(row["lines"], (-1, FEATURES))
    return trained_model(features, lengths, np.array([row["quality"] == 1 for row in rows]))


def _id_field(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def _judge(model: LineModel) -> Callable:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in text_chunks(batch.column(1)):
                lines = TextLines(data, starts)
                used = lines.words > 0
                content = np.zeros(len(used), bool)
                content[used] = model.marks(lines.features[used], lines.text[used])
                size = np.bincount(lines.text, content * lines.characters, len(starts) - 1)
                ends = np.append(lines.begins[1:], len(data))
                bytes_kept = np.repeat(content, ends - lines.begins)
                offsets = np.concatenate([[0], np.cumsum(bytes_kept)])[starts].astype(np.int64)
                texts = pa.Array.from_buffers(pa.large_string(), len(starts) - 1,
                                              [None, pa.py_buffer(offsets), pa.py_buffer(data[bytes_kept])])
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(first, len(starts) - 1), **lines.counts,
                    "content_share": size / np.maximum(lines.counts["word_chars"], 1), "content": texts.cast(pa.string())})

    return judge


def judge_documents(docs: DataFrame, model: LineModel, least_content: float = 0.5, least_words: int = 50,
                    most_repeated: int = 50) -> DataFrame:
    """Judge each text: ``doc_id``, its counts, ``base_failed, content_share, kept`` and ``content``.

    ``content`` is the text without its boilerplate lines, and ``content_share`` their
    share of the characters in words. A document fails the plain rules if it has under
    ``least_words`` words, or if over ``most_repeated`` percent of them stand in windows
    of three words that recur in the text. It is kept if it passes these and its share is
    at least ``least_content``. Words are runs of anything but ASCII white space.

    NULL counts as an empty text, which fails. Repeated rows are judged alike, each
    for itself, and further columns are ignored. A text is read whole by one task,
    which takes about forty times its size in memory.
    """
    ship_package(docs.sparkSession)
    judged = docs.select("doc_id", "text").mapInArrow(_judge(model), (
        f"{_id_field(docs)}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "content_share double, content string"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= least_content))


def run_judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on each of ``documents``, by a model learned from ``labels``."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents")
    return judge_documents(docs, line_model(docs, read_table(spark, data_dir, "labels"))).drop("content")
