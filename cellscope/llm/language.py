"""Language identification with character language models.

For every language an interpolated Kneser-Ney model gives each character's
probability after the two before it. The n-grams of all languages stand in
sorted arrays of 64-bit codes, so a whole batch of texts is scored by binary
search. A text gets the language with the lowest cross-entropy per character,
and is rejected if even that exceeds what texts of the language cost.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.common import return_memory
from cellscope.session import ship_package
from cellscope.sources.tables import read_table

UNKNOWN = "und"
HELD_OUT = (4, 2)
CHUNK_CHARS = 1 << 16
BITS = 21
SPACE = 32


def _letter_table() -> np.ndarray:
    """Lower-cased letter of each common code point; space for everything else."""
    table = np.full(0x3000, SPACE, np.uint64)
    for point in range(0x3000):
        low = chr(point).lower()
        if chr(point).isalpha() and len(low) == 1:
            table[point] = ord(low)
    return table


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Runs of texts of about CHUNK_CHARS characters; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _characters(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of the texts, each after two spaces, and where each text starts."""
    joined = "".join("  " + t for t in texts)
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    common = chars < len(table)
    chars[common] = table[chars[common]]
    lengths = np.fromiter((len(t) + 2 for t in texts), np.int64, len(texts))
    return chars, np.cumsum(lengths) - lengths


def _trigrams(chars: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of each character with the two before it, and which ones count.

    The two spaces before a text and runs of non-letters carry no information.
    """
    codes = chars.copy()
    codes[1:] |= chars[:-1] << np.uint64(BITS)
    codes[2:] |= chars[:-2] << np.uint64(2 * BITS)
    counts = np.ones(len(chars), bool)
    counts[1:] = (chars[1:] != SPACE) | (chars[:-1] != SPACE)
    counts[starts] = counts[starts + 1] = False
    return codes, counts


def count_trigrams(docs: DataFrame) -> DataFrame:
    """Occurrences of every character trigram by language: ``lang, code, n``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _letter_table()
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                texts = list(group["text"])
                for a, b in _chunks(texts):
                    codes, counts = _trigrams(*(x := _characters(texts[a:b], table)))
                    found, n = np.unique(codes[counts], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "code": found.astype(np.int64), "n": n})

    partial = docs.select("lang", "text").mapInPandas(count, "lang string, code long, n long")
    return partial.groupBy("lang", "code").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log probabilities of all languages' n-grams, as sorted code arrays with a column per language."""

    def __init__(self, counts: dict[str, dict[int, int]], discount: float = 0.75):
        self.langs = sorted(counts)
        self.limits = np.full(len(self.langs), np.inf)
        mask1, mask2 = (1 << BITS) - 1, (1 << 2 * BITS) - 1
        characters = {c & mask1 for found in counts.values() for c in found}
        trigrams = sorted({c for found in counts.values() for c in found})
        bigrams = sorted({c & mask2 for c in trigrams})
        contexts = sorted({c >> BITS for c in trigrams})
        first = sorted({c >> BITS for c in bigrams})
        self.codes = [np.array(x, np.uint64) for x in (trigrams, bigrams, sorted(characters), contexts, first)]
        tables = [np.zeros((len(x) + 1, len(self.langs)), np.float32) for x in self.codes]
        for k, lang in enumerate(self.langs):
            total, kinds = defaultdict(int), defaultdict(int)
            before2, before1 = defaultdict(int), defaultdict(int)
            for c, n in counts[lang].items():
                total[c >> BITS] += n
                kinds[c >> BITS] += 1
                before2[c & mask2] += 1
            total2, kinds2 = defaultdict(int), defaultdict(int)
            for c, n in before2.items():
                total2[c >> BITS] += n
                kinds2[c >> BITS] += 1
                before1[c & mask1] += 1
            pairs, unseen = sum(before1.values()), 1 / (len(characters) + 1)

            def p1(c, pairs=pairs, unseen=unseen, before1=before1):
                kept = max(before1.get(c, 0) - discount, 0) / pairs
                return kept + discount * len(before1) / pairs * unseen

            def rest(context, total, kinds):
                return discount * kinds[context] / total[context] if context in total else 1.0

            def p2(c, p1=p1, total2=total2, kinds2=kinds2, before2=before2):
                context = c >> BITS
                kept = max(before2.get(c, 0) - discount, 0) / total2[context] if context in total2 else 0
                return kept + rest(context, total2, kinds2) * p1(c & mask1)

            def p3(c, p2=p2, total=total, kinds=kinds, seen=counts[lang]):
                context = c >> BITS
                kept = max(seen.get(c, 0) - discount, 0) / total[context] if context in total else 0
                return kept + rest(context, total, kinds) * p2(c & mask2)

            for table, codes, value in (
                    (tables[0], trigrams, p3), (tables[1], bigrams, p2), (tables[2], sorted(characters), p1),
                    (tables[3], contexts, lambda c, t=total, m=kinds: rest(c, t, m)),
                    (tables[4], first, lambda c, t=total2, m=kinds2: rest(c, t, m))):
                table[:-1, k] = np.log([value(c) for c in codes])
            tables[2][-1, k] = np.log(p1(-1))
        self.tables = tables

    def _find(self, level: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each code in a level's table (the last row if it isn't there), and whether it is there."""
        known = self.codes[level]
        at = np.searchsorted(known, codes)
        there = known[np.minimum(at, len(known) - 1)] == codes
        return np.where(there, at, len(known)), there

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each trigram's last character, by language; unseen n-grams back off."""
        rows, there = self._find(0, codes)
        found = self.tables[0][rows]
        if len(missing := np.flatnonzero(~there)):
            code = codes[missing]
            pair = code & np.uint64((1 << 2 * BITS) - 1)
            found[missing] = self.tables[3][self._find(3, code >> np.uint64(BITS))[0]]
            rows, there = self._find(1, pair)
            found[missing] += self.tables[1][rows]
            if len(single := np.flatnonzero(~there)):
                found[missing[single]] += self.tables[4][self._find(4, pair[single] >> np.uint64(BITS))[0]]
                found[missing[single]] += self.tables[2][self._find(2, pair[single] & np.uint64((1 << BITS) - 1))[0]]
        return found

    def entropies(self, texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, and the characters that count."""
        chars, starts = _characters(texts, table)
        codes, counts = _trigrams(chars, starts)
        logs = self.log_probabilities(codes)
        logs[~counts] = 0
        n = np.maximum(np.add.reduceat(counts.astype(np.int64), starts), 1)
        return -np.add.reduceat(logs.astype(np.float64), starts) / n[:, None], n


def score_languages(docs: DataFrame, model: LanguageModel, steady_chars: int = 50) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, ``entropy`` and ``accepted`` in place of equally named columns.

    ``score`` is the language's posterior, with the evidence of at most
    ``steady_chars`` characters, as neighbouring characters tell much the same. Texts
    shorter than that are too short to be rejected.
    """
    added = ("lang_pred", "score", "entropy", "accepted")
    known = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        return_memory()
        model, table = shared.value, _letter_table()
        langs = np.array(model.langs, object)
        for texts, judged in batches:
            out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "entropy": np.nan, "accepted": False}, index=texts.index)
            at = np.flatnonzero(judged.to_numpy(bool)) if len(langs) else np.array([], int)
            chosen = list(texts.iloc[at])
            for a, b in _chunks(chosen):
                cost, n = model.entropies(chosen[a:b], table)
                best = cost.argmin(axis=1)
                least = cost.min(axis=1)
                odds = np.exp((least[:, None] - cost) * np.minimum(n, steady_chars)[:, None]).sum(axis=1)
                out.iloc[at[a:b]] = pd.DataFrame({
                    "lang_pred": langs[best], "score": 1 / odds, "entropy": least, "accepted": (least <= model.limits[best]) | (n < steady_chars)})
            yield out

    judge = F.pandas_udf(score, "lang_pred string, score double, entropy double, accepted boolean")
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    held = known.withColumn("judged__", judge(F.col("text"), has_letter))
    return held.select(*[held[c] for c in known.columns], *[F.col(f"judged__.{c}").alias(c) for c in added])


def train_language_model(labelled: DataFrame, most_docs: int = 2000, slack: float = 1.0) -> LanguageModel:
    """Learn every non-NULL ``lang`` of ``labelled`` (``doc_id, text, lang``).

    The model is fitted on a sample of about ``most_docs`` documents a language,
    chosen by hash, which is all of them for small languages. A language's limit
    is the highest cross-entropy among all but the worst thousandth of the
    sample's texts, plus ``slack`` nats, so that odd but real text passes.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    parts = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most_docs / n))])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.where(chance < parts[F.col("lang")])
    counts = defaultdict(dict)
    for row in count_trigrams(sample).toLocalIterator():
        counts[row["lang"]][row["code"]] = row["n"]
    model = LanguageModel(dict(counts))
    worst = score_languages(sample.select("text"), model).where("entropy is not null").groupBy("lang_pred").agg(
        F.percentile_approx("entropy", 0.999).alias("limit")).collect()
    for row in worst:
        model.limits[model.langs.index(row["lang_pred"])] = row["limit"] + slack
    return model


def training_rows(docs: DataFrame) -> DataFrame:
    """Documents outside the held-out quarter, which a checksum of their id selects."""
    return docs.where(~held_out())


def held_out():
    """Whether a document belongs to the held-out quarter."""
    count, remainder = HELD_OUT
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % count == remainder, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language: ``doc_id, held_out, lang_pred, score, entropy, accepted``.

    One row per input row, repeated rows included. Learns from the documents
    outside the held-out quarter. NULL texts and texts without a letter get
    ``und``, score 0 and no acceptance, as does everything if no language can be
    learned. An empty table gives an empty result; other columns are ignored.
    """
    model = train_language_model(training_rows(docs).select("doc_id", "text", "lang"))
    scored = score_languages(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "entropy", "accepted")


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, with the prediction as their ``lang``.

    Rejected are NULL texts, texts without a letter and those that fit no language.
    If no language can be learned, every text with a letter stays as it is.
    """
    model = train_language_model(training_rows(docs).select("doc_id", "text", "lang"))
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    text = F.struct(*docs.columns).alias("row__")
    scored = score_languages(docs.select(text, "text"), model).where("accepted")
    return scored.select(*[F.col("lang_pred" if c == "lang" else f"row__.{c}").alias(c) for c in docs.columns])


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text of the ``documents`` table, learned from three quarters of them."""
    return identify_languages(read_table(spark, data_dir, "documents"))
