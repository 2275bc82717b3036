"""Document quality: exact counts, decoding against all possible marks, and accuracy on held-out labels."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellscope.llm import quality
from cellscope.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, content string, kept int"


def counts(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: clean ones, ones full of symbols, repeated lines, and odd ones."""
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(40)]
    made = ["\n".join(" ".join(rng.choice(words) for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(1, 20))) for _ in range(60)]
    made += [re.sub(r"(\S+)", r"\1###", t) for t in made[:20]] + [made[3] + "\n" + made[3], "\n" + made[4] + "\n\n"]
    return made + [None, "", " ", "\n", "\n\n", "a", "a\x0bb\x0cc\rd\te\x85f g", "x y z x y z x y", "x x x x", "é\nb\né", "b\r\nb\nb"]


def test_counts_match_those_of_each_text(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    model = quality.LineModel(np.eye(quality.FEATURES)[0], np.zeros((2, 2)))
    got = {r.doc_id: r for r in quality.judge_documents(docs, model).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, want = got[i], counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, text
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert row.kept == (not row.base_failed)
        kept = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert [line for line in row.content.split("\n") if line] == kept
    assert quality.judge_documents(docs.where("doc_id < 0"), model).count() == 0


def test_decoding_finds_the_best_marks():
    rng = np.random.default_rng(4)
    model = quality.LineModel(np.ones(1), rng.normal(size=(2, 2)))
    gains, texts = rng.normal(size=(24, 1)), np.repeat([3, 5, 6], [9, 1, 14])
    best = []
    for text in (3, 5, 6):
        own = gains[texts == text, 0]
        score = {marks: own @ marks + sum(model.moves[a, b] for a, b in itertools.pairwise(marks))
                 for marks in itertools.product((0, 1), repeat=len(own))}
        best += max(score, key=score.get)
    assert model.marks(gains, texts).tolist() == [bool(x) for x in best]


def test_model_agrees_with_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(3)) == 0
    judged = quality.judge_documents(docs, quality.line_model(docs, labels.where(~held_out)))
    right = F.when(F.col("quality") == 1, (F.col("content_share") >= 0.5)).otherwise(~F.col("kept"))
    share = judged.join(labels.where(held_out), "doc_id").groupBy("quality").agg(F.avg(right.cast("int")).alias("share")).collect()
    assert len(share) == 2
    assert min(r.share for r in share) > 0.95


def test_model_without_both_kinds_of_labels_keeps_all_lines(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    labels = spark.createDataFrame([(0, 1), (0, 1), (None, 0), (3, None)], "doc_id long, quality int")
    model = quality.line_model(docs, labels)
    assert quality.judge_documents(docs, model).where("n_words > 0 and content_share < 1").count() == 0
    assert quality.line_model(docs.where("doc_id < 0"), labels).moves.shape == (2, 2)
