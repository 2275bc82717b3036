"""Hard negatives against a comparison of all rows, on small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellscope.llm.hard_negatives import AnchorTree, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, anchors, positives=5, negatives=10):
    sound = {i: (label, [math.floor(float(np.float32(x)) * 256) for x in vector]) for i, vector, label, _ in rows
             if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for anchor in (i for i in sound if anchors(i)):
        label, own = sound[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, vector, strict=True)), i) for i, (_, vector) in sound.items() if i != anchor)
        for score, positive in [(-s, i) for s, i in scores if sound[i][0] == label][:positives]:
            fit = [(-s, i) for s, i in scores if sound[i][0] != label and 30 * score <= -100 * s <= 90 * score]
            found |= {(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(fit[:negatives], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around three centres, with equal ones, a zero vector, long ones and unusable ones."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    made = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)], rng.randrange(4), "x") for i in range(400)]
    made += [(400 + i, made[8][1], i % 4, "x") for i in range(40)] + [(440, [0.0] * 6, 1, "x"), (441, [3e5] * 6, 2, "x")]
    return made + [(442, None, 1, "x"), (443, [1.0, None] * 3, 1, "x"), (444, [float("nan")] * 6, 1, "x"),
                   (445, [float("inf")] * 6, 1, "x"), (446, [1.0] * 6, None, "x"), (None, [1.0] * 6, 1, "x")]


def test_hard_negatives_match_a_comparison_of_all_rows(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = hard_negatives(vectors, F.col("vec_id") % 8 == 0).collect()
    assert {tuple(r) for r in got} == expected(rows, lambda i: i % 8 == 0)
    assert len(got) == len({tuple(r) for r in got})


def test_repeated_rows_count_once_and_nothing_gives_nothing(spark, rows):
    vectors = spark.createDataFrame(rows[:60] * 2, SCHEMA)
    got = hard_negatives(vectors, F.col("vec_id") == 8).collect()
    assert {tuple(r) for r in got} == expected(rows[:60], lambda i: i == 8)
    assert hard_negatives(vectors.where("vec_id < 0"), F.col("vec_id") == 8).count() == 0
    assert hard_negatives(vectors, F.lit(False)).count() == 0


def test_bounds_spare_most_scores_of_clustered_rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 16)) * 400
    points = np.floor(np.repeat(centres, 20, axis=0) + rng.normal(size=(100, 16)))
    tree = AnchorTree(np.arange(100), np.zeros(100, int), points)
    rows = np.floor(np.repeat(centres, 40, axis=0) + rng.normal(size=(200, 16)))
    least = float((rows @ rows.T).diagonal().min()) * 0.9
    scored = 0
    for place, near, scores in tree.scores(rows, lambda place, low, high: high >= least):
        exact = rows @ tree.points[place]
        assert (exact[near] == scores).all()
        assert set(np.flatnonzero(exact >= least)) <= set(near.tolist())
        scored += len(near)
    assert scored < 0.5 * 100 * 200
