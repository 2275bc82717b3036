"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Every anchor is compared with the whole table. The anchors of one pass form a
spanning tree of short edges. A row's score at an anchor bounds its score at the
anchor's children, by the length of the edge times that of the row, so only rows
whose bounds reach into the wanted range are scored again.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellscope.llm.common import WorkTables
from cellscope.session import ship_package

ANCHORS_A_PASS = 4096
BATCH_ROWS = 1024
LONGEST = float(1 << 60)
FOUND = "anchor_id long, vec_id long, score long"


class AnchorTree:
    """A shortest spanning tree of anchors, each standing after its parent."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order, parents, edges = [], [], []
        outside = np.ones(len(points), bool)
        edge, parent = np.full(len(points), np.inf), np.zeros(len(points), int)
        for place in range(len(points)):
            at = int(np.argmin(np.where(outside, edge, np.inf))) if place else 0
            order.append(at)
            parents.append(int(parent[at]))
            edges.append(float(edge[at]))
            outside[at] = False
            far = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
            closer = far < edge
            edge[closer], parent[closer] = far[closer], place
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        self.parents, self.edges = parents, edges
        self.longest = np.sqrt((self.points ** 2).sum(axis=1)).max(initial=0.0)

    def scores(self, rows: np.ndarray, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor, its place, the rows that may be wanted, and their exact scores.

        ``wanted(place, low, high)`` tells which rows it takes, given bounds of their scores.
        """
        lengths = np.sqrt((rows ** 2).sum(axis=1))
        points = self.points
        if self.longest * lengths.max(initial=0.0) >= 1 << 53:  # more than doubles hold exactly
            rows, points = rows.astype(np.int64), points.astype(np.int64)
        lows, highs = np.empty((2, len(points), len(rows)))
        slack = 1 + 1e-14 * self.longest * lengths
        for place, point in enumerate(points):
            if place:
                reach = self.edges[place] * lengths * (1 + 1e-9) + slack
                lows[place] = lows[self.parents[place]] - reach
                highs[place] = highs[self.parents[place]] + reach
                near = np.flatnonzero(wanted(place, lows[place], highs[place]))
            else:
                near = np.arange(len(rows))
            exact = (rows if len(near) == len(rows) else rows[near]) @ point
            lows[place, near] = highs[place, near] = exact
            yield place, near, exact.astype(np.int64)


class BestRows:
    """The best ``count`` rows of each of an anchor's score ranges, best first."""

    def __init__(self, ranges: np.ndarray, count: int):
        self.ranges, self.count = ranges, count
        self.ids = self.scores = np.zeros(0, np.int64)
        self.least, self.most = (ranges[:, 0].min(), ranges[:, 1].max()) if len(ranges) else (1, 0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.most)
        if not fits.any():
            return
        ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
        order = np.lexsort((ids, -scores))
        ids, scores = ids[order], scores[order]
        kept, least = np.zeros(len(ids), bool), self.most
        for low, high in self.ranges:
            best = np.flatnonzero((scores >= low) & (scores <= high))[:self.count]
            kept[best] = True
            least = min(least, scores[best[-1]] if len(best) == self.count else low)
        self.ids, self.scores, self.least = ids[kept], scores[kept], least


def _best_rows(shared: Broadcast, count: int, same_label: bool) -> Callable:
    """A scan of ``vec_id, label, vector`` for the best rows of each anchor of ``shared`` and of its ranges."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, ranges = shared.value
        best = [BestRows(ranges[key], count) for key in tree.ids.tolist()]
        for whole in batches:
            for batch in (whole.slice(i, BATCH_ROWS) for i in range(0, whole.num_rows, BATCH_ROWS)):
                ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                rows = batch.column(2).flatten().to_numpy().reshape(len(ids), -1)

                def wanted(place: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    fits = (labels == tree.labels[place]) == same_label
                    return fits & (high >= best[place].least) & (low <= best[place].most)

                for place, near, scores in tree.scores(rows, wanted):
                    fits = ((labels[near] == tree.labels[place]) == same_label) & (ids[near] != tree.ids[place])
                    best[place].add(ids[near][fits], scores[fits])
        for key, found in zip(tree.ids.tolist(), best, strict=True):
            yield pa.record_batch({"anchor_id": np.full(len(found.ids), key), "vec_id": found.ids, "score": found.scores})

    return scan


def sound_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Rows that take part, ``vec_id, label, vector, anchors``, with components as floor(scale * x)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null and label is not null").where(finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_anchor, F.lit(False)).alias("anchors"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    rows = rows.where(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x) <= LONGEST)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchors")).alias("row")).select("vec_id", "row.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score lower, but not much lower.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition on
    them. Components count as floor(scale * x), so a score, the inner product with
    the anchor, is a whole number and the same on every machine. An anchor's
    positives are the ``positives`` best other rows of its label; their negatives
    score from ``low_percent`` to ``high_percent`` of them. Equal scores stand by
    ``vec_id``. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.

    Rows with a NULL id or label, a NULL vector, NULL or non-finite components,
    or a length of 2**30 and more after scaling take no part, nor do vectors that
    differ in size from most. Rows that share a ``vec_id`` count once. Anchors
    without positives, or without rows in range, have no rows. All rows are
    compared with all anchors, some thousand anchors in a pass over the table.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "hard-negatives")
    rows = work.keep(sound_vectors(vectors, is_anchor, scale), "rows")
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (usual["size"] if usual else 0))
    plain, anchors = rows.select("vec_id", "label", "vector"), rows.where("anchors")
    passes = -(-anchors.count() // ANCHORS_A_PASS)
    order = W.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positive_score = F.col("positive_score").cast("decimal(20,0)")
    found = []
    for turn in range(passes):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn).orderBy("vec_id").toArrow()
        if not own.num_rows:
            continue
        tree = AnchorTree(own["vec_id"].to_numpy(), own["label"].to_numpy(),
                          own["vector"].combine_chunks().flatten().to_numpy().reshape(own.num_rows, -1))
        everything = np.array([[-(1 << 61), 1 << 61]])
        shared = spark.sparkContext.broadcast((tree, {key: everything for key in tree.ids.tolist()}))
        best = plain.mapInArrow(_best_rows(shared, positives, True), FOUND).withColumn("nth", F.row_number().over(order))
        best = work.keep(best.where(F.col("nth") <= positives).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).withColumns({
                "low": F.ceil(positive_score * low_percent / 100).cast("long"),
                "high": F.floor(positive_score * high_percent / 100).cast("long")}).where("low <= high"), f"positives-{turn}")
        ranges = {key: np.zeros((0, 2), np.int64) for key in tree.ids.tolist()}
        for key, group in best.toPandas().groupby("anchor_id"):
            ranges[key] = group[["low", "high"]].to_numpy()
        shared = spark.sparkContext.broadcast((tree, ranges))
        near = plain.mapInArrow(_best_rows(shared, negatives, False), FOUND)
        pairs = best.join(near, "anchor_id").where("score between low and high")
        nth = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        found.append(work.keep(pairs.withColumn("rank", F.row_number().over(nth)).where(F.col("rank") <= negatives).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), f"found-{turn}"))
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return spark.read.schema(found[0].schema).parquet(*[path for name, path in work.paths.items() if name.startswith("found-")])
