"""Approximate nearest neighbours by inner product, from balanced posting lists.

Vectors are grouped around centroids fitted on a sample. A vector between several
centroids stands in the lists of all of them. A search finds the nearest centroids
by walking a graph that links each to its neighbours, skips lists that are much
farther than the nearest, and compares the query with every vector of the rest.
How many lists that takes depends on the vectors and grows with their number, so
it is measured on some queries whose true neighbours are known.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellscope.llm.common import WorkTables
from cellscope.session import ship_package
from cellscope.sources.tables import read_table

SAMPLE = 20_000
TRIALS = 200


def balanced_centroids(points: np.ndarray, size: int) -> np.ndarray:
    """Means of groups of at most ``size`` points, from halving groups across their widest direction."""
    waiting, means = [points], []
    while waiting:
        group = waiting.pop()
        if len(group) <= size or np.ptp(group, axis=0).max() == 0:
            means.append(group.mean(axis=0))
            continue
        _, axes = np.linalg.eigh(np.cov(group.T).reshape(group.shape[1], -1))
        order = np.argsort(group @ axes[:, -1], kind="stable")
        waiting += [group[order[:len(group) // 2]], group[order[len(group) // 2:]]]
    return np.array(means)


class CentroidGraph:
    """Centroids, each linked to its nearest ones, searched for many vectors at once."""

    def __init__(self, points: np.ndarray, links: int = 16, entries: int = 32):
        self.points = points
        self.links = np.array([np.argsort(((points - p) ** 2).sum(axis=1), kind="stable")[:links + 1] for p in points])
        self.entries = np.linspace(0, len(points) - 1, min(entries, len(points))).astype(int)

    def nearest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest centroids found for each vector and their squared distances, nearest first."""
        count = min(count, len(self.points))
        norms = (self.points ** 2).sum(axis=1)
        if count * self.links.shape[1] >= len(self.points):  # a walk would see about all of them
            far = norms - 2 * vectors @ self.points.T
            best = np.argsort(far, axis=1, kind="stable")[:, :count]
            return best, np.maximum(np.take_along_axis(far, best, 1) + (vectors ** 2).sum(axis=1)[:, None], 0)
        # The vectors of a walk's candidates are copied, so few queries walk at a time.
        step = max(1, (1 << 22) // (count * self.links.shape[1] * vectors.shape[1]))
        parts = [self._walk(vectors[i:i + step], count, norms) for i in range(0, len(vectors), step)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _walk(self, vectors: np.ndarray, count: int, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kept = np.tile(self.entries, (len(vectors), 1))
        while True:
            seen = np.zeros((len(vectors), len(self.points)), bool)
            rows = np.arange(len(vectors))[:, None]
            seen[rows, kept] = True
            seen[rows, self.links[kept].reshape(len(vectors), -1)] = True
            at, found = np.nonzero(seen)
            far = np.full(seen.shape, np.inf)
            far[at, found] = norms[found] - 2 * np.einsum("ij,ij->i", vectors[at], self.points[found])
            best = np.argsort(far, axis=1, kind="stable")[:, :count]
            if best.shape == kept.shape and (best == kept).all():
                return best, np.maximum(far[rows, best] + (vectors ** 2).sum(axis=1)[:, None], 0)
            kept = best


def _matrix(column) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else list(column), np.float64)


def _near_enough(far: np.ndarray, ratio: float) -> np.ndarray:
    """Which lists are at most ``ratio`` times as far as the nearest, from squared distances, nearest first."""
    return far / ratio ** 2 <= far[:, :1] + 1e-12


def _as_queries(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x / np.sqrt((x ** 2).sum(axis=1))[:, None], np.zeros(len(x))])


def _listed(vectors: DataFrame, graph: CentroidGraph, norm: float, count: int, ratio: float, query: bool, beam: int = 0) -> DataFrame:
    """Lists of each vector: ``list, key, vector``; those over ``ratio`` times as far as the nearest are left out.

    A further coordinate brings all stored vectors to one length, so that the
    nearest is that with the largest inner product; it is 0 for queries. The graph
    is searched for ``beam`` centroids if that is more than ``count``.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 512) for i in range(0, whole.num_rows, 512)):
                x = _matrix(batch.column(1))
                if query:
                    x = _as_queries(x)
                else:
                    x = np.column_stack([x / norm, np.sqrt(np.maximum(1 - (x ** 2).sum(axis=1) / norm ** 2, 0))])
                lists, far = (found[:, :count] for found in shared.value.nearest(x, max(count, beam)))
                row, rank = np.nonzero(_near_enough(far, ratio))
                yield pa.record_batch({"list": lists[row, rank], "key": batch.column(0).take(pa.array(row)),
                                       "vector": batch.column(1).take(pa.array(row))})

    return vectors.mapInArrow(assign, "list long, key long, vector array<double>")


def _true_neighbours(distinct: DataFrame, asked: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best of all vectors for each query but itself, by comparing all: ``query, key``."""
    shared = distinct.sparkSession.sparkContext.broadcast((asked, queries))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, queries = shared.value
        keys, scores = np.zeros((len(asked), 0), np.int64), np.zeros((len(asked), 0))
        for whole in batches:
            for batch in (whole.slice(i, 4096) for i in range(0, whole.num_rows, 4096)):
                own = batch.column(0).to_numpy()
                fresh = np.where(own == asked[:, None], -np.inf, queries @ _matrix(batch.column(1)).T)
                keys = np.column_stack([keys, np.broadcast_to(own, fresh.shape)])
                scores = np.column_stack([scores, fresh])
                best = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
                keys, scores = np.take_along_axis(keys, best, 1), np.take_along_axis(scores, best, 1)
        yield pa.record_batch({"query": np.repeat(asked, keys.shape[1]), "key": keys.ravel(), "score": scores.ravel()})

    place = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "key"))
    found = distinct.mapInArrow(compare, "query long, key long, score double").where(F.col("score") > float("-inf"))
    return found.withColumn("place", place).where(F.col("place") <= k).select("query", "key")


def _search_width(distinct: DataFrame, asking: DataFrame, stored: DataFrame, graph: CentroidGraph,
                  k: int, probes: int, ratio: float, recall: float) -> tuple[int, float]:
    """``probes`` and ``ratio``, widened until some queries find the share ``recall`` of their true neighbours.

    The share has to be reached by two standard errors. The widest search takes all lists.
    """
    trials = asking.orderBy("key").limit(TRIALS).collect()
    if not trials:
        return probes, ratio
    asked, queries = np.array([row["key"] for row in trials]), _matrix([row["vector"] for row in trials])
    truth = _true_neighbours(distinct, asked, queries, k)
    homes = stored.join(truth, "key").groupBy("query", "key").agg(F.collect_set("list").alias("lists")).collect()
    places, x = {key: i for i, key in enumerate(asked.tolist())}, _as_queries(queries)
    while True:
        lists, far = graph.nearest(x, probes)
        searched = [set(own[near].tolist()) for own, near in zip(lists, _near_enough(far, ratio), strict=True)]
        met, total = np.zeros(len(asked)), np.zeros(len(asked))
        for row in homes:
            total[places[row["query"]]] += 1
            met[places[row["query"]]] += not searched[places[row["query"]]].isdisjoint(row["lists"])
        shares = met[total > 0] / total[total > 0]
        if not len(shares) or shares.mean() - 2 * shares.std() / len(shares) ** 0.5 >= recall:
            return probes, ratio
        if probes >= len(graph.points):
            return probes, float("inf")
        probes, ratio = probes + probes // 2 + 1, 1.25 * ratio


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, list_size: int = 500, most_lists: int = 16_384,
                       copies: int = 3, copy_ratio: float = 1.05, probes: int = 48, probe_ratio: float = 1.6,
                       recall: float = 0.9) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query row, other than itself.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on them.
    Returns ``query_id, rank, vec_id, score``, equal scores by ``vec_id``. Vectors
    that are NULL, zero, hold NULL or non-finite components or differ in length
    from most take no part. Rows that repeat a ``vec_id`` and vector count once, and
    an empty table gives an empty result. Centroids are fitted on at most about
    20,000 vectors; every vector is indexed. A query searches ``probes`` lists, or as
    many more as it takes to find the share ``recall`` of the true neighbours.

    Equal vectors are searched once, and of each only the ``k + 1`` smallest ids are
    kept, as no others can be among the nearest. Lists are cut into blocks, so a
    crowded one is searched by many tasks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = WorkTables(spark, "neighbours")
    sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    rows = vectors.where("vec_id is not null").where(sound).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (usual["size"] if usual else 0)).withColumn("key", F.xxhash64("vector"))
    rows = work.keep(rows.dropDuplicates(["vec_id", "key"]), "rows")
    same = F.row_number().over(W.partitionBy("key").orderBy("vec_id"))
    members = work.keep(rows.withColumn("nth", same).where(F.col("nth") <= k + 1).select("key", "vec_id", "nth", "vector"), "members")
    distinct = members.where("nth = 1").select("key", "vector")
    about = distinct.agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("most")).first()
    n, norm = about["n"], float(about["most"] or 1.0) ** 0.5

    chance = F.pmod(F.col("key"), F.lit(1 << 20)) < (1 << 20) * SAMPLE / max(n, 1)
    sample = _matrix([row["vector"] for row in distinct.where(chance).orderBy("key").toLocalIterator()]).reshape(-1, usual["size"] if usual else 1)
    points = np.column_stack([sample / norm, np.sqrt(np.maximum(1 - (sample ** 2).sum(axis=1) / norm ** 2, 0))])
    lists = min(most_lists, -(-n // list_size) or 1)
    graph = CentroidGraph(balanced_centroids(points, max(1, -(-len(points) // lists))) if len(points) else np.zeros((1, points.shape[1])))

    stored = work.keep(_listed(distinct, graph, norm, copies, copy_ratio, False, beam=probes), "lists")
    asking = rows.where("asks").groupBy("key").agg(F.first("vector").alias("vector"))
    probes, probe_ratio = _search_width(distinct, asking, stored, graph, k, probes, probe_ratio, recall)
    asked = _listed(asking, graph, norm, probes, probe_ratio, True)
    blocks = stored.groupBy("list").agg(F.ceil(F.count("*") / (4 * list_size)).cast("int").alias("blocks"))
    stored = stored.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")).drop("blocks")
    asked = asked.join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def compare(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query": pd.Series(dtype="int64"), "key": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})]
        if len(queries) and len(found):
            keys, x = found["key"].to_numpy(), _matrix(found["vector"])
            for key, vector in zip(queries["key"], queries["vector"], strict=True):
                scores = (x * np.asarray(vector, np.float64)).sum(axis=1)
                # Equal scores at the end all stay, as their ids decide later.
                least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -np.inf
                best = scores >= least
                out.append(pd.DataFrame({"query": key, "key": keys[best], "score": scores[best]}))
        return pd.concat(out)

    met = asked.groupBy("list", "block").cogroup(stored.groupBy("list", "block")).applyInPandas(compare, "query long, key long, score double")
    # First the nearest distinct vectors, then their rows, then each query row without itself.
    best = met.distinct().withColumn("place", F.rank().over(W.partitionBy("query").orderBy(F.desc("score")))).where(F.col("place") <= k + 1)
    order = W.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = best.join(members.select("key", "vec_id"), "key").withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    near = near.select(F.col("query").alias("key"), "vec_id", "score")
    pairs = rows.where("asks").select(F.col("vec_id").alias("query_id"), "key").join(near, "key").where("query_id <> vec_id")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for each row whose ``vec_id`` is divisible by 20."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
