"""Connected components of links between documents."""

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellscope.llm.common import WorkTables


def connected_components(links: DataFrame, work: WorkTables, name: str) -> DataFrame:
    """Smallest member of each linked node's component: ``node, component``.

    ``links`` has ``a`` and ``b`` of a comparable type. Every round ties all
    neighbours of a node to the smallest one, first the larger neighbours and then
    the smaller, which shortens paths geometrically; it ends when nothing changes.
    """
    edges = work.keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    near, state, turn = W.partitionBy("u"), None, 0
    while True:
        turn += 1
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        large = both.withColumn("least", F.least(F.min("v").over(near), F.col("u"))).where("v > u").select(
            F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = F.min("v").over(near)
        small = large.withColumn("least", least)
        small = small.select("v", "least").where("v <> least").union(small.select("u", "least")).distinct()
        edges = work.keep(small.toDF("a", "b"), f"{name}-{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        work.drop(f"{name}-{turn - 1}")
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
