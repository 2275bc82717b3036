"""A Merkle manifest of a corpus: one hash for all documents, and a proof for each.

Every document is a leaf. Within its source, each run of three neighbouring nodes
is hashed into one, level by level, up to the source's root; the roots of the
sources are joined likewise. Nodes are grouped into aligned blocks. A block keeps
each level as one string of fixed-width hashes, so the parents hash substrings of
it, and what stands to both sides of a node's own substring proves the node. What
is left of each block is a node of the next, much smaller round.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellscope.llm.common import WorkTables

WIDTH = 64
RUN = 3
LEVELS = 6
BLOCK = RUN ** LEVELS
LEAF = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_hash(values: list[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, so that no two rows look alike."""
    def framed(x: Column) -> Column:
        x = x.cast("string")
        return F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))

    return F.sha2(F.concat(*[framed(x) for x in values]), 256)


def _level_above(level: Column) -> Column:
    """The next level as bytes; the last run may be short."""
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (RUN * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256)), "").cast("binary")


def _siblings(levels: Column, at: Column) -> Column:
    """What stands before and after a node and its ancestors in their runs, from the bottom up."""
    def beside(level: Column, height: Column) -> Column:
        own = F.floor(at / F.element_at(F.array(*[F.lit(RUN ** i) for i in range(LEVELS)]), height + 1)).cast("int")
        first = own - own % RUN
        return F.struct(
            F.substring(level, first * WIDTH + 1, (own - first) * WIDTH).cast("string").alias("before"),
            F.substring(level, (own + 1) * WIDTH + 1, (first + RUN - own - 1) * WIDTH).cast("string").alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _blocks(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """Blocks of ``tree, at, of, node`` rows: their members, and their levels from the nodes up."""
    members = F.sort_array(F.collect_list(F.struct("at", "node", *kept))).alias("members")
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).cast("long").alias("block")).agg(F.max("of").alias("of"), members)
    lowest = F.array_join(F.transform("members", lambda m: m.node), "").cast("binary")
    # A tree of one block ends at its root; in a larger one, every block rises all levels.
    heights = F.filter(F.array(*[F.lit(i) for i in range(LEVELS)]), lambda i: F.pow(F.lit(RUN), i) < F.col("of"))
    levels = F.aggregate(heights, F.array(lowest), lambda levels, _: F.concat(levels, F.array(_level_above(F.element_at(levels, -1)))))
    return blocks.withColumn("levels", levels)


def _grow(nodes: DataFrame, kept: list[str], work: WorkTables, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every round, from the bottom up, and each tree's root: ``tree, node``."""
    rounds = []
    while True:
        rounds.append(work.keep(_blocks(nodes, [] if rounds else kept), f"{name}-{len(rounds)}"))
        nodes = rounds[-1].select("tree", F.col("block").alias("at"), F.ceil(F.col("of") / BLOCK).cast("long").alias("of"),
                                  F.element_at("levels", -1).cast("string").alias("node"))
        if (nodes.agg(F.max("of")).first()[0] or 1) == 1:
            return rounds, nodes.select("tree", "node")


def _proofs(rounds: list[DataFrame], above: DataFrame, kept: list[str]) -> DataFrame:
    """``tree, node, siblings`` and the kept columns of all members, with the siblings ``above`` their root."""
    path = above.select("tree", F.lit(0).cast("long").alias("block"), F.col("siblings").alias("further"))
    for blocks in reversed(rounds):
        own = F.transform("members", lambda m: F.struct(m.alias("m"), _siblings(F.col("levels"), m.at % BLOCK).alias("own")))
        rows = blocks.join(path, ["tree", "block"]).select("tree", "further", F.explode(own).alias("x")).select(
            "tree", "x.m.*", F.concat("x.own", "further").alias("siblings"))
        path = rows.select("tree", F.col("at").alias("block"), F.col("siblings").alias("further"))
    return rows.select("tree", "node", "siblings", *kept)


def _numbered(leaves: DataFrame, order: list[str], work: WorkTables, name: str) -> DataFrame:
    """Add each row's place in its tree, ``at``, and the tree's size, ``of``, without one task for a large tree."""
    # Rows are numbered within the partitions of a sorted table; what precedes a partition is added up.
    rows = work.keep(leaves.orderBy("tree", *order).withColumn("id", F.monotonically_increasing_id()), f"{name}-sorted")
    part = F.shiftright("id", 33).alias("part")
    parts = rows.groupBy("tree", part).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("tree").orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(W.partitionBy("tree")).alias("of"))
    return rows.withColumn("part", part).join(parts, ["tree", "part"]).withColumn("at", F.col("id") + F.col("shift"))


def folded(node: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, node, lambda x, s: F.sha2(F.concat(s.before, x, s.after), 256))


def document_manifest(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Hash every document and prove it: ``doc_id, leaf, subroot, root, siblings, proof_sha256``.

    Leaves cover ``doc_id, source, lang, n_chars`` and ``text``, whole, and stand by
    ``doc_id`` in their source, then by hash; NULL is a source, and its tree comes
    first. ``siblings`` are the hashes beside the document's path, and
    ``proof_sha256`` is one hash of them all. Anyone who holds a document, its
    siblings and the root can check the document without the rest.

    ``received`` names columns of ``docs`` that hold what a copy of the corpus says
    for a column, as ``{"text": "copied_text"}``. Then ``folded_root`` is the root
    that the copy leads to, and ``verified`` tells whether it is the true one.

    NULL and empty values differ. Repeated rows are leaves of their own. An empty
    table gives an empty result; further columns are ignored.
    """
    work = WorkTables(docs.sparkSession, "manifest")
    copied = leaf_hash([F.col((received or {}).get(c, c)) for c in LEAF])
    leaves = work.keep(docs.select(
        F.struct("source").alias("tree"), "doc_id", leaf_hash([F.col(c) for c in LEAF]).alias("node"),
        (copied if received else F.lit(None).cast("string")).alias("copy")), "leaves")
    kept = ["doc_id", "copy"]
    rounds, subroots = _grow(_numbered(leaves, ["doc_id", "node"], work, "leaves"), kept, work, "sources")
    tops = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("of_source"), "node")
    upper, root = _grow(_numbered(tops, ["of_source"], work, "roots"), ["of_source"], work, "top")
    nothing = F.array().cast("array<struct<before string, after string>>")
    above = _proofs(upper, root.select("tree", nothing.alias("siblings")), ["of_source"])
    above = work.keep(above.join(root.select("tree", F.col("node").alias("root")), "tree").select(
        F.col("of_source").alias("tree"), F.col("node").alias("subroot"), "siblings", "root"), "above")
    proofs = _proofs(rounds, above, kept).join(above.drop("siblings"), "tree")
    joined = F.array_join(F.transform("siblings", lambda s: F.concat(s.before, s.after)), "")
    result = proofs.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "siblings", F.sha2(joined, 256).alias("proof_sha256"), "copy")
    if received:
        result = result.withColumn("folded_root", folded(F.col("copy"), F.col("siblings"))).withColumn(
            "verified", F.col("folded_root") == F.col("root"))
    return result.drop("copy")
