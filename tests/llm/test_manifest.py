"""The corpus manifest against trees built row by row, on small made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cellscope.llm.manifest import document_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, copied_text string, tree string, at int"


def joined_hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return joined_hash(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, lang, n_chars, text)])


def tree(nodes):
    """Root of the nodes, and what stands beside each node and its ancestors."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            first = i - i % 3
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 3])))
        nodes, at = [joined_hash(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r[0], leaf(*r[:5]), leaf(*r[:4], r[5])) for r in rows if r[1] == s) for s in sources}
    trees = {s: tree([m[1] for m in members[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    found = []
    for source, upper in zip(sources, above, strict=True):
        for (doc_id, own, copy), path in zip(members[source], trees[source][1], strict=True):
            folded = copy
            for before, after in path + upper:
                folded = joined_hash(before, folded, after)
            proof = joined_hash(*[before + after for before, after in path + upper])
            found.append((doc_id, own, trees[source][0], root, proof, folded, folded == root))
    return sorted(found)


def made_rows(counts):
    """Made-up documents; every third copy differs from its original, and every seventh text is NULL."""
    rows, doc_id = [], 0
    for source, count in counts.items():
        for _ in range(count):
            text = None if doc_id % 7 == 0 else f"é line {doc_id}\n" * (doc_id % 4)
            rows.append((doc_id, source, None if doc_id % 5 == 0 else "en", doc_id % 11 or None, text,
                         text and text.replace("\n", "") if doc_id % 3 == 0 else text, "x", 1))
            doc_id += 1
    return rows


@pytest.mark.parametrize("counts", [
    {"a": 1}, {"a": 3, None: 1}, {"b": 730, "a": 4, None: 10, "é": 1, "Z": 2}, {"a": 28, "": 9}, {str(i): 1 for i in range(11)},
])
def test_manifest_matches_trees_built_row_by_row(spark, counts):
    rows = made_rows(counts)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = document_manifest(docs, received={"text": "copied_text"}).drop("siblings").collect()
    assert sorted(tuple(r) for r in got) == expected(rows)


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = made_rows({"a": 5})
    rows += rows[:2] + [(None, "a", None, None, None, None, None, None)]
    got = document_manifest(spark.createDataFrame(rows, SCHEMA), received={"text": "text"})
    assert got.count() == 8
    assert got.where("verified").count() == 8


def test_manifest_without_a_copy_and_of_nothing(spark):
    docs = spark.createDataFrame(made_rows({"a": 4}), SCHEMA)
    assert document_manifest(docs).columns == ["doc_id", "leaf", "subroot", "root", "siblings", "proof_sha256"]
    assert document_manifest(docs.where(F.lit(False))).count() == 0
