"""The corpus pipeline as a whole, and its stages on odd rows."""

import os
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellscope.llm import jaccard_join, mixing
from cellscope.llm.common import WorkTables
from cellscope.sources.tables import read_table


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """What each stage keeps of the documents."""
    folder = os.path.join(data_root, "sf0.001")
    kept, work = [read_table(spark, folder, "documents")], WorkTables(spark, "pipeline-test")
    for name, stage in corpus_pipeline.STAGES:
        kept.append(work.keep(stage(spark, kept[-1], folder), name))
    return dict(zip(["documents", *[name for name, _ in corpus_pipeline.STAGES]], kept, strict=True))


def test_stages_keep_the_columns_and_most_documents(stages):
    docs = stages["documents"]
    for name in ("language", "line_dedup", "near_duplicates", "mixing"):
        assert stages[name].columns == docs.columns
        assert stages[name].select("doc_id").distinct().count() > 0.5 * docs.count()
    assert stages["language"].where("text is null").count() == 0


def test_no_near_duplicates_are_left_to_mix(stages):
    left = stages["near_duplicates"]
    assert left.count() == left.select("doc_id").distinct().count()
    assert jaccard_join.near_duplicate_groups(left).where("doc_id <> component_id").count() == 0


def test_mixed_documents_are_packed_whole(stages):
    packed = stages["packing"]
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sizes.where("n <> end or n > 1024").count() == 0
    assert packed.where("piece = 0").count() == stages["mixing"].count()


def test_stages_accept_columns_with_clashing_names(spark):
    rows = [(i % 9, f"some words of text number {i % 5}", "s", 1, 2, 3, 4) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times int, rows int, copy int, taken_id int")
    for apply in (mixing.mixed_documents, jaccard_join.without_near_duplicates, partial(mixing.mixed_documents, seed=1)):
        assert apply(docs).columns == docs.columns
        assert apply(docs).count() > 0
