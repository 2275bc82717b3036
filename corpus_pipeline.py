"""Training-data pipeline: from raw documents to packed sequences.

Each stage takes all that the one before kept, and is written and read again, so
that a lost executor never repeats more than one stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from cellscope.llm import jaccard_join, language, line_dedup, mixing, packing
from cellscope.llm.common import WorkTables
from cellscope.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are text in a known language; their ``lang`` is the predicted one."""
    return language.with_known_language(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that an earlier document has had."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source, repeatedly if need be, up to its share of the mix."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into training sequences, token ids included."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, path, with_ids=True)


STAGES = [
    ("language", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    work = WorkTables(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir), name)
    return docs
