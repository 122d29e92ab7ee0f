"""Turns raw documents into token ids for training, in five stages.

Each stage works on what the one before it kept and is written to the shared checkpoint folder,
so a lost executor never sends the pipeline back to the start. All but the last return the columns
of ``documents``; the last adds ``token_ids``.

    documents -> quality rules -> repeated lines -> near copies -> benchmark leaks -> token ids
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm import byte_pairs, decontamination, quality_rules, repeated_lines, similar_documents
from tidewatch.llm.storage import written


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that fail a rule."""
    return quality_rules.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take lines out of a text that an earlier document has, or nearly has."""
    return repeated_lines.without_repeated_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_documents.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_pairs.tokenize(docs, byte_pairs.read_vocabulary())


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
