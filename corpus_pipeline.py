"""Turn raw documents into training tokens, stage by stage.

Each stage takes a session, the documents that the stage before kept, and the
folder of tables.  All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnrisk.llm import decontamination, line_dedup, quality_rules, similar_documents, tokenization
from returnrisk.llm.queries import table, vocabulary_file
from returnrisk.llm.storage import saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the text rules or read unlike trusted ones."""
    trusted = quality_rules.trusted_ids(table(spark, data_dir, "labels"))
    return quality_rules.keep_good(docs, quality_rules.fit_ratio(docs, trusted))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal or similar lines."""
    return line_dedup.drop_repeated_lines(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most word shingles."""
    return similar_documents.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_leaks(docs, table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    path = vocabulary_file()
    # Written in between, as a task that does both needs two Python processes at once.
    return tokenization.decode(saved(tokenization.encode(docs, path)), path)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_similar_documents),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again before the next stage."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
