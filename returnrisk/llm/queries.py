"""The operators applied to a folder of tables, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.llm import (
    decontamination,
    language_model,
    line_dedup,
    personal_data,
    quality_model,
    quality_rules,
    resampling,
    similar_documents,
    tokenization,
    toxicity,
    vector_codes,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table.  Texts can be long, so the session hands them to Python a thousand rows at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(parts: int, remainder: int = 0):
    """Whether a document is kept from training: one in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = vocabulary_file()
    tokens = tokenization.decode(tokenization.encode(table(spark, data_dir, "documents"), path), path)
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it is worth keeping."""
    docs = table(spark, data_dir, "documents")
    trusted = quality_rules.trusted_ids(table(spark, data_dir, "labels"))
    return quality_rules.assess(docs, quality_rules.fit_ratio(docs, trusted))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    docs = table(spark, data_dir, "documents")
    model = language_model.train(docs.where(~held_out(10)))
    return language_model.score(docs, model).select(
        "doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and words that reveal it."""
    found = personal_data.find_all(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.PATTERNS),
        F.sha2(personal_data.joined(F.col("entities")), 256).alias("base_sha256"),
        personal_data.joined(F.concat("entities", "terms")).alias("spans"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of each document under near-equality of word shingles."""
    return similar_documents.group_similar(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one of the corpus."""
    return line_dedup.drop_repeated_lines(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a model fitted on four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    model = quality_model.train(docs, table(spark, data_dir, "labels").where(~held_out(5)))
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for the benchmark's kind of text, and the rank of those drawn."""
    found = resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every embedding, with its error and that of its label."""
    codes, codebooks = vector_codes.encode(table(spark, data_dir, "embeddings"))
    digest = F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    return vector_codes.with_label_errors(codes).select("vec_id", "code", "error", "label_error", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on two thirds of the labels."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train(docs, table(spark, data_dir, "labels").where(~held_out(3, 1)))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return toxicity.score(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", predicted)
