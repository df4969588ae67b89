"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, redact secrets, then tokenize.

Each stage takes the session, the previous stage's output, and the corpus directory with the labels and the benchmark.
All but the last preserve the input columns. Null and blank texts pass through every stage and produce
no token ids. Duplicate rows are reduced to one, and a row with a null id is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from aerotally.llm.contamination import find_contained_items
from aerotally.llm.corpus import is_held_out, read_corpus, exclude_documents
from aerotally.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from aerotally.llm.pieces import SentencePieceModel, encode_documents
from aerotally.llm.secret_scan import (
    fit_randomness_model,
    generate_labelled_samples,
    redact_secrets,
)
from aerotally.llm.toxicity import classify_toxicity
from aerotally.operators.lineage import scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold."""
    labels = read_corpus(spark, sf_dir, "labels").where(~is_held_out())
    return exclude_documents(docs, classify_toxicity(docs, labels).where("rejected"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return exclude_documents(
        docs, find_contained_items(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars``."""
    redacted = redact_secrets(
        docs, fit_randomness_model(generate_labelled_samples(docs))
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and the SHA-256 digest of the decoded text."""
    return encode_documents(docs, SentencePieceModel.load(), decode=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and released once the next stage finishes.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus(spark, sf_dir, "documents")
        _, stage_fn = STAGES[num_stages - 1]
        with scratch(spark) as materialize:
            return materialize(stage_fn(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(STAGES))
