"""Detect toxic documents using a convolutional classifier with per-language calibrated thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from aerotally.llm.convnet import ConvNet, Weights
from aerotally.llm.corpus import (
    bounded_sample,
    language_or_default,
    map_text_batches,
    text_or_empty,
)
from aerotally.llm.words import split_text_batches
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import scratch, stage

DEFAULT_THRESHOLD = 0.7
THRESHOLD_PERCENTS = range(5, 96)
# Labelled documents are split into this many folds; one is held out from training to calibrate the thresholds.
CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    network: ConvNet
    weights: Weights


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    network: ConvNet = ConvNet(),
    sample_per_class: int = 4000,
    sample_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train on the full text of a sample of the documents whose ``toxic`` label is 0 or 1.

    Sampling is hash-based and capped at ``sample_per_class`` distinct texts per class and ``sample_bytes`` in
    total. Texts larger than one sixteenth of ``sample_bytes`` are excluded.
    """
    with scratch(docs.sparkSession):
        matched_labels = stage(
            _deduplicate_labels(labels).join(
                docs.select("doc_id"), "doc_id", "left_semi"
            )
        )
        class_dfs = (matched_labels.where(col("toxic") == label) for label in (0, 1))
        clean, toxic = (
            bounded_sample(class_df, "doc_id", sample_per_class)
            for class_df in class_dfs
        )
        texts = docs.select("doc_id", "text").join(
            broadcast(clean.union(toxic)), "doc_id"
        )
        distinct_texts = texts.groupBy(text_or_empty()).agg(
            F.max("toxic").alias("toxic")
        )
        sample = stage(distinct_texts.withColumn("draw", xxhash64("text")))
        sample = sample.where(octet_length("text") <= sample_bytes // 16)
        sizes = (
            sample.select("draw", octet_length("text").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        over_budget_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > sample_bytes
        ]
        table = (
            sample.where(col("draw") < int(over_budget_hashes[0]))
            if len(over_budget_hashes)
            else sample
        ).toArrow()
    examples = [
        tokens
        for batch in split_text_batches(table.to_batches())
        for tokens in network.encode(batch["text"]).each()
    ]
    order = np.argsort(table["draw"].to_numpy())
    return ToxicityModel(
        network,
        network.fit([examples[i] for i in order], table["toxic"].to_numpy()[order]),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``lang`` and a ``score`` in [0, 1] per row. The score depends only on the row's full text."""
    network = model.network
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            scores = network.predict(
                broadcast_weights.value, network.encode(batch["text"])
            )
            yield batch.drop_columns("text").append_column("score", pa.array(scores))

    texts = docs.select(
        col("doc_id").cast("long"), language_or_default(), text_or_empty()
    )
    return map_text_batches(
        texts, score_batches, "doc_id long, lang string, score double"
    )


def calibrate_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return the ``threshold`` for each ``lang`` that misclassifies the fewest labelled documents.

    Ties go to the threshold closest to the default. A language needs at least ``min_examples`` of each class.
    """
    score_bucket = floor(col("score") * 100).alias("percent")
    histogram = (
        scores.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "toxic", score_bucket)
        .count()
    )
    candidates = histogram.withColumn("trial", explode(lit(list(THRESHOLD_PERCENTS))))
    is_toxic = col("toxic") == 1
    count = col("count")
    candidate_metrics = candidates.groupBy("lang", "trial").agg(
        F.sum(
            when((col("percent") >= col("trial")) != is_toxic, count).otherwise(0)
        ).alias("errors"),
        least(F.sum(count * col("toxic")), F.sum(count * (1 - col("toxic")))).alias(
            "examples"
        ),
    )
    sort_key = struct(
        "errors", F.abs(col("trial") - round(100 * DEFAULT_THRESHOLD)), "trial"
    )
    best_threshold = (min_by("trial", sort_key) / 100).alias("threshold")
    return (
        candidate_metrics.where(col("examples") >= min_examples)
        .groupBy("lang")
        .agg(best_threshold)
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, network: ConvNet = ConvNet()
) -> DataFrame:
    """Train on ``labels`` and return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected`` per document.

    Null text is scored as empty text, and null languages are grouped as one language. Duplicate rows and null IDs
    are preserved, and extra columns are ignored. A language with too few labels uses the default threshold. If
    either class is missing from the labels, every text gets the same score: the smoothed fraction of toxic examples.
    """
    is_calibration = pmod(xxhash64("doc_id"), lit(CALIBRATION_FOLDS)) == 0
    scores = stage(
        score_toxicity(
            docs, fit_toxicity_model(docs, labels.where(~is_calibration), network)
        )
    )
    with_thresholds = lookup(
        scores,
        calibrate_thresholds(scores, labels.where(is_calibration)),
        "lang",
        "left",
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    is_rejected = col("score") >= threshold
    return with_thresholds.select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        is_rejected.alias("rejected"),
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one valid label per document, resolving conflicts as toxic."""
    return (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
