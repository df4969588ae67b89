"""Quality filtering by perplexity under a model trained on reference text (Wenzek et al., "CCNet", LREC 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, log

from aerotally.llm.kneser_ney import fit_trigram_model, compute_perplexities
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import scratch, stage
from aerotally.operators.numbering import add_running_total

BINS_PER_NAT = 1000
BINS_PER_BLOCK = 128


def compute_quantile_thresholds(scores: DataFrame, quantile: float) -> DataFrame:
    """Return the perplexity ``threshold`` at ``quantile`` for each ``lang``, ignoring documents without words.

    Perplexities are counted in a log-scale histogram with fixed bins about 0.1% wide. Cumulative counts are computed
    in blocks, so no task processes a whole language. The threshold is the upper edge of the first bin that reaches
    the quantile.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"The quantile must be above 0 and at most 1, not {quantile}")
    bin_index = (floor(log("perplexity") * BINS_PER_NAT) + 1).alias("level")
    histogram = stage(
        scores.where(col("n_words") > 0).groupBy("lang", bin_index).count()
    )
    block_index = floor(col("level") / BINS_PER_BLOCK)
    cumulative_counts = add_running_total(
        histogram, ["lang"], block_index, col("level"), "count", "so_far"
    )
    totals = histogram.groupBy("lang").agg(F.sum("count").alias("total"))
    upper_bins = lookup(cumulative_counts, totals, "lang").where(
        col("so_far") / col("total") >= quantile
    )
    return upper_bins.groupBy("lang").agg(
        exp(F.min("level") / BINS_PER_NAT).alias("threshold")
    )


def classify_quality(
    docs: DataFrame, reference_docs: DataFrame, quantile: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``kept`` for each row of ``docs``.

    Perplexity varies by language, so each language is thresholded at its own ``quantile``, and ties get the same
    result. Null or blank text is scored on its end token alone and is never kept; null languages form one group.
    Duplicate rows produce duplicate results, null ids are passed through, and other columns are ignored. Without
    reference text, all documents have the same perplexity.
    """
    with scratch(docs.sparkSession) as persist_result:
        scores = compute_perplexities(docs, fit_trigram_model(reference_docs))
        with_thresholds = lookup(
            scores, compute_quantile_thresholds(scores, quantile), "lang", "left"
        )
        is_kept = (col("n_words") > 0) & (col("perplexity") <= col("threshold"))
        return persist_result(
            with_thresholds.select(*scores.columns, "threshold", is_kept.alias("kept"))
        )
