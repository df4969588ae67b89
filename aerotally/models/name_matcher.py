"""Match airports to the gazetteer by name, using exact ident matches as training labels."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aerotally.functions.places import airport_country
from aerotally.functions.text import strip_accents, trigram_set, tokenize_name
from aerotally.models.logistic import LogisticModel
from aerotally.operators.joins import select_first_per_key, lookup
from aerotally.operators.lineage import checkpoint, measure
from aerotally.operators.reshape import create_single_row_df, union_all
from aerotally.operators.similarity import similarity_join
from aerotally.plans.airports import get_airport_names, join_gazetteer
from aerotally.session import resolve_output_dir, run_concurrently
from aerotally.sources.files import write_table, write_tables
from aerotally.sources.tables import read_table

log = logging.getLogger(__name__)

NUM_FOLDS = 3
MIN_CONFIDENCE = 0.25
# Jaccard similarity thresholds (word and character trigram) for two names to become a candidate pair.
MIN_WORD_SIMILARITY = 0.5
MIN_TRIGRAM_SIMILARITY = 0.4
# Capping the edit distance keeps its cost linear in the name length.
MAX_EDIT_DISTANCE = 200
AIRPORT_TYPES = (
    "large_airport",
    "medium_airport",
    "small_airport",
    "heliport",
    "closed",
)


def find_candidates(names: DataFrame, airfields: DataFrame) -> DataFrame:
    """Return candidate (``name_key``, ``gazetteer_id``) pairs, blocked by country.

    A pair qualifies on either word similarity, which tolerates reordered and extra words, or trigram similarity,
    which tolerates misspellings and missing spaces. Both similarity joins are exact, and neither threshold depends
    on the other names in the data.
    """

    def find_similar_pairs(tokens: Column, threshold: float) -> DataFrame:
        name_tokens = checkpoint(
            names.select("name_key", "country", tokens.alias("words"))
        )
        airfield_tokens = checkpoint(
            airfields.select("gazetteer_id", "country", tokens.alias("words"))
        )
        pairs = similarity_join(name_tokens, airfield_tokens, threshold, ["country"])
        for words_col, tokens_df in (
            ("left_words", name_tokens),
            ("right_words", airfield_tokens),
        ):
            pairs = lookup(
                pairs,
                tokens_df.withColumnRenamed("words", words_col),
                ["country", words_col],
            ).drop(words_col)
        return pairs.select("name_key", "gazetteer_id")

    match_by_words = partial(
        find_similar_pairs, sort_array("words"), MIN_WORD_SIMILARITY
    )
    match_by_trigrams = partial(
        find_similar_pairs, trigram_set(col("words")), MIN_TRIGRAM_SIMILARITY
    )
    return union_all(
        run_concurrently(names.sparkSession, match_by_words, match_by_trigrams)
    ).distinct()


def pair_features() -> Column:
    """Build a pair's feature array: similarity of ``words`` to ``listed_words``, plus the one-hot airport type."""
    words = col("words")
    listed_words = col("listed_words")
    overlap = size(array_intersect(words, listed_words))
    features = [
        _edit_similarity(words, listed_words),
        _edit_similarity(sort_array(words), sort_array(listed_words)),
        overlap / size(words),
        overlap / size(listed_words),
        col("name") == col("listed_name"),
        *[
            col("airport_type").eqNullSafe(airport_type)
            for airport_type in AIRPORT_TYPES
        ],
    ]
    return array(*[feature.cast("double") for feature in features])


def predict_out_of_fold(pairs: DataFrame) -> DataFrame:
    """Add each pair's ``confidence`` from a logistic regression trained on the labelled pairs of the other folds.

    If the training folds do not contain both classes, no model can be fitted and the first feature is used instead.
    """
    label = col("label")
    materialized = measure(
        pairs, classes=collect_set(when(label.isNotNull(), struct("fold", "label")))
    )

    def score_fold(fold: int) -> DataFrame:
        holdout_df = materialized.frame.where(col("fold") == fold)
        confidence = col("features")[0]
        if (
            len(
                {
                    row.label
                    for row in materialized.metrics["classes"]
                    if row.fold != fold
                }
            )
            == 2
        ):
            train_df = materialized.frame.where(
                (col("fold") != fold) & label.isNotNull()
            )
            confidence = LogisticModel.fit(train_df).probability()
        return holdout_df.withColumn("confidence", confidence)

    return union_all(
        run_concurrently(
            pairs.sparkSession,
            *[partial(score_fold, fold) for fold in range(NUM_FOLDS)],
        )
    )


def build_labelled_pairs(airports: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return candidate pairs per distinct ``name_key``, with ``features``, ``fold`` and ``label`` (null if unknown).

    The model cannot distinguish identical names, so both sides are deduplicated first. Of the airfields that share
    a country, name and type, only the lowest ``gazetteer_id`` is a candidate.
    """
    words = tokenize_name(strip_accents(col("name")))
    distinct_names = airports.groupBy("name_key").agg(count("known_id").alias("known"))
    names = measure(distinct_names.select("*", "name_key.*").withColumn("words", words))
    country = col("iso_country").alias("country")
    name = lower("airport_name").alias("name")
    deduplicated = gazetteer.groupBy(country, name, "airport_type").agg(
        F.min("gazetteer_id").alias("gazetteer_id")
    )
    airfields = measure(
        deduplicated.where(col("country").isNotNull()).withColumn("words", words)
    )

    airfield_cols = [
        "gazetteer_id",
        "airport_type",
        col("name").alias("listed_name"),
        col("words").alias("listed_words"),
    ]
    known_matches = airports.groupBy(
        "name_key", col("known_id").alias("gazetteer_id")
    ).count()
    pairs = find_candidates(names.frame, airfields.frame).join(
        known_matches, ["name_key", "gazetteer_id"], "left"
    )
    return lookup(
        lookup(pairs, names, "name_key"),
        airfields.select(*airfield_cols),
        "gazetteer_id",
    ).select(
        "name_key",
        col("gazetteer_id").alias("predicted_id"),
        pmod(xxhash64("name_key"), lit(NUM_FOLDS)).alias("fold"),
        when(col("known") > 0, col("count").isNotNull()).cast("double").alias("label"),
        pair_features().alias("features"),
    )


def learn_airport_name_matcher(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a gazetteer name matcher on the exact ident matches and apply it to all named airports.

    Predictions are out-of-fold, so the share of known matches recovered is a held-out accuracy. Writes
    ``matches``, ``accuracy``, and the ``proposals`` for airports without a known gazetteer entry.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    gazetteer = read_table(spark, data_dir, "gazetteer")
    named_airports = get_airport_names(
        read_table(spark, data_dir, "airport_obs")
    ).where(col("airport_name").isNotNull())
    name_key = struct(
        airport_country("airport_code").alias("country"),
        lower("airport_name").alias("name"),
    )
    with_known_id = join_gazetteer(
        named_airports, gazetteer, how="left"
    ).withColumnRenamed("gazetteer_id", "known_id")
    airports = checkpoint(
        with_known_id.select("airport_code", "known_id", name_key.alias("name_key"))
    )

    scored = predict_out_of_fold(build_labelled_pairs(airports, gazetteer)).select(
        "name_key", "predicted_id", "confidence"
    )
    confident_pairs = scored.where(col("confidence") >= MIN_CONFIDENCE)
    best_matches = select_first_per_key(
        confident_pairs, ["name_key"], [-col("confidence"), "predicted_id"]
    )
    matches = measure(
        lookup(airports, best_matches, "name_key", "left").drop("name_key"),
        lambda df: write_table(df, f"{output_dir}/matches"),
        known=count("known_id"),
        found_again=count_if(col("known_id") == col("predicted_id")),
    )
    counts = matches.metrics
    accuracy = {
        **counts,
        "accuracy": (
            counts["found_again"] / counts["known"] if counts["known"] else float("nan")
        ),
    }
    proposals = matches.frame.where(
        "known_id IS NULL AND predicted_id IS NOT NULL"
    ).drop("known_id")
    write_tables(
        {"accuracy": create_single_row_df(spark, accuracy), "proposals": proposals},
        output_dir,
    )
    log.info("Name matching, held out: %s", accuracy)
    return matches.frame


def _edit_similarity(left_words: Column, right_words: Column) -> Column:
    """Return 1 minus the normalized edit distance of the concatenated words, or 0 above ``MAX_EDIT_DISTANCE``."""
    texts = array_join(left_words, ""), array_join(right_words, "")
    distance = levenshtein(*texts, MAX_EDIT_DISTANCE)
    return when(distance >= 0, 1 - distance / greatest(*map(length, texts))).otherwise(
        0.0
    )
