"""Exact Jaccard similarity joins by prefix filtering (Xiao et al., "Efficient Similarity Joins", WWW 2008).

With each set's tokens sorted by ascending frequency, two similar sets must share a token in their prefixes.
Only rare tokens therefore serve as join keys, and a token found in a third of all names yields almost no candidates.

With a small vocabulary, such as trigrams, no token is rare and most candidates are false positives. Each set
therefore has a bitmap of its tokens (Sandes et al., "Bitmap Filter", 2020), which prunes those candidates within
the join, before any pair is shuffled or materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    call_function,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from aerotally.functions.arrays import bind_once
from aerotally.operators.joins import lookup, many_to_many_join
from aerotally.operators.lineage import checkpoint, measure

BITMAP_LONGS = 4


def similarity_self_join(
    sets_df: DataFrame, threshold: float, block: Sequence[str] = ()
) -> DataFrame:
    """Return each pair of distinct ``words`` arrays in the same block with similarity of at least ``threshold``.

    Arrays must be sorted and deduplicated; empty and null arrays are ignored. Each pair appears once, with the
    blocking key, ``left_words``, ``right_words`` (the greater of the two arrays) and ``similarity``.
    """
    tagged_df = sets_df.select(*block, "words", lit(True).alias("_is_left"))
    pairs_df = _find_similar_pairs(tagged_df, threshold, block, partner=col("_is_left"))
    return pairs_df.where(
        (F.size("_short") < F.size("_long")) | (col("_short") < col("_long"))
    ).select(
        *block,
        least("_short", "_long").alias("left_words"),
        greatest("_short", "_long").alias("right_words"),
        "similarity",
    )


def similarity_join(
    left_df: DataFrame, right_df: DataFrame, threshold: float, block: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`similarity_self_join`, but pair sets from ``left_df`` with sets from ``right_df``."""
    tagged_df = left_df.select(
        *block, "words", lit(True).alias("_is_left")
    ).unionByName(right_df.select(*block, "words", lit(False).alias("_is_left")))
    short_is_left = col("_is_left")
    pairs_df = _find_similar_pairs(tagged_df, threshold, block, partner=~short_is_left)
    return pairs_df.where((F.size("_short") < F.size("_long")) | short_is_left).select(
        *block,
        when(short_is_left, col("_short")).otherwise(col("_long")).alias("left_words"),
        when(short_is_left, col("_long")).otherwise(col("_short")).alias("right_words"),
        "similarity",
    )


def _find_similar_pairs(
    tagged_df: DataFrame, threshold: float, block: Sequence[str], partner: Column
) -> DataFrame:
    """Pair each set with similar sets of equal or greater size. ``_is_left`` is the side of the shorter set."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    share = Fraction(threshold).limit_denominator(10_000)
    distinct_df = tagged_df.where(F.size("words") > 0).distinct()
    materialized_sets = measure(
        distinct_df.withColumn("_set", monotonically_increasing_id())
    )
    candidates_df = _generate_candidate_pairs(
        checkpoint(_sort_tokens_by_frequency(materialized_sets.frame, block)),
        share,
        block,
        partner,
    )
    for role in ("_short", "_long"):
        token_lookup = materialized_sets.select(
            col("_set").alias(f"{role}_set"), col("words").alias(role)
        )
        candidates_df = lookup(candidates_df, token_lookup, f"{role}_set")

    intersection_size = F.size(array_intersect("_short", "_long")).cast("bigint")
    union_size = col("_short_size") + col("_long_size") - intersection_size
    similar_df = candidates_df.where(
        intersection_size * share.denominator >= union_size * share.numerator
    )
    return similar_df.select(
        *block,
        "_is_left",
        "_short",
        "_long",
        (intersection_size / union_size).alias("similarity"),
    )


def _generate_candidate_pairs(
    ranked_df: DataFrame, share: Fraction, block: Sequence[str], partner: Column
) -> DataFrame:
    """Return pairs of sets that have a common prefix token and pass the length and bitmap filters.

    ``share`` is the similarity threshold. Each bit that differs between two bitmaps implies a token found in
    only one of the sets, so the bitmap filter has no false negatives.
    """

    def bitmap_columns(role: str) -> list[str]:
        return [f"{role}_bits_{index}" for index in range(BITMAP_LONGS)]

    def explode_prefixes(side: Column, role: str, min_overlap: Fraction) -> DataFrame:
        bitmap_chunks = [col("_bitmap")[index] for index in range(BITMAP_LONGS)]
        prefixes_df = ranked_df.select(
            *block,
            side,
            "_set",
            F.size("words").cast("bigint"),
            *bitmap_chunks,
            _prefix_tokens(min_overlap),
        )
        return prefixes_df.toDF(
            *block,
            "_is_left",
            f"{role}_set",
            f"{role}_size",
            *bitmap_columns(role),
            "_word",
        )

    short_df = explode_prefixes(col("_is_left"), "_short", 2 * share / (1 + share))
    long_df = explode_prefixes(partner, "_long", share)
    short_size = col("_short_size")
    long_size = col("_long_size")
    length_filter = (short_size <= long_size) & (
        short_size * share.denominator >= long_size * share.numerator
    )
    hamming_distance = sum(
        bit_count(col(a).bitwiseXOR(col(b)))
        for a, b in zip(bitmap_columns("_short"), bitmap_columns("_long"))
    )
    total_size = short_size + long_size
    bitmap_filter = (total_size - hamming_distance) * share.denominator >= (
        total_size + hamming_distance
    ) * share.numerator
    pairs_df = many_to_many_join(short_df, long_df, [*block, "_is_left", "_word"])
    candidates_df = pairs_df.where(
        length_filter & bitmap_filter & (col("_short_set") != col("_long_set"))
    )
    return candidates_df.drop(
        "_word", *bitmap_columns("_short"), *bitmap_columns("_long")
    ).distinct()


def _sort_tokens_by_frequency(sets_df: DataFrame, block: Sequence[str]) -> DataFrame:
    """Sort each set's tokens by ascending document frequency within its block, and add its ``_bitmap``."""
    tokens_df = sets_df.select(
        *block, "_is_left", "_set", explode("words").alias("_word")
    )
    repeated_tokens_df = (
        tokens_df.groupBy(*block, "_word")
        .agg(count("*").alias("_sets"))
        .where(col("_sets") > 1)
    )
    frequencies_df = lookup(
        tokens_df, repeated_tokens_df, [*block, "_word"], "left"
    ).fillna({"_sets": 1})
    sorted_tokens = sort_array(collect_list(struct("_sets", "_word")))["_word"]
    ranked_df = frequencies_df.groupBy(*block, "_is_left", "_set").agg(
        sorted_tokens.alias("words")
    )
    return ranked_df.withColumn("_bitmap", _bitmap(col("words")))


def _bitmap(words: Column) -> Column:
    """Build a bitmap as an array of longs, setting one bit per token based on its hash."""

    def build_chunk(positions: Column, index: int) -> Column:
        def set_bit(bits: Column, position: Column) -> Column:
            return bits.bitwiseOR(
                call_function("shiftleft", lit(1).cast("bigint"), position % 64)
            )

        chunk_positions = F.filter(
            positions, lambda position: shiftright(position, 6) == index
        )
        return aggregate(chunk_positions, lit(0).cast("bigint"), set_bit)

    bit_positions = transform(
        words, lambda token: pmod(F.hash(token), lit(64 * BITMAP_LONGS))
    )
    return bind_once(
        bit_positions,
        lambda positions: array(
            *[build_chunk(positions, index) for index in range(BITMAP_LONGS)]
        ),
    )


def _prefix_tokens(min_overlap: Fraction) -> Column:
    """Explode a set's prefix. Any set containing a ``min_overlap`` fraction of its tokens must contain a prefix token."""
    size = F.size("words").cast("bigint")
    min_shared_tokens = floor(
        (size * min_overlap.numerator + min_overlap.denominator - 1)
        / min_overlap.denominator
    )
    return explode(F.slice("words", 1, (size - min_shared_tokens + 1).cast("int")))
