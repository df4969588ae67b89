"""Near-duplicate detection by min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", ICDM 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard similarity,
and likewise the same maximum. Keeping both gives two signature values per permutation, which halves the hashing
cost and slightly lowers the variance. Sets that match on a whole band of values share an LSH bucket.

Buckets are never expanded into all candidate pairs. Identical sets are deduplicated first. Each member is then
compared only with the bucket's pivot (its most central member), which resolves a cluster of near duplicates in
linear time. Among the unresolved members, an exact prefix filter on their rarest shingles drops those that can have
no further match, such as pages that share only boilerplate. The rest are compared in tiles, which emit at most one
edge per set. Every match is verified on the full shingle sets. Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from aerotally.llm.corpus import (
    join_documents,
    map_text_batches,
    text_or_empty,
    exclude_documents,
)
from aerotally.llm.words import (
    RaggedArray,
    distinct,
    mix64,
    permutation_multipliers,
    segment_sums,
    ragged_from_arrow,
    shingles,
    tokenize_whitespace,
    split_text_batches,
)
from aerotally.operators.graph import connected_components
from aerotally.operators.joins import lookup, salted_join
from aerotally.operators.lineage import scratch, stage
from aerotally.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Target number of sets and shingles per block (one side of a tile), and shingle columns per matrix multiplication.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 500_000
PRODUCT_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A text is represented as the set of its ``shingle_words``-word shingles, with A-Z lowercased and words split on
    ASCII whitespace. Texts match if their Jaccard similarity is at least ``threshold``. The number of bands is chosen
    so that a pair exactly at the threshold shares no bucket with probability at most ``miss``; the false negative
    rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations_per_band: int = 3
    miss: float = 1e-6

    def __post_init__(self) -> None:
        are_positive = self.shingle_words > 0 and self.permutations_per_band > 0
        if not (are_positive and 0 < self.threshold <= 1 and 0 < self.miss < 1):
            raise ValueError(f"Out of range: {self}")

    @property
    def share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def bands(self) -> int:
        collision_prob = self.threshold ** (2 * self.permutations_per_band)
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )

    def sets(self, texts: pa.Array) -> RaggedArray:
        return distinct(
            shingles(
                tokenize_whitespace(pc.ascii_lower(texts)).hashes(), self.shingle_words
            )
        )

    def links(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps * self.share.denominator
            >= (sizes + other_sizes - overlaps) * self.share.numerator
        )


def compute_min_max_signatures(sets: RaggedArray, num_permutations: int) -> np.ndarray:
    """Return each set's minimum and maximum hash under each permutation, or zeros for an empty set."""
    non_empty = np.flatnonzero(sets.sizes())
    starts = sets.bounds[non_empty]
    hashes = sets.values.astype(np.uint32)
    signatures = np.zeros((len(sets.bounds) - 1, num_permutations, 2), np.uint32)
    for i, multiplier in enumerate(permutation_multipliers(num_permutations)):
        permuted = hashes * multiplier
        signatures[non_empty, i, 0] = np.minimum.reduceat(permuted, starts)
        signatures[non_empty, i, 1] = np.maximum.reduceat(permuted, starts)
    return signatures


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components of near duplicates.

    Returns per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``kept`` (whether ``doc_id`` equals ``component_id``). A text shorter than one shingle counts as a single shingle.
    A null or blank text has no shingles and matches nothing. Duplicate input rows produce duplicate results, rows
    with a null id are excluded, and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty()).where(
        col("doc_id").isNotNull()
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    with scratch(docs.sparkSession) as persist:
        hashed_docs = stage(_compute_lsh_buckets(texts, similarity))
        sets = stage(_deduplicate_shingle_sets(hashed_docs))
        members = _get_bucket_members(sets)
        candidates = stage(
            _attach_texts(
                sets.join(members.select("set_id").distinct(), "set_id"), texts
            )
        )
        pivot_edges = stage(_link_to_pivots(members, candidates, similarity))
        unresolved = _find_unresolved_members(members, pivot_edges)
        filtered_sets = _apply_prefix_position_filters(
            candidates.join(unresolved.select("set_id", "group").distinct(), "set_id"),
            similarity,
        )
        tile_edges = _link_within_tiles(unresolved, stage(filtered_sets), similarity)
        components = connected_components(
            pivot_edges.select("src", "dst").union(tile_edges)
        ).toDF("set_id", "component")
        labeled = lookup(
            hashed_docs.drop("buckets"),
            _get_canonical_documents(sets, components),
            "set_id",
            "left",
        )
        component_id = coalesce("first", "doc_id")
        is_canonical = component_id == col("doc_id")
        return persist(
            labeled.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all retained.
    """
    by_id = near_duplicates(docs, similarity).groupBy("doc_id")
    doc_stats = by_id.agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    flagged_ids = stage(doc_stats.where(~col("kept") | (col("rows") > 1)))
    repeated_ids = flagged_ids.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return exclude_documents(docs, flagged_ids)
    deduplicated = join_documents(
        docs, repeated_ids, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return exclude_documents(docs, flagged_ids).unionByName(deduplicated)


def _compute_lsh_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the hash and size of each text's shingle set, and its LSH bucket in every band."""
    bands = similarity.bands
    permutations_per_band = similarity.permutations_per_band

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = similarity.sets(batch["text"])
            signatures = compute_min_max_signatures(
                sets, bands * permutations_per_band
            ).reshape(batch.num_rows, bands, -1)
            buckets = mix64(np.arange(bands, dtype=np.uint64))
            for row in range(2 * permutations_per_band):
                buckets = mix64(buckets + signatures[:, :, row])
            columns = {
                "set_id": segment_sums(sets).view(np.int64),
                "n_shingles": sets.sizes(),
                "buckets": RaggedArray(
                    buckets.ravel(), np.arange(batch.num_rows + 1) * bands
                ).to_arrow(),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], **columns}
            )

    return map_text_batches(
        texts,
        hash_batches,
        "doc_id long, text_hash long, set_id long, n_shingles long, buckets array<long>",
    )


def _deduplicate_shingle_sets(hashed_docs: DataFrame) -> DataFrame:
    """Return one row per non-empty shingle set, with its number of ``copies`` and its lowest-id document."""
    first_doc = min_by(struct("doc_id", "text_hash", "buckets"), "doc_id").alias(
        "first"
    )
    sets = (
        hashed_docs.where(col("n_shingles") > 0)
        .groupBy("set_id")
        .agg(count("*").alias("copies"), first_doc)
    )
    return sets.select("set_id", "copies", "first.*")


def _get_canonical_documents(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Map each set with exact or near duplicates to the smallest document id in its component, as ``first``."""
    clustered = sets.join(components, "set_id", "left").where(
        (col("copies") > 1) | col("component").isNotNull()
    )
    clustered = stage(
        clustered.select(
            "set_id", "doc_id", coalesce("component", "set_id").alias("component")
        )
    )
    canonical_ids = clustered.groupBy("component").agg(F.min("doc_id").alias("first"))
    return lookup(clustered, canonical_ids, "component").select("set_id", "first")


def _get_bucket_members(sets: DataFrame) -> DataFrame:
    """Return the members of buckets with two or more sets, each with its ``rank`` and that of the bucket's ``pivot``.

    Sets are ranked by their total bucket collisions, since a set with more is nearer the center of its cluster.
    """
    entries = sets.select("set_id", explode("buckets").alias("bucket"))
    collisions = lookup(
        entries, entries.groupBy("bucket").count().where(col("count") > 1), "bucket"
    )
    collision_count = F.sum(col("count") - 1).over(Window.partitionBy("set_id"))
    members = stage(
        collisions.select(
            "bucket",
            "set_id",
            struct(collision_count.alias("company"), "set_id").alias("rank"),
        )
    )
    return lookup(
        members, members.groupBy("bucket").agg(F.max("rank").alias("pivot")), "bucket"
    )


def _attach_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each set to the text of its first document, which takes less space than its shingle hashes."""
    first_docs = sets.select("set_id", "doc_id", "text_hash")
    return (
        join_documents(texts, first_docs, ["doc_id", "text_hash"])
        .select("set_id", "text")
        .dropDuplicates(["set_id"])
    )


def _link_to_pivots(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from each set (``src``) to the pivots of its buckets (``dst``) that meet the similarity threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            left, right = similarity.sets(batch["text"]), similarity.sets(
                batch["other_text"]
            )
            overlaps = np.array(
                [
                    len(np.intersect1d(*pair, assume_unique=True))
                    for pair in zip(left.each(), right.each())
                ]
            )
            yield batch.select(["src", "dst", "pivot"]).filter(
                similarity.links(overlaps, left.sizes(), right.sizes())
            )

    pairs = members.select(
        col("set_id").alias("src"), col("pivot.set_id").alias("dst"), "pivot"
    )
    with_pivot_text = salted_join(
        pairs.where("src != dst").distinct(),
        candidates.toDF("dst", "other_text"),
        ["dst"],
    )
    return map_text_batches(
        with_pivot_text.join(candidates.toDF("src", "text"), "src"),
        verify_pairs,
        pairs.schema,
    )


def _find_unresolved_members(members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Return the non-pivot members, with their ``group``, of each ``bucket`` where they span multiple groups.

    Such buckets may contain pairs that were neither compared nor linked. A group is identified by the
    highest-ranking pivot that its sets are linked to, so it is connected.
    """
    best_pivots = pivot_edges.groupBy(col("src").alias("set_id")).agg(
        F.max("pivot").alias("group")
    )
    non_pivots = members.where(col("set_id") != col("pivot.set_id")).join(
        best_pivots, "set_id", "left"
    )
    non_pivots = stage(
        non_pivots.select("bucket", "set_id", coalesce("group", "rank").alias("group"))
    )
    mixed_buckets = (
        non_pivots.groupBy("bucket")
        .agg((F.min("group.set_id") != F.max("group.set_id")).alias("mixed"))
        .where("mixed")
    )
    return lookup(non_pivots, mixed_buckets, "bucket", "left_semi")


def _apply_prefix_position_filters(
    unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets, with their ``shingles``, that may still match another group after prefix and position filtering.

    If the rarest shingle that two sets share is followed by few more frequent ones, their overlap must be small.
    This gives each shingle of a set a ``reach``: the maximum size of a matching set for which it could be the
    rarest shared shingle (Xiao et al., WWW 2008).
    """
    threshold = similarity.share

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield batch.select(["set_id", "group"]).append_column(
                "shingles", similarity.sets(batch["text"]).to_arrow()
            )

    schema = (
        "set_id long, group struct<company: long, set_id: long>, shingles array<long>"
    )
    sets = stage(
        unresolved.select("set_id", "group", "text").mapInArrow(
            compute_shingles, schema
        )
    )
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select(
        "set_id", "group", size, explode("shingles").alias("shingle")
    )
    spans_groups = F.min("group.set_id") != F.max("group.set_id")
    frequencies = (
        postings.groupBy("shingle")
        .agg(when(spans_groups, count("*")).alias("holders"))
        .dropna()
    )
    frequency_rank = (
        row_number()
        .over(Window.partitionBy("set_id").orderBy(desc("holders"), "shingle"))
        .cast("long")
    )
    max_match_size = floor(
        frequency_rank
        * (threshold.numerator + threshold.denominator)
        / threshold.numerator
    ) - col("size")
    prefixes = lookup(postings, frequencies, "shingle").withColumn(
        "reach", max_match_size
    )
    prefixes = stage(
        prefixes.where(
            col("reach") * threshold.denominator >= col("size") * threshold.numerator
        )
    )

    size_bounds = when(spans_groups, F.min("size")).alias("least_size"), F.max(
        "reach"
    ).alias("most_reach")
    shared_prefixes = lookup(
        prefixes, prefixes.groupBy("shingle").agg(*size_bounds).dropna(), "shingle"
    )
    return sets.join(
        shared_prefixes.where("reach >= least_size AND size <= most_reach")
        .select("set_id")
        .distinct(),
        "set_id",
    )


def _link_within_tiles(
    unresolved: DataFrame, filtered_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect all similar sets that share a bucket.

    Each bucket is split into blocks, starting with the sets outside its highest-ranking group. Each of these outer
    blocks is paired with every block to form a tile, so the top group, however large, is never compared with itself.
    """

    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        is_left = pc.equal(tile["block"], tile["across"]).to_numpy()
        is_right = pc.equal(tile["block"], tile["down"]).to_numpy()
        sets, (left, right) = ragged_from_arrow(tile["shingles"]), map(
            np.flatnonzero, (is_left, is_right)
        )
        adjacency = similarity.links(
            _count_shared_shingles(sets, left, right),
            sets.sizes()[left, None],
            sets.sizes()[right],
        )
        roots = ids.copy()
        for member, is_match in zip(left, adjacency):
            roots[np.isin(roots, roots[right[is_match]])] = roots[member]
        return pa.table({"src": ids, "dst": roots}).filter(ids != roots)

    def count_blocks(condition: Column) -> Column:
        block_fraction = greatest(
            lit(1 / BLOCK_SETS), least(col("size") / BLOCK_SHINGLES, lit(1))
        )
        return ceil(F.sum(when(condition, block_fraction).otherwise(0)))

    members = stage(
        unresolved.join(
            filtered_sets.select("set_id", F.size("shingles").alias("size")), "set_id"
        )
    )
    fingerprints = members.groupBy("bucket").agg(
        F.max("group").alias("leader"), bit_xor("set_id").alias("roster")
    )
    distinct_buckets = fingerprints.groupBy("roster", "leader").agg(
        F.min("bucket").alias("bucket")
    )
    with_leader = lookup(members, distinct_buckets, "bucket").withColumn(
        "outside", col("group") != col("leader")
    )
    is_outer = col("outside")
    block_counts = with_leader.groupBy("bucket").agg(
        count_blocks(is_outer).alias("outer"), count_blocks(~is_outer).alias("inner")
    )

    num_outer = col("outer")
    num_inner = col("inner")
    block = when(is_outer, pmod("set_id", num_outer)).otherwise(
        num_outer + pmod("set_id", num_inner)
    )
    other_block = explode(
        sequence(lit(0), when(is_outer, num_outer + num_inner).otherwise(num_outer) - 1)
    )
    with_block_counts = lookup(with_leader, block_counts.where(num_outer > 0), "bucket")
    block_pairs = with_block_counts.select(
        "bucket", "set_id", block.alias("block"), other_block.alias("other")
    )
    tiles = block_pairs.withColumns(
        {"across": least("block", "other"), "down": greatest("block", "other")}
    )
    with_shingles = tiles.join(filtered_sets.select("set_id", "shingles"), "set_id")
    return with_shingles.groupBy("bucket", "across", "down").applyInArrow(
        compute_tile_edges, "src long, dst long"
    )


def _count_shared_shingles(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles that each ``left`` set shares with each ``right`` set other than itself."""
    _, columns, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    rows = sets.owners()[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), PRODUCT_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + PRODUCT_COLUMNS)
        incidence = np.zeros(
            (len(sets.bounds) - 1, columns[in_chunk].max() - start + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
