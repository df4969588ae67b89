"""Benchmark contamination detection using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is close to zero between a short item and a long document. Following Zhu
et al. ("LSH Ensemble", VLDB 2016), items are therefore partitioned by size, the containment threshold is converted
to a Jaccard bound using each partition's size limits, and each partition uses the shortest signature that satisfies
that bound. Document signatures are computed over blocks sized per partition, so document length does not matter.

Suppose a document, split into blocks of ``b`` shingles, contains a fraction ``t`` of an item's ``q`` shingles. For
one permutation, the item has the same MinHash as some block with probability at least ``t * q / (q + b)``, however
its shingles are distributed. Any collision makes the item a candidate, which is then verified against the full text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, pmod, struct, xxhash64

from aerotally.llm.corpus import map_text_batches, text_or_empty
from aerotally.llm.words import (
    RaggedArray,
    bounds_from_sizes,
    distinct,
    permutation_multipliers,
    tokenize_normalized,
    concat_ranges,
    shingles,
    split_text_batches,
)
from aerotally.operators.lineage import measure
from aerotally.operators.reshape import union_all
from aerotally.session import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_BLOCK_SIZE = 32
# Upper bound on an item's signature size in the index. Each item also takes up to four times its text size.
SIGNATURE_BYTES = 4096
# Document signatures are computed this many blocks at a time to bound memory use on long documents.
BLOCKS_PER_BATCH = 4096


@dataclass(frozen=True)
class ContainmentConfig:
    """Search settings. A document contains an item if it has at least ``threshold`` of the item's distinct shingles.

    Case and punctuation are ignored. ``miss`` is the maximum false negative rate for an item exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.5
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.miss < 1 and self.shingle_words > 0
        ):
            raise ValueError(f"Out of range: {self}")

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return shingles(tokenize_normalized(texts).hashes(), self.shingle_words)

    def signature_length(self, min_item_size: int, block_size: int) -> int:
        jaccard = self.threshold * min_item_size / (min_item_size + block_size)
        return math.ceil(math.log(self.miss) / math.log1p(-jaccard))


class SizePartition:
    """A sorted lookup table of MinHash signatures for items whose sizes are within a factor of two."""

    def __init__(
        self,
        shingle_sets: RaggedArray,
        members: np.ndarray,
        containment: ContainmentConfig,
    ):
        sizes = shingle_sets.sizes()[members]
        self.block = max(MIN_BLOCK_SIZE, 2 * int(sizes.max()))
        self.factors = permutation_multipliers(
            containment.signature_length(int(sizes.min()), self.block)
        )
        minhashes = self._minima(
            shingle_sets.values[concat_ranges(shingle_sets.bounds[members], sizes)],
            bounds_from_sizes(sizes)[:-1],
        )
        keys = _pack_index_keys(np.arange(len(minhashes))[:, None], minhashes).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = np.tile(members, len(minhashes))[order]
        self.sieve = np.zeros(1 << (16 * len(keys)).bit_length(), bool)
        self.sieve[minhashes & np.uint32(len(self.sieve) - 1)] = True

    def matches(self, doc_shingles: RaggedArray) -> Iterator[np.ndarray]:
        """Yield arrays of (document index, item index) pairs with a MinHash collision. Pairs may be duplicated."""
        block_counts = -(-doc_shingles.sizes() // self.block)
        doc_indices = np.repeat(np.arange(len(block_counts)), block_counts)
        block_bounds = doc_shingles.bounds[doc_indices] + self.block * concat_ranges(
            np.zeros_like(block_counts), block_counts
        )
        block_bounds = np.append(block_bounds, len(doc_shingles.values))
        for batch_start in range(0, len(doc_indices), BLOCKS_PER_BATCH):
            batch_bounds = block_bounds[
                batch_start : batch_start + BLOCKS_PER_BATCH + 1
            ]
            minhashes = self._minima(
                doc_shingles.values[batch_bounds[0] : batch_bounds[-1]],
                batch_bounds[:-1] - batch_bounds[0],
            )
            permutation, block = np.nonzero(
                self.sieve.take(minhashes & np.uint32(len(self.sieve) - 1))
            )
            keys = _pack_index_keys(permutation, minhashes[permutation, block])
            start = np.searchsorted(self.keys, keys)
            end = np.searchsorted(self.keys, keys, "right")
            item_indices = self.items[concat_ranges(start, end - start)]
            yield np.column_stack(
                [np.repeat(doc_indices[batch_start + block], end - start), item_indices]
            )

    def _minima(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = hashes.astype(np.uint32)
        return np.stack(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in self.factors
            ]
        )


class ItemIndex:
    """A MinHash index of benchmark items, partitioned by size."""

    def __init__(self, texts: pa.Array, containment: ContainmentConfig):
        self.containment = containment
        self.sets = distinct(containment.shingles(texts))
        self.sizes = self.sets.sizes()
        _, size_buckets = np.frexp(self.sizes)
        partition_members = [
            np.flatnonzero(size_buckets == bucket)
            for bucket in np.unique(size_buckets[self.sizes > 0])
        ]
        self.partitions = [
            SizePartition(self.sets, members, containment)
            for members in partition_members
        ]

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item index, exact containment) for each item contained in each text."""
        doc_shingles = self.containment.shingles(texts)
        candidate_pairs = [
            pairs
            for partition in self.partitions
            for pairs in partition.matches(doc_shingles)
        ]
        doc_indices, item_indices = np.unique(
            np.concatenate([np.zeros((0, 2), int), *candidate_pairs]), axis=0
        ).T
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(doc_indices, prepend=-1)), len(doc_indices)]
        ):
            candidates = item_indices[start:end]
            sizes = self.sizes[candidates]
            in_document = np.isin(
                self.sets.values[concat_ranges(self.sets.bounds[candidates], sizes)],
                doc_shingles.run(doc_indices[start]),
            )
            for item_index, score in zip(
                candidates,
                np.add.reduceat(in_document, bounds_from_sizes(sizes)[:-1]) / sizes,
            ):
                if score >= self.containment.threshold:
                    yield doc_indices[start], item_index, score


def find_contained_items(
    docs_df: DataFrame,
    items_df: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    index_bytes: int = 128 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each row of ``docs_df`` and each item it contains.

    Document text is never shuffled. Items are broadcast in as many shards as needed to keep each index near
    ``index_bytes``; each shard costs one scan of the documents. Null and blank texts match nothing, items are
    deduplicated, and an item shorter than one shingle only matches a document consisting of exactly its words.
    """
    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty())
    measured_items = measure(
        items_df.select(col("item_id").cast("long"), text_or_empty()).distinct()
    )
    num_shards = max(
        1,
        math.ceil(
            (4 * measured_items.size_bytes + SIGNATURE_BYTES * measured_items.rows)
            / index_bytes
        ),
    )
    shard_col = pmod(xxhash64("item_id", "text"), lit(num_shards))
    return union_all(
        [
            _search_item_index(
                texts_df, measured_items.frame.where(shard_col == shard), containment
            )
            for shard in range(num_shards)
        ]
    )


def flag_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_items`` contained, their maximum ``containment`` and ``contaminated`` per document row.

    Uncontaminated documents get zeros. Rows with the same id get the same result, rows with a null id are treated
    as uncontaminated, and other columns are ignored.
    """
    aggregations = (
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("containment").alias("containment"),
    )
    match_stats_df = (
        find_contained_items(docs_df, items_df, containment)
        .groupBy("doc_id")
        .agg(*aggregations)
    )
    scored_df = (
        docs_df.select("doc_id")
        .join(match_stats_df, "doc_id", "left")
        .fillna(0, ["n_items", "containment"])
    )
    return scored_df.withColumn("contaminated", col("n_items") > 0)


def _search_item_index(
    texts_df: DataFrame, items_df: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    broadcast_items = texts_df.sparkSession.sparkContext.broadcast(items_df.toArrow())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_texts = (
            column.combine_chunks() for column in broadcast_items.value.columns
        )
        index = ItemIndex(item_texts, containment)
        for batch in split_text_batches(batches):
            if matches := list(index.search(batch["text"])):
                doc_indices, item_indices, scores = map(pa.array, zip(*matches))
                id_columns = {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "item_id": item_ids.take(item_indices),
                }
                yield pa.record_batch({**id_columns, "containment": scores})

    return map_text_batches(
        texts_df, search_batches, "doc_id long, item_id long, containment double"
    )


def _pack_index_keys(permutation: np.ndarray, minhash: np.ndarray) -> np.ndarray:
    return permutation << 32 | minhash
