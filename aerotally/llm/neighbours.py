"""Approximate Euclidean nearest neighbours by multi-probe LSH (Datar et al., SoCG 2004; Lv et al., VLDB 2007).

Each hash projects a vector onto a Gaussian direction and quantizes the result into slots; several hashes combine into
a table's bucket. A neighbour outside the query's bucket most likely lies just across the slot boundaries closest to
the query, so nearby buckets are probed in that order. Few tables are then needed, which limits vector replication.

Vectors and probes are joined by bucket. Skewed buckets are salted, and candidate pairs are never materialized:
each task merges the candidates from its buckets, reranks them by exact distance and emits only the top k.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from aerotally.llm.corpus import bounded_sample
from aerotally.llm.shard_join import join_shards
from aerotally.llm.words import RaggedArray, concat_ranges, ragged_from_arrow
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import MaterializedFrame, measure, scratch, stage
from aerotally.session import register_pickle_by_value, get_parallelism

register_pickle_by_value(__name__)

MAX_HASHES = 32
# Slot width, as a multiple of the distance from a vector to its k-th nearest neighbour.
SLOT_WIDTH = 3.0
HASH_BATCH_SIZE = 256
CACHE_BLOCK_ROWS = 512


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of ``tables`` tables, each with ``hashes`` hash functions of slot width ``width``.

    A query probes ``probes`` buckets in total.
    """

    dimensions: int
    tables: int
    hashes: int
    width: float
    probes: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table."""
        return self._locate(vectors)[0]

    def probe_sequence(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector across all tables, lowest cost first.

        A bucket's cost is the sum of squared distances to the slot boundaries crossed to reach it. Costs are
        additive, so pruning to the cheapest ``probes`` buckets after each hash does not change the result.
        """
        base_buckets, slot_offsets, multipliers = self._locate(vectors)
        buckets = base_buckets[:, :, None]
        costs = np.zeros((*base_buckets.shape, 1))
        for i in range(self.hashes):
            offset = slot_offsets[:, :, i, None]
            multiplier = multipliers[:, i, None]
            buckets = np.concatenate(
                [buckets, buckets - multiplier, buckets + multiplier], axis=2
            )
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=2
            )
            if costs.shape[2] > self.probes:
                best = np.argpartition(costs, self.probes, axis=2)[:, :, : self.probes]
                buckets = np.take_along_axis(buckets, best, 2)
                costs = np.take_along_axis(costs, best, 2)
        best = np.argsort(costs.reshape(len(base_buckets), -1), axis=1, kind="stable")[
            :, : self.probes
        ]
        return np.take_along_axis(buckets.reshape(len(base_buckets), -1), best, 1)

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bucket ids, the offset within each slot (0 to 1), and the bucket id increment per slot."""
        rng = np.random.RandomState(0)
        shape = (self.tables, MAX_HASHES)
        directions = rng.standard_normal((self.dimensions, *shape))[:, :, : self.hashes]
        shifts = rng.random_sample(shape)
        multipliers = rng.randint(1 << 62, size=shape, dtype=np.int64) | 1
        projections = np.clip(
            np.tensordot(vectors, directions, 1) / self.width
            + shifts[:, : self.hashes],
            -1e15,
            1e15,
        )
        slots = np.floor(projections)
        buckets = (slots.astype(np.int64) * multipliers[:, : self.hashes]).sum(
            axis=2
        ) + np.arange(self.tables)
        return buckets, projections - slots, multipliers


class IndexPartition:
    """In-memory index of the vectors in the buckets assigned to one task."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("bucket")
        self.buckets = rows["bucket"].to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows["embedding"])
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)

    def nearest(
        self, query_id: int, query: np.ndarray, probes: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` nearest ids in the probed buckets, excluding ``query_id``, with their exact distances.

        Dot products approximate each squared distance within a known rounding error. Exact distances are computed
        only for the vectors that could still be in the top ``k``.
        """
        starts = np.searchsorted(self.buckets, probes)
        candidates = concat_ranges(
            starts, np.searchsorted(self.buckets, probes, "right") - starts
        )
        candidates = candidates[self.ids[candidates] != query_id]
        dimensions = self.vectors.shape[1]
        query, query_tail = np.split(
            np.pad(query, (0, max(dimensions - len(query), 0))), [dimensions]
        )
        chunks = np.split(
            candidates, range(CACHE_BLOCK_ROWS, len(candidates), CACHE_BLOCK_ROWS)
        )
        sq_norm_sums = (
            self.squares[candidates] + query @ query + query_tail @ query_tail
        )
        approx_sq_dists = sq_norm_sums - 2 * np.concatenate(
            [self.vectors.take(chunk, axis=0) @ query for chunk in chunks]
        )
        error = sq_norm_sums * 4 * (dimensions + 2) * np.finfo(np.float64).eps
        for limit in (k * 4**attempt for attempt in count(1)):
            bound = (
                np.partition(approx_sq_dists + error, limit)[limit]
                if limit < len(candidates)
                else np.inf
            )
            shortlist = candidates[~(approx_sq_dists - error > bound)]
            ids = self.ids[shortlist]
            sq_dists = (
                np.square(self.vectors[shortlist] - query).sum(axis=1)
                + query_tail @ query_tail
            )
            ranking = np.lexsort((ids, np.sqrt(sq_dists)))
            top_k = ranking[np.sort(np.unique(ids[ranking], return_index=True)[1])[:k]]
            if len(shortlist) == len(candidates) or (
                len(top_k) == k and sq_dists[top_k[-1]] <= bound
            ):
                return ids[top_k], np.sqrt(sq_dists[top_k])


@dataclass(frozen=True)
class VectorIndex:
    """A materialized index of ``vec_id``, ``embedding`` and ``buckets`` for ``k``-nearest-neighbour search."""

    rows: MaterializedFrame
    family: HashFamily
    k: int
    task_rows: int

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the exact distance, with ties broken by the smaller id. A query's results exclude its own id
        and contain no duplicate ids. Queries with fewer than ``k`` results fall back to brute-force search.
        """
        with scratch(queries.sparkSession) as persist:
            hashed_queries = stage(
                _assign_buckets(
                    _deduplicate_queries(queries),
                    self.family.dimensions,
                    self.family.probe_sequence,
                )
            )
            results = persist(
                self._nearest(self.rows.frame, hashed_queries, self.family.tables)
            )
            complete_ids = results.where(col("rank") == self.k).select("query_id")
            incomplete_queries = measure(
                hashed_queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
            if not incomplete_queries.rows:
                return results
            return persist(
                results.join(complete_ids, "query_id").union(
                    self.search_exactly(incomplete_queries.frame)
                )
            )

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Run a brute-force search over all indexed vectors, with the same output schema as :meth:`search`."""
        single_bucket = array(lit(0).cast("long"))
        vectors, bucketed_queries = (
            df.withColumn("buckets", single_bucket)
            for df in (self.rows.frame, _deduplicate_queries(queries))
        )
        return self._nearest(vectors, bucketed_queries, tables=1)

    def recall(self, queries: DataFrame) -> float:
        """Return the fraction of the queries' true neighbours that :meth:`search` finds, or 1 if they have none."""
        approx_results = self.search(queries).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        comparison = self.search_exactly(queries).join(
            approx_results, ["query_id", "vec_id"], "left"
        )
        return comparison.agg(
            coalesce(try_divide(F.count("found"), F.count("*")), lit(1.0))
        ).first()[0]

    def _nearest(
        self, vectors: DataFrame, queries: DataFrame, tables: int
    ) -> DataFrame:
        k = self.k

        def rerank(
            shard_rows: pa.Table, query_batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            partition = IndexPartition(shard_rows)
            for batch in query_batches:
                query_columns = (
                    ragged_from_arrow(batch["embedding"]).each(),
                    ragged_from_arrow(batch["probes"]).each(),
                )
                for query_id, query, probes in zip(
                    batch["query_id"].to_numpy(), *query_columns
                ):
                    ids, scores = partition.nearest(
                        query_id, query.astype(np.float64), probes, k
                    )
                    yield pa.record_batch(
                        {
                            "query_id": np.full(len(ids), query_id),
                            "vec_id": ids,
                            "score": scores,
                        }
                    )

        num_shards = max(
            get_parallelism(vectors.sparkSession),
            math.ceil(self.rows.rows * tables / self.task_rows),
        )
        shard = pmod(xxhash64("bucket", "part"), lit(num_shards)).alias("cell")
        entries = vectors.select(
            "vec_id", "embedding", explode("buckets").alias("bucket")
        )
        salt_counts = entries.groupBy("bucket").agg(
            ceil(4 * F.count("*") / self.task_rows).alias("parts")
        )
        skewed_buckets = measure(salt_counts.where(col("parts") > 1))
        num_salts = coalesce("parts", lit(1))
        salted_entries = lookup(entries, skewed_buckets, "bucket", "left").withColumn(
            "part", pmod(xxhash64("vec_id"), num_salts)
        )
        probes = lookup(
            queries.select("vec_id", explode("buckets").alias("bucket")),
            skewed_buckets,
            "bucket",
            "left",
        )
        probes_by_shard = probes.withColumn(
            "part", explode(sequence(lit(0), num_salts - 1))
        ).groupBy("vec_id", shard)
        requests = probes_by_shard.agg(collect_list("bucket").alias("probes")).join(
            queries.drop("buckets"), "vec_id"
        )
        sharded_vectors = salted_entries.select(shard, "bucket", "vec_id", "embedding")
        sharded_queries = requests.withColumnRenamed("vec_id", "query_id")
        shard_results = join_shards(
            sharded_vectors,
            sharded_queries,
            "cell",
            rerank,
            "query_id long, vec_id long, score double",
        )

        merged = shard_results.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return merged.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a non-null, nonzero ``embedding`` that has no null or non-finite components."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").where(is_valid)


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    tables: int = 4,
    probes: int = 512,
    sample_rows: int = 128,
    task_rows: int = 100_000,
) -> VectorIndex:
    """Index the rows that pass :func:`filter_valid_vectors`, using the finest buckets expected to reach ``recall``.

    Recall is estimated on at most ``sample_rows`` rows, against their true neighbours among all rows. Among identical
    vectors, only the ``k + 1`` smallest ids can ever be returned, so only those are indexed. Shorter vectors are
    zero-padded, duplicate rows count once, and other columns are ignored. Each task holds about ``task_rows`` vectors.
    """
    with scratch(vectors.sparkSession) as persist:
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        retained = (
            filter_valid_vectors(vectors)
            .distinct()
            .withColumn("copy", duplicate_rank)
            .where(col("copy") <= k + 1)
        )
        rows = measure(
            retained.drop("copy"), stage, dimensions=F.max(size("embedding"))
        )
        dimensions = rows.metrics["dimensions"] or 1
        sample = stage(bounded_sample(rows.frame, "vec_id", sample_rows))
        base_family = HashFamily(dimensions, tables, hashes=0, width=1.0, probes=probes)
        ground_truth = VectorIndex(rows, base_family, k, task_rows).search_exactly(
            sample
        )
        true_pairs = (
            rows.frame.join(broadcast(ground_truth), "vec_id")
            .dropDuplicates(["query_id", "vec_id"])
            .toArrow()
        )
        family = _tune_hash_family(
            base_family, sample.toArrow().sort_by("vec_id"), true_pairs, recall
        )
        return VectorIndex(
            measure(_assign_buckets(rows.frame, dimensions, family.buckets), persist),
            family,
            k,
            task_rows,
        )


def _tune_hash_family(
    base_family: HashFamily,
    sample: pa.Table,
    true_pairs: pa.Table,
    target_recall: float,
) -> HashFamily:
    """Return the family with the most hashes that still reaches ``target_recall`` on the sample's ``true_pairs``."""
    if not true_pairs.num_rows:
        return base_family
    queries, neighbours = (
        _to_matrix(rows["embedding"], base_family.dimensions)
        for rows in (sample, true_pairs)
    )
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), true_pairs["query_id"].to_numpy()
    )

    def meets_recall(family: HashFamily) -> bool:
        collisions = (
            family.probe_sequence(queries)[query_indices][:, None, :]
            == family.buckets(neighbours)[:, :, None]
        )
        return collisions.any(axis=(1, 2)).mean() >= target_recall

    radius = float(np.quantile(true_pairs["score"].to_numpy(), 0.9)) or 1.0
    for doublings in count():
        width = SLOT_WIDTH * radius * 2**doublings
        trials = (
            replace(base_family, hashes=hashes, width=width)
            for hashes in range(1, MAX_HASHES + 1)
        )
        if passing := list(takewhile(meets_recall, trials)):
            return passing[-1]


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Return one valid vector per id, keeping the lexicographically largest if there are several."""
    return (
        filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _assign_buckets(
    vectors: DataFrame, dimensions: int, bucket_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def append_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(HASH_BATCH_SIZE):
                buckets = bucket_fn(
                    _to_matrix(batch["embedding"], dimensions)[:, :dimensions]
                )
                bucket_lists = RaggedArray(
                    buckets.ravel(), np.arange(len(buckets) + 1) * buckets.shape[1]
                )
                yield batch.append_column("buckets", bucket_lists.to_arrow())

    return vectors.mapInArrow(
        append_buckets,
        vectors.withColumn("buckets", lit(None).cast("array<long>")).schema,
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    ragged = ragged_from_arrow(vectors)
    matrix = np.zeros((len(vectors), ragged.sizes().max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < ragged.sizes()[:, None]] = ragged.values
    return matrix
