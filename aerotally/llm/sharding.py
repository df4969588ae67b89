"""Partitioning a corpus into balanced shards that co-locate linked documents, using only DataFrame operations.

This is balanced label propagation (Ugander and Backstrom, WSDM 2013). Linked documents start evenly distributed. In
each pass, every document proposes a move to the shard that holds most of its neighbours, and as many moves are
approved as shard capacity allows. Unlinked documents do not affect the edge cut, so they are assigned last to
balance the shards.

Only aggregates are collected to the driver: one row per shard, and one per bucket of moves between two shards.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    from_json,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from aerotally.llm.corpus import text_or_empty
from aerotally.operators.graph import symmetrize_edges
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import MaterializedFrame, measure, scratch, stage
from aerotally.operators.numbering import add_running_total

# Moves are approved in buckets. This is the approximate bucket count; each pair of shards gets at least one.
NUM_MOVE_BUCKETS = 1 << 14
ROWS_PER_BLOCK = 100_000
MIN_BLOCK_BITS = 10


def compute_text_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, its ``size`` in UTF-8 bytes plus one for a separator, and checksums of its text.

    Null text is treated as empty.
    """
    return docs.select("doc_id", text_or_empty()).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )


def link_exact_duplicates(sizes: DataFrame) -> DataFrame:
    """Link each duplicate in the output of :func:`compute_text_sizes` to the lowest ``doc_id`` with the same text."""
    hash_columns = ["text_hash", "text_crc32"]
    canonical_docs = (
        sizes.groupBy(hash_columns)
        .agg(when(F.count("*") > 1, F.min("doc_id")).alias("dst"))
        .dropna()
    )
    return lookup(sizes, canonical_docs, hash_columns).select(
        col("doc_id").alias("src"), "dst"
    )


def assign_balanced_shards(
    nodes: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float = 0.0,
    passes: int = 12,
) -> DataFrame:
    """Return each ``doc_id`` with its ``size``, ``shard`` and ``slot``, a zero-based shuffled position in the shard.

    ``links`` has ``src`` and ``dst`` columns. Each pass reduces the number of cross-shard links, and iteration stops
    early when no move can reduce it. A shard exceeds the mean size by at most the fraction ``slack`` or one document,
    so a group too large for one shard is split. Rows with the same id are merged and their sizes summed, a size that
    is null or below 1 counts as 1, and rows with a null id are dropped. Links are deduplicated; self-loops, links to
    unknown ids and other columns are ignored.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    with scratch(nodes.sparkSession) as persist_result:
        edges = stage(
            symmetrize_edges(
                links.select("src", "dst").where(col("src") != col("dst"))
            ).distinct()
        )
        size = greatest("size", lit(1)).cast("long").alias("size")
        node_sizes = nodes.select("doc_id", size, lit(False).alias("linked"))
        nodes_and_endpoints = node_sizes.union(
            edges.select("src", lit(None), lit(True))
        )
        merged_nodes = (
            nodes_and_endpoints.groupBy("doc_id")
            .agg(F.sum("size").alias("size"), F.max("linked").alias("linked"))
            .dropna()
        )
        vertices = measure(
            merged_nodes,
            stage,
            total=F.sum("size"),
            linked=F.sum(when(col("linked"), col("size"))),
        )
        total_size, linked_size = (
            vertices.metrics[name] or 0 for name in ("total", "linked")
        )
        block_bits = max(MIN_BLOCK_BITS, (vertices.rows // ROWS_PER_BLOCK).bit_length())

        labels = measure(
            _fill_shards(
                vertices.frame.where("linked"),
                [linked_size / num_shards] * num_shards,
                block_bits,
            ),
            stage,
        )
        loads = [0] * num_shards
        for shard, load in labels.frame.groupBy("shard").sum("size").collect():
            loads[shard] = load
        capacity, full_shards = math.ceil((1 + slack) * total_size / num_shards), set()
        for iteration in range(passes):
            proposals = measure(
                _propose_moves(edges, labels, num_shards, iteration, full_shards), stage
            )
            if not proposals.rows:
                break
            moves = stage(_drop_conflicting_moves(proposals, edges))
            aggregations = F.sum("size").alias("size"), F.sum("gain").alias("gain")
            buckets = (
                moves.groupBy("lot", "shard", "target").agg(*aggregations).collect()
            )
            if approved_ids := approve_move_buckets(buckets, loads, capacity):
                labels = measure(_apply_moves(labels.frame, moves, approved_ids), stage)
            else:
                full_shards |= {bucket.target for bucket in buckets}

        assignments = labels.frame.union(
            _fill_shards(
                vertices.frame.where("NOT linked"),
                _allocate_capacity(loads, total_size - linked_size),
                block_bits,
            )
        )
        ranked = _shuffled_running_total(
            stage(assignments).withColumn("one", lit(1)), ["shard"], "one", block_bits
        )
        return persist_result(
            ranked.select("doc_id", "size", "shard", (col("so_far") - 1).alias("slot"))
        )


def approve_move_buckets(
    buckets: Sequence[Row], loads: list[int], capacity: int
) -> list[int]:
    """Return the ids of the move buckets that fit the shard quotas, updating ``loads`` in place.

    All buckets are approved initially, so that moves in opposite directions offset each other. While a shard is over
    its quota, its incoming bucket with the lowest gain per byte is rolled back.
    """
    quotas = [max(load, capacity) for load in loads]
    incoming = defaultdict(list)
    for bucket in sorted(
        buckets, key=lambda bucket: (-bucket.gain / bucket.size, bucket.lot)
    ):
        incoming[bucket.target].append(bucket)
        loads[bucket.shard] -= bucket.size
        loads[bucket.target] += bucket.size
    shards_to_check = list(range(len(loads)))
    while shards_to_check:
        shard = shards_to_check.pop()
        while loads[shard] > quotas[shard]:
            bucket = incoming[shard].pop()
            loads[shard] -= bucket.size
            loads[bucket.shard] += bucket.size
            shards_to_check.append(bucket.shard)
    return [bucket.lot for approved in incoming.values() for bucket in approved]


def _propose_moves(
    edges: DataFrame,
    labels: MaterializedFrame,
    num_shards: int,
    iteration: int,
    full_shards: Collection[int],
) -> DataFrame:
    """Propose a move for each document with more neighbours in a ``target`` shard than in its current one.

    ``gain`` is the difference in neighbour counts and ``lot`` is the move's bucket id.
    """
    neighbour_shards = lookup(
        edges,
        labels.select(col("doc_id").alias("dst"), col("shard").alias("target")),
        "dst",
    )
    labelled_edges = lookup(
        neighbour_shards.withColumnRenamed("src", "doc_id"), labels, "doc_id"
    )
    neighbour_counts = labelled_edges.groupBy(
        "doc_id", "size", "shard", "target"
    ).count()
    is_current_shard = col("target") == col("shard")
    tiebreaker = xxhash64("doc_id", "target", lit(iteration)).alias("tie")
    best_targets = neighbour_counts.groupBy("doc_id", "size", "shard").agg(
        F.max(
            when(
                ~is_current_shard & ~col("target").isin(list(full_shards)),
                struct("count", tiebreaker, "target"),
            )
        ).alias("best"),
        F.sum(when(is_current_shard, col("count")).otherwise(0)).alias("at_home"),
    )
    doc_hash = xxhash64("doc_id", lit(iteration))
    buckets_per_pair = max(1, NUM_MOVE_BUCKETS // num_shards**2)
    bucket_id = (
        col("shard").cast("long") * num_shards + col("best.target")
    ) * buckets_per_pair + pmod(doc_hash, lit(buckets_per_pair))
    gain = (col("best.count") - col("at_home")).alias("gain")
    candidates = best_targets.select(
        "doc_id",
        "size",
        "shard",
        "best.target",
        gain,
        doc_hash.alias("draw"),
        bucket_id.alias("lot"),
    )
    return candidates.where(col("gain") > 0)


def _drop_conflicting_moves(
    proposals: MaterializedFrame, edges: DataFrame
) -> DataFrame:
    """Drop the lower-ranked move of two neighbours when one would leave the shard that the other is moving to."""
    for endpoint in ("src", "dst"):
        proposal = struct(
            "shard", "target", struct("gain", "draw", "doc_id").alias("rank")
        ).alias(f"of_{endpoint}")
        edges = lookup(
            edges, proposals.select(col("doc_id").alias(endpoint), proposal), endpoint
        )
    conflicts = edges.where(
        "of_src.rank < of_dst.rank AND (of_src.target = of_dst.shard OR of_src.shard = of_dst.target)"
    )
    return proposals.frame.join(
        conflicts.select(col("src").alias("doc_id")).distinct(), "doc_id", "left_anti"
    )


def _apply_moves(
    labels: DataFrame, moves: DataFrame, approved_ids: Sequence[int]
) -> DataFrame:
    approved_buckets = labels.sparkSession.range(1, numPartitions=1).select(
        explode(_array_literal(approved_ids, "long")).alias("lot")
    )
    approved_moves = moves.join(broadcast(approved_buckets), "lot").select(
        "doc_id", "target"
    )
    return labels.join(approved_moves, "doc_id", "left").select(
        "doc_id", "size", coalesce("target", "shard").alias("shard")
    )


def _allocate_capacity(loads: Sequence[int], amount: int) -> list[float]:
    """Distribute ``amount`` so that the least-loaded shards end up with equal loads (water-filling)."""
    target_load = min(
        (cumulative_load + amount) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(target_load - load, 0) for load in loads]


def _fill_shards(
    nodes: DataFrame, capacities: Sequence[float], block_bits: int
) -> DataFrame:
    """Range-partition documents by cumulative size in shuffled order, assigning each by its midpoint."""
    midpoint = col("so_far") - col("size") / 2
    shard = F.size(
        F.filter(
            _array_literal(list(accumulate(capacities))[:-1], "double"),
            lambda boundary: boundary <= midpoint,
        )
    )
    return _shuffled_running_total(nodes, [], "size", block_bits).select(
        "doc_id", "size", shard.alias("shard")
    )


def _shuffled_running_total(
    nodes: DataFrame, keys: Sequence[str], value_column: str, block_bits: int
) -> DataFrame:
    doc_hash = xxhash64("doc_id")
    return add_running_total(
        nodes,
        keys,
        shiftright(doc_hash, 64 - block_bits),
        struct(doc_hash, "doc_id"),
        value_column,
        "so_far",
    )


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal that stays a single node in the query plan regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
