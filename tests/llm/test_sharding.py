import random
from collections import Counter, defaultdict

from pyspark.sql import Row

from aerotally.llm.sharding import (
    assign_balanced_shards,
    link_exact_duplicates,
    approve_move_buckets,
    compute_text_sizes,
)
from tests.llm.support import make_documents_df, random_text, table
from tests.support import rows

NODES = "doc_id long, size long"
LINKS = "src long, dst long"


def validate_shard_assignment(assignments, num_shards, slack=0.0):
    """Assert that shards are balanced and slots are contiguous, then return a doc_id-to-shard mapping."""
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, shard, slot in assignments:
        loads[shard] += size
        slots_by_shard[shard].append(slot)
    mean_load = loads.total() / num_shards
    assert max(loads.values()) <= mean_load + max(
        slack * mean_load + 1, *(size for _, size, *_ in assignments)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert set(loads) <= set(range(num_shards))
    return {doc_id: shard for doc_id, _, shard, _ in assignments}


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(spark):
    rng = random.Random(1)
    texts = [
        text for _ in range(60) for text in [random_text(rng, 8)] * rng.randint(2, 6)
    ] + [None, ""]
    num_small_group_docs = len(texts)
    texts += [random_text(rng, 20)] * 400 + [
        random_text(rng, rng.randint(1, 40)) for _ in range(700)
    ]
    sizes_df = compute_text_sizes(make_documents_df(spark, texts))
    shard_by_doc = validate_shard_assignment(
        rows(assign_balanced_shards(sizes_df, link_exact_duplicates(sizes_df), 8)), 8
    )
    assert len(shard_by_doc) == len(texts)
    text_shard_pairs = {
        (text or "", shard_by_doc[doc_id])
        for doc_id, text in enumerate(texts[:num_small_group_docs])
    }
    assert len(text_shard_pairs) <= 1.15 * len(dict(text_shard_pairs))


def test_label_propagation_reduces_edge_cut(spark):
    rng = random.Random(2)
    edges = [
        (node, node // 20 * 20 + rng.randrange(20))
        for node in range(400)
        for _ in range(3)
    ]
    graph_dfs = table(
        spark, [(node, rng.randint(5, 15)) for node in range(400)], NODES
    ), table(spark, edges, LINKS)

    def count_cut_edges(passes):
        shard_by_doc = validate_shard_assignment(
            rows(assign_balanced_shards(*graph_dfs, 4, slack=0.05, passes=passes)),
            4,
            slack=0.05,
        )
        return sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges)

    assert count_cut_edges(7) < count_cut_edges(0) / 3


def test_handles_null_duplicate_and_out_of_range_rows(strained):
    session = strained()
    nodes_df = table(
        session, [(1, 2), (1, 3), (2, None), (3, -4), (None, 9), (4, 10**12)], NODES
    )
    edges_df = table(
        session, [(1, 2), (2, 1), (1, 2), (3, 3), (3, 99), (None, 1)], LINKS
    )
    assignments = rows(assign_balanced_shards(nodes_df, edges_df, 3))
    assert [row[:2] for row in assignments] == [(1, 5), (2, 1), (3, 1), (4, 10**12)]
    assert (
        validate_shard_assignment(assignments, 3)[1]
        == validate_shard_assignment(assignments, 3)[2]
    )


def test_empty_input_returns_no_assignments(spark):
    assert (
        rows(
            assign_balanced_shards(table(spark, [], NODES), table(spark, [], LINKS), 8)
        )
        == []
    )


def test_full_shards_can_swap_but_not_exceed_capacity():
    MoveBucket = Row("lot", "shard", "target", "size", "gain")
    loads = [10, 10, 10]
    buckets = [
        MoveBucket(0, 0, 1, 4, 9),
        MoveBucket(1, 1, 0, 4, 9),
        MoveBucket(2, 2, 0, 1, 1),
    ]
    assert sorted(approve_move_buckets(buckets, loads, capacity=10)) == [0, 1]
    assert loads == [10, 10, 10]
