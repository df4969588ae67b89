import random
from itertools import pairwise

import numpy as np
import pytest

from aerotally.operators import graph
from aerotally.operators.lineage import checkpoint, measure
from tests.support import rows

EDGES_SCHEMA = "src int, dst int"


def test_page_rank_matches_numpy_power_iteration(either_way):
    rng = random.Random(1)
    edges = [(0, node, rng.randint(1, 9)) for node in range(1, 30)] + [
        (1, 2, 50),
        (2, 1, 5),
        (30, 31, 1),
    ]
    weights = np.zeros((32, 32))
    for src, dst, weight in edges:
        weights[[src, dst], [dst, src]] += weight
    expected = np.full(32, 1 / 32)
    for _ in range(7):
        expected = 0.2 / 32 + 0.8 * weights @ (expected / weights.sum(axis=0))
    scores_df = graph.page_rank(
        either_way.createDataFrame(
            edges + [(40, 41, 0)], f"{EDGES_SCHEMA}, weight long"
        ),
        7,
        0.8,
    )
    assert [score for _, score in rows(scores_df, "node", "score")] == pytest.approx(
        expected
    )


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    stage_calls, original_stage = [], graph.stage
    monkeypatch.setattr(
        graph, "stage", lambda df: stage_calls.append(df) or original_stage(df)
    )
    edges = [*pairwise(range(300)), (1000, 1001), (2000, 2000)]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, EDGES_SCHEMA)
    )
    assert rows(components_df.groupBy("component").count(), "count") == [(2,), (300,)]
    assert len(stage_calls) < 25


def test_breadth_first_search_breaks_ties_by_smallest_predecessor(
    either_way, monkeypatch
):
    monkeypatch.setattr(graph, "LAYERS_PER_UNION", 2)
    edges_df = either_way.createDataFrame(
        [(0, 2), (0, 1), (1, 2), (2, 3), (1, 3), (3, 4), (8, 9)], EDGES_SCHEMA
    )
    start_nodes = measure(either_way.createDataFrame([(0,)], "node int"))
    paths_df = graph.breadth_first_search(
        checkpoint(graph.symmetrize_edges(edges_df)), start_nodes
    )
    assert sorted(rows(paths_df, "node", "steps", "via")) == [
        (0, 0, None),
        (1, 1, 0),
        (2, 1, 0),
        (3, 2, 1),
        (4, 3, 3),
    ]


def test_transitive_closure_handles_long_cycle(spark):
    num_nodes = 40
    cycle_df = spark.createDataFrame(
        [(node, (node + 1) % num_nodes) for node in range(num_nodes)], EDGES_SCHEMA
    )
    expected = [
        (src, dst, (dst - src) % num_nodes)
        for src in range(num_nodes)
        for dst in range(num_nodes)
        if src != dst
    ]
    assert rows(graph.transitive_closure(cycle_df)) == expected
