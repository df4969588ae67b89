import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from aerotally.llm.neighbours import HashFamily, build_index
from tests.llm.support import table
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        distances = np.linalg.norm(np.float64(vectors) - vectors[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return neighbours


@pytest.fixture(scope="module")
def clustered(spark):
    """Return clustered vectors, their index and queries. A third of the vectors are identical, and one is an outlier."""
    rng = np.random.default_rng(1)
    vectors = np.float32(
        rng.normal(0, 40, (60, 24))[np.arange(3000) % 59]
        + rng.normal(0, 10, (3000, 24))
    )
    vectors[::3], vectors[20] = vectors[0], 1e6
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    return (
        vectors,
        build_index(vectors_df, probes=64, task_rows=400),
        vectors_df.where("vec_id % 20 = 0"),
    )


def test_search_has_high_recall_against_brute_force(clustered):
    vectors, index, queries = clustered
    actual = rows(index.search(queries))
    expected = brute_force_knn(vectors, range(0, 3000, 20), 10)
    assert index.family.hashes > 4
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(vectors[row[0]], vectors[row[2]]) for row in actual]
    )
    assert [row[2] for row in actual[:20]] == [row[2] for row in expected[:20]]
    recall = len(
        {row[0:3:2] for row in actual} & {row[0:3:2] for row in expected}
    ) / len(expected)
    assert recall >= 0.9 and index.recall(queries) == pytest.approx(recall)


def test_probes_buckets_in_distance_order():
    family = HashFamily(dimensions=8, tables=2, hashes=4, width=2.0, probes=30)
    query = np.arange(8.0)[None]
    (query_buckets,), (slot_offsets,), steps = family._locate(query)
    costs = {
        (query_buckets[table_idx] + steps[table_idx, :4] @ np.array([shifts]).T)[
            0
        ]: sum(
            {-1: offset, 0: 0, 1: 1 - offset}[shift] ** 2
            for shift, offset in zip(shifts, slot_offsets[table_idx])
        )
        for table_idx in range(2)
        for shifts in product((-1, 0, 1), repeat=4)
    }
    assert [
        costs[bucket] for bucket in family.probe_sequence(query)[0]
    ] == pytest.approx(sorted(costs.values())[:30])
    assert (
        replace(family, probes=2).probe_sequence(query).tolist()
        == family.buckets(query).tolist()
    )


def test_ignores_invalid_vectors(strained):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (3, [1.0]),
        (4, [1.0, 0.0, 5.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf]),
        (None, [1.0]),
    ]
    vectors_df = table(strained(), valid_rows + invalid_rows, VECTORS_SCHEMA)
    neighbours_df = build_index(vectors_df).search(
        vectors_df.where("vec_id = 1 OR vec_id > 4")
    )
    assert rows(neighbours_df) == [(1, 1, 3, 0.0), (1, 2, 2, 5.0), (1, 3, 4, 5.0)]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        rows(
            build_index(table(spark, [], VECTORS_SCHEMA)).search(
                table(spark, [(1, [1.0])], VECTORS_SCHEMA)
            )
        )
        == []
    )
