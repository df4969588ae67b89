"""Tests that cube repair exactly restores a consistent cube after deliberate corruption."""

import random
from collections import Counter
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from aerotally.functions.amounts import ZERO_TOLERANCE
from aerotally.operators.reconcile import reconcile_hierarchy, violations
from aerotally.plans.observations import AIRPORT_CELL_KEY
from aerotally.quality import totals
from aerotally.quality.repair import _build_published_blocks, repair_cube_totals
from aerotally.sources.tables import read_table
from tests.support import make_observation, rows, get_shuffle_row_counts

PARENTS = {
    "DE_AAAA": "DE",
    "DE_BBBB": "DE",
    "DE_O": "DE",
    "GB_CCCC": "GB",
    "DE": "FOREIGN",
    "GB": "FOREIGN",
}
CODE_LIST_ROWS = [
    {"place_code": code, "parent_code": parent}
    for code, parent in (PARENTS | {"FOREIGN": "TOTAL"}).items()
]
CELL_KEY = ("stopover_code", "movement_code", "service_code", "time_period")


def make_consistent_cube(rng):
    cube = Counter()
    airports = ["DE_AAAA", "DE_BBBB", "GB_CCCC"]
    months = [f"{month:02}/2024" for month in range(1, 13)]
    for airport, direction, service, month in product(
        airports, ["ARRIVAL", "DEPARTURE"], ["REGULAR", "OTHER"], months
    ):
        amount = rng.randint(1, 999)
        places = [airport, PARENTS[airport], "FOREIGN"]
        for cell in product(
            places, [direction, "TOTAL"], [service, "COMMERCIAL"], [month, "2024"]
        ):
            cube[cell] += amount
    return dict(cube)


def run_repair(session, data, cube):
    observations = [
        make_observation(value, **dict(zip(CELL_KEY, cell)))
        for cell, value in cube.items()
    ]
    data_dir = data(airport_obs=observations, area_codes=CODE_LIST_ROWS)
    return {
        row[:-2]: row[-2:]
        for row in rows(
            repair_cube_totals(session, data_dir), *CELL_KEY, "obs_value", "repair"
        )
    }


def test_restores_incorrect_and_missing_values_exactly(either_way, data):
    rng = random.Random(5)
    original_cube = make_consistent_cube(rng)
    corrupted_cells = rng.sample(sorted(original_cube), 45)
    incorrect_cells = corrupted_cells[:15]
    null_cells = corrupted_cells[15:30]
    dropped_cells = corrupted_cells[30:]
    published = {
        cell: value
        for cell, value in original_cube.items()
        if cell not in dropped_cells
    }
    published |= {
        cell: original_cube[cell] + rng.randint(1, 500) for cell in incorrect_cells
    } | dict.fromkeys(null_cells)
    expected_repairs = dict.fromkeys(incorrect_cells, "corrected") | dict.fromkeys(
        null_cells + dropped_cells, "filled"
    )
    assert run_repair(either_way, data, published) == {
        cell: (original_cube[cell], expected_repairs.get(cell, "kept"))
        for cell in original_cube
    }


def test_unlisted_airport_is_assigned_to_its_country(spark, data):
    original_cube = make_consistent_cube(random.Random(6))
    published = {
        (place.replace("CCCC", "LOST"), *rest): value
        for (place, *rest), value in original_cube.items()
    }
    assert run_repair(spark, data, published) == {
        cell: (value, "kept") for cell, value in published.items()
    }


def test_unpublished_airport_traffic_is_allocated_to_lowest_level_area(spark, data):
    original_cube = make_consistent_cube(random.Random(6))
    residual_buckets = {"DE_BBBB": "DE_O", "GB_CCCC": "GB_UNLISTED_O"}
    published = {
        cell: value
        for cell, value in original_cube.items()
        if cell[0] not in residual_buckets
    }
    filled = {
        (residual_buckets[place], *rest): (value, "filled")
        for (place, *rest), value in original_cube.items()
        if place in residual_buckets
    }
    assert (
        run_repair(spark, data, published)
        == {cell: (value, "kept") for cell, value in published.items()} | filled
    )


def test_preserves_area_totals_when_evidence_is_insufficient_to_reparent_airport(
    spark, data
):
    key_suffix = ("TOTAL", "COMMERCIAL", "01/2024")
    repaired = run_repair(
        spark,
        data,
        {(place, *key_suffix): 100 for place in ("GB_LOST", "GB", "FOREIGN")},
    )
    assert [
        repaired[(place, *key_suffix)] for place in ("GB_LOST", "GB", "FOREIGN")
    ] == [(100, "kept")] * 3
    assert repaired[("GB_UNLISTED_O", *key_suffix)] == (100, "filled")


def test_total_without_breakdown_is_preserved_and_disaggregated(spark, data):
    repaired = run_repair(
        spark, data, {("GB_CCCC", "TOTAL", "COMMERCIAL", "2024"): 100}
    )
    assert repaired["GB_CCCC", "TOTAL", "COMMERCIAL", "2024"] == (100, "kept")
    assert (
        sum(
            repaired["FOREIGN", "TOTAL", "REGULAR", f"{month:02}/2024"][0]
            for month in range(1, 13)
        )
        == 100
    )


def test_repaired_sample_passes_all_reconciliation_checks(spark, sample_data, out):
    repaired_df = repair_cube_totals(spark, sample_data, out)
    repaired_df.write.parquet(f"{out}/airport_obs.parquet")
    repaired_df.limit(0).write.parquet(f"{out}/territory_obs.parquet")
    edges_df = spark.read.parquet(f"{out}/links").drop("origin")
    assert violations(
        reconcile_hierarchy(
            repaired_df, AIRPORT_CELL_KEY, "stopover_code", edges_df, ZERO_TOLERANCE
        )
    ).isEmpty()
    assert violations(
        totals.reconcile_service_totals(repaired_df, AIRPORT_CELL_KEY, ZERO_TOLERANCE)
    ).isEmpty()
    assert totals.reconcile_movement_totals(spark, out).isEmpty()
    assert totals.reconcile_annual_totals(spark, out).isEmpty()
    min_value, unchanged_ratio = repaired_df.agg(
        F.min("obs_value"), count_if(col("repair") == "kept") / count("published")
    ).first()
    assert min_value >= 0
    assert unchanged_ratio > 0.99
    zeroed_df = repaired_df.where(
        "repair = 'rebalanced' AND published > 0 AND obs_value = 0"
    )
    assert zeroed_df.count() < 0.0001 * repaired_df.count()


def test_blocks_are_built_without_shuffling_individual_cells(spark, data):
    cube = make_consistent_cube(random.Random(6))
    data_dir = data(
        airport_obs=[
            make_observation(value, **dict(zip(CELL_KEY, cell)))
            for cell, value in cube.items()
        ]
    )
    blocks_df = _build_published_blocks(read_table(spark, data_dir, "airport_obs"))
    assert max(get_shuffle_row_counts(blocks_df)) == len(cube) // 13
    assert sorted(
        observation.amount
        for row in blocks_df.collect()
        for observation in row.published
    ) == sorted(cube.values())
