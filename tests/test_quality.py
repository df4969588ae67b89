"""Tests for the side output tables of data quality checks and for matching edge cases."""

import pyarrow.parquet as pq
import pytest

from aerotally.operators.reconcile import reconcile_hierarchy
from aerotally.quality.audits import quarantine_invalid_observations
from aerotally.quality.gazetteer import (
    approx_similar_airport_names,
    find_colocated_airports,
)
from aerotally.quality.totals import (
    reconcile_airport_services,
    reconcile_movement_totals,
)
from aerotally.sources.tables import CUBE_TABLES, read_table
from aerotally.warehouse.dimensions import build_movement_service_dimensions
from tests.support import (
    get_data_file_mtimes,
    make_observation,
    rows,
    get_shuffle_row_counts,
    to_tuples,
)


@pytest.mark.parametrize(("other", "verdict"), [(2, (1, 0, True)), (3, (1, 1, False))])
def test_service_check_writes_verdict_and_violations(spark, data, out, other, verdict):
    cube = [
        make_observation(5),
        make_observation(1, service_code="REGULAR"),
        make_observation(2, service_code="REGULAR"),
        make_observation(other, service_code="OTHER"),
    ]
    reconcile_airport_services(spark, data(airport_obs=cube), out)
    assert rows(spark.read.parquet(f"{out}/verdict")) == [verdict]
    assert spark.read.parquet(f"{out}/violations").count() == verdict[1]


def test_service_report_is_sorted_across_files(strained, awkward_data, out):
    reconcile_airport_services(strained(), awkward_data, out)
    files = sorted(get_data_file_mtimes(f"{out}/report"))
    sort_keys = [
        [(code is not None, code) for code in row[:5]]
        for file in files
        for row in to_tuples(pq.read_table(file))
    ]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)


def test_every_row_is_clean_or_quarantined(spark, awkward_data, out):
    quarantined_counts = dict(
        rows(
            quarantine_invalid_observations(spark, awkward_data, out)
            .groupBy("table_name")
            .count()
        )
    )
    for name in CUBE_TABLES:
        clean_df = read_table(spark, f"{out}/clean", name)
        assert (
            clean_df.count() + quarantined_counts[name]
            == read_table(spark, awkward_data, name).count()
        )
    assert quarantine_invalid_observations(spark, f"{out}/clean").isEmpty()


def test_unlisted_dimension_members_are_reported(spark, data, out):
    build_movement_service_dimensions(
        spark,
        data(
            territory_obs=[
                make_observation(1),
                make_observation(1, service_code="MILITARY"),
            ]
        ),
        out,
    )
    assert rows(spark.read.parquet(f"{out}/unlisted_codes")) == [
        ("AirService", "MILITARY", 1)
    ]
    assert rows(spark.read.parquet(f"{out}/AircraftMovement")) == [
        (2, "TOTAL", None, True)
    ]


def test_finds_colocated_airports_across_pole_and_antimeridian(spark, data):
    coordinates = [
        (89.996, 0.0),
        (89.996, 180.0),
        (5.0, 179.998),
        (5.0, -179.998),
        (5.0, 179.98),
    ]
    gazetteer = [
        dict(gazetteer_id=n, latitude_deg=lat, longitude_deg=lon)
        for n, (lat, lon) in enumerate(coordinates)
    ]
    assert rows(
        find_colocated_airports(spark, data(gazetteer=gazetteer)), "left_id", "right_id"
    ) == [(0, 1), (2, 3)]


def test_long_names_are_compared_without_truncation(spark, data):
    # Synthetic names with thousands of tokens. The third differs from the first only in its second half.
    token_ranges = [range(5000), range(500, 5000), [*range(2500), *range(6000, 8500)]]
    gazetteer = [
        {"gazetteer_id": n, "airport_name": " ".join(map(str, tokens))}
        for n, tokens in enumerate(token_ranges)
    ]
    assert rows(approx_similar_airport_names(spark, data(gazetteer=gazetteer))) == [
        (0, 1, 0.9)
    ]


def test_movement_check_skips_places_and_years_without_direction_rows(spark, data):
    totals = [
        make_observation(5, f"01/{year}", f"ES_BASE{number}")
        for number in range(10)
        for year in range(2015, 2025)
    ]
    arrivals = [
        make_observation(2, period, "ES_BASE0", movement_code="ARRIVAL")
        for period in ("01/2020", "13/2015")
    ]
    violations_df = reconcile_movement_totals(
        spark, data(airport_obs=[*totals, *arrivals], territory_obs=totals)
    )
    assert get_shuffle_row_counts(violations_df) == [1]
    assert rows(violations_df, "table_name", "time_period", "difference") == [
        ("airport_obs", "01/2020", 3)
    ]


def test_movement_check_includes_null_and_duplicate_rows_and_skips_invalid_rows(
    either_way, data
):
    def make_arrival(*args, **overrides):
        return make_observation(*args, movement_code="ARRIVAL", **overrides)

    totals = [
        make_observation(5, period)
        for period in ("2019", "01/2020", "01/2021", "01/2022", "12/2022")
    ]
    direction_rows = [
        make_arrival(None, "2019"),
        *[make_observation(2, "12/2022", movement_code="DEPARTURE")] * 2,
    ]
    # Synthetic invalid rows; none should count as an arrival or departure.
    invalid_rows = [
        make_arrival(-1, "01/2021"),
        make_arrival(1, None),
        make_arrival(1, base=None),
        make_observation(1, "01/2020", movement_code=None),
        {},
    ]
    data_dir = data(
        airport_obs=[*totals, *direction_rows, *invalid_rows],
        territory_obs=[make_arrival(3)],
    )
    columns = ("table_name", "time_period", "arrivals", "departures", "published")
    assert rows(reconcile_movement_totals(either_way, data_dir), *columns) == [
        ("airport_obs", "12/2022", 0, 4, 5),
        ("airport_obs", "2019", 0, 0, 5),
        ("territory_obs", "01/2024", 3, 0, 0),
    ]
    assert reconcile_movement_totals(either_way, data(airport_obs=totals)).isEmpty()


def test_reconcile_hierarchy_groups_periods_by_year_before_shuffle(spark, data):
    periods = [*(f"{month:02}/2024" for month in range(1, 13)), "2024", "13/2024", None]
    place_values = [("DE", 9), ("DE_A", 2), ("DE_A", 3), ("DE_B", None)]
    data_dir = data(
        airport_obs=[
            make_observation(value, period, stopover=place)
            for place, value in place_values
            for period in periods
        ]
    )
    cube_df = read_table(spark, data_dir, "airport_obs").withColumnRenamed(
        "stopover_code", "place"
    )
    edges_df = spark.createDataFrame(
        [("DE_A", "DE"), ("DE_B", "DE")], "child string, parent string"
    )
    report_df = reconcile_hierarchy(
        cube_df, ["place", "time_period"], "place", edges_df
    )
    assert max(get_shuffle_row_counts(report_df)) == 9
    assert set(rows(report_df)) == {
        ("DE", period, 9, 5, 2, 4, False) for period in periods
    }
    assert rows(reconcile_hierarchy(cube_df, ["place"], "place", edges_df)) == [
        ("DE", 135, 75, 2, 60, False)
    ]
