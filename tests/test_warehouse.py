import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from aerotally.analytics.star_queries import airport_traffic, sum_territory_traffic
from aerotally.operators import lineage
from aerotally.sources import files
from aerotally.sources.tables import SchemaError, read_table
from aerotally.sources.versioned import VersionedTable
from aerotally.specs import spec_sql
from aerotally.warehouse import facts, refresh, releases, star
from aerotally.warehouse.dimensions import (
    build_airport_dimension,
    complete_airport_dimension,
)
from tests.support import (
    START,
    assert_same_table,
    get_data_file_mtimes,
    make_observation,
    make_revision,
    rows,
    run_sql,
    get_shuffle_row_counts,
)


def make_gazetteer_entry(gazetteer_id, ident, country="DE", name=None):
    position = {"latitude_deg": float(gazetteer_id), "longitude_deg": 0.0}
    return {
        "gazetteer_id": gazetteer_id,
        "ident": ident,
        "iso_country": country,
        "airport_name": name,
    } | position


def test_airport_dimension_excludes_totals_and_reports_unmatched_airports(
    spark, data, out
):
    names = {
        "NA": "Namibia",
        "NA_GOOD": "Duna",
        "NA_GONE": "Alba",
        "XX_FAR": "Bruma",
        "NA_O": "Rest",
        "ES705": "Isle",
    }
    data_dir = data(
        airport_obs=[
            make_observation(1, stopover=code, stopover_en=name)
            for code, name in names.items()
        ],
        gazetteer=[
            make_gazetteer_entry(1, "GOOD", "XX"),
            make_gazetteer_entry(2, "GOOD", "NA"),
            make_gazetteer_entry(3, "FAR", "XX"),
        ],
    )
    assert rows(build_airport_dimension(spark, data_dir, out)) == [
        ("Duna", "NA_GOOD", 2.0, 0.0, "NA", "Namibia", 0)
    ]
    unmatched_rows = rows(
        spark.read.parquet(f"{out}/lost_airports"), "airport_code", "reason"
    )
    assert unmatched_rows == [("NA_GONE", "no_ident"), ("XX_FAR", "no_country")]
    assert spark.read.csv(f"{out}/Airport", header=True).first().country_code == "NA"


def test_airport_coordinates_use_first_matching_source(spark, data, out):
    override = {
        "override_id": 1,
        "airport_code": "ES_AAAA",
        "entered_at": START,
    } | make_gazetteer_entry(9, None)
    data_dir = data(
        airport_obs=[
            make_observation(1, stopover=f"DE_{name}", stopover_en=name)
            for name in ("BBBB", "Duna Alba", "Bruma")
        ],
        gazetteer=[
            make_gazetteer_entry(1, "AAAA"),
            make_gazetteer_entry(2, "BBBB"),
            make_gazetteer_entry(3, "X", name="ALBA International Airport"),
        ],
        airport_overrides=[override],
    )
    airports_df = complete_airport_dimension(spark, data_dir, out)
    assert sorted(rows(airports_df, "airport_id", "position_source", "latitude")) == [
        (0, "ident", 2.0),
        (1, "none", None),
        (2, "name", 3.0),
        (3, "override", 9.0),
    ]
    assert rows(spark.read.parquet(f"{out}/unplaced_airports")) == [
        ("DE_Bruma", "Bruma")
    ]


def test_fact_load_reconciles_row_counts(either_way, data, out):
    excluded_rows = [
        make_observation(1, stopover=code) for code in ("DE", "DE_O", "DE_GONE", None)
    ]
    data_dir = data(
        airport_obs=[
            make_observation(5),
            make_observation(5),
            make_observation(10, "2024"),
            *excluded_rows,
        ],
        gazetteer=[make_gazetteer_entry(1, "AAAA"), make_gazetteer_entry(2, "BBBB")],
    )
    for _ in range(2):
        fact_df = facts.load_traffic_per_airport(either_way, data_dir, out)
        assert rows(fact_df) == [(1, 0, 2, 0, date(2024, 1, 1), 10, None, None, None)]
    assert Path(out, "TrafficPerAirport", "traffic_year=2024").is_dir()
    rejects_df = either_way.read.parquet(f"{out}/TrafficPerAirport_rejects")
    assert rows(rejects_df, "reason") == [
        ("null_place",),
        ("remainder",),
        ("unmatched_airport",),
    ]
    assert either_way.read.parquet(
        f"{out}/TrafficPerAirport_account"
    ).first().asDict() == {
        "loaded_rows": 2,
        "annual_total_rows": 1,
        "area_total_rows": 1,
        "rejected_rows": 3,
        "loaded_amount": 10,
    }


def test_warehouse_load_resumes_after_crash_and_registers_views(
    spark, awkward_data, out, monkeypatch
):
    def fail_on_airport_fact(table_name, *_):
        if table_name == "TrafficPerAirport":
            raise InterruptedError("made-up crash")

    session = spark.newSession()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(facts, "check_keys", fail_on_airport_fact)
        star.load_warehouse(session, awkward_data, out)
    mtimes_before = {
        name: get_data_file_mtimes(f"{out}/{name}") for name in star.TABLE_SCHEMAS
    }
    totals_df = star.load_star_warehouse(session, awkward_data, out)
    assert [
        name
        for name in star.TABLE_SCHEMAS
        if get_data_file_mtimes(f"{out}/{name}") != mtimes_before[name]
    ] == ["TrafficPerAirport"]
    assert_same_table(
        totals_df.toArrow(), run_sql(awkward_data, spec_sql(star.load_star_warehouse))
    )
    joined_df = session.sql(
        "SELECT * FROM TrafficPerAirport JOIN Airport ON airport_id = stopover_airport_id"
    )
    assert joined_df.count() == session.table("TrafficPerAirport").count() > 0


def test_changed_inputs_are_reloaded_and_summed_without_double_counting(
    spark, data, out
):
    gazetteer = [make_gazetteer_entry(1, "AAAA", "ES"), make_gazetteer_entry(2, "BBBB")]
    data_dir = data(airport_obs=[make_observation(1)], gazetteer=gazetteer)
    star.load_warehouse(spark, data_dir, out)
    cube_rows = [
        make_observation(amount, movement_code=movement, service_code=service)
        for movement, amount in (("ARRIVAL", 3), ("DEPARTURE", 4), ("TOTAL", 7))
        for service in ("REGULAR", "COMMERCIAL")
    ]
    shutil.copy(f"{data(airport_obs=cube_rows)}/airport_obs.parquet", data_dir)
    warehouse = star.load_warehouse(spark, data_dir, out)
    assert rows(
        airport_traffic(warehouse, ["base_country_code"]),
        "base_country_code",
        "passengers",
    ) == [("ES", 7)]
    by_movement_df = airport_traffic(warehouse, ["movement_code"])
    assert rows(by_movement_df, "movement_code", "passengers") == [
        ("ARRIVAL", 3),
        ("DEPARTURE", 4),
    ]


def test_warehouse_load_raises_on_schema_mismatch(spark, data, out):
    data_dir = data()
    pq.write_table(
        pq.read_table(f"{data_dir}/gazetteer.parquet").drop(["ident"]),
        f"{data_dir}/gazetteer.parquet",
    )
    with pytest.raises(SchemaError, match="ident should be string but is missing"):
        star.load_warehouse(spark, data_dir, out)


@pytest.mark.parametrize(
    ("job", "apply", "name", "schema"),
    [
        (
            releases.refresh_warehouse_releases,
            releases.restate_years,
            "airport_traffic",
            releases.TRAFFIC_SCHEMA,
        ),
        (
            releases.upsert_revised_cells,
            releases.merge_cells,
            "cells",
            releases.CELLS_SCHEMA,
        ),
    ],
    ids=["refresh", "upsert"],
)
def test_handles_duplicate_and_out_of_order_releases(
    spark, awkward_data, data, out, job, apply, name, schema
):
    snapshot_only_dir = data()
    shutil.copy(f"{awkward_data}/airport_obs.parquet", snapshot_only_dir)
    job(spark, snapshot_only_dir, out)
    revisions_df = read_table(spark, awkward_data, "airport_revisions")
    table = VersionedTable(spark, f"{out}/{name}", schema, "traffic_year")
    for release_no in (3, 1, 4, 3, 2):
        apply(table, revisions_df.where(col("release_no") == release_no))
    assert_same_table(
        job(spark, snapshot_only_dir, out).toArrow(),
        run_sql(awkward_data, spec_sql(job)),
    )


def test_refresh_preserves_unaffected_years_and_base_airports(spark, data, out):
    data_dir = data(
        airport_obs=[
            make_observation(1, "01/2023"),
            make_observation(2),
            make_observation(3, "02/2024"),
            make_observation(4, base="ES_BBBB"),
        ],
        airport_revisions=[make_revision(1, 1, make_observation(9))] * 2,
    )
    assert rows(
        releases.refresh_warehouse_releases(spark, data_dir, out), "passengers"
    ) == [(1,), (4,), (9,)]
    assert [
        path.name for path in Path(out).glob("airport_traffic/version=1/traffic_year=*")
    ] == ["traffic_year=2024"]


def test_airport_surrogate_keys_are_stable_when_older_release_arrives_late(
    spark, data, out
):
    revisions = [
        make_revision(1, 2, make_observation(1, stopover="ZZ_NEW")),
        make_revision(2, 1, make_observation(1, stopover="AA_LATE")),
    ]
    for received_revisions in (revisions[:1], revisions, revisions):
        keys_df = releases.extend_airport_keys(
            spark,
            data(
                airport_obs=[make_observation(1)], airport_revisions=received_revisions
            ),
            out,
        )
    assert rows(keys_df, "airport_id", "airport_code") == [
        (0, "DE_BBBB"),
        (1, "ES_AAAA"),
        (2, "ZZ_NEW"),
        (3, "AA_LATE"),
    ]


def test_only_aggregated_rows_are_staged_when_broadcast_is_disabled(
    strained, data, out, monkeypatch
):
    staged_columns = []
    original_stage = lineage._stage
    monkeypatch.setattr(
        lineage,
        "_stage",
        lambda df, owner: staged_columns.extend(df.columns)
        or original_stage(df, owner),
    )
    data_dir = data(
        airport_obs=[make_observation(5)],
        territory_obs=[make_observation(5)],
        gazetteer=[make_gazetteer_entry(1, "AAAA"), make_gazetteer_entry(2, "BBBB")],
    )
    warehouse = star.load_warehouse(strained(), data_dir, out)
    assert "passengers" in staged_columns and "obs_value" not in staged_columns
    assert rows(
        airport_traffic(warehouse, ["stopover_country_code"]), "passengers"
    ) == [(5,)]
    assert "month_start" not in staged_columns


def test_late_arriving_record_updates_sum_of_applied_release(spark, data, out):
    revisions = [
        make_revision(1, 1, make_observation(5)),
        make_revision(2, 1, make_observation(2), fetched_day=40),
    ]
    for received_revisions, expected_value, expected_outcome in (
        (revisions[:1], 5, "updated"),
        (revisions, 7, "kept"),
    ):
        merged_df = releases.upsert_revised_cells(
            spark,
            data(
                airport_obs=[make_observation(7)], airport_revisions=received_revisions
            ),
            out,
        )
        assert rows(merged_df, "obs_value", "release_no", "outcome") == [
            (expected_value, 1, expected_outcome)
        ]


def test_star_refresh_applies_releases_and_manual_overrides_after_crash(
    spark, data, out, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError("made-up crash")

    session = spark.newSession()
    override_fields = {"entered_at": START} | make_gazetteer_entry(9, None)
    revisions = [
        make_revision(1, 1, make_observation(20, "01/2023")),
        make_revision(
            2, 2, make_observation(30, stopover="AA_NEW", service_code="OTHER")
        ),
    ]
    overrides = [
        {"override_id": override_id, "airport_code": code} | override_fields
        for override_id, code in enumerate(["DE_BBBB", "ES_AAAA"])
    ]
    data_dir = data(
        airport_obs=[make_observation(1, "01/2023"), make_observation(2)],
        airport_revisions=revisions[:1],
        airport_overrides=overrides[:1],
    )
    columns = (
        "base_airport_id",
        "stopover_airport_id",
        "position_source",
        "release_no",
        "passengers",
    )
    initial_df = refresh.refresh_star_warehouse(session, data_dir, out)
    assert rows(initial_df, *columns) == [
        (1, 0, "override", 0, 2),
        (1, 0, "override", 1, 20),
    ]
    assert rows(session.read.parquet(f"{out}/unplaced_airports"), "airport_code") == [
        ("ES_AAAA",)
    ]

    mtimes_before = get_data_file_mtimes(out)
    updated_data_dir = data(
        airport_revisions=[
            *revisions,
            *revisions,
            make_revision(3, 2, make_observation(-1)),
        ],
        airport_overrides=overrides,
    )
    for name in ("airport_revisions", "airport_overrides"):
        shutil.copy(f"{updated_data_dir}/{name}.parquet", data_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "check_keys", simulate_crash)
        refresh.refresh_star_warehouse(session, data_dir, out)
    refreshed_df = refresh.refresh_star_warehouse(session, data_dir, out)
    assert rows(refreshed_df, *columns) == [
        (1, 0, "override", 1, 20),
        (1, 2, "none", 2, 30),
    ]
    written_dirs = {
        path.parent.name
        for path in get_data_file_mtimes(out).keys() - mtimes_before.keys()
    }
    assert "traffic_year=2024" in written_dirs and not written_dirs & {
        "traffic_year=2023",
        "Territory",
        "AirService",
    }
    assert rows(
        session.sql("SELECT airport_code FROM Airport WHERE latitude IS NULL")
    ) == [("AA_NEW",)]
    rejects_table = VersionedTable(
        session,
        f"{out}/TrafficPerAirport_rejects",
        refresh.REJECTS_SCHEMA,
        "release_no",
    )
    assert rows(rejects_table.read(), "reason") == [("out_of_range",)]


def test_territory_sums_count_each_passenger_once(spark, data, out):
    cube_rows = [
        make_observation(
            amount,
            period,
            territory,
            market,
            movement_code=movement,
            service_code=service,
        )
        for period, amount in (("01/2024", 5), ("02/2024", None), ("2024", 5))
        for territory in ("ES705", "ES70")
        for market in ("DE", "FOREIGN", "TOTAL")
        for movement in ("ARRIVAL", "TOTAL")
        for service in ("REGULAR", "COMMERCIAL")
    ]
    data_dir = data(
        territory_obs=cube_rows,
        area_codes=[{"place_code": "ES705", "parent_code": "ES70"}],
    )
    totals_df = sum_territory_traffic(
        spark, data_dir, out, [[], ["stopover_code", "territory_code"]]
    )
    assert rows(
        totals_df,
        "territory_code",
        "stopover_code",
        "service_code",
        "months",
        "passengers",
        "mail",
    ) == [
        ("ES705", "FOREIGN", None, 2, 5, None),
        (None, None, None, 2, 5, None),
    ]
    with pytest.raises(ValueError, match="groupings"):
        sum_territory_traffic(spark, data_dir, out, [["colour"]])


@pytest.fixture
def shuffles_into(monkeypatch):
    """Return a function that records the row count of each shuffle in writes to the named table."""

    def track_shuffles(table_name):
        shuffle_row_counts = []
        original_writer = files._writer

        def recording_writer(df, path, *args):
            if f"/{table_name}/" in path:
                shuffle_row_counts.extend(get_shuffle_row_counts(df))
            return original_writer(df, path, *args)

        monkeypatch.setattr(files, "_writer", recording_writer)
        return shuffle_row_counts

    return track_shuffles


def make_full_year_rows(num_bases):
    return [
        make_observation(month, f"{month:02}/2024", f"ES_BASE{base_index}")
        for base_index in range(num_bases)
        for month in range(1, 13)
    ]


def test_merge_shuffles_cell_level_rows_only_for_revised_base_airports(
    spark, data, shuffles_into
):
    data_dir = data(
        airport_obs=make_full_year_rows(20),
        airport_revisions=[
            make_revision(1, 1, make_observation(None, base="ES_BASE0"))
        ],
    )
    shuffle_row_counts = shuffles_into("cells")
    job = releases.upsert_revised_cells
    assert_same_table(job(spark, data_dir).toArrow(), run_sql(data_dir, spec_sql(job)))
    assert max(shuffle_row_counts) == 20


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a function that patches a reader to count rows read from its DataFrames across all scans."""

    def track_reads(target, reader_name):
        row_counter = spark.sparkContext.accumulator(0)
        original_reader = getattr(target, reader_name)

        def count_rows(batches):
            for batch in batches:
                row_counter.add(batch.num_rows)
                yield batch

        def counting_reader(*args):
            df = original_reader(*args)
            return df.mapInArrow(count_rows, df.schema)

        monkeypatch.setattr(target, reader_name, counting_reader)
        return row_counter

    return track_reads


def test_merge_scans_stored_cells_once_to_update_and_once_to_copy(
    spark, data, rows_read
):
    revisions = [make_revision(1, 1, make_observation(9, base="ES_BASE0"))]
    row_counter = rows_read(VersionedTable, "read")
    releases.upsert_revised_cells(
        spark,
        data(
            airport_obs=[*make_full_year_rows(2), make_observation(1, "2023")],
            airport_revisions=revisions,
        ),
    )
    assert row_counter.value == 2 * 24


def test_revisions_are_scanned_once_each_to_count_validate_and_merge(
    spark, data, rows_read
):
    revisions = [
        make_revision(revision_id, 1, row)
        for revision_id, row in enumerate(make_full_year_rows(2))
    ]
    row_counter = rows_read(releases, "read_table")
    releases.upsert_revised_cells(spark, data(airport_revisions=revisions))
    assert row_counter.value == 3 * len(revisions)


def test_merge_quarantines_invalid_records_intact_without_rewriting_their_partitions(
    either_way, data, out
):
    # The invalid records are synthetic. The valid records share an ID but are not duplicates, so both count.
    invalid_observations = [
        make_observation(1, "2023", base=None),
        make_observation(-1, "2023"),
        make_observation(1, None),
        make_observation(1, "2023", movement_code=None),
    ]
    invalid_revisions = [
        *[
            make_revision(revision_id, 1, row)
            for revision_id, row in enumerate(invalid_observations)
        ],
        {},
    ]
    valid_revisions = [
        make_revision(9, 1, make_observation(2)),
        make_revision(9, 1, make_observation(3)),
    ]
    data_dir = data(
        airport_obs=[make_observation(1), make_observation(7, "2023")],
        airport_revisions=[*invalid_revisions, *valid_revisions] * 2,
    )
    merged_df = releases.upsert_revised_cells(either_way, data_dir, out)
    assert rows(merged_df, "obs_value", "outcome") == [(5, "updated"), (7, "kept")]
    quarantine_df = either_way.read.parquet(f"{out}/quarantine")
    expected_df = read_table(
        either_way, data(airport_revisions=invalid_revisions), "airport_revisions"
    )
    assert_same_table(quarantine_df.drop("reason").toArrow(), expected_df.toArrow())
    expected_reasons = {
        0: "null_place",
        1: "out_of_range",
        2: "bad_period",
        3: "bad_movement",
        None: "null_place",
    }
    assert dict(rows(quarantine_df, "revision_id", "reason")) == expected_reasons
    assert [path.name for path in Path(out).glob("cells/version=1/traffic_year=*")] == [
        "traffic_year=2024"
    ]


def test_star_refresh_shuffles_monthly_rows_only_for_restated_base_airports(
    spark, data, shuffles_into
):
    revisions = [make_revision(1, 1, make_observation(99, base="ES_BASE0"))]
    data_dir = data(
        airport_obs=make_full_year_rows(20),
        territory_obs=[make_observation(5)],
        airport_revisions=revisions,
    )
    shuffle_row_counts = shuffles_into("TrafficPerAirport")
    actual_rows = rows(refresh.refresh_star_warehouse(spark, data_dir), "passengers")
    assert actual_rows == sorted([(month,) for month in range(1, 13)] * 19) + [(99,)]
    assert max(shuffle_row_counts) == 20
