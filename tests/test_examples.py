"""Small test cases with hand-computed results, to catch logic errors shared by a job and its reference SQL."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from aerotally.jobs import JOBS
from tests.support import (
    sort_records,
    make_observation,
    response,
    make_revision,
    rows,
    write_tables,
)

A = "ES_AAAA"
B = "DE_BBBB"
C = "DE_CCCC"
D = "GB_DDDD"
JAN, FEB, APR = (date(2024, month, 1) for month in (1, 2, 4))


class Example(NamedTuple):
    tables: dict
    columns: str
    expected: list
    where: str = "true"


def airport_inputs(*records, **extra_tables):
    return {"airport_obs": records, **extra_tables}


def territory_inputs(*records, **extra_tables):
    return {"territory_obs": records, **extra_tables}


def make_operations_row(value, *args, **overrides):
    return make_observation(value, *args, measure_code="OPERATIONS", **overrides)


def make_labelled_stopovers(**labels):
    return [
        make_observation(1, stopover=code, stopover_en=label)
        for code, label in labels.items()
    ]


def links(**parents):
    return [
        {"place_code": code, "parent_code": parent} for code, parent in parents.items()
    ]


def make_gazetteer(*entries):
    columns = ("ident", "iso_country", "airport_name", "latitude_deg", "longitude_deg")
    return [
        {"gazetteer_id": index, **dict(zip(columns, entry))}
        for index, entry in enumerate(entries)
    ]


def make_revision_feed(*revisions):
    """Build a feed with every record duplicated. Release ``n`` is published ``30 * n`` days after 1 September 2025."""
    return [make_revision(index, *record) for index, record in enumerate(revisions)] * 2


LOST = airport_inputs(
    *make_labelled_stopovers(
        DE="Germany",
        DE_BBBB="Alba Airport",
        DE_CCCC="Alba Airport",
        GB_DDDD="Duna airport",
    ),
    gazetteer=make_gazetteer(("BBBB", "DE"), ("DDDD", "GB")),
)
SERVICE_TOTAL_INPUTS = territory_inputs(
    make_observation(9),
    make_observation(4, service_code="REGULAR"),
    make_observation(4, service_code="REGULAR"),
    make_observation(None, "02/2024"),
)
REVISION_INPUTS = airport_inputs(
    make_observation(10),
    make_observation(4, "02/2024"),
    make_observation(1, "01/2023"),
    airport_revisions=make_revision_feed(
        (1, make_observation(10)),
        (1, make_observation(3, "03/2024")),
        (2, make_observation(12), 200),
        (4, make_observation(7)),
    ),
)
SERVICE_BREAKDOWN_INPUTS = airport_inputs(
    make_observation(99),
    make_observation(6, service_code="REGULAR"),
    make_observation(4, "02/2024", A, C, service_code="REGULAR"),
    make_observation(10, "2024", service_code="REGULAR"),
    make_operations_row(4, service_code="REGULAR"),
    gazetteer=make_gazetteer(
        ("AAAA", "ES"), ("BBBB", "DE"), ("CCCC", "DE"), ("CCCC", "GB")
    ),
)

EXAMPLES = {
    "detect_changed_downloads": Example(
        {
            "api_responses": [
                *map(response, range(3), "abb"),
                response(3, "", minute=9),
                response(4, "a", "new"),
            ]
        },
        "url response_id good_responses versions changed failing",
        [("new", 4, 1, 1, True, False), ("page", 2, 3, 2, False, True)],
    ),
    "profile_cube_columns": Example(
        airport_inputs(
            make_observation(1), make_observation(1), make_observation(None)
        ),
        "column_index data_type row_count non_null_count distinct_count",
        [(17, "bigint", 3, 2, 2)],
        "column_name = 'obs_value'",
    ),
    "list_column_domains": Example(
        airport_inputs(
            make_observation(1, status_es=""), make_observation(2), make_observation(3)
        ),
        "member_value row_count",
        [("", 1), (None, 2)],
        "column_name IN ('status_es', 'time_period')",
    ),
    "find_constant_columns": Example(
        airport_inputs(make_observation(7), make_observation(None, "2024")),
        "column_name constant_value null_count",
        [("obs_value", "7", 1), ("status_es", None, 2)],
        "column_name IN ('obs_value', 'status_es', 'time_period')",
    ),
    "parse_period_labels": Example(
        airport_inputs(
            make_observation(1, "02/2024"),
            make_observation(1, "2/2024"),
            territory_obs=[make_observation(1, "02/2024"), make_observation(1, "2024")],
        ),
        "grain period_start period_end row_count",
        [
            ("month", FEB, date(2024, 2, 29), 2),
            ("year", JAN, date(2024, 12, 31), 1),
            ("invalid", None, None, 1),
        ],
    ),
    "find_duplicate_cells": Example(
        airport_inputs(
            make_observation(2),
            make_observation(2),
            make_observation(None, dataset="cargo"),
            make_observation(5, "2024"),
        ),
        "row_count distinct_values min_value max_value",
        [(3, 2, 2, 2)],
    ),
    "find_orphan_codes": Example(
        airport_inputs(
            make_observation(1),
            make_observation(1),
            make_observation(1, stopover=None),
            place_codes=links(ES_AAAA="ES99"),
        ),
        "table_name column_name orphan_code row_count",
        [
            ("airport_obs", "stopover_code", B, 2),
            ("place_codes", "parent_code", "ES99", 1),
        ],
    ),
    "find_label_conflicts": Example(
        LOST,
        "lang place_code labels_of_code codes_of_label",
        [("en", B, 1, 2), ("en", C, 1, 2)],
    ),
    "list_unmatched_airports": Example(
        LOST, "ident reason", [("CCCC", "no_ident"), ("DDDD", "no_country")]
    ),
    "report_lost_airport_names": Example(
        LOST, "airport_name names_before names_after", [("Duna airport", 2, 1)]
    ),
    "list_suspect_airport_names": Example(
        LOST, "airport_name code_count first_code", [("Duna airport", 1, D)]
    ),
    "build_country_lookup": Example(
        airport_inputs(
            *make_labelled_stopovers(NA="Namibia", de="Germany", DE_O="Rest")
        ),
        "iso_country",
        [("NA",)],
    ),
    "match_airports_by_name": Example(
        airport_inputs(
            *make_labelled_stopovers(DE_BBBB="Alba Duna Airport"),
            gazetteer=make_gazetteer(("X", "GB", "Alba Duna"), ("Y", "DE", "DUNA")),
        ),
        "airport_code matched_ident similarity",
        [(B, "Y", 0.5), (A, None, None)],
    ),
    "validate_gazetteer": Example(
        {
            "gazetteer": make_gazetteer(
                ("X", "DE", "", 0, 0), ("X", "DE", "", 91, 0), ("", "de")
            ),
            "area_codes": links(DE=None),
        },
        "gazetteer_id problem",
        [(0, "duplicate_ident"), (1, "duplicate_ident"), (1, "impossible_position")]
        + [(2, "missing_ident"), (2, "missing_position"), (2, "unknown_country")],
    ),
    "reconcile_territory_services": Example(
        SERVICE_TOTAL_INPUTS,
        "commercial_actual regular non_regular difference is_valid",
        [(9, 8, None, 1, False), (0, None, None, 0, True)],
    ),
    "summarize_service_violations": Example(
        SERVICE_TOTAL_INPUTS,
        "checks violations max_difference all_valid",
        [(2, 1, 1, False)],
    ),
    "reconcile_geography_totals": Example(
        airport_inputs(
            make_observation(3),
            make_observation(2, stopover="DE_O"),
            make_observation(9, stopover="DE"),
            area_codes=links(DE_BBBB="DE", DE_O="DE"),
        ),
        "stopover_code published children_sum children difference",
        [("DE", 9, 5, 2, 4)],
    ),
    "reconcile_island_groups": Example(
        territory_inputs(
            make_observation(3, base="ES705"),
            make_observation(3, base="ES70"),
            make_observation(2, "02/2024", "ES70"),
            area_codes=links(ES705="ES70"),
        ),
        "time_period published islands_sum islands",
        [("02/2024", 2, 0, 0)],
    ),
    "reconcile_airport_with_territory": Example(
        airport_inputs(
            *[make_observation(3, stopover=code) for code in ("ES", "FOREIGN", "DE")],
            territory_obs=[make_observation(7, base="ES705", stopover="TOTAL")],
            place_codes=[{"place_code": A, "territory_code": "ES705"}],
        ),
        "territory_value airport_value is_valid",
        [(7, 6, False)],
    ),
    "reconcile_mirror_routes": Example(
        airport_inputs(
            make_observation(5),
            make_observation(6, base=B, stopover=A),
            make_observation(2, "02/2024"),
            make_observation(9, stopover=C),
        ),
        "first_code first_value second_value verdict",
        [(B, 6, 5, "differ"), (B, None, 2, "one_sided")],
    ),
    "explain_unplaced_traffic": Example(
        airport_inputs(
            *[
                make_observation(value, stopover=code)
                for code, value in {
                    "FOREIGN": 20,
                    B: 8,
                    C: 4,
                    "DE_O": 2,
                    "DE": 14,
                }.items()
            ],
            gazetteer=make_gazetteer(("BBBB",), ("BBBB",)),
        ),
        "published matched unmatched remainder unexplained",
        [(20, 8, 4, 2, 6)],
    ),
    "propose_airport_parents": Example(
        airport_inputs(
            *[
                make_observation(n * month, f"0{month}/2024", A, code)
                for month in (1, 2, 3)
                for code, n in {B: 1, C: 5, "DE": 6}.items()
            ],
            area_codes=links(DE_BBBB="DE", DE_CCCC="GB"),
        ),
        "airport_code area_code explained figures",
        [(C, "DE", 3, 3)],
    ),
    "build_territory_dimension": Example(
        territory_inputs(
            make_observation(
                1,
                base="ES70",
                stopover="ES70",
                territory_es="Islas",
                stopover_es="Canarias",
            ),
            make_observation(1, base=None),
        ),
        "territory_id territory_code territory",
        [(1, "ES70", "Canarias"), (0, B, None)],
    ),
    "load_traffic_per_territory": Example(
        territory_inputs(
            make_observation(2),
            make_observation(2),
            make_operations_row(1),
            make_observation(4, "2024"),
            make_observation(-1),
        ),
        "island_id stopover_territory_id aircraft_movement_id air_service_id month_start passengers mail operations",
        [(1, 0, 2, 0, JAN, 4, None, 1)],
    ),
    "combine_direction_datasets": Example(
        airport_inputs(
            make_observation(2, movement_code="ARRIVAL"),
            make_observation(3, movement_code="DEPARTURE"),
            make_operations_row(1),
            make_operations_row(1),
        ),
        "passengers_in passengers_out passengers_total operations_total",
        [(2, 3, None, 2)],
    ),
    "expand_code_hierarchy": Example(
        {
            "area_codes": links(DE="FOREIGN", X="Y", Y="X"),
            "place_codes": links(DE_BBBB="DE"),
        },
        "place_code ancestor_code distance is_root",
        [(B, "DE", 1, False), (B, "FOREIGN", 2, True), ("X", "Y", 1, False)],
        "place_code NOT IN ('DE', 'Y')",
    ),
    "roll_up_code_hierarchy": Example(
        airport_inputs(
            make_observation(3),
            make_observation(2, stopover=D),
            make_observation(99, stopover="DE"),
            area_codes=links(DE_BBBB="DE", DE="EU", GB_DDDD="EU"),
        ),
        "area_code amount stopovers",
        [("DE", 3, 1), ("EU", 5, 2)],
    ),
    "build_revision_history": Example(
        REVISION_INPUTS,
        "time_period from_release to_release obs_value",
        [
            ("01/2024", 0, 2, 10),
            ("01/2024", 2, 4, 12),
            ("01/2024", 4, None, 7),
            ("03/2024", 1, None, 3),
        ],
    ),
    "diff_latest_release": Example(
        REVISION_INPUTS,
        "release_no old_value new_value change_kind",
        [(4, 10, 7, "changed"), (4, 4, None, "removed")],
    ),
    # As of 1 December, release 2 was published but not yet fetched, and release 4 was not yet published.
    "route_traffic_as_of": Example(
        REVISION_INPUTS, "traffic_year release_no amount", [(2023, 0, 1), (2024, 1, 13)]
    ),
    "measure_revision_sizes": Example(
        REVISION_INPUTS,
        "release_no figures_restated figures_changed figures_added figures_withdrawn net_change relative_change",
        [
            (1, 1, 0, 1, 1, -1, 7 / 14),
            (2, 1, 1, 0, 1, -1, 5 / 13),
            (4, 1, 1, 0, 0, -5, 5 / 12),
        ],
    ),
    "traffic_by_country": Example(
        SERVICE_BREAKDOWN_INPUTS,
        "country_code service_code passengers routes passengers_per_operation",
        [("DE", "REGULAR", 10, 2, 2.5)],
    ),
    "report_base_markets": Example(
        SERVICE_BREAKDOWN_INPUTS,
        "base_airport_code stopover_country_code passengers operations",
        [(A, "DE", 10, 4)],
    ),
    "base_route_concentration": Example(
        airport_inputs(
            make_observation(5),
            make_observation(3, stopover=C),
            make_observation(2, stopover=D),
            make_observation(0, stopover=A),
        ),
        "routes passengers concentration top_share routes_for_80",
        [(3, 10, 0.25 + 0.09 + 0.04, 0.5, 2)],
    ),
    "passenger_km_by_distance": Example(
        airport_inputs(
            make_observation(2),
            make_observation(7, stopover=C),
            gazetteer=make_gazetteer(
                ("AAAA", "ES", "", 0, 0), ("BBBB", "DE", "", 90, 0)
            ),
        ),
        "haul routes passengers passenger_km",
        [("long", 1, 2, 6371 * math.pi)],
    ),
    "compare_dataset_coverage": Example(
        airport_inputs(
            make_observation(0),
            make_operations_row(1),
            make_observation(5, "04/2024", measure_code="MAIL"),
            make_observation(None, "05/2024"),
        ),
        "last_month passenger_months cargo_months operation_months months_without_operations empty_months",
        [(APR, 1, 1, 1, 1, 2)],
    ),
    "seasonal_traffic_profile": Example(
        territory_inputs(
            make_observation(12),
            make_observation(50, "01/2025"),
            *[make_observation(1, f"{month:02}/2024") for month in range(1, 13)],
        ),
        "month_of_year years_used seasonal_index",
        [(1, 1, 6.5), (2, 1, 0.5)],
        "month_of_year <= 2",
    ),
    # One route grows from 2 flights of 50 passengers to 3 of 60. One closes, one opens, and one has no flight counts.
    "explain_traffic_growth": Example(
        airport_inputs(
            *[
                make_observation(value, "01/2023", A, code)
                for code, value in {B: 100, C: 30, A: 5}.items()
            ],
            *[
                make_observation(value, "01/2024", A, code)
                for code, value in {B: 180, D: 20, A: 9}.items()
            ],
            *[
                make_operations_row(2, "01/2023"),
                make_operations_row(3),
                make_observation(999, "02/2023"),
                make_operations_row(9, "02/2024"),
            ],
        ),
        "traffic_year months previous_passengers passengers opened closed flights_effect load_effect unexplained",
        [(2024, 1, 135, 209, 20, -30, 50, 30, 4)],
    ),
    # The hub's score converges to 0.9 / 1.85. The remaining error is the initial error times (-0.85) ** 20.
    "rank_network_hubs": Example(
        airport_inputs(
            make_observation(1),
            make_observation(1, base=B, stopover=A),
            make_observation(2, stopover=C),
            make_observation(0, stopover=D),
        ),
        "neighbours passengers score",
        [(2, 4, 0.9 / 1.85 + (1 / 3 - 0.9 / 1.85) * 0.85**20)],
        f"airport_code = '{A}'",
    ),
    "route_network_components": Example(
        airport_inputs(
            make_operations_row(1),
            make_operations_row(1, base=C),
            make_operations_row(0, stopover=D),
            make_operations_row(1, "01/2023", A, D),
        ),
        "traffic_year component_code component_size",
        [(2023, A, 2)] * 2 + [(2024, B, 3)] * 3,
    ),
    "fewest_legs_from_hub": Example(
        airport_inputs(
            make_observation(1),
            make_observation(1, base=C),
            make_observation(1, base=C, stopover=D),
        ),
        "airport_code legs via_code",
        [(B, 0, None), (A, 1, B), (C, 1, B), (D, 2, C)],
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since each spends most of its time waiting on small Spark stages."""

    def run_example(name, session, data_dir):
        example = EXAMPLES[name]
        return rows(
            JOBS[name](session, data_dir).where(example.where), *example.columns.split()
        )

    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for name in (
        item.callspec.params["name"]
        for item in request.session.items
        if "answers" in item.fixturenames
    ):
        data_dir = write_tables(
            tmp_path_factory.mktemp("example"), **EXAMPLES[name].tables
        )
        futures[name] = pool.submit(run_example, name, spark.newSession(), data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(answers, name):
    assert answers[name].result() == [
        pytest.approx(row) for row in sort_records(EXAMPLES[name].expected)
    ]
