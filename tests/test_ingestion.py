"""Compare the CSV and JSON readers with Python's parsers on each response body. All inline bodies are synthetic."""

import csv
import io
import itertools
import json
import re
from collections import Counter

import pytest

from aerotally.sources.assembly import assemble_cubes
from aerotally.sources.bodies import read_bodies
from aerotally.sources.cube_csv import (
    ingest_cube_csv,
    parse_csv_bodies,
    filter_valid_records,
)
from aerotally.sources.cube_json import DIMENSIONS, ingest_cube_json
from aerotally.sources.downloads import HttpResponse, make_live_fetcher
from aerotally.sources.tables import check_schema, read_table
from aerotally.streaming.downloads import stream_ingest_responses
from aerotally.warehouse.from_downloads import load_warehouse_from_downloads
from tests.support import (
    CSV_HEADER,
    query_rows,
    make_csv_body,
    get_data_file_mtimes,
    sort_records,
    make_observation,
    response,
    rows,
)

RECORD = "ES_AAAA,NA,TOTAL,REGULAR,GOODS,01/2024,"
FIELDS = [
    "AEROPUERTO_ESCALA_CODE",
    "AEROPUERTO_ESCALA#es",
    "AEROPUERTO_ESCALA#en",
    *CSV_HEADER.split(",")[2:-1],
]


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_decoded_bodies(data_dir, content_type, table="api_responses"):
    """Yield successful responses of the given content type, oldest first, skipping bodies that are not valid UTF-8."""
    sql = f"SELECT response_id, url, body FROM {table} WHERE http_status = 200 AND content_type = "
    for response_id, url, body in query_rows(
        data_dir, f"{sql}'{content_type}' ORDER BY fetched_at, response_id"
    ):
        try:
            yield response_id, url, (body or b"").decode("utf-8-sig")
        except UnicodeDecodeError:
            continue


def reference_parse_csv(text):
    """Return the valid records and the invalid record count, or None if required columns are missing."""
    # Append a sentinel line to detect an unclosed quote, which would absorb it into the last field.
    *lines, last_line = filter(
        None, csv.reader(io.StringIO(text + "\nEND", newline=""))
    )
    header = lines[0] if lines else []
    origin_column = (
        "AEROPUERTO_BASE_CODE"
        if "AEROPUERTO_BASE_CODE" in header
        else "TERRITORIO_CODE"
    )
    if not {origin_column, *CSV_HEADER.split(",")[1:]} <= {*header}:
        return None
    valid_records = []
    for record in (
        dict(zip(header, line)) for line in lines[1:] if len(line) == len(header)
    ):
        value = record["OBS_VALUE"]
        if not value or (
            re.fullmatch(r"[0-9]+(\.0+)?", value) and float(value) < 2**32
        ):
            codes = [record.get(name) or None for name in [origin_column, *FIELDS]]
            valid_records.append((*codes, int(float(value)) if value else None))
    return valid_records, len(lines) - 1 - len(valid_records) + (last_line != ["END"])


def get_latest_downloads(data_dir):
    downloads = [
        (url, response_id, reference_parse_csv(text))
        for response_id, url, text in read_decoded_bodies(data_dir, "text/csv")
    ]
    return {
        url: (response_id, *parsed) for url, response_id, parsed in downloads if parsed
    }


def get_latest_pages(data_dir, table):
    """Return ``(is_airport_cube, valid_records)`` for the latest parseable download of each page."""
    pages = {}
    for _, url, text in read_decoded_bodies(data_dir, "text/csv", table):
        base_url, _, query = url.partition("?")
        page_key = base_url, *(
            param
            for param in query.split("&")
            if not param.startswith(("lang=", "locale="))
        )
        if parsed := reference_parse_csv(text):
            pages[page_key] = (
                "AEROPUERTO_BASE_CODE" in text.partition("\n")[0],
                parsed[0],
            )
    return pages.values()


def test_csv_records_are_returned_or_quarantined(spark, data_dir, out):
    parsed_by_id = {
        response_id: parsed
        for response_id, _, text in read_decoded_bodies(data_dir, "text/csv")
        if (parsed := reference_parse_csv(text))
    }
    expected = [
        (response_id, *record)
        for response_id, (valid_records, _) in parsed_by_id.items()
        for record in valid_records
    ]
    assert rows(ingest_cube_csv(spark, data_dir, out)) == sort_records(expected)
    quarantine_df = spark.read.parquet(f"{out}/records/outcome=quarantine")
    invalid_counts_df = (
        quarantine_df.where("record_no > 0").groupBy("response_id").count()
    )
    assert dict(rows(invalid_counts_df)) == {
        response_id: count for response_id, (_, count) in parsed_by_id.items() if count
    }


def test_stream_keeps_latest_download_per_url(strained, data_dir):
    expected = []
    for url, (response_id, valid_records, invalid_count) in get_latest_downloads(
        data_dir
    ).items():
        values = [record[-1] for record in valid_records if record[-1] is not None]
        expected.append(
            (
                url,
                response_id,
                len(valid_records),
                invalid_count,
                sum(values) if values else None,
            )
        )
    assert rows(stream_ingest_responses(strained(), data_dir)) == sort_records(expected)


def drop_english_labels(record_counts):
    return Counter(record[:3] + record[4:] for record in record_counts.elements())


def test_assembled_cubes_match_input_schema_and_source_records(spark, sample_data, out):
    totals_df = assemble_cubes(spark, sample_data, out)
    actual = Counter()
    for table_name, origin_column in (
        ("airport_obs", "base_code"),
        ("territory_obs", "territory_code"),
    ):
        check_schema(spark, out, table_name)
        stopover_columns = ["stopover_code", "stopover_es", "stopover_en"]
        other_columns = [
            "movement_code",
            "service_code",
            "measure_code",
            "time_period",
            "obs_value",
        ]
        actual.update(
            rows(
                read_table(spark, out, table_name),
                origin_column,
                *stopover_columns,
                *other_columns,
            )
        )
    expected = Counter(
        record
        for _, valid_records in get_latest_pages(sample_data, "api_responses")
        for record in valid_records
    )
    assert drop_english_labels(actual) == drop_english_labels(expected)
    assert all(
        english_label is None for _, _, _, english_label, *_ in expected - actual
    )
    assert sum(count for count, in rows(totals_df, "row_count")) == actual.total()


def test_assembly_deduplicates_pages_and_records_every_download_outcome(
    either_way, data, out
):
    downloads = [
        response(
            1,
            make_csv_body(make_observation(4, stopover_en="Duna")),
            "u?lang=en&page=1",
        ),
        response(2, make_csv_body(make_observation(5)), "u?page=1&locale=es"),
        response(3, make_csv_body(make_observation(6, stopover="GB")), "u?page=2")
        | {"dataset": "archive/cargo"},
        response(4, make_csv_body(make_observation(7, stopover="NA")), "u?page=3")
        | {"dataset": "territory/cargo"},
        response(5, "A,B", "u?page=3"),
        response(6, make_csv_body(make_observation(8)), "u?page=3", http_status=None),
        response(7, make_csv_body(make_observation(9)), "u?page=3", content_type=None),
    ]
    totals_df = assemble_cubes(either_way, data(api_responses=downloads), out)
    assert rows(totals_df) == [
        ("airport_obs", "cargo", 2, 13),
        ("airport_obs", "passengers", 1, 5),
    ]
    stored_rows = rows(
        read_table(either_way, out, "airport_obs"),
        "obs_value",
        "base_code",
        "stopover_en",
    )
    assert stored_rows == [
        (5, "ES_AAAA", "Duna"),
        (6, "ES_AAAA", None),
        (7, "ES_AAAA", None),
    ]
    outcomes = sorted(
        rows(
            either_way.read.parquet(f"{out}/downloads"),
            "response_id",
            "outcome",
            "reason",
        )
    )
    assert [row[1:] for row in outcomes] == [
        ("superseded", None),
        *[("loaded", None)] * 3,
        *[
            ("quarantined", reason)
            for reason in ("missing_column", "bad_status", "not_csv")
        ],
    ]


def test_recorded_downloads_are_loaded_into_warehouse(spark, sample_data, data):
    cubes = {True: [], False: []}
    for is_airport_cube, valid_records in get_latest_pages(
        sample_data, "cube_downloads"
    ):
        for (
            origin,
            stopover,
            _,
            _,
            movement,
            service,
            measure,
            period,
            value,
        ) in valid_records:
            dimension_codes = {
                "movement_code": movement,
                "service_code": service,
                "measure_code": measure,
            }
            cubes[is_airport_cube].append(
                make_observation(value, period, origin, stopover, **dimension_codes)
            )
    gazetteer = read_table(spark, sample_data, "gazetteer").toArrow().to_pylist()
    facts_sql = """
        SELECT if(table_name = 'airport_obs', 'TrafficPerAirport', 'TrafficPerTerritory'), origin_code, stopover_code,
               movement_code, service_code, month_start, passengers, goods, mail, operations
        FROM wide_rows
        WHERE table_name = 'territory_obs' OR origin_code IN (SELECT airport_code FROM placed_airports)
                                          AND stopover_code IN (SELECT airport_code FROM placed_airports)"""
    expected = query_rows(
        data(airport_obs=cubes[True], territory_obs=cubes[False], gazetteer=gazetteer),
        facts_sql,
    )
    assert rows(
        load_warehouse_from_downloads(spark.newSession(), sample_data)
    ) == sort_records(expected)


def test_live_warehouse_load_is_idempotent_unless_refetching(
    spark, data, out, tmp_path
):
    request_log = tmp_path / "calls"
    session = spark.newSession()
    input_dir = data(
        gazetteer=[
            {"gazetteer_id": 1, "ident": "AAAA"},
            {"gazetteer_id": 2, "ident": "BBBB"},
        ]
    )
    manifest_df = session.sql(
        "SELECT explode(array('air?lang=en', 'air?lang=es', 'isles', 'gone')) AS url"
    )

    def run_load(passengers, **options):
        pages = {
            "air": make_csv_body(make_observation(passengers)),
            "isles": make_csv_body(
                make_observation(3, base="ES705"), origin="territory"
            ),
        }

        def fake_get(url, headers):
            if (page := pages.get(url.partition("?")[0])) is None:
                return HttpResponse(404)
            with request_log.open("a") as log_file:
                log_file.write(f"{url}\n")
            return HttpResponse(200, "text/csv", page.encode())

        fetcher = make_live_fetcher(fake_get, connections=1, pause_seconds=0)
        return rows(
            load_warehouse_from_downloads(
                session, input_dir, out, manifest_df, fetcher, **options
            ),
            "passengers",
        )

    assert run_load(5) == [(3,), (5,)]
    mtimes_before = get_data_file_mtimes(f"{out}/warehouse")
    assert run_load(9) == [(3,), (5,)]
    assert (
        len(request_log.read_text().split()) == 3
        and get_data_file_mtimes(f"{out}/warehouse") == mtimes_before
    )
    assert set(rows(session.read.parquet(f"{out}/failures"), "url", "http_status")) == {
        ("gone", 404)
    }
    assert run_load(9, refetch=True) == [(3,), (9,)]


def test_malformed_csv_is_quarantined_with_reason(spark, data, out):
    bodies = [
        None,
        b"\xf1",
        "A,B\n1,2",
        f'{CSV_HEADER}\n{RECORD}1,2\n{RECORD}..\n{RECORD}12.0\n{RECORD}"3',
    ]
    input_dir = data(
        api_responses=[
            response(response_id, body) for response_id, body in enumerate(bodies)
        ]
    )
    assert rows(
        ingest_cube_csv(spark, input_dir, out), "stopover_code", "obs_value"
    ) == [("NA", 12)]
    assert rows(
        spark.read.parquet(f"{out}/records/outcome=quarantine"),
        "response_id",
        "record_no",
        "reason",
    ) == [
        (0, 0, "empty_body"),
        (1, 0, "not_utf8"),
        (2, 0, "missing_column"),
        (3, 1, "field_count"),
        (3, 2, "bad_value"),
        (3, 4, "unclosed_quote"),
    ]


def test_large_field_in_downloaded_file_is_not_truncated(spark, tmp_path):
    label = 'a,"\n' * 200_000
    escaped_label = label.replace('"', '""')
    (tmp_path / "page.csv").write_text(
        f'{CSV_HEADER},AEROPUERTO_ESCALA#en\n{RECORD}5,"{escaped_label}"\n'
    )
    records_df = filter_valid_records(
        parse_csv_bodies(read_bodies(spark, str(tmp_path)), ["path"])
    )
    assert rows(records_df, "stopover_en", "obs_value") == [(label, 5)]


def reference_flatten_json(text):
    try:
        document = json.loads(text)
        dimension_ids = [dimension["id"] for dimension in document["dimensions"]]
        cells = itertools.product(
            *[dimension["codes"] for dimension in document["dimensions"]]
        )
        observations = list(zip(cells, document["observations"], strict=True))
    except (ValueError, TypeError, KeyError):
        return None
    if sorted(dimension_ids) != sorted(DIMENSIONS.values()) or any(
        isinstance(value, str) for _, value in observations
    ):
        return None
    return [
        (
            index,
            *[codes[dimension_ids.index(name)] for name in DIMENSIONS.values()],
            value,
        )
        for index, (codes, value) in enumerate(observations)
        if value is not None
    ]


def test_json_documents_are_flattened_or_quarantined(spark, data_dir, out):
    cells_by_id = {
        response_id: reference_flatten_json(text)
        for response_id, _, text in read_decoded_bodies(data_dir, "application/json")
    }
    expected = [
        (response_id, *cell)
        for response_id, cells in cells_by_id.items()
        for cell in cells or []
    ]
    assert rows(ingest_cube_json(spark, data_dir, out)) == sort_records(expected)
    json_responses_sql = "SELECT response_id FROM api_responses WHERE http_status = 200 AND content_type = 'application/json'"
    rejected_ids = [
        (response_id,)
        for response_id, in query_rows(data_dir, json_responses_sql)
        if cells_by_id.get(response_id) is None
    ]
    assert rows(spark.read.parquet(f"{out}/quarantine"), "response_id") == sorted(
        rejected_ids
    )


def test_json_with_invalid_layout_is_quarantined(spark, data, out):
    def make_document(codes):
        return json.dumps(
            {
                "dimensions": [
                    {"id": name, "codes": codes} for name in DIMENSIONS.values()
                ],
                "observations": [1],
            }
        )

    valid_body = make_document(["2024"])
    suffixes = [',"x":1', ',"closed":true} garbage', "] garbage", "} garbage", " 1"]
    bodies = [
        f" {valid_body}\n",
        *map(make_document, ([2024], [{"x": 1}], [None], "a")),
        *[valid_body + suffix for suffix in suffixes],
    ]
    downloads = [
        response(response_id, body, content_type="application/json")
        for response_id, body in enumerate(bodies)
    ]
    assert rows(
        ingest_cube_json(spark, data(api_responses=downloads), out), "response_id"
    ) == [(0,)]
    assert rows(spark.read.parquet(f"{out}/quarantine")) == [
        (response_id, "bad_layout") for response_id in range(1, len(bodies))
    ]
