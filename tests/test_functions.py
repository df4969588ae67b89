import math
import operator
import re
from datetime import date
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, greatest

from aerotally.functions.amounts import DEFAULT_TOLERANCE, ZERO_TOLERANCE
from aerotally.functions.arrays import prefix_scan
from aerotally.functions.geo import haversine_km, is_valid_coordinate
from aerotally.functions.json import json_type, parse_strict_json
from aerotally.functions.periods import is_valid_period, period_bounds, period_grain
from aerotally.functions.places import airport_ident, place_level
from aerotally.functions.text import strip_accents, trigram_set, sorted_tokens


def evaluate(spark, schema, inputs, *columns):
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    ]


def test_place_level_classifies_codes(spark):
    expected_levels = {
        None: "unknown",
        "DE_O": "remainder",
        "ES70": "aggregate",
        "ES_XES70": "aggregate",
        "FOREIGN": "aggregate",
        "NA": "country",
        "ES30": "community",
        "ES705": "island",
    } | dict.fromkeys(
        ["ES_ABCO", "de", "TOTAL", "ES7", "DE\n", "ES7050", ""], "airport"
    )
    assert evaluate(spark, "code string", expected_levels, place_level("code")) == list(
        expected_levels.values()
    )


def test_airport_ident_strips_country_prefix(spark):
    assert evaluate(
        spark, "code string", ["ES_ABCO", "de", None], airport_ident("code")
    ) == ["ABCO", "", None]


def test_period_grain_and_bounds(spark):
    labels = ["02/2024", "2025", "13/2025", None]
    assert evaluate(
        spark, "time_period string", labels, period_grain(), *period_bounds()
    ) == [
        ("month", date(2024, 2, 1), date(2024, 2, 29)),
        ("year", date(2025, 1, 1), date(2025, 12, 31)),
        ("invalid", None, None),
        ("invalid", None, None),
    ]


def test_is_valid_period_matches_reference_regex(spark):
    years = ["".join(characters) for characters in product("0129+. e\n", repeat=4)] + [
        "２０",
        "20é",
    ]
    labels = [
        month + year
        for month in ("", "01/", "12/", "00/", "1/", " 1/", "01-")
        for year in years
    ]
    expected = [
        bool(re.fullmatch(r"((0[1-9]|1[0-2])/)?(19|20)[0-9]{2}", label))
        for label in labels
    ]
    assert evaluate(spark, "time_period string", labels, is_valid_period()) == expected


def test_tolerance_is_relative_to_sum_of_parts(spark):
    columns = col("total"), col("parts")
    inputs = [(1_000_005, 1_000_000), (1_000_011, 1_000_000), (0, 0), (1, 0)]
    actual = evaluate(
        spark,
        "total long, parts long",
        inputs,
        DEFAULT_TOLERANCE.accepts(*columns),
        ZERO_TOLERANCE.accepts(*columns),
    )
    assert actual == [(True, False), (False, False), (True, True), (False, False)]


def test_is_valid_coordinate_rejects_out_of_range_null_and_nan(spark):
    coordinates = [(90.0, -180.0), (90.1, 0.0), (None, 0.0), (0.0, math.nan)]
    assert evaluate(
        spark, "lat double, lon double", coordinates, is_valid_coordinate("lat", "lon")
    ) == [True, False, False, False]


def test_haversine_km_returns_great_circle_distance(spark):
    coordinate_pairs = [
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 179.5, 0.0, -179.5),
        (33.0, 10.0, -33.0, -170.0),
    ]
    distances = evaluate(
        spark,
        "a double, b double, c double, d double",
        coordinate_pairs,
        haversine_km(*"abcd"),
    )
    assert distances == pytest.approx([0, 6371 * math.pi / 180, 6371 * math.pi])


def test_sorted_tokens_ignores_case_order_and_stop_words_but_keeps_accents(spark):
    names = [" Cádiz-BAY/bay 2 International Airport", "Airport", None]
    assert evaluate(spark, "name string", names, sorted_tokens(col("name"))) == [
        ["2", "bay", "cádiz"],
        [],
        None,
    ]


def test_strip_accents(spark):
    names = ["Łódź Ñø", "Ca\N{COMBINING ACUTE ACCENT}diz", "飛行場"]
    assert evaluate(spark, "name string", names, strip_accents(col("name"))) == [
        "lodz no",
        "cadiz",
        "飛行場",
    ]


def test_trigram_set_ignores_spaces_and_pads_both_ends(spark):
    actual = evaluate(
        spark,
        "name string",
        ["Du Na Airport", "Airport", None],
        trigram_set(sorted_tokens(col("name"))),
    )
    assert actual == [["  d", " du", "dun", "na ", "una"], None, None]


def test_prefix_scan_computes_cumulative_sum_and_max_for_any_length(spark):
    arrays = [[i * 7 % 11 for i in range(size)] for size in range(35)]
    scans = prefix_scan(col("numbers"), operator.add), prefix_scan(
        col("numbers"), greatest
    )
    expected = [
        (list(accumulate(numbers)), list(accumulate(numbers, max)))
        for numbers in arrays
    ]
    assert evaluate(spark, "numbers array<int>", arrays, *scans) == expected


def test_parse_strict_json_requires_single_valid_value(spark):
    expected_types = {
        " {} ": "object",
        "[1]": "array",
        '"1"': "string",
        "-1e3": "number",
        "true": "boolean",
        "null": "null",
    }
    expected_types |= dict.fromkeys(
        ["", "1,2", "1]", "1}", '{},"a":1', "{'a':1}", "NaN", '{"a":1,"a":2}', None]
    )
    assert evaluate(
        spark,
        "text string",
        list(expected_types),
        json_type(parse_strict_json(col("text"))),
    ) == list(expected_types.values())
