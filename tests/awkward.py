"""Generators for small random tables with a high rate of edge cases and malformed data.

All names, URLs and corrupted response bodies are synthetic.
"""

import json
import math
import random
from datetime import timedelta

from aerotally.sources.cube_json import DIMENSIONS
from tests.support import (
    CSV_HEADER,
    START,
    make_csv_body,
    make_observation,
    response,
    make_revision,
)

HUB = "ES_HUBO"
BASES = [HUB, "ES_AAAA", "ES_BBBB", "ES_CCCC", "DE_AAAA"]
AIRPORTS = BASES + [
    f"{country}_X{country}{i}" for country in ("DE", "GB", "NA", "ZZ") for i in range(6)
]
EDGE_CASE_CODES = [
    "TOTAL",
    "de",
    "ES7",
    "DE\n",
    "GB ",
    "",
    "ES_Ñ/ú=%",
    "ES７０",
    "😀_WIDE",
    None,
]
AREAS = [
    "ES",
    "DE",
    "GB",
    "NA",
    "FOREIGN",
    "ES70",
    "ES_XES70",
    "ES30",
    "ES705",
    "ES706",
    "DE_O",
    "_O",
]
WORDS = [
    "Alba",
    "Bruma",
    "Cádiz",
    "Cadiz",
    "Duna",
    "North",
    "Field",
    "7",
    "飛行場",
    "International",
]
EDGE_CASE_PERIODS = [
    "13/2024",
    "00/2024",
    "6/2025",
    "06/2025\n",
    " 2024",
    "+202",
    "20.0",
    "1899",
]
EDGE_CASE_PERIODS += ["01/2100", "２０２４", "", None]
EDGE_CASE_VALUES = [None, 0, 0, -1, 2**32 - 1, 2**32, 1_000_005, 1_000_000]
POSITIONS = [
    (0, 0),
    (90, 10),
    (-89.999, -170),
    (10, 180),
    (10, -179.999),
    (28, -16),
    (45, 9),
    (60, -100),
]
INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 0.0),
    (91.0, 0.0),
    (0.0, -math.inf),
]


def tables(seed):
    rng = random.Random(seed)
    names = {code: _random_name(rng) for code in AIRPORTS + EDGE_CASE_CODES + AREAS}
    airport_rows = [
        _add_labels(rng, names, row) for row in _generate_airport_rows(rng, 2500)
    ]
    territory_rows = [
        _add_labels(rng, names, row) for row in _generate_territory_rows(rng)
    ]
    return {
        "airport_obs": _add_duplicates(rng, airport_rows),
        "territory_obs": _add_duplicates(rng, territory_rows),
        "airport_revisions": _add_duplicates(
            rng, _generate_revisions(rng, airport_rows)
        ),
        "api_responses": [
            _random_response(rng, response_id) for response_id in range(150)
        ],
        "cube_downloads": [
            response(1, make_csv_body(*airport_rows)),
            response(2, make_csv_body(*territory_rows, origin="territory"), "islands"),
        ],
        "gazetteer": [
            _random_gazetteer_entry(rng, names, gazetteer_id)
            for gazetteer_id in rng.sample(range(1000), 120)
        ],
        "airport_overrides": [
            _random_override(rng, override_id) for override_id in range(12)
        ],
        **_generate_code_lists(rng),
    }


def _choose_with_edge_cases(rng, normal_values, edge_cases, edge_case_rate=0.06):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else normal_values)


def _add_duplicates(rng, records):
    records = records + rng.choices(records, k=len(records) // 10) + records[:1] * 50
    rng.shuffle(records)
    return records


def _random_name(rng):
    words = rng.sample(WORDS, rng.randint(1, 4))
    suffix = _choose_with_edge_cases(
        rng, [" Airport"], [" airport", " Airport ", ', "Old"\r\nStrip\\'], 0.3
    )
    return _choose_with_edge_cases(
        rng, [" ".join(words) + suffix], [None, "", " Airport"], 0.1
    )


def _month_periods(years):
    return [f"{month:02}/{year}" for year in years for month in range(1, 13)]


def _random_observation(rng, base, stopover):
    return make_observation(
        _choose_with_edge_cases(rng, range(1, 6), EDGE_CASE_VALUES, 0.2),
        _choose_with_edge_cases(
            rng,
            ["12/2023", "01/2024", "06/2025", "2024"],
            [*EDGE_CASE_PERIODS, "01/1900", "2099"],
            0.1,
        ),
        base,
        stopover,
        dataset=_choose_with_edge_cases(rng, ["passengers"], ["cargo"], 0.3),
        movement_code=_choose_with_edge_cases(
            rng, ["TOTAL", "TOTAL", "TOTAL", "ARRIVAL", "DEPARTURE"], [None, "total"]
        ),
        service_code=_choose_with_edge_cases(
            rng,
            ["COMMERCIAL"] * 3 + ["REGULAR", "NON_REGULAR", "OTHER"],
            [None, "MILITARY"],
        ),
        measure_code=_choose_with_edge_cases(
            rng, ["PASSENGERS", "PASSENGERS", "OPERATIONS", "GOODS", "MAIL"], [None, ""]
        ),
    )


def _generate_airport_rows(rng, num_random_rows):
    for _ in range(num_random_rows):
        base = _choose_with_edge_cases(rng, [HUB, *BASES], EDGE_CASE_CODES + AREAS)
        yield _random_observation(
            rng, base, _choose_with_edge_cases(rng, AIRPORTS + AREAS, EDGE_CASE_CODES)
        )
    for stopover in AIRPORTS[1:9]:
        for period in _month_periods(range(2021, 2026)):
            if rng.random() < 0.85:
                yield make_observation(
                    _choose_with_edge_cases(rng, range(90, 110), [0, 900, None]),
                    period,
                    HUB,
                    stopover,
                )
                yield make_observation(
                    rng.randint(0, 4), period, HUB, stopover, measure_code="OPERATIONS"
                )
    for measure in ("PASSENGERS", "OPERATIONS"):
        for src, dst in [*zip(AIRPORTS[:6], AIRPORTS[1:]), AIRPORTS[-2:]]:
            yield make_observation(1, "05/2010", src, dst, measure_code=measure)
    for obs_value, period in enumerate(_month_periods([2012]), 1):
        yield from (
            make_observation(obs_value, period, HUB, stopover)
            for stopover in ("GB_LOST", "GB")
        )


def _generate_territory_rows(rng):
    territories = ["ES70", "ES705", "ES706", "IG1", "IG1A"]
    markets = ["TOTAL", *AREAS[:7]]
    for _ in range(1200):
        yield _random_observation(
            rng,
            _choose_with_edge_cases(rng, territories, EDGE_CASE_CODES),
            _choose_with_edge_cases(rng, markets, EDGE_CASE_CODES),
        )
    for market in markets:
        for period in _month_periods(range(2022, 2026)):
            yield make_observation(
                _choose_with_edge_cases(rng, range(50, 60), [None, 0], 0.03),
                period,
                "ES705",
                market,
            )


def _add_labels(rng, names, row):
    for dimension in (
        "base",
        "territory",
        "stopover",
        "movement",
        "service",
        "measure",
    ):
        code = row[f"{dimension}_code"]
        label = names.get(code, code)
        row[f"{dimension}_en"] = _choose_with_edge_cases(
            rng, [label], [None, None, "Zuma Airport"], 0.02
        )
        row[f"{dimension}_es"] = label and f" {label} (es)"
    return row | {"status_es": _choose_with_edge_cases(rng, [None], ["provisional"])}


def _generate_revisions(rng, airport_rows):
    sampled_rows = rng.choices(airport_rows, k=900)
    updates = [
        row
        | {
            "obs_value": _choose_with_edge_cases(
                rng, [row["obs_value"]], EDGE_CASE_VALUES, 0.4
            )
        }
        for row in sampled_rows
    ]
    inserts = [
        _random_observation(
            rng, rng.choice([HUB, "ES_NEW0"]), f"GB_NEW{rng.randint(1, 9)}"
        )
        for _ in range(25)
    ]
    return [
        make_revision(i, rng.randint(1, 4), row, rng.randint(0, 99))
        for i, row in enumerate(updates + inserts)
    ]


def _random_csv_body(rng):
    optional_columns = [
        "AEROPUERTO_ESCALA#es",
        "AEROPUERTO_ESCALA#en",
        "TERRITORIO_CODE",
    ]
    header = CSV_HEADER.split(",") + rng.sample(optional_columns, 2)
    header = rng.sample(header, len(header) - (rng.random() < 0.2))
    text_fields = [
        "NA",
        " ES ",
        "",
        '""',
        '"a,""b"""',
        '"two\r\nlines"',
        '"\n\n"',
        "España",
        'in"side',
        "\\",
        '""""',
    ]
    valid_numbers = ["7", "12.0", "007.00", '"5"', "", "4294967295"]
    value_choices = valid_numbers, [
        "4294967296",
        "-1",
        "1.5",
        "12.",
        '"1,5"',
        "..",
        "٣",
        " 1",
    ]
    lines = [
        ",".join(_choose_with_edge_cases(rng, [name], [f'"{name}"']) for name in header)
    ]
    for _ in range(rng.randint(0, 8)):
        record = ",".join(
            (
                _choose_with_edge_cases(rng, *value_choices, 0.2)
                if name == "OBS_VALUE"
                else rng.choice(text_fields)
            )
            for name in header
        )
        lines.append(
            _choose_with_edge_cases(
                rng, [record], ["", record + ",extra", "short", " "], 0.2
            )
        )
    line_sep = rng.choice(["\n", "\r\n"])
    return line_sep.join(lines) + rng.choice(
        ["", line_sep, line_sep * 2, line_sep + 'a,"never closed' + line_sep + "b"]
    )


def _random_json_body(rng):
    ids = rng.sample(list(DIMENSIONS.values()), 6)
    ids = _choose_with_edge_cases(
        rng, [ids], [ids[1:], ids + ids[:1], ids[1:] + ids[-1:]], 0.15
    )
    sizes = [_choose_with_edge_cases(rng, [1, 1, 2, 3], [0], 0.01) for _ in ids]
    dimensions = [
        {"id": name, "codes": [f"{name}{n}" for n in range(size)]}
        for name, size in zip(ids, sizes)
    ]
    observations = [
        rng.choice([None, 0, -3, 2**40, 8]) for _ in range(math.prod(sizes))
    ]
    observations = _choose_with_edge_cases(
        rng, [observations], [observations + [1], ["1", *observations[1:]], None], 0.15
    )
    text = json.dumps(
        {"note": {"a": []}, "dimensions": dimensions, "observations": observations},
        indent=1,
    )
    return _choose_with_edge_cases(
        rng,
        [text],
        [text[:-1], text + "}", f"[{text}]", "null", text.replace('"', "'")],
        0.15,
    )


def _random_response(rng, response_id):
    content_type = rng.choice(["text/csv", "text/csv", "application/json"])
    body = (
        _random_csv_body(rng) if content_type == "text/csv" else _random_json_body(rng)
    ).encode()
    return response(
        response_id,
        _choose_with_edge_cases(
            rng,
            [body, body, b"\xef\xbb\xbf" + body],
            [None, b"", body + b"\xf1", CSV_HEADER.encode()],
            0.25,
        ),
        url=f"https://example.invalid/{_choose_with_edge_cases(rng, range(40), ['busy'], 0.33)}",
        minute=rng.randrange(0, 600, 30),
        http_status=_choose_with_edge_cases(rng, [200], [None, 204, 404, 503], 0.3),
        content_type=_choose_with_edge_cases(rng, [content_type], [None, "text/html"]),
    )


def _random_position(rng):
    latitude, longitude = rng.choice(POSITIONS)
    jittered = (
        latitude + rng.uniform(-0.01, 0.01),
        longitude + rng.uniform(-0.01, 0.01),
    )
    position = _choose_with_edge_cases(
        rng, [jittered, (float(latitude), float(longitude))], INVALID_POSITIONS, 0.15
    )
    return dict(zip(["latitude_deg", "longitude_deg"], position))


def _random_gazetteer_entry(rng, names, gazetteer_id):
    code = rng.choice(AIRPORTS[:4] + AIRPORTS[::2])
    return _random_position(rng) | {
        "gazetteer_id": gazetteer_id,
        "ident": _choose_with_edge_cases(
            rng, [code[3:], f"Y{gazetteer_id}"], [None, "", "AL", code[3:].lower()], 0.2
        ),
        "airport_type": rng.choice(["large_airport", "closed", None]),
        "airport_name": rng.choice([names[code], _random_name(rng)]),
        "iso_country": _choose_with_edge_cases(
            rng, [code[:2]], [None, "de", "", "NA"], 0.2
        ),
    }


def _random_override(rng, override_id):
    return _random_position(rng) | {
        "override_id": override_id,
        "airport_code": rng.choice([HUB, AIRPORTS[5], "GB_NEW1", "de_xde0", None]),
        "iso_country": rng.choice(["ES", None]),
        "entered_at": START + timedelta(days=rng.randint(0, 1)),
    }


def _generate_code_lists(rng):
    area_parents = {
        "TOTAL": None,
        "ES": "TOTAL",
        "FOREIGN": "TOTAL",
        "ES70": "ES",
        "ES_XES70": "ES",
        "ES30": "ES_XES70",
    }
    area_parents |= {
        "ES705": "ES70",
        "ES706": "ES70",
        "DE": "FOREIGN",
        "GB": "FOREIGN",
        "NA": "NA",
        "DE_O": "DE",
    }
    place_parents = {
        code: _choose_with_edge_cases(rng, [code[:2]], [None, "ES99", "RING0"], 0.25)
        for code in AIRPORTS[:-2]
    }
    place_parents |= {f"RING{i}": f"RING{(i + 1) % 9}" for i in range(9)}
    place_parents |= {"IG1": None, "IG1A": "IG1", "DE": "FOREIGN", "GB": "DE"}
    return {
        "area_codes": [
            {"place_code": code, "parent_code": parent}
            for code, parent in area_parents.items()
        ],
        "place_codes": [
            {
                "place_code": code,
                "parent_code": parent,
                "territory_code": rng.choice(["ES705", "IG1A", "GONE", None]),
            }
            for code, parent in place_parents.items()
        ],
    }
