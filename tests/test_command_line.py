import json

from aerotally.__main__ import main
from tests.support import get_data_file_mtimes, make_observation, rows


def test_report_is_written_to_directory_named_after_it(spark, data, out):
    main(
        [
            "busiest_routes_per_base",
            data(
                airport_obs=[
                    make_observation(1),
                    make_observation(3, stopover="GB_CCCC"),
                ]
            ),
            out,
            "--top",
            "1",
        ]
    )
    report_df = spark.read.parquet(f"{out}/busiest_routes_per_base")
    assert rows(report_df, "stopover_code", "passenger_share") == [("GB_CCCC", 0.75)]


def test_job_writes_its_own_output_tables(spark, data, out):
    gazetteer = [
        {
            "gazetteer_id": index,
            "ident": ident,
            "latitude_deg": 1.0,
            "longitude_deg": float(index),
        }
        for index, ident in enumerate(["AAAA", "BBBB"])
    ]
    observations = [
        make_observation(12, base_en="Alba"),
        make_observation(3, stopover="GB_GONE"),
    ]
    main(["build_route_map", data(airport_obs=observations, gazetteer=gazetteer), out])
    (segment,) = [
        json.loads(line)
        for file in get_data_file_mtimes(f"{out}/segments")
        for line in file.read_bytes().splitlines()
    ]
    assert segment["lons"] == [0, 1]
    assert segment["hover_text"] == "Passengers: 12<br>Route: Alba → DE_BBBB"
    assert rows(spark.read.parquet(f"{out}/undrawn_routes")) == [
        ("ES_AAAA", "GB_GONE", True, False, 3)
    ]
