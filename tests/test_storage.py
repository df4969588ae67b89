import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from aerotally.operators.lineage import scratch, stage
from aerotally.session import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    run_concurrently,
    get_shared_dir,
)
from aerotally.sources import versioned
from aerotally.sources.exports import (
    Extract,
    export_cube_slices,
    export_requested_extracts,
    select_label_language,
)
from aerotally.sources.files import read_csv, write_csv, write_table
from aerotally.sources.gazetteer_csv import read_gazetteer_csv
from aerotally.sources.tables import SchemaError
from aerotally.sources.versioned import ChangeLog, VersionedTable
from tests.support import get_data_file_mtimes, make_observation, rows

# Synthetic strings that CSV writers and readers commonly corrupt.
EDGE_CASE_STRINGS = [
    " padded ",
    "NA",
    "null",
    'a "b", c',
    "back\\",
    '\\"',
    "two\r\nlines",
    "\r",
    "#hash",
    "España",
    "\t",
    None,
]


def test_csv_round_trip_preserves_strings(spark, out):
    schema = "before string, id int, after string"
    df = spark.createDataFrame(
        [(text, row_id, text) for row_id, text in enumerate(EDGE_CASE_STRINGS)], schema
    )
    assert rows(write_csv(df, out)) == rows(df)
    assert rows(read_csv(spark, out, "after string, id int")) == rows(df, "after", "id")


def test_gazetteer_columns_are_resolved_by_header_name(spark, tmp_path):
    csv_path = tmp_path / "airfields.csv"
    header = (
        "iso_country,extra,longitude_deg,latitude_deg,airport_name,ident,gazetteer_id"
    )
    csv_path.write_bytes(f'{header}\r\nNA,x,17.5,-22.5,"Duna, ""Old""",,7\r\n'.encode())
    assert rows(read_gazetteer_csv(spark, str(csv_path))) == [
        (7, None, 'Duna, "Old"', -22.5, 17.5, "NA")
    ]
    with pytest.raises(SchemaError, match="municipality"):
        read_gazetteer_csv(spark, str(csv_path), "ident string, municipality string")


def test_export_is_partitioned_by_base_and_replaced_on_rerun(spark, data, out):
    data_dir = data(
        airport_obs=[
            make_observation(1, "06/2025"),
            make_observation(2, "06/2025", base="ES_BBBB"),
            make_observation(3, "2024", base="ES_CCCC"),
        ]
    )
    export_cube_slices(spark, data_dir, out)
    assert sorted(path.name for path in Path(out).glob("slices/base=*")) == [
        "base=ES_AAAA",
        "base=ES_BBBB",
    ]
    export_cube_slices(spark, data_dir, out, period="2024")
    assert len(get_data_file_mtimes(f"{out}/_replaced")) == 2
    (file,) = get_data_file_mtimes(f"{out}/slices")
    (record,) = csv.DictReader(file.read_text().splitlines())
    assert (record["base_code"], record["obs_value"]) == ("ES_CCCC", "3")


def test_extracts_can_overlap_and_rerun_overwrites_only_requested_extracts(
    spark, data, out
):
    data_dir = data(
        airport_obs=[
            make_observation(1, base_es=' a "b",\nc '),
            make_observation(2, "2024", base_es=""),
        ],
        territory_obs=[make_observation(3, territory_es="Isla")] * 2,
    )
    requests = [
        Extract("all", "airport_obs", {}),
        Extract("year", "airport_obs", {"time_period": "2024", "obs_value": 2}),
        Extract("isle", "territory_obs", {"territory_es": "Isla"}),
        Extract("none", "territory_obs", {"status_es": None}),
    ]
    assert rows(
        export_requested_extracts(spark, data_dir, out, requests),
        "extract_name",
        "origin_es",
        "obs_value",
    ) == [
        ("all", ' a "b",\nc ', 1),
        ("isle", "Isla", 3),
        ("isle", "Isla", 3),
        ("all", None, 2),
        ("year", None, 2),
    ]
    mtimes_before = {
        name: get_data_file_mtimes(f"{out}/{name}") for name, *_ in requests
    }
    export_requested_extracts(spark, data_dir, out, requests[1:2])
    assert [
        name
        for name in mtimes_before
        if get_data_file_mtimes(f"{out}/{name}") != mtimes_before[name]
    ] == ["year"]
    assert rows(export_requested_extracts(spark, data_dir, out, [])) == []


@pytest.mark.parametrize(
    "bad",
    [
        ("b", "gazetteer", {}),
        ("b", "airport_obs", {"colour": 1}),
        ("../b", "airport_obs", {}),
        ("a", "airport_obs", {}),
    ],
)
def test_invalid_request_fails_export_before_writing(spark, data, out, bad):
    with pytest.raises((ValueError, KeyError)):
        export_requested_extracts(
            spark, data(), out, [Extract("a", "airport_obs", {}), Extract(*bad)]
        )
    assert not Path(out).exists()


def test_selects_english_labels_and_rejects_unsupported_language(spark, data):
    data_dir = data(
        territory_obs=[
            make_observation(1, stopover_es="Alemania", stopover_en="Germany")
        ]
    )
    assert rows(select_label_language(spark, data_dir, "en"), "stopover_name") == [
        ("Germany",)
    ]
    with pytest.raises(ValueError, match="fr"):
        select_label_language(spark, data_dir, "fr")


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.fixture
def table(spark, out):
    table = VersionedTable(spark, out, "key int, value int, part int", "part")
    assert not table.exists() and rows(table.read()) == []
    table.replace_partitions(
        spark.createDataFrame([(1, 10, 1), (2, 20, 1), (3, 30, 2)], table.schema)
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    assert table.upsert(
        spark.createDataFrame([(2, 21, 1), (4, 40, 3)], table.schema), ["key"]
    ) == [1, 3]
    assert rows(table.read()) == [(1, 10, 1), (2, 21, 1), (3, 30, 2), (4, 40, 3)]
    assert table.superseded() == [f"{table.path}/version=0/part=1"]


def test_replace_partitions_can_truncate_partition(spark, table):
    table.replace_partitions(table.read().limit(0), emptied=[2])
    assert rows(table.read(), "key") == [(1,), (2,)]


def test_uncommitted_writes_are_not_visible(spark, table):
    rows_before = rows(table.read())
    with pytest.raises(PySparkException):
        table.replace_partitions(
            table.read().withColumn("value", raise_error("made-up failure").cast("int"))
        )
    table.read().limit(1).write.partitionBy("part").parquet(f"{table.path}/version=5")
    assert rows(table.read()) == rows_before
    table.put_partition(2, spark.createDataFrame([(9, 90)], "key int, value int"))
    assert rows(table.read([2])) == [(9, 90, 2)]


def test_reader_requires_only_latest_manifest(spark, table):
    reader = VersionedTable(spark, table.path, "key int, value int, part int", "part")
    assert reader.partitions() == [1, 2]
    table.put_partition(7, spark.createDataFrame([(9, 90)], "key int, value int"))
    Path(table.path, "version=0", versioned.MANIFEST).write_text("made-up damage")
    assert rows(reader.read(), "key") == [(1,), (2,), (3,), (9,)]


def test_change_log_compaction_preserves_latest_rows(spark, out, monkeypatch):
    monkeypatch.setattr(versioned, "BATCHES_PER_COMPACTION", 2)
    change_log = ChangeLog(
        spark,
        out,
        "key int, value int",
        ["key"],
        lambda latest_df: latest_df.where("value > 0"),
    )
    for batch_id, changes in [
        (0, "(1, 1), (2, 2)"),
        (1, "(1, 0), (3, 3)"),
        (2, "(2, 5)"),
        (2, "(2, 5)"),
    ]:
        change_log.append(
            batch_id,
            spark.sql(f"SELECT * FROM VALUES {changes} AS changes(key, value)"),
        )
    assert rows(change_log.read()) == [(2, 5), (3, 3)]
    assert change_log.batches.read().count() == 3


def test_scratch_scope_deletes_only_its_own_staged_tables(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    preexisting_df = stage(spark.range(1))
    with scratch(spark):
        with scratch(spark) as retain:
            (thread_staged_df,) = run_concurrently(spark, lambda: stage(preexisting_df))
            retained_df = retain(thread_staged_df)
        assert exists_on_disk(retained_df) and not exists_on_disk(thread_staged_df)
    assert exists_on_disk(preexisting_df) and not exists_on_disk(retained_df)


def mock_cluster_session(conf):
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=sc), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = mock_cluster_session(
        {CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert new_scratch_path(session, "stage").startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_without_checkpoint_dir_raises_error():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(mock_cluster_session({})[0])
