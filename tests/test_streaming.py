"""Tests for streaming state across micro-batches and crash recovery. All response bodies and failures are synthetic."""

import re
import shutil
from itertools import count, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from aerotally.functions.members import MEASURES, MOVEMENTS, SERVICES
from aerotally.session import get_shared_dir
from aerotally.sources.tables import read_table
from aerotally.specs import spec_sql
from aerotally.streaming import downloads, releases, runner
from tests.support import (
    CSV_HEADER,
    assert_same_table,
    get_data_file_mtimes,
    make_observation,
    response,
    make_revision,
    rows,
    run_sql,
)


@pytest.fixture
def deliver(data, tmp_path):
    """Return a function that adds one file to the input directory and runs the job on all available data."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def process_records(job, *records):
        shutil.copy(
            f"{data(**{job.source: records})}/{job.source}.parquet",
            input_dir / f"{next(file_ids)}.parquet",
        )
        job.start(str(input_dir)).awaitTermination()
        return job.result()

    return process_records


def crash_after(monkeypatch, target, method_name, fail_on_call):
    original_method = getattr(target, method_name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        original_method(*args, **kwargs)
        if next(call_counter) == fail_on_call:
            raise InterruptedError("made-up crash")

    monkeypatch.setattr(target, method_name, failing_wrapper)


def make_csv_page(*values):
    return "\n".join(
        [
            CSV_HEADER,
            *[f"ES_AAAA,DE,TOTAL,REGULAR,MAIL,2024,{value}" for value in values],
        ]
    )


def test_alert_clears_when_missing_observation_arrives(spark, deliver, out):
    job = releases.ServiceViolationsStream(spark, out)
    total = make_revision(1, 1, make_observation(5))
    assert rows(deliver(job, total), "difference") == [(5,)]
    assert (
        rows(
            deliver(
                job,
                total,
                make_revision(
                    2, 1, make_observation(5, service_code="OTHER"), fetched_day=-300
                ),
            )
        )
        == []
    )


def test_changed_checks_are_logged_exactly_once_after_crash(
    spark, deliver, out, monkeypatch
):
    job = releases.ServiceViolationsStream(spark, out)
    consistent_rows = [
        make_observation(5, base=f"ES_BASE{base}", service_code=code)
        for base in range(20)
        for code in ("COMMERCIAL", "OTHER")
    ]
    revisions = [
        make_revision(revision_id, 1, row)
        for revision_id, row in enumerate(
            [
                make_observation(5),
                *consistent_rows,
                make_observation(5, service_code="OTHER"),
            ]
        )
    ]
    assert rows(deliver(job, *revisions[:21]), "difference") == [(5,)]
    crash_after(monkeypatch, job, "store", 1)
    with pytest.raises(StreamingQueryException):
        deliver(job, *revisions[21:])
    assert rows(
        deliver(job, make_revision(99, 1, make_observation(1, base="ES_BASE0"))),
        "base_code",
        "difference",
    ) == [("ES_BASE0", 1)]
    logged_rows = rows(
        job.violations.batches.read(), "batch_no", "base_code", "is_valid"
    )
    expected_alerts = [
        (0, "ES_AAAA", False),
        (1, "ES_AAAA", True),
        (2, "ES_BASE0", False),
    ]
    assert sorted(logged_rows) == sorted(
        [
            *expected_alerts,
            *[(base // 10, f"ES_BASE{base}", True) for base in range(20)],
        ]
    )


def test_alert_clears_after_restart_with_clock_rollback(
    spark, deliver, out, monkeypatch
):
    job = releases.ServiceViolationsStream(spark, out)
    crash_after(monkeypatch, job, "store", 1)
    with pytest.raises(StreamingQueryException):
        deliver(job, make_revision(1, 1, make_observation(5)))
    # Simulate a clock rollback by setting the first batch's checkpointed timestamp to the year 2100.
    offset_file = Path(out) / "progress" / "offsets" / "0"
    patched_offsets, num_replacements = re.subn(
        r'"batchTimestampMs":\d+',
        '"batchTimestampMs":4102444800000',
        offset_file.read_text(),
    )
    assert num_replacements == 1
    offset_file.write_text(patched_offsets)
    offset_file.with_name(".0.crc").unlink(missing_ok=True)
    assert (
        rows(
            deliver(job, make_revision(2, 1, make_observation(5, service_code="OTHER")))
        )
        == []
    )


def test_most_duplicates_are_dropped_before_state_store(spark, data, out):
    data_dir = data(
        airport_revisions=[make_revision(1, 1, make_observation(5))] * 30_000
    )
    job = releases.ServiceViolationsStream(spark, out)
    query = job.start(f"{data_dir}/airport_revisions*")
    query.awaitTermination()
    metrics = [operator.customMetrics for operator in query.lastProgress.stateOperators]
    assert 0 < sum(metric.get("numDroppedDuplicateRows", 0) for metric in metrics) < 10
    assert rows(job.result(), "difference") == [(5,)]


def test_state_store_does_not_preallocate_disk_space(spark, deliver, out):
    sc = spark.sparkContext
    local_dir = Path(
        sc._jvm.org.apache.spark.util.Utils.getLocalDir(sc._jsc.sc().conf())
    )
    existing_stores = set(local_dir.glob("StateStoreId*"))
    deliver(
        releases.ServiceViolationsStream(spark, out),
        make_revision(1, 1, make_observation(5)),
    )
    files = [
        path
        for store in set(local_dir.glob("StateStoreId*")) - existing_stores
        for path in store.rglob("*")
    ]
    assert max(path.stat().st_blocks * 512 for path in files) < 1024 * 1024


def test_service_check_state_keys_use_strings_only_for_place_codes(spark, deliver, out):
    deliver(
        releases.ServiceViolationsStream(spark, out),
        make_revision(1, 1, make_observation(5)),
    )
    for operator_id in range(2):
        state_df = (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(f"{out}/progress")
        )
        string_columns = {
            name for name, dtype in state_df.select("key.*").dtypes if dtype == "string"
        }
        assert string_columns == {"base_code", "stopover_code"}


def test_service_check_preserves_all_labels_and_skips_invalid_records(
    spark, deliver, out
):
    groups = list(
        product(MOVEMENTS, MEASURES, ["1900", "01/1900", "10/2024", "12/2099", "2099"])
    )
    valid_rows = [
        make_observation(
            5,
            period,
            movement_code=movement,
            measure_code=measure,
            service_code=service,
        )
        for (movement, measure, period), service in product(groups, SERVICES)
    ]
    # Synthetic invalid rows. All records share an ID, so only rows that match on every column are duplicates.
    invalid_rows = [
        make_observation(None, "1900"),
        make_observation(1, None),
        make_observation(1, "00/1900"),
        make_observation(1, base=None),
        make_observation(1, service_code="MILITARY"),
    ]
    revisions = [
        make_revision(1, 1, row) | {"release_no": None}
        for row in [*valid_rows, *invalid_rows]
    ]
    job = releases.ServiceViolationsStream(spark, out)
    assert rows(deliver(job)) == []
    expected = [
        (None, "ES_AAAA", "DE_BBBB", *group, 5, 15, -10) for group in sorted(groups)
    ]
    assert rows(deliver(job, *revisions, *revisions, {})) == expected


def test_keeps_latest_release_regardless_of_arrival_order(spark, data, deliver, out):
    job = releases.CurrentTrafficStream(spark, out)
    job.seed(
        releases.read_initial_snapshot(
            spark,
            data(
                airport_obs=[
                    make_observation(1, "12/2023"),
                    make_observation(2),
                    make_observation(3, "02/2024"),
                ]
            ),
        )
    )
    columns = ("release_no", "amount", "routes")
    latest_revision = make_revision(1, 2, make_observation(10))
    assert rows(deliver(job, latest_revision), *columns) == [(0, 1, 1), (2, 10, 1)]
    late_revisions = [
        latest_revision,
        make_revision(2, 1, make_observation(99)),
        make_revision(3, 2, make_observation(10)),
        make_revision(4, 2, make_observation(5, stopover="GB_CCCC")),
    ]
    assert rows(deliver(job, *late_revisions), *columns) == [(0, 1, 1), (2, 25, 2)]


def test_newer_download_replaces_all_records_after_crash(
    spark, deliver, out, monkeypatch
):
    job = downloads.LatestObservationsStream(spark, out)
    deliver(
        job,
        response(1, make_csv_page(1, 2), minute=5),
        response(2, make_csv_page(7), "other"),
    )
    crash_after(monkeypatch, job.records, "put_partition", 1)
    with pytest.raises(StreamingQueryException):
        deliver(job, response(3, make_csv_page(4, ".."), minute=6))
    assert rows(deliver(job, response(4, make_csv_page(9), minute=1))) == [
        ("other", 2, 1, 0, 7),
        ("page", 3, 1, 1, 4),
    ]
    deliver(job, response(5, make_csv_page(), minute=7))
    assert rows(job.observations(), "url", "obs_value") == [("other", 7)]
    job.clear_replaced()
    assert rows(job.records.read(), "url", "obs_value") == [("other", 7)]


@pytest.mark.parametrize(
    ("stream", "replay"),
    [
        (downloads.FetchHealthStream, downloads.stream_fetch_health),
        (releases.CurrentTrafficStream, releases.stream_current_traffic),
        (releases.ServiceViolationsStream, releases.stream_service_violations),
        (releases.UnknownAirportsStream, releases.stream_unknown_airports),
    ],
)
def test_batch_writes_are_idempotent(
    spark, awkward_data, out, monkeypatch, stream, replay
):
    crash_after(monkeypatch, stream, "store", 2)
    with pytest.raises(StreamingQueryException):
        replay(spark, awkward_data, out)
    assert_same_table(
        replay(spark, awkward_data, out).toArrow(),
        run_sql(awkward_data, spec_sql(replay)),
    )


def test_running_query_limits_batch_size_and_preserves_session_conf(
    spark, awkward_data, out, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    read_table(spark, awkward_data, "api_responses").repartition(3).write.parquet(
        input_dir
    )
    original_conf = spark.conf.getAll
    job = downloads.FetchHealthStream(spark, out)
    query = job.start(input_dir, every="0 seconds", max_bytes=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert spark.conf.getAll == original_conf
    assert_same_table(
        job.result().toArrow(),
        run_sql(awkward_data, spec_sql(downloads.stream_fetch_health)),
    )


def test_replay_resumes_with_different_file_splits_and_ingests_new_rows(
    spark, tmp_path, out, monkeypatch
):
    def append_responses(start, end):
        spark.range(start, end, numPartitions=8).selectExpr(
            "id AS response_id",
            "'airport/cargo' AS dataset",
            "TIMESTAMP_NTZ'2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, pmod(hash(id), 500000)) AS fetched_at",
        ).write.mode("append").parquet(f"{tmp_path}/api_responses.parquet")

    def replay_and_count_requests(min_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.files.minPartitionNum", min_partitions)
        return (
            downloads.stream_fetch_health(session, str(tmp_path), out)
            .groupBy()
            .sum("requests")
            .first()[0]
        )

    append_responses(0, 320_000)
    crash_after(monkeypatch, downloads.FetchHealthStream, "store", 1)
    with pytest.raises(StreamingQueryException):
        replay_and_count_requests(1)
    assert replay_and_count_requests(8) == 320_000
    append_responses(320_000, 320_003)
    assert replay_and_count_requests(3) == 320_003


def test_unknown_airports_reflect_reference_data_changes_with_full_history(
    either_way, data, out
):
    revisions = [
        make_revision(1, 1, make_observation(1)),
        make_revision(2, 1, make_observation(1, stopover="GB_CCCC")),
        make_revision(3, 2, make_observation(1), fetched_day=5),
    ]

    def get_unknown_airports(received_revisions, known_ident):
        data_dir = data(
            airport_revisions=received_revisions,
            gazetteer=[{"gazetteer_id": 1, "ident": known_ident}],
        )
        source_df, *reference_dfs = (
            read_table(either_way, data_dir, name)
            for name in ("airport_revisions", "gazetteer", "airport_overrides")
        )
        result_df = releases.UnknownAirportsStream(
            either_way, out, *reference_dfs
        ).replay(source_df, deliveries=1)
        return rows(result_df, "airport_code", "first_release", "records")

    assert get_unknown_airports(revisions[:2], "BBBB") == [("GB_CCCC", 1, 1)]
    assert get_unknown_airports(revisions, "CCCC") == [("DE_BBBB", 1, 2)]


def test_single_record_batch_writes_one_row(spark, deliver, out):
    job = releases.CurrentTrafficStream(spark, out)
    deliver(
        job,
        *[
            make_revision(number, 1, make_observation(1, base=f"ES_BASE{number}"))
            for number in range(50)
        ],
    )
    mtimes_before = get_data_file_mtimes(f"{out}/totals")
    assert (
        deliver(job, make_revision(99, 2, make_observation(7, base="ES_BASE0")))
        .groupBy()
        .sum("amount")
        .first()[0]
        == 56
    )
    mtimes_after = get_data_file_mtimes(f"{out}/totals")
    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        spark.read.parquet(
            *map(str, mtimes_after.keys() - mtimes_before.keys())
        ).count()
        == 1
    )


def test_batches_clean_up_staging_tables(strained, deliver, out):
    session = strained()
    staging_dir = Path(get_shared_dir(session).removeprefix("file:"), "aerotally")
    existing_tables = set(staging_dir.glob("stage-*"))
    deliver(
        downloads.LatestObservationsStream(session, out),
        response(1, make_csv_page(1, 2)),
    )
    assert staging_dir.is_dir() and set(staging_dir.glob("stage-*")) == existing_tables


def test_state_partition_count_is_independent_of_active_executors():
    sc = SimpleNamespace(master="yarn", defaultParallelism=2)
    cluster_session = SimpleNamespace(
        conf={"spark.sql.shuffle.partitions": "200"}, sparkContext=sc
    )
    assert (
        runner.choose_state_partitions(cluster_session)
        == runner.MIN_CLUSTER_STATE_PARTITIONS
    )
    cluster_session.conf[runner.STATE_PARTITIONS_KEY] = "64"
    assert runner.choose_state_partitions(cluster_session) == 64


def test_state_partition_count_scales_with_square_root_of_input_size():
    sc = SimpleNamespace(master="yarn", defaultParallelism=2)
    cluster_session = SimpleNamespace(
        conf={"spark.sql.shuffle.partitions": "200"}, sparkContext=sc
    )
    assert [
        runner.choose_state_partitions(cluster_session, num_records)
        for num_records in (0, 10**8, 10**10)
    ] == [32, 100, 1000]
    cluster_session.conf[runner.STATE_PARTITIONS_KEY] = "64"
    assert runner.choose_state_partitions(cluster_session, 10**10) == 64


@pytest.fixture
def partitions_on_a_cluster(spark, data, monkeypatch):
    """Return a function that gets the state partition count a single-record replay would use on a cluster."""

    def abort_with_partition_count(writer):
        raise InterruptedError(int(spark.conf.get("spark.sql.shuffle.partitions")))

    def get_partition_count(replay):
        with pytest.raises(InterruptedError) as exc_info:
            replay(
                spark,
                data(airport_revisions=[make_revision(1, 1, make_observation(5))]),
            )
        return exc_info.value.args[0]

    monkeypatch.setattr(runner, "is_local", lambda session: False)
    monkeypatch.setattr(
        "pyspark.sql.streaming.DataStreamWriter.start", abort_with_partition_count
    )
    return get_partition_count


def test_unknown_airports_derives_state_partitions_from_input_size(
    partitions_on_a_cluster,
):
    assert partitions_on_a_cluster(releases.stream_unknown_airports) == 32


def test_current_traffic_derives_state_partitions_from_input_size(
    partitions_on_a_cluster,
):
    assert partitions_on_a_cluster(releases.stream_current_traffic) == 32


def test_service_check_derives_state_partitions_from_input_size(
    partitions_on_a_cluster,
):
    assert partitions_on_a_cluster(releases.stream_service_violations) == 32


def test_clear_replaced_removes_superseded_records_without_sorting(
    spark, deliver, out, monkeypatch
):
    job = downloads.LatestObservationsStream(spark, out)
    deliver(
        job, response(1, make_csv_page(1, 2)), response(2, make_csv_page(7), "other")
    )
    deliver(job, response(3, make_csv_page(4), minute=1))
    deliver(job, response(4, make_csv_page(5), minute=2))
    monkeypatch.setattr(
        job.records,
        "replace_partitions",
        lambda *_, **__: pytest.fail("The records were sorted"),
    )
    job.clear_replaced()
    assert rows(job.records.read(), "batch_no", "url", "obs_value") == [
        (0, "other", 7),
        (2, "page", 5),
    ]
    assert job.records.partitions() == [0, 2]
