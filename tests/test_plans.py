"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from aerotally.jobs import JOBS
from aerotally.session import CUBE_ROWS_PER_TASK


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain_job(name, session=spark):
        JOBS[name](session, sample_data).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("select_label_language", 0),
        ("classify_stopover_levels", 1),
        ("rebuild_cube_totals", 1),
        ("reconcile_annual_totals", 1),
        ("reconcile_movement_totals", 1),
        ("territory_market_shares", 1),
        ("year_on_year_change", 2),
        ("rolling_annual_traffic", 2),
        ("route_service_spells", 2),
        ("detect_traffic_anomalies", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_expensive_operators(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("rolling_annual_traffic")
    pushed_filters, read_schema = (
        re.search(f"{section}: (.*)", plan)[1]
        for section in ("PushedFilters", "ReadSchema")
    )
    assert all(
        member in pushed_filters for member in ("PASSENGERS", "COMMERCIAL", "TOTAL")
    )
    assert "_es" not in read_schema and "_en" not in read_schema


def test_airports_are_broadcast_only_when_small(plan_of, strained):
    broadcast_join_pattern = r"BroadcastHashJoin.*\nLeft keys \[1\]: \[base_code"
    assert re.search(broadcast_join_pattern, plan_of("route_passengers_by_year"))
    assert not re.search(
        broadcast_join_pattern, plan_of("route_passengers_by_year", strained())
    )


def test_combine_direction_datasets_limits_rows_per_task(spark, tmp_path):
    member_exprs = [
        "'TOTAL' AS movement_code",
        "'REGULAR' AS service_code",
        "'MAIL' AS measure_code",
    ]
    place_exprs = ["concat('ES_', id) AS base_code", "'DE' AS stopover_code"]
    cube_df = spark.range(4000, numPartitions=40).selectExpr(
        *place_exprs, *member_exprs, "'2024' AS time_period", "1L AS obs_value"
    )
    cube_df.write.parquet(f"{tmp_path}/airport_obs.parquet")
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set(CUBE_ROWS_PER_TASK.key, 100)
    original_conf = session.conf.getAll
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "combining")
    try:
        combined_df = JOBS["combine_direction_datasets"](session, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = tracker.getJobInfo(max(tracker.getJobIdsForGroup("combining"))).stageIds
    assert tracker.getStageInfo(min(stage_ids)).numTasks == 40
    assert combined_df.groupBy().sum("mail_total").first()[0] == 4000
    assert session.conf.getAll == original_conf
