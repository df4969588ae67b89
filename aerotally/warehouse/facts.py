"""The two fact tables: one row per origin, stopover, movement, service and month, with a column per measure.

Annual rows are excluded because a date column cannot distinguish a year from its January. Total rows for movements
and services are retained, so queries must filter each dimension to one level to avoid double counting.

Rows are aggregated by natural key first, so surrogate keys are looked up only for the aggregated rows or, if the
dimension is too large to broadcast, only for the distinct routes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when, year

from aerotally.functions.amounts import or_zero, sum_where
from aerotally.functions.members import MOVEMENTS, SERVICES, member_id
from aerotally.functions.periods import month_start, is_monthly_period
from aerotally.functions.places import place_level
from aerotally.operators.integrity import IntegrityError, check_keys
from aerotally.operators.joins import can_broadcast, lookup
from aerotally.operators.lineage import MaterializedFrame, measure, scratch, stage
from aerotally.operators.numbering import add_row_numbers
from aerotally.operators.reshape import create_single_row_df, union_all
from aerotally.plans.airports import get_airport_codes, join_gazetteer
from aerotally.plans.observations import (
    AIRPORT_CELL_KEY,
    MEASURE_COLUMNS,
    ROUTE_KEY,
    TERRITORY_CELL_KEY,
    filter_airport_pairs,
    fault,
    build_measure_aggregates,
    filter_monthly_rows,
)
from aerotally.session import resolve_output_dir, run_concurrently
from aerotally.sources.files import write_table
from aerotally.sources.tables import read_table
from aerotally.warehouse.dimensions import territory_dimension

# Statuses of rows that are not rejected. Any other status is a rejection reason.
LOADED = "loaded"
ANNUAL_TOTAL = "annual_total"
AREA_TOTAL = "area_total"
ACCEPTED_STATUSES = (LOADED, ANNUAL_TOTAL, AREA_TOTAL)


@dataclass(frozen=True)
class FactSpec:
    """A fact table's name and the mapping from its two place code columns to their surrogate key columns."""

    name: str
    place_keys: dict[str, str]

    @property
    def key(self) -> list[str]:
        return [
            *self.place_keys.values(),
            "aircraft_movement_id",
            "air_service_id",
            "month_start",
        ]


TERRITORY_FACT = FactSpec(
    "TrafficPerTerritory",
    {"territory_code": "island_id", "stopover_code": "stopover_territory_id"},
)
AIRPORT_FACT = FactSpec(
    "TrafficPerAirport",
    {"base_code": "base_airport_id", "stopover_code": "stopover_airport_id"},
)


def store_territory_fact(
    cube: DataFrame, territories: DataFrame, folder: str, **members: DataFrame
) -> DataFrame:
    """Write and validate TrafficPerTerritory, routing invalid rows to its rejects table.

    ``members`` optionally maps a foreign key column to the stored IDs to validate against, instead of all
    predefined members.
    """
    place_dim = measure(
        territories.select("territory_code", "territory_id").toDF("code", "id")
    )
    source_df = cube.select("dataset", *TERRITORY_CELL_KEY, "obs_value")
    status = coalesce(
        fault(source_df), when(is_monthly_period(), LOADED).otherwise(ANNUAL_TOTAL)
    )
    with scratch(cube.sparkSession):
        keyed_df = add_surrogate_keys(
            TERRITORY_FACT,
            _pivot_measures(TERRITORY_FACT, filter_monthly_rows(source_df)),
            place_dim,
        )
        return _write_and_validate_fact(
            TERRITORY_FACT,
            keyed_df,
            source_df.withColumn("reason", status),
            place_dim,
            folder,
            members,
        )


def store_airport_fact(
    cube: DataFrame, airports: DataFrame, folder: str, **members: DataFrame
) -> DataFrame:
    """Write and validate TrafficPerAirport.

    Remainder rows and airports missing from the dimension represent real traffic. They are written to the rejects
    table along with the invalid rows, so the fact table can be reconciled with the published totals.
    """
    place_dim = measure(
        airports.select("airport_code", "airport_id").toDF("code", "id")
    )
    source_df = cube.select("dataset", *AIRPORT_CELL_KEY, "obs_value")
    with_levels_df = source_df.withColumns(
        {"base": place_level("base_code"), "stopover": place_level("stopover_code")}
    )
    base_level = col("base")
    stopover_level = col("stopover")
    detail_levels = ("airport", "remainder")
    is_route = (base_level == "airport") & (stopover_level == "airport")
    is_matched = (
        col("base_airport_id").isNotNull() & col("stopover_airport_id").isNotNull()
    )
    status = coalesce(
        fault(source_df),
        when(~is_monthly_period(), ANNUAL_TOTAL)
        .when(is_route, when(col("unmatched"), "unmatched_airport").otherwise(LOADED))
        .when(
            stopover_level.isin(*detail_levels) & base_level.isin(*detail_levels),
            "remainder",
        )
        .otherwise(AREA_TOTAL),
    )
    with scratch(cube.sparkSession):
        keyed_df = add_surrogate_keys(
            AIRPORT_FACT,
            _pivot_measures(
                AIRPORT_FACT, filter_airport_pairs(filter_monthly_rows(source_df))
            ),
            place_dim,
        )
        if can_broadcast(place_dim):
            flagged_df = _join_place_keys(
                AIRPORT_FACT, with_levels_df, place_dim
            ).withColumn("unmatched", ~is_matched)
        else:
            unmatched_routes_df = stage(
                keyed_df.where(~is_matched)
                .select(*ROUTE_KEY, lit(True).alias("unmatched"))
                .distinct()
            )
            is_monthly_route = (is_monthly_period() & is_route).eqNullSafe(True)
            flagged_df = union_all(
                [
                    with_levels_df.where(is_monthly_route).join(
                        unmatched_routes_df, list(ROUTE_KEY), "left"
                    ),
                    with_levels_df.where(~is_monthly_route),
                ]
            )
        status_df = flagged_df.select(*source_df.columns, status.alias("reason"))
        return _write_and_validate_fact(
            AIRPORT_FACT,
            keyed_df.where(is_matched),
            status_df,
            place_dim,
            folder,
            members,
        )


def add_surrogate_keys(
    spec: FactSpec, traffic_df: DataFrame, place_dim: MaterializedFrame
) -> DataFrame:
    """Add surrogate keys to aggregated rows. ``place_dim`` maps ``code`` to ``id``; unmatched places get null."""
    member_id_cols = {
        "aircraft_movement_id": member_id(col("movement_code"), MOVEMENTS),
        "air_service_id": member_id(col("service_code"), SERVICES),
    }
    if can_broadcast(place_dim):
        return _join_place_keys(spec, traffic_df, place_dim).withColumns(member_id_cols)
    # A route has at most one row per movement, service, month and release, so this join is not skewed.
    traffic_df = stage(traffic_df)
    route_key = list(spec.place_keys)
    return traffic_df.join(
        _join_place_keys(spec, traffic_df.select(route_key).distinct(), place_dim),
        route_key,
    ).withColumns(member_id_cols)


def load_traffic_per_territory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load TrafficPerTerritory from the passenger, cargo and operations datasets, and return the stored fact table.

    Writes ``Territory``, the fact table partitioned by year, its rejects and audit counts for all input rows.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cube = read_table(spark, data_dir, "territory_obs")
    territories = write_table(territory_dimension(cube), f"{output_dir}/Territory")
    return store_territory_fact(cube, territories, output_dir).drop("traffic_year")


def load_traffic_per_airport(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load TrafficPerAirport for the airports that have a gazetteer entry, and return the stored fact table.

    Writes ``AirportKey``, the fact table partitioned by year, its rejects and audit counts for all input rows.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cube = read_table(spark, data_dir, "airport_obs")
    matched_df = join_gazetteer(
        get_airport_codes(cube), read_table(spark, data_dir, "gazetteer")
    )
    airports = write_table(
        add_row_numbers(matched_df, ["airport_code"], "airport_id"),
        f"{output_dir}/AirportKey",
    )
    return store_airport_fact(cube, airports, output_dir).drop("traffic_year")


def _pivot_measures(spec: FactSpec, monthly_df: DataFrame) -> DataFrame:
    return monthly_df.groupBy(
        *spec.place_keys, "movement_code", "service_code", "month_no"
    ).agg(*build_measure_aggregates())


def _join_place_keys(
    spec: FactSpec, df: DataFrame, place_dim: MaterializedFrame
) -> DataFrame:
    for code_col, key_col in spec.place_keys.items():
        df = lookup(
            df,
            place_dim.select(col("code").alias(code_col), col("id").alias(key_col)),
            code_col,
            "left",
        )
    return df


def _write_and_validate_fact(
    spec: FactSpec,
    keyed_df: DataFrame,
    status_df: DataFrame,
    place_dim: MaterializedFrame,
    folder: str,
    members: dict[str, DataFrame],
) -> DataFrame:
    """Write the fact table, rejects and audit counts, then validate keys and reconcile totals with the source."""
    spark = keyed_df.sparkSession
    dated_df = keyed_df.withColumn("month_start", month_start(col("month_no")))
    fact_df = dated_df.select(
        *spec.key, *MEASURE_COLUMNS, year("month_start").alias("traffic_year")
    )
    path = f"{folder}/{spec.name}"
    stored_df, audit_metrics = run_concurrently(
        spark,
        lambda: write_table(fact_df, path, ["traffic_year"]),
        lambda: _write_rejects(status_df, path),
    )

    default_member_ids = {
        "aircraft_movement_id": spark.range(len(MOVEMENTS)),
        "air_service_id": spark.range(len(SERVICES)),
    }
    foreign_key_targets = (
        dict.fromkeys(spec.place_keys.values(), place_dim.frame.select("id"))
        | default_member_ids
        | members
    )
    _, totals = run_concurrently(
        spark,
        lambda: check_keys(spec.name, stored_df, spec.key, foreign_key_targets),
        stored_df.groupBy().sum(*MEASURE_COLUMNS).first,
    )
    stored_amount = sum(total or 0 for total in totals)
    if stored_amount != audit_metrics["loaded_amount"]:
        raise IntegrityError(
            f"{spec.name} adds up to {stored_amount}, but its source rows to {audit_metrics['loaded_amount']}"
        )
    return stored_df


def _write_rejects(status_df: DataFrame, path: str) -> dict[str, int]:
    """Write the rejected rows and the audit counts per status, which are collected in the same pass."""
    reason = col("reason")
    observation = Observation()
    observed_df = status_df.observe(
        observation,
        *[
            count_if(reason == status).alias(f"{status}_rows")
            for status in ACCEPTED_STATUSES
        ],
        count_if(~reason.isin(*ACCEPTED_STATUSES)).alias("rejected_rows"),
        or_zero(sum_where(reason == LOADED)).alias("loaded_amount"),
    )
    write_table(observed_df.where(~reason.isin(*ACCEPTED_STATUSES)), f"{path}_rejects")
    write_table(
        create_single_row_df(status_df.sparkSession, observation.get), f"{path}_account"
    )
    return observation.get
