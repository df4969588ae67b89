"""Aggregate queries against the loaded star schema."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, call_function, col, lit, month

from aerotally.functions.members import (
    MOVEMENTS,
    SERVICES,
    TOTAL_MOVEMENT,
    TOTAL_SERVICE,
)
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import checkpoint
from aerotally.operators.reshape import add_missing_columns
from aerotally.plans.airports import AIRPORT_ROLES
from aerotally.plans.code_lists import read_hierarchy_edges
from aerotally.plans.observations import MEASURE_COLUMNS
from aerotally.session import resolve_output_dir
from aerotally.sources.files import write_table
from aerotally.warehouse.star import WarehouseLoad, Warehouse, load_warehouse

# Attributes that mix total and detail members, mapped to (dimension table, foreign key, id of the total member).
MIXED_GRAIN_DIMENSIONS = {
    "movement_code": (
        "AircraftMovement",
        "aircraft_movement_id",
        MOVEMENTS.index(TOTAL_MOVEMENT),
    ),
    "service_code": ("AirService", "air_service_id", SERVICES.index(TOTAL_SERVICE)),
}
# Stopovers in the territory cube that cover all traffic without overlap: home islands, rest of the country, foreign.
DISJOINT_MARKETS = ("ES70", "ES_XES70", "FOREIGN")
TERRITORY_ATTRIBUTES = (
    "territory_code",
    "stopover_code",
    "movement_code",
    "service_code",
)
ALL_GROUPING_SETS = tuple(
    subset for size in range(5) for subset in combinations(TERRITORY_ATTRIBUTES, size)
)


def airport_traffic(warehouse: Warehouse, group_cols: Sequence[str]) -> DataFrame:
    """Sum the four measures of TrafficPerAirport by the given attributes, without double counting.

    Supported attributes are ``traffic_year``, ``month_start``, ``movement_code``, ``service_code``, and any Airport
    column prefixed with ``base_`` or ``stopover_``. A mixed-grain dimension is filtered to its detail members if it is
    in ``group_cols``, and to its total otherwise. The fact table is pre-aggregated by key before the dimension joins.
    """
    fact_df, dims_by_key = warehouse.table("TrafficPerAirport"), {}
    for attribute, (dimension, key, total_id) in MIXED_GRAIN_DIMENSIONS.items():
        fact_df = fact_df.where(
            col(key) != total_id if attribute in group_cols else col(key) == total_id
        )
        if attribute in group_cols:
            dims_by_key[key] = (
                warehouse.table(dimension)
                .select("member_id", "member_code")
                .toDF(key, attribute)
            )
    airports_df = warehouse.table("Airport")
    for role in AIRPORT_ROLES:
        key, endpoint_df = f"{role}_airport_id", airports_df.toDF(
            *[f"{role}_{name}" for name in airports_df.columns]
        )
        if requested_cols := [
            name for name in endpoint_df.columns if name in group_cols and name != key
        ]:
            dims_by_key[key] = endpoint_df.select(key, *requested_cols)
    fact_df = fact_df.groupBy(
        [name for name in fact_df.columns if name in group_cols or name in dims_by_key]
    ).agg(*_sum_measures())
    for key, dim_df in dims_by_key.items():
        fact_df = lookup(fact_df, dim_df, key)
    return fact_df.groupBy(*group_cols).agg(*_sum_measures())


def aggregate_territory_traffic(
    warehouse: Warehouse, hierarchy_df: DataFrame, groupings: Sequence[Sequence[str]]
) -> DataFrame:
    """Sum TrafficPerTerritory per year and grouping set of :data:`TERRITORY_ATTRIBUTES`; ungrouped attributes are null.

    Only leaf-level rows are summed: islands rather than island groups, disjoint markets, individual directions
    and individual services. All grouping sets therefore have the same yearly totals. ``months`` counts
    the months with such rows, which reveals incomplete years.
    """
    grouping_sets = {tuple(sorted(set(grouping))) for grouping in groupings}
    group_cols = sorted({name for grouping in grouping_sets for name in grouping})
    if not grouping_sets or not set(group_cols) <= set(TERRITORY_ATTRIBUTES):
        raise ValueError(
            f"Give one or more groupings of {TERRITORY_ATTRIBUTES}, not {groupings}"
        )
    fact_df = warehouse.table("TrafficPerTerritory")
    territories_df = checkpoint(
        warehouse.with_codes(fact_df.select("island_id").distinct()).select(
            "territory_code"
        )
    )
    children_df = hierarchy_df.where("place_code != parent_code").join(
        territories_df.toDF("place_code"), "place_code"
    )
    parents_df = children_df.select(
        col("parent_code").alias("territory_code")
    ).distinct()

    keys = ["traffic_year", "island_id", "stopover_territory_id"]
    for _, key, total_id in MIXED_GRAIN_DIMENSIONS.values():
        fact_df = fact_df.where(col(key) != total_id)
        keys = [*keys, key]
    month_mask = call_function("shiftleft", lit(1), month("month_start"))
    yearly_df = warehouse.with_codes(
        fact_df.groupBy(keys).agg(bit_or(month_mask).alias("months"), *_sum_measures())
    )
    markets_df = yearly_df.where(col("stopover_code").isin(*DISJOINT_MARKETS))
    leaf_df = lookup(markets_df, parents_df, "territory_code", "left_anti")
    grouped = leaf_df.groupingSets(
        [["traffic_year", *grouping] for grouping in sorted(grouping_sets)],
        "traffic_year",
        *group_cols,
    )
    totals_df = grouped.agg(
        bit_count(bit_or("months")).cast("bigint").alias("months"), *_sum_measures()
    )
    result_df = add_missing_columns(
        totals_df, dict.fromkeys(TERRITORY_ATTRIBUTES, "string")
    )
    return result_df.select(
        "traffic_year", *TERRITORY_ATTRIBUTES, "months", *MEASURE_COLUMNS
    )


def sum_territory_traffic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    groupings: Sequence[Sequence[str]] = ALL_GROUPING_SETS,
) -> DataFrame:
    """Sum the territory fact table by any combination of island, market, movement and service without double counting.

    The fact table and its dimensions are first loaded into ``out_dir`` unless they are up to date.
    """
    warehouse_load = WarehouseLoad(
        Warehouse(spark, resolve_output_dir(spark, out_dir)),
        {"territory_obs": data_dir},
    )
    warehouse = warehouse_load.run(
        ["Territory", "AircraftMovement", "AirService", "TrafficPerTerritory"]
    )
    return aggregate_territory_traffic(
        warehouse, read_hierarchy_edges(spark, data_dir), groupings
    )


def report_base_markets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each base's yearly traffic by country and service from the warehouse.

    The warehouse in ``out_dir`` is loaded first unless it is up to date. Writes ``base_markets`` alongside its tables.
    """
    warehouse = load_warehouse(
        spark, data_dir, resolve_output_dir(spark, out_dir), facts=["TrafficPerAirport"]
    )
    group_cols = [
        "base_airport_code",
        "stopover_country_code",
        "stopover_country_name",
        "service_code",
        "traffic_year",
    ]
    return write_table(
        airport_traffic(warehouse, group_cols), warehouse.path("base_markets")
    )


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURE_COLUMNS]
