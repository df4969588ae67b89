"""Reconciliation checks that compare each kind of published total with the sum of its components."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from aerotally.functions.amounts import DEFAULT_TOLERANCE, Tolerance, or_zero, sum_where
from aerotally.functions.members import DIRECTIONS, TOTAL_MOVEMENT, TOTAL_SERVICE
from aerotally.functions.periods import (
    is_valid_period,
    month_bit,
    month_start,
    is_monthly_period,
    period_year,
)
from aerotally.functions.places import (
    WORLD_TOTAL_CODES,
    airport_ident,
    is_airport,
    place_level,
)
from aerotally.operators.joins import can_broadcast, lookup
from aerotally.operators.lineage import measure, stage
from aerotally.operators.reconcile import (
    reconcile_hierarchy,
    reconcile_members,
    violations,
    add_reconciliation_result,
)
from aerotally.operators.reshape import create_single_row_df, pivot_sums
from aerotally.plans.code_lists import read_hierarchy_edges
from aerotally.plans.observations import (
    AIRPORT_CELL_KEY,
    COMBINED_CELL_KEY,
    ROUTE_KEY,
    TERRITORY_CELL_KEY,
    read_combined_cubes,
    filter_monthly_totals,
    filter_route_rows,
    filter_valid_rows,
    filter_non_null_values,
    exclude_columns,
)
from aerotally.session import resolve_output_dir, tune_partitions_for
from aerotally.sources.files import write_table, write_tables
from aerotally.sources.tables import read_table

log = logging.getLogger(__name__)

SERVICE_COLUMNS = {
    "regular": "REGULAR",
    "non_regular": "NON_REGULAR",
    "other_services": "OTHER",
}


def reconcile_service_totals(
    df: DataFrame, cell_key: tuple[str, ...], tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compare the commercial total with the sum of the three services, grouped by the other ``cell_key`` columns."""
    grain = exclude_columns(cell_key, "service_code")
    report_df = reconcile_members(
        df, grain, "service_code", TOTAL_SERVICE, SERVICE_COLUMNS, tolerance
    )
    return report_df.withColumnRenamed("published", "commercial_actual")


def _write_service_report(
    cube_df: DataFrame, cell_key: tuple[str, ...], output_dir: str, tolerance: Tolerance
) -> DataFrame:
    sorted_df = reconcile_service_totals(cube_df, cell_key, tolerance).orderBy(
        *exclude_columns(cell_key, "service_code")
    )
    observation = Observation()
    observed_df = sorted_df.observe(
        observation,
        count("*").alias("checks"),
        count_if(~col("is_valid")).alias("violations"),
    )
    report_df = write_table(observed_df, f"{output_dir}/report")
    summary = {**observation.get, "all_valid": not observation.get["violations"]}
    write_tables(
        {
            "violations": violations(report_df),
            "verdict": create_single_row_df(cube_df.sparkSession, summary),
        },
        output_dir,
    )
    log.info("Service totals: %s", summary)
    return report_df


def reconcile_territory_services(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Check that the commercial total equals the sum of the three services, using all rows of the territory cube.

    Writes the sorted ``report``, its ``violations`` and a single-row ``verdict`` summary.
    """
    cube_df = read_table(spark, data_dir, "territory_obs")
    return _write_service_report(
        cube_df, TERRITORY_CELL_KEY, resolve_output_dir(spark, out_dir), tolerance
    )


def reconcile_airport_services(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Check that the commercial total equals the sum of the three services, using all rows of the airport cube.

    Writes the sorted ``report``, its ``violations`` and a single-row ``verdict`` summary.
    """
    cube_df = read_table(spark, data_dir, "airport_obs")
    return _write_service_report(
        cube_df, AIRPORT_CELL_KEY, resolve_output_dir(spark, out_dir), tolerance
    )


def summarize_service_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the service reconciliation of valid rows by cube, measure and year."""
    report_df = reconcile_service_totals(
        filter_valid_rows(read_combined_cubes(spark, data_dir)), COMBINED_CELL_KEY
    )
    return report_df.groupBy(
        "table_name", "measure_code", period_year().alias("traffic_year")
    ).agg(
        count("*").alias("checks"),
        count_if(~col("is_valid")).alias("violations"),
        F.max(F.abs("difference")).alias("max_difference"),
        bool_and("is_valid").alias("all_valid"),
    )


def _filter_years_with_directions(cubes_df: DataFrame) -> DataFrame:
    """Keep each origin's rows between its first and last year with arrival or departure rows.

    Other totals are never checked but would still take up space in the aggregation hash table. The year ranges have
    one row per origin. If they are too large to broadcast, all rows are kept: a shuffle join costs more than it saves.
    """
    origin_key = ["table_name", "origin_code"]
    year = period_year()
    directional_df = cubes_df.where(
        col("movement_code").isin(*DIRECTIONS) & is_valid_period()
    )
    year_ranges = measure(
        directional_df.groupBy(*origin_key).agg(
            F.min(year).alias("first_year"), F.max(year).alias("last_year")
        )
    )
    if not can_broadcast(year_ranges):
        return cubes_df
    is_in_range = year.between(col("first_year"), col("last_year"))
    return (
        lookup(cubes_df, year_ranges, origin_key)
        .where(is_in_range)
        .select(cubes_df.columns)
    )


def reconcile_movement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published totals in both cubes that differ from the sum of arrivals and departures.

    Many bases publish no breakdown by direction, so only totals with an arrival or departure row are checked.
    """
    movement = col("movement_code")
    movement_columns = {
        "arrivals": "ARRIVAL",
        "departures": "DEPARTURE",
        "published": TOTAL_MOVEMENT,
    }
    cubes_df = _filter_years_with_directions(read_combined_cubes(spark, data_dir))
    grouped = filter_valid_rows(cubes_df).groupBy(
        *exclude_columns(COMBINED_CELL_KEY, "movement_code")
    )
    sums_df = grouped.agg(
        *[
            or_zero(sum_where(movement == code)).alias(name)
            for name, code in movement_columns.items()
        ],
        bool_or(movement != TOTAL_MOVEMENT).alias("has_direction"),
    )
    directional_df = sums_df.where("has_direction").drop("has_direction")
    return violations(
        add_reconciliation_result(
            directional_df, "published", col("arrivals") + col("departures")
        )
    )


def reconcile_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find annual totals in the airport cube that differ from the sum of their months.

    Years without a published annual total, such as those still in progress, are skipped.
    """
    valid_df = filter_non_null_values(
        filter_valid_rows(read_table(spark, data_dir, "airport_obs"))
    )
    yearly_df = valid_df.groupBy(
        *exclude_columns(AIRPORT_CELL_KEY, "time_period"),
        period_year().alias("traffic_year"),
    ).agg(
        sum_where(~is_monthly_period()).alias("published"),
        or_zero(sum_where(is_monthly_period())).alias("months_sum"),
        or_zero(bit_count(bit_or(when(is_monthly_period(), month_bit()))))
        .cast("bigint")
        .alias("months_present"),
    )
    return violations(
        add_reconciliation_result(
            yearly_df.where(col("published").isNotNull()),
            "published",
            col("months_sum"),
        )
    )


def reconcile_geography_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area totals in the airport cube that differ from the sum of their direct children."""
    cube_df = read_table(spark, data_dir, "airport_obs")
    edges_df = read_hierarchy_edges(spark, data_dir)
    with tune_partitions_for(cube_df):
        report_df = reconcile_hierarchy(
            filter_non_null_values(filter_valid_rows(cube_df)),
            AIRPORT_CELL_KEY,
            "stopover_code",
            edges_df,
        )
        return stage(violations(report_df))


def reconcile_island_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find island group totals in the territory cube that differ from the sum of their islands.

    Groups with no data for any of their islands are skipped.
    """
    valid_df = filter_non_null_values(
        filter_valid_rows(read_table(spark, data_dir, "territory_obs"))
    )
    reporting_territories_df = valid_df.select(
        col("territory_code").alias("place_code")
    ).distinct()
    edges_df = read_hierarchy_edges(spark, data_dir).join(
        reporting_territories_df, "place_code", "left_semi"
    )
    report_df = reconcile_hierarchy(
        valid_df, TERRITORY_CELL_KEY, "territory_code", edges_df
    )
    return violations(report_df).withColumnsRenamed(
        {"children_sum": "islands_sum", "children": "islands"}
    )


def reconcile_airport_with_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each island's monthly traffic in the territory cube with the sum of its airports in the airport cube."""

    def read_monthly_totals(
        table_name: str, origin_col: str, stopover_codes: Sequence[str], output_col: str
    ) -> DataFrame:
        filtered_df = read_table(spark, data_dir, table_name).where(
            col("stopover_code").isin(*stopover_codes)
        )
        grouped = filter_non_null_values(filter_monthly_totals(filtered_df)).groupBy(
            origin_col, "measure_code", "month_no"
        )
        return grouped.agg(F.sum("obs_value").alias(output_col))

    places_df = read_table(spark, data_dir, "place_codes").where(
        col("territory_code").isNotNull()
    )
    base_territories = measure(
        places_df.select(col("place_code").alias("base_code"), "territory_code")
    )
    grain = ["territory_code", "measure_code", "month_no"]
    territory_totals_df = read_monthly_totals(
        "territory_obs", "territory_code", ["TOTAL"], "territory_value"
    )
    island_totals_df = lookup(
        territory_totals_df,
        base_territories.frame.select("territory_code").distinct(),
        "territory_code",
        "left_semi",
    )
    airport_totals_df = lookup(
        read_monthly_totals("airport_obs", "base_code", WORLD_TOTAL_CODES, "amount"),
        base_territories,
        "base_code",
    )
    joined_df = island_totals_df.join(
        airport_totals_df.groupBy(*grain).agg(F.sum("amount").alias("airport_value")),
        grain,
        "left",
    ).select(
        "territory_code",
        "measure_code",
        month_start(col("month_no")).alias("month_start"),
        "territory_value",
        or_zero("airport_value").alias("airport_value"),
    )
    return add_reconciliation_result(joined_df, "territory_value", col("airport_value"))


def reconcile_mirror_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the traffic two bases report for the route between them, which a network total would double-count."""
    cube_df = read_table(spark, data_dir, "airport_obs")
    routes_df = filter_route_rows(cube_df).select(
        *ROUTE_KEY, "measure_code", "month_no", "obs_value"
    )
    base, stopover = map(col, ROUTE_KEY)
    bases_df = routes_df.select(base.alias("stopover_code")).distinct()
    route_pairs_df = pivot_sums(
        lookup(
            routes_df.where(base != stopover), bases_df, "stopover_code", "left_semi"
        ),
        [
            least(base, stopover).alias("first_code"),
            greatest(base, stopover).alias("second_code"),
            "measure_code",
            month_start(col("month_no")).alias("month_start"),
        ],
        {"first_value": base < stopover, "second_value": base > stopover},
    )
    first_value = col("first_value")
    second_value = col("second_value")
    match_status = (
        when(first_value.isNull() | second_value.isNull(), "one_sided")
        .when(DEFAULT_TOLERANCE.accepts(first_value, second_value), "agree")
        .otherwise("differ")
    )
    return route_pairs_df.withColumn("verdict", match_status)


def explain_unplaced_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between the published total and matched airport traffic by base, measure and year.

    The difference is split into airports missing from the gazetteer, remainder buckets and an unexplained residual.
    """
    monthly_df = filter_monthly_totals(
        read_table(spark, data_dir, "airport_obs")
    ).where(is_airport("base_code"))
    yearly_df = monthly_df.groupBy(*ROUTE_KEY, "measure_code", "traffic_year").agg(
        F.sum("obs_value").alias("obs_value")
    )
    classified_df = yearly_df.withColumns(
        {"level": place_level("stopover_code"), "ident": airport_ident("stopover_code")}
    )
    idents_df = (
        read_table(spark, data_dir, "gazetteer")
        .select("ident")
        .distinct()
        .withColumn("found", lit(True))
    )
    is_airport_level = col("level") == "airport"
    category_conditions = {
        "published": col("stopover_code").isin(*WORLD_TOTAL_CODES),
        "matched": is_airport_level & col("found"),
        "unmatched": is_airport_level & isnull("found"),
        "remainder": col("level") == "remainder",
    }
    breakdown_df = pivot_sums(
        lookup(classified_df, idents_df, "ident", "left"),
        ["base_code", "measure_code", "traffic_year"],
        category_conditions,
    )
    explained_total = col("matched") + col("unmatched") + col("remainder")
    return breakdown_df.fillna(0, list(category_conditions)).withColumn(
        "unexplained", col("published") - explained_total
    )
