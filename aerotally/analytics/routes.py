"""Route-level reports: traffic, endpoints and each route's share of its base's network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    floor,
    least,
    lit,
    log2,
    row_number,
    try_divide,
    when,
)

from aerotally.functions.geo import haversine_km, is_valid_coordinate
from aerotally.functions.members import SERVICE_PARTS, TOTAL_MOVEMENT
from aerotally.functions.periods import month_start
from aerotally.functions.places import airport_ident
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import checkpoint, measure
from aerotally.operators.numbering import add_running_total
from aerotally.plans.airports import (
    AIRPORT_ROLES,
    join_route_endpoints,
    deduplicate_gazetteer,
    geocode_airports,
    get_airport_names,
)
from aerotally.plans.observations import (
    BASE_YEAR_KEY,
    MEASURE_COLUMNS,
    ROUTE_KEY,
    filter_airport_pairs,
    build_measure_aggregates,
    filter_monthly_rows,
    aggregate_route_totals,
)
from aerotally.session import resolve_output_dir, run_concurrently
from aerotally.sources.files import write_json, write_table
from aerotally.sources.tables import read_table

MEDIUM_HAUL_KM = 1500
LONG_HAUL_KM = 4000


def route_passengers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum passengers per route and year, with the names and coordinates of both endpoints.

    Routes are directed. Routes with an airport missing from the gazetteer are dropped.
    """
    cube_df = read_table(spark, data_dir, "airport_obs")
    airports_df = geocode_airports(
        get_airport_names(cube_df), read_table(spark, data_dir, "gazetteer")
    )
    return join_route_endpoints(
        aggregate_route_totals(cube_df, "PASSENGERS", "traffic_year"), airports_df
    ).select(
        *ROUTE_KEY,
        "traffic_year",
        "passengers",
        *[f"{role}_name" for role in AIRPORT_ROLES],
        *[
            f"{role}_{axis}"
            for role in AIRPORT_ROLES
            for axis in ("latitude", "longitude")
        ],
    )


def build_map_segments(routes_df: DataFrame) -> DataFrame:
    """Convert monthly route rows with endpoint names and coordinates into map line segments."""
    endpoint_names = [
        coalesce(f"{role}_name", f"{role}_code") for role in AIRPORT_ROLES
    ]
    label = concat_ws(" \N{RIGHTWARDS ARROW} ", *endpoint_names)
    hover_text = concat(
        lit("Passengers: "), col("passengers").cast("string"), lit("<br>Route: "), label
    )
    return routes_df.select(
        *ROUTE_KEY,
        month_start(col("month_no")).alias("month_start"),
        "passengers",
        array("base_longitude", "stopover_longitude").alias("lons"),
        array("base_latitude", "stopover_latitude").alias("lats"),
        array(*endpoint_names).alias("names"),
        label.alias("route_label"),
        hover_text.alias("hover_text"),
    )


def build_route_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the route map dataset: one segment per route and month, with a label and passenger count.

    Writes ``segments`` as JSON Lines, and the routes excluded for lack of valid coordinates as ``undrawn_routes``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cube_df = read_table(spark, data_dir, "airport_obs")
    airports_df = geocode_airports(
        get_airport_names(cube_df), read_table(spark, data_dir, "gazetteer")
    )
    monthly_df = checkpoint(aggregate_route_totals(cube_df, "PASSENGERS", "month_no"))
    routes_df = join_route_endpoints(
        monthly_df,
        airports_df.where(is_valid_coordinate("latitude", "longitude")),
        "left",
    )
    geocoded_flags = {
        f"{role}_placed": col(f"{role}_latitude").isNotNull() for role in AIRPORT_ROLES
    }
    is_geocoded = geocoded_flags["base_placed"] & geocoded_flags["stopover_placed"]
    unmatched_by_route = (
        routes_df.where(~is_geocoded)
        .withColumns(geocoded_flags)
        .groupBy(*ROUTE_KEY, *geocoded_flags)
    )
    unmatched_df = unmatched_by_route.agg(F.sum("passengers").alias("passengers"))
    segments_df = build_map_segments(routes_df.where(is_geocoded))
    run_concurrently(
        spark,
        lambda: write_json(segments_df, f"{output_dir}/segments"),
        lambda: write_table(unmatched_df, f"{output_dir}/undrawn_routes"),
    )
    return segments_df


def traffic_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all four measures by stopover country, year and service. Unknown countries are grouped under null."""
    cube_df = read_table(spark, data_dir, "airport_obs")
    detail_df = cube_df.where(
        (col("movement_code") == TOTAL_MOVEMENT)
        & col("service_code").isin(*SERVICE_PARTS)
    )
    obs_df = filter_airport_pairs(filter_monthly_rows(detail_df))
    routes_df = obs_df.groupBy(*ROUTE_KEY, "traffic_year", "service_code").agg(
        *build_measure_aggregates()
    )
    gazetteer_df = deduplicate_gazetteer(
        read_table(spark, data_dir, "gazetteer"), "iso_country"
    ).drop("gazetteer_id")
    return (
        lookup(
            routes_df.withColumn("ident", airport_ident("stopover_code")),
            gazetteer_df,
            "ident",
            "left",
        )
        .groupBy(
            col("iso_country").alias("country_code"), "traffic_year", "service_code"
        )
        .agg(
            *[F.sum(name).alias(name) for name in MEASURE_COLUMNS],
            count("*").alias("routes"),
        )
        .withColumn("passengers_per_operation", try_divide("passengers", "operations"))
    )


def _load_active_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    routes_df = aggregate_route_totals(
        read_table(spark, data_dir, "airport_obs"), "PASSENGERS", "traffic_year"
    )
    return routes_df.where(col("passengers") > 0)


def busiest_routes_per_base(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Rank the ``top`` busiest routes per base and year, with each route's share of the base's passengers.

    Filtering on the rank lets Spark limit each task to ``top`` rows per base and year before the shuffle.
    """
    routes_df = checkpoint(_load_active_routes(spark, data_dir))
    rank_window = Window.partitionBy(*BASE_YEAR_KEY).orderBy(
        desc("passengers"), "stopover_code"
    )
    top_df = routes_df.withColumn("route_rank", row_number().over(rank_window)).where(
        col("route_rank") <= top
    )
    totals_df = routes_df.groupBy(*BASE_YEAR_KEY).agg(
        F.sum("passengers").alias("total")
    )
    share = (col("passengers") / col("total")).alias("passenger_share")
    return top_df.join(totals_df, list(BASE_YEAR_KEY)).select(
        *BASE_YEAR_KEY, "route_rank", "stopover_code", "passengers", share
    )


def base_route_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated passenger traffic is across routes, per base and year.

    ``concentration`` is the Herfindahl index of the route shares, and ``routes_for_80`` is the minimum number of routes
    that carry 80 percent of the passengers. Routes with equal passenger counts are aggregated into one row.
    """
    route_size = col("size")
    route_count = col("routes")
    total = col("total")
    by_size = _load_active_routes(spark, data_dir).groupBy(
        *BASE_YEAR_KEY, col("passengers").alias("size")
    )
    sizes_df = checkpoint(
        by_size.agg(count("*").alias("routes"), F.sum("passengers").alias("carried"))
    )
    size_bucket = -floor(log2(route_size) * 16)
    cumulative_df = add_running_total(
        sizes_df, BASE_YEAR_KEY, size_bucket, route_size.desc(), "carried", "so_far"
    )
    shares_df = lookup(
        cumulative_df,
        sizes_df.groupBy(*BASE_YEAR_KEY).agg(F.sum("carried").alias("total")),
        BASE_YEAR_KEY,
    )
    # Scale by 5 so that the 80 percent threshold is evaluated in exact integer arithmetic.
    shortfall = 4 * total - 5 * (col("so_far") - col("carried"))
    routes_needed = least(
        route_count,
        call_function("div", shortfall + 5 * route_size - 1, 5 * route_size),
    )
    return shares_df.groupBy(*BASE_YEAR_KEY).agg(
        F.sum(route_count).alias("routes"),
        F.sum("carried").alias("passengers"),
        F.sum(route_count * F.pow(route_size / total, 2)).alias("concentration"),
        F.max(route_size / total).alias("top_share"),
        F.sum(when(shortfall > 0, routes_needed)).alias("routes_for_80"),
    )


def passenger_km_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute great-circle passenger-kilometres per base and year for short-, medium- and long-haul routes."""
    gazetteer_df = deduplicate_gazetteer(
        read_table(spark, data_dir, "gazetteer"), "latitude_deg", "longitude_deg"
    )
    coordinates_df = measure(
        gazetteer_df.where(is_valid_coordinate()).drop("gazetteer_id")
    )
    routes_df = aggregate_route_totals(
        read_table(spark, data_dir, "airport_obs"), "PASSENGERS", "traffic_year"
    )
    for role in AIRPORT_ROLES:
        endpoint_cols = [
            col("latitude_deg").alias(f"{role}_lat"),
            col("longitude_deg").alias(f"{role}_lon"),
        ]
        keyed_df = routes_df.withColumn("ident", airport_ident(f"{role}_code"))
        routes_df = lookup(
            keyed_df, coordinates_df.select("ident", *endpoint_cols), "ident"
        )
    distance_km = col("km")
    haul = (
        when(distance_km < MEDIUM_HAUL_KM, "short")
        .when(distance_km < LONG_HAUL_KM, "medium")
        .otherwise("long")
    )
    return (
        routes_df.withColumn(
            "km", haversine_km("base_lat", "base_lon", "stopover_lat", "stopover_lon")
        )
        .groupBy(*BASE_YEAR_KEY, haul.alias("haul"))
        .agg(
            count("*").alias("routes"),
            F.sum("passengers").alias("passengers"),
            F.sum(col("passengers") * distance_km).alias("passenger_km"),
        )
    )
