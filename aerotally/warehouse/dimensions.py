"""Dimension tables of the star schema. Surrogate keys follow code order, so they do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct, when

from aerotally.functions.members import (
    MOVEMENTS,
    SERVICES,
    TOTAL_MOVEMENT,
    TOTAL_SERVICE,
    member_id,
)
from aerotally.functions.places import is_country
from aerotally.operators.lineage import checkpoint, measure
from aerotally.operators.numbering import add_row_numbers
from aerotally.operators.reshape import union_all
from aerotally.plans.airports import (
    match_by_name,
    get_airport_names,
    count_passenger_stopovers,
    match_stopovers_to_gazetteer,
    get_distinct_members,
    get_latest_valid_overrides,
    join_gazetteer,
)
from aerotally.session import resolve_output_dir
from aerotally.sources.files import write_csv, write_table
from aerotally.sources.tables import read_table

# Maps each small dimension to its column prefix in the cube, its known members and its total member.
MEMBER_DIMENSIONS = {
    "AircraftMovement": ("movement", MOVEMENTS, TOTAL_MOVEMENT),
    "AirService": ("service", SERVICES, TOTAL_SERVICE),
}

# Maps position columns in the gazetteer and overrides to their names in the Airport dimension.
POSITION_COLUMNS = {
    "latitude_deg": "latitude",
    "longitude_deg": "longitude",
    "iso_country": "country_code",
}


def territory_dimension(cube_df: DataFrame) -> DataFrame:
    """Return each island or stopover code in the territory cube with its lexicographically first Spanish label."""
    members_df = get_distinct_members(
        cube_df, ["territory", "stopover"], ["code", "es"]
    ).where(col("code").isNotNull())
    labelled_df = members_df.groupBy(col("code").alias("territory_code")).agg(
        F.min("es").alias("territory")
    )
    numbered_df = add_row_numbers(labelled_df, ["territory_code"], "territory_id")
    return numbered_df.select(
        col("territory_id").cast("int"), "territory_code", "territory"
    )


def get_member_labels(cube_df: DataFrame, dimension: str) -> DataFrame:
    """Return a cube's ``AircraftMovement`` or ``AirService`` members. Unknown codes have a null ``member_id``."""
    prefix, known_members, total_code = MEMBER_DIMENSIONS[dimension]
    code = col("member_code")
    label_counts_df = cube_df.groupBy(
        col(f"{prefix}_code").alias("member_code"), f"{prefix}_en"
    ).count()
    members_df = label_counts_df.groupBy(code).agg(
        F.min(f"{prefix}_en").alias("member_name"), F.sum("count").alias("row_count")
    )
    return members_df.select(
        member_id(code, known_members).alias("member_id"),
        code,
        "member_name",
        (code == total_code).alias("is_total"),
        "row_count",
    )


def build_member_dimension(labels_df: DataFrame) -> DataFrame:
    """Build the dimension table from the known members in the output of :func:`get_member_labels`."""
    return labels_df.where(col("member_id").isNotNull()).drop("row_count")


def with_positions(
    airports: DataFrame, gazetteer: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Enrich each named airport with a position and its ``position_source``: override, ident, name or none."""

    def build_position_struct(source: str, prefix: str = "") -> Column:
        columns = [
            col(prefix + name).alias(alias) for name, alias in POSITION_COLUMNS.items()
        ]
        return struct(*columns, lit(source).alias("position_source"))

    overrides_df = get_latest_valid_overrides(overrides).select(
        "airport_code", build_position_struct("override").alias("override")
    )
    ident_position = when(
        col("gazetteer_id").isNotNull(), build_position_struct("ident")
    )
    joined_df = join_gazetteer(airports, gazetteer, *POSITION_COLUMNS, how="left").join(
        overrides_df, "airport_code", "left"
    )
    needs_name_match = isnull("position") & col("airport_name").isNotNull()
    exact_lookup = joined_df.select(
        *airports.columns, coalesce("override", ident_position).alias("position")
    )
    exact_lookup = measure(exact_lookup, unmatched=count_if(needs_name_match))
    result_df = exact_lookup.frame.where(~needs_name_match)
    if exact_lookup.metrics["unmatched"]:
        name_position = when(
            col("entry").isNotNull(), build_position_struct("name", "entry.")
        ).alias("position")
        name_matches_df = match_by_name(
            exact_lookup.frame.where(needs_name_match).drop("position"), gazetteer
        )
        result_df = result_df.unionByName(
            name_matches_df.select(*airports.columns, name_position)
        )
    return result_df.select(*airports.columns, "position.*").fillna(
        {"position_source": "none"}
    )


def build_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries in the passenger cube with their English labels, one row per label."""
    countries_df = count_passenger_stopovers(
        read_table(spark, data_dir, "airport_obs")
    ).where(is_country("stopover_code"))
    return countries_df.select(
        col("stopover_en").alias("country_name"),
        col("stopover_code").alias("iso_country"),
    )


def build_airport_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the Airport dimension from the passenger cube's stopovers that match the gazetteer exactly.

    Totals are distinguished from airports by their codes, and country names come from the cube's own country rows.
    Writes ``Airport`` as CSV and the unmatched airports as ``lost_airports``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    stopovers_df = checkpoint(
        count_passenger_stopovers(read_table(spark, data_dir, "airport_obs"))
    )
    joined_df = checkpoint(
        match_stopovers_to_gazetteer(
            stopovers_df, read_table(spark, data_dir, "gazetteer")
        )
    )
    unmatched_df = joined_df.where(col("reason").isNotNull()).select(
        "airport_code", "airport_name", "reason"
    )
    write_table(unmatched_df, f"{output_dir}/lost_airports")
    matched_df = joined_df.where(col("reason").isNull()).withColumnsRenamed(
        POSITION_COLUMNS
    )
    columns = [
        "airport_name",
        "airport_code",
        *POSITION_COLUMNS.values(),
        "country_name",
    ]
    airports_df = add_row_numbers(
        matched_df.select(columns), ["airport_code"], "airport_id"
    )
    write_csv(airports_df, f"{output_dir}/Airport")
    return airports_df


def complete_airport_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an Airport dimension that includes every airport, regardless of role or dataset.

    ``position_source`` is the first match in order of precedence: a manual ``override``, the gazetteer row with
    the airport's ``ident``, the most similar ``name`` in its country, or ``none``. Writes ``Airport`` and,
    for manual entry, ``unplaced_airports``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    airports_df = get_airport_names(read_table(spark, data_dir, "airport_obs"))
    enriched_df = with_positions(
        airports_df,
        *[
            read_table(spark, data_dir, name)
            for name in ("gazetteer", "airport_overrides")
        ],
    )
    numbered_df = add_row_numbers(enriched_df, ["airport_code"], "airport_id").select(
        "airport_id", *enriched_df.columns
    )
    dimension_df = write_table(numbered_df, f"{output_dir}/Airport")
    write_table(
        dimension_df.where(col("position_source") == "none").select(
            airports_df.columns
        ),
        f"{output_dir}/unplaced_airports",
    )
    return dimension_df


def build_territory_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write ``Territory``, a role-playing dimension for islands and stopovers. Includes total members."""
    territories_df = territory_dimension(read_table(spark, data_dir, "territory_obs"))
    return write_table(
        territories_df, f"{resolve_output_dir(spark, out_dir)}/Territory"
    )


def build_movement_service_dimensions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write ``AircraftMovement`` and ``AirService`` from the territory cube, and return their union.

    Codes that are not known members are reported in ``unlisted_codes``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cube_df = read_table(spark, data_dir, "territory_obs")
    label_dfs = [
        get_member_labels(cube_df, name).select(lit(name).alias("dimension_name"), "*")
        for name in MEMBER_DIMENSIONS
    ]
    labels_df = checkpoint(union_all(label_dfs))
    members_df = build_member_dimension(labels_df)
    for name in MEMBER_DIMENSIONS:
        write_table(
            members_df.where(col("dimension_name") == name).drop("dimension_name"),
            f"{output_dir}/{name}",
        )
    unknown_codes_df = labels_df.where(isnull("member_id")).select(
        "dimension_name", "member_code", "row_count"
    )
    write_table(unknown_codes_df, f"{output_dir}/unlisted_codes")
    return members_df
