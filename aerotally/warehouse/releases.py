"""Jobs that apply later releases of the airport cube. The initial snapshot is release 0.

Each job processes any number of releases in one pass and resolves conflicts by release number, never by arrival
order, so the jobs are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from aerotally.functions.amounts import sum_where
from aerotally.functions.periods import month_start, period_year
from aerotally.functions.places import is_airport
from aerotally.operators.folding import (
    pivot_months,
    month_has_rows,
    unpivot_months,
    unpivot_cells,
)
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import measure, scratch, stage
from aerotally.operators.numbering import add_row_numbers
from aerotally.operators.reshape import union_all
from aerotally.plans.observations import (
    AIRPORT_CELL_KEY,
    BASE_YEAR_KEY,
    ROUTE_KEY,
    filter_airport_pairs,
    fault,
    filter_invalid_rows,
    build_measure_aggregates,
    filter_monthly_rows,
    deduplicate_revisions,
    filter_valid_rows,
    exclude_columns,
)
from aerotally.session import resolve_output_dir, tune_partitions_for
from aerotally.sources.files import write_table
from aerotally.sources.tables import read_table
from aerotally.sources.versioned import VersionedTable

TRAFFIC_SCHEMA = """
    base_code string, stopover_code string, movement_code string, service_code string, month_start date,
    release_no int, passengers bigint, goods bigint, mail bigint, operations bigint, traffic_year int"""
CELLS_SCHEMA = """
    base_code string, stopover_code string, movement_code string, service_code string, measure_code string,
    time_period string, obs_value bigint, release_no int, outcome string, first_value bigint, traffic_year int"""
AIRPORT_KEYS_SCHEMA = (
    "airport_code string, airport_id bigint, first_release int, load_no int"
)


def read_initial_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport cube as release 0."""
    return read_table(spark, data_dir, "airport_obs").withColumn("release_no", lit(0))


def get_latest_releases(
    df: DataFrame, restatement_key: Sequence[str] = BASE_YEAR_KEY
) -> DataFrame:
    """Return the highest ``release_no`` per base and year, the grain at which a release restates data."""
    return df.groupBy(*restatement_key).agg(F.max("release_no").alias("release_no"))


def _aggregate_traffic(monthly_df: DataFrame) -> DataFrame:
    group_cols = [
        *ROUTE_KEY,
        "movement_code",
        "service_code",
        "month_no",
        "release_no",
        "traffic_year",
    ]
    wide_df = monthly_df.groupBy(*group_cols).agg(*build_measure_aggregates())
    return wide_df.withColumn("month_start", month_start(col("month_no"))).drop(
        "month_no"
    )


def get_latest_release_traffic(revisions: DataFrame) -> DataFrame:
    """Return monthly airport-to-airport traffic from the latest release of each base and year."""
    incoming_df = filter_airport_pairs(filter_monthly_rows(revisions))
    latest_df = lookup(
        incoming_df,
        get_latest_releases(incoming_df),
        [*BASE_YEAR_KEY, "release_no"],
        "left_semi",
    )
    return _aggregate_traffic(
        deduplicate_revisions(
            latest_df,
            *AIRPORT_CELL_KEY,
            "month_no",
            "traffic_year",
            "release_no",
            "obs_value",
        )
    )


def upsert_years(
    table: VersionedTable,
    traffic_df: DataFrame,
    restatement_key: Sequence[str] = BASE_YEAR_KEY,
) -> list[int]:
    """Replace the stored rows of each base and year in ``traffic_df``, unless they come from a newer release.

    Reads and rewrites only the affected year partitions, and returns the rewritten years. Retained rows are not
    shuffled.
    """
    incoming = measure(traffic_df, stage, years=collect_set("traffic_year"))
    stored_releases_df = get_latest_releases(
        table.read(incoming.metrics["years"]), restatement_key
    ).withColumnRenamed("release_no", "held")
    compared_df = get_latest_releases(incoming.frame, restatement_key).join(
        stored_releases_df, list(restatement_key), "left"
    )
    accepted_keys_df = compared_df.where("held IS NULL OR release_no >= held").select(
        *restatement_key
    )
    restated_keys = measure(accepted_keys_df, years=collect_set("traffic_year"))
    if restated_keys.rows:
        retained_df = lookup(
            table.read(restated_keys.metrics["years"]),
            restated_keys,
            restatement_key,
            "left_anti",
            stored=True,
        )
        updates_df = lookup(
            incoming.frame, restated_keys, restatement_key, "left_semi", stored=True
        ).hint("rebalance", "traffic_year")
        table.replace_partitions(union_all([retained_df, updates_df]), rebalance=False)
    return restated_keys.metrics["years"]


def restate_years(table: VersionedTable, revisions: DataFrame) -> None:
    """Replace each stored base and year with its latest release.

    For each release it contains, ``revisions`` must include every record received so far.
    """
    with scratch(table.spark):
        upsert_years(table, get_latest_release_traffic(revisions))


def aggregate_snapshot_traffic(snapshot_df: DataFrame) -> DataFrame:
    """Return the initial snapshot's monthly airport-to-airport traffic, range-partitioned by year and route.

    Rows are shuffled only while pivoted by month. Each route and year then sits in one partition, so its measures
    are combined without another shuffle.
    """
    pivoted_df = pivot_months(
        filter_airport_pairs(filter_monthly_rows(snapshot_df)),
        [*exclude_columns(AIRPORT_CELL_KEY, "time_period"), "release_no"],
    )
    partitioned_df = pivoted_df.withColumn(
        "traffic_year", period_year("_year")
    ).repartitionByRange("traffic_year", *ROUTE_KEY)
    monthly_df = unpivot_months(partitioned_df, "obs_value").where(
        month_has_rows(col("_month"))
    )
    return _aggregate_traffic(
        monthly_df.withColumn("month_no", col("traffic_year") * 12 + col("_month") - 1)
    )


def refresh_warehouse_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored monthly airport-to-airport traffic with newer releases, and return the stored table.

    A release overwrites all older data for the bases and years it covers, so any cells it omits are deleted.
    The ``airport_traffic`` table is initialized from the initial snapshot if it does not exist yet.
    """
    table = VersionedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/airport_traffic",
        TRAFFIC_SCHEMA,
        "traffic_year",
    )
    if not table.exists():
        snapshot_df = read_initial_snapshot(spark, data_dir)
        with tune_partitions_for(snapshot_df):
            table.replace_partitions(
                aggregate_snapshot_traffic(snapshot_df), rebalance=False
            )
    revisions = read_table(spark, data_dir, "airport_revisions")
    with tune_partitions_for(table.read(), revisions):
        restate_years(table, revisions)
    return table.read().drop("traffic_year")


def get_release_cells(revisions: DataFrame) -> DataFrame:
    """Return the summed value and earliest publication time of each valid cell per release."""
    deduplicated_df = deduplicate_revisions(
        filter_valid_rows(revisions),
        *AIRPORT_CELL_KEY,
        "release_no",
        "published_at",
        "obs_value",
    )
    return deduplicated_df.groupBy(*AIRPORT_CELL_KEY, "release_no").agg(
        F.sum("obs_value").alias("obs_value"),
        F.min("published_at").alias("published_at"),
    )


def _get_snapshot_cells(snapshot_df: DataFrame, by_year: bool = False) -> DataFrame:
    """Return the cells of release 0. With ``by_year``, rebalance so that each partition holds few years."""
    pivoted_df = pivot_months(
        filter_valid_rows(snapshot_df), exclude_columns(AIRPORT_CELL_KEY, "time_period")
    )
    return unpivot_cells(
        pivoted_df.hint("rebalance", "_year") if by_year else pivoted_df
    ).withColumn("release_no", lit(0))


def validate_revisions(revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct (base, year) keys of valid records and the distinct invalid records, in a single pass."""
    is_invalid = col("invalid")
    flagged_df = revisions.withColumn("invalid", fault(revisions).isNotNull()).select(
        when(~is_invalid, col("base_code")).alias("revised_base"),
        when(~is_invalid, period_year()).alias("revised_year"),
        *[when(is_invalid, col(name)).alias(name) for name in revisions.columns],
        is_invalid,
    )
    distinct_df = stage(flagged_df.distinct())
    revised_keys_df = (
        distinct_df.where(~is_invalid)
        .select("revised_base", "revised_year")
        .toDF(*BASE_YEAR_KEY)
    )
    return revised_keys_df, filter_invalid_rows(
        distinct_df.where(is_invalid).select(revisions.columns)
    )


def merge_cells(
    table: VersionedTable, revisions: DataFrame, units: DataFrame | None = None
) -> None:
    """Upsert revised cells into the table, keeping the latest release of each cell. Cells are never deleted.

    For each release it contains, ``revisions`` must include every record received so far, because the new sum
    replaces the stored one. Only the revised bases and years are shuffled; other cells in those years are copied
    without a shuffle. Pass the (base, year) keys from :func:`validate_revisions` as ``units`` to avoid recomputing them.
    """
    with scratch(table.spark):
        if units is None:
            units = (
                filter_valid_rows(revisions)
                .select("base_code", period_year().alias("traffic_year"))
                .distinct()
            )
        revised_keys = measure(units, years=collect_set("traffic_year"))
        if revised_keys.rows:
            cells_df = table.read(revised_keys.metrics["years"])
            affected_df, unaffected_df = (
                lookup(cells_df, revised_keys, BASE_YEAR_KEY, how, stored=True)
                for how in ("left_semi", "left_anti")
            )
            table.replace_partitions(
                union_all([unaffected_df, _merge_cells(affected_df, revisions)]),
                rebalance=False,
            )


def _merge_cells(existing_df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest version of each cell. A cell has one row per release here, so no route causes skew.

    Routes are hash-partitioned because range partitioning would recompute both inputs to sample the range bounds.
    """
    revised_df = get_release_cells(revisions).drop("published_at")
    # Encode precedence as one number, because ordering by a struct would make Spark sort all rows. Incoming rows win ties.
    release_no = coalesce(col("release_no").cast("bigint"), lit(-(2**32)))
    precedence = 2 * release_no + isnull("outcome").cast("int")
    merged_df = (
        union_all([existing_df.drop("traffic_year"), revised_df])
        .repartition(*ROUTE_KEY)
        .groupBy(*AIRPORT_CELL_KEY)
        .agg(
            max_by("obs_value", precedence).alias("obs_value"),
            F.max("release_no").alias("release_no"),
            F.max("first_value").alias("first_value"),
            count_if(col("outcome") != "inserted").alias("in_snapshot"),
        )
    )
    outcome = (
        when(col("in_snapshot") == 0, "inserted")
        .when(col("obs_value").eqNullSafe(col("first_value")), "kept")
        .otherwise("updated")
    )
    return merged_df.withColumns(
        {"outcome": outcome, "traffic_year": period_year()}
    ).drop("in_snapshot")


def upsert_revised_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert revised values into the stored cube, keeping the latest release of each cell.

    ``outcome`` compares each cell with the initial snapshot: inserted, updated or kept. Maintains the ``cells``
    table and writes invalid revision records to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    table = VersionedTable(spark, f"{output_dir}/cells", CELLS_SCHEMA, "traffic_year")
    is_initial_load = not table.exists()
    cube_df = (
        read_initial_snapshot(spark, data_dir) if is_initial_load else table.read()
    )
    revisions = read_table(spark, data_dir, "airport_revisions")
    with scratch(spark), tune_partitions_for(cube_df, revisions):
        if is_initial_load:
            metadata_cols = {
                "outcome": lit("kept"),
                "first_value": col("obs_value"),
                "traffic_year": period_year(),
            }
            table.replace_partitions(
                _get_snapshot_cells(cube_df, by_year=True).withColumns(metadata_cols),
                rebalance=False,
            )
        revised_keys_df, invalid_df = validate_revisions(revisions)
        write_table(invalid_df, f"{output_dir}/quarantine")
        merge_cells(table, revisions, revised_keys_df)
    return table.read().drop("first_value", "traffic_year")


def append_airport_keys(table: VersionedTable, df: DataFrame) -> None:
    """Append the new airports in ``df``, assigning IDs after the current maximum in order of release, then code."""
    codes_df = df.select(explode(array(*ROUTE_KEY)).alias("airport_code"), "release_no")
    first_seen_df = codes_df.groupBy("airport_code").agg(
        F.min("release_no").alias("first_release")
    )
    existing_df = table.read()
    new_airports = measure(
        first_seen_df.where(is_airport("airport_code")).join(
            existing_df, "airport_code", "left_anti"
        )
    )
    if new_airports.rows:
        next_id = existing_df.agg(coalesce(F.max("airport_id") + 1, lit(0))).first()[0]
        keyed_df = add_row_numbers(
            new_airports.frame,
            ["first_release", "airport_code"],
            "airport_id",
            start=next_id,
        )
        table.put_partition(len(table.partitions()), keyed_df)


def extend_airport_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to airports that first appear in later releases, leaving existing keys unchanged.

    Maintains the ``airport_keys`` table. IDs are contiguous and never reused, so stored facts remain valid.
    """
    table = VersionedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/airport_keys",
        AIRPORT_KEYS_SCHEMA,
        "load_no",
    )
    if not table.exists():
        append_airport_keys(table, read_initial_snapshot(spark, data_dir))
    append_airport_keys(table, read_table(spark, data_dir, "airport_revisions"))
    return table.read().drop("load_no")


def revision_history(snapshot_df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per version of each revised cell, with its validity interval as releases and timestamps.

    Records are aggregated to one row per cell and release before windowing, which keeps window partitions small.
    """
    revised_df = stage(get_release_cells(revisions))
    join_keys = ["base_code", "time_period"]
    pruned_snapshot_df = lookup(
        snapshot_df.select(*AIRPORT_CELL_KEY, "obs_value"),
        revised_df.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    release_window = Window.partitionBy(*AIRPORT_CELL_KEY).orderBy("release_no")
    is_first = lag("release_no").over(release_window).isNull()
    never_revised = (
        col("published_at").isNull() & lead("release_no").over(release_window).isNull()
    )
    value_changed = ~col("obs_value").eqNullSafe(lag("obs_value").over(release_window))
    cells_df = union_all([revised_df, _get_snapshot_cells(pruned_snapshot_df)])
    versions_df = cells_df.withColumn(
        "starts", (is_first | value_changed) & ~never_revised
    ).where("starts")
    return versions_df.select(
        *AIRPORT_CELL_KEY,
        col("release_no").alias("from_release"),
        lead("release_no").over(release_window).alias("to_release"),
        col("published_at").alias("valid_from"),
        lead("published_at").over(release_window).alias("valid_to"),
        "obs_value",
    )


def build_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of every published version of each revised cell, for as-of reporting.

    A new version starts only when the value changes, and a release that omits a cell does not close its current
    version. Writes ``revision_history``.
    """
    history_df = revision_history(
        read_initial_snapshot(spark, data_dir),
        read_table(spark, data_dir, "airport_revisions"),
    )
    return write_table(
        history_df, f"{resolve_output_dir(spark, out_dir)}/revision_history"
    )


def diff_latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that the latest release of each base and year added, removed or changed.

    The baseline is the initial snapshot. Bases and years that were never restated produce no rows.
    """
    columns = [*AIRPORT_CELL_KEY, "release_no", "obs_value"]
    revisions = filter_valid_rows(
        read_table(spark, data_dir, "airport_revisions")
    ).withColumn("traffic_year", period_year())
    snapshot_df = filter_valid_rows(
        read_table(spark, data_dir, "airport_obs").select(
            *AIRPORT_CELL_KEY, "obs_value"
        )
    )
    latest_releases = measure(get_latest_releases(revisions))
    new_df = deduplicate_revisions(
        lookup(revisions, latest_releases, [*BASE_YEAR_KEY, "release_no"], "left_semi"),
        *columns,
    )
    old_df = lookup(
        snapshot_df.withColumn("traffic_year", period_year()),
        latest_releases,
        BASE_YEAR_KEY,
    ).select(columns)
    is_new = col("is_new")
    combined_df = new_df.withColumn("is_new", lit(True)).unionByName(
        old_df.withColumn("is_new", lit(False))
    )
    change_kind = (
        when(bool_and(is_new), "added")
        .when(bool_and(~is_new), "removed")
        .when(~sum_where(is_new).eqNullSafe(sum_where(~is_new)), "changed")
    )
    diff_df = combined_df.groupBy(*AIRPORT_CELL_KEY, "release_no").agg(
        sum_where(~is_new).alias("old_value"),
        sum_where(is_new).alias("new_value"),
        change_kind.alias("change_kind"),
    )
    return diff_df.where(col("change_kind").isNotNull())
