"""Repair the airport cube so that all of its totals reconcile.

Every cell is subject to up to five sum constraints: by service, movement and period, as a child of its parent area,
and as an area itself. The repair uses this redundancy in two stages.

1. *Voting.* A wrong or missing value violates all of its constraints by the same amount, while each neighbouring cell
   has only one violation. A value is corrected when its constraints agree on the change, as in parity-check decoding.
2. *Rebuilding.* Remaining violations are resolved by re-aggregating all totals from the finest-grained values.
   Traffic published only as a total is first allocated to that grain so that it is not lost: a total with no
   breakdown is distributed, and an area's excess over its children goes to its remainder ("rest of") bucket.

The code lists are completed beforehand. Missing or misplaced airports are assigned to the parent inferred from the
data, and every area gets a remainder bucket.

The first three constraints are local to a small block of cells. The area constraints, which can involve any number of
children, use ordinary aggregations. Directional and annual values are expected only where a base publishes some for
that measure and year. Area totals are guaranteed to reconcile under the completed code lists unless they have cycles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    array_union,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    inline,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from aerotally.functions.amounts import or_zero
from aerotally.functions.members import MOVEMENTS, SERVICES, TOTAL_MOVEMENT, member_id
from aerotally.functions.periods import MONTH_PREFIXES
from aerotally.functions.places import place_level
from aerotally.operators.folding import (
    MONTHS,
    pivot_months,
    month_has_rows,
    month_column,
    monthly_sums,
    unpivot_months,
)
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import (
    MaterializedFrame,
    checkpoint,
    measure,
    scratch,
    stage,
)
from aerotally.plans.code_lists import get_code_ancestors, read_hierarchy_edges
from aerotally.plans.observations import filter_valid_rows
from aerotally.quality import blocks
from aerotally.quality.code_lists import complete_hierarchy_edges
from aerotally.session import resolve_output_dir, run_concurrently, tune_partitions_for
from aerotally.sources.files import write_table
from aerotally.sources.tables import read_table

# No sum constraint spans more than one (base, measure, year) group.
BASE_MEASURE_YEAR_KEY = ["base_code", "measure_code", "year"]
BLOCK_KEY = [*BASE_MEASURE_YEAR_KEY, "place"]
SLOTS_PER_MONTH = len(MOVEMENTS) * len(SERVICES)


def repair_cube(cube_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return one row per cell of the repaired cube, with its ``published`` value, ``obs_value`` and ``repair`` status.

    The status is ``kept``, ``filled`` (previously missing), ``corrected`` (by vote) or ``rebalanced`` (by rebuilding).
    ``edges_df`` should come from :func:`complete_hierarchy_edges`; an area without a remainder bucket is reduced to
    the sum of its children.
    """
    published_df, hierarchy_df = run_concurrently(
        cube_df.sparkSession,
        lambda: stage(_build_published_blocks(cube_df)),
        lambda: _build_place_hierarchy(edges_df),
    )
    places = _filter_active_places(hierarchy_df, published_df)
    expected_flags = measure(
        published_df.groupBy(BASE_MEASURE_YEAR_KEY).agg(
            array(F.max("has_year"), F.max("has_direction"), lit(True)).alias(
                "expected"
            )
        )
    )
    corrected_df = stage(
        _correct_blocks_by_vote(
            lookup(published_df, expected_flags, BASE_MEASURE_YEAR_KEY), places
        )
    )

    # Blocks that do not depend on other blocks are rebuilt within their partition, avoiding a shuffle.
    areas = measure(places.frame.where("is_area").select("place", "parent", "is_area"))
    flagged_df = lookup(
        corrected_df, areas.select("place", "is_area"), "place", "left", stored=True
    )
    independent_df = (
        flagged_df.where(~_is_area_or_bucket())
        .drop("is_area")
        .withColumnRenamed("finest", "rebuilt")
    )
    dependent_df = flagged_df.where(_is_area_or_bucket()).select(
        *BLOCK_KEY, _unzip_block("published"), "corrected"
    )
    rolled_up_df = dependent_df.join(
        _pack_blocks(_rebuild_area_totals(corrected_df, places), "rebuilt"),
        BLOCK_KEY,
        "full",
    )
    rebuilt_df = lookup(
        rolled_up_df.withColumn("published", _zip_block("published")).unionByName(
            independent_df
        ),
        expected_flags,
        BASE_MEASURE_YEAR_KEY,
    )
    with_totals_df = rebuilt_df.withColumn(
        "rebuilt", _apply_block_udf(blocks.with_totals, "rebuilt")
    )
    return _build_repair_report(lookup(with_totals_df, areas, "place", "left"))


def repair_cube_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing values and correct wrong ones so that service, movement, area and annual totals all reconcile.

    Invalid rows are dropped and their cells imputed like any other missing value. Writes ``repaired`` and ``links``,
    the completed hierarchy edges under which the area totals reconcile.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cube_df = read_table(spark, data_dir, "airport_obs")
    with scratch(spark), tune_partitions_for(cube_df):
        edges_df = write_table(
            complete_hierarchy_edges(cube_df, read_hierarchy_edges(spark, data_dir)),
            f"{output_dir}/links",
        )
        return write_table(repair_cube(cube_df, edges_df), f"{output_dir}/repaired")


def _apply_block_udf(func: Callable[..., object], *columns: Column | str) -> Column:
    return arrow_udf(func, blocks.BLOCK_SCHEMA)(*columns, "expected")


def _sum_by_slot(cells_df: DataFrame) -> DataFrame:
    """Sum amounts per block and slot, dropping null sums. All months of a movement and service shuffle as one row."""
    month, _, _ = _members(col("slot"))
    monthly_df = cells_df.withColumns(
        {"_month": month, "series": col("slot") % SLOTS_PER_MONTH}
    )
    sums_df = unpivot_months(
        monthly_df.groupBy(*BLOCK_KEY, "series").agg(*monthly_sums("amount")), "amount"
    )
    slot = col("_month") * SLOTS_PER_MONTH + col("series")
    return sums_df.where(col("amount").isNotNull()).select(
        *BLOCK_KEY, slot.alias("slot"), "amount"
    )


def _pack_blocks(cells_df: DataFrame, output_col: str) -> DataFrame:
    """Collect cells that are already aggregated per slot into one array per block."""
    return cells_df.groupBy(BLOCK_KEY).agg(
        collect_list(struct("slot", "amount")).alias(output_col)
    )


def _unzip_block(block_col: str) -> Column:
    """Convert a block to parallel slot and amount arrays, which take less than half the space in a shuffle."""
    return struct(
        col(block_col)["slot"].alias("slot"), col(block_col)["amount"].alias("amount")
    ).alias(block_col)


def _zip_block(block_col: str) -> Column:
    return arrays_zip(col(block_col)["slot"], col(block_col)["amount"]).cast(
        blocks.BLOCK_SCHEMA
    )


def _compute_signed_contributions(
    blocks_df: DataFrame, block_col: str, ancestors: Column
) -> DataFrame:
    """Emit a block's amounts as positive for its own place, if that is an area, and negative for each of ``ancestors``.

    Both come from a single scan, so an area and its children mostly cancel out in the map-side aggregation.
    """
    target_places = concat(
        array(when(col("is_area"), col("place"))), coalesce(ancestors, array())
    )
    exploded_df = blocks_df.select(
        *BASE_MEASURE_YEAR_KEY,
        block_col,
        posexplode(target_places).alias("turn", "place"),
    ).where("place IS NOT NULL")
    signed_amount = (
        when(col("turn") == 0, col("amount")).otherwise(-col("amount")).alias("amount")
    )
    return exploded_df.select(*BLOCK_KEY, "turn", inline(block_col)).select(
        *BLOCK_KEY, "slot", signed_amount
    )


def _members(slot: Column) -> tuple[Column, Column, Column]:
    """Decode a slot into its month, movement and service indices."""
    _, num_movements, num_services = blocks.BLOCK_SHAPE
    return (
        (slot / (num_movements * num_services)).cast("int"),
        (slot / num_services).cast("int") % num_movements,
        slot % num_services,
    )


def _build_published_blocks(cube_df: DataFrame) -> DataFrame:
    """Pack the cube into blocks, range-partitioned by key so that one task can sum most of an area's children."""
    movement = member_id(col("movement_code"), MOVEMENTS)
    service = member_id(col("service_code"), SERVICES)
    key_columns = {
        "place": col("stopover_code"),
        "series": movement.cast("int") * len(SERVICES) + service,
    }
    pivoted_df = pivot_months(
        filter_valid_rows(cube_df).withColumns(key_columns),
        ["base_code", "measure_code", *key_columns],
    )
    partitioned_df = pivoted_df.withColumnRenamed("_year", "year").repartitionByRange(
        *BLOCK_KEY
    )

    def build_cell(month: int) -> Column:
        slot = col("series") + month * SLOTS_PER_MONTH
        return when(
            month_has_rows(month),
            struct(
                slot.alias("slot"), month_column("obs_value", month).alias("amount")
            ),
        )

    cell_arrays_df = partitioned_df.withColumn(
        "figures", array(*map(build_cell, MONTHS))
    )
    return cell_arrays_df.groupBy(BLOCK_KEY).agg(
        array_compact(flatten(collect_list("figures"))).alias("published"),
        bool_or(month_has_rows(0)).alias("has_year"),
        bool_or(_members(col("series"))[1] != MOVEMENTS.index(TOTAL_MOVEMENT)).alias(
            "has_direction"
        ),
    )


def _build_place_hierarchy(edges_df: DataFrame) -> DataFrame:
    """Return each place with its ``parent``, ancestor ``areas``, ``is_area`` flag and remainder ``bucket``."""
    parents_df = checkpoint(
        edges_df.groupBy(col("place_code").alias("place")).agg(
            F.min("parent_code").alias("parent")
        )
    )
    grouped_ancestors = get_code_ancestors(parents_df).groupBy(
        col("place_code").alias("place")
    )
    ancestors_df = grouped_ancestors.agg(collect_list("ancestor_code").alias("areas"))
    bucket = F.min(when(place_level("place") == "remainder", col("place"))).alias(
        "bucket"
    )
    areas_df = (
        parents_df.groupBy("parent")
        .agg(bucket, lit(True).alias("is_area"))
        .withColumnRenamed("parent", "place")
    )
    return checkpoint(
        parents_df.join(ancestors_df, "place", "left").join(areas_df, "place", "full")
    )


def _is_area_or_bucket() -> Column:
    """Return true for areas and remainder buckets, the only places whose values are derived from other places."""
    return col("is_area").isNotNull() | (place_level("place") == "remainder")


def _filter_active_places(
    hierarchy_df: DataFrame, published_df: DataFrame
) -> MaterializedFrame:
    """Keep places that have or can receive values. The rest could make the lookup table too large to broadcast."""
    published_places_df = published_df.select(
        "place", lit(True).alias("mentioned")
    ).distinct()
    flagged_df = hierarchy_df.join(published_places_df, "place", "left")
    return measure(
        flagged_df.where(col("mentioned") | _is_area_or_bucket()).drop("mentioned")
    )


def _correct_blocks_by_vote(
    published_df: DataFrame, places: MaterializedFrame
) -> DataFrame:
    """Return each block's ``published``, ``corrected`` (null if unchanged) and ``finest`` (finest-grained) values."""
    with_hierarchy_df = lookup(
        published_df,
        places.select("place", "parent", "is_area"),
        "place",
        "left",
        stored=True,
    )
    contributions_df = _compute_signed_contributions(
        with_hierarchy_df, "published", array("parent")
    )
    residuals = measure(
        _pack_blocks(_sum_by_slot(contributions_df).where(col("amount") != 0), "gap")
    )

    def join_residuals(df: DataFrame, output_col: str, area_col: str) -> DataFrame:
        area_residuals = residuals.select(
            *BASE_MEASURE_YEAR_KEY, col("place").alias(area_col), "gap"
        )
        residual = when(
            col(area_col).isNotNull(),
            coalesce("gap", array().cast(blocks.BLOCK_SCHEMA)),
        )
        return (
            lookup(
                df,
                area_residuals,
                [*BASE_MEASURE_YEAR_KEY, area_col],
                "left",
                stored=True,
            )
            .withColumn(output_col, residual)
            .drop("gap")
        )

    unzipped_df = with_hierarchy_df.withColumn("published", _unzip_block("published"))
    leaves_df = unzipped_df.where(isnull("is_area")).withColumn(
        "own_gap", lit(None).cast(blocks.BLOCK_SCHEMA)
    )
    joined_df = join_residuals(
        join_residuals(unzipped_df.where("is_area"), "own_gap", "place").unionByName(
            leaves_df
        ),
        "area_gap",
        "parent",
    )
    zipped_df = joined_df.withColumn("published", _zip_block("published"))
    corrected_df = zipped_df.withColumn(
        "corrected",
        _apply_block_udf(blocks.corrected, "published", "own_gap", "area_gap"),
    )
    is_changed = col("corrected") != sort_array(
        F.filter("published", lambda cell: cell["amount"] != 0)
    )
    finest_cells = _apply_block_udf(blocks.finest, "corrected").alias("finest")
    return corrected_df.select(
        *BLOCK_KEY,
        "published",
        when(is_changed, col("corrected")).alias("corrected"),
        finest_cells,
    )


def _rebuild_area_totals(
    corrected_df: DataFrame, places: MaterializedFrame
) -> DataFrame:
    """Return the finest-grained values of every area and remainder bucket, rolling areas up from their descendants.

    An area's excess over its descendants is allocated to its remainder bucket. Areas are processed bottom-up and each
    allocation is subtracted from the ancestors' excess, to avoid counting the same traffic in several buckets.
    """

    def explode_ancestors(df: DataFrame, *value_columns: Column | str) -> DataFrame:
        return df.withColumn("place", explode("areas")).select(
            *BLOCK_KEY, *value_columns
        )

    with_hierarchy_df = lookup(
        corrected_df.select(*BLOCK_KEY, "finest"), places, "place", "left", stored=True
    )
    leaves_df = with_hierarchy_df.where(isnull("is_area")).select(
        *BLOCK_KEY, inline("finest")
    )
    rollup_df = explode_ancestors(
        with_hierarchy_df.where(isnull("is_area")), inline("finest")
    )
    depth = or_zero(array_size("areas")).alias("depth")
    remainder_buckets = places.select("place", "bucket", depth).where(
        col("bucket").isNotNull()
    )
    contributions_df = _compute_signed_contributions(
        with_hierarchy_df, "finest", when(isnull("is_area"), col("areas"))
    )
    while True:
        excess = measure(
            lookup(
                _sum_by_slot(contributions_df).where("amount > 0"),
                remainder_buckets,
                "place",
            ),
            stage,
            deepest=F.max("depth"),
        )
        if not excess.rows:
            return _sum_by_slot(
                leaves_df.where(place_level("place") == "remainder").union(rollup_df)
            )
        is_deepest = col("depth") == excess.metrics["deepest"]
        allocated_df = (
            excess.frame.where(is_deepest)
            .withColumn("place", col("bucket"))
            .select(leaves_df.columns)
        )
        propagated_df = explode_ancestors(
            lookup(allocated_df, places.select("place", "areas"), "place", stored=True),
            "slot",
            "amount",
        )
        leaves_df = leaves_df.union(allocated_df)
        rollup_df = rollup_df.union(propagated_df)
        contributions_df = (
            excess.frame.where(~is_deepest)
            .select(leaves_df.columns)
            .union(propagated_df.withColumn("amount", -col("amount")))
        )


def _build_repair_report(blocks_df: DataFrame) -> DataFrame:
    """Return one row per published or rebuilt cell. The root total is included only where it was published."""
    slot = col("slot")
    empty_slots = array().cast("array<int>")
    is_unpublished_root = col("is_area") & isnull("parent") & isnull("published")
    rebuilt_slots = when(is_unpublished_root, empty_slots).otherwise(
        coalesce("rebuilt.slot", empty_slots)
    )
    slot_maps = {
        name: map_from_entries(name) for name in ("published", "corrected", "rebuilt")
    }
    indexed_df = blocks_df.withColumns(
        {
            "slots": array_union(
                coalesce("published.slot", empty_slots), rebuilt_slots
            ),
            **slot_maps,
        }
    )
    published, corrected, rebuilt = (try_element_at(name, slot) for name in slot_maps)
    repaired_value = or_zero(rebuilt)
    repair_status = (
        when(published.isNull(), "filled")
        .when(repaired_value == published, "kept")
        .when(
            col("corrected").isNotNull() & (repaired_value == or_zero(corrected)),
            "corrected",
        )
        .otherwise("rebalanced")
    )
    month, movement, service = _members(slot)
    return indexed_df.withColumn("slot", explode("slots")).select(
        "base_code",
        col("place").alias("stopover_code"),
        get(lit(list(MOVEMENTS)), movement).alias("movement_code"),
        get(lit(list(SERVICES)), service).alias("service_code"),
        "measure_code",
        concat(get(lit(["", *MONTH_PREFIXES]), month), "year").alias("time_period"),
        published.alias("published"),
        repaired_value.alias("obs_value"),
        repair_status.alias("repair"),
    )
