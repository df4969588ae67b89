"""End-to-end pipeline from a manifest of URLs to the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aerotally.operators.lineage import scratch
from aerotally.operators.reshape import union_all
from aerotally.plans.observations import MEASURE_COLUMNS, get_origin_column
from aerotally.session import resolve_output_dir
from aerotally.sources.assembly import write_cubes
from aerotally.sources.downloads import (
    LIVE_ATTEMPTS_PER_RUN,
    LandingZone,
    Fetcher,
    iter_replay_attempts,
    make_replay_fetcher,
)
from aerotally.sources.files import Folder, write_table
from aerotally.sources.tables import CUBE_TABLES, read_table
from aerotally.warehouse.star import (
    FACT_SCHEMAS,
    TABLE_SCHEMAS,
    WarehouseLoad,
    Warehouse,
)


def load_warehouse_from_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    manifest: DataFrame | None = None,
    service: Fetcher | None = None,
    refetch: bool = False,
) -> DataFrame:
    """Download a manifest's pages, assemble both cubes from them and load the six warehouse tables.

    If ``manifest`` or ``service`` is omitted, the recorded ``cube_downloads`` table is used instead and is replayed
    in full. A live service is called only for URLs missing from the landing zone, unless ``refetch`` is set, which
    requests every URL once more. Writes ``landing``, ``failures``, ``cubes`` and ``warehouse``; a rerun skips the
    steps that are still up to date. Returns both stored fact tables with their natural keys.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    landing_zone = LandingZone(spark, f"{output_dir}/landing")
    if manifest is None:
        manifest = read_table(spark, data_dir, "cube_downloads").select(
            "url", "dataset"
        )
    with scratch(spark):
        if service is None:
            replay_fetcher = make_replay_fetcher(
                read_table(spark, data_dir, "cube_downloads"), until_success=False
            )
            landing_zone.fetch_all(
                manifest, replay_fetcher, iter_replay_attempts(), again=True
            )
        else:
            landing_zone.fetch(
                manifest, service, LIVE_ATTEMPTS_PER_RUN[0], again=refetch
            )
            landing_zone.fetch_all(manifest, service, LIVE_ATTEMPTS_PER_RUN[1:])
    write_table(landing_zone.failures(), f"{output_dir}/failures")

    # The landing zone is append-only, so its response body count shows whether the cubes are up to date.
    cubes_dir = f"{output_dir}/cubes"
    assembly_marker = f"_ASSEMBLED_FROM_{landing_zone.landed().count()}"
    if not Folder(spark, cubes_dir).has(assembly_marker):
        write_cubes(landing_zone.landed(), cubes_dir)
        Folder(spark, cubes_dir).add_marker(assembly_marker)

    input_dirs = dict.fromkeys(CUBE_TABLES, cubes_dir) | {"gazetteer": data_dir}
    warehouse = WarehouseLoad(
        Warehouse(spark, f"{output_dir}/warehouse"), input_dirs
    ).run(TABLE_SCHEMAS)
    warehouse.register_views()

    def read_fact_with_codes(table_name: str) -> DataFrame:
        fact_df = warehouse.with_codes(warehouse.table(table_name))
        grain_cols = [
            col(get_origin_column(fact_df)).alias("origin_code"),
            "stopover_code",
            "movement_code",
            "service_code",
        ]
        return fact_df.select(
            lit(table_name).alias("table_name"),
            *grain_cols,
            "month_start",
            *MEASURE_COLUMNS,
        )

    return union_all(map(read_fact_with_codes, FACT_SCHEMAS))
