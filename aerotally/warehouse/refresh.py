"""Incremental refresh of the star schema by release, with stable surrogate keys and no full reload."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from aerotally.functions.members import MOVEMENTS, SERVICES
from aerotally.functions.periods import is_monthly_period
from aerotally.functions.places import REMAINDER_SUFFIX, is_airport
from aerotally.operators.integrity import check_keys
from aerotally.operators.joins import can_broadcast, lookup
from aerotally.operators.lineage import measure, scratch
from aerotally.operators.numbering import add_row_numbers
from aerotally.operators.reshape import union_all
from aerotally.plans.observations import (
    AIRPORT_CELL_KEY,
    MEASURE_COLUMNS,
    ROUTE_KEY,
    fault,
    deduplicate_revisions,
)
from aerotally.session import resolve_output_dir, run_concurrently, tune_partitions_for
from aerotally.sources.files import write_table
from aerotally.sources.tables import CUBE_TABLES, read_table
from aerotally.sources.versioned import VersionedTable
from aerotally.warehouse.dimensions import with_positions
from aerotally.warehouse.facts import AIRPORT_FACT, add_surrogate_keys
from aerotally.warehouse.releases import (
    read_initial_snapshot,
    get_latest_release_traffic,
    upsert_years,
    aggregate_snapshot_traffic,
)
from aerotally.warehouse.star import (
    FOREIGN_KEY_LOOKUPS,
    TABLE_SCHEMAS,
    WarehouseLoad,
    Warehouse,
    get_airports_and_countries,
)

AIRPORT_SCHEMA = (
    f"{TABLE_SCHEMAS['Airport']}, position_source string, first_release int"
)
TRAFFIC_SCHEMA = f"{TABLE_SCHEMAS['TrafficPerAirport']}, release_no int"
REJECTS_SCHEMA = (
    ", ".join(f"{name} string" for name in AIRPORT_CELL_KEY)
    + ", obs_value bigint, reason string, release_no int"
)
APPLIED_RELEASES_SCHEMA = "records bigint, release_no int"
RESTATEMENT_KEY = ("base_airport_id", "traffic_year")


class IncrementalWarehouse(Warehouse):
    """A warehouse whose Airport and TrafficPerAirport tables are updated incrementally with each release.

    Airport includes airports without coordinates, so a missing gazetteer entry never blocks traffic from loading.
    Each refresh step is idempotent and commits independently. A release is recorded in ``applied`` only after its
    last step.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gazetteer: DataFrame,
        overrides: DataFrame,
    ):
        super().__init__(spark, folder)
        self.locate = partial(with_positions, gazetteer=gazetteer, overrides=overrides)
        self.airports = VersionedTable(
            spark, self.path("Airport"), AIRPORT_SCHEMA, "first_release"
        )
        self.traffic = VersionedTable(
            spark, self.path("TrafficPerAirport"), TRAFFIC_SCHEMA, "traffic_year"
        )
        self.rejects = VersionedTable(
            spark, self.path("TrafficPerAirport_rejects"), REJECTS_SCHEMA, "release_no"
        )
        self.applied = VersionedTable(
            spark, self.path("applied_releases"), APPLIED_RELEASES_SCHEMA, "release_no"
        )
        self.changing = {"Airport": self.airports, "TrafficPerAirport": self.traffic}

    def table(self, name: str) -> DataFrame:
        return (
            self.changing[name].read() if name in self.changing else super().table(name)
        )

    def load_snapshot(self, snapshot_df: DataFrame) -> None:
        """Load the airports and traffic of release 0, unless they are already loaded."""
        if self.applied.exists():
            return
        with scratch(self.spark):
            airports_df, countries_df = get_airports_and_countries(snapshot_df)
            write_table(countries_df, self.path("countries"))
            self._update_airports(airports_df.withColumn("first_release", lit(0)))
            self.traffic.replace_partitions(
                self._keyed(aggregate_snapshot_traffic(snapshot_df)), rebalance=False
            )
            self._conclude(snapshot_df, self.traffic.partitions())

    def apply_releases(self, revisions_df: DataFrame) -> None:
        """Apply releases that are new or have late-arriving records, rewriting only the affected year partitions.

        New airports get IDs in order of release, then code. Stored airports without coordinates are looked up
        again to pick up any manual overrides added since the last run.
        """
        with scratch(self.spark):
            release_counts_df = revisions_df.groupBy("release_no").agg(
                count_distinct("revision_id").alias("records")
            )
            pending_releases = measure(
                release_counts_df.join(
                    self.applied.read(), ["release_no", "records"], "left_anti"
                )
            )
            records = lookup(revisions_df, pending_releases, "release_no", "left_semi")
            codes_df = records.select(
                explode(array(*ROUTE_KEY)).alias("airport_code"), "release_no"
            )
            first_seen_df = codes_df.groupBy("airport_code").agg(
                F.min("release_no").alias("first_release")
            )
            self._update_airports(first_seen_df.where(is_airport("airport_code")))
            if pending_releases.rows:
                years = upsert_years(
                    self.traffic,
                    self._keyed(get_latest_release_traffic(records)),
                    RESTATEMENT_KEY,
                )
                self._conclude(
                    deduplicate_revisions(
                        records, *AIRPORT_CELL_KEY, "obs_value", "release_no"
                    ),
                    years,
                )

    def unplaced_airports(self) -> DataFrame:
        missing_position_df = self.airports.read().where(
            col("position_source") == "none"
        )
        return missing_position_df.select(
            "airport_id", "airport_code", "airport_name", "first_release"
        )

    def _update_airports(self, incoming_df: DataFrame) -> None:
        existing_df = self.airports.read()
        next_id = existing_df.agg(coalesce(F.max("airport_id") + 1, lit(0))).first()[0]
        new_df = incoming_df.join(existing_df, "airport_code", "left_anti")
        keyed_df = add_row_numbers(
            new_df, ["first_release", "airport_code"], "airport_id", start=next_id
        )
        geocoded_df = self.locate(union_all([keyed_df, self.unplaced_airports()]))
        changed_df = geocoded_df.where(
            (col("airport_id") >= next_id) | (col("position_source") != "none")
        )
        countries_df = self.spark.read.parquet(self.path("countries"))
        self.airports.upsert(
            lookup(changed_df, countries_df, "country_code", "left"), ["airport_id"]
        )

    def _keyed(self, traffic_df: DataFrame) -> DataFrame:
        """Return the fact rows with surrogate keys. Input that is clustered by year stays clustered by year."""
        place_dim = measure(
            self.airports.read().select("airport_code", "airport_id").toDF("code", "id")
        )
        keyed_df = add_surrogate_keys(AIRPORT_FACT, traffic_df, place_dim).select(
            self.traffic.schema.names
        )
        return (
            keyed_df
            if can_broadcast(place_dim)
            else keyed_df.hint("rebalance", "traffic_year")
        )

    def _conclude(self, records: DataFrame, years: list[int]) -> None:
        """Write the rejects, validate the keys of the written data, and mark the releases as applied."""
        is_remainder = col("base_code").endswith(REMAINDER_SUFFIX) | col(
            "stopover_code"
        ).endswith(REMAINDER_SUFFIX)
        reason = coalesce(
            fault(records), when(is_monthly_period() & is_remainder, "remainder")
        )
        foreign_key_targets = {
            key: self.table(FOREIGN_KEY_LOOKUPS[key][0])
            for key in AIRPORT_FACT.key
            if key in FOREIGN_KEY_LOOKUPS
        }
        run_concurrently(
            self.spark,
            lambda: self.rejects.replace_partitions(
                records.withColumn("reason", reason).where("reason IS NOT NULL")
            ),
            lambda: check_keys("Airport", self.airports.read(), ["airport_id"]),
            lambda: check_keys(
                AIRPORT_FACT.name,
                self.traffic.read(years),
                AIRPORT_FACT.key,
                foreign_key_targets,
            ),
        )
        self.applied.replace_partitions(
            records.groupBy("release_no").agg(count("*").alias("records"))
        )


class _InitialLoad(WarehouseLoad):
    def member_rows(self) -> DataFrame:
        """Include every predefined member, since a release may use one that is missing from the initial snapshot."""
        movements_df = self.warehouse.spark.range(1).select(
            explode(lit(list(MOVEMENTS))).alias("movement_code")
        )
        return union_all(
            [
                super().member_rows(),
                movements_df.withColumn("service_code", explode(lit(list(SERVICES)))),
            ]
        )


def refresh_star_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the star schema: run an initial load with every airport, then apply each release incrementally.

    Rerun with the same ``out_dir`` to pick up new records or resume an interrupted run. Registers the six tables
    as SQL views, writes ``unplaced_airports`` for manual geocoding, and returns the airport fact table with each
    stopover's coordinates.
    """
    reference_dfs = [
        read_table(spark, data_dir, name) for name in ("gazetteer", "airport_overrides")
    ]
    warehouse = IncrementalWarehouse(
        spark, resolve_output_dir(spark, out_dir), *reference_dfs
    )
    snapshot_df = read_initial_snapshot(spark, data_dir)
    revisions_df = read_table(spark, data_dir, "airport_revisions")
    static_tables = TABLE_SCHEMAS.keys() - warehouse.changing.keys()
    with tune_partitions_for(snapshot_df, revisions_df):
        run_concurrently(
            spark,
            lambda: _InitialLoad(warehouse, dict.fromkeys(CUBE_TABLES, data_dir)).run(
                static_tables
            ),
            lambda: warehouse.load_snapshot(snapshot_df),
        )
        warehouse.apply_releases(revisions_df)
    write_table(warehouse.unplaced_airports(), warehouse.path("unplaced_airports"))
    warehouse.register_views()

    position_cols = ["position_source", "latitude", "longitude"]
    stopovers_df = warehouse.table("Airport").select(
        col("airport_id").alias("stopover_airport_id"), *position_cols
    )
    fact_df = lookup(
        warehouse.with_codes(warehouse.table(AIRPORT_FACT.name)),
        stopovers_df,
        "stopover_airport_id",
    )
    grain_cols = [
        *AIRPORT_FACT.place_keys.values(),
        "movement_code",
        "service_code",
        "month_start",
    ]
    return fact_df.select(
        *grain_cols, "stopover_code", *position_cols, "release_no", *MEASURE_COLUMNS
    )
