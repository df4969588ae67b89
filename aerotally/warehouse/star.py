"""Entry point for loading the full star schema and registering its tables as SQL views."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from aerotally.functions.places import is_airport, is_country
from aerotally.operators.integrity import check_keys
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import checkpoint, scratch
from aerotally.operators.numbering import add_row_numbers
from aerotally.operators.reshape import union_all
from aerotally.plans.airports import AIRPORT_ROLES, get_distinct_members, join_gazetteer
from aerotally.plans.observations import MEASURE_COLUMNS
from aerotally.session import resolve_output_dir, run_concurrently
from aerotally.sources.files import Folder, write_table
from aerotally.sources.tables import (
    CUBE_TABLES,
    check_schema,
    fingerprint_tables,
    read_table,
    table_path,
)
from aerotally.warehouse.dimensions import (
    POSITION_COLUMNS,
    build_member_dimension,
    get_member_labels,
    territory_dimension,
)
from aerotally.warehouse.facts import store_airport_fact, store_territory_fact

log = logging.getLogger(__name__)

INPUT_TABLES = (*CUBE_TABLES, "gazetteer")

_MEMBER_SCHEMA = (
    "member_id smallint, member_code string, member_name string, is_total boolean"
)
_TRAFFIC_SCHEMA = """
    aircraft_movement_id smallint, air_service_id smallint, month_start date,
    passengers bigint, goods bigint, mail bigint, operations bigint, traffic_year int"""

DIMENSION_SCHEMAS = {
    "Territory": "territory_id int, territory_code string, territory string",
    "AircraftMovement": _MEMBER_SCHEMA,
    "AirService": _MEMBER_SCHEMA,
    "Airport": """
        airport_id bigint, airport_code string, airport_name string, latitude double, longitude double,
        country_code string, country_name string""",
}
FACT_SCHEMAS = {
    "TrafficPerTerritory": f"island_id int, stopover_territory_id int, {_TRAFFIC_SCHEMA}",
    "TrafficPerAirport": f"base_airport_id bigint, stopover_airport_id bigint, {_TRAFFIC_SCHEMA}",
}
TABLE_SCHEMAS = DIMENSION_SCHEMAS | FACT_SCHEMAS

# Maps each foreign key of the fact tables to its dimension and the natural key column it replaces.
FOREIGN_KEY_LOOKUPS = {
    "island_id": ("Territory", "territory_code"),
    "stopover_territory_id": ("Territory", "stopover_code"),
    "base_airport_id": ("Airport", "base_code"),
    "stopover_airport_id": ("Airport", "stopover_code"),
    "aircraft_movement_id": ("AircraftMovement", "movement_code"),
    "air_service_id": ("AirService", "service_code"),
}


class Warehouse:
    """Read access to the six stored tables of the star schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Join the dimensions to add the natural key for each surrogate key in ``df``."""
        for key_col, (dimension_name, code_col) in FOREIGN_KEY_LOOKUPS.items():
            if key_col in df.columns:
                dimension_df = self.table(dimension_name)
                df = lookup(
                    df,
                    dimension_df.select(dimension_df.columns[:2]).toDF(
                        key_col, code_col
                    ),
                    key_col,
                )
        return df

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in TABLE_SCHEMAS:
            self.table(name).createOrReplaceTempView(name)

    def control_totals(self) -> DataFrame:
        """Return row counts per dimension, and row counts and measure sums per fact and year, including total members."""
        row_count = count("*").alias("row_count")
        measure_sums = [F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS]
        totals = {
            name: self.table(name).groupBy("traffic_year").agg(row_count, *measure_sums)
            for name in FACT_SCHEMAS
        }
        totals |= {name: self.table(name).agg(row_count) for name in DIMENSION_SCHEMAS}
        return union_all(
            df.select(lit(name).alias("table_name"), "*") for name, df in totals.items()
        )


class WarehouseLoad:
    """A single warehouse load run. A table is complete once it is written, validated and has a success marker.

    ``input_dirs`` maps each input table needed by the requested tables to its data directory.
    """

    def __init__(self, warehouse: Warehouse, input_dirs: Mapping[str, str]):
        spark = warehouse.spark
        for name, folder in input_dirs.items():
            check_schema(spark, folder, name)
        self.warehouse = warehouse
        self.inputs = {
            name: read_table(spark, folder, name) for name, folder in input_dirs.items()
        }
        self.marker = f"_LOADED_{fingerprint_tables(spark, [table_path(folder, name) for name, folder in input_dirs.items()])}"
        self.steps: dict[str, Callable[[], None]] = {
            "Territory": self._territory,
            "AircraftMovement": partial(self._members, "AircraftMovement"),
            "AirService": partial(self._members, "AirService"),
            "Airport": self._airport,
            "TrafficPerTerritory": partial(
                self._fact, store_territory_fact, "territory_obs", "Territory"
            ),
            "TrafficPerAirport": partial(
                self._fact, store_airport_fact, "airport_obs", "Airport"
            ),
        }

    def run(self, table_names: Collection[str]) -> Warehouse:
        """Load the given tables, dimensions before facts, skipping any that are already complete."""
        for table_group in (DIMENSION_SCHEMAS, FACT_SCHEMAS):
            with scratch(self.warehouse.spark):
                run_concurrently(
                    self.warehouse.spark,
                    *[
                        partial(self._finish, name)
                        for name in table_group
                        if name in table_names
                    ],
                )
        return self.warehouse

    def member_rows(self) -> DataFrame:
        """Return the source rows for the AircraftMovement and AirService dimensions."""
        return union_all(
            self.inputs[cube_name]
            for cube_name in CUBE_TABLES
            if cube_name in self.inputs
        )

    def _finish(self, name: str) -> None:
        folder = Folder(self.warehouse.spark, self.warehouse.path(name))
        if folder.has(self.marker):
            log.info(
                "Keeping %s, which was finished earlier from the same inputs", name
            )
            return
        self.steps[name]()
        folder.add_marker(self.marker)
        log.info("Loaded %s", name)

    def _dimension(self, name: str, df: DataFrame) -> None:
        check_keys(name, write_table(df, self.warehouse.path(name)), df.columns[:1])

    def _territory(self) -> None:
        self._dimension("Territory", territory_dimension(self.inputs["territory_obs"]))

    def _members(self, name: str) -> None:
        self._dimension(
            name,
            build_member_dimension(
                checkpoint(get_member_labels(self.member_rows(), name))
            ),
        )

    def _airport(self) -> None:
        airports_df, countries_df = get_airports_and_countries(
            self.inputs["airport_obs"]
        )
        geocoded_df = join_gazetteer(
            airports_df, self.inputs["gazetteer"], *POSITION_COLUMNS
        ).withColumnsRenamed(POSITION_COLUMNS)
        keyed_df = add_row_numbers(
            lookup(geocoded_df, countries_df, "country_code", "left"),
            ["airport_code"],
            "airport_id",
        )
        self._dimension(
            "Airport",
            keyed_df.select(
                "airport_id",
                *airports_df.columns,
                *POSITION_COLUMNS.values(),
                "country_name",
            ),
        )

    def _fact(
        self, store_fact: Callable[..., DataFrame], cube_name: str, place_dim_name: str
    ) -> None:
        get_table = self.warehouse.table
        store_fact(
            self.inputs[cube_name],
            get_table(place_dim_name),
            self.warehouse.folder,
            aircraft_movement_id=get_table("AircraftMovement").select("member_id"),
            air_service_id=get_table("AirService").select("member_id"),
        )


def get_airports_and_countries(cube_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct airports and countries in the airport cube, each with its lexicographically first English label."""
    names_df = (
        get_distinct_members(cube_df, AIRPORT_ROLES, ["code", "en"])
        .groupBy("code")
        .agg(F.min("en").alias("name"))
    )
    airports_df = names_df.where(is_airport("code")).toDF(
        "airport_code", "airport_name"
    )
    return airports_df, names_df.where(is_country("code")).toDF(
        "country_code", "country_name"
    )


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    facts: Sequence[str] = tuple(FACT_SCHEMAS),
) -> Warehouse:
    """Load the four dimensions and the given fact tables from the raw cubes.

    The load can be interrupted at any point and resumed: tables already completed from the same input files are
    skipped, and all others are rewritten.
    """
    return WarehouseLoad(
        Warehouse(spark, folder), dict.fromkeys(INPUT_TABLES, data_dir)
    ).run([*DIMENSION_SCHEMAS, *facts])


def load_star_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all six warehouse tables, register them as SQL views and return their control totals.

    The load runs in two passes. The first stops after the smaller territory fact table; the second skips the
    completed tables and adds the airport fact table.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    load_warehouse(spark, data_dir, output_dir, facts=["TrafficPerTerritory"])
    warehouse = load_warehouse(spark, data_dir, output_dir)
    warehouse.register_views()
    return warehouse.control_totals()
