"""Test helpers for building input tables from Python rows and comparing results."""

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from aerotally.plans.observations import COMMON_CELL_KEY
from aerotally.sources.cube_csv import HEADERS
from aerotally.sources.tables import SCHEMAS
from aerotally.specs import prepend_shared_ctes

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
START = datetime(2025, 9, 1)
CSV_HEADER = (
    "AEROPUERTO_BASE_CODE,AEROPUERTO_ESCALA_CODE,MOVIMIENTO_AERONAVE_CODE,SERVICIO_AEREO_CODE,MEDIDAS_CODE,"
    "TIME_PERIOD#es,OBS_VALUE"
)


def write_tables(data_dir, **tables):
    """Write every input table to Parquet from lists of dicts. Omitted tables are empty and omitted values are null."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[data_type])
                for column, data_type in map(str.split, ddl.split(","))
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def make_observation(
    value, period="01/2024", base="ES_AAAA", stopover="DE_BBBB", **overrides
):
    """Build an observation row for either cube. By default it counts as route passenger traffic."""
    return {
        "dataset": "passengers",
        "base_code": base,
        "territory_code": base,
        "stopover_code": stopover,
        "movement_code": "TOTAL",
        "service_code": "COMMERCIAL",
        "measure_code": "PASSENGERS",
        "time_period": period,
        "obs_value": value,
    } | overrides


def make_revision(revision_id, release_no, row, fetched_day=0):
    published_at = START + timedelta(days=30 * release_no)
    fetched_at = START + timedelta(days=fetched_day)
    return row | dict(
        revision_id=revision_id,
        release_no=release_no,
        published_at=published_at,
        fetched_at=fetched_at,
    )


def response(
    response_id, body, url="page", minute=0, http_status=200, content_type="text/csv"
):
    return {
        "response_id": response_id,
        "url": url,
        "dataset": "airport/passengers",
        "fetched_at": START + timedelta(minutes=minute),
        "http_status": http_status,
        "content_type": content_type,
        "body": body.encode() if isinstance(body, str) else body,
    }


def make_csv_body(*records, origin="base"):
    """Build a CSV response body for the airport cube, or for the territory cube if ``origin`` is ``territory``."""
    columns = [f"{origin}_code", *COMMON_CELL_KEY, "obs_value", "stopover_en"]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            [HEADERS[column][0] for column in columns],
            *[map(row.get, columns) for row in records],
        ]
    )
    return buffer.getvalue()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return pa.table(connection.sql(sql))


def query_rows(data_dir, sql):
    """Run a query that may reference the shared CTEs and return its rows as tuples."""
    return to_tuples(run_sql(data_dir, prepend_shared_ctes(sql)))


def to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sort_records(to_tuples((df.select(*columns) if columns else df).toArrow()))


def sort_records(records):
    return sorted(records, key=_sort_key)


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exactly_sortable(field.type)
    ]
    for field, actual_col, expected_col in zip(
        actual.schema,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        if field.type == pa.float64():
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert (
                actual_col.equals(expected_col)
                or actual_col.to_pylist() == expected_col.to_pylist()
            ), field.name


def get_data_file_mtimes(directory):
    """Map each part file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def get_shuffle_row_counts(df):
    """Execute a DataFrame and return the number of records written by each shuffle."""

    def collect_shuffle_counts(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return collect_shuffle_counts(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_shuffle_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node_type == "ShuffleExchangeExec"
            else []
        )
        children = node.children()
        return node_counts + [
            count
            for index in range(children.size())
            for count in collect_shuffle_counts(children.apply(index))
        ]

    df.collect()
    return collect_shuffle_counts(df._jdf.queryExecution().executedPlan())


def _column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_key(record):
    non_float_values = [
        value for value in record if not isinstance(value, float) and value is not None
    ]
    return (
        [value is None for value in record],
        non_float_values,
        [value for value in record if isinstance(value, float)],
    )


def _is_exactly_sortable(data_type):
    return not (pa.types.is_floating(data_type) or pa.types.is_list(data_type))
