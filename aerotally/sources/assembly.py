"""Build the airport and territory cubes from downloaded pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    split,
    stack,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from aerotally.operators.joins import select_first_per_key, can_broadcast, lookup
from aerotally.operators.lineage import MaterializedFrame, measure, scratch, stage
from aerotally.operators.reshape import union_all
from aerotally.session import resolve_output_dir
from aerotally.sources.bodies import is_ok_with_content_type, is_status_ok
from aerotally.sources.cube_csv import (
    DIMENSION_HEADERS,
    HEADERS,
    parse_csv_bodies,
    filter_quarantined,
    filter_valid_records,
    filter_valid_bodies,
)
from aerotally.sources.files import write_tables
from aerotally.sources.tables import CUBE_TABLES, SCHEMAS, read_table

# Query parameters that select the label language without affecting the values.
LANGUAGE_PARAM_PATTERN = "^(lang|locale)="
DOWNLOAD_ORDER_COLUMNS = ["fetched_at", "response_id", "download_no"]


def strip_language_params(url: Column) -> Column:
    """Remove the language query parameters from a URL."""
    base_url, query = (get(split(url, r"\?", 2), index) for index in (0, 1))
    params = F.filter(
        split(query, "&"), lambda param: ~param.rlike(LANGUAGE_PARAM_PATTERN)
    )
    return concat_ws(
        "?", base_url, when(array_size(params) > 0, array_join(params, "&"))
    )


def write_cubes(downloads_df: DataFrame, output_dir: str) -> None:
    """Write both cubes, in the format downstream jobs read, from the latest valid CSV download of each page.

    Pages are deduplicated across languages and assigned to a cube by their header. Missing English labels are
    backfilled from the latest download that has one for the code. The ``downloads`` table records each download's
    ``outcome``: loaded, superseded or quarantined. ``quarantine`` holds the rejection reasons and the invalid records.
    """
    rejection_reason = when(~is_status_ok(), "bad_status").when(
        ~is_ok_with_content_type("text/csv").eqNullSafe(True), "not_csv"
    )
    metadata_columns = {
        "page": strip_language_params(col("url")),
        "download_no": monotonically_increasing_id(),
        "refusal": rejection_reason,
    }
    annotated_df = downloads_df.withColumns(metadata_columns).withColumn(
        "body", when(isnull("refusal"), col("body"))
    )
    with scratch(downloads_df.sparkSession):
        parsed_df = parse_csv_bodies(
            annotated_df,
            ["url", "page", "dataset", "cube", "refusal", *DOWNLOAD_ORDER_COLUMNS],
            list(HEADERS),
        )
        parsed_df = stage(
            parsed_df.withColumn("reason", coalesce("refusal", "reason")).drop(
                "refusal"
            )
        )
        latest_df = select_first_per_key(
            filter_valid_bodies(parsed_df).select("page", *DOWNLOAD_ORDER_COLUMNS),
            ["page"],
            DOWNLOAD_ORDER_COLUMNS,
            last=True,
        )
        loaded_downloads = measure(
            latest_df.select("download_no", lit("loaded").alias("outcome"))
        )

        download_metadata_df = parsed_df.where(col("record_no") == 0).select(
            "url", "page", "dataset", *DOWNLOAD_ORDER_COLUMNS, "reason"
        )
        outcome = coalesce(
            "outcome", when(isnull("reason"), "superseded").otherwise("quarantined")
        )
        audit_df = lookup(
            download_metadata_df, loaded_downloads, "download_no", "left"
        ).withColumn("outcome", outcome)
        quarantine_df = filter_quarantined(parsed_df).drop("cube", "download_no")
        tables = {
            "downloads": audit_df.drop("download_no"),
            "quarantine": quarantine_df,
        }

        records_df = lookup(
            filter_valid_records(parsed_df),
            loaded_downloads,
            "download_no",
            "left_semi",
        )
        records_df = records_df.withColumn(
            "dataset", coalesce(substring_index("dataset", "/", -1), lit(""))
        )
        labels = _get_latest_english_labels(filter_valid_records(parsed_df))
        for table_name in CUBE_TABLES:
            columns = StructType.fromDDL(SCHEMAS[table_name]).names
            tables[f"{table_name}.parquet"] = _join_labels(
                records_df.where(col("cube") == table_name).select(columns), labels
            )
        write_tables(tables, output_dir)


def assemble_cubes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build both cube tables, including their labels, from the latest valid CSV download of each page.

    Writes ``airport_obs.parquet``, ``territory_obs.parquet``, a ``downloads`` audit table and a ``quarantine`` table.
    Returns control totals per cube and dataset.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    write_cubes(read_table(spark, data_dir, "api_responses"), output_dir)
    cubes_df = union_all(
        read_table(spark, output_dir, table_name).withColumn(
            "table_name", lit(table_name)
        )
        for table_name in CUBE_TABLES
    )
    control_totals = count("*").alias("row_count"), F.sum("obs_value").alias(
        "value_sum"
    )
    return cubes_df.groupBy("table_name", "dataset").agg(*control_totals)


def _get_latest_english_labels(records_df: DataFrame) -> MaterializedFrame:
    stack_args = [
        arg
        for dimension in DIMENSION_HEADERS
        for arg in (lit(dimension), f"{dimension}_code", f"{dimension}_en")
    ]
    unpivoted_df = records_df.select(
        *DOWNLOAD_ORDER_COLUMNS,
        stack(lit(len(DIMENSION_HEADERS)), *stack_args).alias("role", "code", "label"),
    )
    labels_df = unpivoted_df.dropna(subset=["code", "label"]).distinct()
    latest_df = select_first_per_key(
        labels_df, ["role", "code"], [*DOWNLOAD_ORDER_COLUMNS, "label"], last=True
    )
    return measure(latest_df.drop(*DOWNLOAD_ORDER_COLUMNS))


def _join_labels(cube_df: DataFrame, labels: MaterializedFrame) -> DataFrame:
    columns = cube_df.columns
    for dimension in DIMENSION_HEADERS:
        if f"{dimension}_code" in columns:
            dimension_labels = labels.where(col("role") == dimension).select(
                col("code").alias(f"{dimension}_code"), "label"
            )
            cube_df = lookup(
                cube_df,
                (
                    dimension_labels
                    if can_broadcast(dimension_labels)
                    else dimension_labels.frame
                ),
                f"{dimension}_code",
                "left",
            )
            cube_df = cube_df.withColumn(
                f"{dimension}_en", coalesce(f"{dimension}_en", "label")
            ).select(columns)
    return cube_df
