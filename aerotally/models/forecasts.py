"""Forecast passengers one year ahead and evaluate against actuals and a seasonal naive baseline."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    sort_array,
    try_divide,
    when,
)

from aerotally.functions.amounts import or_zero
from aerotally.functions.periods import month_number_from_date, month_start
from aerotally.models.structural import HORIZON_MONTHS, fit_series, predict
from aerotally.operators.lineage import checkpoint, measure
from aerotally.operators.reshape import create_single_row_df, pivot_sums, slice_cube
from aerotally.plans.observations import (
    ROUTE_KEY,
    filter_monthly_totals,
    aggregate_route_totals,
    filter_non_null_values,
)
from aerotally.session import resolve_output_dir
from aerotally.sources.files import write_table
from aerotally.sources.tables import read_table

log = logging.getLogger(__name__)

LAST_TRAINING_MONTH = date(2024, 7, 1)

# Market hierarchy: each parent market mapped to its children, in bottom-up order.
MARKET_PARTS = {"ES": ("ES70", "ES_XES70"), "TOTAL": ("ES", "FOREIGN")}
MARKETS = ("TOTAL", "ES", "FOREIGN", "ES70", "ES_XES70")


def forecast_route_passengers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_month: date = LAST_TRAINING_MONTH,
) -> DataFrame:
    """Forecast monthly passengers per route for the year after ``last_month``, training only on data up to it.

    Covers routes with observations in at least six of their last twelve months. The ``baseline`` is the same month
    a year earlier, falling back to the mean of those observations. Writes the ``model``, ``forecast`` and
    ``errors`` tables.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cutoff = month_number_from_date(last_month)
    monthly = checkpoint(
        aggregate_route_totals(
            read_table(spark, data_dir, "airport_obs"), "PASSENGERS", "month_no"
        )
    )
    model = write_table(
        fit_series(monthly, ROUTE_KEY, "passengers", cutoff, min_recent=6),
        f"{output_dir}/model",
    )
    with_actuals = predict(model, cutoff).join(
        _get_holdout_actuals(monthly, ROUTE_KEY, cutoff),
        [*ROUTE_KEY, "month_no"],
        "left",
    )
    return _write_forecasts(
        with_actuals.withColumn("baseline", coalesce("year_before", "recent_mean")),
        ROUTE_KEY,
        output_dir,
    )


def forecast_coherent_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_month: date = LAST_TRAINING_MONTH,
) -> DataFrame:
    """Forecast passengers by territory and market, reconciled to the same hierarchy as the published totals.

    A market aggregates routes that open and close, so no single model fits it well. Each base forecast is the
    median of the structural model, the seasonal naive forecast, and the seasonal naive forecast adjusted by the
    market's recent year-over-year change. The markets are then reconciled. Writes the ``model``, ``forecast`` and
    ``errors`` tables.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cutoff = month_number_from_date(last_month)
    series_keys = ["territory_code", "stopover_code"]
    monthly_keys = [*series_keys, "month_no"]
    passengers = slice_cube(
        read_table(spark, data_dir, "territory_obs"), {"measure_code": "PASSENGERS"}
    )
    monthly = checkpoint(
        filter_non_null_values(filter_monthly_totals(passengers))
        .groupBy(monthly_keys)
        .agg(F.sum("obs_value").alias("passengers"))
    )
    fitted = fit_series(monthly, series_keys, "passengers", cutoff, min_recent=1)
    model = write_table(
        fitted.join(
            _compute_recent_yoy_changes(monthly, series_keys, cutoff),
            series_keys,
            "left",
        ),
        f"{output_dir}/model",
    )

    # Decay the adjustment over the horizon, since later months of the prior year already reflect more of the change.
    yoy_adjustment = (
        or_zero("latest_change")
        * (cutoff + HORIZON_MONTHS + 1 - col("month_no"))
        / HORIZON_MONTHS
    )
    seasonal_naive = coalesce("year_before", "forecast")
    median = sort_array(
        array("forecast", seasonal_naive, seasonal_naive + yoy_adjustment)
    )[1]
    actuals = _get_holdout_actuals(monthly, series_keys, cutoff)
    base_forecasts = (
        predict(model, cutoff)
        .join(actuals, monthly_keys, "left")
        .withColumn("forecast", median)
    )
    with_actuals = reconcile_markets(base_forecasts).join(actuals, monthly_keys, "left")
    return _write_forecasts(
        with_actuals.withColumn("baseline", or_zero("year_before")),
        series_keys,
        output_dir,
    )


def reconcile_markets(forecasts: DataFrame) -> DataFrame:
    """Reconcile forecasts per territory and month so that children sum to their parent and none becomes negative.

    The bottom-up pass sets each parent to the mean of its own forecast and the sum of its children. The top-down
    pass then allocates it proportionally among the children.
    """
    keys = ["territory_code", "month_no"]
    wide = pivot_sums(
        forecasts,
        keys,
        {market: col("stopover_code") == market for market in MARKETS},
        "forecast",
    )
    for parent, children in MARKET_PARTS.items():
        children_sum = reduce(add, map(or_zero, children))
        bottom_up = when(children_sum > 0, children_sum)
        wide = wide.withColumn(
            parent, or_zero(coalesce((col(parent) + bottom_up) / 2, parent, bottom_up))
        )
    for parent, children in reversed(MARKET_PARTS.items()):
        children_sum = reduce(add, map(or_zero, children))
        shares = {
            child: coalesce(
                try_divide(or_zero(child), children_sum), lit(1 / len(children))
            )
            for child in children
        }
        wide = wide.withColumns(
            {child: col(parent) * share for child, share in shares.items()}
        )
    return wide.unpivot(keys, list(MARKETS), "stopover_code", "forecast")


def _compute_recent_yoy_changes(
    monthly: DataFrame, keys: Sequence[str], cutoff: int
) -> DataFrame:
    """Return the median year-over-year change of each series over the three months ending at the cutoff."""
    last_quarter = _get_holdout_actuals(monthly, keys, cutoff - 12).where(
        col("month_no") > cutoff - 3
    )
    return last_quarter.groupBy(*keys).agg(
        F.median(col("actual") - col("year_before")).alias("latest_change")
    )


def _get_holdout_actuals(
    monthly: DataFrame, keys: Sequence[str], cutoff: int
) -> DataFrame:
    """Return the ``actual`` and ``year_before`` passenger counts for the twelve months after the cutoff."""
    month = col("month_no")
    target_month = when(month > cutoff, month).otherwise(month + 12).alias("month_no")
    year_filters = {"actual": month > cutoff, "year_before": month <= cutoff}
    return pivot_sums(
        monthly.where(month.between(cutoff - 11, cutoff + 12)),
        [*keys, target_month],
        year_filters,
        "passengers",
    )


def _write_forecasts(
    forecasts: DataFrame, keys: Sequence[str], output_dir: str
) -> DataFrame:
    output_df = forecasts.select(
        *keys,
        month_start(col("month_no")).alias("month_start"),
        "actual",
        "baseline",
        "forecast",
    )
    abs_errors = {
        name: F.abs(col(name) - col("actual")) for name in ("forecast", "baseline")
    }
    total_errors = {
        f"{name}_error": or_zero(F.sum(abs_error))
        for name, abs_error in abs_errors.items()
    }
    write_result = measure(
        output_df,
        lambda df: write_table(df, f"{output_dir}/forecast"),
        months_tested=count("actual"),
        **total_errors,
    )
    write_table(
        create_single_row_df(output_df.sparkSession, write_result.metrics),
        f"{output_dir}/errors",
    )
    log.info("Total absolute errors on held-out months: %s", write_result.metrics)
    return write_result.frame
