"""Predict route closures. A closing route typically loses traffic first and ends its final year early."""

from __future__ import annotations

import logging
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lead,
    least,
    lit,
    percentile_approx,
    sign,
)

from aerotally.functions.periods import year_from_month_number
from aerotally.models.logistic import LogisticModel
from aerotally.operators.lineage import checkpoint, measure
from aerotally.operators.reshape import create_single_row_df
from aerotally.plans.observations import ROUTE_KEY, aggregate_route_totals
from aerotally.session import resolve_output_dir
from aerotally.sources.files import write_table, write_tables
from aerotally.sources.tables import read_table

log = logging.getLogger(__name__)

FEATURES = (
    "size",
    "months",
    "last_month",
    "months_gained",
    "season_extended",
    "growth_1",
    "growth_2",
    "is_new",
)
# Clip each month's log growth to this magnitude so that a single data error cannot dominate the yearly average.
GROWTH_LIMIT = 0.7


def build_route_year_features(active_months: DataFrame) -> DataFrame:
    """Build the ``features`` of each route and year from its months with passengers, up to and including that year.

    Growth compares the same calendar month across years and is relative to the network median, so that neither a
    short season nor a network-wide crisis is mistaken for decline.
    """
    month = col("month_no")

    def lagged_value(value_col: str, order_col: str, offset: int) -> Column:
        return F.max(value_col).over(
            Window.partitionBy(*ROUTE_KEY)
            .orderBy(order_col)
            .rangeBetween(-offset, -offset)
        )

    def clipped_excess_growth(growth_col: str) -> Column:
        excess = col(growth_col) - col(f"usual_{growth_col}")
        return sign(excess) * least(F.abs(excess), lit(GROWTH_LIMIT))

    growth_cols = {
        f"growth_{n}": F.log(
            col("passengers") / lagged_value("passengers", "month_no", 12 * n)
        )
        for n in (1, 2)
    }
    with_growth = checkpoint(active_months.withColumns(growth_cols))
    network_medians = with_growth.groupBy(month).agg(
        *[percentile_approx(name, 0.5).alias(f"usual_{name}") for name in growth_cols]
    )
    # Safe to broadcast: one row per month, 2,400 at most.
    by_route_year = with_growth.join(broadcast(network_medians), "month_no").groupBy(
        *ROUTE_KEY, year_from_month_number(month).alias("traffic_year")
    )
    yearly = by_route_year.agg(
        F.sum("passengers").alias("passengers"),
        count("*").alias("months"),
        F.max(month % 12 + 1).alias("last_month"),
        *[avg(clipped_excess_growth(name)).alias(name) for name in growth_cols],
    )
    derived_cols = {
        "size": F.log(col("passengers") / col("months")),
        "months_gained": col("months") - lagged_value("months", "traffic_year", 1),
        "season_extended": col("last_month")
        - lagged_value("last_month", "traffic_year", 1),
        "growth_2": coalesce("growth_2", "growth_1"),
        "is_new": isnull("growth_1").cast("int"),
    }
    imputed = yearly.withColumns(derived_cols).fillna(0, list(FEATURES))
    return imputed.select(
        *ROUTE_KEY, "traffic_year", "passengers", array(*FEATURES).alias("features")
    )


def fit_closure_model(route_years: DataFrame, before: int) -> LogisticModel:
    """Train on years earlier than ``before``. Fall back to an intercept-only model if either class is missing."""
    next_active_year = lead("traffic_year").over(
        Window.partitionBy(*ROUTE_KEY).orderBy("traffic_year")
    )
    labelled = route_years.withColumn(
        "label", (~next_active_year.eqNullSafe(col("traffic_year") + 1)).cast("double")
    )
    examples = measure(
        labelled.where(col("traffic_year") < before), closed=count_if(col("label") == 1)
    )
    closed_count = examples.metrics["closed"]
    if 0 < closed_count < examples.rows:
        return LogisticModel.fit(examples.frame)
    return LogisticModel(
        math.log((closed_count + 1) / (examples.rows - closed_count + 1)),
        (0.0,) * len(FEATURES),
    )


def predict_route_closure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2023
) -> DataFrame:
    """Predict the probability that each route with passengers in ``year`` has none the following year.

    A logistic regression is trained on earlier years. The following year is used only for the ground-truth
    ``closed`` label. Writes the ``model``, ``predictions`` and ``quality`` (area under the ROC curve) tables.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    monthly = aggregate_route_totals(
        read_table(spark, data_dir, "airport_obs"), "PASSENGERS", "month_no"
    )
    active_months = checkpoint(monthly.where(col("passengers") > 0))
    traffic_year = year_from_month_number(col("month_no"))
    route_years = checkpoint(
        build_route_year_features(active_months.where(traffic_year <= year))
    )
    model = fit_closure_model(route_years, before=year)

    active_next_year = (
        active_months.where(traffic_year == year + 1).groupBy(*ROUTE_KEY).count()
    )
    outcomes = route_years.where(col("traffic_year") == year).join(
        active_next_year, list(ROUTE_KEY), "left"
    )
    probability = model.probability().alias("probability")
    scored = outcomes.select(
        *ROUTE_KEY, "passengers", isnull("count").alias("closed"), probability
    )
    predictions = measure(
        scored,
        lambda df: write_table(df, f"{output_dir}/predictions"),
        closed=count_if("closed"),
    )
    quality = {
        "routes": predictions.rows,
        **predictions.metrics,
        "area_under_roc": float("nan"),
    }
    if 0 < quality["closed"] < quality["routes"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        labelled = predictions.frame.withColumn("label", col("closed").cast("double"))
        quality["area_under_roc"] = evaluator.evaluate(labelled)
    coefficients = {"intercept": model.intercept, **dict(zip(FEATURES, model.weights))}
    write_tables(
        {
            "model": create_single_row_df(spark, coefficients),
            "quality": create_single_row_df(spark, quality),
        },
        output_dir,
    )
    log.info("Closures after %d, held out: %s", year, quality)
    return predictions.frame
