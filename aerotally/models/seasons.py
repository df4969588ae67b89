"""Trend estimation and seasonality clustering for routes."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, sqrt, try_divide, when

from aerotally.functions.amounts import or_zero, sum_where
from aerotally.functions.periods import month_start
from aerotally.operators.lineage import checkpoint, measure
from aerotally.plans.observations import ROUTE_KEY, aggregate_route_totals
from aerotally.session import resolve_output_dir, run_concurrently
from aerotally.sources.files import write_table
from aerotally.sources.tables import read_table

MIN_TREND_MONTHS = 24
MIN_PROFILE_MONTHS = 12
EPSILON = 1e-6
KMEANS_RESTARTS = 3
KMEANS_ITERATIONS = 100


def _load_monthly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = aggregate_route_totals(
        read_table(spark, data_dir, "airport_obs"), "PASSENGERS", "month_no"
    )
    return monthly.withColumn("calendar_month", col("month_no") % 12)


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) > EPSILON, value).otherwise(0.0)


def fit_trend_and_season(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each route's passengers by least squares, with one intercept per calendar month plus a linear trend.

    Demeaning both variables by calendar month removes the intercepts, so the slope has a closed form and the
    fit needs only per-route window functions. Writes ``coefficients``, where ``constants`` holds the twelve
    intercepts at ``first_month`` (null for a calendar month with no observations).
    """
    route_window = Window.partitionBy(*ROUTE_KEY)
    month_window = Window.partitionBy(*ROUTE_KEY, "calendar_month")
    time, passengers, x, y, slope = map(col, ("time", "passengers", "x", "y", "slope"))
    fitted = (
        _load_monthly_passengers(spark, data_dir)
        .withColumns(
            {
                "months": count("*").over(route_window),
                "time": col("month_no") - F.min("month_no").over(route_window),
            }
        )
        .where(col("months") >= MIN_TREND_MONTHS)
        .withColumns(
            {
                "x": time - avg(time).over(month_window),
                "y": passengers - avg(passengers).over(month_window),
            }
        )
        .withColumn(
            "slope", F.sum(x * y).over(route_window) / F.sum(x * x).over(route_window)
        )
    )
    intercepts = [
        avg(when(col("calendar_month") == month, passengers - slope * time))
        for month in range(12)
    ]
    coefficients = fitted.groupBy(*ROUTE_KEY).agg(
        count("*").alias("months_used"),
        _snap_to_zero(12 * F.max(slope)).alias("trend_per_year"),
        _snap_to_zero(sqrt(avg(F.pow(y - slope * x, 2)))).alias("rmse"),
        month_start(F.min("month_no")).alias("first_month"),
        array(*intercepts).alias("constants"),
    )
    return write_table(
        coefficients, f"{resolve_output_dir(spark, out_dir)}/coefficients"
    ).drop("first_month", "constants")


def cluster_route_seasonality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster routes by seasonal profile, for example into winter, summer and year-round routes.

    A route's ``profile`` is each calendar month's share of its passengers. The lowest-cost model from several
    k-means restarts is used. Writes ``clusters`` with each cluster's size and mean profile.
    """
    total = F.sum("passengers")
    month_totals = [
        or_zero(sum_where(col("calendar_month") == month, "passengers"))
        for month in range(12)
    ]
    routes = (
        _load_monthly_passengers(spark, data_dir)
        .groupBy(*ROUTE_KEY)
        .agg(
            array(
                *[
                    or_zero(try_divide(month_total, total))
                    for month_total in month_totals
                ]
            ).alias("profile"),
            ((count("*") >= MIN_PROFILE_MONTHS) & (total > 0)).alias("covered"),
        )
    )
    profiles = checkpoint(routes.where("covered").drop("covered"))
    distinct_profiles = measure(profiles.groupBy("profile").count())
    assignments = profiles.withColumn("cluster_no", lit(0))
    if (k := min(clusters, distinct_profiles.rows)) > 1:
        # KMeans fails if initialization finds fewer than k distinct centres, so allow one init step per centre.
        kmeans = KMeans(
            featuresCol="profile",
            predictionCol="cluster_no",
            weightCol="count",
            k=k,
            initSteps=k,
        )
        estimators = [
            kmeans.copy().setSeed(seed).setMaxIter(KMEANS_ITERATIONS)
            for seed in range(KMEANS_RESTARTS)
        ]
        models = run_concurrently(
            spark,
            *[
                partial(estimator.fit, distinct_profiles.frame)
                for estimator in estimators
            ],
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)
    mean_profile = array(*[avg(col("profile")[month]) for month in range(12)])
    summary = assignments.groupBy("cluster_no").agg(
        count("*").alias("routes"), mean_profile.alias("mean_profile")
    )
    write_table(summary, f"{resolve_output_dir(spark, out_dir)}/clusters")
    return assignments
