import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from aerotally.models.closures import predict_route_closure
from aerotally.models.forecasts import (
    forecast_coherent_totals,
    forecast_route_passengers,
)
from aerotally.models.name_matcher import (
    predict_out_of_fold,
    learn_airport_name_matcher,
)
from aerotally.models.seasons import cluster_route_seasonality, fit_trend_and_season
from tests.support import query_rows, sort_records, make_observation, rows, run_sql

ROUTE_MONTH_KEY = ("base_code", "stopover_code", "month_start")


def make_monthly_series(value_fn, months, **overrides):
    """Build one observation per month index, where 0 is January 2021."""
    return [
        make_observation(
            int(value_fn(month)),
            f"{month % 12 + 1:02}/{2021 + month // 12}",
            **overrides,
        )
        for month in months
    ]


def seasonal(month):
    return 1000 * math.exp(0.3 * math.sin(month * math.pi / 6))


def perturb_future_data(data, data_dir, table, last_month):
    """Copy only the table's passenger rows, perturbing annual values and all values after ``last_month``."""
    is_future = f"coalesce(try_strptime(time_period, '%m/%Y') > '{last_month}', true)"
    perturbed_sql = f"SELECT * REPLACE (if({is_future}, obs_value % 2, obs_value) AS obs_value) FROM {table}"
    return data(
        **{
            table: run_sql(
                data_dir, f"{perturbed_sql} WHERE measure_code = 'PASSENGERS'"
            ).to_pylist()
        }
    )


def test_trend_and_season_fit_matches_numpy_least_squares(spark, data, out):
    months = np.array([month for month in range(50) if month % 12 != 4 and month % 7])
    amounts = np.random.default_rng(0).integers(0, 1000, 50)
    noiseless_series = make_monthly_series(
        lambda month: 4_000_000_000 + 7 * month + 1000 * (month % 12),
        range(24),
        stopover="GB_LINE",
    )
    observations = (
        make_monthly_series(amounts.__getitem__, months)
        + noiseless_series
        + make_monthly_series(seasonal, range(23), stopover="GB_SHORT")
    )
    design_matrix = np.column_stack(
        [months, months[:, None] % 12 == np.unique(months % 12)]
    )
    coefficients, (squared_error,), *_ = np.linalg.lstsq(
        design_matrix.astype(float), amounts[months]
    )
    noisy_fit, noiseless_fit = rows(
        fit_trend_and_season(spark, data(airport_obs=observations), out)
    )
    assert noisy_fit[2:] == pytest.approx(
        (len(months), 12 * coefficients[0], math.sqrt(squared_error / len(months)))
    )
    assert noiseless_fit[2:] == (24, pytest.approx(84), 0)
    (intercepts,) = (
        spark.read.parquet(f"{out}/coefficients")
        .where("rmse = 0")
        .select("constants")
        .first()
    )
    assert intercepts == pytest.approx(
        [4_000_000_000 + 1000 * month for month in range(12)], abs=1e-3
    )


def test_forecast_ignores_outlier_and_tracks_level_shift(spark, data):
    stable_series = [
        row
        for i in range(3)
        for row in make_monthly_series(seasonal, range(55), stopover=f"GB_EVEN{i}")
    ]
    outlier_series = make_monthly_series(
        lambda month: seasonal(month) * (5 if month == 38 else 1), range(55)
    )
    level_shift_series = make_monthly_series(
        lambda month: seasonal(month) * (0.5 if month >= 37 else 1),
        range(55),
        stopover="GB_HALF",
    )
    result_pdf = forecast_route_passengers(
        spark, data(airport_obs=stable_series + outlier_series + level_shift_series)
    ).toPandas()
    assert len(result_pdf) == 60
    assert result_pdf.forecast.to_numpy() == pytest.approx(
        result_pdf.actual.to_numpy(), rel=0.08
    )


def test_route_forecasts_beat_baseline_without_data_leakage(
    spark, sample_data, data, out
):
    result_df = forecast_route_passengers(spark, sample_data, out)
    expected_sql = """
        WITH ahead AS (
            SELECT base_code, stopover_code, avg(passengers) AS usual,
                   unnest(generate_series(DATE '2024-08-01', DATE '2025-07-01', INTERVAL 1 MONTH))::DATE AS month_start
            FROM passenger_months WHERE passenger_months.month_start BETWEEN '2023-08-01' AND '2024-07-01'
            GROUP BY base_code, stopover_code HAVING count(*) >= 6
        ), shifted AS (
            SELECT base_code, stopover_code, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, passengers AS earlier
            FROM passenger_months
        )
        SELECT base_code, stopover_code, month_start, passengers, coalesce(earlier, usual)
        FROM ahead NATURAL LEFT JOIN passenger_months NATURAL LEFT JOIN shifted"""
    actual = rows(result_df, *ROUTE_MONTH_KEY, "actual", "baseline")
    expected = sort_records(query_rows(sample_data, expected_sql))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx([row[-1] for row in expected])
    metrics = spark.read.parquet(f"{out}/errors").first()
    assert (
        metrics.months_tested >= 500 and metrics.forecast_error < metrics.baseline_error
    )
    perturbed_df = forecast_route_passengers(
        spark, perturb_future_data(data, sample_data, "airport_obs", "2024-07-01")
    )
    assert rows(perturbed_df, *ROUTE_MONTH_KEY, "forecast") == rows(
        result_df, *ROUTE_MONTH_KEY, "forecast"
    )


@pytest.mark.parametrize("year", [2018, 2023, 2024])
def test_market_forecasts_are_coherent_and_comparable_to_baseline(
    spark, large_data, year
):
    result_pdf = forecast_coherent_totals(
        spark, large_data, last_month=date(year, 7, 1)
    ).toPandas()
    wide_pdf = result_pdf.pivot(
        index=["territory_code", "month_start"],
        columns="stopover_code",
        values="forecast",
    )
    assert (wide_pdf >= 0).all(axis=None) and len(
        wide_pdf
    ) == 12 * result_pdf.territory_code.nunique()
    assert np.allclose(wide_pdf.TOTAL, wide_pdf.ES + wide_pdf.FOREIGN) and np.allclose(
        wide_pdf.ES, wide_pdf.ES70 + wide_pdf.ES_XES70
    )
    assert (result_pdf.forecast - result_pdf.actual).abs().sum() <= 1.1 * (
        result_pdf.baseline - result_pdf.actual
    ).abs().sum()


def test_market_forecasts_have_no_data_leakage(spark, sample_data, data):
    columns = ("territory_code", "stopover_code", "month_start", "forecast")
    perturbed_df = forecast_coherent_totals(
        spark, perturb_future_data(data, sample_data, "territory_obs", "2024-07-01")
    )
    assert rows(perturbed_df, *columns) == rows(
        forecast_coherent_totals(spark, sample_data), *columns
    )


def test_territory_with_one_market_gets_forecasts_for_all_markets(spark, data):
    observations = [
        make_observation(8, stopover="TOTAL"),
        make_observation(8, base="ES705", stopover="DE"),
    ]
    result_df = forecast_coherent_totals(spark, data(territory_obs=observations))
    assert result_df.count() == 120
    january_df = result_df.where(
        "month_start = '2025-01-01' AND territory_code = 'ES_AAAA'"
    )
    expected = {"TOTAL": 8, "ES": 4, "FOREIGN": 4, "ES70": 2, "ES_XES70": 2}
    assert dict(rows(january_df, "stopover_code", "forecast")) == pytest.approx(
        expected, abs=0.01
    )


def test_clusters_are_compact_and_converged(spark, sample_data, out):
    result_pdf = cluster_route_seasonality(spark, sample_data, out).toPandas()
    routes_sql = "SELECT base_code, stopover_code FROM passenger_months GROUP BY ALL"
    assert len(result_pdf) == len(
        query_rows(
            sample_data, f"{routes_sql} HAVING count(*) >= 12 AND sum(passengers) > 0"
        )
    )
    profiles = np.stack(result_pdf.profile)
    centroids = np.array(
        [
            centroid
            for _, centroid in rows(
                spark.read.parquet(f"{out}/clusters"), "cluster_no", "mean_profile"
            )
        ]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(profiles.sum(axis=1), 1)
    assert (distances.argmin(axis=1) == result_pdf.cluster_no).mean() >= 0.95
    assert ((profiles - centroids[result_pdf.cluster_no]) ** 2).sum() <= 0.55 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("other_shapes", [0, 1, 4])
def test_distinct_profiles_get_own_cluster_when_count_is_at_most_k(
    spark, data, other_shapes
):
    amounts = np.array([int(seasonal(month)) for month in range(12)])
    observations = make_monthly_series(amounts.__getitem__, range(12))
    observations += make_monthly_series(
        np.tile(amounts, 2).__getitem__, range(24), stopover="DE_TWIN"
    )
    for shift in range(1, other_shapes + 1):
        observations += make_monthly_series(
            np.roll(amounts, shift).__getitem__, range(12), stopover=f"GB_LATE{shift}"
        )
    first_route, same_profile_route, *other_routes = rows(
        cluster_route_seasonality(spark, data(airport_obs=observations))
    )
    assert first_route[2] == pytest.approx(amounts / amounts.sum())
    assert first_route[2:] == same_profile_route[2:]
    assert (
        len({route[-1] for route in [first_route, *other_routes]}) == 1 + other_shapes
    )


def test_closure_model_meets_auc_threshold_on_held_out_year(spark, large_data, out):
    result_df = predict_route_closure(spark, large_data, out)
    expected_sql = """
        SELECT base_code, stopover_code, max(passengers) FILTER (traffic_year = 2023), max(traffic_year) = 2023
        FROM passenger_years WHERE traffic_year IN (2023, 2024) AND passengers > 0
        GROUP BY base_code, stopover_code HAVING min(traffic_year) = 2023"""
    assert rows(result_df.drop("probability")) == sort_records(
        query_rows(large_data, expected_sql)
    )
    scored_pdf = result_df.toPandas()
    closed_scores, open_scores = (
        scored_pdf.probability[scored_pdf.closed == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(closed_scores[:, None] - open_scores).mean() + 1) / 2
    assert auc >= 0.8
    assert spark.read.parquet(f"{out}/quality").first().area_under_roc == pytest.approx(
        auc
    )


def test_closure_probabilities_have_no_data_leakage(spark, sample_data, data):
    predictions = [
        rows(
            predict_route_closure(spark, input_dir),
            "base_code",
            "stopover_code",
            "probability",
        )
        for input_dir in (
            perturb_future_data(data, sample_data, "airport_obs", cutoff)
            for cutoff in ("2023-12-01", "2099-12-01")
        )
    ]
    assert [row[2] for row in predictions[0]] == pytest.approx(
        [row[2] for row in predictions[1]]
    )


def test_closure_model_handles_training_data_without_closures(spark, data):
    result_df = predict_route_closure(
        spark, data(airport_obs=make_monthly_series(seasonal, range(36)))
    )
    assert rows(result_df, "closed", "probability") == [(True, pytest.approx(1 / 4))]


def test_name_matcher_finds_held_out_matches(spark, large_data, out):
    result_df = learn_airport_name_matcher(spark, large_data, out)
    named_airports_sql = (
        "SELECT airport_code, gazetteer_id FROM airports WHERE airport_name IS NOT NULL"
    )
    assert rows(result_df, "airport_code", "known_id") == sort_records(
        query_rows(large_data, named_airports_sql)
    )
    matches_pdf = result_df.toPandas()
    accuracy = (
        matches_pdf.known_id == matches_pdf.predicted_id
    ).sum() / matches_pdf.known_id.count()
    assert accuracy >= 0.93
    assert spark.read.parquet(f"{out}/accuracy").first().accuracy == pytest.approx(
        accuracy
    )
    assert (
        matches_pdf.confidence.between(0, 1) == matches_pdf.predicted_id.notna()
    ).all()
    assert (
        spark.read.parquet(f"{out}/proposals").count()
        == matches_pdf[matches_pdf.known_id.isna()].predicted_id.count()
        > 0
    )


def test_name_matcher_handles_extra_tokens_typos_and_long_names(spark, data):
    long_name = "".join(random.Random(1).choices("abcdefghij", k=40_000))
    gazetteer_names = [
        "Santa Marta Norte",
        "Duna",
        long_name,
        *[f"Santa Marta Norte {town} Field Two" for town in "ABCDEFG"],
    ]
    labels = [
        "Santa Marta Norte II Airport",
        "Dune Airport",
        long_name.replace("abc", "abd", 1),
    ]
    input_dir = data(
        airport_obs=[
            make_observation(1, stopover=f"DE_XXX{i}", stopover_en=name)
            for i, name in enumerate(labels)
        ],
        gazetteer=[
            {"gazetteer_id": i, "airport_name": name, "iso_country": "DE"}
            for i, name in enumerate(gazetteer_names)
        ],
    )
    matches = rows(
        learn_airport_name_matcher(spark, input_dir), "airport_code", "predicted_id"
    )
    assert matches == [(f"DE_XXX{i}", i) for i in range(3)]


def test_out_of_fold_predictions_have_no_label_leakage(spark):
    def predict_confidences(flip_labels):
        pairs = [
            (n, n % 3, float((n > 15) != (flip_labels and n % 3 == 0)), [n / 30])
            for n in range(30)
        ]
        pairs_df = spark.createDataFrame(
            pairs, "pair int, fold int, label double, features array<double>"
        )
        return pd.Series(
            dict(rows(predict_out_of_fold(pairs_df), "pair", "confidence"))
        )

    changed = (predict_confidences(False) - predict_confidences(True)).abs() > 1e-6
    assert not changed[::3].any() and changed.any()
