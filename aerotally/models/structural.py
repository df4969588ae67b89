"""A robust structural time series model for monthly data, fitted to every series in parallel.

In log space, each series is a drifting level with occasional shifts, plus trend and seasonal components.
Network-wide shocks are removed first. Noise and level shifts are heavy-tailed, so the fit ignores one-month
outliers but tracks persistent changes. Priors keep the fit well defined for a series of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expm1,
    get,
    greatest,
    lit,
    log1p,
    pandas_udf,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    when,
)

from aerotally.functions.periods import FIRST_YEAR
from aerotally.session import register_pickle_by_value

HORIZON_MONTHS = 12

# Prior standard deviations, in log space.
NOISE_SCALE = 0.08
LEVEL_PRIOR_SCALE = 100.0
ANNUAL_TREND_PRIOR_SCALE = 0.03
HARMONIC_PRIOR_SCALES = (0.4, 0.06)
MONTH_EFFECT_PRIOR_SCALE = 0.02
MONTHLY_DRIFT_SCALE = 0.03

# Degrees of freedom of the Student's t distributions for the noise and the level shifts.
NOISE_DEGREES_OF_FREEDOM = 3
STEP_DEGREES_OF_FREEDOM = 1
IRLS_ITERATIONS = 8
SERIES_PER_BATCH = 128

# Candidate level changepoints, in months before the cutoff. Denser near the cutoff, as recent history matters most.
CHANGEPOINT_LAGS = (2, 4, 6, 9, 12, 15, 18, 24, 30, 36, 48, 60, 84, 120)

PARAMETER_SCHEMA = "level double, trend_per_year double, season array<double>"

register_pickle_by_value(__name__)


def compute_network_growth(
    monthly: DataFrame, keys: Sequence[str], value_col: str
) -> dict[int, float]:
    """Return the median year-over-year log growth across all series, keyed by ``month_no``.

    Collects one value per month to the driver, 2,400 at most.
    """
    prior_year_window = (
        Window.partitionBy(*keys).orderBy("month_no").rangeBetween(-12, -12)
    )
    growth = monthly.select(
        "month_no",
        (log1p(value_col) - log1p(F.max(value_col).over(prior_year_window))).alias(
            "growth"
        ),
    )
    return dict(
        growth.dropna()
        .groupBy("month_no")
        .agg(percentile_approx("growth", 0.5))
        .collect()
    )


def fit_series(
    monthly: DataFrame,
    keys: Sequence[str],
    value_col: str,
    cutoff: int,
    min_recent: int,
) -> DataFrame:
    """Fit each series with values in at least ``min_recent`` of the twelve months up to ``cutoff``.

    Later months are ignored. Returns the keys, the :data:`PARAMETER_SCHEMA` fields as of the cutoff, and the
    ``recent_mean`` of those twelve months.
    """
    history = monthly.where(col("month_no") <= cutoff)
    shocks = _compute_network_shocks(
        compute_network_growth(history, keys, value_col), cutoff
    )

    @pandas_udf(PARAMETER_SCHEMA)
    def fit_udf(lags: pd.Series, values: pd.Series) -> pd.DataFrame:
        length_order = np.argsort(lags.map(len).to_numpy())
        batches = np.split(
            length_order, range(SERIES_PER_BATCH, len(lags), SERIES_PER_BATCH)
        )
        fits = [
            _fit_series_batch(
                lags.iloc[batch], values.iloc[batch], shocks, cutoff
            ).set_index(batch)
            for batch in batches
        ]
        return pd.concat(fits).sort_index()

    lag = (cutoff - col("month_no")).alias("age")
    recent_value = when(lag < 12, col(value_col))
    series = history.groupBy(*keys).agg(
        sort_array(collect_list(struct(lag, value_col))).alias("months"),
        count(recent_value).alias("recent_months"),
        avg(recent_value).alias("recent_mean"),
    )
    fitted = series.where(col("recent_months") >= min_recent).withColumn(
        "fit", fit_udf("months.age", f"months.{value_col}")
    )
    return fitted.select(*keys, "fit.*", "recent_mean")


def predict(model: DataFrame, cutoff: int) -> DataFrame:
    """Add ``month_no`` and a non-negative ``forecast`` for each of the twelve months after the cutoff."""
    month = col("month_no")
    horizon_df = model.withColumn(
        "month_no", explode(sequence(lit(cutoff + 1), lit(cutoff + HORIZON_MONTHS)))
    )
    log_forecast = (
        col("level")
        + col("trend_per_year") * (month - cutoff) / 12
        + get("season", month % 12)
    )
    return horizon_df.withColumn("forecast", greatest(expm1(log_forecast), lit(0.0)))


def _compute_network_shocks(growth: dict[int, float], cutoff: int) -> np.ndarray:
    """Return the network's log offset by lag, relative to the same calendar month in the year up to the cutoff."""
    shocks = np.zeros(max(cutoff - FIRST_YEAR * 12 + 1, 12))
    for lag in range(12, len(shocks)):
        shocks[lag] = shocks[lag - 12] - growth.get(cutoff - lag + 12, 0.0)
    return shocks


def _build_seasonal_basis() -> np.ndarray:
    """Return one row per calendar month: Fourier terms, then month indicators, each scaled by its prior."""
    angle = 2 * np.pi * np.arange(12) / 12
    harmonics = [
        scale * func(order * angle)
        for order, scale in enumerate(HARMONIC_PRIOR_SCALES, 1)
        for func in (np.sin, np.cos)
    ]
    return np.column_stack([*harmonics, MONTH_EFFECT_PRIOR_SCALE * np.eye(12)])


def _fit_series_batch(
    series_lags: pd.Series, series_values: pd.Series, shocks: np.ndarray, cutoff: int
) -> pd.DataFrame:
    """Compute MAP parameter estimates by iteratively reweighted ridge regression. ``season`` starts in January.

    Shorter series are padded with zero-weight months so that the whole batch is solved in one vectorized call.
    """
    lengths = series_lags.map(len).to_numpy()
    observed = np.arange(lengths.max()) < lengths[:, None]
    lags = np.zeros(observed.shape, int)
    log_values = np.zeros((*observed.shape, 1))
    lags[observed] = np.concatenate(series_lags.to_list())
    log_values[observed, 0] = (
        np.log1p(np.concatenate(series_values.to_list())) - shocks[lags[observed]]
    )

    seasonal_basis = _build_seasonal_basis()
    all_lags = np.arange(lags.max() + 1)
    steps = (
        (all_lags[:, None] >= CHANGEPOINT_LAGS)
        * MONTHLY_DRIFT_SCALE
        * np.sqrt(np.diff(CHANGEPOINT_LAGS, prepend=0))
    )
    trend = -all_lags / 12 * ANNUAL_TREND_PRIOR_SCALE
    design = np.column_stack(
        [
            np.full(len(trend), LEVEL_PRIOR_SCALE),
            trend,
            seasonal_basis[(cutoff - all_lags) % 12],
            steps,
        ]
    )[lags]
    num_terms = design.shape[2]
    first_step = num_terms - len(CHANGEPOINT_LAGS)
    weights = np.ones(log_values.shape)
    penalties = np.ones((len(lags), num_terms, 1))
    for _ in range(IRLS_ITERATIONS):
        weighted = (
            design * (weights * observed[:, :, None] / NOISE_SCALE**2)
        ).transpose(0, 2, 1)
        coefs = np.linalg.solve(
            weighted @ design + penalties * np.eye(num_terms), weighted @ log_values
        )
        weights = (NOISE_DEGREES_OF_FREEDOM + 1) / (
            NOISE_DEGREES_OF_FREEDOM
            + ((log_values - design @ coefs) / NOISE_SCALE) ** 2
        )
        penalties[:, first_step:] = (STEP_DEGREES_OF_FREEDOM + 1) / (
            STEP_DEGREES_OF_FREEDOM + coefs[:, first_step:] ** 2
        )
    level = coefs[:, 0, 0] * LEVEL_PRIOR_SCALE
    trend_per_year = coefs[:, 1, 0] * ANNUAL_TREND_PRIOR_SCALE
    season = list(coefs[:, 2:first_step, 0] @ seasonal_basis.T)
    return pd.DataFrame(
        {"level": level, "trend_per_year": trend_per_year, "season": season}
    )
