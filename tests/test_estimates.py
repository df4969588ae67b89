"""Compare approximate aggregations with exact results from DuckDB."""

import numpy as np
import pytest

from aerotally.analytics.estimates import (
    approx_distinct_routes,
    approx_heavy_markets,
    approx_route_traffic_quantiles,
)
from tests.support import query_rows, rows


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_routes(spark, data_dir):
    exact_sql = """
        SELECT service_code, traffic_year, count(*), count(DISTINCT (base_code, stopover_code)),
               count(DISTINCT stopover_code)
        FROM airport_rows
        WHERE month_start IS NOT NULL AND between_airports AND obs_value > 0
          AND measure_code = 'OPERATIONS' AND movement_code = 'TOTAL'
        GROUP BY service_code, ROLLUP (traffic_year)"""
    expected = {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2)
        for row in query_rows(data_dir, exact_sql)
    }
    assert {
        row[:3]: row[3:] for row in rows(approx_distinct_routes(spark, data_dir))
    } == expected


def test_approx_route_traffic_quantiles(spark, data_dir):
    exact_sql = """
        SELECT measure_code, traffic_year, count(*), list(amount)
        FROM (SELECT base_code, stopover_code, measure_code, traffic_year, month_start, sum(obs_value)::BIGINT AS amount
              FROM route_rows GROUP BY ALL)
        GROUP BY ALL"""
    amounts_by_group = {
        row[:3]: np.array(row[3]) for row in query_rows(data_dir, exact_sql)
    }
    estimates = {
        row[:3]: row[3:]
        for row in rows(approx_route_traffic_quantiles(spark, data_dir))
    }
    assert estimates.keys() == amounts_by_group.keys()
    for group, amounts in amounts_by_group.items():
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates[group]):
            assert estimate in amounts
            assert (
                (amounts < estimate).mean() - 0.005
                <= quantile
                <= (amounts <= estimate).mean() + 0.005
            )


def test_approx_heavy_markets(spark, data_dir):
    exact_sql = "SELECT base_code, left(stopover_code, 2), sum(passengers)::BIGINT FROM passenger_years GROUP BY ALL"
    expected = {row[:2]: row[2] for row in query_rows(data_dir, exact_sql)}
    total = sum(expected.values())
    estimates = {row[:2]: row[2] for row in rows(approx_heavy_markets(spark, data_dir))}
    assert {
        market for market, amount in expected.items() if amount >= 0.002 * total
    } <= estimates.keys()
    assert all(expected[market] >= 0.001 * total for market in estimates)
    assert all(
        abs(expected[market] - amount) <= 0.0005 * total
        for market, amount in estimates.items()
    )
