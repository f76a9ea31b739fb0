"""Test Holt forecasting and backtesting, with a reference implementation of the recurrence."""

from datetime import date, datetime
from itertools import product

import numpy as np
import pytest

from deedbook.plans import forecasts
from tests.builders import market, values


def run_holt_smoothing(train, alpha, beta, level, trend):
    errors = []
    for value in train:
        errors.append(value - level - trend)
        next_level = alpha * value + (1 - alpha) * (level + trend)
        level, trend = next_level, beta * (next_level - level) + (1 - beta) * trend
    return np.array(errors), level, trend


def grid_search_min_error(train):
    min_sse = np.inf
    for smoothing_params in product(np.arange(11) / 10, repeat=2):
        zero_state_errors = run_holt_smoothing(train, *smoothing_params, 0, 0)[0]
        unit_state_errors = [
            run_holt_smoothing(np.zeros(len(train)), *smoothing_params, *unit_state)[0]
            for unit_state in np.eye(2)
        ]
        initial_state = np.linalg.lstsq(
            np.transpose(unit_state_errors), -zero_state_errors
        )[0]
        min_sse = min(
            min_sse,
            np.square(
                run_holt_smoothing(train, *smoothing_params, *initial_state)[0]
            ).sum(),
        )
    return min_sse


def build_monthly_sales(prices, **location):
    sale_dates = (datetime(2021 + n // 12, n % 12 + 1, 9) for n in range(len(prices)))
    return [
        {"sale_price": price, "sale_date": sale_date} | location
        for price, sale_date in zip(prices, sale_dates)
    ]


def test_linear_trend_is_extrapolated_despite_missing_month(spark):
    prices = [1000.0 * n for n in range(1, 13)]
    sales = build_monthly_sales([*prices[:4], None, *prices[4:]], borough_name=None)
    forecast_df = forecasts.compute_holt_forecasts(
        market(spark, [*sales, {"sale_date": None}])
    )
    assert values(forecast_df, "grain", "horizon") == [
        ("city", 1),
        ("city", 2),
        ("city", 3),
    ]
    assert values(forecast_df, "forecast") == pytest.approx([10_000, 11_000, 12_000])


def test_backtest_excludes_short_series_and_breaks_ties_by_simplest_method(spark):
    sales = build_monthly_sales([333.3] * 10) + build_monthly_sales(
        [333.3] * 9, neighborhood="SHORT"
    )
    backtest_df = forecasts.backtest(
        forecasts.compute_all_forecasts(market(spark, sales))
    )
    assert values(backtest_df, "neighborhood", "n_test", "best_method") == [
        ("ALL", 1, "naive"),
        ("ALL", 1, "naive"),
        ("ELM PARK", 1, "naive"),
    ]


def test_future_forecast_uses_full_history_and_typical_price_band(spark):
    prices = [1000.0 * 2**n for n in range(11)]
    sales = [{"sale_date": None}, {"sale_price": None}, *build_monthly_sales([5.0])]
    for factor in (0.5, 1, 2):
        sales += build_monthly_sales(
            [factor * price for price in prices], borough_name=None
        )

    forecast_df = forecasts.forecast_future_prices(market(spark, sales), n_ahead=2)

    assert values(forecast_df, "period", "n_months", "n_sales") == [
        (date(2021, 12, 1), 11, 33),
        (date(2022, 1, 1), 11, 33),
    ]
    assert values(forecast_df, "band_low", "forecast", "band_high") == [
        pytest.approx((1_536_000, 2_048_000, 3_072_000)),
        pytest.approx((3_072_000, 4_096_000, 6_144_000)),
    ]


def test_declining_series_forecast_stays_positive_and_accounts_for_missing_months(
    spark,
):
    halving_prices = [25_600.0, 12_800.0, None, None, 1_600.0, None, 400.0, 200.0]
    sales = market(spark, build_monthly_sales(halving_prices, borough_name=None))
    forecast_df = forecasts.forecast_future_prices(sales, min_trend_months=5)
    assert values(forecast_df, "forecast", by="horizon") == pytest.approx([100, 50, 25])
    assert set(values(forecast_df, "n_months")) == {5}


def test_short_series_forecast_falls_back_to_geometric_mean(spark):
    sales = build_monthly_sales([1000.0, 100_000.0]) + build_monthly_sales(
        [700.0], neighborhood="ONCE"
    )
    forecast_df = forecasts.forecast_future_prices(market(spark, sales)).filter(
        "grain = 'neighborhood'"
    )
    assert values(forecast_df, "forecast") == pytest.approx([700] * 3 + [10_000] * 3)
