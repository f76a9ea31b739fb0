"""Forecasts of the monthly median price for the city, each borough and each neighborhood.

One year of monthly data is too short for a seasonal model, so Holt's linear trend method is used
and evaluated against naive and mean baselines on held-out months.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    sequence,
    when,
)

from deedbook.functions.features import month_start
from deedbook.operators import forecasting
from deedbook.operators.quantiles import Quantile, median
from deedbook.plans.market import GRAIN_KEYS, aggregate_all_grains

TRAINING_MONTHS = 9


def build_price_series(market: DataFrame, n_train: int = TRAINING_MONTHS) -> DataFrame:
    """Build monthly median price series with a train/test split.

    The first ``n_train`` months with sales in each series form its training set.
    """
    sales = market.withColumn("period", month_start("sale_date"))
    monthly_df = aggregate_all_grains(sales, ["period"], price=median("sale_price"))
    return forecasting.split_train_test(
        monthly_df, GRAIN_KEYS, "period", "price", n_train
    )


def _explode_test_months(series_df: DataFrame) -> DataFrame:
    return series_df.select("*", inline("test")).withColumns(
        {
            "naive_forecast": forecasting.naive_forecast(),
            "mean_forecast": forecasting.mean_forecast(),
        }
    )


def compute_baseline_forecasts(
    market: DataFrame, n_train: int = TRAINING_MONTHS
) -> DataFrame:
    """Forecast each test month using the last training value (naive) and the training mean."""
    return _explode_test_months(build_price_series(market, n_train)).drop(
        "train", "test"
    )


def compute_all_forecasts(
    market: DataFrame, n_train: int = TRAINING_MONTHS
) -> DataFrame:
    """Return the Holt ``forecast``, fitted parameters and both baselines for each test month."""
    fitted_df = forecasting.fit_holt(build_price_series(market, n_train))
    return _explode_test_months(fitted_df).select(
        *GRAIN_KEYS,
        "period",
        "horizon",
        "actual",
        forecasting.holt_forecast(col("horizon")).alias("forecast"),
        "alpha",
        "beta",
        "level0",
        "trend0",
        "sse",
        "naive_forecast",
        "mean_forecast",
    )


def compute_holt_forecasts(
    market: DataFrame, n_train: int = TRAINING_MONTHS
) -> DataFrame:
    """Return the Holt forecast for each test month, with the fitted parameters of its series."""
    return compute_all_forecasts(market, n_train).drop(
        "naive_forecast", "mean_forecast"
    )


def backtest(forecasts_df: DataFrame) -> DataFrame:
    """Score the three methods from :func:`compute_all_forecasts` and pick the best per series."""
    methods = {"naive": "naive_forecast", "mean": "mean_forecast", "holt": "forecast"}
    return forecasting.backtest(
        forecasts_df, GRAIN_KEYS, {m: col(c) for m, c in methods.items()}
    )


def forecast_future_prices(
    market: DataFrame, n_ahead: int = 3, min_trend_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Forecast the next ``n_ahead`` months of each series by fitting Holt to its full history.

    The trend is fitted on log price so forecasts stay positive, and calendar spacing is preserved
    across months without sales. ``n_months`` and ``n_sales`` give the sample size of each forecast.
    Series with fewer than ``min_trend_months`` observations are too short for a reliable trend and
    fall back to their geometric mean. Prices vary far more within a month than between months, so
    each forecast includes an interquartile band expected to contain half the sales, based on the
    average ratio of each quartile to the median.
    """
    sales = market.withColumn("period", month_start("sale_date"))
    quartiles = {
        "p25": Quantile("sale_price", 0.25),
        "p75": Quantile("sale_price", 0.75),
    }
    monthly_df = aggregate_all_grains(
        sales, ["period"], price=median("sale_price"), volume=count("*"), **quartiles
    )
    series_df = forecasting.build_monthly_series(
        monthly_df.withColumn("log_price", log("price")),
        GRAIN_KEYS,
        "period",
        "log_price",
        last_period=F.max("period"),
        typical=avg("log_price"),
        n_months=count("*"),
        n_sales=F.sum("volume"),
        **{f"{name}_ratio": avg(col(name) / col("price")) for name in quartiles},
    )
    is_short_series = col("n_months") < max(2, min_trend_months)
    train_values = when(is_short_series, array("typical", "typical")).otherwise(
        col("train")
    )
    forecast = exp(forecasting.holt_forecast(col("horizon")))
    return (
        forecasting.fit_holt(series_df.withColumn("train", train_values))
        .withColumn("horizon", explode(sequence(lit(1), lit(n_ahead))))
        .select(
            *GRAIN_KEYS,
            add_months("last_period", col("horizon")).alias("period"),
            "horizon",
            forecast.alias("forecast"),
            (forecast * col("p25_ratio")).alias("band_low"),
            (forecast * col("p75_ratio")).alias("band_high"),
            "n_months",
            "n_sales",
        )
    )
