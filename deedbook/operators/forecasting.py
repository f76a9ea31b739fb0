"""Forecasting and backtesting for many short time series in parallel.

Each series is stored as one row of array columns. Series length is bounded by the calendar, while
the number of series grows with the data, so Spark parallelises across series.
"""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    element_at,
    expr,
    lit,
    map_from_entries,
    pandas_udf,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from deedbook.functions.numeric import first_match
from deedbook.operators.quantiles import aggregate

# Number of grid search steps from 0 to 1 for each of Holt's two smoothing parameters.
SMOOTHING_STEPS = 20

_HOLT_FIELDS = ("alpha", "beta", "level0", "trend0", "level", "trend", "sse")

# Number of observations fitted per batch of equal-length series.
_BLOCK_SIZE = 256


def split_train_test(
    df: DataFrame, keys: Sequence[str], period: str, value: str, n_train: int
) -> DataFrame:
    """Split each series into ``train`` (the first ``n_train`` values) and ``test`` (the rest).

    Each test entry has a ``period``, a 1-based ``horizon`` and the ``actual`` value. Series with
    no test observations are dropped.
    """
    point = struct(col(period).alias("period"), col(value).alias("actual"))
    series_df = df.groupBy(*keys).agg(sort_array(collect_list(point)).alias("points"))
    test = transform(
        F.slice("points", n_train + 1, size("points")),
        lambda test_point, index: struct(
            test_point["period"].alias("period"),
            (index + 1).alias("horizon"),
            test_point["actual"].alias("actual"),
        ),
    )
    return series_df.where(size("points") > n_train).select(
        *keys, F.slice("points.actual", 1, n_train).alias("train"), test.alias("test")
    )


def build_monthly_series(
    df: DataFrame, keys: Sequence[str], month: str, value: str, **metrics: Column
) -> DataFrame:
    """Build a monthly ``train`` array per series, null for missing months, plus ``metrics``."""
    values_by_month = map_from_entries(collect_list(struct(month, value)))
    months = sequence(F.min(month), F.max(month), expr("INTERVAL 1 MONTH"))
    series_df = aggregate(
        df, keys, _by_month=values_by_month, _months=months, **metrics
    )
    train = transform("_months", lambda month_key: col("_by_month")[month_key])
    return series_df.select(*keys, train.alias("train"), *metrics)


def _array_mean(values: Column) -> Column:
    return F.aggregate(values, lit(0.0), lambda acc, value: acc + value) / size(values)


def naive_forecast() -> Column:
    """Return a flat forecast equal to the last training value."""
    return element_at("train", -1)


def mean_forecast() -> Column:
    """Return a flat forecast equal to the mean of the training values."""
    return _array_mean(col("train"))


def holt_forecast(horizon: Column) -> Column:
    """Return the forecast at ``horizon`` for a series fitted by :func:`fit_holt`."""
    return col("level") + horizon * col("trend")


def fit_holt(series_df: DataFrame, steps: int = SMOOTHING_STEPS) -> DataFrame:
    """Fit Holt's linear trend to each ``train`` array by minimising squared one-step error.

    Adds the smoothing parameters ``alpha`` and ``beta``, the initial states ``level0`` and
    ``trend0``, the final ``level`` and ``trend``, and ``sse``. Ties resolve to the smallest
    parameters. A series needs at least two values; the trend is extrapolated across nulls.
    """
    alphas, betas = np.transpose(list(product(np.arange(steps + 1) / steps, repeat=2)))

    def fit_batch(values: np.ndarray) -> np.ndarray:
        # For fixed parameters the recursion is linear in the two initial states and the series.
        # Run it on these three components separately, vectorised over all series and parameters,
        # then solve for the initial states.
        level, trend, observed = np.eye(3)[:, :, None, None] + np.zeros(
            (len(values), len(alphas))
        )
        errors = []
        for value in values.T:
            errors.append(np.nan_to_num(observed * value[:, None] - level - trend))
            level = level + trend + alphas * errors[-1]
            trend = trend + alphas * betas * errors[-1]
        gram = np.einsum("tisw,tjsw->swij", errors, errors)
        init_states = np.linalg.solve(gram[..., :2, :2], -gram[..., :2, 2:])[..., 0]
        coefs = np.stack(
            [init_states[..., 0], init_states[..., 1], np.ones(init_states.shape[:2])]
        )
        sse = np.square(np.einsum("tisw,isw->tsw", errors, coefs)).sum(axis=0)
        # Compare with a tolerance so that floating-point noise does not break ties arbitrarily.
        sse_threshold = sse.min(axis=1) * (1 + 1e-9) + 1e-20 * np.nansum(
            values**2, axis=1
        )
        best_index = (sse <= sse_threshold[:, None]).argmax(axis=1)
        fields = (
            alphas,
            betas,
            *coefs[:2],
            (level * coefs).sum(axis=0),
            (trend * coefs).sum(axis=0),
            sse,
        )
        return np.stack(np.broadcast_arrays(*fields), axis=2)[
            np.arange(len(values)), best_index
        ]

    @pandas_udf(", ".join(f"{name} double" for name in _HOLT_FIELDS))
    def fit_holt_udf(train_arrays: pd.Series) -> pd.DataFrame:
        fitted = np.empty((len(train_arrays), len(_HOLT_FIELDS)))
        for length, indices in train_arrays.groupby(
            train_arrays.map(len)
        ).indices.items():
            for batch in np.array_split(
                indices, -(-len(indices) // max(1, _BLOCK_SIZE // length))
            ):
                fitted[batch] = fit_batch(
                    np.array(train_arrays.iloc[batch].tolist(), dtype=float)
                )
        return pd.DataFrame(fitted, columns=_HOLT_FIELDS)

    return series_df.withColumn("_fit", fit_holt_udf("train")).select(
        *series_df.columns, "_fit.*"
    )


def backtest(
    forecasts_df: DataFrame, keys: Sequence[str], methods: Mapping[str, Column]
) -> DataFrame:
    """Compute each method's mean absolute percentage error (MAPE) and the best method per series.

    ``forecasts_df`` has one row per test period with its ``actual`` value. Ties resolve to the
    method listed first.
    """
    actual = col("actual")
    errors_df = forecasts_df.groupBy(*keys).agg(
        count("*").cast("int").alias("n_test"),
        *(
            (100 * avg(F.abs(try_divide(actual - forecast, actual)))).alias(
                f"{name}_mape"
            )
            for name, forecast in methods.items()
        ),
    )
    min_mape = array_min(array(*(f"{name}_mape" for name in methods)))
    best_method = first_match(
        (col(f"{name}_mape") == min_mape, name) for name in methods
    )
    return errors_df.withColumn("best_method", best_method)
