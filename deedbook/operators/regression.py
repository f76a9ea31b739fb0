"""Least-squares models fitted from covariances aggregated in a single Spark pass.

Any number of models over the same rows share that pass. MLlib's ``LinearRegression`` would scan
the input once per model, and falls back to an inexact solver when features are collinear.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    posexplode,
    regr_sxy,
    try_divide,
    when,
)

from deedbook.functions.numeric import clip, exp10, sum_of_squares, is_non_constant
from deedbook.operators.quantiles import Metric, median, summarise_items
from deedbook.operators.reshape import evaluate_once

# Singular values of the correlation matrix below this relative cutoff indicate collinearity.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    def effect_of(self, features: Iterable[str]) -> Column:
        """Return the contribution of the given features to the prediction."""
        return sum((col(name) * self.coefficients[name] for name in features), lit(0.0))

    def prediction(self) -> Column:
        """Return an expression that predicts the target from the feature columns."""
        return self.effect_of(self.coefficients) + self.intercept


def get_indicator_names(levels: Iterable[str], prefix: str) -> dict[str, str]:
    """Map levels to indicator column names, dropping the first alphabetically as the baseline."""
    return {
        level: f"{prefix}_{level.lower().replace(' ', '_')}"
        for level in sorted(levels)[1:]
    }


def build_indicator_columns(
    column: str, levels: Iterable[str], prefix: str
) -> dict[str, Column]:
    """Dummy-encode a categorical column as 0/1 expressions for ``withColumns``."""
    names = get_indicator_names(levels, prefix)
    return {
        name: (col(column) == level).cast("double") for level, name in names.items()
    }


def build_spline_basis(column: str, knots: Sequence[float]) -> dict[str, Column]:
    """Build a natural cubic spline basis over ``knots``, excluding the linear term ``column``.

    The spline is smooth at every knot and linear beyond the boundary knots, where data is sparse.
    """
    *leading_knots, penultimate_knot, last_knot = knots

    def truncated_cubic(knot: float) -> Column:
        excess = clip(col(column) - knot, lower=0)
        return excess * excess * excess

    def divided_difference(knot: float) -> Column:
        return (truncated_cubic(knot) - truncated_cubic(last_knot)) / (last_knot - knot)

    return {
        f"{column}_bend_{i}": (
            divided_difference(knot) - divided_difference(penultimate_knot)
        )
        / (last_knot - knots[0])
        for i, knot in enumerate(leading_knots, start=1)
    }


def fit_least_squares(
    df: DataFrame, target: str, feature_sets: Mapping[str, Sequence[str]]
) -> dict[str, LinearModel]:
    """Regress ``target`` on each named feature set, with an intercept and no regularization.

    Rows with a null feature or target are dropped. Constant features get a coefficient of 0, and
    collinear features share their effect.
    """
    columns = [
        *dict.fromkeys(name for features in feature_sets.values() for name in features),
        target,
    ]
    non_null_df = evaluate_once(df, columns).dropna(subset=columns)
    # Each value is paired with its whole row, so group i yields row i of the covariance matrix.
    value = col("value")
    moments = sorted(
        non_null_df.select(
            array(*(col(name).cast("double") for name in columns)).alias("row")
        )
        .select("row", posexplode("row").alias("place", "value"))
        .groupBy("place")
        .agg(
            avg(value),
            is_non_constant(value),
            array(*(covar_pop(value, col("row")[i]) for i in range(len(columns)))),
        )
        .collect()
    )
    if not moments:
        return {
            name: LinearModel(0.0, dict.fromkeys(terms, 0.0))
            for name, terms in feature_sets.items()
        }
    _, means, has_variance, covariances = map(np.array, zip(*moments))

    models = {}
    for name, features in feature_sets.items():
        indices = [i for i in map(columns.index, features) if has_variance[i]]
        slopes = np.zeros(len(columns))
        slopes[indices] = _solve_normal_equations(
            covariances[np.ix_(indices, indices)], covariances[indices, -1]
        )
        coefficients = {
            feature: float(slopes[columns.index(feature)]) for feature in features
        }
        models[name] = LinearModel(float(means[-1] - slopes @ means), coefficients)
    return models


def _solve_normal_equations(cov_xx: np.ndarray, cov_xy: np.ndarray) -> np.ndarray:
    """Solve the normal equations in correlation form so feature scales do not reduce precision."""
    scale = np.sqrt(np.diag(cov_xx))
    correlations = cov_xx / np.outer(scale, scale)
    return (
        np.linalg.lstsq(correlations, cov_xy / scale, _COLLINEARITY_TOLERANCE)[0]
        / scale
    )


def r_squared(target: Column, prediction: Column) -> Column:
    """Return an aggregate for the fraction of target variance explained by the prediction."""
    return 1 - try_divide(F.sum(F.pow(target - prediction, 2)), sum_of_squares(target))


def evaluate_log_models(
    df: DataFrame, target: str, predictions: Mapping[str, Column]
) -> DataFrame:
    """Score log10 models by R squared, log-scale MAE and original-scale median absolute error."""
    actual = col(target)
    errors = {
        name: F.abs(exp10(actual) - exp10(predicted))
        for name, predicted in predictions.items()
    }

    def build_metrics(name: str) -> dict[str, Metric]:
        return {
            "n_rows": count("*"),
            "r2": r_squared(actual, predictions[name]),
            "mae_log": avg(F.abs(actual - predictions[name])),
            "median_abs_error": median(f"_error_{name}"),
        }

    scored_df = df.withColumns(
        {f"_error_{name}": error for name, error in errors.items()}
    )
    return summarise_items(scored_df, "model_name", list(predictions), build_metrics)


def fit_fixed_effects(
    df: DataFrame, x: str, y: str, group_cols: Sequence[str]
) -> DataFrame:
    """Regress ``y`` on ``x`` with a common ``slope`` and one ``intercept`` per group.

    Assumes few groups. Demeaning within groups leaves a univariate fit, so no indicator matrix
    is needed.
    """
    moments_df = (
        df.dropna(subset=[*group_cols, x, y])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            F.min(y).alias("min_y"),
            F.max(y).alias("max_y"),
            sum_of_squares(x).alias("xx"),
            sum_of_squares(y).alias("yy"),
            when(is_non_constant(x), regr_sxy(y, x)).otherwise(0.0).alias("xy"),
        )
    )
    global_window = Window.partitionBy()

    def global_sum(expr: Column | str) -> Column:
        return F.sum(expr).over(global_window)

    n = col("n_rows")
    slope = col("slope")
    mean_y = col("mean_y")
    fitted_df = moments_df.withColumns(
        {
            "slope": coalesce(try_divide(global_sum("xy"), global_sum("xx")), lit(0.0)),
            "gap": mean_y - global_sum(n * mean_y) / global_sum(n),
        }
    )
    ss_residual = global_sum(col("yy") - slope * col("xy"))
    ss_total = global_sum(col("yy") + n * F.pow("gap", 2))
    y_varies = F.min("min_y").over(global_window) < F.max("max_y").over(global_window)
    return fitted_df.select(
        *group_cols,
        "n_rows",
        (mean_y - slope * col("mean_x")).alias("intercept"),
        "slope",
        when(y_varies, 1 - try_divide(ss_residual, ss_total)).alias("r2"),
    )
