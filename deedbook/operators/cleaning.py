"""Data cleaning primitives: column renaming, type coercion, imputation and outlier fences."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from deedbook.functions.numeric import double
from deedbook.functions.parsing import parse_amount
from deedbook.functions.text import empty_to_null, squeeze, upper
from deedbook.operators.lookup import Lookup
from deedbook.operators.quantiles import (
    Quantile,
    build_group_metrics_lookup,
    median,
    collect_quantiles,
)

# Distance from a quartile to its outlier fence, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def normalise_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names, replacing spaces and hyphens with underscores."""
    names = (
        name.strip().lower().replace(" ", "_").replace("-", "_") for name in df.columns
    )
    return df.toDF(*names)


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse amount strings as doubles. Dashes and other unparseable values become null."""
    return df.withColumns({name: parse_amount(col(name)) for name in columns})


def normalise_labels(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Collapse whitespace and upper-case strings so that variants of a label group together."""
    return df.withColumns(
        {name: empty_to_null(upper(squeeze(col(name)))) for name in columns}
    )


def group_medians(df: DataFrame, column: str, by: str) -> Lookup:
    """Build a lookup of a column's median per group, for use with :func:`impute`."""
    return build_group_metrics_lookup(df, [by], _median=median(column))


def impute(df: DataFrame, column: str, medians: Lookup) -> DataFrame:
    """Fill nulls with the group median. Values stay null if the group key or median is null."""
    imputed_df = medians.attach(df).withColumn(column, coalesce(column, "_median"))
    return imputed_df.selectExpr(*df.columns)


@dataclass(frozen=True)
class Fences:
    """Inclusive bounds for non-outlier values. Both are None if there were no values."""

    lower: float | None
    upper: float | None

    def is_below(self, value: Column) -> Column:
        return value < double(self.lower)

    def is_above(self, value: Column) -> Column:
        return value > double(self.upper)

    def contains(self, value: Column) -> Column:
        return value.between(double(self.lower), double(self.upper))


@dataclass(frozen=True)
class FenceRule:
    """Outlier fences at two quantiles, each extended by ``reach`` times the interquantile range."""

    low_fraction: float
    high_fraction: float
    reach: float = 0.0

    def fit(self, df: DataFrame, column: str) -> Fences:
        """Compute a column's fences from its exact quantiles."""
        return fit_fences(df, column, [self])[0]

    def around(self, low: float | None, high: float | None) -> Fences:
        """Build fences from precomputed lower and upper quantile values."""
        if low is None or high is None:
            return Fences(None, None)
        margin = self.reach * (high - low)
        return Fences(low - margin, high + margin)


PERCENTILE_RULE = FenceRule(0.01, 0.99)
IQR_RULE = FenceRule(0.25, 0.75, IQR_MULTIPLIER)


def fit_fences(df: DataFrame, column: str, rules: list[FenceRule]) -> list[Fences]:
    """Fit fences for several rules with a single quantile computation."""
    fractions = [f for rule in rules for f in (rule.low_fraction, rule.high_fraction)]
    quantiles = dict(
        zip(fractions, collect_quantiles(df, *(Quantile(column, f) for f in fractions)))
    )
    return [
        rule.around(quantiles[rule.low_fraction], quantiles[rule.high_fraction])
        for rule in rules
    ]


def fit_upper_fence(
    df: DataFrame, column: str, floor: float, fraction: float = 0.99
) -> Fences:
    """Return fences from a fixed ``floor`` to a quantile computed before the floor is applied."""
    return Fences(floor, *collect_quantiles(df, Quantile(column, fraction)))
