"""Rounding, clipping, binning and statistics whose definitions differ from Spark's built-ins."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    kurtosis,
    lit,
    log10,
    log2,
    nullif,
    rint,
    signum,
    skewness,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and unscale, as NumPy does; round() and bround() both differ."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_columns(columns: Iterable[str], decimals: int) -> dict[str, Column]:
    """Return expressions that round the given columns, for use with ``withColumns``."""
    return {name: round_half_even(col(name), decimals) for name in columns}


def clip(
    value: Column, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip a value to a range, preserving nulls (unlike greatest() and least())."""
    clipped = value
    if upper is not None:
        clipped = when(value > upper, upper).otherwise(clipped)
    if lower is not None:
        clipped = when(value < lower, lower).otherwise(clipped)
    return clipped


def zero_to_null(value: Column) -> Column:
    """Replace 0 with null. The source uses 0 as a sentinel for an unknown year or area."""
    return nullif(value, lit(0))


def floored_log10(value: Column, min_value: float) -> Column:
    """Return the base-10 logarithm after clipping the value to at least ``min_value``."""
    return log10(clip(value, lower=min_value))


def exp10(exponent: Column) -> Column:
    """Return ``10 ** exponent``, used to convert log prices back to dollars."""
    return F.pow(lit(10.0), exponent)


def double(value: float | None) -> Column:
    """Create a literal of type double, even if the value is null."""
    return lit(value).cast("double")


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, falling back to ``default``."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def log_grid_cell(value: Column, bins_per_doubling: int) -> Column:
    """Quantize a value to the centre of its log-scale bin, preserving the sort order of doubles."""
    exponent = rint(log2(F.abs(value)) * bins_per_doubling) / bins_per_doubling
    return when(value == 0, 0.0).otherwise(signum(value) * exp(exponent * math.log(2)))


def sum_or_zero(count_col: Column | str) -> Column:
    """Aggregate: sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(count_col), lit(0))


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: check if values differ. Uses min/max, as a constant's variance may not be 0.0."""
    return F.min(value) < F.max(value)


def sum_of_squares(value: Column | str) -> Column:
    """Aggregate: sum the squared deviations from the mean; exactly 0 for constant values."""
    return when(is_non_constant(value), var_pop(value) * count(value)).otherwise(0.0)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: compute Pearson's r for complete pairs; null where corr() would divide by zero."""
    r = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(is_non_constant(x) & is_non_constant(y), clip(r, -1, 1))


def sample_skewness(value: Column) -> Column:
    """Aggregate: compute bias-corrected skewness (G1); null if n < 3, 0 if constant."""
    n = count(value).cast("double")
    corrected = try_divide(skewness(value) * sqrt(n * (n - 1)), n - 2)
    return when(n >= 3, when(is_non_constant(value), corrected).otherwise(0.0))


def sample_excess_kurtosis(value: Column) -> Column:
    """Aggregate: compute bias-corrected excess kurtosis (G2); null if n < 4, 0 if constant."""
    n = count(value).cast("double")
    corrected = try_divide(((n + 1) * kurtosis(value) + 6) * (n - 1), (n - 2) * (n - 3))
    return when(n >= 4, when(is_non_constant(value), corrected).otherwise(0.0))
