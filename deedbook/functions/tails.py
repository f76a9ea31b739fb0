"""P-values computed with special functions from the Commons Math library bundled with Spark.

These functions call ``reflect``, so apply them to already aggregated rows, outside ``agg``.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import least, lit, reflect, try_divide, when

# Probabilities below this threshold are subject to underflow and reported as 0.
MIN_P_VALUE = 1e-300


def _probability(class_name: str, method: str, *args: Column) -> Column:
    p_value = reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method),
        *(arg.cast("double") for arg in args),
    ).cast("double")
    all_non_null = reduce(operator.and_, (arg.isNotNull() for arg in args))
    clipped = when(p_value < MIN_P_VALUE, 0.0).otherwise(least(p_value, lit(1.0)))
    return when(all_non_null, clipped)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    return _probability("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def f_tail(statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return the upper-tail probability of the F distribution."""
    x = try_divide(dof_within, dof_within + dof_between * statistic)
    return _probability("Beta", "regularizedBeta", x, dof_within / 2, dof_between / 2)


def two_sided_normal_tail(z: Column) -> Column:
    """Return twice the upper-tail probability of the standard normal distribution, capped at 1."""
    return _probability("Erf", "erfc", z / math.sqrt(2))
