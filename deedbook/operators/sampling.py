"""Deterministic sampling and train/test splits based on hashing a unique key.

Unlike ``rand`` and ``sample``, a hash gives each row the same value regardless of row order,
partitioning or task retries.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def uniform_draw(key: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) per key. Different salts give independent draws."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), col(key))
    return shiftrightunsigned(key_hash, 11) / float(2**53)


def is_test_row(
    key: str, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects the test set of a random train/test split."""
    return uniform_draw(key, "holdout", seed) < test_fraction


def sample_rows(
    df: DataFrame, size: int, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    The sample consists of the rows with the smallest draws. A threshold pre-filter keeps the
    final sort from receiving ``size`` rows from every partition. Its safety margin keeps the
    probability of discarding too many rows below 1e-20.
    """
    n_rows = df.count()
    if n_rows <= size:
        return df
    draw = uniform_draw(key, "sample", seed)
    threshold = (size + 10 * math.sqrt(size) + 100) / n_rows
    return df.filter(draw < threshold).orderBy(draw, key).limit(size)
