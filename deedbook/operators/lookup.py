"""Skew-tolerant joins of per-key metrics back to their source rows."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from deedbook.limits import max_broadcast_rows, max_task_rows
from deedbook.storage.scratch import checkpoint_and_count

# Lookup table column holding the number of source rows per key.
KEY_COUNT_COLUMN = "_key_rows"

# Only this many of the hottest keys are salted. Any other key has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A materialised table with unique keys, a ``KEY_COUNT_COLUMN`` and at most ``n_rows`` rows."""

    table: DataFrame
    keys: Sequence[str]
    n_rows: int

    @classmethod
    def of(cls, lookup_df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup by checkpointing ``lookup_df`` and counting its rows."""
        checkpointed_df, n_rows = checkpoint_and_count(lookup_df)
        return cls(checkpointed_df, keys, n_rows)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the lookup to ``df``, using a broadcast join if small, else a salted join."""
        if not self.keys:
            return self._attach_constants(df)
        if self.n_rows <= max_broadcast_rows(df.sparkSession):
            return df.join(
                broadcast(self.table.drop(KEY_COUNT_COLUMN)), list(self.keys), "left"
            )
        return join_salted(df, self.table, self.keys)

    def _attach_constants(self, df: DataFrame) -> DataFrame:
        metrics_df = self.table.drop(KEY_COUNT_COLUMN)
        constants = zip(metrics_df.schema, metrics_df.first())
        return df.withColumns(
            {
                field.name: _to_literal(value).cast(field.dataType)
                for field, value in constants
            }
        )


def join_salted(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a materialised lookup table, salting hot keys to mitigate skew.

    ``lookup_df`` must have one row per key and a ``KEY_COUNT_COLUMN``. Only the list of hot keys
    is broadcast. ``how`` is ``left`` or ``inner``.
    """
    keys = list(keys)
    rows_per_task = max_task_rows(df.sparkSession)
    hot_keys_df = broadcast(
        lookup_df.filter(col(KEY_COUNT_COLUMN) > rows_per_task)
        .orderBy(desc(KEY_COUNT_COLUMN), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(
            *keys,
            ceil(col(KEY_COUNT_COLUMN) / rows_per_task).cast("int").alias("_salts"),
        )
    )
    n_salts = coalesce("_salts", lit(1))
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    # Salt by input partition ID: it spreads even identical rows and, unlike a random number,
    # is stable across task retries. Null keys never match, so they can take any salt.
    partition_id = spark_partition_id()
    has_null_key = reduce(operator.or_, (col(key).isNull() for key in keys))
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", when(has_null_key, partition_id).otherwise(partition_id % n_salts)
    )
    joined_df = salted_df.drop("_salts").join(
        replicated_df.drop("_salts", KEY_COUNT_COLUMN).hint("merge"),
        [*keys, "_salt"],
        how,
    )
    return joined_df.drop("_salt")


def _to_literal(value: object) -> Column:
    return struct(*map(_to_literal, value)) if isinstance(value, Row) else lit(value)
