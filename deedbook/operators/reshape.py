"""Reshaping helpers: literal DataFrames, domain alignment, rollups and contingency tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    grouping,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from deedbook.functions.numeric import sum_or_zero

# Label for a rolled-up dimension.
ALL = "ALL"

MAX_CROSSTAB_LEVELS = 100


def create_literal_df(
    spark: SparkSession, records: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values, using Arrow to avoid a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [record[i] for record in records]
        for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _to_struct_array(records: Iterable[Mapping[str, object]]) -> Column:
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return array(*structs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator for ``select`` that emits one row per record of columns or literals."""
    return inline(_to_struct_array(records))


def aggregate_into_rows(
    df: DataFrame, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Return one row per record of global aggregates or literals, computed in a single pass."""
    return df.agg(_to_struct_array(records).alias("records")).select(inline("records"))


def evaluate_once(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Force expensive derived columns to be evaluated exactly once per row.

    Spark inlines a projected expression into every filter that references it. Generator output
    is not inlined; the trade-off is that it is computed even when unused.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, inline(array(struct(*columns)))).select(
        *rows.columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def align_to_domain(
    df: DataFrame, domain_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` onto a literal ``domain_df``, leaving nulls for unmatched keys.

    ``df`` must have at most one row per key, so the semi-join result is no larger than the domain.
    """
    matched_df = df.join(broadcast(domain_df), list(keys), "left_semi")
    return domain_df.join(broadcast(matched_df), list(keys), "left")


def with_rollup_rows(rows: DataFrame, column: str) -> DataFrame:
    """Emit each row under its own label, if non-null, and again under ``ALL``.

    This supports rollups of non-additive metrics such as medians.
    """
    labels = explode(array(col(column), lit(ALL)))
    return rows.withColumn(column, labels).dropna(subset=[column])


def build_labelled_cube(
    rows: DataFrame, dimensions: Sequence[str], **metrics: Column
) -> DataFrame:
    """Aggregate metrics over a cube of string dimensions, labelling rolled-up ones ``ALL``.

    A row with a null dimension is counted only where that dimension is ``ALL``.
    """
    labels = {
        f"_{name}": when(grouping(name) == 1, ALL).otherwise(col(name))
        for name in dimensions
    }
    cube_df = rows.cube(*dimensions).agg(
        *(expr.alias(name) for name, expr in (labels | metrics).items())
    )
    labelled_df = cube_df.select(
        *(col(f"_{name}").alias(name) for name in dimensions), *metrics
    )
    return labelled_df.dropna(subset=list(dimensions))


def crosstab(counts_df: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Build a long-format contingency table, including empty cells and marginal totals.

    ``counts_df`` has the two keys and a ``count``; rows with a null key are dropped. Returns the
    keys, ``n_rows``, ``row_total``, ``column_total`` and ``grand_total``. ``row_key`` must have
    low cardinality, while ``column_key`` may have high cardinality.
    """
    non_null_df = counts_df.dropna(subset=[row_key, column_key])
    row_totals = dict(
        non_null_df.groupBy(row_key).sum("count").take(MAX_CROSSTAB_LEVELS + 1)
    )
    if len(row_totals) > MAX_CROSSTAB_LEVELS:
        raise ValueError(f"{row_key} has too many levels for the rows of a crosstab")
    # An empty input has no cells, but still needs a placeholder level to define the schema.
    levels = sorted(row_totals.items()) or [(None, 0)]
    level_counts = (
        sum_or_zero(when(col(row_key) == level, col("count"))) for level, _ in levels
    )
    column_counts_df = non_null_df.groupBy(column_key).agg(
        F.sum("count").alias("column_total"), array(*level_counts).alias("counts")
    )
    cells = explode_records(
        {
            row_key: lit(level).cast(counts_df.schema[row_key].dataType),
            column_key: col(column_key),
            "n_rows": col("counts")[i],
            "row_total": lit(row_total).cast("long"),
        }
        for i, (level, row_total) in enumerate(levels)
    )
    grand_total = lit(sum(row_totals.values())).cast("long")
    return column_counts_df.select(
        cells, "column_total", grand_total.alias("grand_total")
    )
