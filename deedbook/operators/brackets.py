"""Bracket quantiles by iterative histogram refinement, for groups too large to collect and sort.

1. Count the values in each cell of a fixed logarithmic grid. Only the cell counts are shuffled.
2. Use running totals to find the cell containing the quantile. Its min and max form the *bracket*.
3. While a bracket contains too many values, repeat with a finer grid inside it.

Out of a group's ``n_values``, a bracket contains the ``n_held`` values from ``low`` to ``high``,
preceded by ``n_skipped`` smaller ones. Once ``low`` and ``high`` are the two values to interpolate,
``n_held`` is 0. A skewed value, such as one in a third of all rows, is counted but never collected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    struct,
    when,
    width_bucket,
)

from deedbook.functions.numeric import log_grid_cell
from deedbook.limits import max_task_rows
from deedbook.operators.lookup import KEY_COUNT_COLUMN, Lookup
from deedbook.operators.reshape import explode_records

_CELLS_PER_DOUBLING = 128
_CELLS_PER_BRACKET = 16_384


@dataclass(frozen=True)
class Quantile:
    """Specifies the quantile at ``fraction`` of a column's non-null values.

    Expressions are SQL strings because a table can need dozens of quantiles, and building each
    from ``Column`` objects would take longer than computing it.
    """

    column: str
    fraction: float

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise ValueError(f"fraction must lie from 0 to 1, not {self.fraction}")

    @property
    def value(self) -> str:
        return f"double(`{self.column}`)"

    @property
    def bracket(self) -> str:
        """Quoted name of the bracket column, which is null for groups within the task row limit."""
        return f"`_{self.column}_at_{self.fraction}`".replace(".", "_")

    @property
    def held_value(self) -> str:
        """SQL for the value if it is in the bracket or the group has no bracket, else null."""
        value, bracket = self.value, self.bracket
        is_outside = f"{bracket}.n_held = 0 OR {value} < {bracket}.low OR {value} > {bracket}.high"
        return f"if({is_outside}, NULL, {value})"


def find_brackets(
    df: DataFrame, keys: Sequence[str], quantiles: Sequence[Quantile]
) -> Lookup | None:
    """Find brackets that fit the task row limit for each group exceeding it.

    Returns None if no group exceeds the limit.
    """
    limit = max_task_rows(df.sparkSession)
    initial_brackets = _compute_initial_brackets(df, keys, quantiles)
    brackets = Lookup.of(initial_brackets.filter(col(KEY_COUNT_COLUMN) > limit), keys)
    if not brackets.n_rows:
        return None
    while oversized := _find_oversized_brackets(limit, brackets.table, quantiles):
        refined = _refine_brackets(brackets.attach(df), keys, oversized, limit)
        candidates = brackets.table.unionByName(refined, allowMissingColumns=True)
        narrowest = (
            f"min_by({q.bracket}, {q.bracket}.n_held) AS {q.bracket}" for q in quantiles
        )
        merged = candidates.groupBy(*keys).agg(
            F.max(KEY_COUNT_COLUMN).alias(KEY_COUNT_COLUMN), *map(expr, narrowest)
        )
        brackets = Lookup.of(merged, keys)
    return brackets


def _find_oversized_brackets(
    limit: int, brackets: DataFrame, quantiles: Sequence[Quantile]
) -> list[Quantile]:
    flags = brackets.selectExpr(
        *(f"any({q.bracket}.n_held > {limit})" for q in quantiles)
    ).first()
    return [
        quantile for quantile, is_oversized in zip(quantiles, flags) if is_oversized
    ]


def _compute_initial_brackets(
    df: DataFrame, keys: Sequence[str], quantiles: Sequence[Quantile]
) -> DataFrame:
    """Compute the initial brackets using one logarithmic grid per column."""
    grid_by_expr = {
        value: f"_{i}"
        for i, value in enumerate(dict.fromkeys(q.value for q in quantiles))
    }
    values = [expr(f"{value} AS {grid}") for value, grid in grid_by_expr.items()]
    unpivoted = df.unpivot(list(keys), values, "_grid", "_value").filter(
        "_value IS NOT NULL"
    )
    cell = log_grid_cell(col("_value"), _CELLS_PER_DOUBLING)
    cells = _count_cells(
        unpivoted.withColumns({"_cell": cell, "_skipped": lit(0)}), keys
    )
    n_values = F.sum("_n").over(Window.partitionBy(*keys, "_grid"))
    grids = {quantile: grid_by_expr[quantile.value] for quantile in quantiles}
    return _locate_brackets(cells.withColumn("_total", n_values), keys, grids)


def _refine_brackets(
    df: DataFrame, keys: Sequence[str], quantiles: Sequence[Quantile], limit: int
) -> DataFrame:
    """Narrow oversized brackets by subdividing them into equal-width cells.

    The two bounds always fall into different cells, so every iteration makes progress.
    """
    grids = {quantile: f"_{i}" for i, quantile in enumerate(quantiles)}
    search_structs = [
        expr(f"struct({q.held_value} AS _value, {q.bracket} AS _old) AS {grid}")
        for q, grid in grids.items()
    ]
    binned = (
        df.unpivot(list(keys), search_structs, "_grid", "_search")
        .select(*keys, "_grid", "_search.*")
        .filter(f"_value IS NOT NULL AND _old.n_held > {limit}")
        .withColumns(
            {
                "_cell": width_bucket(
                    "_value", "_old.low", "_old.high", _CELLS_PER_BRACKET
                ),
                "_skipped": col("_old.n_skipped"),
                "_total": col("_old.n_values"),
            }
        )
    )
    return _locate_brackets(_count_cells(binned.drop("_old"), keys), keys, grids)


def _count_cells(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, min, max and rank range (``_first``, ``_last``) per group, grid and cell."""
    cells = binned.groupBy(*(name for name in binned.columns if name != "_value")).agg(
        count("*").alias("_n"),
        F.min("_value").alias("_min"),
        F.max("_value").alias("_max"),
    )
    cumulative_window = Window.partitionBy(*keys, "_grid").orderBy("_cell")
    cumulative_count = col("_skipped") + F.sum("_n").over(cumulative_window)
    return cells.withColumns(
        {"_first": cumulative_count - col("_n"), "_last": cumulative_count - 1}
    )


def _locate_brackets(
    cells: DataFrame, keys: Sequence[str], grids: Mapping[Quantile, str]
) -> DataFrame:
    """Find each quantile's bracket per group, using the cell counts of its grid."""
    targets = explode_records(
        {"_quantile": index, "_its_grid": grid, "_fraction": float(quantile.fraction)}
        for index, (quantile, grid) in enumerate(grids.items())
    )
    brackets = (
        cells.select("*", targets)
        .filter("_grid = _its_grid")
        .groupBy(*keys, "_grid", "_quantile")
        .agg(_bracket_at((col("_total") - 1) * col("_fraction")).alias("_bracket"))
    )
    pivot_columns = (
        expr(
            f"first(_bracket) FILTER (WHERE _quantile = {index}) AS {quantile.bracket}"
        )
        for index, quantile in enumerate(grids)
    )
    return brackets.groupBy(*keys).agg(
        F.max("_bracket.n_values").alias(KEY_COUNT_COLUMN), *pivot_columns
    )


def _bracket_at(rank: Column) -> Column:
    """Aggregate a grid's cells into the bracket around the two values adjacent to ``rank``.

    If the values are in different cells, they are the max of one cell and the min of the next.
    """
    first_rank, last_rank, cell_min, cell_max = map(
        col, ("_first", "_last", "_min", "_max")
    )
    contains_lower = floor(rank).between(first_rank, last_rank)
    contains_upper = ceil(rank).between(first_rank, last_rank)
    is_unresolved = contains_lower & contains_upper & (cell_min < cell_max)

    def select_value(
        condition: Column, if_unresolved: Column, if_resolved: Column | int
    ) -> Column:
        return F.max(when(is_unresolved, if_unresolved).when(condition, if_resolved))

    return struct(
        select_value(contains_lower, cell_min, cell_max).alias("low"),
        select_value(contains_upper, cell_max, cell_min).alias("high"),
        select_value(contains_lower, col("_n"), 0).alias("n_held"),
        select_value(contains_lower, first_rank, floor(rank)).alias("n_skipped"),
        F.max("_total").alias("n_values"),
    )
