"""Rank and partial correlations.

Nulls are dropped pairwise, so a value has a different rank for each column it is paired with.
All ranks come from one table of distinct values, which is joined once per column rather than
once per pair. MLlib's ``Correlation`` does not support pairwise deletion.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    posexplode,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from deedbook.functions.numeric import clip, log_grid_cell, pearson
from deedbook.operators.lookup import KEY_COUNT_COLUMN, Lookup
from deedbook.operators.ranking import count_values, with_average_ranks
from deedbook.operators.reshape import explode_records
from deedbook.storage.scratch import checkpoint, stage_to_parquet

Pair = tuple[str, str]

# A linear fit is treated as perfect if its fraction of unexplained variance is below this.
_PERFECT_FIT_TOLERANCE = 1e-12

_CELLS_PER_DOUBLING = 512


def spearman(df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = ()) -> DataFrame:
    """Compute Spearman's ``rho`` and ``n_rows`` for each column pair that has complete rows.

    Ties get their average rank. ``rho`` is null when either column is constant on those rows.
    """
    paired_columns = _get_paired_columns(pairs)
    rank_keys = {name: col(name).cast("double") for name in paired_columns}
    counts_df = _count_complete_pairs(df, paired_columns, rank_keys, by).drop(
        "is_mixed"
    )
    return _correlate(df, pairs, rank_keys, counts_df, by)


def approx_spearman(
    df: DataFrame, pairs: Sequence[Pair], max_error: float = 0.01
) -> DataFrame:
    """Approximate :func:`spearman` to within ``max_error``.

    Avoids sorting or shuffling high-cardinality columns. Values in the same cell of a fine
    logarithmic grid are ranked as ties, which keeps the rank tables small. This binning rotates a
    column's rank vector by an angle determined by the cell counts, and a correlation's error is at
    most the sum of its two angles. The few cells that would exceed the error budget are ranked by
    exact value, so the bound holds for any data.
    """
    paired_columns = _get_paired_columns(pairs)
    exact_values = {name: col(name).cast("double") for name in paired_columns}
    rank_keys = {
        name: log_grid_cell(exact_values[name], _CELLS_PER_DOUBLING)
        for name in paired_columns
    }
    counts_df = checkpoint(_count_complete_pairs(df, paired_columns, rank_keys))
    cells_to_split = _find_cells_to_split(counts_df, max_error / 2)
    if cells_to_split:
        for name, cells in cells_to_split.items():
            binned = rank_keys[name]
            rank_keys[name] = when(binned.isin(cells), exact_values[name]).otherwise(
                binned
            )
        counts_df = _count_complete_pairs(df, paired_columns, rank_keys)
    return _correlate(df, pairs, rank_keys, counts_df.drop("is_mixed"))


def partial_correlation(
    df: DataFrame, x: str, y: str, control: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``pearson_r`` of two columns and their ``partial_r`` controlling for ``control``.

    The two are equal when the control is constant, since it explains no variance.
    """
    correlations_df = (
        df.dropna(subset=[*by, x, y, control])
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            pearson(x, y).alias("pearson_r"),
            coalesce(pearson(x, control), lit(0.0)).alias("x_control"),
            coalesce(pearson(y, control), lit(0.0)).alias("y_control"),
        )
    )
    x_control = col("x_control")
    y_control = col("y_control")
    x_resid_var = 1 - x_control * x_control
    y_resid_var = 1 - y_control * y_control
    is_defined = (
        (col("n_rows") >= 4)
        & (x_resid_var > _PERFECT_FIT_TOLERANCE)
        & (y_resid_var > _PERFECT_FIT_TOLERANCE)
    )
    partial_r = try_divide(
        col("pearson_r") - x_control * y_control, sqrt(x_resid_var * y_resid_var)
    )
    return correlations_df.select(
        *by,
        "n_rows",
        "pearson_r",
        when(is_defined, clip(partial_r, -1, 1)).alias("partial_r"),
    )


def _get_paired_columns(pairs: Sequence[Pair]) -> dict[str, list[str]]:
    """Map each column to the columns it is paired with. Its rank arrays use the same order."""
    symmetric_pairs = sorted({*pairs, *((b, a) for a, b in pairs)})
    return {
        name: [b for a, b in symmetric_pairs if a == name]
        for name, _ in symmetric_pairs
    }


def _count_complete_pairs(
    df: DataFrame,
    paired_columns: Mapping[str, Sequence[str]],
    rank_keys: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows where each paired column is non-null, per ``measure`` and ``value``."""
    n_cohorts = max(map(len, paired_columns.values()))
    # Bit i of the mask is set when the measure's i-th paired column is non-null in that row.
    masks = {
        name: " + ".join(
            f"if(`{other}` IS NULL, 0L, {1 << i}L)" for i, other in enumerate(others)
        )
        for name, others in paired_columns.items()
    }
    value_structs = [
        struct(
            rank_keys[name].alias("value"),
            col(name).cast("double").alias("exact"),
            expr(masks[name]).alias("mask"),
        ).alias(name)
        for name in paired_columns
    ]
    return count_values(
        df.unpivot(list(by), value_structs, "measure", "cell").select(
            *by, "measure", "cell.*"
        ),
        "value",
        [expr(f"bit_get(mask, {i}) = 1") for i in range(n_cohorts)],
        [*by, "measure"],
        is_mixed=F.min("exact") < F.max("exact"),
    )


def _find_cells_to_split(
    counts_df: DataFrame, max_angle: float
) -> dict[str, list[float]]:
    """Find the cells to split so that binning rotates each column's ranks by at most ``max_angle``.

    Binning ``t`` rows reduces twelve times the ranks' sum of squares by less than ``t^3``, leaving
    ``n^3 - sum(t^3)``. The ratio of loss to remainder is the squared tangent of the angle. When the
    total loss exceeds that budget, cells whose loss exceeds their row-proportional share of it are
    split. Only a few hundred cells can be that large.
    """
    t = col("tied").cast("double")
    pair_window = Window.partitionBy("measure", "partner")
    n = F.sum(t).over(pair_window)
    loss = when(col("is_mixed") & (t > 1), t * t * t)
    budget = math.tan(max_angle) ** 2 * (n * n * n - F.sum(t * t * t).over(pair_window))
    over_budget_df = (
        counts_df.select(
            "measure", "value", "is_mixed", posexplode("ties").alias("partner", "tied")
        )
        .withColumn(
            "is_crowded",
            (F.sum(loss).over(pair_window) > budget) & (loss * n > budget * t),
        )
        .filter("is_crowded")
    )
    return dict(over_budget_df.groupBy("measure").agg(collect_set("value")).collect())


def _correlate(
    df: DataFrame,
    pairs: Sequence[Pair],
    rank_keys: Mapping[str, Column],
    counts_df: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    paired_columns = _get_paired_columns(pairs)
    n_cohorts = max(map(len, paired_columns.values()))
    ranks_df = stage_to_parquet(
        with_average_ranks(counts_df, "value", n_cohorts, [*by, "measure"]).drop("ties")
    )
    lookup_sizes = dict(ranks_df.groupBy("measure").count().collect())

    ranked_df = df.select(
        *by, *(value.alias(name) for name, value in rank_keys.items())
    )
    # Join the largest lookups first so that any shuffle happens while the rows are still narrow.
    for name in sorted(paired_columns, key=lambda name: -lookup_sizes.get(name, 0)):
        lookup_df = ranks_df.filter(col("measure") == name).select(
            *by,
            col("value").alias(name),
            col("ranks").alias(f"_ranks_{name}"),
            KEY_COUNT_COLUMN,
        )
        ranked_df = Lookup(lookup_df, [*by, name], lookup_sizes.get(name, 0)).attach(
            ranked_df
        )

    # Explode the pairs into rows of indices into the nested ranks to keep the generated code small.
    columns = list(paired_columns)
    pair_indices = explode_records(
        {"pair": i, "a": columns.index(a), "b": columns.index(b)}
        | {"with_b": paired_columns[a].index(b), "with_a": paired_columns[b].index(a)}
        for i, (a, b) in enumerate(pairs)
    )
    correlations_df = (
        ranked_df.select(
            *by, array(*(f"_ranks_{name}" for name in columns)).alias("ranks")
        )
        .select("*", pair_indices)
        .selectExpr(
            *by, "pair", "ranks[a][with_b] AS rank_a", "ranks[b][with_a] AS rank_b"
        )
        .dropna()
        .groupBy(*by, "pair")
        .agg(count("*").alias("n_rows"), pearson("rank_a", "rank_b").alias("rho"))
    )
    measure_a, measure_b = (lit(list(names))[col("pair")] for names in zip(*pairs))
    rho = when(measure_a == measure_b, signum("rho")).otherwise(col("rho"))
    return correlations_df.select(
        *by,
        measure_a.alias("measure_a"),
        measure_b.alias("measure_b"),
        "n_rows",
        rho.alias("rho"),
    )
