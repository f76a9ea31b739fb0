"""Grouped aggregation with exact, linearly interpolated quantiles over groups of any size.

Spark's ``percentile`` collects an entire group into one buffer, which does not scale to billions
of sales across five boroughs. Here no array exceeds the task row limit: groups within the limit
are collected in full, while larger groups collect only the values in the quantile's bracket.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    first,
    lit,
    xxhash64,
)

from deedbook.limits import max_task_rows
from deedbook.operators.brackets import Quantile, find_brackets
from deedbook.operators.lookup import KEY_COUNT_COLUMN, Lookup
from deedbook.storage.scratch import checkpoint

Metric = Column | Quantile


def median(column: str) -> Quantile:
    """Return a metric for the exact, interpolated median of ``column``."""
    return Quantile(column, 0.5)


def aggregate(
    rows: DataFrame, keys: Sequence[str] = (), /, **metrics: Metric
) -> DataFrame:
    """Aggregate like ``groupBy(keys).agg(...)``, accepting Spark aggregates and ``Quantile`` metrics.

    Rows with a null key are dropped. Quantiles trigger Spark jobs to compute group sizes and scan
    ``rows`` more than once, so stage the input first if it is expensive to compute.
    """
    keyed_df = rows.dropna(subset=list(keys)) if keys else rows
    quantiles = {
        name: metric for name, metric in metrics.items() if isinstance(metric, Quantile)
    }
    native_aggs = {
        name: metric for name, metric in metrics.items() if name not in quantiles
    }
    groups = brackets = None
    if quantiles and _exceeds_task_limit(keyed_df):
        groups, large_df = (
            _aggregate_and_find_large_groups(keyed_df, keys, native_aggs)
            if keys
            else (None, keyed_df)
        )
        if large_df is not None:
            brackets = find_brackets(
                large_df, keys, list(dict.fromkeys(quantiles.values()))
            )
    if brackets:
        keyed_df = brackets.attach(keyed_df)

    # Without brackets, all quantiles of a column share one sorted array.
    value_exprs = {q: q.held_value if brackets else q.value for q in quantiles.values()}
    list_cols = {
        expr: f"_values_{i}"
        for i, expr in enumerate(dict.fromkeys(value_exprs.values()))
    }
    prepared_df = keyed_df.withColumns(
        {name: F.expr(expr) for expr, name in list_cols.items()}
    )
    list_aggs = {
        name: F.expr(f"sort_array(collect_list({name}))") for name in list_cols.values()
    }
    if groups is None:
        grouped_df = prepared_df.groupBy(*keys).agg(
            *_alias_metrics(native_aggs | list_aggs)
        )
    else:
        grouped_df = _with_collected_lists(groups, prepared_df, keys, list_aggs)
    if brackets:
        grouped_df = brackets.attach(grouped_df)

    build_sql = _build_bracket_quantile_sql if brackets else _build_full_quantile_sql
    quantile_cols = {
        name: F.expr(build_sql(q, list_cols[value_exprs[q]]))
        for name, q in quantiles.items()
    }
    return grouped_df.withColumns(quantile_cols).selectExpr(
        *(f"`{name}`" for name in (*keys, *metrics))
    )


def build_group_metrics_lookup(
    rows: DataFrame, keys: Sequence[str], /, **metrics: Metric
) -> Lookup:
    """Materialize the result of :func:`aggregate` as a lookup that can be joined on ``keys``."""
    return Lookup.of(
        aggregate(rows, keys, **metrics, **{KEY_COUNT_COLUMN: count("*")}), keys
    )


def with_group_metrics(
    rows: DataFrame, keys: Sequence[str], /, **metrics: Metric
) -> DataFrame:
    """Add group metrics to each row. Avoids a window, which would send a whole group to one task."""
    return build_group_metrics_lookup(rows, keys, **metrics).attach(rows)


def collect_quantiles(
    rows: DataFrame, *quantiles: Quantile
) -> tuple[float | None, ...]:
    """Collect global quantiles to the driver for use as literals in later plans."""
    metrics = {f"q{i}": quantile for i, quantile in enumerate(quantiles)}
    return tuple(aggregate(rows, **metrics).first())


def summarise_items(
    rows: DataFrame,
    label_col: str,
    items: Sequence[str],
    build_metrics: Callable[[str], dict[str, Metric]],
) -> DataFrame:
    """Return one row of global ``build_metrics(item)`` aggregates per item, such as a column name.

    All items share one aggregation, and each produces a row even if the input is empty.
    """
    all_metrics, map_args = {}, []
    for i, item in enumerate(items):
        item_metrics = build_metrics(item)
        all_metrics |= {f"{name}_{i}": metric for name, metric in item_metrics.items()}
        fields = ", ".join(f"`{name}_{i}` AS `{name}`" for name in item_metrics)
        map_args += [lit(item), F.expr(f"struct({fields})")]
    by_item = explode(create_map(*map_args)).alias(label_col, "figures")
    return aggregate(rows, **all_metrics).select(by_item).select(label_col, "figures.*")


def _alias_metrics(metrics: Mapping[str, Column]) -> list[Column]:
    return [metric.alias(name) for name, metric in metrics.items()]


def _exceeds_task_limit(rows: DataFrame) -> bool:
    """Check whether the input exceeds the task row limit, stopping the scan at that limit."""
    return bool(rows.select().offset(max_task_rows(rows.sparkSession)).take(1))


def _aggregate_and_find_large_groups(
    rows: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame | None]:
    """Return checkpointed group ``metrics`` and the rows of groups over the task row limit, if any.

    Only large groups need brackets: a grid over a small group has about as many cells as values.
    """
    is_large = col("_size") > max_task_rows(rows.sparkSession)
    observation = Observation()
    grouped_df = rows.groupBy(*keys).agg(
        count("*").alias("_size"), *_alias_metrics(metrics)
    )
    groups = checkpoint(
        grouped_df.observe(observation, count_if(is_large).alias("n_large"))
    )
    lookup_cols = _alias_metrics(
        {KEY_COUNT_COLUMN: col("_size"), "_is_large": lit(True)}
    )
    large_groups = Lookup(
        groups.filter(is_large).select(*keys, *lookup_cols),
        keys,
        observation.get["n_large"],
    )
    return groups.drop("_size"), (
        large_groups.attach(rows).filter("_is_large") if large_groups.n_rows else None
    )


def _with_collected_lists(
    groups: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    list_aggs: Mapping[str, Column],
) -> DataFrame:
    """Add ``list_aggs`` to ``groups``, collecting each from the same-named column of ``rows``.

    Spark falls back to sort-based aggregation when collecting lists for many groups. To make the
    sort cheaper, rows that contribute to no list are dropped first, and a leading hash key avoids
    most string comparisons.
    """
    values_df = rows.select(*keys, *list_aggs).filter(coalesce(*list_aggs).isNotNull())
    existing_metrics = {
        name: first(f"`{name}`", ignorenulls=True)
        for name in groups.drop(*keys).columns
    }
    return (
        values_df.unionByName(groups, allowMissingColumns=True)
        .groupBy(xxhash64(*keys).alias("_hash"), *keys)
        .agg(*_alias_metrics(existing_metrics), *_alias_metrics(list_aggs))
    )


def _build_full_quantile_sql(quantile: Quantile, values: str) -> str:
    return _build_interpolation_sql(
        quantile.fraction, values, n_values=f"size({values})", n_skipped="0"
    )


def _build_bracket_quantile_sql(quantile: Quantile, values: str) -> str:
    bracket = quantile.bracket
    return _build_interpolation_sql(
        quantile.fraction,
        f"if({bracket}.n_held = 0, array({bracket}.low, {bracket}.high), {values})",
        n_values=f"coalesce({bracket}.n_values, size({values}))",
        n_skipped=f"coalesce({bracket}.n_skipped, 0)",
    )


def _build_interpolation_sql(
    fraction: float, values: str, n_values: str, n_skipped: str
) -> str:
    """Build SQL for a group's quantile from sorted ``values`` that omit the ``n_skipped`` smallest."""
    position = f"(({n_values} - 1) * {fraction}D)"
    lower = f"get({values}, int(floor({position}) - {n_skipped}))"
    upper = f"get({values}, int(ceil({position}) - {n_skipped}))"
    weight = f"({position} - floor({position}))"
    return (
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
