"""Running totals, ranks and top-k selections that never sort a large table in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    lit,
    spark_partition_id,
    struct,
)

from deedbook.limits import max_task_rows
from deedbook.operators.lookup import KEY_COUNT_COLUMN, Lookup
from deedbook.storage.scratch import checkpoint, checkpoint_and_count

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    totals: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums, including the current row, within each non-null ``by`` group.

    Inputs over the task row limit are range-partitioned. Sums are computed within each partition,
    then offset by the totals of the preceding partitions (one row per partition and group).
    """
    partitioned_df, n_rows = checkpoint_and_count(df.withColumn("_range", lit(0)))
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {name: F.sum(expr).over(running_window) for name, expr in totals.items()}
    if n_rows > max_task_rows(df.sparkSession):
        # Range boundaries are sampled, so checkpoint to keep them stable across both reads.
        repartitioned_df = partitioned_df.repartitionByRange(*by, *order_by)
        partitioned_df = checkpoint(
            repartitioned_df.withColumn("_range", spark_partition_id())
        )
        offsets = Lookup.of(
            _compute_range_offsets(partitioned_df, totals, by), ["_range", *by]
        )
        (max_range_id,) = offsets.table.agg(F.max("_range")).first()
        # Hash partitioning would send several ranges to one task and leave others idle.
        partitioned_df = offsets.attach(partitioned_df).repartitionById(
            max_range_id + 1, "_range"
        )
        sums = {
            name: local_sum + col("_offsets")[name] for name, local_sum in sums.items()
        }
    return partitioned_df.select(
        *df.columns, *(expr.alias(name) for name, expr in sums.items())
    )


def _compute_range_offsets(
    df: DataFrame, totals: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    range_totals_df = df.groupBy("_range", *by).agg(
        count("*").alias(KEY_COUNT_COLUMN),
        *(F.sum(expr).alias(name) for name, expr in totals.items()),
    )
    running_window = Window.partitionBy(*by).orderBy("_range")
    offsets = (
        (F.sum(name).over(running_window) - col(name)).alias(name) for name in totals
    )
    return range_totals_df.select(
        "_range", *by, KEY_COUNT_COLUMN, struct(*offsets).alias("_offsets")
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "sort_rank"
) -> DataFrame:
    """Add a 1-based row number to a DataFrame of any size. ``order_by`` should have no ties."""
    numbered_df = with_running_totals(df, order_by, {output_col: lit(1)})
    return numbered_df.withColumn(output_col, col(output_col).cast("int"))


def with_row_number_single_partition(
    df: DataFrame, order_by: SortOrder, output_col: str = "sort_rank"
) -> DataFrame:
    """Add a row number to a DataFrame of bounded size, such as one row per borough."""
    return df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def get_top_k(
    df: DataFrame, order_by: SortOrder, k: int, output_col: str = "sort_rank"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    return with_row_number_single_partition(
        df.orderBy(*order_by).limit(k), order_by, output_col
    )


def get_top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, k: int, output_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def collect_top_categories(
    df: DataFrame, column: str, k: int, weight: str | None = None
) -> list:
    """Collect the ``k`` most frequent non-null values in order, breaking ties by ascending value."""
    frequency = F.sum(weight) if weight else count("*")
    counts_df = df.groupBy(column).agg(frequency.alias("n_rows"))
    # One top value may be null. Dropping it on the driver avoids evaluating the column twice per row.
    top_rows = counts_df.orderBy(desc("n_rows"), column).take(k + 1)
    return [value for value, _ in top_rows if value is not None][:k]


def filter_top_categories(df: DataFrame, column: str, k: int) -> DataFrame:
    """Keep rows whose ``column`` value is among the ``k`` most frequent."""
    return df.filter(col(column).isin(collect_top_categories(df, column, k)))


def count_values(
    df: DataFrame,
    value_col: str,
    cohorts: Sequence[Column],
    by: Sequence[str] = (),
    **extra_metrics: Column,
) -> DataFrame:
    """Return one row per distinct non-null value, with its row count for cohort ``i`` in ``ties[i]``.

    Each cohort is a row predicate, and cohorts may overlap.
    """
    return (
        df.dropna(subset=[*by, value_col])
        .groupBy(*by, value_col)
        .agg(
            count("*").alias(KEY_COUNT_COLUMN),
            array(*(count_if(cohort) for cohort in cohorts)).alias("ties"),
            *(metric.alias(name) for name, metric in extra_metrics.items()),
        )
    )


def with_average_ranks(
    counts_df: DataFrame, value_col: str, n_cohorts: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``ranks``, each value's average rank per cohort, to the output of :func:`count_values`."""
    tie_counts = {f"_reached_{i}": col("ties")[i] for i in range(n_cohorts)}
    ranks = array(
        *(
            col(cumulative_col) - (n_ties - 1) / 2
            for cumulative_col, n_ties in tie_counts.items()
        )
    )
    return (
        with_running_totals(counts_df, [value_col], tie_counts, by)
        .withColumn("ranks", ranks)
        .drop(*tie_counts)
    )


def compute_average_ranks(
    df: DataFrame, value_col: str, cohorts: Sequence[Column]
) -> DataFrame:
    """Compute ``ties`` and tie-averaged ``ranks`` per distinct value, for all cohorts at once.

    Only distinct values are sorted, so frequent values add no extra sort cost.
    """
    return with_average_ranks(
        count_values(df, value_col, cohorts), value_col, len(cohorts)
    )
