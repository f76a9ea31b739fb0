"""Distribution statistics: central tendency, spread, shape, histograms and box plots."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    stddev_samp,
    try_divide,
    when,
)

from deedbook.functions.numeric import (
    clip,
    first_match,
    floored_log10,
    round_half_even,
    round_columns,
    sample_excess_kurtosis,
    sample_skewness,
)
from deedbook.operators.cleaning import IQR_MULTIPLIER
from deedbook.operators.profiling import compute_column_modes, value_counts
from deedbook.operators.quantiles import (
    Metric,
    Quantile,
    aggregate,
    median,
    summarise_items,
    with_group_metrics,
)
from deedbook.operators.ranking import get_top_k_per_group
from deedbook.operators.reshape import (
    align_to_domain,
    explode_records,
    create_literal_df,
)
from deedbook.storage.scratch import checkpoint

# Values are clipped to this minimum before taking a log, so zeros and negatives are not dropped.
LOG_FLOOR = 0.000001

_METRICS: Mapping[str, Callable[[str], Metric]] = {
    "mean_value": avg,
    "median_value": median,
    "std_value": stddev_samp,
    "min_value": F.min,
    "max_value": F.max,
    **{
        f"p{percent}": partial(Quantile, fraction=percent / 100)
        for percent in (1, 25, 75, 99)
    },
    "skew": lambda name: sample_skewness(col(name)),
    "excess_kurtosis": lambda name: sample_excess_kurtosis(col(name)),
    "log_skew": lambda name: sample_skewness(col(f"_log_{name}")),
}
PROFILE_METRICS = tuple(_METRICS)

# :func:`profile`, or an equivalent function that reads from a precomputed profile.
Profiler = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def profile(
    rows: DataFrame, columns: Sequence[str], figures: Sequence[str]
) -> DataFrame:
    """Compute the requested ``PROFILE_METRICS``, with one row per column, keyed by ``measure``.

    The columns are unpivoted and aggregated as groups. In wide format, the moments of several
    columns form one very large aggregation that is many times slower per value.
    """
    values = array(*(col(name).cast("double") for name in columns))
    unpivoted_df = rows.select(posexplode(values).alias("place", "value"))
    metrics_df = aggregate(
        unpivoted_df.withColumn("_log_value", floored_log10(col("value"), LOG_FLOOR)),
        ["place"],
        **{metric: _METRICS[metric]("value") for metric in figures},
    )
    names_df = create_literal_df(
        rows.sparkSession, list(enumerate(columns)), "place int, measure string"
    )
    return align_to_domain(metrics_df, names_df, ["place"]).drop("place")


def central_tendency(
    rows: DataFrame, columns: Sequence[str], profiler: Profiler = profile
) -> DataFrame:
    """Compute each column's mean, median, mode and mean-to-median ratio, to 2 decimals."""
    metrics_df = profiler(rows, columns, ["mean_value", "median_value"])
    modes_df = compute_column_modes(rows, columns, "measure")
    summary_df = metrics_df.join(broadcast(modes_df), "measure", "left").select(
        "measure",
        "mean_value",
        "median_value",
        col("top_value").alias("mode_value"),
        try_divide("mean_value", "median_value").alias("mean_to_median"),
    )
    return summary_df.withColumns(round_columns(summary_df.columns[1:], 2))


def spread(
    rows: DataFrame, columns: Sequence[str], profiler: Profiler = profile
) -> DataFrame:
    """Compute each column's range, standard deviation, IQR and P99-to-P1 ratio."""
    metrics = ["min_value", "max_value", "std_value", "p1", "p25", "p75", "p99"]
    return profiler(rows, columns, metrics).select(
        "measure",
        round_half_even(col("min_value"), 2).alias("min_value"),
        round_half_even(col("max_value"), 2).alias("max_value"),
        round_half_even(col("max_value") - col("min_value"), 2).alias("value_range"),
        round_half_even(col("std_value"), 2).alias("std_value"),
        round_half_even(col("p75") - col("p25"), 2).alias("iqr"),
        round_half_even(col("p99") / clip(col("p1"), lower=1), 1).alias("p99_to_p1"),
    )


def shape(
    rows: DataFrame, columns: Sequence[str], profiler: Profiler = profile
) -> DataFrame:
    """Compute each column's skewness, excess kurtosis, log-scale skewness and skewness label."""
    skew = col("skew")
    label = first_match(
        [
            (skew > 2, "extremely right-skewed"),
            (skew > 1, "strongly right-skewed"),
            (skew > 0.5, "moderately right-skewed"),
            (skew < -1, "strongly left-skewed"),
            (skew < -0.5, "moderately left-skewed"),
        ],
        default="approximately symmetric",
    )
    moments_df = profiler(rows, columns, ["skew", "excess_kurtosis", "log_skew"])
    return moments_df.withColumns(
        round_columns(moments_df.columns[1:], 3) | {"shape_label": label}
    )


def discrete_summary(
    rows: DataFrame, columns: Sequence[str], profiler: Profiler = profile
) -> DataFrame:
    """Compute each count column's mean, median, standard deviation, min and max, to 2 decimals."""
    metrics = ["mean_value", "median_value", "std_value", "min_value", "max_value"]
    summary_df = profiler(rows, columns, metrics)
    return summary_df.withColumns(round_columns(summary_df.columns[1:], 2))


def top_values(rows: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent values of each column, ranked by frequency and by value."""
    counts_df = value_counts(rows, columns, "measure")
    top_k_df = get_top_k_per_group(
        counts_df, ["measure"], [desc("count"), "value"], k, "frequency_rank"
    )
    return get_top_k_per_group(top_k_df, ["measure"], ["value"], k, "value_rank")


def frequency_table(
    rows: DataFrame, columns: Sequence[str], k: int, weight: str | None = None
) -> DataFrame:
    """Return the top ``k`` categories of each string column, with their percentage of all rows.

    If a ``weight`` column is given, each row is weighted by it.
    """
    counts_df = checkpoint(
        rows.withColumn("_weight", col(weight) if weight else lit(1))
        .unpivot("_weight", list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(F.sum("_weight").alias("n_rows"))
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("n_rows").alias("total"), count("category").alias("n_unique")
    )
    order_by = [desc("n_rows"), "category"]
    top_k_df = get_top_k_per_group(
        counts_df.dropna(), ["column_name"], order_by, k, "frequency_rank"
    )
    return top_k_df.join(broadcast(totals_df), "column_name").select(
        *top_k_df.columns,
        round_half_even(col("n_rows") / col("total") * 100, 1).alias("pct"),
        "n_unique",
    )


def compute_histograms(rows: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms from min to max, with ``bins[column]`` bins per column.

    Empty bins are included and the maximum falls in the last bin. A constant column's range is
    padded by 0.5 on each side.
    """

    def build_metrics(name: str) -> dict[str, Metric]:
        return {"low": F.min(name), "high": F.max(name), "median": median(name)}

    bin_specs, bin_assignments = [], []
    for name, low, high, median_value in summarise_items(
        rows, "name", list(bins), build_metrics
    ).collect():
        bin_no = lit(None)
        if low is not None:
            low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
            edges = [
                low + (high - low) * step / bins[name] for step in range(bins[name])
            ] + [high]
            bin_specs += [
                (name, i, edges[i], edges[i + 1], median_value)
                for i in range(bins[name])
            ]
            raw_bin_no = floor((col(name) - float(low)) * bins[name] / (high - low))
            bin_no = clip(raw_bin_no, upper=bins[name] - 1)
        bin_assignments.append({"histogram": name, "bin_no": bin_no.cast("int")})

    counts_df = (
        rows.select(explode_records(bin_assignments))
        .dropna()
        .groupBy("histogram", "bin_no")
        .count()
    )
    all_bins_df = create_literal_df(
        rows.sparkSession,
        bin_specs,
        "histogram string, bin_no int, bin_lo double, bin_hi double, median_value double",
    )
    return align_to_domain(counts_df, all_bins_df, ["histogram", "bin_no"]).select(
        "histogram",
        "bin_no",
        "bin_lo",
        "bin_hi",
        coalesce("count", lit(0)).alias("n_rows"),
        "median_value",
    )


def box_stats(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute quartiles per group, with whiskers at the furthest values within 1.5 IQR of the box."""
    quartiles = {
        "q1": Quantile(value, 0.25),
        "median_value": median(value),
        "q3": Quantile(value, 0.75),
    }
    x, q1, q3 = col(value), col("q1"), col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    return aggregate(
        with_group_metrics(rows.select(*by, value).dropna(), by, **quartiles),
        by,
        n_rows=count("*"),
        **{name: F.max(name) for name in quartiles},
        whisker_low=F.min(least(when(x >= q1 - margin, x), q1)),
        whisker_high=F.max(greatest(when(x <= q3 + margin, x), q3)),
    )
