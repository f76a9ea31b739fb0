"""Hypothesis tests as distributed aggregations, each returning a p-value and an effect size.

The rank tests use counts per distinct value, which avoids collecting groups or cross-joining rows.
Counts are cast to double before cubing, since N^3 quickly overflows a long.
"""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_set,
    count,
    count_if,
    least,
    lit,
    nullif,
    sqrt,
    struct,
    try_divide,
    when,
)

from deedbook.functions.numeric import clip, first_match, sum_of_squares, sum_or_zero
from deedbook.functions.tails import chi_square_tail, f_tail, two_sided_normal_tail
from deedbook.operators.ranking import compute_average_ranks
from deedbook.operators.reshape import aggregate_into_rows, crosstab


def anova_oneway(df: DataFrame, value: str, group: str) -> DataFrame:
    """Run a one-way ANOVA of ``value`` across the levels of a low-cardinality ``group`` column."""
    group_stats_df = (
        df.dropna(subset=[value, group])
        .groupBy(group)
        .agg(
            count("*").alias("n"),
            avg(value).alias("mean"),
            sum_of_squares(value).alias("ss"),
        )
    )
    size = col("n")
    mean = col("mean")
    global_window = Window.partitionBy()
    deviation = mean - F.sum(size * mean).over(global_window) / F.sum(size).over(
        global_window
    )
    sums_df = group_stats_df.withColumn("gap", deviation).agg(
        sum_or_zero(size).alias("n_rows"),
        count("*").cast("int").alias("n_groups"),
        F.sum(size * col("gap") * col("gap")).alias("ss_between"),
        F.sum("ss").alias("ss_within"),
    )
    dof_between = col("n_groups") - 1
    dof_within = col("n_rows") - col("n_groups")
    f_stat = try_divide(
        try_divide("ss_between", dof_between), try_divide("ss_within", dof_within)
    )
    return sums_df.withColumn("f_stat", f_stat).withColumns(
        {
            "p_value": f_tail(col("f_stat"), dof_between, dof_within),
            "eta2": try_divide("ss_between", col("ss_between") + col("ss_within")),
        }
    )


def kruskal_wallis_test(
    df: DataFrame, value: str, factors: dict[str, Sequence]
) -> DataFrame:
    """Run tie-corrected Kruskal-Wallis tests of ``value``, returning one row per ``factor``.

    All tests share one ranking pass. ``factors`` maps each grouping column to its levels; each
    test excludes rows that match none of its levels.
    """
    n = col("n_rows").cast("double")
    k = F.size("groups")
    ss_between = aggregate(
        "groups",
        lit(0.0),
        lambda acc, g: acc + g["n"] * F.pow(g["rank_sum"] / g["n"] - (n + 1) / 2, 2),
    )
    h_stat = when(
        (k >= 2) & (n > k) & (col("n_distinct") > 1),
        try_divide(12 * (n - 1) * ss_between, n * n * n - n - col("tie_term")),
    )
    dof = col("n_groups") - 1
    return (
        _compute_rank_sums(df, value, factors)
        .select(
            "factor", "n_rows", k.alias("n_groups"), "tie_term", h_stat.alias("h_stat")
        )
        .withColumn("p_value", chi_square_tail(col("h_stat"), dof))
        .withColumn("eps2", try_divide(col("h_stat") - dof, n - col("n_groups")))
    )


def pairwise_mann_whitney(
    df: DataFrame, value: str, group: str, levels: Sequence
) -> DataFrame:
    """Run two-sided Mann-Whitney U tests on all pairs of ``levels``, with Bonferroni correction.

    ``u_stat`` counts the row pairs in which ``group_a`` has the higher value, with ties counting
    as 0.5. P-values use the normal approximation with tie and continuity corrections.
    """
    n = (col("n_a") + col("n_b")).cast("double")
    n_pairs = nullif(col("n_a").cast("double") * col("n_b"), lit(0))
    variance = n_pairs / 12 * (n + 1 - try_divide("tie_term", n * (n - 1)))
    z = try_divide(F.abs(col("wins") - n_pairs / 2) - 0.5, sqrt(variance))
    all_tied = n_pairs.isNotNull() & (col("n_distinct") == 1)
    p = col("p_bonferroni")
    significance = [(p < 0.001, "YES ***"), (p < 0.05, "YES *"), (p.isNotNull(), "NO")]
    return (
        _compute_u_statistics(df, value, group, levels)
        .select(
            "group_a",
            "group_b",
            "n_a",
            "n_b",
            when(n_pairs.isNotNull(), col("wins")).alias("u_stat"),
            (1 - 2 * col("wins") / n_pairs).alias("rank_biserial"),
            when(all_tied, 1.0).otherwise(two_sided_normal_tail(z)).alias("p_value"),
        )
        .withColumn(
            "p_bonferroni", clip(col("p_value") * math.comb(len(levels), 2), upper=1)
        )
        .withColumn("significance", first_match(significance))
    )


def chi_square_test(counts_df: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Run Pearson's chi-square test of independence and compute Cramer's V.

    ``counts_df`` holds a ``count`` per pair of keys. Yates' correction is applied to 2 x 2 tables.
    """
    expected = (
        col("row_total").cast("double") * col("column_total") / col("grand_total")
    )
    deviation = F.abs(col("n_rows") - expected)
    sums_df = crosstab(counts_df, row_key, column_key).agg(
        sum_or_zero("n_rows").alias("n_rows"),
        F.size(collect_set(row_key)).alias("height"),
        count("*").alias("n_cells"),
        F.sum(deviation * deviation / expected).alias("plain"),
        F.sum(F.pow(clip(deviation - 0.5, lower=0), 2) / expected).alias("corrected"),
    )
    height = col("height")
    width = try_divide("n_cells", "height")
    dof = when((height > 1) & (width > 1), (height - 1) * (width - 1)).cast("int")
    statistic = when(dof == 1, col("corrected")).when(dof > 1, col("plain"))
    v = sqrt(try_divide(statistic, col("n_rows") * (least(height, width) - 1)))
    strength = first_match(
        [(v > 0.25, "large"), (v > 0.1, "moderate"), (v.isNotNull(), "small")]
    )
    return sums_df.select(
        "n_rows",
        dof.alias("dof"),
        statistic.alias("chi2"),
        chi_square_tail(statistic, dof).alias("p_value"),
        v.alias("cramers_v"),
        strength.alias("strength"),
    )


def _build_tie_aggregates(tie_count: Column) -> dict[str, Column]:
    t = tie_count.cast("double")
    return {
        "n_distinct": count_if(tie_count > 0),
        "tie_term": sum_or_zero(t * t * t - t),
    }


def _compute_rank_sums(
    df: DataFrame, value: str, factors: dict[str, Sequence]
) -> DataFrame:
    """Compute each factor's tie statistics and the size and rank sum of its non-empty ``groups``."""
    cohorts, records = [], []
    for factor, levels in factors.items():
        pooled_index = len(cohorts)
        cohorts += [
            col(factor).isin(*levels),
            *(col(factor) == level for level in levels),
        ]
        tie_count, rank = col("ties")[pooled_index], col("ranks")[pooled_index]
        level_counts = [col("ties")[i] for i in range(pooled_index + 1, len(cohorts))]
        groups = (
            struct(F.sum(n).alias("n"), F.sum(n * rank).alias("rank_sum"))
            for n in level_counts
        )
        non_empty_groups = F.filter(array(*groups), lambda group: group["n"] > 0)
        factor_stats = {
            "factor": factor,
            "n_rows": sum_or_zero(tie_count),
            "groups": non_empty_groups,
        }
        records.append(factor_stats | _build_tie_aggregates(tie_count))
    return aggregate_into_rows(compute_average_ranks(df, value, cohorts), records)


def _compute_u_statistics(
    df: DataFrame, value: str, group: str, levels: Sequence
) -> DataFrame:
    """Compute sample sizes, tie statistics and the first level's U for each pair of levels."""
    ties, ranks = col("ties"), col("ranks")
    records = (
        {
            "group_a": levels[a],
            "group_b": levels[b],
            "n_a": sum_or_zero(ties[a]),
            "n_b": sum_or_zero(ties[b]),
            # The average rank within b minus 0.5 counts b's smaller values plus half of its ties.
            "wins": F.sum(ties[a] * (ranks[b] - 0.5)),
            **_build_tie_aggregates(ties[a] + ties[b]),
        }
        for a, b in combinations(range(len(levels)), 2)
    )
    cohorts = [col(group) == level for level in levels]
    return aggregate_into_rows(compute_average_ranks(df, value, cohorts), records)
