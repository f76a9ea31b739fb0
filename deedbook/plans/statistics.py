"""Ranks, correlations and hypothesis tests over market sales.

At this sample size almost any difference is significant, so each test also reports an effect size.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    desc_nulls_last,
    inline,
    lit,
    map_from_entries,
    min_by,
    month,
    struct,
    when,
)

from deedbook.functions.features import BOROUGH_REPORT_ORDER
from deedbook.functions.numeric import exp10, first_match, pearson, round_columns
from deedbook.operators import correlation, inference
from deedbook.operators.lookup import Lookup
from deedbook.operators.quantiles import aggregate, median
from deedbook.operators.ranking import (
    compute_average_ranks,
    with_row_number_single_partition,
    collect_top_categories,
)
from deedbook.operators.reshape import (
    align_to_domain,
    create_literal_df,
    union_all,
    with_rollup_rows,
)
from deedbook.plans.exploration import BAR_LABEL_WIDTH, select_scatter_cohort
from deedbook.plans.market import (
    CONTINUOUS_MEASURES,
    UNIT_COUNTS,
    rename_count_column,
    filter_plausible_area,
)
from deedbook.plans.overview import LAZY_OVERVIEW, Overview
from deedbook.storage.scratch import checkpoint

MEASURES = tuple(sorted(CONTINUOUS_MEASURES + UNIT_COUNTS))

# Older buildings are too rare, and their build years too unreliable, to correlate age with price.
MAX_CORRELATED_AGE = 150

_PAIR_KEYS = ["measure_a", "measure_b"]


def price_ranks(market: DataFrame) -> DataFrame:
    """Rank each sale by price, citywide and within its borough. Ties get their average rank."""
    borough_conditions = [col("borough_name") == name for name in BOROUGH_REPORT_ORDER]
    price_ranks_df = compute_average_ranks(
        market, "sale_price", [lit(True), *borough_conditions]
    )
    ranked_df = Lookup.of(price_ranks_df, ["sale_price"]).attach(market)
    ranks = col("ranks")
    return ranked_df.select(
        "sale_id",
        "borough_name",
        "sale_price",
        ranks[0].alias("city_rank"),
        col("ties")[0].alias("n_tied"),
        first_match(
            (condition, ranks[i]) for i, condition in enumerate(borough_conditions, 1)
        ).alias("borough_rank"),
    )


def _fill_missing_pairs(
    correlations_df: DataFrame, pairs: Sequence[correlation.Pair]
) -> DataFrame:
    """Add a zero-count row for each measure pair with no complete observations."""
    pairs_df = create_literal_df(
        correlations_df.sparkSession, pairs, "measure_a string, measure_b string"
    )
    return rename_count_column(
        align_to_domain(correlations_df, pairs_df, _PAIR_KEYS).fillna(0, ["n_rows"])
    )


def compute_spearman_matrix(market: DataFrame) -> DataFrame:
    """Compute the exact Spearman correlation for every ordered pair of measures."""
    pairs = list(combinations_with_replacement(MEASURES, 2))
    upper_triangle_df = _fill_missing_pairs(correlation.spearman(market, pairs), pairs)
    a, b = map(col, _PAIR_KEYS)
    symmetric_pairs = array(
        struct(a, b), struct(b.alias("measure_a"), a.alias("measure_b"))
    )
    return upper_triangle_df.select(
        inline(array_distinct(symmetric_pairs)), "n_sales", "rho"
    )


def estimate_spearman_matrix(market: DataFrame, max_error: float = 0.01) -> DataFrame:
    """Estimate pairwise Spearman correlations to within ``max_error``, without a global sort."""
    pairs = list(combinations(MEASURES, 2))
    estimates_df = correlation.approx_spearman(market, pairs, max_error)
    return _fill_missing_pairs(estimates_df, pairs).withColumnRenamed(
        "rho", "approx_rho"
    )


def compute_price_correlations(market: DataFrame) -> DataFrame:
    """Rank the other measures by their Spearman correlation with sale price."""
    pairs = [(name, "sale_price") for name in MEASURES if name != "sale_price"]
    return order_by_price_correlation(
        _fill_missing_pairs(correlation.spearman(market, pairs), pairs)
    )


def order_by_price_correlation(matrix_df: DataFrame) -> DataFrame:
    """Derive the result of :func:`compute_price_correlations` from a precomputed matrix."""
    correlations_df = matrix_df.filter(
        "measure_b = 'sale_price' AND measure_a != measure_b"
    ).select(col("measure_a").alias("measure"), "n_sales", "rho")
    ranked_df = with_row_number_single_partition(
        correlations_df, [desc_nulls_last("rho"), "measure"]
    )
    return ranked_df.withColumns(round_columns(["rho"], 3))


def size_price_correlation(market: DataFrame) -> DataFrame:
    """Return one row with the log-log Pearson and Spearman correlations of floor area and price."""
    cohort_df = select_scatter_cohort(market)
    spearman_df = correlation.spearman(cohort_df, [("gross_square_feet", "sale_price")])
    pearson_df = aggregate(
        cohort_df, n_sales=count("*"), pearson_log=pearson("log_sqft", "log_price")
    )
    return pearson_df.withColumn("spearman_rho", spearman_df.select("rho").scalar())


def age_price_correlation(market: DataFrame) -> DataFrame:
    """Correlate building age with log price, citywide and per borough.

    Reports Pearson, Spearman and the partial correlation controlling for floor area.
    """
    cohort_df = filter_plausible_area(market).filter(
        col("building_age").between(0, MAX_CORRELATED_AGE)
    )
    rollup_df = with_rollup_rows(cohort_df, "borough_name")
    group_keys = ["borough_name"]
    pearson_df = correlation.partial_correlation(
        rollup_df, "building_age", "log_price", "log_sqft", group_keys
    )
    spearman_df = correlation.spearman(
        rollup_df, [("building_age", "sale_price")], group_keys
    )
    return (
        rename_count_column(pearson_df)
        .join(
            spearman_df.select(*group_keys, col("rho").alias("spearman_rho")),
            group_keys,
        )
        .select(*group_keys, "n_sales", "pearson_r", "spearman_rho", "partial_r")
    )


def borough_anova(market: DataFrame) -> DataFrame:
    """Run a one-way ANOVA to test whether mean log price differs between boroughs."""
    return rename_count_column(
        inference.anova_oneway(market, "log_price", "borough_name")
    )


def run_kruskal_wallis_tests(market: DataFrame) -> DataFrame:
    """Run Kruskal-Wallis tests of sale price by borough and by calendar month."""
    sales_df = market.select(
        "sale_price",
        col("borough_name").alias("borough"),
        month("sale_date").alias("month"),
    )
    factors = {"borough": BOROUGH_REPORT_ORDER, "month": range(1, 13)}
    return rename_count_column(
        inference.kruskal_wallis_test(sales_df, "sale_price", factors)
    )


def run_pairwise_mann_whitney(market: DataFrame) -> DataFrame:
    """Run a Mann-Whitney U test of sale price for each pair of boroughs.

    A positive ``rank_biserial`` means that ``borough_a`` is cheaper.
    """
    results_df = inference.pairwise_mann_whitney(
        market, "sale_price", "borough_name", BOROUGH_REPORT_ORDER
    )
    medians_df = aggregate(market, ["borough_name"], log_median=median("log_price"))
    median_map_df = medians_df.agg(
        map_from_entries(collect_list(struct(*medians_df.columns)))
    )
    log_medians = col("log_medians")
    return results_df.withColumn("log_medians", median_map_df.scalar()).select(
        col("group_a").alias("borough_a"),
        col("group_b").alias("borough_b"),
        "n_a",
        "n_b",
        "u_stat",
        "rank_biserial",
        exp10(log_medians[col("group_a")] - log_medians[col("group_b")]).alias(
            "median_ratio"
        ),
        "p_value",
        "p_bonferroni",
        "significance",
    )


def borough_class_chi_square(
    market: DataFrame, overview: Overview = LAZY_OVERVIEW
) -> DataFrame:
    """Run chi-square tests of independence between borough and building class.

    One test covers the eight most frequent classes, the other the five shown in the chart.
    """
    building_class = col("building_class")
    counts_df = checkpoint(overview.counts(market, "borough_name", "building_class"))
    top_classes = collect_top_categories(counts_df, "building_class", 8, weight="count")
    truncated_class = building_class.substr(1, BAR_LABEL_WIDTH)
    labels_by_test = {
        "top8": when(building_class.isin(top_classes), building_class),
        "top5_short": when(building_class.isin(top_classes[:5]), truncated_class),
    }
    result_dfs = (
        inference.chi_square_test(
            counts_df.withColumn("class", label), "borough_name", "class"
        ).select(lit(name).alias("test_name"), "*")
        for name, label in labels_by_test.items()
    )
    return rename_count_column(union_all(result_dfs))


def compute_seasonal_price_range(market: DataFrame) -> DataFrame:
    """Return one row with the calendar months that have the lowest and highest median price.

    Ties resolve to the earlier month.
    """
    monthly_medians_df = aggregate(
        market.withColumn("month", month("sale_date")),
        ["month"],
        price=median("sale_price"),
    )
    return aggregate(
        monthly_medians_df,
        low_month=min_by("month", struct("price", "month")),
        high_month=min_by("month", struct(-col("price"), "month")),
        low_median=F.min("price"),
        high_median=F.max("price"),
        range_pct=(F.max("price") / F.min("price") - 1) * 100,
    )
