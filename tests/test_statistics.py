"""Verify correlations and hypothesis tests against textbook values and brute-force results."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import month

from deedbook.functions.features import BOROUGH_REPORT_ORDER
from deedbook.operators import correlation, inference
from deedbook.operators.reshape import create_literal_df
from deedbook.plans import statistics
from deedbook.queries.inputs import load_market
from tests.builders import market, generate_random_sales, values


@pytest.fixture(scope="module")
def sales(spark):
    classes = [f"{n % 4} A CLASS WITH A LONG NAME {n}" for n in range(10)]
    rng = np.random.default_rng(1)
    records = (
        sale | {"building_class_category": classes[min(rng.integers(10, size=2))]}
        for sale in generate_random_sales(600)
    )
    return market(spark, records)


@pytest.fixture(scope="module")
def frame(sales) -> pd.DataFrame:
    return sales.withColumn("month", month("sale_date")).toPandas()


def build_grouped_samples(spark, *samples):
    records = [
        (name, value) for name, sample in zip("abc", samples) for value in sample
    ]
    return create_literal_df(spark, records, "name string, x double")


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability by recurrence from 1 or 2 degrees of freedom."""
    half = statistic / 2
    p_value = math.erfc(math.sqrt(half)) if dof % 2 else math.exp(-half)
    for k in range(2 - dof % 2, dof, 2):
        p_value += half ** (k / 2) * math.exp(-half) / math.gamma(k / 2 + 1)
    return p_value


def test_spearman_drops_nulls_pairwise(sales, frame, any_size):
    expected = frame[list(statistics.MEASURES)].corr("spearman")
    matrix = statistics.compute_spearman_matrix(sales).collect()
    assert len(matrix) == 64
    for a, b, n_sales, rho in matrix:
        assert n_sales == (frame[a].notna() & frame[b].notna()).sum()
        assert rho == pytest.approx(expected[a][b], abs=1e-12)


def test_estimated_spearman_matrix_is_close_to_exact(spark, data_dir):
    measures_df = load_market(spark, data_dir).select(*statistics.MEASURES)
    measures_pdf = measures_df.toPandas()
    exact = measures_pdf.corr("spearman")
    estimates = statistics.estimate_spearman_matrix(measures_df).collect()
    assert {row[:2] for row in estimates} == set(combinations(sorted(measures_pdf), 2))
    for a, b, n_sales, rho in estimates:
        assert n_sales == len(measures_pdf[[a, b]].dropna())
        assert rho == pytest.approx(exact[a][b], abs=0.01)


def test_correlation_is_null_for_constant_and_all_null_measures(spark):
    sales = market(
        spark, [{"sale_price": 100.0 * n, "total_units": None} for n in (1, 2, 3)]
    )
    actual = {
        name: tuple(stats)
        for name, *stats in statistics.compute_price_correlations(sales).collect()
    }
    assert actual["price_per_sqft"] == (3, 1, 1)
    assert actual["building_age"] == (3, None, 2)
    assert actual["total_units"] == (0, None, 7)


def test_approx_spearman_is_within_error_bound_on_adversarial_data(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=6000)
    pdf = pd.DataFrame(
        {
            "smooth": np.exp(base + rng.normal(size=6000)),
            "one_cell": 1e9 + base,
            "hot_value": np.where(rng.random(6000) < 0.9, 1000, 1000 + base),
            "rare": np.where(np.abs(base) < 0.004, base, np.nan),
        }
    )
    pairs = list(combinations(pdf, 2))
    df = spark.createDataFrame(pdf).replace(math.nan, None)
    estimates = correlation.approx_spearman(df, pairs).collect()
    assert len(estimates) == len(pairs)
    for a, b, _, rho in estimates:
        assert rho == pytest.approx(pdf.corr("spearman")[a][b], abs=0.01)


def test_partial_correlation_matches_residual_correlation(sales, frame):
    cohort = frame[(frame.gross_square_feet > 100) & frame.building_age.between(0, 150)]
    log_area = np.log10(cohort.gross_square_feet)
    residuals = [
        column - np.polyval(np.polyfit(log_area, column, 1), log_area)
        for column in (cohort.building_age, cohort.log_price)
    ]
    citywide = (
        statistics.age_price_correlation(sales).where("borough_name = 'ALL'").first()
    )
    assert citywide["n_sales"] == len(cohort)
    assert citywide["partial_r"] == pytest.approx(np.corrcoef(residuals)[0, 1])


def test_partial_correlation_is_null_when_collinear_with_control(spark):
    df = spark.range(9).selectExpr(
        "id / 7 AS control", "3 * id / 7 + 1 AS x", "id % 4 AS y"
    )
    actual = correlation.partial_correlation(df, "x", "y", "control").first()
    assert actual["pearson_r"] is not None and actual["partial_r"] is None


def test_hypothesis_tests_match_textbook_values(spark):
    df = build_grouped_samples(spark, [1, 2, 3], [4, 5, 6], [7, 8, 9])
    anova = inference.anova_oneway(df, "x", "name").first()
    assert tuple(anova) == pytest.approx((9, 3, 54, 6, 27, 0.001, 0.9))
    kruskal = inference.kruskal_wallis_test(
        df, "x", {"name": ["a", "b", "c", "absent"]}
    ).first()
    assert tuple(kruskal)[1:] == pytest.approx((9, 3, 0, 7.2, math.exp(-3.6), 5.2 / 6))
    u_test = inference.pairwise_mann_whitney(df, "x", "name", ["a", "b"]).first()
    assert (u_test["u_stat"], u_test["rank_biserial"], u_test["significance"]) == (
        0,
        1,
        "NO",
    )


@pytest.mark.parametrize("samples", [([1, 2],), ([1], [2]), ([0.1] * 3, [0.1] * 7), ()])
def test_hypothesis_tests_return_null_for_degenerate_samples(spark, samples):
    df = build_grouped_samples(spark, *samples)
    assert values(inference.anova_oneway(df, "x", "name"), "f_stat", "p_value") == [
        (None, None)
    ]
    kruskal_df = inference.kruskal_wallis_test(df, "x", {"name": ["a", "b"]})
    assert values(kruskal_df, "h_stat", "p_value", "eps2") == [(None, None, None)]


def test_mann_whitney_handles_tied_and_empty_groups(spark):
    result_df = inference.pairwise_mann_whitney(
        build_grouped_samples(spark, [5, 5], [5]), "x", "name", "abc"
    )
    assert values(result_df, *result_df.columns) == [
        ("a", "b", 2, 1, 1, 0, 1, 1, "NO"),
        ("a", "c", 2, 0, None, None, None, None, None),
        ("b", "c", 1, 0, None, None, None, None, None),
    ]


def test_anova_matches_brute_force(sales, frame):
    valid_pdf = frame.dropna(subset="borough_name")
    group_means = valid_pdf.groupby("borough_name").log_price.transform("mean")
    ss_between = ((group_means - valid_pdf.log_price.mean()) ** 2).sum()
    ss_within = ((valid_pdf.log_price - group_means) ** 2).sum()
    dof = len(valid_pdf) - 5
    within_ratio = ss_within / (ss_within + ss_between)
    p_value = within_ratio ** (dof / 2) * (1 + dof / 2 * (1 - within_ratio))
    expected = (
        len(valid_pdf),
        5,
        ss_between,
        ss_within,
        ss_between / 4 / (ss_within / dof),
        p_value,
        1 - within_ratio,
    )
    actual = tuple(statistics.borough_anova(sales).first())
    assert actual == pytest.approx(expected, abs=0, rel=1e-9)


def test_kruskal_wallis_matches_brute_force(sales, frame, any_size):
    actual = {
        factor: stats
        for factor, *stats in statistics.run_kruskal_wallis_tests(sales).collect()
    }
    for factor, column in {"borough": "borough_name", "month": "month"}.items():
        valid_pdf = frame.dropna(subset=column)
        ranks = valid_pdf.sale_price.rank()
        ties = valid_pdf.sale_price.value_counts()
        n, k = len(valid_pdf), valid_pdf[column].nunique()
        h = (
            (n - 1)
            * ranks.groupby(valid_pdf[column]).transform("mean").var()
            / ranks.var()
        )
        p_value = chi_square_tail(h, k - 1)
        effect_size = (h - k + 1) / (n - k)
        expected = (n, k, (ties**3 - ties).sum(), h, p_value, effect_size)
        assert actual[factor] == pytest.approx(expected, abs=0, rel=1e-9)


def test_mann_whitney_matches_brute_force(sales, frame, any_size):
    actual = {
        (row[0], row[1]): row
        for row in statistics.run_pairwise_mann_whitney(sales).collect()
    }
    assert set(actual) == set(combinations(BOROUGH_REPORT_ORDER, 2))
    for pair, row in actual.items():
        a, b = (
            frame.sale_price[frame.borough_name == name].to_numpy() for name in pair
        )
        n_pairs = len(a) * len(b)
        ranks = pd.Series(np.r_[a, b]).rank()
        u = (a[:, None] > b).sum() + (a[:, None] == b).sum() / 2
        z = (abs(u - n_pairs / 2) - 0.5) / math.sqrt(n_pairs / len(ranks) * ranks.var())
        p = min(1, math.erfc(z / math.sqrt(2)))
        median_ratio = 10 ** (np.median(np.log10(a)) - np.median(np.log10(b)))
        expected = (
            len(a),
            len(b),
            u,
            1 - 2 * u / n_pairs,
            median_ratio,
            p,
            min(1, 10 * p),
        )
        assert row[2:-1] == pytest.approx(expected, abs=0, rel=1e-9)
        assert row[-1] == ("YES ***" if p < 0.0001 else "YES *" if p < 0.005 else "NO")


def test_chi_square_matches_brute_force(sales, frame):
    counts = frame.building_class.value_counts()
    ranked_classes = sorted(counts.index, key=lambda name: (-counts[name], name))
    actual = {
        name: stats
        for name, *stats in statistics.borough_class_chi_square(sales).collect()
    }
    for name, n_classes, width in (("top8", 8, None), ("top5_short", 5, 22)):
        top_pdf = frame[frame.building_class.isin(ranked_classes[:n_classes])]
        observed = pd.crosstab(
            top_pdf.borough_name, top_pdf.building_class.str[:width]
        ).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        chi2 = ((observed - expected) ** 2 / expected).sum()
        dof = np.prod(np.array(observed.shape) - 1)
        cramers_v = math.sqrt(chi2 / observed.sum() / (min(observed.shape) - 1))
        p_value = chi_square_tail(chi2, dof)
        assert actual[name][:-1] == pytest.approx(
            [observed.sum(), dof, chi2, p_value, cramers_v]
        )


def test_chi_square_applies_yates_correction_and_is_null_for_single_row(spark):
    counts_df = (
        build_grouped_samples(spark, [1] * 10, [2] * 10).groupBy("name", "x").count()
    )
    result = inference.chi_square_test(counts_df, "name", "x").first()
    assert (result["chi2"], result["cramers_v"]) == pytest.approx((16.2, 0.9))
    assert result["strength"] == "large"
    single_row_result = inference.chi_square_test(
        counts_df.where("x = 1"), "name", "x"
    ).first()
    assert tuple(single_row_result) == (10, *[None] * 5)


def test_partial_correlation_equals_pearson_when_area_is_constant(spark):
    exponents = enumerate([4, 6, 5, 7])
    sales = [
        {"year_built": 2022.0 - age, "sale_price": 10.0**exp} for age, exp in exponents
    ]
    result_df = statistics.age_price_correlation(market(spark, sales))
    assert (
        values(result_df, "pearson_r", "partial_r") == [pytest.approx((0.8, 0.8))] * 2
    )
