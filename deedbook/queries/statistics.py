"""Queries for ranks, correlations and hypothesis tests."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans import statistics
from deedbook.queries.inputs import load_market


def price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each market sale by price, citywide and within its borough."""
    return statistics.price_ranks(load_market(spark, data_dir))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Spearman correlations between eight sale measures."""
    return statistics.compute_spearman_matrix(load_market(spark, data_dir))


def approx_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Spearman correlations between eight sale measures to within 0.01."""
    return statistics.estimate_spearman_matrix(load_market(spark, data_dir))


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank seven measures by their Spearman correlation with price."""
    return statistics.compute_price_correlations(load_market(spark, data_dir))


def size_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and floor area."""
    return statistics.size_price_correlation(load_market(spark, data_dir))


def age_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and age, with and without controlling for size."""
    return statistics.age_price_correlation(load_market(spark, data_dir))


def borough_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of log price by borough, including the effect size."""
    return statistics.borough_anova(load_market(spark, data_dir))


def kruskal_wallis_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kruskal-Wallis tests of sale price by borough and by calendar month."""
    return statistics.run_kruskal_wallis_tests(load_market(spark, data_dir))


def pairwise_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test of sale price for each pair of boroughs."""
    return statistics.run_pairwise_mann_whitney(load_market(spark, data_dir))


def borough_class_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of independence between borough and building class."""
    return statistics.borough_class_chi_square(load_market(spark, data_dir))


def seasonal_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range between the lowest and highest median price by calendar month."""
    return statistics.compute_seasonal_price_range(load_market(spark, data_dir))
