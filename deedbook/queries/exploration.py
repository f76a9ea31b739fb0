"""Queries for the tables in the exploratory data analysis report."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans import exploration
from deedbook.queries.inputs import load_market


def central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and mode of price, areas, age and unit price."""
    return exploration.central_tendency(load_market(spark, data_dir))


def spread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, standard deviation and IQR of price, areas, age and unit price."""
    return exploration.spread_summary(load_market(spark, data_dir))


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and kurtosis of price, areas, age and unit price."""
    return exploration.distribution_shape(load_market(spark, data_dir))


def log_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier fences for log price and the share of sales outside them."""
    return exploration.log_price_outliers(load_market(spark, data_dir))


def capped_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all market sales with outliers in price, unit count and age capped."""
    return exploration.cap_outliers(load_market(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bins for the five histograms of price, area, unit price and age."""
    return exploration.measure_histograms(load_market(spark, data_dir))


def unit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by number of residential units."""
    return exploration.unit_histogram(load_market(spark, data_dir))


def unit_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, standard deviation, min and max of the three unit counts."""
    return exploration.unit_count_summary(load_market(spark, data_dir))


def top_unit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each unit count column."""
    return exploration.top_unit_values(load_market(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent values of borough, building class and tax class."""
    return exploration.category_frequencies(load_market(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20,000 sales with their price and floor area."""
    return exploration.scatter_sample(load_market(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles and whiskers for prices by borough and by building class."""
    return exploration.box_stats(load_market(spark, data_dir))


def age_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price by 20-year age band, citywide and per borough."""
    return exploration.compute_age_price_curve(load_market(spark, data_dir))


def borough_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sales by borough and the five most frequent building classes."""
    return exploration.borough_class_crosstab(load_market(spark, data_dir))


def tax_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sales by tax class within each borough."""
    return exploration.tax_class_shares(load_market(spark, data_dir))


def unit_price_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median unit price by borough for the three most frequent building classes."""
    return exploration.compute_unit_price_by_class(load_market(spark, data_dir))


def mix_adjusted_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's premium per square foot, before and after adjusting for class mix."""
    return exploration.compute_mix_adjusted_premiums(load_market(spark, data_dir))


def volume_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by borough, pivoted to one column per calendar month."""
    return exploration.volume_pivot(load_market(spark, data_dir))


def monthly_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly price quartiles, citywide and per borough."""
    return exploration.compute_monthly_price_bands(load_market(spark, data_dir))


def largest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-priced market sales."""
    return exploration.get_top_sales_by_price(load_market(spark, data_dir))


def approx_market_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and unit price percentiles citywide, per borough and per neighborhood."""
    return exploration.estimate_market_quantiles(load_market(spark, data_dir))
