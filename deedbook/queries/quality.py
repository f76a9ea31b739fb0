"""Queries that profile the raw sales and validate the cleaning results."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators import profiling
from deedbook.plans import quality
from deedbook.queries.cleaning import iqr_clean_sales
from deedbook.queries.inputs import load_raw


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles per raw numeric column."""
    return profiling.describe_numeric(load_raw(spark, data_dir))


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, cardinality and most frequent value per raw string column."""
    return profiling.describe_text(load_raw(spark, data_dir))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and dash placeholders in each raw column."""
    return profiling.count_missing_values(load_raw(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column in a single pass, without shuffling values."""
    return profiling.estimate_cardinalities(load_raw(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, including rows differing only in index, apartment number or formatting."""
    return quality.audit_duplicates(load_raw(spark, data_dir))


def normalise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace and case in addresses and labels."""
    return quality.standard_labels(load_raw(spark, data_dir))


def unit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each sale's residential and commercial units sum to its total units."""
    return quality.check_unit_consistency(load_raw(spark, data_dir))


def valid_build_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a valid build year, along with the derived building ages."""
    return quality.filter_valid_build_years(load_raw(spark, data_dir))


def area_trim_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many rows each of the two floor area outlier rules would remove."""
    return quality.compare_area_trim_rules(load_raw(spark, data_dir))


def cleaning_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retained sales and median prices across the three cleaning rule sets."""
    return quality.compare_cleaning_rules(load_raw(spark, data_dir))


def cleaned_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pre-release data quality report for sales cleaned with the analyst's IQR rules."""
    return quality.build_quality_report(iqr_clean_sales(spark, data_dir))
