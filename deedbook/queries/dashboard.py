"""Queries for the interactive dashboard."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans import dashboard
from deedbook.queries.inputs import load_market
from deedbook.sources.tables import load_table


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, value and average prices by borough and month, with totals."""
    return dashboard.compute_executive_kpis(load_market(spark, data_dir))


def quarterly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, value and average price by quarter and by year."""
    return dashboard.compute_quarterly_transactions(load_market(spark, data_dir))


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for each saved view."""
    property_types_df = load_table(spark, data_dir, "property_types")
    views_df = load_table(spark, data_dir, "dashboard_views")
    return dashboard.compute_saved_view_kpis(
        load_market(spark, data_dir), property_types_df, views_df
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for every combination of the five filters."""
    property_types_df = load_table(spark, data_dir, "property_types")
    return dashboard.build_filter_cube(load_market(spark, data_dir), property_types_df)


def property_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank property types by sales value, citywide and per borough."""
    property_types_df = load_table(spark, data_dir, "property_types")
    return dashboard.compute_property_type_performance(
        load_market(spark, data_dir), property_types_df
    )


def transaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sales by property type, season, price band and age band."""
    property_types_df = load_table(spark, data_dir, "property_types")
    return dashboard.compute_transaction_mix(
        load_market(spark, data_dir), property_types_df
    )
