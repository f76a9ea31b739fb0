"""Queries that run the batch jobs end to end on a data directory, writing to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.jobs import (
    analysis_table,
    cleaning,
    dashboard_export,
    dashboard_panels,
    exploration,
    extraction,
    market_study,
    price_scoring,
    sales_etl,
    staged_refresh,
    statistics,
    typed_sales,
)
from deedbook.jobs.settings import Settings
from deedbook.queries.inputs import restore_extract_folder
from deedbook.sources.tables import table_path
from deedbook.storage.scratch import new_scratch_path


def sales_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL from CSV extracts to KPI tables, and return the cleaned sales."""
    source = restore_extract_folder(spark, data_dir)
    return sales_etl.run(spark, source, new_scratch_path(spark, "etl"))


def extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of the CSV extracts, and return its schema audit."""
    source = restore_extract_folder(spark, data_dir)
    return extraction.run(spark, source, new_scratch_path(spark, "extraction"))


def cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the CSV extracts with the analyst's IQR rules, and return the cleaned sales."""
    source = restore_extract_folder(spark, data_dir)
    return cleaning.run(spark, source, new_scratch_path(spark, "cleaning"))


def analytic_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw sales to the analysis table with flag columns, and return the table."""
    source = table_path(data_dir, "raw_sales")
    return analysis_table.run(spark, source, new_scratch_path(spark, "analysis"))


def typed_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table from raw sales, then derive and return typed sales with IDs."""
    target = new_scratch_path(spark, "typed")
    analysis_table.run(spark, table_path(data_dir, "raw_sales"), target)
    return typed_sales.run(spark, f"{target}/{analysis_table.TABLE}", target)


def exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory report tables, and return their sizes."""
    source = table_path(data_dir, "typed_sales")
    return exploration.run(spark, source, new_scratch_path(spark, "exploration"))


def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all test results, models, forecasts and segments, and return their summary."""
    source = table_path(data_dir, "typed_sales")
    return statistics.run(spark, source, new_scratch_path(spark, "statistics"))


def dashboard_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard bundle, and return its row-level extract."""
    source = table_path(data_dir, "typed_sales")
    return dashboard_export.run(spark, source, new_scratch_path(spark, "dashboard"))


def staged_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard from CSV extracts in stages, and return the published borough table."""
    source = restore_extract_folder(spark, data_dir)
    return staged_refresh.run(spark, source, new_scratch_path(spark, "refresh"))


def configured_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL with custom settings, and return the run report.

    Uses a $100 minimum price, a minimum of 50 sales per neighborhood and the US date format.
    """
    settings = Settings(min_price=100, min_volume=50, date_formats=["M/d/yyyy"])
    target = new_scratch_path(spark, "etl")
    sales_etl.run(spark, restore_extract_folder(spark, data_dir), target, settings)
    return sales_etl.report(spark, target)


def dashboard_panels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every dashboard panel for each saved view, and return the panels."""
    return dashboard_panels.run(spark, data_dir, new_scratch_path(spark, "panels"))


def price_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the price model, then score and return the notices in the sale feed."""
    target = new_scratch_path(spark, "scoring")
    price_scoring.fit(spark, table_path(data_dir, "typed_sales"), target)
    return price_scoring.value(spark, table_path(data_dir, "sale_feed"), target, target)


def market_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full market study from CSV extracts, and return its findings."""
    return market_study.run(
        spark, restore_extract_folder(spark, data_dir), new_scratch_path(spark, "study")
    )
