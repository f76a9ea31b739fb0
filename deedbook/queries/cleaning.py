"""Queries that parse and clean the raw sales and build the ETL KPI tables."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans import cleaning, etl_kpis
from deedbook.plans.cleaning import ETL_RULES, IQR_RULES, Cleaner
from deedbook.queries.inputs import load_raw
from deedbook.storage.scratch import stage_to_parquet


def _build_cleaner(spark: SparkSession, data_dir: str) -> Cleaner:
    return Cleaner(parse_raw_sales(spark, data_dir))


def _stage_kpi_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the KPI input columns to Parquet so that deduplication runs only once."""
    sales_df = cleaning.with_etl_features(etl_clean_sales(spark, data_dir))
    return stage_to_parquet(sales_df.selectExpr(*etl_kpis.KPI_INPUT_COLUMNS))


def parse_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw sales with numeric and date strings parsed into typed columns."""
    return cleaning.parse_sales(load_raw(spark, data_dir))


def etl_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated sales that pass the ETL cleaning rules."""
    return _build_cleaner(spark, data_dir).clean(ETL_RULES)


def etl_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by the ETL rules, by step and reason."""
    return _build_cleaner(spark, data_dir).funnel(ETL_RULES)


def iqr_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales with the analyst's IQR rules and add age, unit price, year and month."""
    return cleaning.with_analyst_features(
        _build_cleaner(spark, data_dir).clean(IQR_RULES)
    )


def iqr_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by the analyst's IQR rules, by step and reason."""
    return _build_cleaner(spark, data_dir).funnel(IQR_RULES)


def etl_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ETL-cleaned sales with the 21 columns that the dashboard reads."""
    return etl_kpis.dashboard_extract(
        cleaning.with_etl_features(etl_clean_sales(spark, data_dir))
    )


def etl_borough_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by the median price of ETL-cleaned sales."""
    return etl_kpis.compute_borough_kpis(_stage_kpi_input(spark, data_dir))


def etl_neighborhood_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighborhoods by the median unit price of ETL-cleaned sales."""
    return etl_kpis.compute_neighborhood_kpis(_stage_kpi_input(spark, data_dir))


def etl_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price, volume and value of ETL-cleaned sales by month."""
    return etl_kpis.compute_monthly_kpis(_stage_kpi_input(spark, data_dir))


def etl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize an ETL run, citywide and per borough."""
    return etl_kpis.build_run_summary(_stage_kpi_input(spark, data_dir))
