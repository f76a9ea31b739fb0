"""Publish the dashboard bundle: five KPI tables and a row-level extract of market sales."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedbook.jobs.settings import Settings
from deedbook.jobs.support import log_report, write_tables
from deedbook.plans import kpis
from deedbook.plans.market import get_market_sales
from deedbook.schemas import TYPED_SALES
from deedbook.sources.tables import OutputFolder, read_csv, read_parquet

REQUIRED_COLUMNS = tuple(name for name in TYPED_SALES if name != "sale_id")

TABLES = (
    "kpi_borough",
    "kpi_neighborhood",
    "kpi_building_class",
    "kpi_monthly",
    "kpi_borough_class",
    "dashboard_extract",
    "headline",
)

_BOROUGH_KPI_SCHEMA = (
    "borough_name string, median_sale_price double, median_price_per_sqft double, "
    "transaction_volume bigint, price_iqr double, median_gross_sqft double, "
    "median_building_age double, total_sales_value double, affordability_index double, "
    "affordability_ppsqft_idx double, sort_rank int"
)


def run(
    spark: SparkSession, source: str, target: str, settings: Settings = Settings()
) -> DataFrame:
    """Write the bundle as CSV from a typed sales or analysis table, and return the extract."""
    output = OutputFolder(spark, target, source)
    sales_df = read_parquet(spark, source, REQUIRED_COLUMNS)
    market_df = get_market_sales(sales_df)
    city_medians = kpis.compute_citywide_medians(
        market_df, "sale_price", "price_per_sqft"
    )
    extract_df = kpis.dashboard_extract(market_df)

    def build_min_volume_report(report_fn: Callable[..., DataFrame]) -> DataFrame:
        return report_fn(market_df, city_medians, settings.min_volume).orderBy(
            "sort_rank"
        )

    tables = {
        "kpi_borough": lambda: kpis.compute_borough_kpis(
            market_df, city_medians
        ).orderBy("sort_rank"),
        "kpi_neighborhood": lambda: build_min_volume_report(kpis.neighborhood_kpis),
        "kpi_building_class": lambda: build_min_volume_report(kpis.building_class_kpis),
        "kpi_monthly": lambda: kpis.compute_monthly_kpis(market_df).orderBy("period"),
        "kpi_borough_class": lambda: kpis.compute_borough_class_kpis(market_df).orderBy(
            "borough_name", "bcc_short"
        ),
        "dashboard_extract": lambda: extract_df.drop("sale_id"),
        "headline": lambda: log_report(
            "headline", kpis.compute_headline_kpis(sales_df)
        ),
    }
    write_tables(spark, output.write_csv, tables)
    return extract_df


def read_borough_kpis(spark: SparkSession, target: str) -> DataFrame:
    """Read the borough KPI table from a published bundle."""
    return read_csv(spark, f"{target}/kpi_borough", _BOROUGH_KPI_SCHEMA)
