"""Batch ETL from CSV extracts to cleaned sales, three KPI tables and a dashboard extract."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.jobs.settings import Settings
from deedbook.jobs.support import REJECTED_LINES, log_report, write_tables
from deedbook.operators.profiling import count_missing_values
from deedbook.operators.reshape import ALL, union_all
from deedbook.plans import etl_kpis
from deedbook.plans.cleaning import ETL_RULES, Cleaner, parse_sales, with_etl_features
from deedbook.plans.kpis import compute_citywide_medians
from deedbook.sources.extracts import open_extracts
from deedbook.sources.tables import OutputFolder, read_csv
from deedbook.storage.scratch import stage_to_parquet


def run(
    spark: SparkSession, source: str, target: str, settings: Settings = Settings()
) -> DataFrame:
    """Write all tables as CSV, log the funnel and the summary, and return the cleaned sales."""
    output = OutputFolder(spark, target, source)
    extracts = open_extracts(spark, source)
    parsed = stage_to_parquet(
        parse_sales(extracts.records(), date_formats=settings.date_formats)
    )
    cleaner = Cleaner(parsed, settings.min_price)
    sales = with_etl_features(stage_to_parquet(cleaner.clean(ETL_RULES)))
    city_medians = compute_citywide_medians(sales, "sale_price")
    tables = {
        "cleaning_funnel": lambda: log_report(
            "cleaning step", cleaner.funnel(ETL_RULES, sales)
        ),
        "sales_cleaned": lambda: sales,
        "kpi_borough": lambda: etl_kpis.compute_borough_kpis(
            sales, city_medians
        ).orderBy("sort_rank"),
        "kpi_neighborhood": lambda: etl_kpis.compute_neighborhood_kpis(
            sales, city_medians, settings.min_volume
        ).orderBy("sort_rank"),
        "kpi_monthly": lambda: etl_kpis.compute_monthly_kpis(sales).orderBy("period"),
        "dashboard_extract": lambda: etl_kpis.dashboard_extract(sales),
        "run_summary": lambda: log_report("summary", etl_kpis.build_run_summary(sales)),
        "hidden_blanks": lambda: _count_blank_strings(parsed),
        REJECTED_LINES: extracts.rejects,
    }
    write_tables(spark, output.write_csv, tables)
    return sales


def report(spark: SparkSession, target: str) -> DataFrame:
    """Union a completed run's blank-string counts, monthly KPIs and neighborhood KPIs."""
    volume_and_price = "bigint(transaction_volume)", "double(median_sale_price)"
    sections = {
        "hidden_blanks": (
            "'blanks'",
            f"'{ALL}'",
            "column_name",
            "bigint(n_blank)",
            "double(NULL)",
        ),
        "kpi_monthly": ("'month'", f"'{ALL}'", "left(period, 7)", *volume_and_price),
        "kpi_neighborhood": (
            "'neighborhood'",
            "borough_name",
            "neighborhood",
            *volume_and_price,
        ),
    }
    return union_all(
        read_csv(spark, f"{target}/{table}")
        .selectExpr(*columns)
        .toDF("section", "borough_name", "item", "n_rows", "median_sale_price")
        for table, columns in sections.items()
    )


def _count_blank_strings(df: DataFrame) -> DataFrame:
    strings_df = df.select(*(name for name, dtype in df.dtypes if dtype == "string"))
    return (
        count_missing_values(strings_df)
        .select("column_name", "n_blank")
        .filter("n_blank > 0")
    )
