"""Profile and clean CSV extracts, remove area outliers using IQR fences and validate the result."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.jobs.settings import Settings
from deedbook.jobs.support import REJECTED_LINES, log, log_report, write_tables
from deedbook.operators.profiling import count_missing_values
from deedbook.plans import quality
from deedbook.plans.cleaning import (
    IQR_RULES,
    Cleaner,
    parse_sales,
    with_analyst_features,
)
from deedbook.schemas import RAW_SALES
from deedbook.sources.extracts import open_extracts
from deedbook.sources.tables import OutputFolder
from deedbook.storage.scratch import stage_to_parquet


def run(
    spark: SparkSession, source: str, target: str, settings: Settings = Settings()
) -> DataFrame:
    """Write the cleaned sales and data quality reports as CSV, and return the cleaned sales."""
    output = OutputFolder(spark, target, source)
    extracts = open_extracts(spark, source)
    raw_df = stage_to_parquet(extracts.records().selectExpr(*RAW_SALES))
    cleaner = Cleaner(
        parse_sales(raw_df, date_formats=settings.date_formats), settings.min_price
    )
    sales_df = with_analyst_features(stage_to_parquet(cleaner.clean(IQR_RULES)))
    log.info("floor areas kept: %s", cleaner.fences(IQR_RULES.area_rule))
    log.info("the cleaned table has %d columns", len(sales_df.columns))
    tables = {
        "raw_duplicates": lambda: log_report(
            "before cleaning", quality.count_exact_duplicates(raw_df)
        ),
        "raw_missing_values": lambda: log_report(
            "before cleaning", count_missing_values(raw_df)
        ),
        "cleaning_funnel": lambda: log_report(
            "cleaning step", cleaner.funnel(IQR_RULES)
        ),
        "sales_cleaned": lambda: sales_df,
        "release_check": lambda: log_report(
            "after cleaning", quality.build_quality_report(sales_df)
        ),
        REJECTED_LINES: extracts.rejects,
    }
    write_tables(spark, output.write_csv, tables)
    return sales_df
