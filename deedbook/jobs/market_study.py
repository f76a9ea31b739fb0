"""Run the end-to-end study on CSV extracts; report best-value neighborhoods and price drivers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, desc_nulls_last, lit

from deedbook.jobs import (
    analysis_table,
    dashboard_export,
    exploration,
    extraction,
    statistics,
    typed_sales,
)
from deedbook.jobs.support import log_report
from deedbook.operators.ranking import with_row_number_single_partition
from deedbook.operators.reshape import union_all
from deedbook.sources.tables import OutputFolder

FINDINGS = "findings"

# Each job writes to its own subdirectory to avoid table name collisions.
ANALYSES = {
    "exploration": exploration,
    "statistics": statistics,
    "dashboard": dashboard_export,
}


def run(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Run each stage on the persisted upstream output, then write, log and return the findings."""
    output = OutputFolder(spark, target, source)
    extraction.run(spark, source, target)
    analysis_table.run(spark, output.path(extraction.SNAPSHOT), target)
    typed_sales.run(spark, output.path(analysis_table.TABLE), target)
    for subdir, job in ANALYSES.items():
        job.run(spark, output.path(typed_sales.TABLE), output.path(subdir))
    return output.write_parquet(
        FINDINGS, log_report("finding", _build_findings(spark, output))
    )


def _build_findings(spark: SparkSession, output: OutputFolder) -> DataFrame:
    boroughs_df = dashboard_export.read_borough_kpis(spark, output.path("dashboard"))
    correlations_df = spark.read.parquet(output.path("exploration/price_correlations"))
    rankings_df = spark.read.parquet(output.path("exploration/neighborhood_rankings"))
    kruskal_df = spark.read.parquet(output.path("statistics/kruskal_wallis_tests"))

    prices_df = boroughs_df.withColumnRenamed("transaction_volume", "n_sales")
    best_value_df = rankings_df.filter("list_name = 'best_value'")
    location = concat_ws("/", "borough_name", "neighborhood")
    effect_sizes_df = with_row_number_single_partition(
        kruskal_df, [desc_nulls_last("eps2"), "factor"]
    )
    return union_all(
        [
            _select_finding(
                "borough_price",
                prices_df,
                "sort_rank",
                "borough_name",
                "median_sale_price",
            ),
            _select_finding(
                "price_driver", correlations_df, "sort_rank", "measure", "rho"
            ),
            _select_finding(
                "best_value",
                best_value_df,
                "list_rank",
                location,
                "median_price_per_sqft",
            ),
            _select_finding(
                "price_effect", effect_sizes_df, "sort_rank", "factor", "eps2"
            ),
        ]
    )


def _select_finding(
    name: str,
    rows: DataFrame,
    rank_col: str,
    subject_col: Column | str,
    metric_col: str,
) -> DataFrame:
    finding_df = rows.select(lit(name), rank_col, subject_col, metric_col, "n_sales")
    return finding_df.toDF("finding", "finding_rank", "subject", "figure", "n_sales")
