"""Write all exploratory analysis reports, one table per market chart or summary."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deedbook.jobs.support import compute_once, log_report, write_tables
from deedbook.operators.groupings import aggregate_concurrently
from deedbook.operators.reshape import create_literal_df
from deedbook.plans import exploration, kpis, neighborhoods, statistics
from deedbook.plans.market import (
    in_report_order,
    get_market_sales,
    summarise_market_split,
)
from deedbook.plans.overview import Overview
from deedbook.schemas import TYPED_SALES
from deedbook.sources.tables import OutputFolder, read_parquet
from deedbook.storage.scratch import checkpoint

REQUIRED_COLUMNS = tuple(
    name for name in TYPED_SALES if name not in ("address", "zip_code")
)

# Reports that scan the sales independently.
REPORTS = {
    "size_price_correlation": statistics.size_price_correlation,
    "scatter_sample": exploration.scatter_sample,
    "top_unit_values": exploration.top_unit_values,
    "unit_histogram": exploration.unit_histogram,
}

# Reports that share the citywide profile and category counts, ordered slowest first.
OVERVIEW_REPORTS = {
    "box_stats": exploration.box_stats,
    "measure_histograms": exploration.measure_histograms,
    "borough_class_chi_square": statistics.borough_class_chi_square,
    "central_tendency": exploration.central_tendency,
    "log_price_outliers": exploration.log_price_outliers,
    "category_frequencies": exploration.category_frequencies,
    "borough_class_crosstab": exploration.borough_class_crosstab,
    "tax_class_shares": exploration.tax_class_shares,
    "volume_pivot": exploration.volume_pivot,
    "spread_summary": exploration.spread_summary,
    "unit_count_summary": exploration.unit_count_summary,
    "distribution_shape": exploration.distribution_shape,
}

# Grouped aggregates that are written without further transformation.
PLAIN_GROUPINGS = ("monthly_price_bands", "age_price_curve", "unit_price_by_class")

# Reports derived from the remaining grouped aggregates.
GROUPING_REPORTS = {
    "neighborhood_rankings": ("neighborhoods", neighborhoods.neighborhood_rankings),
    "top_neighborhoods_per_borough": (
        "neighborhoods",
        neighborhoods.top_neighborhoods_per_borough,
    ),
    "market_map": ("neighborhoods", neighborhoods.market_map),
    "borough_breakdown": ("boroughs", in_report_order),
}


def run(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write all reports as Parquet; return row counts and the input's market/transfer split."""
    output = OutputFolder(spark, target, source)
    sales_df = read_parquet(spark, source, REQUIRED_COLUMNS)
    market_df = get_market_sales(sales_df)
    get_corr_matrix = compute_once(
        lambda: checkpoint(statistics.compute_spearman_matrix(market_df))
    )
    get_overview = compute_once(lambda: Overview.of(market_df))
    get_aggregates = compute_once(
        lambda: _compute_grouped_quantiles(market_df, get_overview())
    )

    def build_overview_report(report_fn: Callable[..., DataFrame]) -> DataFrame:
        return report_fn(market_df, overview=get_overview())

    def get_aggregate(name: str) -> DataFrame:
        return get_aggregates()[name]

    def build_aggregate_report(
        name: str, report_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return report_fn(get_aggregate(name))

    tables = {
        "spearman_matrix": get_corr_matrix,
        **{name: partial(report_fn, market_df) for name, report_fn in REPORTS.items()},
        **{name: partial(get_aggregate, name) for name in PLAIN_GROUPINGS},
        **{
            name: partial(build_overview_report, report_fn)
            for name, report_fn in OVERVIEW_REPORTS.items()
        },
        **{
            name: partial(build_aggregate_report, *spec)
            for name, spec in GROUPING_REPORTS.items()
        },
        "price_correlations": lambda: statistics.order_by_price_correlation(
            get_corr_matrix()
        ),
    }
    row_counts = write_tables(
        spark, lambda name, df: output.write_parquet(name, df).count(), tables
    )
    market_split = log_report("input", summarise_market_split(sales_df)).first()
    return create_literal_df(
        spark,
        [(name, n_rows, *market_split) for name, n_rows in row_counts.items()],
        "table_name string, n_rows bigint, "
        "total_rows bigint, market_rows bigint, transfer_rows bigint, market_share double",
    )


def _compute_grouped_quantiles(
    market: DataFrame, overview: Overview
) -> dict[str, DataFrame]:
    """Compute quantiles for five groupings using shared scans of the sales."""
    grouping_specs = {
        "monthly_price_bands": exploration.build_monthly_spec(),
        "age_price_curve": exploration.build_age_band_spec(),
        "unit_price_by_class": exploration.build_top_class_spec(
            market, overview=overview
        ),
        "boroughs": kpis.build_borough_spec(),
        "neighborhoods": neighborhoods.by_neighborhood(),
    }
    return aggregate_concurrently(market, grouping_specs)
