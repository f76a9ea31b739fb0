"""Dashboard KPI tables computed from market sales.

Prices are heavy-tailed, so the tables report medians. The affordability index is a group's median
divided by the citywide median: 1 is a typical market and 2 is twice as expensive.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    struct,
    try_divide,
)

from deedbook.functions import features
from deedbook.functions.numeric import double, round_half_even, round_columns
from deedbook.operators.groupings import AggregationSpec
from deedbook.operators.quantiles import (
    Metric,
    Quantile,
    aggregate,
    median,
    collect_quantiles,
)
from deedbook.operators.ranking import with_row_number_single_partition, with_row_number
from deedbook.plans.market import (
    filter_top_classes,
    in_report_order,
    get_market_sales,
    summarise_market_split,
)

# Citywide medians keyed by column name. Computed once per job and reused across its tables.
CitywideMedians = Mapping[str, float | None]

# Minimum sales per group. Medians of smaller groups are too noisy to publish.
MIN_VOLUME = 20

HEAT_MAP_LABEL_WIDTH = 25

# Columns of the row-level extract, in the order the dashboard expects.
EXTRACT_COLUMNS = (
    "borough",
    "borough_name",
    "neighborhood",
    "building_class",
    "tax_class",
    "zip_code",
    "address",
    "residential_units",
    "commercial_units",
    "total_units",
    "gross_square_feet",
    "land_square_feet",
    "year_built",
    "building_age",
    "sale_price",
    "price_per_sqft",
    "sale_date",
    "sale_year",
    "sale_month",
)


def compute_citywide_medians(sales: DataFrame, *columns: str) -> CitywideMedians:
    """Compute unrounded medians over all sales, including those outside any published group."""
    return dict(zip(columns, collect_quantiles(sales, *map(median, columns))))


def affordability_index(
    citywide: CitywideMedians, measure: str = "sale_price"
) -> Column:
    """Return the ratio of a group's published (rounded) median to the citywide median."""
    return round_half_even(
        try_divide(f"median_{measure}", double(citywide[measure])), 3
    )


def build_core_metrics() -> dict[str, Metric]:
    """Return the leading metrics shared by most KPI tables."""
    return {
        "median_sale_price": median("sale_price"),
        "median_price_per_sqft": median("price_per_sqft"),
        "transaction_volume": count("*"),
    }


def round_metrics(df: DataFrame) -> DataFrame:
    """Round every double column of a KPI table to 2 decimal places."""
    return df.withColumns(
        round_columns((name for name, dtype in df.dtypes if dtype == "double"), 2)
    )


def aggregate_by_month(sales: DataFrame, **metrics: Metric) -> DataFrame:
    """Compute rounded metrics for each month with sales.

    Rows are keyed by ``period``, ``sale_year`` and ``sale_month``.
    """
    with_period_df = sales.withColumn("period", features.month_start("sale_date"))
    date_parts = features.date_parts(col("period"))
    monthly_df = aggregate(with_period_df, ["period"], **metrics).withColumns(
        date_parts
    )
    return round_metrics(monthly_df.select("period", *date_parts, *metrics))


def _aggregate_market_metrics(
    market: DataFrame, keys: Sequence[str], extra_columns: Sequence[str]
) -> DataFrame:
    """Aggregate by ``keys`` and return the rounded core metrics followed by ``extra_columns``."""
    metrics = build_core_metrics() | {
        "median_gross_sqft": median("gross_square_feet"),
        "median_building_age": median("building_age"),
        "total_sales_value": F.sum("sale_price"),
        "q1": Quantile("sale_price", 0.25),
        "q3": Quantile("sale_price", 0.75),
    }
    metrics_df = aggregate(market, keys, **metrics).withColumn(
        "price_iqr", col("q3") - col("q1")
    )
    return round_metrics(
        metrics_df.select(*keys, *build_core_metrics(), *extra_columns)
    )


def compute_borough_kpis(
    market: DataFrame, citywide: CitywideMedians | None = None
) -> DataFrame:
    """Compute KPIs per borough, highest median price first.

    Includes prices, price IQR, volume, size, age and both affordability indices.
    """
    citywide = citywide or compute_citywide_medians(
        market, "sale_price", "price_per_sqft"
    )
    extra_columns = [
        "price_iqr",
        "median_gross_sqft",
        "median_building_age",
        "total_sales_value",
    ]
    kpis_df = _aggregate_market_metrics(
        market, ["borough_name"], extra_columns
    ).withColumns(
        {
            "affordability_index": affordability_index(citywide),
            "affordability_ppsqft_idx": affordability_index(citywide, "price_per_sqft"),
        }
    )
    return with_row_number_single_partition(
        kpis_df, [desc("median_sale_price"), "borough_name"]
    )


def neighborhood_kpis(
    market: DataFrame,
    citywide: CitywideMedians | None = None,
    min_volume: int = MIN_VOLUME,
) -> DataFrame:
    """Compute KPIs for neighborhoods with at least ``min_volume`` sales, highest unit price first."""
    citywide = citywide or compute_citywide_medians(market, "sale_price")
    group_keys = ["borough_name", "neighborhood"]
    kpis_df = (
        _aggregate_market_metrics(
            market,
            group_keys,
            ["median_gross_sqft", "median_building_age", "price_iqr"],
        )
        .filter(col("transaction_volume") >= min_volume)
        .withColumn("affordability_index", affordability_index(citywide))
    )
    return with_row_number(
        kpis_df, [desc_nulls_last("median_price_per_sqft"), *group_keys]
    )


def building_class_kpis(
    market: DataFrame,
    citywide: CitywideMedians | None = None,
    min_volume: int = MIN_VOLUME,
) -> DataFrame:
    """Compute KPIs for building classes with at least ``min_volume`` sales, highest volume first."""
    citywide = citywide or compute_citywide_medians(market, "sale_price")
    kpis_df = (
        _aggregate_market_metrics(
            market, ["building_class"], ["median_gross_sqft", "median_building_age"]
        )
        .filter(col("transaction_volume") >= min_volume)
        .withColumn("affordability_index", affordability_index(citywide))
    )
    return with_row_number(kpis_df, [desc("transaction_volume"), "building_class"])


def compute_monthly_kpis(market: DataFrame) -> DataFrame:
    """Compute median price, median unit price, volume and total value for each month with sales."""
    return aggregate_by_month(
        market, **build_core_metrics(), total_value=F.sum("sale_price")
    )


def compute_borough_class_kpis(market: DataFrame, n_classes: int = 4) -> DataFrame:
    """Compute the core metrics by borough and top building class, for a heat map."""
    top_class_df = filter_top_classes(market, n_classes, HEAT_MAP_LABEL_WIDTH)
    return round_metrics(
        aggregate(top_class_df, ["borough_name", "bcc_short"], **build_core_metrics())
    )


def compute_headline_kpis(sales: DataFrame) -> DataFrame:
    """Return a single-row market summary. ``sales`` is the stored table, including transfers."""
    prices_df = aggregate(
        get_market_sales(sales),
        median_sale_price=median("sale_price"),
        median_price_per_sqft=median("price_per_sqft"),
        mean_sale_price=avg("sale_price"),
        first_sale=F.min("sale_date"),
        last_sale=F.max("sale_date"),
    )
    split_subquery = summarise_market_split(sales).select(struct("*")).scalar()
    return prices_df.withColumn("split", split_subquery).select(
        "split.*", *prices_df.columns
    )


def borough_breakdown(market: DataFrame) -> DataFrame:
    """Compute median sale and unit prices for the five boroughs, to separate location from size."""
    return in_report_order(build_borough_spec().of(market))


def build_borough_spec() -> AggregationSpec:
    """Build the spec for :func:`borough_breakdown`."""
    return AggregationSpec(
        {"borough_name": col("borough_name")},
        {
            "n_sales": count("*"),
            "median_sale_price": median("sale_price"),
            "median_price_per_sqft": median("price_per_sqft"),
        },
    )


def dashboard_extract(market: DataFrame) -> DataFrame:
    """Map market sales to the dashboard schema, with ``sale_id`` as the first column if present."""
    enriched_df = market.withColumns(
        {
            "borough": features.borough_code(col("borough_name")),
            "tax_class": col("tax_class_at_present"),
            **features.date_parts(col("sale_date")),
        }
    )
    id_columns = ["sale_id"] if "sale_id" in market.columns else []
    return enriched_df.selectExpr(*id_columns, *EXTRACT_COLUMNS)
