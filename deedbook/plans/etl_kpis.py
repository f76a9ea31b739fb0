"""KPI tables and run summary for the batch ETL.

All functions take ETL-cleaned sales with the columns from ``cleaning.with_etl_features``.
``avg_gross_sqft`` is actually a median; downstream dashboards depend on that column name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc

from deedbook.operators.quantiles import aggregate, median
from deedbook.operators.ranking import with_row_number_single_partition, with_row_number
from deedbook.operators.reshape import ALL, create_literal_df, with_rollup_rows
from deedbook.plans.kpis import (
    MIN_VOLUME,
    CitywideMedians,
    affordability_index,
    aggregate_by_month,
    compute_citywide_medians,
    build_core_metrics,
    round_metrics,
)

# Input columns required by this module, excluding those used only by the dashboard extract.
KPI_INPUT_COLUMNS = (
    "borough_name",
    "neighborhood",
    "sale_price",
    "price_per_sqft",
    "gross_square_feet",
    "building_age",
    "sale_date",
)

# Columns of the row-level extract, in the order the dashboard expects.
EXTRACT_COLUMNS = (
    "borough",
    "borough_name",
    "neighborhood",
    "building_class_category",
    "tax_class_at_present",
    "address",
    "zip_code",
    "residential_units",
    "commercial_units",
    "total_units",
    "gross_square_feet",
    "land_square_feet",
    "year_built",
    "building_age",
    "sale_price",
    "price_per_sqft",
    "price_category",
    "sale_date",
    "sale_year",
    "sale_month",
    "sale_season",
)


def compute_borough_kpis(
    sales: DataFrame, citywide: CitywideMedians | None = None
) -> DataFrame:
    """Compute price, volume, size, age and affordability per borough, highest median price first."""
    citywide = citywide or compute_citywide_medians(sales, "sale_price")
    metrics_df = aggregate(
        sales,
        ["borough_name"],
        median_sale_price=median("sale_price"),
        mean_sale_price=avg("sale_price"),
        median_price_per_sqft=median("price_per_sqft"),
        transaction_volume=count("*"),
        avg_gross_sqft=median("gross_square_feet"),
        avg_building_age=avg("building_age"),
        total_sales_value=F.sum("sale_price"),
    )
    kpis_df = round_metrics(metrics_df).withColumn(
        "affordability_index", affordability_index(citywide)
    )
    return with_row_number_single_partition(
        kpis_df, [desc("median_sale_price"), "borough_name"]
    )


def compute_neighborhood_kpis(
    sales: DataFrame,
    citywide: CitywideMedians | None = None,
    min_volume: int = MIN_VOLUME,
) -> DataFrame:
    """Compute KPIs for neighborhoods with at least ``min_volume`` sales, highest unit price first."""
    citywide = citywide or compute_citywide_medians(sales, "sale_price")
    group_keys = ["borough_name", "neighborhood"]
    metrics_df = aggregate(
        sales,
        group_keys,
        **build_core_metrics(),
        avg_gross_sqft=median("gross_square_feet"),
        avg_building_age=avg("building_age"),
    ).filter(col("transaction_volume") >= min_volume)
    kpis_df = round_metrics(metrics_df).withColumn(
        "affordability_index", affordability_index(citywide)
    )
    return with_row_number(kpis_df, [desc("median_price_per_sqft"), *group_keys])


def compute_monthly_kpis(sales: DataFrame) -> DataFrame:
    """Compute median price, volume and total value for each month with sales."""
    return aggregate_by_month(
        sales,
        median_sale_price=median("sale_price"),
        transaction_volume=count("*"),
        total_sales_value=F.sum("sale_price"),
    )


def build_run_summary(sales: DataFrame) -> DataFrame:
    """Return counts, date range and unrounded medians per borough, plus an ``ALL`` rollup row.

    The ``ALL`` row is present even when the input is empty.
    """
    prices_df = aggregate(
        with_rollup_rows(sales, "borough_name"),
        ["borough_name"],
        first_sale=F.min("sale_date"),
        last_sale=F.max("sale_date"),
        median_sale_price=median("sale_price"),
        median_price_per_sqft=median("price_per_sqft"),
    )
    neighborhoods_df = sales.groupBy("borough_name", "neighborhood").count()
    counts_df = (
        with_rollup_rows(
            neighborhoods_df.withColumn("own_borough", col("borough_name")),
            "borough_name",
        )
        .groupBy("borough_name")
        .agg(
            F.sum("count").alias("n_sales"),
            count_distinct("own_borough").alias("n_boroughs"),
            count_distinct("neighborhood").alias("n_neighborhoods"),
        )
    )
    city_df = create_literal_df(sales.sparkSession, [(ALL,)], "borough_name string")
    summary_df = counts_df.join(prices_df, "borough_name").join(
        city_df, "borough_name", "full"
    )
    return summary_df.fillna(0, counts_df.columns[1:])


def dashboard_extract(sales: DataFrame) -> DataFrame:
    """Select the dashboard columns from cleaned sales, dropping unused parcel and class codes."""
    return sales.selectExpr(*EXTRACT_COLUMNS)
