"""Market sale filters and derived measures shared by all price analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, log10, try_divide, year

from deedbook.functions import features
from deedbook.functions.text import strip
from deedbook.operators.quantiles import Metric, aggregate
from deedbook.operators.ranking import filter_top_categories
from deedbook.operators.reshape import (
    ALL,
    align_to_domain,
    explode_records,
    create_literal_df,
)

# Deeds recorded below this price, in dollars, are treated as transfers rather than sales.
MARKET_MIN_PRICE = 100

# Floor areas at or below this value, in square feet, are data errors and excluded from models.
MIN_PLAUSIBLE_AREA = 100
MAX_PLAUSIBLE_AGE = 200

CONTINUOUS_MEASURES = (
    "sale_price",
    "gross_square_feet",
    "land_square_feet",
    "building_age",
    "price_per_sqft",
)
UNIT_COUNTS = ("residential_units", "commercial_units", "total_units")

# Aggregation grains for comparing markets, mapped to their grouping columns.
GRAINS = {
    "city": (),
    "borough": ("borough_name",),
    "neighborhood": ("borough_name", "neighborhood"),
}
GRAIN_KEYS = ("grain", "borough_name", "neighborhood")


def is_market_sale() -> Column:
    """Return a predicate for market sales, which is null when the price is null."""
    return col("sale_price") >= MARKET_MIN_PRICE


def unit_price() -> Column:
    """Return the sale price per gross square foot."""
    return features.price_per_sqft(col("sale_price"), col("gross_square_feet"))


def get_market_sales(sales: DataFrame) -> DataFrame:
    """Filter a stored sales table to market sales and add unit price, age, log price and class."""
    sale_date = col("sale_date").cast("date")
    return sales.filter(is_market_sale()).withColumns(
        {
            "sale_date": sale_date,
            "price_per_sqft": unit_price(),
            "building_age": features.building_age(year(sale_date), col("year_built")),
            "log_price": log10("sale_price"),
            "building_class": strip(col("building_class_category")),
        }
    )


def summarise_market_split(sales: DataFrame) -> DataFrame:
    """Return a single-row breakdown of a stored sales table into market sales and transfers."""
    n_rows = count("*")
    n_market = count_if(is_market_sale())
    return sales.agg(
        n_rows.alias("total_rows"),
        n_market.alias("market_rows"),
        (n_rows - n_market).alias("transfer_rows"),
        try_divide(n_market, n_rows).alias("market_share"),
    )


def filter_plausible_area(market: DataFrame) -> DataFrame:
    """Filter to sales with a plausible floor area and add its log10 as ``log_sqft``."""
    valid_area_df = market.filter(col("gross_square_feet") > MIN_PLAUSIBLE_AREA)
    return valid_area_df.withColumn("log_sqft", log10("gross_square_feet"))


def filter_top_classes(
    market: DataFrame, n_classes: int, label_width: int
) -> DataFrame:
    """Filter to sales in the ``n_classes`` most frequent building classes.

    Adds ``bcc_short``, the class name truncated to ``label_width`` characters.
    """
    top_class_df = filter_top_categories(market, "building_class", n_classes)
    return top_class_df.withColumn(
        "bcc_short", col("building_class").substr(1, label_width)
    )


def aggregate_all_grains(
    market: DataFrame, keys: Sequence[str], **metrics: Metric
) -> DataFrame:
    """Aggregate metrics by ``keys`` at the city, borough and neighborhood grains.

    Columns rolled up at a grain are set to ``ALL``. Sales with nulls in those columns still count
    toward that grain.
    """
    exploded_grains = explode_records(
        {"grain": grain}
        | {name: col(name) if name in group_keys else ALL for name in GRAIN_KEYS[1:]}
        for grain, group_keys in GRAINS.items()
    )
    exploded_df = market.select(exploded_grains, *market.drop(*GRAIN_KEYS).columns)
    return aggregate(exploded_df, [*GRAIN_KEYS, *keys], **metrics)


def in_report_order(table: DataFrame) -> DataFrame:
    """Align to exactly the five boroughs and add ``display_order``. Missing boroughs get nulls."""
    boroughs_df = create_literal_df(
        table.sparkSession,
        [
            (name, position)
            for position, name in enumerate(features.BOROUGH_REPORT_ORDER, start=1)
        ],
        "borough_name string, display_order int",
    )
    return align_to_domain(table, boroughs_df, ["borough_name"])


def rename_count_column(table: DataFrame) -> DataFrame:
    """Rename an operator's ``n_rows`` column to ``n_sales``, the name used in reports."""
    return table.withColumnRenamed("n_rows", "n_sales")
