"""Queries for the dashboard's KPI tables and neighborhood rankings."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans import kpis, neighborhoods
from deedbook.queries.inputs import load_market
from deedbook.sources.tables import load_table


def _load_neighborhood_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighborhoods.neighborhood_figures(load_market(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize market sales versus transfers, citywide prices and the date range covered."""
    return kpis.compute_headline_kpis(load_table(spark, data_dir, "typed_sales"))


def borough_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, volume, size, age and affordability KPIs per borough."""
    return kpis.compute_borough_kpis(load_market(spark, data_dir))


def neighborhood_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, volume, size, age and affordability KPIs per neighborhood.

    Neighborhoods below the minimum sales volume are excluded.
    """
    return kpis.neighborhood_kpis(load_market(spark, data_dir))


def building_class_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, volume, size, age and affordability KPIs per building class.

    Classes below the minimum sales volume are excluded.
    """
    return kpis.building_class_kpis(load_market(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price, volume and total value KPIs per month."""
    return kpis.compute_monthly_kpis(load_market(spark, data_dir))


def borough_class_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and volume KPIs by borough for the four most frequent building classes."""
    return kpis.compute_borough_class_kpis(load_market(spark, data_dir))


def borough_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price and unit price for the five boroughs, in report order."""
    return kpis.borough_breakdown(load_market(spark, data_dir))


def market_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price, unit price and volume of neighborhoods with enough sales."""
    return neighborhoods.market_map(_load_neighborhood_metrics(spark, data_dir))


def neighborhood_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most expensive and the best-value neighborhoods."""
    return neighborhoods.neighborhood_rankings(
        _load_neighborhood_metrics(spark, data_dir)
    )


def top_neighborhoods_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's two most expensive neighborhoods among those with enough sales."""
    return neighborhoods.top_neighborhoods_per_borough(
        _load_neighborhood_metrics(spark, data_dir)
    )
