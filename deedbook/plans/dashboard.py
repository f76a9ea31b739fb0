"""Metrics for the interactive dashboard: counts, total values and average prices.

All derive from additive measures, so sales are first pre-aggregated into a small table. Totals,
cubes and saved views are then computed from that table without rescanning the sales.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    row_number,
    size,
    struct,
    try_divide,
    when,
    year,
)

from deedbook.functions import features
from deedbook.functions.numeric import first_match
from deedbook.operators.quantiles import aggregate
from deedbook.operators.reshape import (
    ALL,
    explode_records,
    build_labelled_cube,
    with_rollup_rows,
)

OTHER_TYPE = "Other"
UNKNOWN = "Unknown"

# Maps each of the five dashboard filters to the saved-view column that lists its selected values.
FILTERS = {
    "borough_name": "borough_names",
    "property_type": "type_groups",
    "sale_quarter": "quarters",
    "sale_season": "seasons",
    "price_category": "price_categories",
}

# Inclusive bounds of the dashboard's middle building age band.
MIDDLE_AGE_BAND_BOUNDS = (60, 100)


def _pre_aggregate(market: DataFrame, **dimensions: Column) -> DataFrame:
    """Compute additive metrics per combination of dimensions, including null values."""
    return market.groupBy(*(expr.alias(name) for name, expr in dimensions.items())).agg(
        count("*").alias("n_sales"),
        F.sum("sale_price").alias("value"),
        count("price_per_sqft").alias("n_unit_prices"),
        F.sum("price_per_sqft").alias("unit_prices"),
    )


def _pre_aggregate_by_property_type(
    market: DataFrame, property_types: DataFrame, **dimensions: Column
) -> DataFrame:
    """Run :func:`_pre_aggregate` by class code and ``dimensions``, then join ``property_type``."""
    pre_agg_df = _pre_aggregate(
        market, class_code=features.class_code(col("building_class")), **dimensions
    )
    return pre_agg_df.join(property_types, "class_code", "left").fillna(
        OTHER_TYPE, ["property_type"]
    )


def _pre_aggregate_by_filters(
    market: DataFrame, property_types: DataFrame, **extra_dimensions: Column
) -> DataFrame:
    return _pre_aggregate_by_property_type(
        market,
        property_types,
        borough_name=col("borough_name"),
        sale_quarter=F.quarter("sale_date"),
        sale_season=features.season(F.month("sale_date")),
        price_category=features.price_category(col("sale_price")),
        **extra_dimensions,
    )


def _age_band(middle_band_bounds: tuple[int, int]) -> Column:
    age, (lower, upper) = col("building_age"), middle_band_bounds
    return first_match(
        [
            (age > upper, f"over {upper}"),
            (age >= lower, f"{lower}-{upper}"),
            (age >= 0, f"under {lower}"),
        ]
    )


def _month_label() -> Column:
    return col("period").cast("string").substr(1, 7)


def _average_unit_price() -> Column:
    return try_divide(F.sum("unit_prices"), F.sum("n_unit_prices"))


def _build_headline_metrics() -> dict[str, Column]:
    return {
        "total_transactions": F.sum("n_sales"),
        "total_sales_value": F.sum("value"),
        "avg_sale_price": F.sum("value") / F.sum("n_sales"),
    }


def compute_executive_kpis(market: DataFrame) -> DataFrame:
    """Compute headline metrics overall, by borough, by month and by both."""
    month = features.month_start("sale_date")
    pre_agg_df = _pre_aggregate(market, borough_name=col("borough_name"), period=month)
    return build_labelled_cube(
        pre_agg_df.withColumn("sale_month", _month_label()),
        ["borough_name", "sale_month"],
        **_build_headline_metrics(),
        avg_price_per_sqft=_average_unit_price(),
    )


def build_filter_cube(market: DataFrame, property_types: DataFrame) -> DataFrame:
    """Compute headline metrics for every combination of the five filters, including ``ALL``."""
    quarter = concat(lit("Q"), col("sale_quarter").cast("string"))
    pre_agg_df = _pre_aggregate_by_filters(market, property_types).withColumn(
        "sale_quarter", quarter
    )
    return build_labelled_cube(pre_agg_df, list(FILTERS), **_build_headline_metrics())


def _aggregate_by_view(
    pre_agg_df: DataFrame, views_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum the pre-aggregated rows matching each ``view_id`` by filter combination and ``group_cols``.

    Each view is exploded into the cube entries it selects, with null for an unset filter. These
    entries are disjoint, so an equi-join followed by a sum counts each sale once.
    """
    exploded_df = pre_agg_df
    view_filters_df = views_df
    for dimension, filter_col in FILTERS.items():
        value_and_null = array_distinct(array(col(dimension), lit(None)))
        exploded_df = exploded_df.withColumn(filter_col, explode(value_and_null))
        selected = when(size(filter_col) > 0, array_distinct(array_compact(filter_col)))
        view_filters_df = view_filters_df.withColumn(
            filter_col, explode(selected.otherwise(array(lit(None))))
        )

    join_key = struct(*FILTERS.values()).alias("setting")
    sums = (
        F.sum(c).alias(c) for c in ("n_sales", "value", "n_unit_prices", "unit_prices")
    )
    cube_df = exploded_df.groupBy(join_key, *group_cols).agg(*sums)
    return view_filters_df.select("view_id", join_key).join(cube_df, "setting")


def compute_saved_view_kpis(
    market: DataFrame, property_types: DataFrame, views_df: DataFrame
) -> DataFrame:
    """Compute headline metrics for each saved view."""
    matched_df = _aggregate_by_view(
        _pre_aggregate_by_filters(market, property_types), views_df
    )
    metrics_df = aggregate(matched_df, ["view_id"], **_build_headline_metrics())
    all_views_df = views_df.select("view_id").join(metrics_df, "view_id", "left")
    return all_views_df.fillna(0, ["total_transactions", "total_sales_value"])


def build_view_panels(
    market: DataFrame, property_types: DataFrame, views_df: DataFrame
) -> DataFrame:
    """Build each saved view's seven panels, with metrics and share of view sales per ``category``.

    The overall metrics and the monthly trend are also broken down by borough.
    """
    pre_agg_df = _pre_aggregate_by_filters(
        market,
        property_types,
        period=features.month_start("sale_date"),
        age_band=_age_band(MIDDLE_AGE_BAND_BOUNDS),
    )
    mix_cols = ("property_type", "sale_season", "price_category", "age_band")
    trend_panels = {"overall": lit(ALL), "sale_month": _month_label()}
    quarter = concat(year("period"), lit("-Q"), F.quarter("period"))
    citywide_panels = (
        trend_panels
        | {"sale_quarter": quarter}
        | {name: col(name) for name in mix_cols}
    )
    panel_keys = explode_records(
        {
            "panel": panel,
            "borough_name": borough,
            "category": coalesce(category, lit(UNKNOWN)),
        }
        for borough, panels in (
            (ALL, citywide_panels),
            (col("borough_name"), trend_panels),
        )
        for panel, category in panels.items()
    )
    matched_df = _aggregate_by_view(
        pre_agg_df, views_df, "borough_name", "period", *mix_cols
    )
    panels = aggregate(
        matched_df.select(*matched_df.drop("borough_name").columns, panel_keys),
        ["view_id", "panel", "borough_name", "category"],
        **_build_headline_metrics(),
        avg_price_per_sqft=_average_unit_price(),
    )
    view_total = F.max("total_transactions").over(Window.partitionBy("view_id"))
    return panels.withColumn("sales_share", col("total_transactions") / view_total)


def compute_quarterly_transactions(market: DataFrame) -> DataFrame:
    """Compute headline metrics for each calendar quarter and year with sales."""
    dated_df = market.dropna(subset=["sale_date"])
    pre_agg_df = _pre_aggregate(
        dated_df, sale_year=year("sale_date"), sale_quarter=F.quarter("sale_date")
    )
    rollup_df = pre_agg_df.rollup("sale_year", "sale_quarter").agg(
        *(metric.alias(name) for name, metric in _build_headline_metrics().items())
    )
    label = concat_ws("-Q", "sale_year", "sale_quarter")
    return rollup_df.dropna(subset=["sale_year"]).select(
        label.alias("period_label"), "*"
    )


def compute_property_type_performance(
    market: DataFrame, property_types: DataFrame
) -> DataFrame:
    """Compute each property type's sales value, share and rank, per borough and citywide."""
    pre_agg_df = _pre_aggregate_by_property_type(
        market, property_types, borough_name=col("borough_name")
    )
    keys = ["borough_name", "property_type"]
    metrics_df = aggregate(
        with_rollup_rows(pre_agg_df, "borough_name"), keys, **_build_headline_metrics()
    )
    sales_value = col("total_sales_value")
    borough_window = Window.partitionBy("borough_name")
    return metrics_df.withColumns(
        {
            "value_share": sales_value / F.sum(sales_value).over(borough_window),
            "value_rank": row_number().over(
                borough_window.orderBy(sales_value.desc(), "property_type")
            ),
        }
    )


def compute_transaction_mix(
    market: DataFrame,
    property_types: DataFrame,
    middle_band_bounds: tuple[int, int] = MIDDLE_AGE_BAND_BOUNDS,
) -> DataFrame:
    """Compute sales counts and shares by property type, season, price band and building age."""
    dimensions = {
        "sale_season": features.season(F.month("sale_date")),
        "price_category": features.price_category(col("sale_price")),
        "age_band": _age_band(middle_band_bounds),
    }
    pre_agg_df = _pre_aggregate_by_property_type(
        market, property_types, **dimensions
    ).fillna(UNKNOWN, list(dimensions))
    unpivoted_df = pre_agg_df.unpivot(
        ["n_sales"], ["property_type", *dimensions], "dimension", "category"
    )
    mix_df = aggregate(
        unpivoted_df, ["dimension", "category"], n_sales=F.sum("n_sales")
    )
    total_sales = F.sum("n_sales").over(Window.partitionBy("dimension"))
    return mix_df.withColumn("sales_share", col("n_sales") / total_sales)
