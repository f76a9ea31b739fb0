"""Tables for the exploratory report, all computed from market sales.

Jobs that build several tables can pass a shared ``Overview`` to reuse the citywide metrics.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    log10,
    posexplode,
    row_number,
    try_divide,
    when,
)

from deedbook.functions import features
from deedbook.functions.numeric import clip, double, exp10
from deedbook.operators import distributions
from deedbook.operators.cleaning import IQR_RULE, Fences
from deedbook.operators.groupings import AggregationSpec
from deedbook.operators.quantiles import (
    Quantile,
    aggregate,
    median,
    collect_quantiles,
    with_group_metrics,
)
from deedbook.operators.ranking import collect_top_categories, get_top_k
from deedbook.operators.reshape import explode_records, crosstab
from deedbook.operators.sampling import DEFAULT_SEED, sample_rows
from deedbook.plans.market import (
    CONTINUOUS_MEASURES,
    GRAIN_KEYS,
    MAX_PLAUSIBLE_AGE,
    MIN_PLAUSIBLE_AREA,
    UNIT_COUNTS,
    aggregate_all_grains,
    rename_count_column,
    in_report_order,
    filter_plausible_area,
)
from deedbook.plans.overview import N_COMPARED_CLASSES, LAZY_OVERVIEW, Overview
from deedbook.storage.scratch import checkpoint

# Residential unit counts are capped at this value in charts.
MAX_CHARTED_UNITS = 20

# Lower bounds for the unit price histogram and comparisons, in dollars per square foot.
MIN_CHARTED_UNIT_PRICE = 10
MIN_COMPARED_UNIT_PRICE = 20

# Exclusive lower bound, in dollars, for the price vs. floor area scatter plot.
MIN_PLOTTED_PRICE = 10_000

HISTOGRAM_BINS = 60
AGE_HISTOGRAM_BINS = 50

# Maximum building class label length, in characters, for bar charts and box plots.
BAR_LABEL_WIDTH = 22
BOX_LABEL_WIDTH = 30

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def central_tendency(
    market: DataFrame, overview: Overview = LAZY_OVERVIEW
) -> DataFrame:
    """Compute the mean, median and mode of each continuous measure.

    A mean far above the median indicates right skew.
    """
    return distributions.central_tendency(market, CONTINUOUS_MEASURES, overview.profile)


def spread_summary(market: DataFrame, overview: Overview = LAZY_OVERVIEW) -> DataFrame:
    """Compute dispersion statistics for each continuous measure."""
    return distributions.spread(market, CONTINUOUS_MEASURES, overview.profile)


def distribution_shape(
    market: DataFrame, overview: Overview = LAZY_OVERVIEW
) -> DataFrame:
    """Report skewness, kurtosis and the effect of a log transform for each continuous measure."""
    return distributions.shape(market, CONTINUOUS_MEASURES, overview.profile)


def compute_price_fences(
    market: DataFrame, overview: Overview = LAZY_OVERVIEW
) -> Fences:
    """Compute IQR fences on log10 price, since fences on raw price would flag too many sales."""
    return IQR_RULE.around(*overview.figures(market, ["log_price"], ["p25", "p75"]))


def log_price_outliers(
    market: DataFrame, overview: Overview = LAZY_OVERVIEW
) -> DataFrame:
    """Return one row with the price fences (log10 and dollars) and the outlier counts and share."""
    fences = compute_price_fences(market, overview)
    log_price = col("log_price")
    n_below = count_if(fences.is_below(log_price))
    n_above = count_if(fences.is_above(log_price))
    return aggregate(
        market,
        log_lower=double(fences.lower),
        log_upper=double(fences.upper),
        price_lower=exp10(double(fences.lower)),
        price_upper=exp10(double(fences.upper)),
        n_sales=count("*"),
        n_below=n_below,
        n_above=n_above,
        n_outliers=n_below + n_above,
        outlier_share=try_divide(n_below + n_above, count("*")),
    )


def cap_outliers(market: DataFrame) -> DataFrame:
    """Cap price at P99 and residential units at ``MAX_CHARTED_UNITS``, and floor age at zero."""
    (price_p99,) = collect_quantiles(market, Quantile("sale_price", 0.99))
    price = col("sale_price")
    return market.select(
        "sale_id",
        price,
        clip(price, upper=price_p99).alias("capped_price"),
        (price > double(price_p99)).alias("is_price_capped"),
        clip(col("residential_units"), upper=MAX_CHARTED_UNITS).alias("capped_units"),
        clip(col("building_age"), lower=0).alias("floored_age"),
    )


def measure_histograms(
    market: DataFrame, overview: Overview = LAZY_OVERVIEW
) -> DataFrame:
    """Compute histograms of log price, log area, log unit price, capped price and age."""
    price_columns = ["sale_price", "price_per_sqft"]
    price_p99, unit_price_p99 = overview.figures(market, price_columns, ["p99"])
    area, unit_price, age = map(
        col, ("gross_square_feet", "price_per_sqft", "building_age")
    )
    is_in_range = (unit_price > MIN_CHARTED_UNIT_PRICE) & (
        unit_price < double(unit_price_p99)
    )
    values_df = market.select(
        "log_price",
        when(area > MIN_PLAUSIBLE_AREA, log10(area)).alias("log_area"),
        when(is_in_range, log10(unit_price)).alias("log_price_per_sqft"),
        clip(col("sale_price"), upper=price_p99).alias("capped_price"),
        when(age.between(0, MAX_PLAUSIBLE_AGE), age).alias("age"),
    )
    bins = dict.fromkeys(values_df.columns, HISTOGRAM_BINS) | {
        "age": AGE_HISTOGRAM_BINS
    }
    return rename_count_column(distributions.compute_histograms(values_df, bins))


def unit_histogram(market: DataFrame, cap: int = MAX_CHARTED_UNITS) -> DataFrame:
    """Count sales by residential units from 0 to ``cap``. Larger values fall in the last bin."""
    capped_df = market.select(clip(col("residential_units"), upper=cap).alias("units"))
    counts = array(*(count_if(col("units") == units) for units in range(cap + 1)))
    exploded_counts = posexplode("counts").alias("units", "n_sales")
    return capped_df.agg(counts.alias("counts")).select(exploded_counts)


def unit_count_summary(
    market: DataFrame, overview: Overview = LAZY_OVERVIEW
) -> DataFrame:
    """Compute summary statistics for the residential, commercial and total unit counts."""
    return distributions.discrete_summary(market, UNIT_COUNTS, overview.profile)


def top_unit_values(market: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent values of each unit count column."""
    top_values_df = distributions.top_values(market, UNIT_COUNTS, k)
    return top_values_df.withColumnsRenamed({"value": "unit_value", "count": "n_sales"})


def category_frequencies(
    market: DataFrame, k: int = 8, overview: Overview = LAZY_OVERVIEW
) -> DataFrame:
    """Return the ``k`` most frequent boroughs, building classes and tax classes."""
    counts_df = overview.counts(
        market, "borough_name", "building_class", "tax_class_at_present"
    )
    renamed_df = counts_df.withColumnRenamed(
        "building_class", "building_class_category"
    )
    return rename_count_column(
        distributions.frequency_table(renamed_df, renamed_df.columns[:3], k, "count")
    )


def select_scatter_cohort(market: DataFrame) -> DataFrame:
    """Filter to the sales eligible for the price vs. floor area comparison."""
    return filter_plausible_area(market).filter(col("sale_price") > MIN_PLOTTED_PRICE)


def scatter_sample(
    market: DataFrame, size: int = 20_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a deterministic uniform sample for the price vs. floor area scatter plot."""
    columns = ["sale_id", "borough_name", "gross_square_feet", "sale_price"]
    return sample_rows(
        select_scatter_cohort(market).select(*columns), size, "sale_id", seed
    )


def box_stats(
    market: DataFrame, n_classes: int = 6, overview: Overview = LAZY_OVERVIEW
) -> DataFrame:
    """Compute box plot stats for log price by borough and by top class, and unit price by borough."""
    borough, log_price, building_class = map(
        col, ("borough_name", "log_price", "building_class")
    )
    (unit_price_p99,) = overview.figures(market, ["price_per_sqft"], ["p99"])
    is_comparable = Fences(MIN_COMPARED_UNIT_PRICE, unit_price_p99).contains(
        col("price_per_sqft")
    )
    unit_price = when(is_comparable, col("price_per_sqft"))
    top_classes = overview.top_classes(market, n_classes)
    class_label = when(
        building_class.isin(top_classes), building_class.substr(1, BOX_LABEL_WIDTH)
    )
    plots = [
        {"plot": "price_by_borough", "group_label": borough, "value": log_price},
        {"plot": "unit_price_by_borough", "group_label": borough, "value": unit_price},
        {"plot": "price_by_class", "group_label": class_label, "value": log_price},
    ]
    values_df = market.select(explode_records(plots))
    stats_df = distributions.box_stats(values_df, "value", ["plot", "group_label"])
    rank_window = Window.partitionBy("plot").orderBy("median_value", "group_label")
    return rename_count_column(stats_df).withColumn(
        "median_rank", row_number().over(rank_window)
    )


def compute_age_price_curve(market: DataFrame) -> DataFrame:
    """Compute median price by age band, per borough and citywide.

    The borough and citywide trends can run in opposite directions (Simpson's paradox).
    """
    return build_age_band_spec().of(market)


def build_age_band_spec() -> AggregationSpec:
    """Build the spec for :func:`compute_age_price_curve`.

    Sales with a null borough are excluded, including from the citywide rollup.
    """
    borough = col("borough_name")
    band = features.age_band(col("building_age"))
    midpoint = when(borough.isNotNull(), (band["bin_lo"] + band["bin_hi"]) / 2).cast(
        "int"
    )
    return AggregationSpec(
        {"borough_name": borough, **band, "bin_mid": midpoint},
        {"n_sales": count("*"), "median_sale_price": median("sale_price")},
        pooled="borough_name",
    )


def borough_class_crosstab(
    market: DataFrame, n_classes: int = 5, overview: Overview = LAZY_OVERVIEW
) -> DataFrame:
    """Count sales by borough and top building class, including combinations with no sales."""
    group_keys = ["borough_name", "bcc_short"]
    building_class = col("building_class")
    counts_df = checkpoint(overview.counts(market, "borough_name", "building_class"))
    top_classes = collect_top_categories(
        counts_df, "building_class", n_classes, weight="count"
    )
    top_class_df = counts_df.filter(building_class.isin(top_classes))
    labelled_df = top_class_df.withColumn(
        "bcc_short", building_class.substr(1, BAR_LABEL_WIDTH)
    )
    return rename_count_column(
        crosstab(labelled_df, *group_keys).select(*group_keys, "n_rows")
    )


def tax_class_shares(
    market: DataFrame, overview: Overview = LAZY_OVERVIEW
) -> DataFrame:
    """Compute each tax class's share of sales within each borough."""
    group_keys = ["borough_name", "tax_class_at_present"]
    return crosstab(
        checkpoint(overview.counts(market, *group_keys)), *group_keys
    ).select(
        "borough_name",
        col("tax_class_at_present").alias("tax_class"),
        col("n_rows").alias("n_sales"),
        (col("n_rows") / col("row_total")).alias("borough_share"),
    )


def compute_unit_price_by_class(
    market: DataFrame, n_classes: int = N_COMPARED_CLASSES
) -> DataFrame:
    """Compute median unit price by borough within each top class, to control for building type."""
    return build_top_class_spec(market, n_classes).of(market)


def build_top_class_spec(
    market: DataFrame,
    n_classes: int = N_COMPARED_CLASSES,
    overview: Overview = LAZY_OVERVIEW,
) -> AggregationSpec:
    """Build the spec for :func:`compute_unit_price_by_class`, excluding unit price outliers."""
    is_comparable = overview.is_comparable(market, n_classes, MIN_COMPARED_UNIT_PRICE)
    class_label = when(is_comparable, features.class_label(col("building_class")))
    return AggregationSpec(
        {"borough_name": col("borough_name"), "class_label": class_label},
        {"n_sales": count("*"), "median_price_per_sqft": median("price_per_sqft")},
    )


def compute_mix_adjusted_premiums(market: DataFrame) -> DataFrame:
    """Compute each borough's unit price premium over the city, raw and adjusted for class mix.

    Building class mix varies by borough, so ``raw_premium`` confounds class with location.
    ``adjusted_premium`` is the median ratio of a sale's unit price to the citywide median for its
    class, and ``mix_effect`` is the raw premium divided by the adjusted premium.
    """
    sales = market.select("borough_name", "building_class", "price_per_sqft").dropna(
        subset=["building_class", "price_per_sqft"]
    )
    (citywide_median,) = collect_quantiles(sales, median("price_per_sqft"))
    enriched_df = with_group_metrics(
        sales, ["building_class"], class_median=median("price_per_sqft")
    )
    metrics_df = aggregate(
        enriched_df.withColumn(
            "relative", try_divide("price_per_sqft", "class_median")
        ),
        ["borough_name"],
        n_sales=count("*"),
        median_price_per_sqft=median("price_per_sqft"),
        adjusted_premium=median("relative"),
    )
    raw_premium = try_divide("median_price_per_sqft", double(citywide_median))
    return metrics_df.withColumns(
        {
            "raw_premium": raw_premium,
            "mix_effect": raw_premium / col("adjusted_premium"),
        }
    )


def volume_pivot(market: DataFrame, overview: Overview = LAZY_OVERVIEW) -> DataFrame:
    """Pivot sale counts by borough and calendar month across all years. Empty cells are null."""
    counts_df = overview.counts(market, "borough_name", "month")
    pivot_df = (
        counts_df.groupBy("borough_name")
        .pivot("month", list(range(1, 13)))
        .sum("count")
    )
    return in_report_order(
        pivot_df.toDF("borough_name", *(f"n_{name}" for name in MONTH_NAMES))
    )


def compute_monthly_price_bands(market: DataFrame) -> DataFrame:
    """Compute the monthly median price and interquartile band, per borough and citywide."""
    return build_monthly_spec().of(market)


def build_monthly_spec() -> AggregationSpec:
    """Build the spec for :func:`compute_monthly_price_bands`."""
    return AggregationSpec(
        {
            "borough_name": col("borough_name"),
            "period": features.month_start("sale_date"),
        },
        {
            "n_sales": count("*"),
            "p25_price": Quantile("sale_price", 0.25),
            "median_price": median("sale_price"),
            "p75_price": Quantile("sale_price", 0.75),
        },
        pooled="borough_name",
    )


def get_top_sales_by_price(market: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` sales ranked by price, breaking ties by most recent sale date."""
    columns = [
        "sale_id",
        "borough_name",
        "neighborhood",
        "building_class_category",
        "address",
        "gross_square_feet",
        "sale_price",
        "sale_date",
    ]
    order_by = [desc("sale_price"), desc_nulls_last("sale_date"), "sale_id"]
    return get_top_k(market.select(*columns), order_by, k).select("sort_rank", *columns)


def estimate_market_quantiles(market: DataFrame) -> DataFrame:
    """Compute price and unit price percentiles at every grain, for callers that accept estimates.

    Quantile sketches would all be merged in a single task at the city grain. The counting grid
    takes two scans but distributes the work, and its results happen to be exact.
    """
    measures = ("sale_price", "price_per_sqft")
    percentiles = (1, 25, 50, 75, 99)
    metrics = {
        measure: {"n_values": count(measure)}
        | {
            f"p{percentile:02d}": Quantile(measure, percentile / 100)
            for percentile in percentiles
        }
        for measure in measures
    }
    flat_metrics = {
        f"{m}_{name}": metric for m in measures for name, metric in metrics[m].items()
    }
    exploded_measures = explode_records(
        {"measure": m} | {name: col(f"{m}_{name}") for name in metrics[m]}
        for m in measures
    )
    quantiles_df = aggregate_all_grains(market, [], **flat_metrics).select(
        *GRAIN_KEYS, exploded_measures
    )
    return quantiles_df.filter(col("n_values") > 0)
