"""Data quality reports for raw and cleaned sales, and comparisons of the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    try_divide,
    when,
    year,
)

from deedbook.functions import features
from deedbook.functions.numeric import double, sum_or_zero
from deedbook.functions.parsing import parse_day
from deedbook.operators.cleaning import (
    IQR_RULE,
    PERCENTILE_RULE,
    fit_fences,
    normalise_labels,
)
from deedbook.operators.profiling import count_duplicates
from deedbook.operators.quantiles import aggregate, median
from deedbook.operators.reshape import (
    aggregate_into_rows,
    align_to_domain,
    create_literal_df,
    union_all,
)
from deedbook.plans.cleaning import ETL_RULES, IQR_RULES, Cleaner, parse_sales
from deedbook.plans.market import is_market_sale, unit_price
from deedbook.schemas import RETAINED_COLUMNS, UNUSED_COLUMNS
from deedbook.storage.scratch import stage_to_parquet

# Columns used to trace a row-level result back to its raw record.
ROW_ID_COLUMNS = ("export_index", "borough", "block", "lot")

LABEL_COLUMNS = (
    "neighborhood",
    "building_class_category",
    "building_class_at_present",
    "building_class_at_time_of_sale",
    "address",
)

EARLIEST_BUILD_YEAR = 1800
REPORTING_YEAR = 2026


def audit_duplicates(raw_df: DataFrame) -> DataFrame:
    """Count duplicates across all columns, without the three unused columns, and after parsing."""

    def parse_columns(df: DataFrame) -> DataFrame:
        return parse_sales(
            df, keep=[name for name in df.columns if name not in RETAINED_COLUMNS]
        )

    return count_duplicates(
        raw_df,
        {
            "all_columns": lambda df: df,
            "kept_columns": lambda df: df.drop(*UNUSED_COLUMNS),
            "parsed_columns": parse_columns,
        },
    )


def count_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row with the table's shape and its number of exact duplicate rows."""
    return count_duplicates(df, {"all_columns": lambda x: x}).drop("basis")


def count_by_borough(raw_df: DataFrame) -> DataFrame:
    """Count records by borough name. Unknown borough codes are grouped under null."""
    borough_name = features.borough_name(col("borough")).alias("borough_name")
    return raw_df.groupBy(borough_name).agg(count("*").alias("n_rows"))


def standard_labels(raw_df: DataFrame) -> DataFrame:
    """Normalize addresses and labels to uppercase with single spaces."""
    return normalise_labels(
        raw_df.select(*ROW_ID_COLUMNS, *LABEL_COLUMNS), LABEL_COLUMNS
    )


def check_unit_consistency(raw_df: DataFrame) -> DataFrame:
    """Check that residential and commercial units (0 if null) sum to the total units."""
    unit_cols = ["residential_units", "commercial_units"]
    unit_gap = col("total_units").cast("long") - col(unit_cols[0]) - col(unit_cols[1])
    return (
        raw_df.select(*ROW_ID_COLUMNS, *unit_cols, "total_units")
        .fillna(0, subset=unit_cols)
        .withColumns({"unit_gap": unit_gap, "is_consistent": unit_gap.eqNullSafe(0)})
    )


def filter_valid_build_years(
    raw_df: DataFrame,
    min_year: int = EARLIEST_BUILD_YEAR,
    reporting_year: int = REPORTING_YEAR,
) -> DataFrame:
    """Keep build years from ``min_year`` to the sale year, and add age at sale and current age."""
    year_built = col("year_built")
    sale_year = col("sale_year")
    return (
        raw_df.select(
            *ROW_ID_COLUMNS,
            year_built,
            year(parse_day(col("sale_date"))).alias("sale_year"),
        )
        .filter(year_built.between(min_year, sale_year))
        .withColumns(
            {
                "age_at_sale": sale_year - year_built,
                "current_age": reporting_year - year_built,
            }
        )
    )


def build_quality_report(cleaned_df: DataFrame) -> DataFrame:
    """Report null counts per column, with table-level duplicates, value ranges and tax classes."""
    row_count = col("count")
    table_aggs = {
        "n_rows": sum_or_zero(row_count),
        "n_duplicates": sum_or_zero(row_count - 1),
        "min_price": F.min("sale_price"),
        "max_price": F.max("sale_price"),
        "min_year": F.min("sale_year"),
        "max_year": F.max("sale_year"),
        "tax_classes": sort_array(collect_set("tax_class_at_present")),
    }
    null_aggs = {
        name: sum_or_zero(when(col(name).isNull(), row_count))
        for name in cleaned_df.columns
    }
    metrics_df = aggregate(
        cleaned_df.groupBy(*cleaned_df.columns).count(), **null_aggs, **table_aggs
    )
    report_df = metrics_df.unpivot(
        list(table_aggs), list(null_aggs), "column_name", "n_null"
    )
    return report_df.select("column_name", "n_null", *table_aggs)


def compare_area_trim_rules(raw_df: DataFrame) -> DataFrame:
    """Compare the outliers that the percentile and IQR rules remove from valid floor areas."""
    areas_df = Cleaner(parse_sales(raw_df)).usable_areas()
    area = col("gross_square_feet")
    percentile_fences, iqr_fences = fit_fences(
        areas_df, "gross_square_feet", [PERCENTILE_RULE, IQR_RULE]
    )
    fence_pairs = {
        "percentile": (percentile_fences, iqr_fences),
        "iqr": (iqr_fences, percentile_fences),
    }
    rule_metrics = (
        {
            "trim_rule": rule,
            "lower_bound": double(fences.lower),
            "upper_bound": double(fences.upper),
            "n_below": count_if(fences.is_below(area)),
            "n_above": count_if(fences.is_above(area)),
            "n_kept": count_if(fences.contains(area)),
            "n_kept_only": count_if(
                fences.contains(area) & ~other_fences.contains(area)
            ),
        }
        for rule, (fences, other_fences) in fence_pairs.items()
    )
    return aggregate_into_rows(areas_df, rule_metrics)


def compare_cleaning_rules(raw_df: DataFrame) -> DataFrame:
    """Compute the share of sales retained and their median prices, per rule set and borough."""
    parsed_df = parse_sales(raw_df)
    cleaner = Cleaner(parsed_df)
    sales_by_rule_set = {
        "etl": cleaner.clean(ETL_RULES),
        "iqr": cleaner.clean(IQR_RULES),
        "analytic": parsed_df.filter(is_market_sale()),
    }
    retained_df = union_all(
        df.withColumn("rule_set", lit(name)) for name, df in sales_by_rule_set.items()
    )
    prices_df = retained_df.select(
        "rule_set",
        features.borough_name(col("borough")).alias("borough_name"),
        "sale_price",
        unit_price().alias("unit_price"),
    )
    group_keys = ["rule_set", "borough_name"]
    metrics_df = aggregate(
        stage_to_parquet(prices_df),
        group_keys,
        n_kept=count("*"),
        median_sale_price=median("sale_price"),
        median_price_per_sqft=median("unit_price"),
    )
    raw_counts = dict(count_by_borough(raw_df).collect())
    domain_df = create_literal_df(
        raw_df.sparkSession,
        [
            (rule_set, name, raw_counts.get(name, 0))
            for rule_set in sales_by_rule_set
            for name in features.BOROUGH_REPORT_ORDER
        ],
        "rule_set string, borough_name string, n_raw bigint",
    )
    aligned_df = align_to_domain(metrics_df, domain_df, group_keys).fillna(
        0, subset=["n_kept"]
    )
    return aligned_df.select(
        *group_keys,
        "n_raw",
        "n_kept",
        try_divide("n_kept", "n_raw").alias("kept_share"),
        "median_sale_price",
        "median_price_per_sqft",
    )
