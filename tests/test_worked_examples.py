"""Tests for reports on small synthetic sales datasets with hand-calculated expected values."""

from datetime import date, datetime

import pytest

from deedbook.operators.reshape import create_literal_df
from deedbook.plans import dashboard, exploration, kpis, quality
from deedbook.schemas import DASHBOARD_VIEWS, PROPERTY_TYPES, to_ddl
from tests.builders import market, build_raw_sales, table, values

SHOPS = "22 SHOPS"


def build_sale(borough, price, area, age, month_day, units, **extra_fields) -> dict:
    return extra_fields | {
        "borough_name": borough,
        "sale_price": float(price),
        "gross_square_feet": area and float(area),
        "year_built": 2022.0 - age,
        "sale_date": month_day and datetime(2022, *month_day),
        "residential_units": units,
    }


@pytest.fixture(scope="module")
def sales(spark):
    """Five market sales (100, 200, 400, 300 and null per sq ft) and one non-market transfer."""
    return market(
        spark,
        [
            build_sale("Bronx", 100_000, 1000, 20, (3, 1), 1),
            build_sale("Bronx", 200_000, 1000, 21, (3, 31), 1),
            build_sale("Queens", 400_000, 1000, 40, (3, 2), 2),
            build_sale(
                "Queens", 600_000, 2000, 0, (4, 1), 25, building_class_category=SHOPS
            ),
            build_sale(None, 600_000, None, 5, None, None, tax_class_at_present="2"),
            build_sale("Bronx", 99, 1000, 20, (3, 1), 1),
        ],
    )


@pytest.fixture(scope="module")
def types(spark):
    return create_literal_df(spark, [("01", "Homes")], to_ddl(PROPERTY_TYPES))


def test_borough_kpi_indexes_use_all_market_sales_as_baseline(sales):
    columns = ["borough_name", "median_sale_price", "price_iqr", "total_sales_value"]
    columns += ["affordability_index", "affordability_ppsqft_idx"]
    assert values(kpis.compute_borough_kpis(sales), *columns, by="sort_rank") == [
        ("Queens", 500_000, 100_000, 1_000_000, 1.25, 1.4),
        ("Bronx", 150_000, 50_000, 300_000, 0.375, 0.6),
    ]


def test_metrics_by_borough_and_building_class(sales):
    heatmap_df = kpis.compute_borough_class_kpis(sales, n_classes=1)
    assert values(heatmap_df, "borough_name", "bcc_short", "median_sale_price") == [
        ("Bronx", "01 HOMES", 150_000),
        ("Queens", "01 HOMES", 400_000),
    ]
    # The P99 price per sq ft is 397, which filters out the Queens home.
    by_class_df = exploration.compute_unit_price_by_class(sales)
    assert values(by_class_df, "borough_name", "n_sales", "median_price_per_sqft") == [
        ("Bronx", 2, 150),
        ("Queens", 1, 300),
    ]
    # The median price per sq ft is 200 for homes, 300 for shops and 250 citywide.
    premiums_df = exploration.compute_mix_adjusted_premiums(sales)
    assert values(premiums_df, "raw_premium", "adjusted_premium") == [
        (0.6, 0.75),
        (1.4, 1.5),
    ]


def test_capping_spread_and_outlier_statistics(spark):
    out_of_range = {"residential_units": 21, "year_built": 2023.0}
    df = market(
        spark, [out_of_range | {"sale_price": 10.0**power} for power in (2, 5, 5, 6, 7)]
    )
    capped_df = exploration.cap_outliers(df).filter("is_price_capped")
    assert values(capped_df, "capped_price", "capped_units", "floored_age") == [
        (pytest.approx(9_640_000), 20, 0)
    ]
    # P1 is 4,096 and P99 is 9,640,000.
    spread_df = exploration.spread_summary(df).filter("measure = 'sale_price'")
    assert values(spread_df, "value_range", "iqr", "p99_to_p1") == [
        (9_999_900, 900_000, 2353.5)
    ]
    outliers_df = exploration.log_price_outliers(df)
    columns = "log_lower", "log_upper", "n_below", "n_above", "outlier_share"
    assert values(outliers_df, *columns) == [(3.5, 7.5, 1, 0, 0.2)]


def test_unit_counts(sales):
    histogram = values(exploration.unit_histogram(sales), "n_sales", by="units")
    assert histogram == [0, 2, 1, *[0] * 17, 1]
    residential_filter = "measure = 'residential_units'"
    summary = exploration.unit_count_summary(sales).filter(residential_filter).first()
    assert summary[1:] == (7.25, 1.5, 11.84, 1, 25)
    top_df = exploration.top_unit_values(sales, k=2).filter(residential_filter)
    assert values(top_df, "frequency_rank", "unit_value", "n_sales") == [
        (1, 1, 2),
        (2, 2, 1),
    ]


def test_null_category_counts_only_toward_total(spark, sales):
    boroughs_df = exploration.category_frequencies(sales).filter(
        "column_name = 'borough_name'"
    )
    assert values(boroughs_df, "frequency_rank", "category", "pct", "n_unique") == [
        (1, "Bronx", 40, 2),
        (2, "Queens", 40, 2),
    ]
    rows = [{}] * 3 + [{"tax_class_at_present": c} for c in ("2", None)]
    shares_df = exploration.tax_class_shares(
        market(spark, [*rows, {"borough_name": "Queens"}])
    )
    assert values(shares_df, "borough_name", "tax_class", "borough_share") == [
        ("Brooklyn", "1", 0.75),
        ("Brooklyn", "2", 0.25),
        ("Queens", "1", 1),
        ("Queens", "2", 0),
    ]


def test_age_bins_are_right_inclusive_and_exclude_new_buildings(sales):
    curve_df = exploration.compute_age_price_curve(sales)
    assert values(curve_df, "borough_name", "bin_mid", "median_sale_price") == [
        ("ALL", 10, 100_000),
        ("ALL", 30, 300_000),
        ("Bronx", 10, 100_000),
        ("Bronx", 30, 200_000),
        ("Queens", 30, 400_000),
    ]


def test_null_sale_date_is_excluded_from_periods_and_sorts_last_in_price_ties(sales):
    bands_df = exploration.compute_monthly_price_bands(sales).filter(
        "borough_name = 'ALL'"
    )
    assert values(bands_df, "period", "p25_price", "median_price", "p75_price") == [
        (date(2022, 3, 1), 150_000, 200_000, 300_000),
        (date(2022, 4, 1), 600_000, 600_000, 600_000),
    ]
    quarterly_df = dashboard.compute_quarterly_transactions(sales)
    assert values(
        quarterly_df, "period_label", "total_transactions", "total_sales_value"
    ) == [
        ("2022", 4, 1_300_000),
        ("2022-Q1", 3, 700_000),
        ("2022-Q2", 1, 600_000),
    ]
    assert values(
        exploration.get_top_sales_by_price(sales, 3), "sale_id", by="sort_rank"
    ) == [3, 4, 2]


def test_null_borough_counts_only_in_citywide_rollup(sales, types):
    overall_df = dashboard.compute_executive_kpis(sales).filter("sale_month = 'ALL'")
    assert values(
        overall_df, "borough_name", "avg_sale_price", "avg_price_per_sqft"
    ) == [
        ("ALL", 380_000, 250),
        ("Bronx", 150_000, 150),
        ("Queens", 500_000, 350),
    ]
    cube = {
        row[:5]: row[5] for row in dashboard.build_filter_cube(sales, types).collect()
    }
    assert cube["ALL", "ALL", "ALL", "ALL", "Mid-Low ($300K-$600K)"] == 3
    assert cube["ALL", "Homes", "ALL", "Spring", "ALL"] == 3
    assert cube["Queens", "Other", "Q2", "Spring", "Mid-Low ($300K-$600K)"] == 1
    performance_df = dashboard.compute_property_type_performance(sales, types)
    assert values(
        performance_df, "borough_name", "value_rank", "property_type", "value_share"
    ) == [
        ("ALL", 1, "Homes", 13 / 19),
        ("ALL", 2, "Other", 6 / 19),
        ("Bronx", 1, "Homes", 1),
        ("Queens", 1, "Other", 0.6),
        ("Queens", 2, "Homes", 0.4),
    ]


def test_middle_age_band_includes_both_bounds(spark, types):
    df = market(spark, [{"year_built": 2022.0 - age} for age in (-1, 59, 60, 100, 101)])
    mix_df = dashboard.compute_transaction_mix(df, types).filter(
        "dimension = 'age_band'"
    )
    assert dict(values(mix_df, "category", "sales_share")) == {
        "Unknown": 0.2,
        "under 60": 0.2,
        "60-100": 0.4,
        "over 100": 0.2,
    }


def test_view_panels_apply_view_filters(spark, sales, types):
    configs = [
        {"view_id": 1, "type_groups": ["Homes"] * 2},
        {"view_id": 2, "quarters": [3]},
    ]
    views_df = table(
        spark, DASHBOARD_VIEWS, (dict.fromkeys(DASHBOARD_VIEWS) | v for v in configs)
    )
    panels_df = dashboard.build_view_panels(sales, types, views_df)
    trends_df = panels_df.filter(
        "panel IN ('sale_month', 'sale_quarter') OR view_id = 2"
    )
    assert values(trends_df, "panel", "borough_name", "category", "sales_share") == [
        ("sale_month", "ALL", "2022-03", 0.75),
        ("sale_month", "ALL", "Unknown", 0.25),
        ("sale_month", "Bronx", "2022-03", 0.5),
        ("sale_month", "Queens", "2022-03", 0.25),
        ("sale_quarter", "ALL", "2022-Q1", 0.75),
        ("sale_quarter", "ALL", "Unknown", 0.25),
    ]


def test_area_trim_and_cleaning_rule_comparisons(spark):
    rows = [{"gross_square_feet": str(area)} for area in (100, 200, 300, 400, 1000)]
    raw_df = build_raw_sales(
        spark, [*rows, {"sale_price": "100"}, {"sale_price": "99"}]
    )
    trim_stats_df = quality.compare_area_trim_rules(raw_df)
    assert values(trim_stats_df, *trim_stats_df.columns) == [
        ("iqr", -100, 700, 0, 1, 4, 1),
        ("percentile", pytest.approx(104), pytest.approx(976), 1, 1, 3, 0),
    ]
    row_counts_df = quality.compare_cleaning_rules(raw_df).filter(
        "borough_name = 'Brooklyn'"
    )
    assert values(row_counts_df, "rule_set", "n_raw", "n_kept") == [
        ("analytic", 7, 6),
        ("etl", 7, 3),
        ("iqr", 7, 4),
    ]
