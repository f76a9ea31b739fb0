"""Tests for thresholds, ties and missing values in the KPI, exploration and dashboard tables."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from deedbook.operators import distributions, profiling
from deedbook.operators.reshape import crosstab, create_literal_df
from deedbook.operators.sampling import sample_rows
from deedbook.plans import dashboard, exploration, kpis, statistics
from deedbook.queries.inputs import load_market, load_raw
from deedbook.schemas import DASHBOARD_VIEWS, PROPERTY_TYPES, to_ddl
from tests.builders import market, table, values


def test_low_volume_groups_are_omitted_but_included_in_citywide_baseline(spark):
    low_volume = {
        "neighborhood": "THIN",
        "building_class_category": "02 THIN",
        "sale_price": 100_000.0,
    }
    null_keys = low_volume | {"neighborhood": None, "building_class_category": None}
    sales_df = market(spark, [{}] * 20 + [low_volume] * 19 + [null_keys] * 20)
    assert values(
        kpis.neighborhood_kpis(sales_df), "neighborhood", "affordability_index"
    ) == [("ELM PARK", 5)]
    assert values(
        kpis.building_class_kpis(sales_df), "building_class", "affordability_index"
    ) == [("01 HOMES", 5)]


def test_reports_include_boroughs_without_sales(spark):
    sales_df = market(spark, [{}, {"borough_name": None}])
    breakdown_df = kpis.borough_breakdown(sales_df)
    assert values(breakdown_df, "n_sales", by="display_order") == [
        None,
        None,
        None,
        1,
        None,
    ]
    pivot_df = exploration.volume_pivot(sales_df)
    assert values(pivot_df, "n_feb", "n_mar", by="display_order")[3:] == [
        (None, 1),
        (None, None),
    ]


def test_ties_resolve_to_smallest_mode_and_earliest_month(spark):
    df = create_literal_df(spark, [(x,) for x in (3, 3, 1, 1, 2)], "x double")
    assert values(distributions.central_tendency(df, ["x"]), "mode_value") == [1]
    sales_df = market(
        spark, [{"sale_date": datetime(2022, month, 1)} for month in (9, 4)]
    )
    assert values(
        statistics.compute_seasonal_price_range(sales_df), "low_month", "high_month"
    ) == [(4, 4)]


def test_distribution_shape_of_skewed_constant_and_sparse_columns(spark):
    numbers = pd.Series([1.0, 2.0, 2.0, 3.0, 50.0])
    records = [(x, 0.1, x if x > 2 else None) for x in numbers]
    df = create_literal_df(
        spark, records, "skewed double, constant double, short double"
    )
    actual = {
        name: stats for name, *stats in distributions.shape(df, df.columns).collect()
    }
    moments = np.round([numbers.skew(), numbers.kurt(), np.log10(numbers).skew()], 3)
    assert actual["skewed"] == [*moments, "extremely right-skewed"]
    assert actual["constant"] == [0, 0, 0, "approximately symmetric"]
    assert actual["short"] == [None, None, None, "approximately symmetric"]


def test_histograms_of_varying_constant_and_all_null_columns(spark):
    df = create_literal_df(
        spark, [(x, 7, None) for x in (0, 1, 8)], "x double, y double, z double"
    )
    bins_df = distributions.compute_histograms(df, {"x": 4, "y": 2, "z": 3})
    assert values(bins_df, "histogram", "bin_lo", "bin_hi", "n_rows") == [
        ("x", 0, 2, 2),
        ("x", 2, 4, 0),
        ("x", 4, 6, 0),
        ("x", 6, 8, 1),
        ("y", 6.5, 7, 0),
        ("y", 7, 7.5, 3),
    ]


def test_box_plot_whiskers_extend_at_least_to_quartiles(spark):
    df = create_literal_df(
        spark, [("g", x) for x in (1, 1, 1, 101)], "name string, x double"
    )
    stats_df = distributions.box_stats(df, "x", ["name"])
    assert values(stats_df, "whisker_low", "q3", "whisker_high") == [(1, 26, 26)]


def test_crosstab_rejects_high_cardinality_row_key(spark):
    with pytest.raises(ValueError, match="too many levels"):
        crosstab(
            spark.range(500).selectExpr("id", "1 AS other", "1 AS count"), "id", "other"
        )


def test_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    df = spark.range(200_000)
    sample = values(sample_rows(df, 20_000, "id"), "id")
    assert len(set(sample)) == 20_000
    assert np.abs(np.array(sample) / 200_000 - np.arange(20_000) / 20_000).max() < 0.02
    assert values(sample_rows(df.repartition(3), 20_000, "id"), "id") == sample
    assert values(sample_rows(df, 20_000, "id", seed=1), "id") != sample


def test_scatter_sample_returns_all_eligible_rows_for_small_input(spark):
    sales = [
        {"borough_name": None},
        {"sale_price": 10_000.0},
        {"gross_square_feet": 100.0},
    ]
    assert values(exploration.scatter_sample(market(spark, sales)), "sale_id") == [0]


def test_estimated_quantiles_are_within_rank_error_bound(spark, data_dir):
    sales_df = load_market(spark, data_dir).repartition(6)
    sales_pdf, expected = sales_df.toPandas(), {}
    grains = {
        "city": sales_pdf.assign(borough_name="ALL", neighborhood="ALL"),
        "borough": sales_pdf.assign(neighborhood="ALL"),
        "neighborhood": sales_pdf,
    }
    for grain, pdf in grains.items():
        long_pdf = pdf.melt(
            ["borough_name", "neighborhood"], ["sale_price", "price_per_sqft"]
        )
        for key, group in long_pdf.dropna().groupby(
            ["borough_name", "neighborhood", "variable"]
        ):
            expected[grain, *key] = np.sort(group.value)

    estimates = exploration.estimate_market_quantiles(sales_df).collect()

    assert {row[:4] for row in estimates} == set(expected)
    for row in estimates:
        sorted_values = expected[row[:4]]
        n = row["n_values"]
        assert n == len(sorted_values)
        for fraction, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), row[5:]):
            min_rank = math.floor((fraction - 0.001) * n)
            max_rank = math.ceil((fraction + 0.001) * n) + 1
            assert (
                sorted_values[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_values[min(max_rank, n) - 1]
            )


def test_estimated_cardinalities_are_within_five_percent(spark, data_dir):
    raw_df = load_raw(spark, data_dir)
    raw_pdf = raw_df.toPandas()
    for name, n_rows, n_null, estimate in profiling.estimate_cardinalities(
        raw_df
    ).collect():
        assert (n_rows, n_null) == (len(raw_pdf), raw_pdf[name].isna().sum())
        assert estimate == pytest.approx(raw_pdf[name].nunique(), rel=0.05)


def test_saved_views_handle_filter_list_edge_cases(spark):
    null_borough_and_date = {"borough_name": None, "sale_date": None}
    sales_df = market(
        spark, [{}, null_borough_and_date, {"building_class_category": " "}]
    )
    types_df = create_literal_df(spark, [("01", "Homes")], to_ddl(PROPERTY_TYPES))
    cases = [
        ({}, 3),
        ({"borough_names": [], "quarters": []}, 3),
        ({"borough_names": ["Brooklyn", "Brooklyn", None]}, 2),
        (
            {
                "type_groups": ["Other", "Homes"],
                "seasons": ["Spring", "Fall"],
                "quarters": [1, 2],
            },
            2,
        ),
        ({"type_groups": ["Other"]}, 1),
        ({"borough_names": [None]}, 0),
        ({"borough_names": ["ALL"]}, 0),
    ]
    defaults = dict.fromkeys(DASHBOARD_VIEWS)
    views = (
        defaults | filters | {"view_id": view_id}
        for view_id, (filters, _) in enumerate(cases)
    )

    result_df = dashboard.compute_saved_view_kpis(
        sales_df, types_df, table(spark, DASHBOARD_VIEWS, views)
    )

    assert values(result_df, *result_df.columns[1:], by="view_id") == [
        (n, n * 500_000, 500_000 if n else None) for _, n in cases
    ]
