"""Test the cleaning rules and data quality reports on boundary values."""

from pyspark.sql.functions import desc, lit

from deedbook.operators import profiling
from deedbook.operators.cleaning import (
    IQR_RULE,
    PERCENTILE_RULE,
    Fences,
    normalise_names,
)
from deedbook.operators.reshape import create_literal_df
from deedbook.plans import cleaning, etl_kpis, quality
from deedbook.plans.cleaning import ETL_RULES, IQR_RULES, Cleaner, parse_sales
from tests.builders import build_raw_sales, values


def build_cleaner(spark, overrides) -> Cleaner:
    return Cleaner(parse_sales(build_raw_sales(spark, overrides)))


def test_row_rules_keep_only_valid_sales(spark):
    valid_sales = [
        {"tax_class_at_present": " 2B "},
        {"sale_price": "10,000"},
        {"land_square_feet": "0"},
        {"sale_date": "2022-02-30", "borough": 9},
    ]
    invalid_sales = [
        {"tax_class_at_present": text} for text in (" ", "\t", "nan", None)
    ]
    invalid_sales += [
        {"sale_price": text} for text in ("9999", " -  ", "nan", "-20000")
    ]
    invalid_sales += [{"gross_square_feet": text} for text in ("0", "-5", None)]
    invalid_sales += [{"land_square_feet": " -  "}]
    valid_df = cleaning.filter_valid_sales(
        parse_sales(build_raw_sales(spark, valid_sales + invalid_sales))
    )
    assert values(valid_df, "lot") == [0, 1, 2, 3]
    assert values(valid_df, "tax_class_at_present", by="lot") == ["2B", "1", "1", "1"]


def test_year_built_is_imputed_before_price_filter(spark, any_size):
    sales = [
        {"year_built": 0},
        {"year_built": None},
        {"year_built": 1900},
        {"borough": 4, "year_built": 0},
        {"borough": None, "year_built": 0},
        {"borough": None, "year_built": 1980},
        {"year_built": 1901, "sale_price": "0"},
        {"year_built": 2020, "tax_class_at_present": " "},
        {"borough": 5},
    ]
    cleaned_df = build_cleaner(spark, sales).clean(ETL_RULES)
    assert values(cleaned_df, "year_built", by="lot") == [
        1900.5,
        1900.5,
        1900,
        None,
        None,
        1980,
        1950,
    ]


def test_outlier_bounds_are_inclusive(spark):
    percentile_cleaner = build_cleaner(
        spark, [{"gross_square_feet": str(n)} for n in range(1, 102)]
    )
    assert percentile_cleaner.fences(PERCENTILE_RULE) == Fences(2, 100)
    assert percentile_cleaner.clean(ETL_RULES).count() == 99

    iqr_cleaner = build_cleaner(
        spark, [{"gross_square_feet": str(n)} for n in (1, 2, 3, 4, 100)]
    )
    assert iqr_cleaner.fences(IQR_RULE) == Fences(-1, 7)
    assert values(iqr_cleaner.clean(IQR_RULES), "gross_square_feet") == [1, 2, 3, 4]


def test_only_etl_rules_deduplicate_parsed_rows(spark):
    variants = [
        {},
        {},
        {"apartment_number": "4A"},
        {"sale_price": "500,000"},
        {"address": "1 elm"},
    ]
    raw_df = build_raw_sales(
        spark, [{"lot": 1, "zip_code": None} | variant for variant in variants]
    )
    cleaner = Cleaner(parse_sales(raw_df))
    assert (cleaner.clean(ETL_RULES).count(), cleaner.clean(IQR_RULES).count()) == (
        2,
        5,
    )
    assert values(
        quality.audit_duplicates(raw_df), "basis", "n_duplicates", "n_repeated_sets"
    ) == [
        ("all_columns", 1, 1),
        ("kept_columns", 2, 1),
        ("parsed_columns", 3, 1),
    ]


def test_funnel_accounts_for_every_row(spark):
    sales = [{"lot": 1}, {"lot": 1}, {"tax_class_at_present": "", "sale_price": "0"}]
    sales += [{"sale_price": "0"}, {"gross_square_feet": "-", "land_square_feet": "-"}]
    funnel = build_cleaner(spark, sales).funnel(ETL_RULES).collect()
    steps = sorted(
        {(row["step_no"], row["rows_in"], row["rows_out"]) for row in funnel}
    )
    assert steps == [
        (1, 5, 4),
        (2, 4, 4),
        (3, 4, 3),
        (4, 3, 2),
        (5, 2, 2),
        (6, 2, 2),
        (7, 2, 1),
    ]
    reasons = {
        "blank_tax_class",
        "zero_price",
        "low_price",
        "null_gross",
        "null_land",
        "duplicate",
    }
    assert {row["reason"] for row in funnel if row["n_rows"] == 1} == reasons


def test_only_etl_features_clip_negative_ages_to_zero(spark):
    parsed_df = parse_sales(
        build_raw_sales(spark, [{"year_built": 2025}, {"sale_date": "soon"}])
    )
    assert values(cleaning.with_etl_features(parsed_df), "building_age", by="lot") == [
        0,
        None,
    ]
    assert values(
        cleaning.with_analyst_features(parsed_df), "building_age", by="lot"
    ) == [-3, None]


def test_unknown_borough_is_included_only_in_citywide_metrics(spark):
    sales = [
        {"sale_price": "100000"},
        {"borough": 9, "sale_price": "300000", "sale_date": None},
    ]
    features_df = cleaning.with_etl_features(parse_sales(build_raw_sales(spark, sales)))
    kpis_df = etl_kpis.compute_borough_kpis(features_df)
    assert values(kpis_df, "borough_name", "affordability_index") == [("Brooklyn", 0.5)]
    assert values(etl_kpis.compute_monthly_kpis(features_df), "transaction_volume") == [
        1
    ]
    summary = values(
        etl_kpis.build_run_summary(features_df), "borough_name", "n_sales", "n_boroughs"
    )
    assert summary == [("ALL", 2, 1), ("Brooklyn", 1, 1)]


def test_analysis_table_flags_rows_without_dropping_them(spark):
    prices = ["99", None, "100", "400000", "500000", "600000", "700000"]
    placeholders = {"neighborhood": "\t", "gross_square_feet": "0", "year_built": 0}
    analysis_df = cleaning.analysis_table(
        build_raw_sales(spark, [{"sale_price": p} | placeholders for p in prices])
    )
    flags = values(analysis_df, "is_market_sale", "is_outlier_price", by="lot")
    assert flags == [(False, False)] * 2 + [(True, True)] + [(True, False)] * 4
    assert set(
        values(analysis_df, *placeholders, "price_per_sqft", "building_age")
    ) == {(None,) * 5}


def test_sale_ids_are_independent_of_row_order_and_partitioning(spark, any_size):
    sales = [{"sale_price": str(price)} for price in [*range(1000, 1040), *[1020] * 30]]
    analysis_df = cleaning.analysis_table(build_raw_sales(spark, sales))
    for input_df in (analysis_df, analysis_df.orderBy(desc("lot")).repartition(3)):
        actual = values(cleaning.assign_sale_ids(input_df), "sale_id", "sale_price")
        assert actual == list(enumerate(values(analysis_df, "sale_price"), start=1))


def test_unit_gaps_do_not_overflow(spark):
    sales = [
        {"residential_units": None, "commercial_units": None, "total_units": 0},
        {"total_units": None},
        {
            "residential_units": 2**31 - 1,
            "commercial_units": 2**31 - 1,
            "total_units": 0,
        },
    ]
    consistency_df = quality.check_unit_consistency(build_raw_sales(spark, sales))
    actual = values(consistency_df, "unit_gap", "is_consistent", by="lot")
    assert actual == [(0, True), (None, False), (2 - 2**32, False)]


def test_valid_build_years_range_from_1800_to_sale_year(spark):
    sales = [{"year_built": year} for year in (1799, 1800, 2022, 2023, 0, None)]
    valid_df = quality.filter_valid_build_years(
        build_raw_sales(spark, [*sales, {"sale_date": "?"}])
    )
    assert values(valid_df, "age_at_sale", "current_age") == [(0, 4), (222, 226)]


def test_column_names_are_normalised(spark):
    df = spark.range(1).selectExpr("1 AS ` SALE PRICE`", "2 AS `EASE-MENT`")
    assert normalise_names(df).columns == ["sale_price", "ease_ment"]


def test_profiling_handles_blank_values_and_all_null_columns(spark):
    texts = ["", "\t", " - ", "b", "b", "a", "a", None]
    df = create_literal_df(
        spark, [(text, None, None) for text in texts], "x string, y string, z int"
    )
    profile_df = profiling.describe_text(df)
    assert values(profile_df, *profile_df.columns) == [
        ("x", 7, 5, "a", 2),
        ("y", 0, 0, None, 0),
    ]
    assert tuple(profiling.describe_numeric(df).first()) == ("z", 0, *[None] * 7)
    missing_counts = values(
        profiling.count_missing_values(df), "column_name", "n_null", "n_blank", "n_dash"
    )
    assert missing_counts == [("x", 1, 2, 1), ("y", 8, 0, 0), ("z", 8, 0, 0)]
    assert values(profiling.estimate_cardinalities(df), "approx_unique") == [0, 0, 5]


def test_schema_audit_finds_samples_in_sparse_columns(spark):
    df = spark.range(200).selectExpr(
        "id",
        "'same' AS dense",
        "if(id > 150, id, NULL) AS late",
        "if(id = 99, 1, NULL) AS once",
    )
    df = df.withColumn("never", lit(None).cast("string")).repartition(3)
    audit_df = profiling.audit_schema(df, df.columns[1:], ["id"])
    assert values(audit_df, "n_null", "n_unique", "samples", by="column_position") == [
        (0, 1, ["same", "same"]),
        (151, 49, ["151", "152"]),
        (199, 1, ["1"]),
        (200, 0, []),
    ]


def test_run_summary_is_built_when_all_sales_are_filtered_out(spark):
    empty_df = cleaning.with_etl_features(
        build_cleaner(spark, [{"sale_price": "0"}]).clean(ETL_RULES)
    )
    assert etl_kpis.build_run_summary(empty_df).collect() == [
        ("ALL", 0, 0, 0, None, None, None, None)
    ]
