"""Test column expressions for parsing, text, rounding, features and p-values."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from deedbook.functions import features, numeric, parsing, tails, text
from deedbook.operators.reshape import create_literal_df
from tests.builders import values

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, input_type: str, cases: dict, **tolerance) -> None:
        df = create_literal_df(
            spark, list(enumerate(cases)), f"place int, x {input_type}"
        )
        results = values(df.withColumn("y", expression(col("x"))), "y", by="place")
        expected = pytest.approx(cases, **tolerance) if tolerance else cases
        assert dict(zip(cases, results)) == expected

    return assert_cases


def test_parse_amount_accepts_only_finite_ascii_decimals(check):
    # Synthetic examples of the malformed values found in the source data.
    invalid_inputs = [
        " -  ",
        "",
        "nan",
        "NaN",
        "inf",
        "Infinity",
        "12d",
        "1f",
        "$5",
        "1e999",
        "0x1A",
    ]
    invalid_inputs += [
        "1 000",
        ".",
        "e5",
        "--5",
        "\N{FULLWIDTH DIGIT ONE}",
        "5\n6",
        None,
    ]
    valid_cases = {"1,250": 1250, "-5": -5, "+.5": 0.5, "7.": 7, "2.5E3": 2500, "0": 0}
    valid_cases |= {f"\t{NO_BREAK_SPACE}12 ": 12, "2711000000": 2_711_000_000, ", 3": 3}
    check(parsing.parse_amount, "string", dict.fromkeys(invalid_inputs) | valid_cases)


def test_parse_integer_returns_null_for_non_integers_and_overflow(check):
    cases = {" +7\t": 7, "-007": -7, "2147483647": 2**31 - 1}
    check(
        parsing.parse_integer,
        "string",
        cases | dict.fromkeys(["2147483648", "1.0", "1e3", ""]),
    )


def test_parse_day_requires_valid_dates_in_full_format(check):
    invalid_inputs = [
        "2022-02-30",
        "2022-2-3",
        "2022",
        "7/19/2022",
        "2022-03-01T00:00:00",
    ]
    invalid_inputs += ["0000-01-01"]
    invalid_inputs += [
        "2022-03-01 24:00:00",
        "2022-03-01 10:00",
        "2022-03-01 10:00:00.5",
        None,
    ]
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        f"{NO_BREAK_SPACE}2022-03-01 23:59:59 ": date(2022, 3, 1),
    }
    check(parsing.parse_day, "string", dict.fromkeys(invalid_inputs) | valid_cases)


def test_parse_day_supports_custom_format(check):
    cases = {" 7/19/2022": date(2022, 7, 19), "2022-07-19": None}
    cases |= dict.fromkeys(
        ["2/30/2022", "007/19/2022", "7/19/22", "7/19/+12022", "1/1/0000"]
    )
    check(lambda day: parsing.parse_day(day, "M/d/yyyy"), "string", cases)


def test_strip_and_squeeze_handle_same_whitespace_characters(check):
    padded = [f"{space} a{space}{space}b {space}" for space in text.WHITE_SPACE]
    check(
        text.strip,
        "string",
        {value: value.strip() for value in padded} | {" ": "", None: None},
    )
    check(text.squeeze, "string", dict.fromkeys(padded, "a b"))


def test_case_conversion_is_unicode_aware(check):
    check(text.upper, "string", {"straße in côte": "STRASSE IN CÔTE"})
    titles = {
        "ELM'S 2ND-WARD": "Elm'S 2Nd-Ward",
        " CÔTE  ÉLAN ": " Côte  Élan ",
        "": "",
    }
    check(text.title_case, "string", titles)
    check(
        text.snake_case,
        "string",
        {" Ease-Ment ": "ease_ment", "SALE  PRICE": "sale__price"},
    )


def test_rounding_matches_numpy(check):
    inputs = np.arange(-2000, 2000, 5) / 1000
    cases = dict(zip(inputs.tolist(), np.round(inputs, 2).tolist()))
    check(lambda value: numeric.round_half_even(value, 2), "double", cases)


def test_clip_preserves_nulls(check):
    check(
        lambda value: numeric.clip(value, 0, 20),
        "int",
        {-1: 0, 5: 5, 21: 20, None: None},
    )


def test_log_grid_preserves_order_of_doubles(spark):
    magnitudes = [5e-324, 1e-300, 0.5, 1.0, 1.0000001, 3.0, 1e300, 1.7e308, math.inf]
    sorted_values = [
        *(-magnitude for magnitude in reversed(magnitudes)),
        0.0,
        *magnitudes,
    ]
    df = create_literal_df(spark, [(value,) for value in sorted_values], "x double")
    cells = values(
        df.withColumn("cell", numeric.log_grid_cell(col("x"), 8)), "cell", by="x"
    )
    assert cells == sorted(cells)


def test_price_bands_include_upper_bound(check):
    low, mid_low, mid_high, high = features.PRICE_CATEGORIES
    cases = {300_000: low, 300_001: mid_low, 1_000_000: mid_high, 1_000_001: high}
    check(features.price_category, "double", cases | {0: None, None: None})


def test_season_and_borough_lookups(check):
    check(
        features.season,
        "int",
        {12: "Winter", 2: "Winter", 3: "Spring", 11: "Fall", None: None},
    )
    check(features.borough_name, "int", {1: "Manhattan", 5: "Staten Island", 9: None})
    check(features.borough_code, "string", {"Bronx": 2, "bronx": None})


def test_age_bands_exclude_zero(check):
    cases = {0: None, 20: 20, 20.5: 40, 160: 160, 161: None, -3: None}
    check(lambda age: features.age_band(age)["bin_hi"], "double", cases)


def test_class_labels(check):
    cases = {
        "02 ANY HOMES": "2-Family",
        "14 MEMBER-OWNED FLATS": "14 MEMBER-OWNED",
        "": "",
    }
    check(features.class_label, "string", cases)


def test_tail_probabilities_match_closed_forms(check):
    degrees_of_freedom = lit(2)
    cases = {7.2: math.exp(-3.6), 0: 1, 1200: math.exp(-600), 1400: 0, 1e12: 0}
    check(
        lambda x: tails.chi_square_tail(x, degrees_of_freedom),
        "double",
        cases,
        rel=1e-10,
        abs=0,
    )
    cases = {27: 0.001, 0: 1}
    check(
        lambda f: tails.f_tail(f, degrees_of_freedom, lit(6)),
        "double",
        cases,
        rel=1e-10,
        abs=0,
    )
    cases = {z: math.erfc(z / math.sqrt(2)) for z in (0, 1.96, 30)} | {-1: 1, 60: 0}
    check(tails.two_sided_normal_tail, "double", cases, rel=1e-10, abs=0)


def test_tail_probability_is_null_for_null_statistic(check):
    check(lambda x: tails.chi_square_tail(x, lit(2)), "double", {None: None})
    check(lambda f: tails.f_tail(f, lit(2), lit(6)), "double", {None: None})
