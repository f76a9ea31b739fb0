"""Tests for the train/test split and regressions against NumPy and known synthetic effects."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from deedbook.functions.features import BOROUGH_REPORT_ORDER
from deedbook.operators import regression
from deedbook.plans import price_models
from deedbook.plans.price_models import MODEL_FEATURES, PriceModels
from tests.builders import market, generate_random_sales, values


def test_model_input_excludes_incomplete_and_out_of_range_sales(spark):
    valid = [{"year_built": 2022.0, "borough_name": "Bronx"}, {"year_built": 1822.0}]
    invalid = [{"year_built": year} for year in (2023.0, 1821.0, 0.0, None)]
    invalid += [
        {"gross_square_feet": 100.0},
        {"borough_name": None},
        {"sale_price": 99.0},
    ]
    model_input_df = price_models.build_model_input(market(spark, valid + invalid))
    assert values(model_input_df, "sale_id", *MODEL_FEATURES["full"]) == [
        (0, 3, 0, 0, 0, 0, 0),
        (1, 3, 200, 1, 0, 0, 0),
    ]


def test_holdout_prices_do_not_leak_into_training(spark):
    df = market(spark, generate_random_sales(400))
    holdout_ids = values(price_models.build_model_input(df).where("is_test"), "sale_id")
    perturbed_price = col("log_price") + col("sale_id").isin(holdout_ids).cast("int")
    assert (
        PriceModels(df.withColumn("log_price", perturbed_price)).fitted
        == PriceModels(df).fitted
    )


def test_least_squares_handles_constant_or_collinear_features_and_empty_input(spark):
    df = spark.range(30).selectExpr(
        "id AS x", "id AS same", "0.1D AS flat", "2 * id + 1 AS y"
    )
    feature_sets = {
        "with_flat": ["flat", "x"],
        "twins": ["x", "same"],
        "only_flat": ["flat"],
    }
    models = regression.fit_least_squares(df, "y", feature_sets)
    actual = [
        [model.intercept, *model.coefficients.values()] for model in models.values()
    ]
    assert actual == [
        pytest.approx(params) for params in ([1, 0, 2], [1, 1, 1], [30, 0])
    ]
    assert (
        regression.fit_least_squares(df.limit(0), "y", feature_sets)["twins"].intercept
        == 0
    )


def test_fixed_effects_handles_zero_variance(spark):
    df = spark.range(6).selectExpr("id % 2 AS cell", "id % 2 / 3 AS x", "0.1D AS y")
    fit_df = regression.fit_fixed_effects(df, "x", "y", ["cell"])
    assert values(fit_df, "slope", "r2") == [(0, None), (0, None)]


def test_spline_recovers_u_shaped_age_effect(spark):
    def true_effect(age):
        return ((age - 70) ** 2 - 70**2) / 20_000

    rng = np.random.default_rng(11)
    sales = [{"year_built": None}, {"gross_square_feet": 0.0}]
    for age, area, borough in rng.integers(
        [0, 500, 0], [141, 5000, 5], (4000, 3)
    ).tolist():
        log_price = 3 + 0.8 * math.log10(area) + borough / 10 + true_effect(age)
        sales.append(
            {
                "borough_name": BOROUGH_REPORT_ORDER[borough],
                "year_built": 2022.0 - age,
                "gross_square_feet": float(area),
                "sale_price": 10 ** (log_price + rng.normal(0, 0.03)),
            }
        )

    curve = price_models.fit_age_spline_model(market(spark, sales)).toPandas()

    assert curve.n_sales.sum() == 4000
    np.testing.assert_allclose(
        curve.age_effect, true_effect(curve.building_age), atol=0.015
    )
    np.testing.assert_allclose(curve.observed_effect, curve.age_effect, atol=0.03)
    assert 1 - curve.r2_spline[0] < (1 - curve.r2_linear[0]) / 4


def test_least_squares_is_numerically_stable_for_low_variance_feature(spark):
    sales = [
        {
            "gross_square_feet": 10_000.0 + n % 2,
            "sale_price": 500_000.0 + 7_000 * (n % 2) + n,
        }
        for n in range(200)
    ]
    df = price_models.build_model_input(market(spark, sales))
    model = regression.fit_least_squares(df, "log_price", MODEL_FEATURES)["size"]
    points = np.array(values(df, "log_sqft", "log_price"))
    x, y = (points - points.mean(axis=0)).T
    assert model.coefficients["log_sqft"] == pytest.approx(x @ y / (x @ x), abs=1e-6)
