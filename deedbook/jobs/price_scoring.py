"""Fit and persist the price model, then reuse it to score newly published sales."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.operators.regression import LinearModel
from deedbook.operators.reshape import create_literal_df
from deedbook.plans.market import get_market_sales
from deedbook.plans.price_models import Appraiser
from deedbook.schemas import RETAINED_COLUMNS, to_ddl
from deedbook.sources.tables import OutputFolder, read_parquet

MODEL = "price_model"
VALUATIONS = "valuations"

REQUIRED_COLUMNS = (
    "borough_name",
    "building_class_category",
    "gross_square_feet",
    "year_built",
    "sale_price",
    "sale_date",
)

_MODEL_COLUMNS = {
    "intercept": "double",
    "terms": "array<string>",
    "coefficients": "array<double>",
    "boroughs": "array<string>",
}


def fit(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Fit the price model on all stored market sales and write it as a single-row table."""
    output = OutputFolder(spark, target, source)
    appraiser = Appraiser.fit(
        get_market_sales(read_parquet(spark, source, REQUIRED_COLUMNS))
    )
    terms, coefficients = zip(*appraiser.model.coefficients.items())
    model_row = appraiser.model.intercept, terms, coefficients, appraiser.boroughs
    return output.write_parquet(
        MODEL, create_literal_df(spark, [model_row], to_ddl(_MODEL_COLUMNS))
    )


def value(spark: SparkSession, source: str, model: str, target: str) -> DataFrame:
    """Score published sale notices with a saved price model and write one row per notice.

    ``model`` is the output directory of :func:`fit`. The training data is not read.
    """
    output = OutputFolder(spark, target, source)
    model_row = read_parquet(spark, f"{model}/{MODEL}", _MODEL_COLUMNS).first()
    linear_model = LinearModel(
        model_row.intercept, dict(zip(model_row.terms, model_row.coefficients))
    )
    notices_df = read_parquet(spark, source, ["notice_id", *RETAINED_COLUMNS])
    return output.write_parquet(
        VALUATIONS, Appraiser(linear_model, model_row.boroughs).value(notices_df)
    )
