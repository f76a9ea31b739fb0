"""Regression models of log10 price.

Errors grow with price, so a fit on raw dollar prices would be dominated by the upper tail.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    floor,
    lit,
    log10,
    sort_array,
    try_divide,
    when,
    year,
)

from deedbook.functions import features
from deedbook.functions.numeric import double, exp10, first_match
from deedbook.operators import regression
from deedbook.operators.quantiles import aggregate
from deedbook.operators.reshape import create_literal_df
from deedbook.operators.sampling import DEFAULT_SEED, is_test_row
from deedbook.plans.cleaning import parse_sales
from deedbook.plans.market import (
    MAX_PLAUSIBLE_AGE,
    MIN_PLAUSIBLE_AREA,
    is_market_sale,
    filter_plausible_area,
)

BOROUGH_INDICATORS = tuple(
    regression.get_indicator_names(features.BOROUGH_REPORT_ORDER, "bor").values()
)

MODEL_FEATURES = {
    "size": ("log_sqft",),
    "full": ("log_sqft", "building_age", *BOROUGH_INDICATORS),
}

# Knots of the building age spline, in years.
AGE_KNOTS = (0, 20, 45, 70, 95, 130)


def _with_borough_indicators(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        regression.build_indicator_columns(
            "borough_name", features.BOROUGH_REPORT_ORDER, "bor"
        )
    )


def _select_model_cohort(market: DataFrame) -> DataFrame:
    return _with_borough_indicators(filter_plausible_area(market)).filter(
        col("borough_name").isNotNull()
        & col("building_age").between(0, MAX_PLAUSIBLE_AGE)
    )


def build_model_input(
    market: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return eligible sales with their model features and a deterministic ``is_test`` split."""
    is_test = is_test_row("sale_id", test_fraction, seed).alias("is_test")
    return _select_model_cohort(market).select(
        "sale_id", "sale_price", "log_price", *MODEL_FEATURES["full"], is_test
    )


@dataclass(frozen=True)
class Appraiser:
    """The full price model, fitted without a holdout set, and the boroughs in its training data."""

    model: regression.LinearModel
    boroughs: Sequence[str]

    @classmethod
    def fit(cls, market: DataFrame) -> "Appraiser":
        """Fit the full model on all eligible sales."""
        cohort_df = _select_model_cohort(market)
        model = regression.fit_least_squares(cohort_df, "log_price", MODEL_FEATURES)[
            "full"
        ]
        return cls(
            model, cohort_df.agg(sort_array(collect_set("borough_name"))).first()[0]
        )

    def value(self, notices: DataFrame) -> DataFrame:
        """Deduplicate notices and predict their prices. ``status`` explains any null prediction.

        Transfers are also scored, but ``price_ratio`` is only computed for market sales.
        """
        borough, area, age = map(
            col, ("borough_name", "gross_square_feet", "building_age")
        )
        sales = parse_sales(notices, keep=["notice_id"]).select(
            "notice_id",
            features.borough_name(col("borough")).alias("borough_name"),
            "sale_price",
            area,
            features.building_age(year("sale_date"), col("year_built")).alias(
                "building_age"
            ),
        )
        checks = {
            "no_borough": borough.isin(list(self.boroughs)),
            "no_area": area > MIN_PLAUSIBLE_AREA,
            "no_age": age.between(0, MAX_PLAUSIBLE_AGE),
        }
        failure_cases = (
            (~is_valid.eqNullSafe(True), reason) for reason, is_valid in checks.items()
        )
        status = first_match(failure_cases, default="valued")
        predicted_price = when(
            col("status") == "valued", exp10(self.model.prediction())
        )
        market_price = when(is_market_sale(), col("sale_price"))
        return (
            _with_borough_indicators(sales.distinct())
            .withColumns({"log_sqft": log10(area), "status": status})
            .select(
                "notice_id",
                "borough_name",
                "sale_price",
                "status",
                predicted_price.alias("predicted_price"),
                try_divide(market_price, predicted_price).alias("price_ratio"),
            )
        )


class PriceModels:
    """The size-only and full price models, fitted together on the training set."""

    def __init__(self, market: DataFrame, seed: int = DEFAULT_SEED):
        self._sales = build_model_input(market, seed=seed)
        train_df = self._sales.filter(~col("is_test"))
        self.fitted = regression.fit_least_squares(
            train_df, "log_price", MODEL_FEATURES
        )

    def coefficients(self) -> DataFrame:
        """Return each model's terms, with features ranked by absolute coefficient value."""
        terms = []
        for name, model in self.fitted.items():
            ranked = sorted(
                model.coefficients.items(), key=lambda term: (-abs(term[1]), term[0])
            )
            terms.append((name, "intercept", model.intercept, None))
            terms += [(name, *term, rank) for rank, term in enumerate(ranked, start=1)]
        schema = "model_name string, term string, coefficient double, abs_rank int"
        return create_literal_df(self._sales.sparkSession, terms, schema)

    def predictions(self) -> DataFrame:
        """Return both models' predictions and the full model's residual for each eligible sale."""
        full_prediction = self.fitted["full"].prediction()
        return self._sales.select(
            "sale_id",
            "sale_price",
            "log_price",
            "is_test",
            self.fitted["size"].prediction().alias("pred_size"),
            full_prediction.alias("pred_full"),
            exp10(full_prediction).alias("predicted_price"),
            (col("log_price") - full_prediction).alias("residual"),
        )

    def comparison(self) -> DataFrame:
        """Evaluate both models on the test set, with the R-squared gain from borough and age."""
        predictions = {name: model.prediction() for name, model in self.fitted.items()}
        scores_df = regression.evaluate_log_models(
            self._sales.filter("is_test"), "log_price", predictions
        )
        n_sales = lit(self._sales.count()).cast("long")
        is_baseline = col("model_name") == "size"
        baseline_r2 = F.max(when(is_baseline, col("r2"))).over(Window.partitionBy())
        r2_gain = when(~is_baseline, 100 * (col("r2") - baseline_r2))
        return scores_df.select(
            "model_name",
            n_sales.alias("n_sales"),
            (n_sales - col("n_rows")).alias("n_train"),
            col("n_rows").alias("n_test"),
            "r2",
            "mae_log",
            "median_abs_error",
            r2_gain.alias("r2_gain_points"),
            try_divide(r2_gain, baseline_r2).alias("r2_gain_pct"),
        )


def fit_age_band_model(market: DataFrame) -> DataFrame:
    """Fit a log price fixed effect for each borough and age band pair, controlling for size."""
    binned_df = filter_plausible_area(market).withColumns(
        features.age_band(col("building_age"))
    )
    group_keys = ["borough_name", "bin_lo", "bin_hi"]
    return regression.fit_fixed_effects(
        binned_df, "log_sqft", "log_price", group_keys
    ).withColumnsRenamed(
        {"n_rows": "n_sales", "intercept": "cell_intercept", "slope": "size_slope"}
    )


def fit_age_spline_model(
    market: DataFrame, knots: tuple[float, ...] = AGE_KNOTS
) -> DataFrame:
    """Fit a spline for the effect of building age on price, controlling for size and borough.

    Returns one row per year of age. ``age_effect`` is the fitted difference in log10 price from a
    new building, and ``price_multiplier`` is the equivalent factor. ``observed_effect`` is the mean
    partial residual at that age, for checking the fit. ``r2_spline`` and ``r2_linear`` are the test
    set R-squared of the spline and linear models.
    """
    spline_basis = regression.build_spline_basis("building_age", knots)
    sales = build_model_input(market).withColumns(spline_basis)
    models = regression.fit_least_squares(
        sales.filter(~col("is_test")),
        "log_price",
        {
            "spline": (*MODEL_FEATURES["full"], *spline_basis),
            "linear": MODEL_FEATURES["full"],
        },
    )
    log_price = col("log_price")
    scores_df = sales.filter("is_test").agg(
        *(
            regression.r_squared(log_price, model.prediction())
            for model in models.values()
        )
    )
    age_effect = models["spline"].effect_of(["building_age", *spline_basis])
    effects_df = sales.select(
        floor("building_age").cast("int").alias("building_age"),
        age_effect.alias("effect"),
        (log_price - models["spline"].prediction()).alias("residual"),
    )
    return aggregate(
        effects_df,
        ["building_age"],
        n_sales=count("*"),
        age_effect=avg("effect"),
        price_multiplier=exp10(avg("effect")),
        observed_effect=avg(col("effect") + col("residual")),
        **{f"r2_{name}": double(r2) for name, r2 in zip(models, scores_df.first())},
    )
