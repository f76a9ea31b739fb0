"""Clean raw sales using three rule sets for different downstream consumers.

* ``ETL_RULES`` feed the KPI tables: trim rows by area percentiles and deduplicate.
* ``IQR_RULES`` are the analyst variant: trim rows by IQR fences and keep duplicates.
* :func:`analysis_table` keeps all rows and flags transfers and price outliers instead.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    lit,
    log10,
    monotonically_increasing_id,
    month,
    when,
    year,
)

from deedbook.functions import features
from deedbook.functions.numeric import clip, zero_to_null
from deedbook.functions.parsing import parse_day
from deedbook.functions.text import empty_to_null, strip
from deedbook.operators.cleaning import (
    IQR_RULE,
    PERCENTILE_RULE,
    FenceRule,
    Fences,
    coerce_numeric,
    group_medians,
    impute,
)
from deedbook.operators.lookup import Lookup
from deedbook.operators.ranking import with_running_totals
from deedbook.operators.reshape import aggregate_into_rows, evaluate_once
from deedbook.plans.market import is_market_sale, unit_price
from deedbook.schemas import AMOUNT_COLUMNS, RETAINED_COLUMNS, PARSED_SALES, TYPED_SALES
from deedbook.storage.scratch import stage_to_parquet

# The ETL and IQR rules both treat sales below this dollar amount as non-arm's-length.
MIN_CLEAN_PRICE = 10_000

# Placeholder values for a missing tax class, after stripping whitespace.
UNKNOWN_TAX_CLASSES = ("", "nan")


@dataclass(frozen=True)
class CleaningRules:
    """Settings for floor area trimming, the funnel labels of both tails, and deduplication."""

    area_rule: FenceRule
    tail_reasons: tuple[str, str]
    drop_duplicates: bool


ETL_RULES = CleaningRules(
    PERCENTILE_RULE, ("below_p1", "above_p99"), drop_duplicates=True
)
IQR_RULES = CleaningRules(
    IQR_RULE, ("below_fence", "above_fence"), drop_duplicates=False
)


@dataclass(frozen=True)
class _CleaningStep:
    """A cleaning step's filter predicate and the conditions counted in the funnel report."""

    keeps: Column
    reasons: Mapping[str, Column]


def parse_sales(
    raw_df: DataFrame, keep: Sequence[str] = (), date_formats: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by the 19 retained raw columns cast to their types.

    Dates not in ``yyyy-MM-dd`` format are parsed with the first match in ``date_formats``.
    """
    date_candidates = (
        parse_day(col("sale_date"), fmt) for fmt in (None, *date_formats)
    )
    typed_df = coerce_numeric(
        raw_df.selectExpr(*keep, *RETAINED_COLUMNS), AMOUNT_COLUMNS
    )
    return typed_df.withColumns(
        {
            "year_built": col("year_built").cast("double"),
            "sale_date": coalesce(*date_candidates),
        }
    )


def _prepare_for_cleaning(parsed_df: DataFrame) -> DataFrame:
    """Strip the tax class and prevent the cleaning predicates from re-parsing the amounts."""
    stripped_df = parsed_df.withColumn(
        "tax_class_at_present", strip(col("tax_class_at_present"))
    )
    return evaluate_once(stripped_df, ["tax_class_at_present", *AMOUNT_COLUMNS])


def _build_row_level_steps(min_price: float) -> list[_CleaningStep]:
    """Build the five initial row-level steps. The second only counts build years to impute."""
    price = col("sale_price")
    gross = col("gross_square_feet")
    land = col("land_square_feet")
    tax_class = col("tax_class_at_present")
    is_tax_class_missing = tax_class.isNull() | tax_class.isin(*UNKNOWN_TAX_CLASSES)
    return [
        _CleaningStep(~is_tax_class_missing, {"blank_tax_class": is_tax_class_missing}),
        _CleaningStep(lit(True), {"zero_year": col("year_built") == 0}),
        _CleaningStep(
            price >= min_price,
            {
                "null_price": price.isNull(),
                "zero_price": price == 0,
                "low_price": price < min_price,
            },
        ),
        _CleaningStep(
            gross.isNotNull() & land.isNotNull(),
            {"null_gross": gross.isNull(), "null_land": land.isNull()},
        ),
        _CleaningStep(gross > 0, {"non_positive_gross": gross <= 0}),
    ]


def _passes_all_steps(steps: Sequence[_CleaningStep]) -> Column:
    predicate = lit(True)
    for step in steps:
        predicate &= step.keeps
    return predicate


def filter_valid_sales(
    parsed_df: DataFrame, min_price: float = MIN_CLEAN_PRICE
) -> DataFrame:
    """Keep sales with a tax class, a valid price and usable areas. Supports streaming input."""
    return _prepare_for_cleaning(parsed_df).filter(
        _passes_all_steps(_build_row_level_steps(min_price))
    )


class Cleaner:
    """Applies cleaning rules to a parsed DataFrame, computing its statistics only once.

    Step order matters: build years are imputed from all sales with a tax class, including those
    below the minimum price, and the area fences are computed before deduplication.
    """

    def __init__(self, parsed_df: DataFrame, min_price: float = MIN_CLEAN_PRICE):
        self._sales = _prepare_for_cleaning(parsed_df)
        self._steps = _build_row_level_steps(min_price)
        self._fences: dict[FenceRule, Fences] = {}

    @cached_property
    def _basis(self) -> DataFrame:
        """The three columns used by all statistics, staged to avoid re-parsing on each pass."""
        usable_area = when(_passes_all_steps(self._steps), col("gross_square_feet"))
        return stage_to_parquet(
            self._sales.filter(self._steps[0].keeps).select(
                "borough",
                zero_to_null(col("year_built")).alias("year_built"),
                usable_area.alias("gross_square_feet"),
            )
        )

    @cached_property
    def _median_years(self) -> Lookup:
        return group_medians(self._basis, "year_built", by="borough")

    def usable_areas(self) -> DataFrame:
        """Return the floor areas of the sales that reach the trimming step."""
        return self._basis.select("gross_square_feet").dropna()

    def fences(self, rule: FenceRule) -> Fences:
        """Return the floor area bounds for ``rule``, cached after the first call."""
        if rule not in self._fences:
            self._fences[rule] = rule.fit(self.usable_areas(), "gross_square_feet")
        return self._fences[rule]

    def _filter_steps(self, rules: CleaningRules) -> list[_CleaningStep]:
        fences = self.fences(rules.area_rule)
        area = col("gross_square_feet")
        outlier_reasons = dict(
            zip(rules.tail_reasons, (fences.is_below(area), fences.is_above(area)))
        )
        return [*self._steps, _CleaningStep(fences.contains(area), outlier_reasons)]

    def clean(self, rules: CleaningRules) -> DataFrame:
        """Apply ``rules`` and impute missing build years with the borough median."""
        valid_df = self._sales.filter(_passes_all_steps(self._filter_steps(rules)))
        normalized_df = valid_df.withColumn(
            "year_built", zero_to_null(col("year_built"))
        )
        imputed_df = impute(normalized_df, "year_built", self._median_years)
        return imputed_df.distinct() if rules.drop_duplicates else imputed_df

    def funnel(
        self, rules: CleaningRules, cleaned_df: DataFrame | None = None
    ) -> DataFrame:
        """Report each step's input and output counts, one row per reason. Reasons may overlap.

        Pass the materialized result of :meth:`clean` as ``cleaned_df`` to avoid recomputing it.
        """
        counts, reaches_step = [], lit(True)
        for step in self._filter_steps(rules):
            passes_step = reaches_step & step.keeps
            reason_counts = {
                name: count_if(reaches_step & condition)
                for name, condition in step.reasons.items()
            }
            counts.append(
                (count_if(reaches_step), count_if(passes_step), reason_counts)
            )
            reaches_step = passes_step
        if rules.drop_duplicates:
            cleaned_df = self.clean(rules) if cleaned_df is None else cleaned_df
            n_before_dedup = count_if(reaches_step)
            n_distinct = lit(cleaned_df.count()).cast("long")
            counts.append(
                (n_before_dedup, n_distinct, {"duplicate": n_before_dedup - n_distinct})
            )

        report = (
            dict(
                reason=reason,
                step_no=step_no,
                rows_in=rows_in,
                rows_out=rows_out,
                n_rows=n_rows,
            )
            for step_no, (rows_in, rows_out, reason_counts) in enumerate(
                counts, start=1
            )
            for reason, n_rows in reason_counts.items()
        )
        return aggregate_into_rows(self._sales, report)


def _age_at_sale() -> Column:
    return year("sale_date") - col("year_built")


def with_etl_features(cleaned_df: DataFrame) -> DataFrame:
    """Add the seven dashboard columns to ETL-cleaned sales. Negative ages are clipped to 0."""
    return cleaned_df.withColumns(
        {
            "borough_name": features.borough_name(col("borough")),
            **features.date_parts(col("sale_date")),
            "price_per_sqft": unit_price(),
            "building_age": clip(_age_at_sale(), lower=0),
            "sale_season": features.season(month("sale_date")),
            "price_category": features.price_category(col("sale_price")),
        }
    )


def with_analyst_features(cleaned_df: DataFrame) -> DataFrame:
    """Add age, unit price, year and month to IQR-cleaned sales. Negative ages are preserved."""
    return cleaned_df.withColumns(
        {
            "building_age": _age_at_sale(),
            "price_per_sqft": unit_price(),
            **features.date_parts(col("sale_date")),
        }
    )


def analysis_table(raw_df: DataFrame) -> DataFrame:
    """Parse and normalize all raw rows, flagging market sales and their price outliers.

    Blank strings, zero areas and year 0 become null. Outliers lie beyond the log price IQR fences.
    """
    string_cols = (name for name, dtype in PARSED_SALES.items() if dtype == "string")
    zero_as_null_cols = ("land_square_feet", "gross_square_feet", "year_built")
    normalized_df = parse_sales(raw_df, keep=["export_index"]).withColumns(
        {name: empty_to_null(strip(col(name))) for name in string_cols}
        | {name: zero_to_null(col(name)) for name in zero_as_null_cols}
    )
    sales_df = normalized_df.withColumns(
        {
            "borough_name": features.borough_name(col("borough")),
            "price_per_sqft": unit_price(),
            "building_age": _age_at_sale(),
            "log10_sale_price": log10("sale_price"),
            "is_market_sale": coalesce(is_market_sale(), lit(False)),
        }
    )
    fences = IQR_RULE.fit(sales_df.filter("is_market_sale"), "log10_sale_price")
    is_outlier = col("is_market_sale") & ~fences.contains(col("log10_sale_price"))
    return sales_df.withColumn("is_outlier_price", is_outlier)


def assign_sale_ids(sales_df: DataFrame) -> DataFrame:
    """Add a 1-based ``sale_id`` to the analysis table and cast it to the ``typed_sales`` schema.

    Sales are numbered by date, then by the remaining columns. This makes the IDs, and the samples
    and test splits derived from them, independent of input order and partitioning.
    """
    tiebreak_cols = [
        name for name in TYPED_SALES if name not in ("sale_id", "sale_date")
    ]
    order_by = [asc_nulls_last("sale_date"), *tiebreak_cols, "_copy"]
    # The row ID only breaks ties between exact duplicates, so the sort can spread them across tasks.
    indexed_df = sales_df.select(
        "sale_date", *tiebreak_cols, monotonically_increasing_id().alias("_copy")
    )
    numbered_df = with_running_totals(indexed_df, order_by, {"sale_id": lit(1)})
    return numbered_df.select(
        *(col(name).cast(dtype) for name, dtype in TYPED_SALES.items())
    )
