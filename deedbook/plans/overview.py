"""Citywide metrics used across reports, either precomputed or computed on demand."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, when

from deedbook.operators import distributions
from deedbook.operators.cleaning import Fences, fit_upper_fence
from deedbook.operators.ranking import collect_top_categories
from deedbook.plans.market import CONTINUOUS_MEASURES, UNIT_COUNTS
from deedbook.storage.scratch import checkpoint

# Number of most frequent building classes included in unit price comparisons.
N_COMPARED_CLASSES = 3

_TOP_CLASS_UNIT_PRICE = "common_unit_price"
_MEASURES = (*CONTINUOUS_MEASURES, *UNIT_COUNTS, "log_price", _TOP_CLASS_UNIT_PRICE)
_CATEGORIES = ("borough_name", "building_class", "tax_class_at_present", "month")


@dataclass(frozen=True)
class Overview:
    """Citywide metrics, read from precomputed tables when available.

    Without those tables, each call scans the sales and computes only the requested metrics.
    """

    stored_profile: DataFrame | None = None
    stored_counts: DataFrame | None = None

    @classmethod
    def of(cls, market: DataFrame) -> "Overview":
        """Compute and checkpoint all metrics for reuse across reports on the same sales."""
        counts_overview = cls(
            stored_counts=checkpoint(cls().counts(market, *_CATEGORIES))
        )
        unit_price = counts_overview._unit_price_within(market, N_COMPARED_CLASSES)
        enriched_df = market.withColumn(_TOP_CLASS_UNIT_PRICE, unit_price)
        profile_df = counts_overview.profile(
            enriched_df, _MEASURES, distributions.PROFILE_METRICS
        )
        return cls(checkpoint(profile_df), counts_overview.stored_counts)

    def profile(
        self, market: DataFrame, measures: Sequence[str], metrics: Sequence[str]
    ) -> DataFrame:
        """Read the stored profile, falling back to :func:`deedbook.operators.distributions.profile`."""
        if self.stored_profile is None:
            return distributions.profile(market, measures, metrics)
        filtered_df = self.stored_profile.filter(col("measure").isin(*measures))
        return filtered_df.select("measure", *metrics)

    def figures(
        self, market: DataFrame, measures: Sequence[str], metrics: Sequence[str]
    ) -> list[float | None]:
        """Collect metric values to the driver as a flat list, ordered by measure, then metric."""
        rows = {
            row["measure"]: row
            for row in self.profile(market, measures, metrics).collect()
        }
        return [rows[measure][metric] for measure in measures for metric in metrics]

    def counts(self, market: DataFrame, *keys: str) -> DataFrame:
        """Count sales by borough, class, tax class or calendar ``month``, including null keys."""
        if self.stored_counts is None:
            return market.withColumn("month", month("sale_date")).groupBy(*keys).count()
        return self.stored_counts.groupBy(*keys).agg(F.sum("count").alias("count"))

    def top_classes(self, market: DataFrame, n_classes: int) -> list[str]:
        """Return the top ``n_classes`` building classes, most frequent first."""
        counts_df = self.counts(market, "building_class")
        return collect_top_categories(
            counts_df, "building_class", n_classes, weight="count"
        )

    def is_comparable(
        self, market: DataFrame, n_classes: int, lower_bound: float
    ) -> Column:
        """Return a predicate for sales in a top building class with an in-range unit price.

        The range runs from ``lower_bound`` to the P99 unit price across those classes.
        """
        unit_price = self._unit_price_within(market, n_classes)
        if self.stored_profile is not None and n_classes == N_COMPARED_CLASSES:
            fences = Fences(
                lower_bound, *self.figures(market, [_TOP_CLASS_UNIT_PRICE], ["p99"])
            )
        else:
            fences = fit_upper_fence(
                market.select(unit_price.alias("value")), "value", lower_bound
            )
        return fences.contains(unit_price)

    def _unit_price_within(self, market: DataFrame, n_classes: int) -> Column:
        is_top_class = col("building_class").isin(self.top_classes(market, n_classes))
        return when(is_top_class, col("price_per_sqft"))


LAZY_OVERVIEW = Overview()
