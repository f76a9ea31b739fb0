"""Configuration for the cleaning and publishing jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from deedbook.plans.cleaning import MIN_CLEAN_PRICE
from deedbook.plans.kpis import MIN_VOLUME


@dataclass(frozen=True)
class Settings:
    """Minimum sale price, minimum sales per published group, and fallback date formats.

    The formats are Spark datetime patterns, tried in order on dates not matching ``yyyy-MM-dd``.
    """

    min_price: float = MIN_CLEAN_PRICE
    min_volume: int = MIN_VOLUME
    date_formats: Sequence[str] = ()
