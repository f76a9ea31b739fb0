"""Feature expressions for boroughs, seasons, price bands, building ages and unit prices."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, trunc, try_divide, when

from deedbook.functions.numeric import first_match, zero_to_null

# Borough codes used in the source data.
BOROUGHS = {1: "Manhattan", 2: "Bronx", 3: "Brooklyn", 4: "Queens", 5: "Staten Island"}

# Borough sort order in reports.
BOROUGH_REPORT_ORDER = ("Staten Island", "Bronx", "Queens", "Brooklyn", "Manhattan")

# Calendar months in each season.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}

# Dashboard price bands and their inclusive upper bounds in dollars.
PRICE_CATEGORIES = {
    "Low (<$300K)": 300_000,
    "Mid-Low ($300K-$600K)": 600_000,
    "Mid-High ($600K-$1M)": 1_000_000,
    "High (>$1M)": math.inf,
}

# Short labels for the family home building class codes.
FAMILY_CLASSES = {"01": "1-Family", "02": "2-Family", "03": "3-Family"}

AGE_BAND_YEARS = 20
MAX_BANDED_AGE = 160


def borough_name(code: Column, names: Mapping[int, str] = BOROUGHS) -> Column:
    """Map a borough code to its name, or null if the code is unknown."""
    return first_match((code == known_code, name) for known_code, name in names.items())


def borough_code(name: Column, names: Mapping[int, str] = BOROUGHS) -> Column:
    """Map a borough name to its code, or null if the name is unknown."""
    return first_match((name == known_name, code) for code, known_name in names.items())


def date_parts(date_col: Column) -> dict[str, Column]:
    """Extract ``sale_year`` and ``sale_month`` from a date, for use with ``withColumns``."""
    return {"sale_year": F.year(date_col), "sale_month": F.month(date_col)}


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of the month, which is used as the monthly period key."""
    return trunc(date_col, "month")


def season(month: Column) -> Column:
    """Map a calendar month to its season."""
    return first_match((month.isin(*months), name) for name, months in SEASONS.items())


def price_category(
    price: Column, bands: Mapping[str, float] = PRICE_CATEGORIES
) -> Column:
    """Assign a positive price to a band. ``bands`` maps labels to ascending upper bounds."""
    return when(
        price > 0,
        first_match((price <= bound, label) for label, bound in bands.items()),
    )


def price_per_sqft(price: Column, area: Column) -> Column:
    """Return the price per square foot, or null if the floor area is not positive."""
    return when(area > 0, try_divide(price, area))


def building_age(year: Column, year_built: Column) -> Column:
    """Return the building's age in ``year`` (possibly negative), or null if ``year_built`` is 0."""
    return year - zero_to_null(year_built)


def age_band(
    age: Column, width: int = AGE_BAND_YEARS, max_age: int = MAX_BANDED_AGE
) -> dict[str, Column]:
    """Return the bounds of the bin ``(bin_lo, bin_hi]`` containing an age. Age 0 is not binned."""
    bin_hi = when((age > 0) & (age <= max_age), (ceil(age / width) * width).cast("int"))
    return {"bin_lo": bin_hi - width, "bin_hi": bin_hi}


def class_code(building_class: Column) -> Column:
    """Extract the two-digit prefix from an already trimmed building class."""
    return building_class.substr(1, 2)


def class_label(building_class: Column, width: int = 15) -> Column:
    """Return the short label for a family class; truncate other classes to ``width`` characters."""
    code = class_code(building_class)
    return first_match(
        ((code == family_code, label) for family_code, label in FAMILY_CLASSES.items()),
        default=building_class.substr(1, width),
    )
