"""Strict parsing of strings to numbers and dates. Malformed input returns null and never raises.

Each cast is guarded by a regex because Spark's casts are too lenient: they parse ``12d`` as 12,
``nan`` as a NaN that passes every minimum price filter, and ``2022`` as a date.
"""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract_all,
    replace,
    try_to_date,
    when,
)

from deedbook.functions.text import WHITE_SPACE_CLASS

_INTEGER = r"([+-]?[0-9]++)"
_DECIMAL = r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
_DAY = r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"

# Regexes for numeric date format fields. Spark's parser also accepts other input, such as signs.
_DATE_FIELDS = {"yyyy": "(?!0000)[0-9]{4}", "M": "[0-9]{1,2}", "d": "[0-9]{1,2}"}


def _date_format_to_regex(date_format: str) -> str:
    """Convert a date format to a regex. Spark validates any fields not in ``_DATE_FIELDS``."""
    tokens = re.findall("[A-Za-z]+|[^']", date_format)
    patterns = (
        _DATE_FIELDS.get(t, ".+?") if t.isalpha() else re.escape(t) for t in tokens
    )
    return f"({''.join(patterns)})"


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the capture group on a full match (ignoring surrounding whitespace), else null."""
    anchored_pattern = rf"\A{WHITE_SPACE_CLASS}*+{pattern}{WHITE_SPACE_CLASS}*+\z"
    return get(regexp_extract_all(text, lit(anchored_pattern)), 0)


def _is_plain_number(text: Column) -> Column:
    """Check for the common case of a short, digits-only string that can be cast directly."""
    return text.rlike(r"\A[0-9]{1,9}\z")


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign; return null if they overflow ``data_type``."""
    digits = when(_is_plain_number(text), text).otherwise(
        _extract_full_match(text, _INTEGER)
    )
    return digits.try_cast(data_type)


def parse_amount(text: Column) -> Column:
    """Parse a finite number with optional commas, sign, decimal point and exponent."""
    amount = _extract_full_match(replace(text, lit(",")), _DECIMAL).try_cast("double")
    fast_path = when(_is_plain_number(text), text.try_cast("int").cast("double"))
    # Adding zero normalizes -0.0 to 0.0.
    return fast_path.when(F.abs(amount) < math.inf, amount + 0.0)


def parse_day(text: Column, date_format: str | None = None) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, optionally followed by a valid time, which is dropped.

    ``date_format`` is a Spark datetime pattern for sources that use a different date format.
    """
    if date_format:
        return try_to_date(
            _extract_full_match(text, _date_format_to_regex(date_format)), date_format
        )
    return _extract_full_match(text, _DAY).try_cast("date")
