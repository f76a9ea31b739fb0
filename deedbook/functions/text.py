"""Unicode-aware, locale-independent text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    collate,
    concat,
    lit,
    nullif,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    trim,
)

# Characters with the Unicode White_Space property. Spark's trim() removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The equivalent regex class, which matches several times faster than an explicit character list.
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(trim(text), lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def squeeze(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, f"{WHITE_SPACE_CLASS}+", " "))


def upper(text: Column) -> Column:
    """Uppercase using default Unicode case mapping; the root collation ignores the JVM locale."""
    return collate(F.upper(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def lower(text: Column) -> Column:
    """Lowercase using default Unicode case mapping."""
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def title_case(text: Column) -> Column:
    """Title-case text, with any non-letter as a word boundary. initcap() only splits on spaces."""
    words = split(text, r"(?<!\p{L})(?=\p{L})")
    capitalised = transform(
        words,
        lambda word: concat(upper(word.substr(1, 1)), lower(substr(word, lit(2)))),
    )
    return array_join(capitalised, "")


def snake_case(heading: Column) -> Column:
    """Trim and lowercase a column header, replacing spaces and hyphens with underscores."""
    return translate(lower(strip(heading)), " -", "__")
