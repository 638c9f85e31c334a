"""Strict validation and parsing of raw string columns.

Spark's casts accept padding, exponents and literals such as ``NaN``, so each value's format is
validated first. Patterns end in ``\\z`` because ``$`` also matches before a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql.functions import split, when

from latebird.functions.columns import ColumnOrName, as_column
from latebird.functions.temporal import date_from_parts

# Strings that represent null in the source files.
NULL_MARKERS = ("", "NA")


def _matches(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A{pattern}\z")


def null_if_missing(text: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def is_whole_number(text: ColumnOrName) -> Column:
    """Return true for an optional sign followed by ASCII digits."""
    return _matches(text, r"[+-]?[0-9]+")


def is_number(text: ColumnOrName) -> Column:
    """Return true for an integer, optionally followed by a decimal point and digits."""
    return _matches(text, r"[+-]?[0-9]+(?:\.[0-9]+)?")


def parse_year(text: ColumnOrName) -> Column:
    """Parse a four-digit year, returning null for 0000 or any other format."""
    return when(_matches(text, "(?!0000)[0-9]{4}"), as_column(text)).cast("int")


def parse_us_date(text: ColumnOrName) -> Column:
    """Parse a date in strict MM/DD/YYYY format, returning null if it is malformed or invalid."""
    date_text = when(_matches(text, "[0-9]{2}/[0-9]{2}/[0-9]{4}"), as_column(text))
    month, day, year = (split(date_text, "/")[i].cast("int") for i in range(3))
    return date_from_parts(year, month, day)
