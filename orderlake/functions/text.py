"""Strict parsing of raw strings into typed values.

Invalid values become null instead of failing the job. Spark's casts alone are too
lenient: they accept "NaN" and "1d" as doubles and "2024-1-5 junk" as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
WHITESPACE = " \t\r\n"

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_MAX_LONG = (1 << 63) - 1
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _is_full_match(text: Column, pattern: str, padding: str = "") -> Column:
    padding_pattern = f"[{padding}]*+" if padding else ""
    return text.rlike(rf"\A{padding_pattern}{pattern}{padding_pattern}\z")


def strip(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or contains only spaces, tabs and line breaks."""
    return _is_full_match(text, "", WHITESPACE)


def is_integer(text: Column, padding: str = SPACE) -> Column:
    """Check whether the string is an optionally signed integer of any length."""
    return _is_full_match(text, _INTEGER_PATTERN, padding)


def _is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(_is_finite(number), number)


def to_integer(text: Column, data_type: str = "bigint", padding: str = SPACE) -> Column:
    """Parse an optionally signed integer that fits `data_type`; "007" becomes 7 and "7.0" becomes null."""
    return F.when(is_integer(text, padding), text.try_cast(data_type))


def to_number(text: Column, padding: str = SPACE) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    number = text.try_cast("double")
    return F.when(
        _is_full_match(text, _DECIMAL_PATTERN, padding) & _is_finite(number), number
    )


def is_lossless_as_double(text: Column) -> Column:
    """Check whether the string is a 64-bit integer that casts to double without loss of precision."""
    integer = to_integer(text)
    return F.coalesce(
        (integer.cast("double").try_cast("bigint") == integer) & (integer < _MAX_LONG),
        F.lit(False),
    )


def to_quantity(text: Column, padding: str = SPACE) -> Column:
    """Parse a decimal number and truncate it toward zero; null if it overflows a 32-bit integer."""
    return to_number(text, padding).try_cast("int")


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def to_boolean(text: Column) -> Column:
    """Parse "true" or "false", ignoring case."""
    return F.when(F.lower(text).isin("true", "false"), text.try_cast("boolean"))
