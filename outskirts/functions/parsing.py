"""Number parsing that is stricter than Spark's casts, which also accept 'nan', '1.5d' or '0x1p3'."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, regexp_replace, substring_index, when

# The quantifiers are possessive, so a very long malformed line is rejected without backtracking.
_PADDING = r"[ \t]*+"
_DECIMAL = (
    rf"{_PADDING}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING}"
)
_SHORT_INTEGER = rf"{_PADDING}[+-]?[0-9]{{1,9}}{_PADDING}"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only spaces and tabs."""
    return _full_match(text, _PADDING)


def is_decimal_pair(text: Column) -> Column:
    """Return true for two comma-separated decimal numbers, each with optional sign, exponent and padding."""
    return _full_match(text, f"{_DECIMAL},{_DECIMAL}")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number to the nearest double. Returns null for any other text."""
    return when(_full_match(text, _DECIMAL), text.try_cast("double"))


def parse_short_integer(text: Column) -> Column:
    """Parse an integer of up to nine digits. Returns null for any other text."""
    return when(_full_match(text, _SHORT_INTEGER), text.try_cast("long"))


def format_decimal(value: Column) -> Column:
    """Format a double as Python does: fixed-point from 1e-4 up to 1e16, else scientific with a two-digit exponent."""
    text = value.cast("string")
    mantissa = regexp_replace(substring_index(text, "E", 1), r"\.0$", "")
    exponent = substring_index(text, "E", -1).try_cast("int")
    fixed_point = regexp_replace(
        text.try_cast("decimal(38,22)").cast("string"), r"(?<=[0-9])0+$", ""
    )
    return (
        when(~text.contains("E"), text)
        .when(exponent.between(-4, 15), fixed_point)
        .when(exponent.isNotNull(), format_string("%se%+03d", mantissa, exponent))
    )
