"""Strict number parsing for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent. NaN, Infinity and Java-only suffixes such as "1.5d" fail.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


# ASCII white space: space, tab, line feed, carriage return, form feed and
# vertical tab.
ASCII_WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(ASCII_WHITE_SPACE))


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def parse_double(c: Column) -> Column:
    """Finite decimal text to double; anything else to null, also numbers
    beyond the range of a double."""
    number = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)


def parse_truncated_int(c: Column) -> Column:
    """Decimal text truncated toward zero (``15.0`` is 15, ``-3.7`` is -3);
    blank, ``NaN`` and non-numbers give null."""
    s = strip_ws(c)
    return parse_double(s).try_cast("int")


def parse_int(c: Column) -> Column:
    """Optionally signed decimal integer text to int; anything else null."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))
