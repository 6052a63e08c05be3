"""Numeric parsing for dirty text. These expressions never raise, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "12d" and hexadecimal floats.
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def positive_or_null(number: Column) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    return F.when((number > 0) & (number < math.inf), number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null if it is invalid.

    Accepts an optional sign, fraction, exponent and surrounding whitespace.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a decimal string and truncate toward zero. Return null on 32-bit overflow."""
    return parse_decimal(text).try_cast("int")


def parse_amount(text: Column) -> Column:
    """Parse a decimal string, treating every comma as a thousands separator."""
    return parse_decimal(F.replace(text, F.lit(",")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round half up to four decimal places. Return null if the denominator is zero."""
    return F.round(F.try_divide(numerator, denominator), 4)
