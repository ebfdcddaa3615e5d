"""Strict text-to-number conversion for raw feed fields.

Spark's own casts accept more than the feed format allows (``1.5d``, hex
floats, ``inf``), so the text is checked against a pattern first and only
then cast. Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind may stand around a number; Spark's casts ignore it as well.
# Optional sign and decimal digits.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
# Decimal number with optional fraction and exponent, or NaN / Infinity.
DOUBLE_PATTERN = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*\z"


def strict_int(text: Column) -> Column:
    """Integer value of the text without outer white space, or null if it is not an integer."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """Double value of the text without outer white space, or null if it is not a decimal number."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def decimal_number(text: Column) -> Column:
    """Value of a decimal number (digits, optional fraction) without outer white space, else null.

    Used to read vehicle ids as numbers: ``'00010007'`` gives 10007.
    """
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"), text.try_cast("double"))
