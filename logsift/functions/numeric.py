"""Expressions for numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal notation: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Words such as NaN or Infinity do not match.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def text_to_double(text: Column) -> Column:
    """Double stated by the text: numbers as written, NaN/nan as NaN,
    Infinity/inf as +inf, -Infinity as -inf; empty or other text as NULL."""
    return text.try_cast("double")


def is_finite_decimal(text: Column) -> Column:
    """True when the text is a decimal number whose value is finite; never NULL."""
    value = text.try_cast("double")
    ok = text.rlike(DECIMAL_SHAPE) & (F.abs(value) < F.lit(float("inf")))
    return F.coalesce(ok, F.lit(False))
