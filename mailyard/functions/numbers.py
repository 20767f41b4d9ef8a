"""Rounding rules for rates and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` places the way Python's round() does.

    Python rounds the exact binary value half-to-even. Spark's round() and
    bround() round a decimal rendering instead and disagree on thousands of
    ratios; format_number rounds the binary value and matches.
    """
    return F.regexp_replace(F.format_number(x, digits), ",", "").cast("double")


def rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator x 100 (divide first), to 2 places; 0 when the denominator is 0."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)
    return F.when(denominator == 0, F.lit(0.0)).otherwise(round_exact(ratio, 2))


def whole_percent(x: Column) -> Column:
    """Browser-style Math.round: floor(x + 0.5), as an int."""
    return F.floor(x + F.lit(0.5)).cast("int")
