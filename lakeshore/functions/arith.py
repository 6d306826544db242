"""Null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, null when either is null or the divisor is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num, den)


def growth(current, earlier) -> Column:
    """current / earlier - 1, null for a null operand or a zero divisor."""
    return safe_ratio(current, earlier) - F.lit(1.0)
