"""Declarative data-quality checks.  Each returns the failing rows; a
check passes when its result is empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their counts."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null, unchanged."""
    return df.where(F.col(column).isNull())


def failing_count(model: str, column: str, check: str, failing: DataFrame) -> DataFrame:
    """Summarise a check result as (model, column_name, check_name, failing, passed),
    where ``failing`` is the number of rows the check returned."""
    return failing.agg(F.count(F.lit(1)).cast("long").alias("failing")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
        "failing", (F.col("failing") == 0).alias("passed"))
