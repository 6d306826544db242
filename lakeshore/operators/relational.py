"""Extremes, top-k and per-group maxima, all expressed so that Spark can
pre-aggregate before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """Every row whose ``value`` equals the column's overall maximum (ties kept).

    The maximum is an uncorrelated scalar subquery: a partial/final
    aggregate that Spark runs once and then uses as a literal in the
    filter, so no join and no single-task gather of rows happens.
    """
    top = df.agg(F.max(value)).scalar()
    return df.where(F.col(value) == top)


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a per-partition top-k
    followed by a merge of at most k rows per partition."""
    return df.orderBy(*order).limit(k)


def max_and_count_at_max(df: DataFrame, keys: list, value: str,
                         max_name: str = "max_value", count_name: str = "rows_at_max") -> DataFrame:
    """Per group: the maximum of ``value`` and how many rows reach it.

    Two aggregations, both with map-side partial aggregation, so a hot
    group never gathers its rows in one task: first count rows per
    (keys, value), then keep, per group, the largest value and its count.
    """
    per_value = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(*keys).agg(
        F.max(value).alias(max_name),
        F.max_by("_n", value).cast("long").alias(count_name),
    )
