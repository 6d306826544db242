"""Database tables through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                      partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a table in ``partitions`` parallel ranges of a numeric column.

    The first and last ranges are open-ended, so rows outside
    [lower, upper] and rows with a null ``column`` are still read once.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
