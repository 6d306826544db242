"""Lake and warehouse writers.

Every writer goes straight from the executors to the target URI.  Periodic
outputs are partitioned by their period and written with dynamic partition
overwrite, so rerunning a period replaces exactly that period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_partition(df: DataFrame, columns: list[str]) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    A rebalance hint: adaptive execution shuffles rows by these columns,
    splits a partition that is too large (a busy period) into several tasks
    and merges small ones, so each output folder gets a few well-sized
    files instead of one file per task.
    """
    return df.hint("rebalance", *columns)


def write_periods(df: DataFrame, path: str, periods: list[str], fmt: str = "parquet",
                  compression: str | None = "gzip", **options) -> None:
    """Write ``df`` partitioned by its period columns, replacing only the periods present."""
    writer = (by_partition(df, periods).write.mode("overwrite").format(fmt)
              .option("partitionOverwriteMode", "dynamic").partitionBy(*periods))
    if compression:
        writer = writer.option("compression", compression)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def write_even_files(df: DataFrame, path: str, files: int) -> None:
    """Rewrite ``df`` as ``files`` evenly sized Parquet files, replacing the folder."""
    df.repartition(files).write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, table: str, path: str | None = None, partitions: list[str] | None = None) -> None:
    """Append to a catalog table (created on first use, files at ``path`` if given)."""
    writer = (by_partition(df, partitions) if partitions else df).write.mode("append").format("parquet")
    if path:
        writer = writer.option("path", path)
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.saveAsTable(table)


def replace_table(df: DataFrame, table: str, path: str | None = None, partitions: list[str] | None = None) -> None:
    """Replace a catalog table with ``df`` (create-or-replace-as-select)."""
    writer = (by_partition(df, partitions) if partitions else df).write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.saveAsTable(table)


def day_partitioned(df: DataFrame, ts: str, day: str = "pickup_date") -> DataFrame:
    """Add the calendar day of ``ts`` as the partition column ``day``."""
    return df.withColumn(day, F.to_date(ts))


def clustered(df: DataFrame, day: str, key: str, tiebreak: str | None = None) -> DataFrame:
    """Order rows by ``key`` within each day, so files of a day hold narrow key ranges.

    Range partitioning on (day, key[, tiebreak]) splits a busy day over
    several tasks instead of sending the whole day to one; the tiebreak
    column also lets one very common key of a day span several tasks.
    """
    cols = [day, key] + ([tiebreak] if tiebreak else [])
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)
