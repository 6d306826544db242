"""Database tables through Spark's JDBC source and sink."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 100_000,
                properties: dict | None = None) -> None:
    """Load ``df`` into a database table: ``overwrite`` replaces it, ``append`` adds rows.

    Each task inserts its rows in batches of ``batch_size``; any failed
    insert fails the job.
    """
    (df.write.mode(mode).option("batchsize", batch_size).option("truncate", "false")
     .jdbc(url, table, properties=properties or {}))


def create_empty(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Create (or replace) the table with ``df``'s columns and no rows."""
    write_table(df.limit(0), url, table, "overwrite", properties=properties)
