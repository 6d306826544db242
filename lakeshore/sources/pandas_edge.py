"""Small tables across the pandas boundary, at the edge of a job only.

Results such as a dashboard series are handed to pandas after a size
check, through Arrow; nothing inside a job goes through the Spark driver.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


class TooLargeForPandas(ValueError):
    """The DataFrame has more rows than the caller allowed."""


def to_pandas_bounded(df: DataFrame, max_rows: int = 1_000_000) -> pd.DataFrame:
    """``df`` as a pandas frame, refusing (before collecting) when it has more than ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() > max_rows:
        raise TooLargeForPandas(f"more than {max_rows} rows")
    return df.toPandas()


def from_pandas(spark: SparkSession, frame: pd.DataFrame, schema=None) -> DataFrame:
    """A pandas frame as a DataFrame (Arrow transfer), with an optional declared schema."""
    return spark.createDataFrame(frame, schema=schema)
