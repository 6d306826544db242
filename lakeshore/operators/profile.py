"""Column profiles: numeric descriptions, null counts and schema reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.quantiles import exact_quantiles


def describe_numeric(df: DataFrame, columns: list[str],
                     quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, exact quantiles and max per column.

    One scan gives all but the quantiles, which :mod:`lakeshore.operators.quantiles`
    finds without shuffling the columns.  A column without a value has count 0.
    """
    value = {c: F.col(c).cast("double") for c in columns}
    stats = df.agg(*(F.struct(F.count(v), F.avg(v), F.stddev_samp(v), F.min(v), F.max(v)).alias(f"s{i}")
                     for i, v in enumerate(value.values()))).first()
    found = exact_quantiles(df, {c: count for c, (count, *_) in zip(columns, stats)}, quantiles)
    names = ["mean", "std", "min", *(f"p{int(round(q * 100))}" for q in quantiles), "max"]
    rows = [(c, count, mean, std, low, *found[c], high) for c, (count, mean, std, low, high) in zip(columns, stats)]
    return df.sparkSession.createDataFrame(rows, "column_name string, count long, " + ", ".join(f"{name} double" for name in names)).coalesce(1)


def null_counts(df: DataFrame, fills: dict | None = None) -> DataFrame:
    """Nulls per column, before and after ``df.na.fill(fills)``, in one pass."""
    filled = df.select(F.struct("*").alias("before")).select("before", "before.*").na.fill(fills or {})
    wide = filled.agg(*(F.count_if(column.isNull()).alias(f"{when}_{c}") for c in df.columns
                        for when, column in (("b", F.col("before")[c]), ("a", F.col(c)))))
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"b_{c}").alias("nulls_before"),
                 F.col(f"a_{c}").alias("nulls_after")) for c in df.columns
    ]))
    return wide.select(rows.alias("r")).select("r.*")


def schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: table_name, position, column_name, data_type."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def schema_ddl(df: DataFrame) -> str:
    """The DDL of a DataFrame's schema, e.g. for creating a target table."""
    return df.schema.toDDL()
