"""Files laid out along a curve through several columns at once.

A table sorted by day has each day in few files, but every zone in all of
them.  Here each column is cut into equally filled buckets, and rows are sorted
by the buckets' bits in turn.  Every file then covers a narrow range of each
column, so that a filter on any one of them skips most files by their Parquet
statistics.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits, and so twofold cuts, per column.
BITS = 6


def along_curve(df: DataFrame, columns: list[str], files: int | None = None, bits: int = BITS) -> DataFrame:
    """Sort ``df`` along the curve, into ``files`` parts if given.

    Columns are numbers, dates or timestamps; nulls come first.
    """
    number = {c: F.unix_date(F.to_date(c)) if df.schema[c].dataType.typeName() in ("timestamp", "timestamp_ntz", "date") else F.col(c) for c in columns}
    places = [f"_place{i}" for i in range(len(columns))]
    placed = df.withColumns({place: F.coalesce(number[c].cast("double"), F.lit(float("-inf"))) for place, c in zip(places, columns)})
    cuts = placed.approxQuantile(places, [k / 2**bits for k in range(1, 2**bits)], 0.25 / 2**bits)
    splits = [[-float("inf"), *sorted({cut for cut in own if abs(cut) < float("inf")}), float("inf")] for own in cuts]
    buckets = [f"_bucket{i}" for i in range(len(columns))]
    placed = Bucketizer(splitsArray=[own if len(own) > 2 else [own[0], 0.0, own[-1]] for own in splits], inputCols=places, outputCols=buckets).transform(placed)
    key = F.lit(0).cast("long")
    for bit in range(bits):
        for i, bucket in enumerate(buckets):
            key += F.shiftleft(F.shiftright(F.col(bucket).cast("long"), bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
    keyed = placed.withColumn("_key", key)
    # One very common combination may span several files, too.
    order = ["_key", *columns]
    dealt = keyed.repartitionByRange(files, *order) if files else keyed.repartitionByRange(*order)
    return dealt.sortWithinPartitions(*order).select(*df.columns)


def files_read(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Files, and how many of them a filter on one value reads on average, per column.

    A file is read if the value lies between its smallest and its largest one.
    """
    table, out = spark.read.parquet(path), None
    n_files = table.select("_metadata.file_path").distinct().count()
    for column in columns:
        values = table.groupBy(F.col(column).alias("value")).agg(F.lit(1)).where("value is not null").select("value")
        ranked = values.withColumn("place", F.row_number().over(Window.orderBy("value")))
        ranges = table.groupBy("_metadata.file_path").agg(F.min(column).alias("low"), F.max(column).alias("high"))
        covered = (ranges.join(ranked.toDF("low", "first"), "low").join(ranked.toDF("high", "last"), "high")
                   .agg(F.sum(F.col("last") - F.col("first") + 1).alias("covered")))
        row = covered.select(F.lit(column).alias("column_name"), F.lit(n_files).alias("files"), (F.col("covered") / ranked.count()).alias("files_read"))
        out = row if out is None else out.unionByName(row)
    return out
