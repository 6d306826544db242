"""Contiguous shards of equal byte size from global prefix sums.

Every partition adds up its own documents, the few partition totals become
each partition's starting offset, and a document's offset in the whole
corpus tells its shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.llm.components import stored
from lakeshore.shipping import ship_by_value
from lakeshore.sources.tables import read_table

PLACE_FIELDS = [("part", pa.int32(), T.IntegerType()), ("before", pa.int64(), T.LongType()),
                ("row_in_part", pa.int64(), T.LongType())]


def running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's partition, and the bytes and rows before it there."""
    part, total, rows = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        sizes = np.asarray(batch.column("size"))
        before = total + np.cumsum(sizes) - sizes
        places = np.full(len(sizes), part, np.int32), before, rows + np.arange(len(sizes))
        total, rows = total + int(sizes.sum()), rows + len(sizes)
        yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(p, kind) for p, (_, kind, _) in zip(places, PLACE_FIELDS))],
                                         [*batch.schema.names, *(name for name, _, _ in PLACE_FIELDS)])


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text plus one; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_by_bytes(docs: DataFrame, n_shards: int = 16, order_by: Sequence[Column] = (), size: Column | None = None) -> DataFrame:
    """Cut ``docs`` into ``n_shards`` contiguous shards of nearly equal size.

    A row's size is ``size`` (positive), by default ``text_size()``.  Adds
    ``size``, ``shard`` (from 0) and ``slot`` (place in the shard, gapless
    from 0), in place of columns of these names.  Rows follow ``order_by``,
    or else the order they are read in, which needs no shuffle.  Shards
    differ by at most one row's size; with fewer rows than shards some stay
    empty.
    """
    size = text_size() if size is None else size
    rows = docs.select(F.struct("*").alias("row"), size.alias("size"), *(c.alias(f"order_{i}") for i, c in enumerate(order_by)))
    if order_by:
        order = [f"order_{i}" for i in range(len(order_by))]
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop(*order)
    placed = T.StructType(rows.schema.fields + [T.StructField(name, kind) for name, _, kind in PLACE_FIELDS])
    rows = stored(rows.mapInArrow(running_sums, placed), "placed")

    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("first_byte"),
                            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_row"),
                            F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    # A row belongs to the shard that holds its middle byte.
    middle = (2 * (F.col("first_byte") + F.col("before")) + F.col("size")).cast("decimal(28,0)")
    # One row a task and one a shard: small enough to send everywhere.
    cut = rows.join(F.broadcast(offsets), "part").select(
        "row", "size", (F.col("first_row") + F.col("row_in_part")).alias("place"),
        F.floor(middle * n_shards / (2 * F.col("all_bytes"))).cast("int").alias("shard"))
    firsts = cut.groupBy("shard").agg(F.min("place").alias("first_place"))
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return cut.join(F.broadcast(firsts), "shard").select(*own, "size", "shard", (F.col("place") - F.col("first_place")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of all documents, equal texts side by side."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.select("doc_id", F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
                       F.xxhash64("text").alias("digest"), text_size().alias("bytes"))
    sharded = shard_by_bytes(docs, 16, [F.col("digest"), F.col("doc_id")], F.col("bytes"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


ship_by_value(__name__)
