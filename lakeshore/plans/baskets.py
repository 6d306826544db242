"""Products that customers buy in one shopping session, for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.text import decode_utf8
from lakeshore.session import checkpoint_root
from lakeshore.sources.tables import read_table

GAP_MINUTES = 30


def purchase_baskets(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Different products of each session: one row per ``basket`` and ``product``.

    Records of one user and one clock slot of ``gap_minutes`` always share a
    session, so sessions are found on the slots' first and last records.  A
    window then holds one user's slots, which the calendar bounds, however
    many purchases the user makes.
    """
    events = events.where("key is not null").select(
        decode_utf8("key").alias("user"), decode_utf8("value").alias("product"), "timestamp",
        F.window("timestamp", f"{gap_minutes} minutes").getField("start").alias("slot"))
    slots = events.groupBy("user", "slot").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    in_order = Window.partitionBy("user").orderBy("slot")
    goes_on = F.col("first") <= F.lag("last").over(in_order) + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    starts = slots.withColumn("start", F.when(F.coalesce(goes_on, F.lit(False)), None).otherwise(F.col("slot")))
    # A struct key also matches the users whose name can't be decoded.
    sessions = starts.select(F.struct("user", "slot").alias("place"),
                             F.struct("user", F.max("start").over(in_order).alias("start")).alias("basket"))
    bought = events.where("product is not null").select(F.struct("user", "slot").alias("place"), "product").distinct()
    return bought.join(sessions, "place").select("basket", "product").distinct()


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products with a common basket, and how much more often than by chance they meet."""
    checkpoint_root(baskets.sparkSession)
    baskets = baskets.checkpoint()
    having = baskets.groupBy("product").agg(F.count("*").alias("baskets"))
    total = baskets.agg(F.count_distinct("basket")).scalar()
    both = (baskets.withColumnRenamed("product", "product_a").join(baskets.withColumnRenamed("product", "product_b"), "basket")
            .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_both")))
    lift = F.col("baskets_both").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (both.join(having.toDF("product_a", "baskets_a"), "product_a").join(having.toDF("product_b", "baskets_b"), "product_b")
            .select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b", lift.alias("lift")))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which products customers buy in the same session, and how much more often than chance."""
    return bought_together(purchase_baskets(read_table(spark, folder, "purchase_events")))


# Reference SQL (DuckDB)

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH e AS (SELECT try(decode(key)) AS u, try(decode(value)) AS p, timestamp AS t FROM purchase_events WHERE key IS NOT NULL),
     g AS (SELECT *, t - lag(t) OVER (PARTITION BY u ORDER BY t) AS gap FROM e),
     s AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
                     OVER (PARTITION BY u ORDER BY t RANGE UNBOUNDED PRECEDING) AS n FROM g),
     b AS (SELECT DISTINCT coalesce('u' || u, '') AS u, n, p FROM s WHERE p IS NOT NULL),
     c AS (SELECT p, count(*) AS n FROM b GROUP BY p),
     x AS (SELECT a.p AS pa, o.p AS pb, count(*) AS n FROM b a JOIN b o ON a.u = o.u AND a.n = o.n AND a.p < o.p GROUP BY ALL)
SELECT pa, pb, x.n, ca.n, cb.n, x.n::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT u, n FROM b)) / (ca.n::DOUBLE * cb.n)
FROM x JOIN c ca ON ca.p = pa JOIN c cb ON cb.p = pb
"""
