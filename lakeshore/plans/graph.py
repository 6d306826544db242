"""The street-cab trip flow graph: zones are nodes, trips are weighted edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import duration_minutes
from lakeshore.operators.graph import hops_from, shortest_paths, weighted_pagerank
from lakeshore.sources.tables import read_table


def trip_edges(cab: DataFrame) -> DataFrame:
    """Edge u->v weighted by the number of trips from zone u to zone v (pre-aggregated)."""
    return (cab.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
            .groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of zones in the street-cab trip flow graph."""
    ranks = weighted_pagerank(trip_edges(read_table(spark, folder, "cab_trips")))
    return ranks.select(F.col("node").cast("int").alias("LocationID"), "rank")


def zone_reachability_hops(spark: SparkSession, folder: str, source: int = 1) -> DataFrame:
    """Fewest trip hops from a source zone to every zone reachable from it."""
    reached = hops_from(trip_edges(read_table(spark, folder, "cab_trips")), int(source))
    return reached.select(F.col("node").cast("int").alias("LocationID"), F.col("hops").cast("int").alias("hops"))


def ride_minutes(trips: DataFrame) -> DataFrame:
    """Median minutes of the rides from each zone to each other zone."""
    trips = trips.where("PULocationID is not null and DOLocationID <> PULocationID and dropoff_datetime > pickup_datetime")
    return trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.percentile(duration_minutes("pickup_datetime", "dropoff_datetime"), 0.5).alias("cost"))


def fastest_zone_route(spark: SparkSession, folder: str) -> DataFrame:
    """Fastest chain of rides between any two zones, also those no trip links directly."""
    rides = ride_minutes(read_table(spark, folder, "fhv_timed_trips"))
    found = shortest_paths(rides).join(rides.withColumnRenamed("cost", "direct_minutes"), ["src", "dst"], "left")
    return found.select(F.col("src").alias("PULocationID"), F.col("dst").alias("DOLocationID"), F.col("cost").alias("minutes"), "direct_minutes", "route")


# Reference SQL (DuckDB): breadth-first search as a recursive query, bounded by the node count.
ZONE_REACHABILITY_HOPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT PULocationID AS s, DOLocationID AS d FROM cab_trips
                     WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
r(node, hops) AS (SELECT 1, 0
                  UNION
                  SELECT e.d, r.hops + 1 FROM r JOIN e ON e.s = r.node
                  WHERE r.hops < (SELECT count(*) FROM (SELECT s FROM e UNION SELECT d FROM e)))
SELECT CAST(node AS INTEGER) AS LocationID, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY node
"""
