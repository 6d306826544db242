"""Figures for running a fleet: vehicles under way at once, and tips by zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.dates import month_label
from lakeshore.sources.tables import read_table, read_tables


def base_peak_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Most for-hire trips that each base had under way at one moment, and when first.

    Starts and ends are netted per moment, then summed within each day on top
    of what earlier days leave under way, so no window holds more than one
    day of a base.
    """
    trips = read_table(spark, folder, "fhv_trips").dropDuplicates().where("dropoff_datetime > pickup_datetime")
    changes = F.explode(F.array(F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change")),
                                F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change"))))
    base = "dispatching_base_num"
    net = (trips.select(base, changes.alias("c")).groupBy(base, "c.moment").agg(F.sum("c.change").alias("change"))
           .withColumn("day", F.to_date("moment")))
    days = net.groupBy(base, "day").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy(base).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(base, "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy(base, "day").orderBy("moment"))
    running = net.withColumn("so_far", so_far).join(days, [base, "day"]).withColumn("trips", F.col("so_far") + F.col("carried"))
    return running.groupBy(base).agg(F.max("trips").alias("peak_trips"),
                                     F.min_by("moment", F.struct(-F.col("trips"), "moment")).alias("first_reached"))


def tip_share_by_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Tips as a share of fares per pickup zone and month, for card payments."""
    cab, zones = read_tables(spark, folder, "cab_trips", "taxi_zones")
    sums = cab.where("payment_type = 1").groupBy("PULocationID", month_label("pickup_datetime").alias("month")).agg(
        F.count("*").alias("trips"), F.round(F.sum("fare_amount"), 2).alias("total_fare"), F.round(F.sum("tip_amount"), 2).alias("total_tip"))
    named = sums.join(zones.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("pickup_zone")), "PULocationID", "left")
    return named.select("PULocationID", "month", "pickup_zone", "trips", "total_fare", "total_tip",
                        F.when(F.col("total_fare") > 0, F.col("total_tip") / F.col("total_fare")).alias("tip_share"))


# Reference SQL (DuckDB)

BASE_PEAK_FLEET_SQL = """
WITH t AS (SELECT * FROM (SELECT DISTINCT * FROM fhv_trips) d WHERE dropoff_datetime > pickup_datetime),
     e AS (SELECT dispatching_base_num AS b, pickup_datetime AS m, 1 AS c FROM t
           UNION ALL SELECT dispatching_base_num, dropoff_datetime, -1 FROM t),
     n AS (SELECT b, m, sum(c) AS c FROM e GROUP BY b, m),
     r AS (SELECT b, m, sum(c) OVER (PARTITION BY b ORDER BY m) AS trips FROM n)
SELECT b, CAST(max(trips) AS BIGINT), min(m) FROM (SELECT *, max(trips) OVER (PARTITION BY b) AS top FROM r) x WHERE trips = top GROUP BY b
"""

TIP_SHARE_BY_PICKUP_ZONE_SQL = """
SELECT PULocationID, month, "Zone", trips, fare, tip, CASE WHEN fare > 0 THEN tip / fare END
FROM (SELECT PULocationID, strftime(pickup_datetime, '%Y-%m') AS month, count(*) AS trips,
             round(sum(fare_amount), 2) AS fare, round(sum(tip_amount), 2) AS tip
      FROM cab_trips WHERE payment_type = 1 GROUP BY 1, 2) s
LEFT JOIN taxi_zones z ON z.LocationID = PULocationID
"""
