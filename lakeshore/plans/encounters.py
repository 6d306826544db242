"""Trips that meet others in time: the last cab before a ride, and rides that
could have been shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.dates import duration_minutes
from lakeshore.sources.tables import read_table, read_tables


def last_cab_before(rides: DataFrame, cabs: DataFrame) -> DataFrame:
    """Add ``last_cab_dropoff``: the latest cab dropoff in a ride's pickup zone up to its pickup.

    An as-of join by hours: dropoffs and pickups of a zone are put in order
    within each hour, and the last dropoff of all earlier hours comes first.
    So a busy zone is spread over as many tasks as it has hours.
    """
    drops = cabs.select(F.col("DOLocationID").alias("zone"), F.col("dropoff_datetime").alias("moment")).where("zone is not null").distinct()
    hour = F.date_trunc("hour", "moment")
    starts = rides.select(F.struct("*").alias("ride"), F.col("PULocationID").alias("zone"), F.col("pickup_datetime").alias("moment"))
    hours = (drops.withColumn("hour", hour).groupBy("zone", "hour").agg(F.max("moment").alias("last_cab_dropoff"))
             .unionByName(starts.select("zone", hour.alias("hour")).where("zone is not null").distinct(), allowMissingColumns=True)
             .groupBy("zone", "hour").agg(F.max("last_cab_dropoff").alias("last_cab_dropoff")))
    earlier = Window.partitionBy("zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("zone", "hour", F.max("last_cab_dropoff").over(earlier).alias("dropoff")).where("dropoff is not null")
    events = (starts.withColumn("hour", hour)
              .unionByName(drops.select("zone", hour.alias("hour"), "moment", F.col("moment").alias("dropoff")), allowMissingColumns=True)
              .unionByName(carried.withColumn("moment", F.col("dropoff")), allowMissingColumns=True))
    # At one moment dropoffs come before pickups.
    order = Window.partitionBy("zone", "hour").orderBy("moment", F.col("ride").isNotNull())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("last_cab_dropoff", F.last("dropoff", ignorenulls=True).over(upto)).where("ride is not null").select("ride.*", "last_cab_dropoff")


def last_cab_before_ride(spark: SparkSession, folder: str) -> DataFrame:
    """For each for-hire trip, when a street cab last let someone out in its pickup zone."""
    cabs, rides = read_tables(spark, folder, "cab_trips", "fhv_trips")
    found = last_cab_before(rides.select("dispatching_base_num", "pickup_datetime", "PULocationID"), cabs)
    return found.withColumn("minutes_since", duration_minutes("last_cab_dropoff", "pickup_datetime"))


def shareable(trips: DataFrame) -> DataFrame:
    """Pairs of different trips between the same zones that are under way together
    for at least half of the longer one.

    The starts of such trips lie at most half the longer duration apart, and
    the shorter one lasts at least half as long.  So a trip meets only those of
    the same or the next shorter class of durations that start in the same
    or a neighbouring stretch of time, where class and stretch grow by twos.
    """
    columns = ["dispatching_base_num", "pickup_datetime", "dropoff_datetime"]
    trips = (trips.select("PULocationID", "DOLocationID", *columns).where("PULocationID is not null and DOLocationID is not null")
             .where("dropoff_datetime > pickup_datetime").distinct())
    start = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("pickup_datetime"))
    length = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    sized = trips.select("PULocationID", "DOLocationID", start.alias("start"), length.alias("length"), F.struct(
        F.col("pickup_datetime").alias("pickup"), F.col("dropoff_datetime").alias("dropoff"), F.col("dispatching_base_num").alias("base")).alias("trip"))
    sized = sized.withColumn("size", F.length(F.bin("length")))
    stretch = lambda size: F.floor(F.col("start") / F.pow(F.lit(2.0), size)).cast("long")
    near = F.explode(F.array(*(F.struct(F.col("size"), (stretch(F.col("size")) + k).alias("stretch")) for k in (-1, 0, 1))))
    own = F.explode(F.array(*(F.struct((F.col("size") + k).alias("size"), stretch(F.col("size") + k).alias("stretch")) for k in (0, 1))))
    zones = ["PULocationID", "DOLocationID"]
    longer = sized.select(*zones, near.alias("at"), F.struct("length", "trip", "start").alias("a")).select(*zones, "at.*", "a")
    shorter = sized.select(*zones, own.alias("at"), F.struct("length", "trip", "start").alias("b")).select(*zones, "at.*", "b")
    together = (F.least(F.col("a.start") + F.col("a.length"), F.col("b.start") + F.col("b.length")) - F.greatest("a.start", "b.start"))
    met = longer.join(shorter, [*zones, "size", "stretch"]).where((F.col("a") > F.col("b")) & (2 * together >= F.col("a.length")))
    pairs = met.select(*zones, F.least("a.trip", "b.trip").alias("first"), F.greatest("a.trip", "b.trip").alias("second"), (together / 60e6).alias("minutes_together"))
    return pairs.select(*zones, *(F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("first", "second") for name in ("base", "pickup", "dropoff")),
                        "minutes_together")


def overlapping_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of for-hire trips that could have been one shared ride."""
    return shareable(read_table(spark, folder, "fhv_trips"))


# Reference SQL (DuckDB)

LAST_CAB_BEFORE_RIDE_SQL = """
SELECT dispatching_base_num, pickup_datetime, PULocationID, c.t, date_diff('microsecond', c.t, pickup_datetime) / 60000000.0
FROM fhv_trips f ASOF LEFT JOIN (SELECT DISTINCT DOLocationID AS z, dropoff_datetime AS t FROM cab_trips) c
     ON f.PULocationID = c.z AND f.pickup_datetime >= c.t
"""

OVERLAPPING_RIDES_SQL = """
WITH t AS (SELECT DISTINCT PULocationID AS u, DOLocationID AS v, pickup_datetime AS p, dropoff_datetime AS d, dispatching_base_num AS b
           FROM fhv_trips WHERE dropoff_datetime > pickup_datetime)
SELECT x.u, x.v, x.b, x.p, x.d, y.b, y.p, y.d, date_diff('microsecond', greatest(x.p, y.p), least(x.d, y.d)) / 60000000.0
FROM t x JOIN t y ON x.u = y.u AND x.v = y.v AND (x.p, x.d, x.b) < (y.p, y.d, y.b)
WHERE 2 * date_diff('microsecond', greatest(x.p, y.p), least(x.d, y.d))
      >= greatest(date_diff('microsecond', x.p, x.d), date_diff('microsecond', y.p, y.d))
"""
