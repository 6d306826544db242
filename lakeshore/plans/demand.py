"""Expected pickups per zone and hour, to place vehicles ahead of demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.sources.tables import read_tables

#: Whole weeks, so that every weekday counts equally, and about one of each season.
WEEKS = 52
HOURS_AHEAD = 31 * 24


def steadied(count: str, group: str) -> Column:
    """A count drawn towards its group's mean as far as chance explains the spread.

    Counts that vary no more than random arrivals do (a variance equal to
    their mean) are replaced by the mean; clear differences are kept.
    """
    within = Window.partitionBy(group)
    mean, spread = F.avg(count).over(within), F.var_samp(count).over(within)
    return mean + F.when(spread > mean, 1 - mean / spread).otherwise(0.0) * (F.col(count) - mean)


def forecast_pickups(pickups: DataFrame, zones: DataFrame, cutoff: str) -> DataFrame:
    """Expected pickups of each zone in each of the 744 hours from ``cutoff`` on.

    A zone's level over the 52 weeks before is multiplied by the share of all
    earlier pickups, however old, that fall in the hour of the week.  ``pickups`` is summed once,
    to at most one row per zone and hour of the week; the windows run over
    the zone list and the 168 hours.
    """
    start = F.lit(cutoff).cast("timestamp_ntz")
    moment = F.col("pickup_datetime")
    recent = moment >= start - F.make_dt_interval(F.lit(7 * WEEKS))
    seen = (pickups.where(moment < start)
            .groupBy("PULocationID", F.weekday(moment).alias("weekday"), F.hour(moment).alias("hour"))
            .agg(F.count("*").alias("pickups"), F.count_if(recent).alias("recent")))

    totals = seen.groupBy(F.col("PULocationID").alias("LocationID")).agg(F.sum("recent").alias("pickups"))
    levels = (zones.select("LocationID", "Borough").join(totals, "LocationID", "left").na.fill(0, ["pickups"])
              .select("LocationID", steadied("pickups", "Borough").alias("level")))

    week = pickups.sparkSession.range(7 * 24).select((F.col("id") / 24).cast("int").alias("weekday"),
                                                     (F.col("id") % 24).cast("int").alias("hour"))
    by_hour = seen.groupBy("weekday", "hour").agg(F.sum("pickups").alias("pickups"))
    rhythm = week.join(by_hour, ["weekday", "hour"], "left").na.fill(0, ["pickups"])
    rhythm = rhythm.select("weekday", "hour", steadied("pickups", "hour").alias("usual"),
                           F.sum("pickups").over(Window.partitionBy()).alias("all_pickups"))
    share = F.coalesce(F.try_divide("usual", "all_pickups"), F.lit(0.0))

    last = start + F.make_dt_interval(hours=F.lit(HOURS_AHEAD - 1))
    hours = levels.withColumn("hour_start", F.explode(F.sequence(start, last, F.make_dt_interval(hours=F.lit(1)))))
    hours = hours.withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
    return hours.join(rhythm, ["weekday", "hour"]).select(
        "LocationID", "hour_start", (F.col("level") * share / WEEKS).alias("expected_pickups"))


def pickup_demand_forecast(spark: SparkSession, folder: str, cutoff: str = "2020-12-01") -> DataFrame:
    """Forecast street-cab and for-hire pickups for the month that starts at ``cutoff``."""
    cab, fhv, zones = read_tables(spark, folder, "cab_trips", "fhv_trips", "taxi_zones")
    columns = ["PULocationID", "pickup_datetime"]
    pickups = cab.select(columns).unionAll(fhv.select(columns)).where("PULocationID is not null")
    return forecast_pickups(pickups, zones, cutoff)
