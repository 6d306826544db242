"""Minutes on the road: a travel-time table by zone and hour, and expected trip durations."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import duration_minutes
from lakeshore.sources.tables import read_table

#: Trips of a day or more are recording errors; no duration is learned from them.
LONGEST_MINUTES = 24 * 60
#: Ridge penalty: keeps the effects of rarely seen zones small.
PENALTY = 1e-4


def zone_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Usual (median) and slow (90th percentile) minutes between zones by hour of pickup."""
    trips = read_table(spark, folder, "fhv_timed_trips").where(
        "PULocationID is not null and DOLocationID is not null and dropoff_datetime > pickup_datetime")
    minutes = duration_minutes("pickup_datetime", "dropoff_datetime")
    times = trips.groupBy("PULocationID", "DOLocationID", F.hour("pickup_datetime").alias("hour")).agg(
        F.count("*").alias("trips"), F.percentile(minutes, [0.5, 0.9]).alias("minutes"))
    return times.select("PULocationID", "DOLocationID", "hour", "trips",
                        F.col("minutes")[0].alias("median_minutes"), F.col("minutes")[1].alias("p90_minutes"))


def duration_model(trips: DataFrame) -> PipelineModel:
    """Fit the logarithm of a trip's minutes to its two zones and its hour of the week.

    ``trips`` has ``pickup_zone``, ``dropoff_zone``, ``week_hour`` and
    ``minutes``.  Each zone and each of the 168 hours multiplies the duration
    by a factor of its own, so pairs of zones without earlier trips get an
    estimate too.  The fit is one pass that sums a matrix of about 700 x 700.
    """
    inputs = ["pickup_zone", "dropoff_zone", "week_hour"]
    flags = [f"{name}_flags" for name in inputs]
    return Pipeline(stages=[
        OneHotEncoder(inputCols=inputs, outputCols=flags, handleInvalid="keep"),
        VectorAssembler(inputCols=flags, outputCol="features"),
        LinearRegression(labelCol="log_minutes", predictionCol="log_expected", solver="normal", regParam=PENALTY),
    ]).fit(trips.where((F.col("minutes") > 0) & (F.col("minutes") < LONGEST_MINUTES))
           .withColumn("log_minutes", F.log("minutes")))


def expected_durations(trips: DataFrame, cutoff: str) -> DataFrame:
    """Expected minutes of every for-hire trip picked up from ``cutoff`` on.

    The model learns from the trips picked up earlier.  ``minutes`` is the
    recorded duration, null without a dropoff.  A missing zone counts as a
    zone of its own.
    """
    pickup = F.col("pickup_datetime")
    trips = trips.select(
        "dispatching_base_num", "pickup_datetime", "PULocationID", "DOLocationID",
        duration_minutes("pickup_datetime", "dropoff_datetime").alias("minutes"),
        F.coalesce("PULocationID", F.lit(0)).alias("pickup_zone"), F.coalesce("DOLocationID", F.lit(0)).alias("dropoff_zone"),
        (F.weekday(pickup) * 24 + F.hour(pickup)).alias("week_hour"))
    start = F.lit(cutoff).cast("timestamp_ntz")
    expected = duration_model(trips.where(pickup < start)).transform(trips.where(pickup >= start))
    return expected.select("dispatching_base_num", "pickup_datetime", "PULocationID", "DOLocationID", "minutes",
                           F.exp("log_expected").alias("expected_minutes"))


def trip_duration_model(spark: SparkSession, folder: str, cutoff: str = "2020-01-01") -> DataFrame:
    """Expected minutes of the for-hire trips from ``cutoff`` on, learned from the earlier ones."""
    return expected_durations(read_table(spark, folder, "fhv_timed_trips"), cutoff).drop("minutes")


# Reference SQL (DuckDB)

ZONE_TRAVEL_TIMES_SQL = """
SELECT PULocationID, DOLocationID, hour(pickup_datetime), count(*), quantile_cont(m, 0.5), quantile_cont(m, 0.9)
FROM (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0 AS m FROM fhv_timed_trips) t
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND m > 0
GROUP BY 1, 2, 3
"""
