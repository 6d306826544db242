"""Questions over street-cab (green/yellow) and for-hire trips.

Inputs are the landed trip tables: ``cab_trips`` (one row per street-hail
trip, with the ``source_file`` it came from), ``fhv_trips`` (for-hire
trips) and ``taxi_zones`` (the 265-row zone lookup, broadcast after a size
check).  Days, zones and counts are parameters.  Filters on the calendar
date use ``to_date(ts) = d``, which Spark turns into a timestamp range that
reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.base_id import add_base_id, base_id_udf
from lakeshore.functions.dates import (duration_hours, duration_minutes, file_month,
                                       month_label, service_of, truncate_to_day)
from lakeshore.operators.relational import max_and_count_at_max, rows_at_max, top_k
from lakeshore.sources.tables import read_table


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def green(cab: DataFrame) -> DataFrame:
    """Green street-cab rows: their source file name starts with 'green_'."""
    return cab.where(F.col("source_file").startswith("green_"))


# --------------------------------------------------------------------------
# Counts on a day

def count_within_day(trips: DataFrame, day) -> DataFrame:
    """Trips that both start and end on ``day``."""
    d = F.lit(_day(day))
    return (trips.where((F.to_date("pickup_datetime") == d) & (F.to_date("dropoff_datetime") == d))
            .agg(F.count(F.lit(1)).alias("trips")))


def count_started_on_day(trips: DataFrame, day) -> DataFrame:
    """Trips that start on ``day``, whatever their dropoff."""
    return (trips.where(F.to_date("pickup_datetime") == F.lit(_day(day)))
            .agg(F.count(F.lit(1)).alias("trips")))


def count_started_on_day_sql(spark: SparkSession, trips: DataFrame, day, view: str = "trips") -> DataFrame:
    """The same count written in SQL over a temporary view, with the day as a
    named parameter; Catalyst plans it exactly like the DataFrame form."""
    trips.createOrReplaceTempView(view)
    return spark.sql("SELECT count(1) AS trips FROM IDENTIFIER(:view) WHERE to_date(pickup_datetime) = :day",
                     args={"view": view, "day": _day(day)})


def trips_within_day(spark: SparkSession, folder: str, day="2019-01-15") -> DataFrame:
    """Green trips that start and end on one day."""
    return count_within_day(green(read_table(spark, folder, "cab_trips")), day)


def trips_started_on_day(spark: SparkSession, folder: str, day="2019-06-15") -> DataFrame:
    """For-hire trips that start on one day."""
    return count_started_on_day(read_table(spark, folder, "fhv_trips"), day)


def passenger_counts_on_day(trips: DataFrame, day, counts=(2, 3)) -> DataFrame:
    """Trips picked up on ``day`` with each requested passenger count (0 when none).

    One scan with one conditional count per requested value, then unpivoted.
    """
    on_day = trips.where(F.to_date("pickup_datetime") == F.lit(_day(day)))
    wide = on_day.agg(*[F.count_if(F.col("passenger_count") == F.lit(int(n))).alias(f"n{i}")
                        for i, n in enumerate(counts)])
    rows = F.explode(F.array(*[F.struct(F.lit(int(n)).alias("passenger_count"), F.col(f"n{i}").alias("trips"))
                               for i, n in enumerate(counts)]))
    return wide.select(rows.alias("r")).select("r.passenger_count", "r.trips")


def trips_by_passenger_count(spark: SparkSession, folder: str, day="2019-01-01", counts=(2, 3)) -> DataFrame:
    """Green trips picked up on a day with two and with three passengers."""
    return passenger_counts_on_day(green(read_table(spark, folder, "cab_trips")), day, counts)


# --------------------------------------------------------------------------
# Extremes

def longest_distance_day(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup day (midnight, as a timestamp) of every green trip with the largest distance."""
    g = green(read_table(spark, folder, "cab_trips")).select("pickup_datetime", "trip_distance")
    return rows_at_max(g, "trip_distance").select(truncate_to_day("pickup_datetime").alias("pickup_day"))


def tip_dropoff_zones(cab: DataFrame, zones: DataFrame, zone: str) -> DataFrame:
    """Among pickups in the zone named exactly ``zone``, the dropoff zone of each largest tip."""
    z = zones
    pickup_ids = z.where(F.col("Zone") == F.lit(zone)).select(F.col("LocationID").alias("PULocationID"))
    dropoffs = z.select(F.col("LocationID").alias("DOLocationID"), F.col("Zone").alias("DOZone"))
    candidates = (cab.select("PULocationID", "DOLocationID", "tip_amount")
                  .join(pickup_ids, "PULocationID", "left_semi")
                  .join(dropoffs, "DOLocationID"))
    return rows_at_max(candidates, "tip_amount").select("DOZone")


def largest_tip_dropoff_zone(spark: SparkSession, folder: str, zone: str = "Marlow") -> DataFrame:
    """Dropoff zone of each green trip with the largest tip among pickups in a named zone."""
    cab = green(read_table(spark, folder, "cab_trips"))
    return tip_dropoff_zones(cab, read_table(spark, folder, "taxi_zones"), zone)


def longest_durations(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest durations in hours, each end truncated to whole seconds."""
    hours = (trips.where(F.col("dropoff_datetime").isNotNull())
             .select(duration_hours("pickup_datetime", "dropoff_datetime").alias("duration_hours")))
    return top_k(hours, k, F.col("duration_hours").desc())


def longest_trips_hours(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The twenty longest for-hire trip durations in hours."""
    return longest_durations(read_table(spark, folder, "fhv_trips"), k)


def longest_distance_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup date: the longest street-cab distance and how many trips reached it."""
    cab = read_table(spark, folder, "cab_trips").select(
        F.to_date("pickup_datetime").alias("pickup_date"), "trip_distance")
    return max_and_count_at_max(cab, ["pickup_date"], "trip_distance", "max_distance", "trips_at_max")


# --------------------------------------------------------------------------
# Zones

def pickups_per_zone_name(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone name, busiest first; ids sharing a name merge.

    The zone lookup is broadcast, so the join runs map-side; the count is
    pre-aggregated per task before its single shuffle.
    """
    z = zones.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("PUZone"))
    return (trips.select("PULocationID").join(z, "PULocationID")
            .groupBy("PUZone").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("PUZone").asc_nulls_last()))


def busiest_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips per pickup zone name, busiest first."""
    return pickups_per_zone_name(read_table(spark, folder, "fhv_trips"), read_table(spark, folder, "taxi_zones"))


def zone_pair_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Street-cab trips and fares per (pickup, dropoff) zone pair, with both zone names.

    Aggregates first (map-side partial sums), then attaches the names with
    two broadcast joins on the much smaller pair table.
    """
    cab = read_table(spark, folder, "cab_trips")
    z = read_table(spark, folder, "taxi_zones")
    pairs = cab.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fare"))
    pu = z.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("pickup_zone"))
    do = z.select(F.col("LocationID").alias("DOLocationID"), F.col("Zone").alias("dropoff_zone"))
    return (pairs.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
            .select("PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone", "trips", "total_fare"))


def hourly_pickups_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Street-cab pickups per borough and hour of day."""
    cab = read_table(spark, folder, "cab_trips")
    z = read_table(spark, folder, "taxi_zones").select(
        F.col("LocationID").alias("PULocationID"), "Borough")
    return (cab.select("PULocationID", F.hour("pickup_datetime").alias("hour")).join(z, "PULocationID")
            .groupBy("Borough", "hour").agg(F.count(F.lit(1)).alias("trips")))


def pickups_by_zone_and_hour_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Street-cab and for-hire pickups per pickup zone, weekday (1 = Sunday) and hour:
    the weekly demand profile of each zone.  Pre-aggregated map-side, so the
    busiest zone costs one row per task and profile slot."""
    trips = all_trips_union(spark, folder).where(F.col("PULocationID").isNotNull())
    return (trips.groupBy("PULocationID", F.dayofweek("pickup_datetime").alias("weekday"),
                          F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


# --------------------------------------------------------------------------
# Counts and distincts

def trips_missing_locations(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips with neither a pickup nor a dropoff location."""
    fhv = read_table(spark, folder, "fhv_trips")
    return (fhv.where(F.col("PULocationID").isNull() & F.col("DOLocationID").isNull())
            .agg(F.count(F.lit(1)).alias("trips")))


def bases_in_range(trips: DataFrame, start, end, day_column: str | None = None) -> DataFrame:
    """Distinct affiliated bases of trips picked up from ``start`` to ``end`` inclusive.

    On a table partitioned by pickup day, pass the partition column as
    ``day_column`` so that only the partitions in range are listed and read.
    """
    day = F.col(day_column) if day_column else F.to_date("pickup_datetime")
    return (trips.where(day.between(F.lit(_day(start)), F.lit(_day(end))))
            .select("Affiliated_base_number").distinct())


def active_bases_in_range(spark: SparkSession, folder: str, start="2019-03-01", end="2019-03-31") -> DataFrame:
    """Distinct affiliated bases of for-hire trips picked up in an inclusive date range."""
    return bases_in_range(read_table(spark, folder, "fhv_trips"), start, end)


def fhv_record_count(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """For-hire records of one year's monthly files, whatever their pickup date."""
    fhv = read_table(spark, folder, "fhv_trips")
    return (fhv.where(F.col("source_file").startswith(f"fhv_tripdata_{int(year)}-"))
            .agg(F.count(F.lit(1)).alias("records")))


def distinct_affiliated_bases(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct non-null affiliated bases."""
    fhv = read_table(spark, folder, "fhv_trips")
    return fhv.agg(F.count_distinct("Affiliated_base_number").alias("distinct_bases"))


def approx_distinct_bases(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct affiliated bases per pickup month.

    Uses mergeable HLL sketches (fixed memory per month, merged across
    tasks); they count exactly while a month has few distinct values.
    """
    fhv = read_table(spark, folder, "fhv_trips")
    marked = F.concat(F.lit("="), F.col("Affiliated_base_number"))  # a sketch skips empty text
    return (fhv.groupBy(month_label("pickup_datetime").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_config_k))
                 .cast("double").alias("approx_bases")))


def approx_trip_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip minutes per pickup month."""
    fhv = read_table(spark, folder, "fhv_trips").where(F.col("dropoff_datetime").isNotNull())
    q = F.percentile_approx(duration_minutes("pickup_datetime", "dropoff_datetime"),
                            [0.5, 0.9, 0.99], accuracy)
    return (fhv.groupBy(month_label("pickup_datetime").alias("month")).agg(q.alias("q"))
            .select("month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


# --------------------------------------------------------------------------
# Both services

def service_trips(cab: DataFrame, fhv: DataFrame) -> DataFrame:
    """Street-cab and for-hire trips in one shape, repeats and nulls kept."""
    cols = ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"]
    return (cab.select(service_of("source_file").alias("service"), *cols)
            .unionByName(fhv.select(F.lit("fhv").alias("service"), *cols)))


def all_trips_union(spark: SparkSession, folder: str) -> DataFrame:
    """Street-cab and for-hire trips concatenated."""
    return service_trips(read_table(spark, folder, "cab_trips"), read_table(spark, folder, "fhv_trips"))


def daily_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per service and pickup day."""
    trips = all_trips_union(spark, folder)
    return (trips.groupBy("service", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips")))


def monthly_service_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly street-cab summary per colour."""
    cab = read_table(spark, folder, "cab_trips")
    return (cab.groupBy(service_of("source_file").alias("color"), month_label("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("passengers"),
                 F.sum("fare_amount").alias("total_fare"),
                 F.sum("tip_amount").alias("total_tip"),
                 F.avg("trip_distance").alias("mean_distance")))


def base_daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips per dispatching base and pickup day."""
    fhv = read_table(spark, folder, "fhv_trips")
    return (fhv.groupBy("dispatching_base_num", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips")))


def trips_outside_file_period(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose pickup month differs from the month their file covers, per file and month."""
    cols = [F.col("source_file"), month_label("pickup_datetime").alias("pickup_month")]
    both = (read_table(spark, folder, "cab_trips").select(*cols)
            .unionByName(read_table(spark, folder, "fhv_trips").select(*cols)))
    return (both.where(file_month("source_file") != F.col("pickup_month"))
            .groupBy("source_file", "pickup_month").agg(F.count(F.lit(1)).alias("rows")))


def shared_ride_share_by_base(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips per dispatching base and pickup month, with the share flagged as shared rides."""
    fhv = read_table(spark, folder, "fhv_trips")
    return (fhv.groupBy("dispatching_base_num", month_label("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("SR_Flag") == 1).alias("shared_trips"))
            .withColumn("shared_share", F.col("shared_trips") / F.col("trips")))


def late_file_rows_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per service and month: rows landed in that month's files, rows picked up in that
    month, and landed rows picked up in another month.

    Each row counts once under its file month and once under its pickup
    month; both counts come from one aggregation over the two tables.
    """
    cols = [F.col("source_file"), F.col("pickup_datetime")]
    both = (read_table(spark, folder, "cab_trips").select(service_of("source_file").alias("service"), *cols)
            .unionByName(read_table(spark, folder, "fhv_trips").select(F.lit("fhv").alias("service"), *cols)))
    landed, picked = file_month("source_file"), month_label("pickup_datetime")
    sides = F.explode(F.array(
        F.struct(landed.alias("month"), F.lit(1).alias("landed"), F.lit(0).alias("picked"),
                 (landed != picked).cast("int").alias("late")),
        F.struct(picked.alias("month"), F.lit(0).alias("landed"), F.lit(1).alias("picked"),
                 F.lit(0).alias("late"))))
    return (both.select("service", sides.alias("s"))
            .groupBy("service", F.col("s.month").alias("month"))
            .agg(F.sum("s.landed").cast("long").alias("rows_landed"),
                 F.sum("s.picked").cast("long").alias("rows_picked_up"),
                 F.sum("s.late").cast("long").alias("rows_from_other_months")))


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """Each distinct row once (nulls compare equal); duplicates collapse map-side first."""
    return trips.dropDuplicates()


def dedupe_fhv_trips(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips with exact repeated rows removed."""
    return dedupe_trips(read_table(spark, folder, "fhv_trips"))


# --------------------------------------------------------------------------
# Base ids

def base_id_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct dispatching base number with its encoded base id."""
    bases = read_table(spark, folder, "fhv_trips").select("dispatching_base_num").distinct()
    return add_base_id(bases)


def with_base_ids(trips: DataFrame) -> DataFrame:
    """Per trip: encoded base id, pickup and dropoff dates, both location ids."""
    return add_base_id(trips).select("base_id",
                        F.to_date("pickup_datetime").alias("pickup_date"),
                        F.to_date("dropoff_datetime").alias("dropoff_date"),
                        "PULocationID", "DOLocationID")


def fhv_base_id_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per for-hire trip: base id, dates and location ids."""
    return with_base_ids(read_table(spark, folder, "fhv_trips"))


def fhv_base_id_rows_udf(spark: SparkSession, folder: str) -> DataFrame:
    """The same rows with the base id computed by the Python row function.

    Kept as the row-function form of the rule; the native expression in
    ``fhv_base_id_rows`` is the fast path and the two must agree.
    """
    fhv = read_table(spark, folder, "fhv_trips")
    encode = base_id_udf()
    return fhv.select(encode("dispatching_base_num").alias("base_id"),
                      F.to_date("pickup_datetime").alias("pickup_date"),
                      F.to_date("dropoff_datetime").alias("dropoff_date"),
                      "PULocationID", "DOLocationID")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the tables) for the trip
# questions, with the default parameters.

TRIPS_WITHIN_DAY_SQL = """
SELECT count(*) AS trips FROM cab_trips
WHERE starts_with(source_file, 'green_')
  AND CAST(pickup_datetime AS DATE) = DATE '2019-01-15' AND CAST(dropoff_datetime AS DATE) = DATE '2019-01-15'
"""

TRIPS_STARTED_ON_DAY_SQL = """
SELECT count(*) AS trips FROM fhv_trips WHERE CAST(pickup_datetime AS DATE) = DATE '2019-06-15'
"""

TRIPS_BY_PASSENGER_COUNT_SQL = """
SELECT w.n AS passenger_count, count(t.passenger_count) AS trips
FROM (VALUES (2), (3)) w(n)
LEFT JOIN (SELECT passenger_count FROM cab_trips
           WHERE starts_with(source_file, 'green_') AND CAST(pickup_datetime AS DATE) = DATE '2019-01-01') t
  ON t.passenger_count = w.n
GROUP BY w.n
"""

LONGEST_DISTANCE_DAY_SQL = """
WITH g AS (SELECT * FROM cab_trips WHERE starts_with(source_file, 'green_'))
SELECT CAST(CAST(pickup_datetime AS DATE) AS TIMESTAMP) AS pickup_day FROM g
WHERE trip_distance = (SELECT max(trip_distance) FROM g)
"""

LARGEST_TIP_DROPOFF_ZONE_SQL = """
WITH c AS (SELECT t.tip_amount, d."Zone" AS DOZone
           FROM cab_trips t JOIN taxi_zones p ON t.PULocationID = p.LocationID
                            JOIN taxi_zones d ON t.DOLocationID = d.LocationID
           WHERE starts_with(t.source_file, 'green_') AND p."Zone" = 'Marlow')
SELECT DOZone FROM c WHERE tip_amount = (SELECT max(tip_amount) FROM c)
"""

LONGEST_TRIPS_HOURS_SQL = """
SELECT (epoch(date_trunc('second', dropoff_datetime)) - epoch(date_trunc('second', pickup_datetime))) / 3600.0
       AS duration_hours
FROM fhv_trips WHERE dropoff_datetime IS NOT NULL
ORDER BY duration_hours DESC LIMIT 20
"""

LONGEST_DISTANCE_PER_DAY_SQL = """
WITH d AS (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, trip_distance FROM cab_trips),
m AS (SELECT pickup_date, max(trip_distance) AS max_distance FROM d GROUP BY pickup_date)
SELECT m.pickup_date, m.max_distance, count(*) AS trips_at_max
FROM m JOIN d ON d.pickup_date = m.pickup_date AND d.trip_distance = m.max_distance
GROUP BY m.pickup_date, m.max_distance
"""

BUSIEST_PICKUP_ZONES_SQL = """
SELECT z."Zone" AS PUZone, count(*) AS count
FROM fhv_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z."Zone" ORDER BY count DESC
"""

ZONE_PAIR_TRIP_COUNTS_SQL = """
SELECT t.PULocationID, t.DOLocationID, p."Zone" AS pickup_zone, d."Zone" AS dropoff_zone,
       count(*) AS trips, sum(t.fare_amount) AS total_fare
FROM cab_trips t LEFT JOIN taxi_zones p ON t.PULocationID = p.LocationID
                 LEFT JOIN taxi_zones d ON t.DOLocationID = d.LocationID
GROUP BY t.PULocationID, t.DOLocationID, p."Zone", d."Zone"
"""

HOURLY_PICKUPS_BY_BOROUGH_SQL = """
SELECT z.Borough, CAST(hour(t.pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM cab_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY z.Borough, hour(t.pickup_datetime)
"""

TRIPS_MISSING_LOCATIONS_SQL = """
SELECT count(*) AS trips FROM fhv_trips WHERE PULocationID IS NULL AND DOLocationID IS NULL
"""

ACTIVE_BASES_IN_RANGE_SQL = """
SELECT DISTINCT Affiliated_base_number FROM fhv_trips
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-03-31'
"""

FHV_RECORD_COUNT_SQL = """
SELECT count(*) AS records FROM fhv_trips WHERE starts_with(source_file, 'fhv_tripdata_2019-')
"""

DISTINCT_AFFILIATED_BASES_SQL = """
SELECT count(DISTINCT Affiliated_base_number) AS distinct_bases FROM fhv_trips
"""

ALL_TRIPS_UNION_SQL = """
SELECT split_part(source_file, '_', 1) AS service, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID
FROM cab_trips
UNION ALL
SELECT 'fhv', pickup_datetime, dropoff_datetime, PULocationID, DOLocationID FROM fhv_trips
"""

DAILY_TRIP_COUNTS_SQL = f"""
SELECT service, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
FROM ({ALL_TRIPS_UNION_SQL}) u GROUP BY service, CAST(pickup_datetime AS DATE)
"""

MONTHLY_SERVICE_SUMMARY_SQL = """
SELECT split_part(source_file, '_', 1) AS color, strftime(pickup_datetime, '%Y-%m') AS month,
       count(*) AS trips, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers,
       sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip, avg(trip_distance) AS mean_distance
FROM cab_trips GROUP BY 1, 2
"""

BASE_DAILY_TRIPS_SQL = """
SELECT dispatching_base_num, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
FROM fhv_trips GROUP BY 1, 2
"""

TRIPS_OUTSIDE_FILE_PERIOD_SQL = """
WITH u AS (SELECT source_file, pickup_datetime FROM cab_trips
           UNION ALL SELECT source_file, pickup_datetime FROM fhv_trips)
SELECT source_file, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows
FROM u WHERE regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) <> strftime(pickup_datetime, '%Y-%m')
GROUP BY 1, 2
"""

SHARED_RIDE_SHARE_BY_BASE_SQL = """
SELECT dispatching_base_num, strftime(pickup_datetime, '%Y-%m') AS month, count(*) AS trips,
       count(*) FILTER (WHERE SR_Flag = 1) AS shared_trips,
       (count(*) FILTER (WHERE SR_Flag = 1)) / count(*) AS shared_share
FROM fhv_trips GROUP BY 1, 2
"""

LATE_FILE_ROWS_BY_MONTH_SQL = """
WITH u AS (SELECT split_part(source_file, '_', 1) AS service, source_file, pickup_datetime FROM cab_trips
           UNION ALL SELECT 'fhv', source_file, pickup_datetime FROM fhv_trips),
m AS (SELECT service, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS f, strftime(pickup_datetime, '%Y-%m') AS p
      FROM u),
s AS (SELECT service, f AS month, 1 AS landed, 0 AS picked, CASE WHEN f <> p THEN 1 ELSE 0 END AS late FROM m
      UNION ALL SELECT service, p, 0, 1, 0 FROM m)
SELECT service, month, CAST(sum(landed) AS BIGINT) AS rows_landed, CAST(sum(picked) AS BIGINT) AS rows_picked_up,
       CAST(sum(late) AS BIGINT) AS rows_from_other_months
FROM s GROUP BY 1, 2
"""

PICKUPS_BY_ZONE_AND_HOUR_OF_WEEK_SQL = """
WITH u AS (SELECT PULocationID, pickup_datetime FROM cab_trips
           UNION ALL SELECT PULocationID, pickup_datetime FROM fhv_trips)
SELECT PULocationID, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM u WHERE PULocationID IS NOT NULL GROUP BY 1, 2, 3
"""

DEDUPE_FHV_TRIPS_SQL = """
SELECT DISTINCT * FROM fhv_trips
"""

BASE_ID_RULE_SQL = """
CASE WHEN n IS NULL THEN 'n/0'
     ELSE (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END) || format('{:03x}', n) END
"""

BASE_ID_CODES_SQL = f"""
WITH b AS (SELECT DISTINCT dispatching_base_num FROM fhv_trips),
p AS (SELECT dispatching_base_num,
             TRY_CAST(NULLIF(regexp_extract(substr(dispatching_base_num, 2), '^ *(-?[0-9]+) *$', 1), '') AS BIGINT) AS n
      FROM b)
SELECT dispatching_base_num, {BASE_ID_RULE_SQL} AS base_id FROM p
"""

FHV_BASE_ID_ROWS_SQL = f"""
WITH p AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(substr(dispatching_base_num, 2), '^ *(-?[0-9]+) *$', 1), '')
                              AS BIGINT) AS n
           FROM fhv_trips)
SELECT {BASE_ID_RULE_SQL} AS base_id, CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(dropoff_datetime AS DATE) AS dropoff_date, PULocationID, DOLocationID FROM p
"""
