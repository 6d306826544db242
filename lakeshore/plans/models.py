"""Trip models: staging view, zone dimension and trip fact table, the
declared checks on them, and the trip profiles and quality split.

The models are plain functions, so dependency order is call order:
``fact_trips(stg_trips(raw), dim_zones(zones))``.  ``materialize`` stores a
model as a session view or as a catalog table whose files live under the
shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import file_month, month_label
from lakeshore.operators.checks import check_not_null, check_unique, failing_count
from lakeshore.operators.profile import describe_numeric, null_counts, schema_report
from lakeshore.session import table_name, work_dir
from lakeshore.sinks.lake import by_partition
from lakeshore.sources.tables import read_table

TEST_RUN_ROWS = 100
CAB_MEASURES = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "tolls_amount",
                "congestion_surcharge", "total_amount"]
SALES_MEASURES = ["ParcelsNumber", "PriceP25", "PriceP50", "PriceP75",
                  "ParcelsAreaP25", "ParcelsAreaP50", "ParcelsAreaP75"]
FACT_COLUMNS = ["dispatching_base_num", "pickup_locationid", "pickup_borough", "pickup_zone",
                "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime", "dropoff_datetime"]


def materialize(df: DataFrame, name: str, kind: str = "table", path: str | None = None) -> DataFrame:
    """Store a model as a temporary ``view`` or as a catalog ``table`` (Parquet
    files at ``path``, default a new folder under the shared work folder),
    and return it read back by name.

    Jobs name their tables uniquely unless told a name; an existing table of
    the given name is replaced.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
    else:
        (df.write.mode("overwrite").format("parquet")
         .option("path", path or work_dir(spark, name)).saveAsTable(name))
    return spark.table(name)


def load_seed(df: DataFrame, name: str, column_types: dict[str, str] | None = None,
              path: str | None = None) -> DataFrame:
    """Store a lookup as a catalog table, casting the columns named in ``column_types``."""
    types = column_types or {}
    typed = df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
    return materialize(typed, name, "table", path)


def stage_trips(raw: DataFrame, test_run: bool = False, cap: int = TEST_RUN_ROWS) -> DataFrame:
    """Cast and rename for-hire trips to the five columns the fact model uses.

    With ``test_run`` on, an arbitrary slice of at most ``cap`` rows is kept
    for a quick run; it is off by default.
    """
    staged = raw.select(
        F.col("dispatching_base_num").cast("string").alias("dispatching_base_num"),
        F.col("PULocationID").cast("int").alias("pickup_locationid"),
        F.col("DOLocationID").cast("int").alias("dropoff_locationid"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("dropoff_datetime").cast("timestamp_ntz").alias("dropoff_datetime"),
    )
    return staged.limit(cap) if test_run else staged


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup with 'Boro' replaced by 'Green' in the service zone."""
    return zones.select(
        F.col("LocationID").alias("locationid"), F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"))


def trip_facts(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips whose both ends are known zones (borough not 'Unknown'), with
    borough and zone at each end.  The dimension is filtered before both joins."""
    known = dim.where(~F.col("borough").eqNullSafe("Unknown"))
    pu = known.select(F.col("locationid").alias("pickup_locationid"),
                      F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"))
    do = known.select(F.col("locationid").alias("dropoff_locationid"),
                      F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone"))
    return staged.join(pu, "pickup_locationid").join(do, "dropoff_locationid").select(*FACT_COLUMNS)


def stg_trips(spark: SparkSession, folder: str, view: str = "stg_trips") -> DataFrame:
    """Staging model, stored as a view."""
    return materialize(stage_trips(read_table(spark, folder, "fhv_trips")), view, "view")


def stg_trips_test_run(spark: SparkSession, folder: str) -> DataFrame:
    """Staging model with the test-run switch on (at most 100 arbitrary rows)."""
    return stage_trips(read_table(spark, folder, "fhv_trips"), test_run=True)


def dim_zones(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Zone dimension, stored as a table."""
    return materialize(zone_dimension(read_table(spark, folder, "taxi_zones")), table or table_name("dim_zones"))


def fact_trips(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Fact table of for-hire trips, built after its two inputs and stored as a table."""
    staged = stg_trips(spark, folder)
    dim = dim_zones(spark, folder)
    return materialize(trip_facts(staged, dim), table or table_name("fact_trips"))


def trip_models_with_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Build staging (view), dimension and fact (tables) in order, then run the
    declared checks and report failing counts."""
    staged = stg_trips(spark, folder)
    dim = dim_zones(spark, folder)
    fact = materialize(trip_facts(staged, dim), table_name("fact_trips"))
    checks = [
        failing_count("dim_zones", "locationid", "unique", check_unique(dim, "locationid")),
        failing_count("dim_zones", "locationid", "not_null", check_not_null(dim, "locationid")),
        failing_count("fact_trips", "pickup_locationid", "not_null", check_not_null(fact, "pickup_locationid")),
        failing_count("stg_trips", "pickup_locationid", "not_null", check_not_null(staged, "pickup_locationid")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def check_unique_zone_names(spark: SparkSession, folder: str) -> DataFrame:
    """Zone names used by more than one zone id (passes when empty)."""
    return check_unique(read_table(spark, folder, "taxi_zones"), "Zone")


def check_not_null_fhv_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips without a pickup location (passes when empty)."""
    return check_not_null(read_table(spark, folder, "fhv_trips"), "PULocationID")


# --------------------------------------------------------------------------
# Profiles

def trip_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each street-cab measure."""
    return describe_numeric(read_table(spark, folder, "cab_trips"), CAB_MEASURES)


def housing_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The same description for each numeric column of the housing sales."""
    return describe_numeric(read_table(spark, folder, "housing_sales"), SALES_MEASURES)


def trip_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per street-cab column before and after filling passenger_count with 0."""
    return null_counts(read_table(spark, folder, "cab_trips"), {"passenger_count": 0})


def housing_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Names and types of the housing tables, one row per column."""
    return schema_report(spark, {"housing_sales": read_table(spark, folder, "housing_sales"),
                                 "housing_leases": read_table(spark, folder, "housing_leases")})


# --------------------------------------------------------------------------
# Quality split

QUARANTINE_COLUMNS = ["source_file", "pickup_datetime", "dropoff_datetime", "PULocationID",
                      "DOLocationID", "fare_amount"]


def first_failed_rule():
    """The first failed rule of a street-cab row, or null for a clean row."""
    pickup, dropoff = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return (F.when(dropoff < pickup, F.lit("dropoff_before_pickup"))
            .when(dropoff > pickup + F.expr("INTERVAL 24 HOURS"), F.lit("over_24_hours"))
            .when(F.col("fare_amount") < 0, F.lit("negative_fare"))
            .when(month_label(pickup) != file_month("source_file"), F.lit("outside_file_month")))


CLEAN = "clean"


def split_by_quality(cab: DataFrame, target: str) -> DataFrame:
    """Label every row with its first failed rule (or 'clean') and write all rows in
    one pass without a shuffle, partitioned by that label; return them as read back."""
    labelled = cab.withColumn("quality", F.coalesce(first_failed_rule(), F.lit(CLEAN)))
    labelled.write.mode("overwrite").partitionBy("quality").parquet(target)
    return cab.sparkSession.read.schema(labelled.schema).parquet(target)


def trip_quality_quarantine(spark: SparkSession, folder: str, clean_table: str | None = None,
                            quarantine_table: str | None = None) -> DataFrame:
    """Split street-cab trips into a clean table and a quarantine table; return the quarantine.

    The clean table stands over the folder of clean rows; quarantined rows
    are stored with the rule they failed first.  Either may be empty.  Both
    tables get new names unless names are given.
    """
    cab = read_table(spark, folder, "cab_trips")
    target = work_dir(spark, "trip_quality")
    checked = split_by_quality(cab, target)
    spark.catalog.createTable(clean_table or table_name("cab_trips_clean"), path=f"{target}/quality={CLEAN}",
                              source="parquet", schema=cab.schema)
    quarantined = checked.where(F.col("quality") != CLEAN).select(*QUARANTINE_COLUMNS, F.col("quality").alias("reason"))
    return materialize(quarantined, quarantine_table or table_name("cab_trips_quarantine"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

STG_TRIPS_SQL = """
SELECT dispatching_base_num, CAST(PULocationID AS INTEGER) AS pickup_locationid,
       CAST(DOLocationID AS INTEGER) AS dropoff_locationid, pickup_datetime, dropoff_datetime
FROM fhv_trips
"""

DIM_ZONES_SQL = """
SELECT LocationID AS locationid, Borough AS borough, "Zone" AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""

FACT_TRIPS_SQL = f"""
WITH s AS ({STG_TRIPS_SQL}), d AS (SELECT * FROM ({DIM_ZONES_SQL}) z WHERE borough IS DISTINCT FROM 'Unknown')
SELECT s.dispatching_base_num, s.pickup_locationid, p.borough AS pickup_borough, p.zone AS pickup_zone,
       s.dropoff_locationid, q.borough AS dropoff_borough, q.zone AS dropoff_zone,
       s.pickup_datetime, s.dropoff_datetime
FROM s JOIN d p ON s.pickup_locationid = p.locationid JOIN d q ON s.dropoff_locationid = q.locationid
"""

TRIP_MODELS_WITH_CHECKS_SQL = f"""
WITH dz AS ({DIM_ZONES_SQL}), ft AS ({FACT_TRIPS_SQL}), st AS ({STG_TRIPS_SQL}),
c AS (
  SELECT 'dim_zones' AS model, 'locationid' AS column_name, 'unique' AS check_name,
         (SELECT count(*) FROM (SELECT locationid FROM dz WHERE locationid IS NOT NULL
                                GROUP BY locationid HAVING count(*) > 1)) AS failing
  UNION ALL SELECT 'dim_zones', 'locationid', 'not_null', (SELECT count(*) FROM dz WHERE locationid IS NULL)
  UNION ALL SELECT 'fact_trips', 'pickup_locationid', 'not_null', (SELECT count(*) FROM ft WHERE pickup_locationid IS NULL)
  UNION ALL SELECT 'stg_trips', 'pickup_locationid', 'not_null', (SELECT count(*) FROM st WHERE pickup_locationid IS NULL))
SELECT model, column_name, check_name, failing, failing = 0 AS passed FROM c
"""

CHECK_UNIQUE_ZONE_NAMES_SQL = """
SELECT "Zone", count(*) AS occurrences FROM taxi_zones WHERE "Zone" IS NOT NULL
GROUP BY "Zone" HAVING count(*) > 1
"""

CHECK_NOT_NULL_FHV_PICKUP_SQL = """
SELECT * FROM fhv_trips WHERE PULocationID IS NULL
"""


def _describe_sql(table: str, columns: list[str]) -> str:
    parts = [f"""SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS x FROM {table})""" for c in columns]
    return "\nUNION ALL\n".join(parts)


TRIP_NUMERIC_PROFILE_SQL = _describe_sql("cab_trips", CAB_MEASURES)
HOUSING_NUMERIC_PROFILE_SQL = _describe_sql("housing_sales", SALES_MEASURES)

CAB_COLUMNS = ["source_file", "VendorID", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
               "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
               "fare_amount", "tip_amount", "tolls_amount", "congestion_surcharge", "total_amount",
               "payment_type"]

TRIP_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls_before, "
    f"{'0' if c == 'passenger_count' else f'count(*) - count({c})'} AS nulls_after FROM cab_trips"
    for c in CAB_COLUMNS)

HOUSING_SCHEMA_REPORT_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name IN ('housing_sales', 'housing_leases')
"""

TRIP_QUALITY_QUARANTINE_SQL = """
WITH r AS (SELECT *, CASE
    WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup'
    WHEN dropoff_datetime > pickup_datetime + INTERVAL 24 HOUR THEN 'over_24_hours'
    WHEN fare_amount < 0 THEN 'negative_fare'
    WHEN strftime(pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)
      THEN 'outside_file_month' END AS reason FROM cab_trips)
SELECT source_file, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, fare_amount, reason
FROM r WHERE reason IS NOT NULL
"""
