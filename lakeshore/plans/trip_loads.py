"""Trip load pipelines: monthly files to the lake, the lake to the
warehouse, and the warehouse layouts for day queries.

Each loop over months becomes one Spark job over all files: the file a row
came from (``source_file``) carries its colour and month, and outputs are
partitioned by them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.dates import file_month, service_of
from lakeshore.plans.trips import bases_in_range
from lakeshore.session import table_name, work_dir
from lakeshore.sinks.curve import along_curve, files_read
from lakeshore.sinks.lake import (append_table, by_partition, clustered, day_partitioned, write_even_files,
                                  write_periods)
from lakeshore.sources.tables import FHV_SCHEMA, read_table, table_path

LAKE_TRIP_COLUMNS = ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "passenger_count",
                     "trip_distance", "fare_amount", "tip_amount", "total_amount"]
logger = logging.getLogger(__name__)


def parse_timestamps(df: DataFrame, columns=("pickup_datetime", "dropoff_datetime"), lenient: bool = False) -> DataFrame:
    """Timestamps from text (bad text raises, or becomes null when ``lenient``); typed columns pass through."""
    out = df
    for c in columns:
        if isinstance(df.schema[c].dataType, T.StringType):
            parsed = F.col(c).try_cast("timestamp_ntz") if lenient else F.to_timestamp_ntz(F.col(c))
            out = out.withColumn(c, parsed)
    return out


def select_months(df: DataFrame, colours=None, years=None, months=None) -> DataFrame:
    """Rows of the chosen colours, years and months of their file."""
    month = file_month("source_file")
    cond = F.lit(True)
    if colours is not None:
        cond = cond & service_of("source_file").isin(list(colours))
    if years is not None:
        cond = cond & F.substring(month, 1, 4).isin([str(y) for y in years])
    if months is not None:
        cond = cond & F.substring(month, 6, 2).isin([f"{int(m):02d}" for m in months])
    return df.where(cond)


def land_cab_files(cab: DataFrame, lake: str, colours=("green", "yellow"), years=None, months=None) -> None:
    """Land each colour's monthly file as gzip Parquet under color=…/file_month=YYYY-MM."""
    rows = select_months(parse_timestamps(cab), colours, years, months)
    rows = rows.withColumn("color", service_of("source_file")).withColumn("file_month", file_month("source_file"))
    write_periods(rows, lake, ["color", "file_month"])


def read_cab_lake(spark: SparkSession, lake: str, template: DataFrame) -> DataFrame:
    schema = T.StructType(template.schema.fields + [T.StructField("color", T.StringType()),
                                                    T.StructField("file_month", T.StringType())])
    return spark.read.schema(schema).parquet(lake)


def trips_csv_to_lake(spark: SparkSession, folder: str, lake: str | None = None,
                      colours=("green", "yellow"), years=None, months=None) -> DataFrame:
    """Land street-cab files per colour and file month, then read the lake back."""
    lake = lake or work_dir(spark, "cab_lake")
    cab = read_table(spark, folder, "cab_trips")
    land_cab_files(cab, lake, colours, years, months)
    return read_cab_lake(spark, lake, cab).select("color", "file_month", *LAKE_TRIP_COLUMNS)


def read_cab_periods(spark: SparkSession, lake: str, template: DataFrame, colours=None, file_months=None) -> DataFrame:
    """Rows of the chosen colours and file months from the lake; the filters are on
    partition columns, so only those folders are listed and read."""
    rows = read_cab_lake(spark, lake, template)
    if colours is not None:
        rows = rows.where(F.col("color").isin(list(colours)))
    if file_months is not None:
        rows = rows.where(F.col("file_month").isin(list(file_months)))
    return rows


def cab_lake_period_scan(spark: SparkSession, folder: str, lake: str | None = None,
                         colours=("green",), file_months=("2019-01", "2019-02", "2019-03")) -> DataFrame:
    """Land street-cab files, then read back only chosen colours and file months."""
    lake = lake or work_dir(spark, "cab_lake")
    cab = read_table(spark, folder, "cab_trips")
    land_cab_files(cab, lake)
    return read_cab_periods(spark, lake, cab, colours, file_months).select("color", "file_month", *LAKE_TRIP_COLUMNS)


def load_cab_files(cab: DataFrame, table: str, path: str | None = None) -> tuple[DataFrame, int]:
    """Append landed files to a warehouse table with missing passenger counts set to 0;
    return rows loaded per file and, counted while writing, in total."""
    loaded = Observation("loaded")
    filled = cab.na.fill({"passenger_count": 0})
    append_table(filled.observe(loaded, F.count(F.lit(1)).alias("rows")), table, path)
    return cab.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded")), loaded.get["rows"]


def trips_lake_to_warehouse(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append every landed street-cab file to a warehouse table; rows loaded per file."""
    table = table or table_name("cab_trips_loaded")
    report, total = load_cab_files(read_table(spark, folder, "cab_trips"), table, work_dir(spark, table))
    logger.info("%s: %d rows loaded in total", table, total)
    return report


def fhv_csv_to_lake(spark: SparkSession, folder: str, lake: str | None = None) -> DataFrame:
    """Land each monthly for-hire file as gzip Parquet per file month; rows landed per file."""
    lake = lake or work_dir(spark, "fhv_lake")
    fhv = read_table(spark, folder, "fhv_trips")
    write_periods(fhv.withColumn("file_month", file_month("source_file")), lake, ["file_month"])
    schema = T.StructType(fhv.schema.fields + [T.StructField("file_month", T.StringType())])
    landed = spark.read.schema(schema).parquet(lake)
    return landed.groupBy("source_file", "file_month").agg(F.count(F.lit(1)).alias("rows_landed"))


LAYOUTS = ["external", "plain", "partitioned", "partitioned_clustered"]


def build_fhv_layouts(spark: SparkSession, landed_path: str, base: str, prefix: str) -> dict[str, str]:
    """Register an external table over landed files and store three copies:
    plain, partitioned by pickup day, and partitioned by day with rows
    ordered by affiliated base.  Returns the table name of each layout."""
    names = {layout: f"{prefix}_{layout}" for layout in LAYOUTS}
    spark.catalog.createTable(names["external"], path=landed_path, source="parquet")
    trips = spark.table(names["external"])
    trips.write.mode("overwrite").format("parquet").option("path", f"{base}/plain").saveAsTable(names["plain"])
    by_day = day_partitioned(trips, "pickup_datetime")
    (by_partition(by_day, ["pickup_date"]).write.mode("overwrite").format("parquet")
     .option("path", f"{base}/partitioned")
     .partitionBy("pickup_date").saveAsTable(names["partitioned"]))
    (clustered(by_day, "pickup_date", "Affiliated_base_number", "pickup_datetime").write.mode("overwrite").format("parquet")
     .option("path", f"{base}/partitioned_clustered").partitionBy("pickup_date")
     .saveAsTable(names["partitioned_clustered"]))
    return names


def bases_on_layout(spark: SparkSession, table: str, start, end) -> DataFrame:
    """Distinct affiliated bases in a date range, pruning partitions when the table has them."""
    t = spark.table(table)
    return bases_in_range(t, start, end, "pickup_date" if "pickup_date" in t.columns else None)


def fhv_warehouse_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct affiliated bases on each stored layout of the for-hire trips."""
    prefix = table_name("fhv")
    names = build_fhv_layouts(spark, table_path(folder, "fhv_trips"), work_dir(spark, prefix), prefix)
    out = None
    for layout in LAYOUTS:
        stats = spark.table(names[layout]).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("Affiliated_base_number").alias("distinct_affiliated"))
        stats = stats.select(F.lit(layout).alias("layout"), "row_count", "distinct_affiliated")
        out = stats if out is None else out.unionByName(stats)
    return out


def trips_multi_key_layout(spark: SparkSession, folder: str, base: str | None = None, files: int = 64) -> DataFrame:
    """Store street-cab trips by day, and along a curve through both zones and the day.

    Returns how many of the ``files`` a filter on one value of each column
    reads on average in either layout.
    """
    base, keys = base or work_dir(spark, "cab_curve"), ["PULocationID", "DOLocationID", "pickup_date"]
    trips = day_partitioned(read_table(spark, folder, "cab_trips"), "pickup_datetime")
    trips.repartitionByRange(files, "pickup_date", "pickup_datetime").write.parquet(f"{base}/day")
    along_curve(trips, keys, files).write.parquet(f"{base}/curve")
    read = [files_read(spark, f"{base}/{layout}", keys).select(F.lit(layout).alias("layout"), "*") for layout in ("day", "curve")]
    return read[0].unionByName(read[1])


def fhvhv_csv_to_parquet(spark: SparkSession, folder: str, target: str | None = None, files: int = 12) -> DataFrame:
    """Read for-hire trips with the declared schema and rewrite them as twelve even files."""
    target = target or work_dir(spark, "fhvhv_parquet")
    trips = spark.read.schema(FHV_SCHEMA).parquet(table_path(folder, "fhv_trips"))
    write_even_files(trips, target, files)
    return spark.read.schema(FHV_SCHEMA).parquet(target)


# Reference SQL (DuckDB)

TRIPS_CSV_TO_LAKE_SQL = """
SELECT split_part(source_file, '_', 1) AS color, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month,
       pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, passenger_count, trip_distance,
       fare_amount, tip_amount, total_amount
FROM cab_trips WHERE split_part(source_file, '_', 1) IN ('green', 'yellow')
"""

CAB_LAKE_PERIOD_SCAN_SQL = f"""
SELECT * FROM ({TRIPS_CSV_TO_LAKE_SQL}) l WHERE color = 'green' AND file_month IN ('2019-01', '2019-02', '2019-03')
"""

TRIPS_LAKE_TO_WAREHOUSE_SQL = """
SELECT source_file, count(*) AS rows_loaded FROM cab_trips GROUP BY source_file
"""

FHV_CSV_TO_LAKE_SQL = """
SELECT source_file, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month, count(*) AS rows_landed
FROM fhv_trips GROUP BY 1, 2
"""

FHV_WAREHOUSE_LAYOUTS_SQL = """
SELECT l.layout, s.row_count, s.distinct_affiliated
FROM (VALUES ('external'), ('plain'), ('partitioned'), ('partitioned_clustered')) l(layout),
     (SELECT count(*) AS row_count, count(DISTINCT Affiliated_base_number) AS distinct_affiliated FROM fhv_trips) s
"""

FHVHV_CSV_TO_PARQUET_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, SR_Flag,
       Affiliated_base_number
FROM fhv_trips
"""
