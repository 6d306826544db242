"""Housing tables that can be read by name, one set per geographic level."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.dates import level_from_file_name
from lakeshore.plans.housing import KEY, PRICE_TO_RENT_SQL, dated, house_sales, lease_aggregate, ratio_of, sale_aggregate
from lakeshore.session import work_dir
from lakeshore.sinks.lake import by_partition
from lakeshore.sources.tables import read_table

#: Name endings of a level's sales, lease and ratio tables.
SALES, LEASES, RATIOS = "WideRealEstateTransactions_all", "WideRealEstateRents_all", "WideRealEstate"


def level_frames(sales: DataFrame, leases: DataFrame) -> dict[str, DataFrame]:
    """House private sales, leases and ratios with their ``level``; ratios use the level's own rows alone."""
    sales, leases = (dated(df).withColumn("level", level_from_file_name("source_file")) for df in (house_sales(sales), leases))
    keys = ["level", *KEY]
    rents, prices = lease_aggregate(leases.dropDuplicates(), keys), sale_aggregate(sales.dropDuplicates(), keys)
    return {SALES: sales, LEASES: leases, RATIOS: ratio_of(rents, prices, keys)}


def publish_level_tables(spark: SparkSession, sales: DataFrame, leases: DataFrame, target: str) -> list[str]:
    """Replace the named tables of all levels; return the names that now exist.

    Each kind of table is written once, in a folder per level, and every
    level's table stands on its own folder.  Tables of levels without rows
    are taken out of the catalog.
    """
    names = []
    for ending, rows in level_frames(sales, leases).items():
        folder = f"{target}/{ending}"
        (by_partition(rows, ["level"]).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("level").parquet(folder))
        schema = T.StructType([field for field in rows.schema if field.name != "level"])
        written = spark.read.schema(rows.schema).parquet(folder)
        # As many rows as there are geographic levels.
        levels = [row.level for row in written.select("level").distinct().orderBy("level").collect()]
        for table in spark.catalog.listTables(pattern=f"*{ending}".lower()):
            if table.tableType == "EXTERNAL":  # its files stay
                spark.sql(f"DROP TABLE `{table.name}`")
        for level in levels:
            spark.catalog.createTable(f"{level}{ending}", f"{folder}/level={level}", "parquet", schema)
            names.append(f"{level}{ending}")
    return names


def housing_tables_by_level(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the tables of every level and list rows, areas and dates of each, read by name."""
    names = publish_level_tables(spark, read_table(spark, folder, "housing_sales"),
                                 read_table(spark, folder, "housing_leases"), target or work_dir(spark, "level_tables"))
    none = spark.createDataFrame([], "table_name string, row_count bigint, areas bigint, first_date date, last_date date")
    return reduce(DataFrame.unionByName, (spark.table(f"`{name}`").agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.countDistinct("NISCode").alias("areas"),
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date")) for name in names), none)


# Reference SQL (DuckDB); every area code belongs to one level.
HOUSING_TABLES_BY_LEVEL_SQL = f"""
WITH level_rows AS (
  SELECT regexp_extract(source_file, '([^/]*)WideRealEstate', 1) || '{SALES}' AS table_name, NISCode, source_file
  FROM housing_sales WHERE ParcelNature = '200' AND TransactionType = 'VENTEIMMEUB'
  UNION ALL
  SELECT regexp_extract(source_file, '([^/]*)WideRealEstate', 1) || '{LEASES}', NISCode, source_file FROM housing_leases),
areas AS (SELECT DISTINCT NISCode, regexp_extract(source_file, '([^/]*)WideRealEstate', 1) AS level FROM housing_sales),
dated AS (
  SELECT table_name, NISCode, CAST(strptime(regexp_extract(source_file, '(\\d{{8}})\\.csv$', 1), '%Y%m%d') AS DATE) AS Date
  FROM level_rows
  UNION ALL
  SELECT level || '{RATIOS}', NISCode, Date FROM ({PRICE_TO_RENT_SQL}) r JOIN areas USING (NISCode))
SELECT table_name, count(*) AS row_count, count(DISTINCT NISCode) AS areas, min(Date) AS first_date, max(Date) AS last_date
FROM dated GROUP BY table_name
"""
