"""Price-to-rent ratios per area and quarter, and the figures built on them.

Inputs are the loaded housing tables: ``housing_sales`` (one row per area,
quarter, transaction type and parcel nature) and ``housing_leases`` (one
row per area, quarter, registration, lessor and taker type).  Each row
names its delivery file in ``source_file``
(``{Level}WideRealEstate{Transactions|Rents}_{YYYYMMDD}.csv``), which
gives the quarter-end date and the geographic level.

The ratio step deduplicates whole rows (files loaded twice), keeps house
(``ParcelNature = '200'``) private sales (``TransactionType =
'VENTEIMMEUB'``), aggregates each side per (NISCode, Date) with map-side
partial aggregation, joins the two aggregates and divides.  The ratio is
months of rent: 60 means five years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.arith import growth, safe_ratio
from lakeshore.functions.dates import date_from_file_name, level_from_file_name
from lakeshore.session import work_dir
from lakeshore.sinks.lake import by_partition
from lakeshore.sources.tables import read_table

HOUSE = "200"
PRIVATE_SALE = "VENTEIMMEUB"
KEY = ["NISCode", "Date"]
RATIO_SCHEMA = T.StructType([
    T.StructField("NISCode", T.StringType()), T.StructField("Date", T.DateType()),
    T.StructField("RentP50", T.DoubleType()), T.StructField("RentsNumber", T.DoubleType()),
    T.StructField("NameFre", T.StringType()), T.StructField("PriceP50", T.DoubleType()),
    T.StructField("ParcelsNumber", T.DoubleType()), T.StructField("NameDut", T.StringType()),
    T.StructField("NameGer", T.StringType()), T.StructField("PriceToRentRatio", T.DoubleType()),
    T.StructField("level", T.StringType()),
])
RATIO_COLUMNS = ["NISCode", "Date", "RentP50", "RentsNumber", "NameFre",
                 "PriceP50", "ParcelsNumber", "NameDut", "NameGer", "PriceToRentRatio"]


def house_sales(sales: DataFrame, nature: str = HOUSE, transaction: str = PRIVATE_SALE) -> DataFrame:
    """Sales rows of one parcel nature and transaction type, compared as exact text."""
    return sales.where((F.col("ParcelNature") == F.lit(nature)) & (F.col("TransactionType") == F.lit(transaction)))


def dated(df: DataFrame) -> DataFrame:
    """Add ``Date`` from the file name unless the table already carries it."""
    return df if "Date" in df.columns else df.withColumn("Date", date_from_file_name("source_file"))


def lease_aggregate(leases: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Per (NISCode, Date) or other keys: unweighted mean of RentP50, summed RentsNumber, smallest NameFre."""
    return dated(leases).groupBy(*keys).agg(
        F.avg("RentP50").alias("RentP50"),
        F.sum("RentsNumber").alias("RentsNumber"),
        F.min("NameFre").alias("NameFre"))


def sale_aggregate(sales: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Per (NISCode, Date) or other keys: mean PriceP50, summed ParcelsNumber, smallest NameDut and NameGer,
    and the area's geographic level."""
    s = dated(sales)
    level = F.col("level") if "level" in s.columns else level_from_file_name("source_file")
    return s.groupBy(*keys).agg(
        F.avg("PriceP50").alias("PriceP50"),
        F.sum("ParcelsNumber").alias("ParcelsNumber"),
        F.min("NameDut").alias("NameDut"),
        F.min("NameGer").alias("NameGer"),
        *([] if "level" in keys else [F.min(level).alias("level")]))


def ratio_of(rents: DataFrame, prices: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Join the two aggregates and divide price by rent."""
    return rents.join(prices, keys, "inner").select(
        *RATIO_COLUMNS[:-1], safe_ratio("PriceP50", "RentP50").alias("PriceToRentRatio"), "level")


def ratio_frame(sales: DataFrame, leases: DataFrame, areas: list[str] | None = None) -> DataFrame:
    """The price-to-rent rows with the area's level, unordered.

    Whole-row deduplication comes first (after the row filters, which
    commute with it); each side then aggregates on (NISCode, Date) and the
    two aggregates, one row per area and quarter, are inner-joined.
    """
    if areas is not None:
        wanted = [str(a) for a in areas]
        sales = sales.where(F.col("NISCode").isin(wanted))
        leases = leases.where(F.col("NISCode").isin(wanted))
    rents = lease_aggregate(leases.dropDuplicates())
    prices = sale_aggregate(house_sales(sales).dropDuplicates())
    return ratio_of(rents, prices)


def price_to_rent_rows(sales: DataFrame, leases: DataFrame, areas: list[str] | None = None) -> DataFrame:
    """The price-to-rent table: ten columns ordered by NISCode, then Date."""
    return ratio_frame(sales, leases, areas).select(*RATIO_COLUMNS).orderBy(*KEY)


def publish_by_level(ratios: DataFrame, target: str) -> None:
    """Replace the whole set of output tables, one per geographic level."""
    (by_partition(ratios, ["level"]).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("level").parquet(target))


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The published ratio tables of every level, ordered by NISCode, then Date."""
    return spark.read.schema(RATIO_SCHEMA).parquet(target).select(*RATIO_COLUMNS).orderBy(*KEY)


def price_to_rent(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Flagship: price-to-rent ratio per area and quarter, published per level and read back."""
    ratios = ratio_frame(read_table(spark, folder, "housing_sales"), read_table(spark, folder, "housing_leases"))
    target = target or work_dir(spark, "price_to_rent")
    publish_by_level(ratios, target)
    return read_published(spark, target)


def price_rent_trend(spark: SparkSession, folder: str, areas: list[str] | None = None) -> DataFrame:
    """Dashboard series: rent, price and ratio by quarter for chosen areas (default all)."""
    ratios = ratio_frame(read_table(spark, folder, "housing_sales"),
                         read_table(spark, folder, "housing_leases"), areas)
    return ratios.select("NISCode", "Date", "RentP50", "PriceP50", "PriceToRentRatio").orderBy(*KEY)


def ratio_extremes(spark: SparkSession, folder: str, areas: list[str] | None = None) -> DataFrame:
    """Lowest and highest ratio per chosen area, plus a total row with NISCode null."""
    ratios = ratio_frame(read_table(spark, folder, "housing_sales"),
                         read_table(spark, folder, "housing_leases"), areas)
    return (ratios.rollup("NISCode")
            .agg(F.min("PriceToRentRatio").alias("min_ratio"), F.max("PriceToRentRatio").alias("max_ratio"))
            .select("NISCode", "min_ratio", "max_ratio")
            .orderBy(F.col("NISCode").asc_nulls_last()))


def ratio_by_level_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of ratios across areas for each level and quarter.

    The exact median gathers one ratio per area of a level and quarter,
    which the geography bounds.
    """
    ratios = ratio_frame(read_table(spark, folder, "housing_sales"), read_table(spark, folder, "housing_leases"))
    return (ratios.groupBy("level", "Date")
            .agg(F.count(F.lit(1)).alias("areas"),
                 F.min("PriceToRentRatio").alias("min_ratio"),
                 F.percentile("PriceToRentRatio", 0.5).alias("median_ratio"),
                 F.max("PriceToRentRatio").alias("max_ratio")))


def year_over_year(ratios: DataFrame) -> DataFrame:
    """Change of rent, price and ratio against the same quarter one year earlier.

    A window per area over a month index, whose frame holds exactly the row
    twelve months back: one shuffle by area instead of a self-join, and an
    area holds one row per quarter, so no window partition grows with the
    data volume.
    """
    month = F.year("Date") * 12 + F.month("Date")
    year_back = Window.partitionBy("NISCode").orderBy(month).rangeBetween(-12, -12)
    earlier = ratios.select(
        "NISCode", "Date", "RentP50", "PriceP50", "PriceToRentRatio",
        F.count(F.lit(1)).over(year_back).alias("earlier_rows"),
        F.first("RentP50").over(year_back).alias("prev_rent"),
        F.first("PriceP50").over(year_back).alias("prev_price"),
        F.first("PriceToRentRatio").over(year_back).alias("prev_ratio"))
    return earlier.where(F.col("earlier_rows") > 0).select(
        "NISCode", "Date",
        growth("RentP50", "prev_rent").alias("rent_growth"),
        growth("PriceP50", "prev_price").alias("price_growth"),
        (F.col("PriceToRentRatio") - F.col("prev_ratio")).alias("ratio_change"))


def price_to_rent_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of rent, price and ratio per area and quarter."""
    ratios = ratio_frame(read_table(spark, folder, "housing_sales"), read_table(spark, folder, "housing_leases"))
    return year_over_year(ratios)


# Reference SQL (DuckDB) for the price-to-rent table over views named like the tables.
PRICE_TO_RENT_SQL = r"""
WITH s AS (SELECT DISTINCT * FROM housing_sales
           WHERE ParcelNature = '200' AND TransactionType = 'VENTEIMMEUB'),
     l AS (SELECT DISTINCT * FROM housing_leases),
     sd AS (SELECT *, CAST(strptime(regexp_extract(source_file, '(\d{8})\.csv$', 1), '%Y%m%d') AS DATE) AS Date FROM s),
     ld AS (SELECT *, CAST(strptime(regexp_extract(source_file, '(\d{8})\.csv$', 1), '%Y%m%d') AS DATE) AS Date FROM l),
     la AS (SELECT NISCode, Date, avg(RentP50) AS RentP50, sum(RentsNumber) AS RentsNumber, min(NameFre) AS NameFre
            FROM ld GROUP BY NISCode, Date),
     sa AS (SELECT NISCode, Date, avg(PriceP50) AS PriceP50, sum(ParcelsNumber) AS ParcelsNumber,
                   min(NameDut) AS NameDut, min(NameGer) AS NameGer
            FROM sd GROUP BY NISCode, Date)
SELECT la.NISCode, la.Date, RentP50, RentsNumber, NameFre, PriceP50, ParcelsNumber, NameDut, NameGer,
       PriceP50 / NULLIF(RentP50, 0) AS PriceToRentRatio
FROM la JOIN sa ON la.NISCode = sa.NISCode AND la.Date = sa.Date
ORDER BY la.NISCode, la.Date
"""

PRICE_RENT_TREND_SQL = f"""
SELECT NISCode, Date, RentP50, PriceP50, PriceToRentRatio FROM ({PRICE_TO_RENT_SQL}) r ORDER BY NISCode, Date
"""

RATIO_EXTREMES_SQL = f"""
SELECT NISCode, min(PriceToRentRatio) AS min_ratio, max(PriceToRentRatio) AS max_ratio
FROM ({PRICE_TO_RENT_SQL}) r GROUP BY ROLLUP (NISCode)
"""

RATIO_BY_LEVEL_QUARTER_SQL = f"""
WITH lv AS (SELECT NISCode, CAST(strptime(regexp_extract(source_file, '(\\d{{8}})\\.csv$', 1), '%Y%m%d') AS DATE) AS Date,
                   min(regexp_extract(source_file, '^(.*)WideRealEstate', 1)) AS level
            FROM housing_sales WHERE ParcelNature = '200' AND TransactionType = 'VENTEIMMEUB'
            GROUP BY 1, 2)
SELECT level, Date, count(*) AS areas, min(PriceToRentRatio) AS min_ratio,
       quantile_cont(PriceToRentRatio, 0.5) AS median_ratio, max(PriceToRentRatio) AS max_ratio
FROM ({PRICE_TO_RENT_SQL}) r JOIN lv USING (NISCode, Date)
GROUP BY level, Date
"""

PRICE_TO_RENT_YOY_SQL = f"""
WITH r AS ({PRICE_TO_RENT_SQL})
SELECT a.NISCode, a.Date,
       a.RentP50 / NULLIF(b.RentP50, 0) - 1 AS rent_growth,
       a.PriceP50 / NULLIF(b.PriceP50, 0) - 1 AS price_growth,
       a.PriceToRentRatio - b.PriceToRentRatio AS ratio_change
FROM r a JOIN r b ON a.NISCode = b.NISCode AND b.Date = CAST(a.Date - INTERVAL 1 YEAR AS DATE)
"""
