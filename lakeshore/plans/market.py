"""Housing-market questions beyond the ratio table: where and when buying pays, and holes in the series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.arith import safe_ratio
from lakeshore.functions.dates import date_from_file_name, level_from_file_name
from lakeshore.plans.housing import PRICE_TO_RENT_SQL, house_sales, ratio_frame
from lakeshore.sources.tables import read_tables

AREA = ["level", "Date", "NISCode"]


def placed(rows: DataFrame) -> DataFrame:
    """Distinct rows with the level and quarter of their file."""
    return rows.dropDuplicates().select("*", level_from_file_name("source_file").alias("level"),
                                        date_from_file_name("source_file").alias("Date"))


def buy_or_rent_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Areas of each level and quarter ranked by price-to-rent ratio, cheapest to buy first.

    A window holds the areas of one level and quarter, which geography bounds.
    """
    sales, leases = read_tables(spark, folder, "housing_sales", "housing_leases")
    prices = placed(house_sales(sales)).groupBy(*AREA).agg(F.avg("PriceP50").alias("price"))
    rents = placed(leases).groupBy(*AREA).agg(F.avg("RentP50").alias("rent"))
    ratios = prices.join(rents, AREA).select(*AREA, safe_ratio("price", "rent").alias("PriceToRentRatio"))
    quarter = Window.partitionBy("level", "Date")
    return ratios.where("PriceToRentRatio is not null").select(
        "level", "Date", "NISCode", "PriceToRentRatio", (F.col("PriceToRentRatio") / 12).alias("years_of_rent"),
        F.rank().over(quarter.orderBy("PriceToRentRatio")).cast("long").alias("rank"), F.count("*").over(quarter).alias("areas"))


def housing_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of quarters without a median price or rent inside an area's series."""
    sales, leases = read_tables(spark, folder, "housing_sales", "housing_leases")
    figures = (house_sales(sales).where("PriceP50 is not null").select(F.lit("transactions").alias("action"), "NISCode", "source_file")
               .unionByName(leases.where("RentP50 is not null").select(F.lit("leases").alias("action"), "NISCode", "source_file")))
    date = date_from_file_name("source_file")
    quarters = figures.select("action", "NISCode", (4 * F.year(date) + F.quarter(date)).alias("quarter")).distinct()
    before = F.lag("quarter").over(Window.partitionBy("action", "NISCode").orderBy("quarter"))

    def quarter_end(number):
        year = F.floor((number - 1) / 4).cast("int")
        return F.last_day(F.make_date(year, ((number - 4 * year) * 3).cast("int"), F.lit(1)))

    return quarters.withColumn("before", before).where("quarter - before > 1").select(
        "action", "NISCode", quarter_end(F.col("before") + 1).alias("first_missing"),
        quarter_end(F.col("quarter") - 1).alias("last_missing"), (F.col("quarter") - F.col("before") - 1).cast("long").alias("quarters"))


def buy_or_rent_hindsight(spark: SparkSession, folder: str) -> DataFrame:
    """For every area and holding period, what buying and selling later gained over renting.

    A quarter without a known rent costs the last known one.  Rents are summed
    up once per area, so that a period's rent is the difference of two sums.
    Windows and pairs stay within an area's quarters, which the calendar bounds.
    """
    quarter = 4 * F.year("Date") + F.quarter("Date")
    series = Window.partitionBy("NISCode").orderBy("Date")
    rows = ratio_frame(*read_tables(spark, folder, "housing_sales", "housing_leases")).select(
        "NISCode", "Date", F.col("PriceP50").alias("price"), quarter.alias("quarter"),
        F.last(F.when(F.col("RentP50") != 0, F.col("RentP50")), ignorenulls=True).over(series).alias("rent"))
    since = (F.col("quarter") - F.lag("quarter").over(series)) * 3 * F.lag("rent").over(series)
    rows = rows.withColumn("due", since).withColumn("rents", F.coalesce(F.sum("due").over(series), F.lit(0.0)))
    rows = rows.where("price is not null").select("NISCode", "Date", "price", "quarter", "rent", "rents")
    bought = rows.where("rent is not null").toDF("NISCode", "bought", "price_bought", "from", "rent", "rents_before")
    sold = rows.drop("rent").toDF("NISCode", "sold", "price_sold", "to", "rents_until")
    change, paid = F.col("price_sold") - F.col("price_bought"), F.col("rents_until") - F.col("rents_before")
    return bought.join(sold, "NISCode").where("bought < sold").select(
        "NISCode", "bought", "sold", (F.col("to") - F.col("from")).cast("long").alias("quarters"),
        change.alias("price_change"), paid.alias("rent_paid"), (change + paid).alias("buying_gain"))


# Reference SQL (DuckDB)

BUY_OR_RENT_RANKING_SQL = r"""
WITH s AS (SELECT DISTINCT * FROM housing_sales WHERE ParcelNature = '200' AND TransactionType = 'VENTEIMMEUB'),
     l AS (SELECT DISTINCT * FROM housing_leases),
     p AS (SELECT regexp_extract(source_file, '^(.*)WideRealEstate', 1) AS level, NISCode,
                  CAST(strptime(regexp_extract(source_file, '(\d{8})\.csv$', 1), '%Y%m%d') AS DATE) AS Date, avg(PriceP50) AS price
           FROM s GROUP BY ALL),
     r AS (SELECT regexp_extract(source_file, '^(.*)WideRealEstate', 1) AS level, NISCode,
                  CAST(strptime(regexp_extract(source_file, '(\d{8})\.csv$', 1), '%Y%m%d') AS DATE) AS Date, avg(RentP50) AS rent
           FROM l GROUP BY ALL),
     x AS (SELECT level, Date, NISCode, price / NULLIF(rent, 0) AS ratio FROM p JOIN r USING (level, Date, NISCode))
SELECT level, Date, NISCode, ratio, ratio / 12, rank() OVER (PARTITION BY level, Date ORDER BY ratio),
       count(*) OVER (PARTITION BY level, Date) FROM x WHERE ratio IS NOT NULL
"""

HOUSING_SERIES_GAPS_SQL = r"""
WITH f AS (SELECT 'transactions' AS action, NISCode, source_file FROM housing_sales
           WHERE ParcelNature = '200' AND TransactionType = 'VENTEIMMEUB' AND PriceP50 IS NOT NULL
           UNION SELECT 'leases', NISCode, source_file FROM housing_leases WHERE RentP50 IS NOT NULL),
     d AS (SELECT DISTINCT action, NISCode,
                  CAST(strptime(regexp_extract(source_file, '(\d{8})\.csv$', 1), '%Y%m%d') AS DATE) AS Date FROM f),
     n AS (SELECT *, lead(Date) OVER (PARTITION BY action, NISCode ORDER BY Date) AS next FROM d)
SELECT action, NISCode, last_day(Date + INTERVAL 3 MONTH) AS first_missing, last_day(next - INTERVAL 3 MONTH) AS last_missing,
       datediff('quarter', Date, next) - 1 AS quarters
FROM n WHERE datediff('quarter', Date, next) > 1
"""

BUY_OR_RENT_HINDSIGHT_SQL = f"""
WITH r AS (SELECT NISCode AS a, Date AS d, PriceP50 AS price, NULLIF(RentP50, 0) AS rent FROM ({PRICE_TO_RENT_SQL.strip().rstrip(";")})),
     k AS (SELECT b.a, b.d AS bought, s.d AS sold, s.price - b.price AS change FROM r b JOIN r s ON b.a = s.a AND b.d < s.d
           WHERE b.price IS NOT NULL AND s.price IS NOT NULL),
     q AS (SELECT DISTINCT last_day(CAST(t AS DATE)) AS d
           FROM (SELECT unnest(generate_series((SELECT date_trunc('quarter', min(d)) FROM r) + INTERVAL 2 MONTH,
                                               (SELECT max(d) FROM r), INTERVAL 3 MONTH)) AS t)),
     m AS (SELECT p.a, q.d, (SELECT arg_max(rent, r.d) FROM r WHERE r.a = p.a AND r.d <= q.d AND rent IS NOT NULL) AS rent
           FROM (SELECT DISTINCT a FROM r) p, q),
     x AS (SELECT k.a, bought, sold, any_value(change) AS change, count(*) AS quarters, 3 * sum(m.rent) AS paid,
                  arg_min(m.d, m.d) FILTER (m.rent IS NOT NULL) AS known
           FROM k JOIN m ON m.a = k.a AND m.d >= bought AND m.d < sold GROUP BY ALL)
SELECT a, bought, sold, quarters, change, paid, change + paid FROM x WHERE known = bought
"""
