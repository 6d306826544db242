"""Per-area trend forecasts of the quarterly housing figures.

Each area's quarterly median rent and price-to-rent ratio get an
ordinary least-squares line over the quarter index.  Where its slope is
over four standard errors from zero, the forecast is that line one quarter
after the area's last quarter; elsewhere the quarters show no trend and the
forecast is their mean.  The fit needs only six sums per series, so it is
one grouped aggregation with map-side partial sums, however long the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.housing import PRICE_TO_RENT_SQL, ratio_frame
from lakeshore.sources.tables import read_table

#: Standard errors that a slope must exceed to count as a trend.  Among many areas
#: some exceed two by chance; forecasts of past quarters were worse with those.
CLEAR_SLOPE = 4


def quarter_index(date) -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return F.year(d) * 4 + F.quarter(d)


def _sums(value: str, t: Column, prefix: str) -> list[Column]:
    y = F.col(value)
    present = y.isNotNull()
    tt = F.when(present, t.cast("double"))
    return [F.count(y).alias(f"{prefix}_n"), F.sum(tt).alias(f"{prefix}_st"), F.sum(y).alias(f"{prefix}_sy"),
            F.sum(tt * tt).alias(f"{prefix}_stt"), F.sum(tt * y).alias(f"{prefix}_sty"), F.sum(y * y).alias(f"{prefix}_syy")]


def _line_at(prefix: str, t_next: Column) -> Column:
    n, st, sy = F.col(f"{prefix}_n"), F.col(f"{prefix}_st"), F.col(f"{prefix}_sy")
    stt, sty = F.col(f"{prefix}_stt"), F.col(f"{prefix}_sty")
    denominator = n * stt - st * st
    together, spread = n * sty - st * sy, n * F.col(f"{prefix}_syy") - sy * sy
    # The squared slope against its squared standard error, without divisions.
    trend = (denominator != 0) & (together * together * (n - 2) > CLEAR_SLOPE ** 2 * (denominator * spread - together * together))
    slope = F.when((n >= 3) & trend, together / denominator).otherwise(F.lit(0.0))
    intercept = (sy - slope * st) / n
    return F.when(n > 0, intercept + slope * t_next)


def trend_forecast(ratios: DataFrame) -> DataFrame:
    """Next-quarter rent and ratio per area from a linear trend over its history."""
    t = quarter_index("Date")
    fits = ratios.groupBy("NISCode").agg(
        F.max("Date").alias("last_date"), F.count(F.lit(1)).alias("quarters"),
        *_sums("RentP50", t, "rent"), *_sums("PriceToRentRatio", t, "ratio"))
    t_next = quarter_index("last_date") + 1
    return fits.select(
        "NISCode", "last_date",
        F.last_day(F.add_months("last_date", 3)).alias("forecast_date"),
        "quarters",
        _line_at("rent", t_next).alias("rent_forecast"),
        _line_at("ratio", t_next).alias("ratio_forecast"))


def rent_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next quarter's median rent and price-to-rent ratio per area."""
    ratios = ratio_frame(read_table(spark, folder, "housing_sales"), read_table(spark, folder, "housing_leases"))
    return trend_forecast(ratios)


# Reference SQL (DuckDB) for the forecasts, with DuckDB's regression aggregates.
RENT_FORECAST_SQL = """
WITH q AS (SELECT *, year(Date) * 4 + quarter(Date) AS t FROM ({price_to_rent}) r)
SELECT NISCode, max(Date) AS last_date, CAST(last_day(max(Date) + INTERVAL 3 MONTH) AS DATE) AS forecast_date,
       count(*) AS quarters,
       CASE WHEN count(RentP50) = 0 THEN NULL
            WHEN count(RentP50) < 3 OR NOT coalesce(regr_r2(RentP50, t) * (count(RentP50) - 2) > 16 * (1 - regr_r2(RentP50, t)), false)
            THEN avg(RentP50)
            ELSE regr_intercept(RentP50, t) + regr_slope(RentP50, t) * (max(t) + 1) END AS rent_forecast,
       CASE WHEN count(PriceToRentRatio) = 0 THEN NULL
            WHEN count(PriceToRentRatio) < 3 OR NOT coalesce(regr_r2(PriceToRentRatio, t) * (count(PriceToRentRatio) - 2) > 16 * (1 - regr_r2(PriceToRentRatio, t)), false)
            THEN avg(PriceToRentRatio)
            ELSE regr_intercept(PriceToRentRatio, t) + regr_slope(PriceToRentRatio, t) * (max(t) + 1) END
         AS ratio_forecast
FROM q GROUP BY NISCode
""".format(price_to_rent=PRICE_TO_RENT_SQL)
