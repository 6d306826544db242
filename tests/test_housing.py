"""Price-to-rent and the figures built on it, against reference SQL and
hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshore.plans import housing as H
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = [
    (H.price_to_rent, H.PRICE_TO_RENT_SQL),
    (H.price_rent_trend, H.PRICE_RENT_TREND_SQL),
    (H.ratio_extremes, H.RATIO_EXTREMES_SQL),
    (H.ratio_by_level_quarter, H.RATIO_BY_LEVEL_QUARTER_SQL),
    (H.price_to_rent_yoy, H.PRICE_TO_RENT_YOY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = scale_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).fetchall())


def test_price_to_rent_is_ordered(spark, sf001):
    keys = [(r.NISCode, r.Date) for r in H.price_to_rent(spark, sf001).collect()]
    assert keys == sorted(keys)


SALES_COLS = ["NISCode", "NameFre", "NameDut", "NameGer", "TransactionType", "ParcelNature",
              "ParcelsNumber", "PriceP50", "source_file"]
LEASE_COLS = ["NISCode", "NameFre", "NameDut", "NameGer", "RentsNumber", "RentP50", "source_file"]


def test_hand_computed_ratios(spark):
    # Made-up areas and prices, small enough to compute the ratios by hand.
    f_s = "MunicipalityWideRealEstateTransactions_20200331.csv"
    f_l = "MunicipalityWideRealEstateRents_20200331.csv"
    sales = spark.createDataFrame([
        ("01001", "a", "b", "c", "VENTEIMMEUB", "200", 2.0, 200000.0, f_s),
        ("01001", "a", "b", "c", "VENTEIMMEUB", "200", 6.0, 280000.0, f_s),
        ("01002", "a", "b", None, "VENTEIMMEUB", "200", 1.0, 100000.0, f_s),
        ("01004", "a", "b", "c", "VENTEIMMEUB", "100", 1.0, 100000.0, f_s),
        ("01004", "a", "b", "c", "VENTEIMMEUB", " 200", 1.0, 100000.0, f_s),
    ], SALES_COLS)
    leases = spark.createDataFrame([
        ("01001", "x", "b", "c", 10.0, 600.0, f_l),
        ("01001", "x", "b", "c", 10.0, 600.0, f_l),
        ("01001", "x", "b", "c", 30.0, 1000.0, f_l),
        ("01002", "x", "b", "c", 5.0, 0.0, f_l),
        ("01003", "x", "b", "c", 4.0, 700.0, f_l),
        ("01004", "x", "b", "c", 1.0, 500.0, f_l),
    ], LEASE_COLS)
    rows = H.price_to_rent_rows(sales, leases).collect()
    assert [r.NISCode for r in rows] == ["01001", "01002"]
    first, second = rows
    assert first.Date == dt.date(2020, 3, 31)
    assert first.RentP50 == 800.0 and first.RentsNumber == 40.0
    assert first.PriceP50 == 240000.0 and first.ParcelsNumber == 8.0
    assert first.PriceToRentRatio == 300.0
    assert second.PriceToRentRatio is None and second.NameGer is None
