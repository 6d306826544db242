"""Trend forecasts against a per-area least-squares fit in numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.plans import forecast, housing
from lakeshore.sources.tables import read_table
from tests.conftest import duck, scale_dir


def _expected(rows):
    by_area: dict[str, list] = {}
    for code, date, rent, ratio in rows:
        by_area.setdefault(code, []).append((date, rent, ratio))

    def line(points, t_next):
        pts = [(t, y) for t, y in points if y is not None]
        if not pts:
            return None
        ts = np.array([p[0] for p in pts], dtype=float)
        ys = np.array([p[1] for p in pts], dtype=float)
        if len(pts) < 3 or np.ptp(ts) == 0:
            return float(ys.mean())
        slope, intercept = np.polyfit(ts, ys, 1)
        error = np.sqrt(((ys - intercept - slope * ts) ** 2).sum() / (len(pts) - 2) / ((ts - ts.mean()) ** 2).sum())
        if abs(slope) <= forecast.CLEAR_SLOPE * error:
            return float(ys.mean())
        return float(intercept + slope * t_next)

    out = {}
    for code, items in by_area.items():
        last = max(d for d, _, _ in items)
        t_next = last.year * 4 + (last.month - 1) // 3 + 1 + 1
        tq = [(d.year * 4 + (d.month - 1) // 3 + 1, r, q) for d, r, q in items]
        out[code] = (last, line([(t, r) for t, r, _ in tq], t_next), line([(t, q) for t, _, q in tq], t_next))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_numpy_fit(spark, scale):
    folder = scale_dir(scale)
    rows = duck(folder).execute(
        f"SELECT NISCode, Date, RentP50, PriceToRentRatio FROM ({housing.PRICE_TO_RENT_SQL}) r").fetchall()
    want = _expected(rows)
    got = {r.NISCode: r for r in forecast.rent_forecast(spark, folder).collect()}
    assert got.keys() == want.keys()
    for code, (last, rent, ratio) in want.items():
        r = got[code]
        assert r.last_date == last
        for a, b in ((r.rent_forecast, rent), (r.ratio_forecast, ratio)):
            assert (a is None) == (b is None)
            if a is not None:
                assert abs(a - b) <= 1e-6 * max(1.0, abs(b)), (code, a, b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    folder = scale_dir(scale)
    got = forecast.rent_forecast(spark, folder).collect()
    want = duck(folder).execute(forecast.RENT_FORECAST_SQL).fetchall()
    by_code = {w[0]: w for w in want}
    assert len(got) == len(want)
    for r in got:
        w = by_code[r.NISCode]
        assert (r.last_date, r.forecast_date, r.quarters) == (w[1], w[2], w[3])
        for a, b in ((r.rent_forecast, w[4]), (r.ratio_forecast, w[5])):
            assert (a is None) == (b is None)
            if a is not None:
                assert abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_straight_line_is_extended(spark):
    # Made-up quarterly figures on an exact line: rent +10 per quarter; the ratio has too few quarters to show a trend.
    rows = [("00001", dt.date(2020, 3, 31), 100.0, 50.0), ("00001", dt.date(2020, 6, 30), 110.0, 49.0),
            ("00001", dt.date(2020, 9, 30), 120.0, None), ("00002", dt.date(2021, 12, 31), 90.0, 70.0)]
    df = spark.createDataFrame(rows, "NISCode string, Date date, RentP50 double, PriceToRentRatio double")
    got = {r.NISCode: r for r in forecast.trend_forecast(df).collect()}
    assert got["00001"].forecast_date == dt.date(2020, 12, 31)
    assert abs(got["00001"].rent_forecast - 130.0) < 1e-6 and abs(got["00001"].ratio_forecast - 49.5) < 1e-9
    assert got["00002"].forecast_date == dt.date(2022, 3, 31) and got["00002"].rent_forecast == 90.0


def test_held_out_quarter(spark):
    """On each area's last quarter the forecast beats the last value, and the few trends
    kept cost next to nothing against the area's mean: these rents show hardly any trend."""
    folder = scale_dir("sf0.1")
    ratios = housing.ratio_frame(read_table(spark, folder, "housing_sales"), read_table(spark, folder, "housing_leases"))
    ratios = ratios.where("RentP50 is not null").select("NISCode", "Date", "RentP50", "PriceToRentRatio").cache()
    last = ratios.groupBy("NISCode").agg(F.max("Date").alias("last"), F.max_by("RentP50", "Date").alias("actual"))
    past = ratios.join(last, "NISCode").where("Date < last").select(ratios.columns)
    plain = past.groupBy("NISCode").agg(F.avg("RentP50").alias("mean"), F.max_by("RentP50", "Date").alias("previous"))
    errors = (forecast.trend_forecast(past).join(plain, "NISCode").join(last, "NISCode")
              .agg(*(F.avg(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in ("rent_forecast", "mean", "previous")))).first()
    assert errors.rent_forecast < errors.previous
    assert errors.rent_forecast <= 1.02 * errors.mean
