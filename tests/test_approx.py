"""Approximate counts and quantiles within their stated error bounds."""

from __future__ import annotations

import bisect
import datetime as dt

import pytest

from lakeshore.plans import trips
from tests.conftest import duck, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_bases_estimates(spark, scale):
    folder = scale_dir(scale)
    exact = dict(duck(folder).execute(
        "SELECT strftime(pickup_datetime, '%Y-%m'), count(DISTINCT Affiliated_base_number) FROM fhv_trips GROUP BY 1"
    ).fetchall())
    got = {r.month: r.approx_bases for r in trips.approx_distinct_bases(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        if n <= 100:
            assert got[month] == n, month
        else:
            assert abs(got[month] - n) <= 0.05 * n, month


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_rank_error(spark, scale):
    folder = scale_dir(scale)
    rows = duck(folder).execute(
        "SELECT strftime(pickup_datetime, '%Y-%m'), epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) "
        "FROM fhv_trips WHERE dropoff_datetime IS NOT NULL").fetchall()
    by_month: dict[str, list[float]] = {}
    for month, us in rows:
        by_month.setdefault(month, []).append(us / 60_000_000)
    for values in by_month.values():
        values.sort()
    got = trips.approx_trip_duration_quantiles(spark, folder).collect()
    assert {r.month for r in got} == by_month.keys()
    for r in got:
        values = by_month[r.month]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = bisect.bisect_left(values, v - 1e-9) / n
            hi = bisect.bisect_right(values, v + 1e-9) / n
            assert lo - 0.01 <= q <= hi + 0.01, (r.month, q, v)


def test_empty_text_is_a_distinct_base(spark, tmp_path):
    rows = [(dt.datetime(2019, 1, 1), base) for base in ("a", "", None, "a")]
    spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, Affiliated_base_number string").write.parquet(f"{tmp_path}/fhv_trips.parquet")
    assert trips.approx_distinct_bases(spark, str(tmp_path)).first().approx_bases == 2
