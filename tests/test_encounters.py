"""Trips that meet in time, and bases active in date ranges."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from lakeshore.plans import encounters as E
from tests.conftest import assert_same_rows, duck, scale_dir


@pytest.mark.parametrize("job,sql", [(E.last_cab_before_ride, E.LAST_CAB_BEFORE_RIDE_SQL), (E.overlapping_rides, E.OVERLAPPING_RIDES_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, scale_dir(scale)), duck(scale_dir(scale)).execute(sql).fetchall())


def test_shareable_rides_match_a_nested_loop(spark):
    pick = random.Random(3)
    start, trips = dt.datetime(1969, 12, 31, 23), set()
    for _ in range(300):
        pickup = start + dt.timedelta(minutes=pick.randint(0, 120))
        trips.add((pick.choice("ab"), pickup, pickup + dt.timedelta(minutes=pick.choice([1, 2, 4, 8, 16, 31, 32, 33, 64])), 1, pick.randint(1, 2)))
    columns = "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int"
    found = E.shareable(spark.createDataFrame([*trips, *trips], columns)).collect()
    wanted = set()
    for a in trips:
        for b in trips:
            together = min(a[2], b[2]) - max(a[1], b[1])
            if (a[1], a[2], a[0]) < (b[1], b[2], b[0]) and a[3:] == b[3:] and 2 * together >= max(a[2] - a[1], b[2] - b[1]):
                wanted.add((*a[3:], *a[:3], *b[:3], together.total_seconds() / 60))
    assert len(found) == len(wanted) > 100 and {tuple(r) for r in found} == wanted
