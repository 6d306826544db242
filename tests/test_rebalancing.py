"""Daily plans of empty drives: balanced, and with no cheaper plan."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from lakeshore.plans.graph import fastest_zone_route
from lakeshore.plans.rebalancing import UNKNOWN_MINUTES, cheapest_drives, daily_surplus, fleet_rebalancing_plan
from tests.conftest import duck, scale_dir


def can_be_cheaper(minutes: np.ndarray, drives: np.ndarray) -> bool:
    """Whether a round of new and taken-back drives would save time."""
    cost = np.where(drives.T > 0, -minutes.T, minutes)
    for via in range(len(cost)):
        cost = np.minimum(cost, cost[:, via, None] + cost[None, via])
    return bool((np.diag(cost) < -1e-6).any())


@pytest.mark.parametrize("seed", range(20))
def test_drives_balance_zones_with_the_least_minutes(seed):
    rng = np.random.default_rng(seed)
    minutes = rng.integers(1, 40, (9, 9)).astype(float)
    np.fill_diagonal(minutes, np.inf)
    surplus = rng.integers(-5, 6, 9)
    surplus[0] -= surplus.sum()
    drives = cheapest_drives(minutes, surplus)
    assert (drives >= 0).all() and (drives.sum(axis=1) - drives.sum(axis=0) == surplus).all()
    assert not can_be_cheaper(minutes, drives)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_plan_of_every_date(spark, scale):
    folder = scale_dir(scale)
    known = {(r.PULocationID, r.DOLocationID): r.minutes for r in fastest_zone_route(spark, folder).collect()}
    plans = defaultdict(list)
    for row in fleet_rebalancing_plan(spark, folder).collect():
        assert row.vehicles > 0 and row.minutes == known.get((row.from_zone, row.to_zone), UNKNOWN_MINUTES)
        plans[row.pickup_date].append(row)
    wanted = defaultdict(dict)
    for date, zone, surplus in duck(folder).execute("""
            WITH t AS (SELECT DISTINCT * FROM fhv_timed_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
                       AND dropoff_datetime > pickup_datetime),
                 m AS (SELECT CAST(pickup_datetime AS DATE) AS d, DOLocationID AS z, 1 AS n FROM t
                       UNION ALL SELECT CAST(pickup_datetime AS DATE), PULocationID, -1 FROM t)
            SELECT d, z, sum(n) FROM m GROUP BY ALL HAVING sum(n) <> 0""").fetchall():
        wanted[date][zone] = surplus
    assert plans.keys() == wanted.keys()
    zones = sorted({z for pair in known for z in pair} | {z for day in wanted.values() for z in day})
    place = {zone: i for i, zone in enumerate(zones)}
    minutes = np.array([[known.get((u, v), UNKNOWN_MINUTES) if u != v else np.inf for v in zones] for u in zones])
    for number, (date, rows) in enumerate(sorted(plans.items())):
        drives = np.zeros(minutes.shape, int)
        for row in rows:
            drives[place[row.from_zone], place[row.to_zone]] = row.vehicles
        change = drives.sum(axis=1) - drives.sum(axis=0)
        assert {zones[i]: change[i] for i in np.flatnonzero(change)} == wanted[date]
        if number % 40 == 0:  # the certificate takes long for hundreds of zones
            assert not can_be_cheaper(minutes, drives)


def test_round_trips_and_repeats_need_no_drive(spark):
    rows = [("2019-01-01 10:00:00", "2019-01-01 10:20:00", 3, 3), ("2019-01-01 11:00:00", "2019-01-01 11:20:00", 3, 4),
            ("2019-01-01 11:00:00", "2019-01-01 11:20:00", 3, 4), ("2019-01-01 12:00:00", "2019-01-01 12:20:00", 4, 3),
            ("2019-01-02 12:00:00", None, 4, 3), ("2019-01-02 12:00:00", "2019-01-02 11:00:00", 4, 3)]
    trips = spark.createDataFrame(rows, "pickup_datetime string, dropoff_datetime string, PULocationID int, DOLocationID int")
    assert daily_surplus(trips).collect() == []
