"""Cheapest routes, level shifts and the curve layout."""

from __future__ import annotations

import heapq
import random
import tempfile

import numpy as np
import pytest

from lakeshore.operators.graph import shortest_paths
from lakeshore.plans import shifts
from lakeshore.sinks.curve import along_curve, files_read


def test_routes_match_dijkstra(spark):
    pick = random.Random(5)
    edges = {(a, b): pick.uniform(1, 30) for a in range(25) for b in range(25) if a != b and pick.random() < 0.12}
    found = {(r.src, r.dst): r for r in shortest_paths(spark.createDataFrame([(*k, c) for k, c in edges.items()], "src int, dst int, cost double")).collect()}
    wanted = {}
    for source in range(25):
        open_, done = [(0.0, source)], {}
        while open_:
            cost, node = heapq.heappop(open_)
            if node not in done:
                done[node] = cost
                for (a, b), more in edges.items():
                    if a == node:
                        heapq.heappush(open_, (cost + more, b))
        wanted |= {(source, node): cost for node, cost in done.items() if node != source}
    assert found.keys() == wanted.keys()
    for (a, b), row in found.items():
        assert row.cost == pytest.approx(wanted[a, b]) and (row.route[0], row.route[-1]) == (a, b) and len(set(row.route)) == len(row.route)
        assert sum(edges[leg] for leg in zip(row.route, row.route[1:])) == pytest.approx(row.cost)


def test_shifts_are_found_and_steady_zones_left_alone():
    pick, weekdays = np.random.default_rng(0), np.arange(731) % 7
    rhythm = np.array([1, 1, 1.1, 1.2, 1.4, 1.3, 0.7])
    alarms = hits = 0
    for _ in range(200):
        days = pick.poisson(10 * rhythm[weekdays]).astype(float)
        alarms += bool(shifts.level_shifts(pick.permutation(days), weekdays))
        at = pick.integers(60, 671)
        days[at:] = pick.binomial(days[at:].astype(int), 0.5)
        hits += any(abs(found - at) <= 14 for found in shifts.level_shifts(days, weekdays))
    assert alarms <= 10 and hits >= 190


def test_shift_rows(spark):
    rows = spark.sql("""SELECT 7 AS PULocationID, timestamp_ntz'2020-01-01' + make_dt_interval(d) AS pickup_datetime
                        FROM (SELECT explode(sequence(0, 199)) AS d) LATERAL VIEW explode(sequence(1, if(d < 100, 20, 8) + d % 3)) c AS k
                        UNION ALL SELECT 8, timestamp_ntz'2020-01-05'""")
    found = shifts.pickup_shifts(rows, "2020-01-01", "2020-07-18").collect()
    assert [(r.LocationID, str(r.shift_date)) for r in found] == [(7, "2020-04-10")]
    assert found[0].level_before == pytest.approx(21, abs=0.1) and found[0].level_after == pytest.approx(9, abs=0.1)


def test_curve_skips_files_on_every_column(spark):
    rows = spark.range(40_000).selectExpr("cast(rand(1) * 100 AS int) AS a", "cast(pow(rand(2), 3) * 100 AS int) AS b",
                                          "if(id % 50 = 0, null, date'2020-01-01' + cast(rand(3) * 100 AS int)) AS day", "id")
    path = tempfile.mkdtemp(prefix="curve-") + "/t"
    along_curve(rows, ["a", "b", "day"], 64).write.parquet(path)
    assert spark.read.parquet(path).exceptAll(rows).count() == 0 and spark.read.parquet(path).count() == 40_000
    for row in files_read(spark, path, ["a", "b", "day"]).collect():
        assert row.files_read < 0.6 * row.files, row
