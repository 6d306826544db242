"""Exact quantiles by narrowing brackets, against sorted values."""

from __future__ import annotations

import math
import random
import time

import pytest

from lakeshore.operators import quantiles as Q


@pytest.mark.parametrize("few", [50, 50_000])
def test_quantiles_match_sorted_values(spark, monkeypatch, few):
    monkeypatch.setattr(Q, "FEW", few)
    pick = random.Random(1)
    rows = [(pick.gauss(0, 1), float(pick.randint(1, 3)), None if pick.random() < 0.5 else pick.expovariate(1)) for _ in range(20_000)]
    df = spark.createDataFrame(rows, "wide double, few double, gaps double")
    columns = {name: sorted(v for v in values if v is not None) for name, values in zip(df.columns, zip(*rows))}
    wanted = (0.0, 0.01, 0.5, 0.999, 1.0)
    found = Q.exact_quantiles(df, {name: len(values) for name, values in columns.items()} | {"none": 0}, wanted)
    for name, values in columns.items():
        for q, value in zip(wanted, found[name]):
            at = q * (len(values) - 1)
            low, high = values[int(at)], values[min(int(at) + 1, len(values) - 1)]
            assert value == pytest.approx(low + (at - int(at)) * (high - low), abs=1e-12)
    assert found["none"] == [None] * len(wanted)


def test_a_sketch_that_errs_is_noticed(spark, monkeypatch):
    monkeypatch.setattr(Q, "FEW", 50)
    monkeypatch.setattr(Q, "SKETCH_SIZE", 8)
    monkeypatch.setattr(Q, "MARGIN", 0.0001)
    df = spark.range(5000).selectExpr("cast(id * 7 % 5000 AS double) AS x")
    assert Q.exact_quantiles(df, {"x": 5000}, (0.3,)) == {"x": [pytest.approx(1499.7)]}


def test_positions_between_values_that_repeat(spark, monkeypatch):
    monkeypatch.setattr(Q, "FEW", 50)
    df = spark.range(2000).selectExpr("cast(id % 2 AS double) AS x", "if(id < 500, cast(id AS double), double('nan')) AS y")
    limit = time.monotonic() + 60
    monkeypatch.setattr(Q, "narrowed", lambda *given, narrow=Q.narrowed: narrow(*given) if time.monotonic() < limit else pytest.fail("it does not end"))
    found = Q.exact_quantiles(df, {"x": 2000, "y": 2000}, (0.1, 0.5, 1.0))
    assert found["x"] == [0.0, 0.5, 1.0]
    assert found["y"][0] == pytest.approx(199.9) and all(math.isnan(value) for value in found["y"][1:])
