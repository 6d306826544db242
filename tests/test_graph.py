"""Trip-graph walks against brute-force computations in numpy / Python."""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest

from lakeshore.operators.graph import hops_from, weighted_pagerank
from lakeshore.plans import graph
from tests.conftest import assert_same_rows, duck, scale_dir


def brute_pagerank(edges, d=0.85, tol=1e-10):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    while True:
        dangling = r[out == 0].sum()
        contrib = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        new = (1 - d) / n + d * (contrib + dangling / n)
        change = np.abs(new - r).sum()
        r = new
        if change < tol:
            return dict(zip(nodes, r))


def test_pagerank_small_graph_with_dangling_node(spark):
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 3, 2), (1, 4, 1)]
    df = spark.createDataFrame(edges, "src int, dst int, weight long")
    got = {r.node: r.rank for r in weighted_pagerank(df).collect()}
    want = brute_pagerank(edges)
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_zone_flow_rank_matches_brute_force(spark):
    folder = scale_dir("sf0.001")
    edges = duck(folder).execute("SELECT PULocationID, DOLocationID, count(*) FROM cab_trips GROUP BY 1, 2").fetchall()
    want = brute_pagerank(edges)
    got = {r.LocationID: r.rank for r in graph.zone_flow_rank(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_hops_small_graph(spark):
    edges = [(1, 2), (2, 3), (3, 1), (4, 1), (3, 5)]
    df = spark.createDataFrame(edges, "src int, dst int")
    got = {r.node: r.hops for r in hops_from(df, 1).collect()}
    assert got == {1: 0, 2: 1, 3: 2, 5: 3}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reachability_matches_sql(spark, scale):
    folder = scale_dir(scale)
    assert_same_rows(graph.zone_reachability_hops(spark, folder),
                     duck(folder).execute(graph.ZONE_REACHABILITY_HOPS_SQL).fetchall())


def brute_hops(edges, source):
    adj = {}
    for u, v in edges:
        adj.setdefault(u, set()).add(v)
    seen, q = {source: 0}, deque([source])
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in seen:
                seen[v] = seen[u] + 1
                q.append(v)
    return seen


def test_reachability_matches_bfs(spark):
    folder = scale_dir("sf0.01")
    edges = duck(folder).execute("SELECT DISTINCT PULocationID, DOLocationID FROM cab_trips").fetchall()
    got = {r.LocationID: r.hops for r in graph.zone_reachability_hops(spark, folder).collect()}
    assert got == brute_hops(edges, 1)


def test_unconverged_ranks_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError):
        weighted_pagerank(edges, max_iterations=2)
