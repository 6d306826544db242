"""Iterative graph walks over an edge DataFrame.

Both walks keep their per-iteration state as small DataFrames (one row
per node) and cut the lineage after every step with a reliable checkpoint
in the shared checkpoint folder, so the plan does not grow with the number
of iterations and a lost executor recomputes at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                      max_iterations: int = 10_000) -> DataFrame:
    """PageRank on a weighted directed graph.

    Every iteration refers to the previous ranks three times (dangling
    mass, contributions, previous value), so its result is checkpointed at
    once: the plan stays one step deep instead of growing exponentially.

    ``edges`` has ``src``, ``dst`` and ``weight``.  Nodes are every ``src``
    and ``dst``.  rank(v) = (1-d)/N + d*(sum over u->v of rank(u)*w(u,v)/out(u)
    + mass of nodes without outgoing edges / N), iterated from 1/N until the
    total absolute change is below ``tolerance``.  Raises ``RuntimeError`` if
    that takes more than ``max_iterations``.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")).checkpoint()
    nodes = (links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node")))
             .union(edges.select(F.col("dst").alias("node"))).distinct()
             .join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node"), F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    for _ in range(max_iterations):
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0)))
        incoming = (ranks.select(F.col("node").alias("src"), "rank").join(links, "src")
                    .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("incoming")))
        base = F.lit((1.0 - damping) / n) + F.lit(damping) * dangling.scalar() / F.lit(float(n))
        new = (ranks.join(incoming.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "has_out",
                       (base + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("previous"))).checkpoint()
        change = new.agg(F.sum(F.abs(F.col("rank") - F.col("previous")))).first()[0]
        ranks = new.drop("previous")
        if change < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {change} after {max_iterations} iterations")


def hops_from(edges: DataFrame, source, max_hops: int | None = None) -> DataFrame:
    """Fewest edges from ``source`` to every node reachable from it (itself at 0).

    Breadth-first: each step joins the newly reached nodes with the edge
    list and keeps nodes not reached before.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.select("src", "dst").distinct().checkpoint()
    node_type = links.schema["src"].dataType
    reached = spark.createDataFrame([(source, 0)], f"node {node_type.simpleString()}, hops int").checkpoint()
    frontier = reached
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        step = (frontier.select(F.col("node").alias("src")).join(links, "src")
                .select(F.col("dst").alias("node")).distinct()
                .join(reached, "node", "left_anti")
                .select("node", F.lit(hop).alias("hops"))).checkpoint()
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Cheapest route between every two nodes that a chain of edges links.

    ``edges`` has ``src``, ``dst`` and a positive ``cost``, one row per pair.
    Returns ``src``, ``dst`` (never equal), ``cost`` and ``route``, the nodes on
    the way.  Routes that became cheaper in one step are extended by one edge in
    the next, until none becomes cheaper; so each step works on fewer routes,
    and the number of steps is that of the longest route's edges.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("src <> dst").select("src", "dst", F.col("cost").cast("double").alias("cost")).checkpoint()
    step = edges.toDF("via", "to", "more")
    best = edges.withColumn("route", F.array("src", "dst")).withColumn("new", F.lit(True)).checkpoint()
    while best.where("new").limit(1).count():
        changed = best.where("new").select("src", F.col("dst").alias("via"), F.col("cost").alias("so_far"))
        longer = changed.join(step, "via").where("to <> src").select("src", F.col("to").alias("dst"), "via", (F.col("so_far") + F.col("more")).alias("cost"))
        # Plain numbers in both aggregates keep this in a hash table, without a sort.
        longer = longer.groupBy("src", "dst").agg(F.min("cost").alias("cost"), F.min_by("via", "cost").alias("via"))
        better = longer.join(best.select("src", "dst", F.col("cost").alias("known")), ["src", "dst"], "left").where("known is null or cost < known")
        heads = best.select("src", F.col("dst").alias("via"), F.col("route").alias("head"))
        better = (better.select("src", "dst", "cost", "via").join(heads, ["src", "via"])
                  .select("src", "dst", "cost", F.concat("head", F.array("dst")).alias("route"), F.lit(True).alias("new")))
        kept = best.drop("new").join(better.select("src", "dst"), ["src", "dst"], "left_anti").withColumn("new", F.lit(False))
        best = kept.unionByName(better).checkpoint()
    return best.drop("new")
