"""Empty drives that bring for-hire vehicles back to where each day began."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.graph import fastest_zone_route
from lakeshore.shipping import ship_by_value
from lakeshore.sources.tables import read_table

#: Minutes of a drive between zones that no chain of rides links.
UNKNOWN_MINUTES = 1440.0
#: Sums of minutes that differ by less are equal.
ROUNDING = 1e-7
PLAN_SCHEMA = "pickup_date date, from_zone int, to_zone int, vehicles bigint, minutes double"


def daily_surplus(trips: DataFrame) -> DataFrame:
    """Vehicles that each zone gained (or, below 0, lost) through a date's trips."""
    trips = trips.where("PULocationID is not null and DOLocationID is not null and dropoff_datetime > pickup_datetime")
    moves = trips.dropDuplicates().select(
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.inline(F.array(F.struct(F.col("PULocationID").alias("zone"), F.lit(-1).alias("change")),
                         F.struct(F.col("DOLocationID").alias("zone"), F.lit(1).alias("change")))))
    return moves.groupBy("pickup_date", "zone").agg(F.sum("change").alias("surplus")).where("surplus <> 0")


def cheapest_drives(minutes: np.ndarray, surplus: np.ndarray) -> np.ndarray:
    """Vehicles to send from each zone to each other one, with the least total minutes.

    Again and again, vehicles go the cheapest way from a zone with too many to
    one with too few, where a way may also take back drives planned before.
    """
    surplus, drives, cost = surplus.copy(), np.zeros(minutes.shape, np.int64), minutes.copy()
    while (surplus > 0).any():
        so_far, before = np.where(surplus > 0, 0.0, np.inf), np.full(len(surplus), -1)
        changed = np.flatnonzero(surplus > 0)
        while len(changed):
            reach = so_far[changed, None] + cost[changed]
            nearest = reach.argmin(axis=0)
            reach = reach[nearest, np.arange(len(surplus))]
            better = reach < so_far - ROUNDING
            so_far[better], before[better] = reach[better], changed[nearest[better]]
            changed = np.flatnonzero(better)
        short = np.flatnonzero(surplus < 0)
        way = [short[so_far[short].argmin()]]
        while before[way[-1]] >= 0:
            way.append(before[way[-1]])
        legs = list(zip(way[1:], way))
        taken_back = [drives[v, u] for u, v in legs if drives[v, u]]
        vehicles = min([surplus[way[-1]], -surplus[way[0]], *taken_back])
        for u, v in legs:
            if drives[v, u]:
                drives[v, u] -= vehicles
            else:
                drives[u, v] += vehicles
            for a, b in ((u, v), (v, u)):
                cost[a, b] = -minutes[b, a] if drives[b, a] else minutes[a, b]
        surplus[way[-1]] -= vehicles
        surplus[way[0]] += vehicles
    return drives


def plan_month(surplus: pd.DataFrame, routes: pd.DataFrame) -> pd.DataFrame:
    """The drives of every date of one month."""
    zones = np.unique(np.concatenate([surplus["zone"], routes["from_zone"], routes["to_zone"]]).astype(np.int64))
    minutes = np.full((len(zones), len(zones)), UNKNOWN_MINUTES)
    minutes[np.searchsorted(zones, routes["from_zone"]), np.searchsorted(zones, routes["to_zone"])] = routes["minutes"]
    np.fill_diagonal(minutes, np.inf)
    plans = [pd.DataFrame({"pickup_date": [], "from_zone": [], "to_zone": [], "vehicles": [], "minutes": []})]
    for date, rows in surplus.groupby("pickup_date"):
        change = np.zeros(len(zones), np.int64)
        change[np.searchsorted(zones, rows["zone"])] = rows["surplus"]
        drives = cheapest_drives(minutes, change)
        start, end = np.nonzero(drives)
        plans.append(pd.DataFrame({"pickup_date": date, "from_zone": zones[start], "to_zone": zones[end],
                                   "vehicles": drives[start, end], "minutes": minutes[start, end]}))
    return pd.concat(plans[1:] or plans)


def rebalancing_plan(surplus: DataFrame, routes: DataFrame) -> DataFrame:
    """Each date's empty drives with the least driving time in all.

    ``routes`` has ``from_zone``, ``to_zone`` and ``minutes``.  Each month gets
    its own copy: a task holds a row per date and zone and one per pair of
    zones, however many trips there are.
    """
    surplus = surplus.withColumn("month", F.date_format("pickup_date", "yyyy-MM"))
    months = surplus.agg(F.collect_set("month")).scalar()
    copies = routes.select("from_zone", "to_zone", "minutes", F.explode(months).alias("month"))
    return (surplus.groupBy("month").cogroup(copies.groupBy("month"))
            .applyInPandas(plan_month, PLAN_SCHEMA))


def fleet_rebalancing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's empty drives that return for-hire vehicles to the zones that are short of them."""
    routes = fastest_zone_route(spark, folder).select(
        F.col("PULocationID").alias("from_zone"), F.col("DOLocationID").alias("to_zone"), "minutes")
    return rebalancing_plan(daily_surplus(read_table(spark, folder, "fhv_timed_trips")), routes)


ship_by_value(__name__)
