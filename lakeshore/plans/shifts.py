"""Alerts when a zone's daily pickups move to another level and stay there."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.shipping import ship_by_value
from lakeshore.sources.tables import read_table

#: Share of steady zones that raise a false alarm, about.
FALSE_ALARMS = 0.01
SHIFTS = "LocationID int, shift_date date, level_before double, level_after double"


def largest_swing(counts: np.ndarray) -> tuple[float, int]:
    """How far the running sum strays from a steady course, and where most.

    In steady data the first value exceeds x with a chance of about
    2 exp(-2 x^2), whatever the order of the days.
    """
    spread = counts.std() * math.sqrt(len(counts))
    swing = np.abs(np.cumsum(counts - counts.mean()))[:-1]
    return (float(swing.max() / spread), int(swing.argmax()) + 1) if len(counts) > 1 and spread > 0 else (0.0, 0)


def level_shifts(counts: np.ndarray, weekdays: np.ndarray, false_alarms: float = FALSE_ALARMS) -> list[int]:
    """First days of new levels: stretches are split at their largest swing while it is significant."""
    rhythm = np.bincount(weekdays, counts, 7) / np.maximum(np.bincount(weekdays, minlength=7), 1)
    steady, limit = counts - rhythm[weekdays], math.sqrt(math.log(2 / false_alarms) / 2)
    found, open_ = [], [(0, len(counts))]
    while open_:
        start, end = open_.pop()
        swing, at = largest_swing(steady[start:end])
        if swing > limit:
            found.append(start + at)
            open_ += [(start, start + at), (start + at, end)]
    return sorted(found)


def pickup_shifts(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Level shifts of each zone's daily pickups between two dates, both included.

    Trips are counted per zone and day first; a zone's series has one number
    a day, however many trips there are.
    """
    days = (trips.select(F.col("PULocationID").alias("LocationID"), F.to_date("pickup_datetime").alias("day"))
            .where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).groupBy("LocationID", "day").count())

    def find(key: tuple, zone: pd.DataFrame) -> pd.DataFrame:
        dates = pd.date_range(start, end)
        counts = zone.set_index(pd.to_datetime(zone["day"]))["count"].reindex(dates, fill_value=0).to_numpy(float)
        cuts = level_shifts(counts, dates.weekday.to_numpy())
        levels = [float(part.mean()) for part in np.split(counts, cuts)]
        return pd.DataFrame({"LocationID": [key[0]] * len(cuts), "shift_date": dates[np.array(cuts, int)].date,
                             "level_before": levels[:-1], "level_after": levels[1:]})

    return days.groupBy("LocationID").applyInPandas(find, SHIFTS)


def pickup_shift_alerts(spark: SparkSession, folder: str, start: str = "2019-01-01", end: str = "2020-12-31") -> DataFrame:
    """Dates from which a zone has clearly more or fewer street-cab pickups a day."""
    return pickup_shifts(read_table(spark, folder, "cab_trips").where("PULocationID is not null"), start, end)


ship_by_value(__name__)
