"""Travel times against reference SQL; forecasts against plain means on later trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import demand, travel
from lakeshore.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, scale_dir

CUTOFF, NEW_YEAR = dt.datetime(2020, 12, 1), dt.datetime(2020, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_travel_times_match_sql(spark, scale):
    folder = scale_dir(scale)
    assert_same_rows(travel.zone_travel_times(spark, folder), duck(folder).execute(travel.ZONE_TRAVEL_TIMES_SQL).fetchall())


@pytest.mark.parametrize("scale,gain,cutoff", [("sf0.01", 0.8, CUTOFF), ("sf0.1", 0.6, CUTOFF), ("sf0.01", 0.75, NEW_YEAR), ("sf0.1", 0.6, NEW_YEAR)])
def test_expected_minutes_beat_the_median(spark, scale, gain, cutoff):
    folder = scale_dir(scale)
    timed = travel.expected_durations(read_table(spark, folder, "fhv_timed_trips"), str(cutoff)).where("minutes > 0 and minutes < 1440")
    (median,) = duck(folder).execute(
        "SELECT median(epoch(dropoff_datetime - pickup_datetime) / 60) FROM fhv_timed_trips "
        "WHERE dropoff_datetime > pickup_datetime AND pickup_datetime < ?", [cutoff]).fetchone()
    model, plain = timed.agg(F.avg(F.abs(F.col("minutes") - F.col("expected_minutes"))),
                             F.avg(F.abs(F.col("minutes") - median))).first()
    assert model < gain * plain


def test_every_later_trip_gets_an_expected_duration(spark, odd):
    rows = travel.trip_duration_model(spark, odd).collect()
    (n,) = duck(odd).execute("SELECT count(*) FROM fhv_timed_trips WHERE pickup_datetime >= ?", [NEW_YEAR]).fetchone()
    assert len(rows) == n and all(r.expected_minutes > 0 for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_constant_demand(spark, scale):
    folder = scale_dir(scale)
    con = duck(folder)
    expected = demand.pickup_demand_forecast(spark, folder).toPandas()
    assert len(expected) == 265 * 744 == len(expected.drop_duplicates(["LocationID", "hour_start"]))
    assert expected.expected_pickups.min() >= 0 and expected.expected_pickups.notna().all()
    con.register("expected", expected)
    con.execute("""CREATE TABLE p AS SELECT PULocationID AS z, date_trunc('hour', pickup_datetime) AS h FROM cab_trips
                   UNION ALL SELECT PULocationID, date_trunc('hour', pickup_datetime) FROM fhv_trips WHERE PULocationID IS NOT NULL""")
    con.execute("""CREATE TABLE f AS SELECT LocationID, Borough, hour_start, expected_pickups AS e, coalesce(n, 0) AS n
                   FROM expected JOIN taxi_zones USING (LocationID)
                   LEFT JOIN (SELECT z, h, count(*) AS n FROM p GROUP BY z, h) a ON z = LocationID AND h = hour_start""")
    year = "h >= TIMESTAMP '2020-12-01' - INTERVAL 365 DAY AND h < TIMESTAMP '2020-12-01'"
    ours, plain = con.execute(f"""SELECT sum((n - e) ** 2), sum((n - m) ** 2)
        FROM f, (SELECT count(*) / (265 * 365 * 24.0) AS m FROM p WHERE {year}) y""").fetchone()
    assert ours < plain
    ours, plain = con.execute(f"""SELECT sum((n - e) ** 2), sum((n - m) ** 2)
        FROM (SELECT Borough, hour_start, sum(n) AS n, sum(e) AS e FROM f GROUP BY ALL) b
        JOIN (SELECT Borough, count(*) / (365 * 24.0) AS m FROM p JOIN taxi_zones ON z = LocationID WHERE {year} GROUP BY ALL) y
        USING (Borough)""").fetchone()
    assert ours < plain


def test_later_trips_change_no_forecast(spark):
    # Made-up pickups: one zone busy on Monday mornings, and one later trip that must not count.
    zones = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "LocationID int, Borough string")
    past = [(1, dt.datetime(2020, 11, 2, 8) + dt.timedelta(minutes=i)) for i in range(50)]
    schema = "PULocationID int, pickup_datetime timestamp_ntz"

    def forecast(rows):
        return sorted(map(tuple, demand.forecast_pickups(spark.createDataFrame(rows, schema), zones, "2020-12-01").collect()))

    before = forecast(past)
    assert before == forecast(past + [(3, CUTOFF)])
    assert max(before, key=lambda row: row[2])[:2] == (1, dt.datetime(2020, 12, 7, 8))
    assert all(row[2] == 0 for row in forecast([(1, CUTOFF)]))


def test_old_trips_count_for_the_weekly_rhythm(spark):
    # Made-up pickups: recent ones on a Monday at 8, old ones on a Tuesday at 9.
    zones = spark.createDataFrame([(1, "A")], "LocationID int, Borough string")
    days = [dt.datetime(2020, 11, 2, 8), dt.datetime(2019, 3, 5, 9)]
    pickups = spark.createDataFrame([(1, day) for day in days for _ in range(50)], "PULocationID int, pickup_datetime timestamp_ntz")
    found = demand.forecast_pickups(pickups, zones, "2020-12-01").where("expected_pickups > 0")
    assert {row.hour for row in found.select(F.hour("hour_start").alias("hour")).distinct().collect()} == {8, 9}
