"""Small hand-computed trip cases: day boundaries, ties, exact names, merged names, nulls."""

from __future__ import annotations

import datetime as dt

from lakeshore.operators.relational import max_and_count_at_max, rows_at_max
from lakeshore.plans import trips as T

D = dt.datetime


def _trips(spark, rows):
    # Made-up trips; only the columns each case needs.
    return spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
                                       "PULocationID int, DOLocationID int, tip_amount double, "
                                       "Affiliated_base_number string")


def test_trip_across_midnight_counts_as_started_only(spark):
    df = _trips(spark, [(D(2019, 1, 15, 23, 50), D(2019, 1, 16, 0, 10), 1, 2, 0.0, "a"),
                        (D(2019, 1, 15, 8, 0), D(2019, 1, 15, 8, 30), 1, 2, 0.0, "a")])
    assert T.count_within_day(df, "2019-01-15").first().trips == 1
    assert T.count_started_on_day(df, "2019-01-15").first().trips == 2


def test_ties_at_the_maximum_are_all_kept(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 1.0), (4, None)], "id int, v double")
    assert sorted(r.id for r in rows_at_max(df, "v").collect()) == [1, 2]
    per = spark.createDataFrame([("d", 5.0), ("d", 5.0), ("d", 1.0), ("e", 2.0)], "k string, v double")
    got = {r.k: (r.max_value, r.rows_at_max) for r in max_and_count_at_max(per, ["k"], "v").collect()}
    assert got == {"d": (5.0, 2), "e": (2.0, 1)}


def test_zone_name_matches_exactly(spark):
    zones = spark.createDataFrame([(1, "Q", "Astoria", "Boro Zone"), (2, "Q", "Astoria Park", "Boro Zone"),
                                   (3, "Q", "Old Astoria", "Boro Zone"), (4, "Q", "Midtown", "Yellow Zone")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    cab = _trips(spark, [(D(2019, 1, 1), D(2019, 1, 1), 1, 4, 3.0, None),
                         (D(2019, 1, 1), D(2019, 1, 1), 2, 4, 9.0, None),
                         (D(2019, 1, 1), D(2019, 1, 1), 3, 4, 9.0, None),
                         (D(2019, 1, 1), D(2019, 1, 1), 1, 2, 3.0, None)])
    got = sorted(r.DOZone for r in T.tip_dropoff_zones(cab, zones, "Astoria").collect())
    assert got == ["Astoria Park", "Midtown"]


def test_ids_sharing_a_name_merge(spark):
    zones = spark.createDataFrame([(1, "B", "Twin", "x"), (2, "B", "Twin", "x"), (3, "B", None, "x")],
                                  "LocationID int, Borough string, Zone string, service_zone string")
    trips = _trips(spark, [(D(2019, 1, 1), None, i, None, 0.0, None) for i in (1, 2, 2, 3, None, 9)])
    got = {r.PUZone: r["count"] for r in T.pickups_per_zone_name(trips, zones).collect()}
    assert got == {"Twin": 3, None: 1}


def test_distinct_bases_keep_null_as_a_value(spark):
    df = _trips(spark, [(D(2019, 3, 1, 0, 0, 0), None, 1, 1, 0.0, "a"),
                        (D(2019, 3, 31, 23, 59, 59), None, 1, 1, 0.0, "a"),
                        (D(2019, 3, 15), None, 1, 1, 0.0, None),
                        (D(2019, 4, 1), None, 1, 1, 0.0, "late")])
    got = sorted((r[0] is None, r[0]) for r in T.bases_in_range(df, "2019-03-01", "2019-03-31").collect())
    assert got == [(False, "a"), (True, None)]


def test_sql_and_dataframe_forms_agree(spark, sf001):
    from lakeshore.sources.tables import read_table
    from tests.plan_text import plan_of
    fhv = read_table(spark, sf001, "fhv_trips")
    sql_form = T.count_started_on_day_sql(spark, fhv, "2019-06-15", "fhv_view")
    frame_form = T.count_started_on_day(fhv, "2019-06-15")
    assert sql_form.first().trips == frame_form.first().trips
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in plan_of(sql_form)
