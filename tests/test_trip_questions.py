"""Each trip question against its reference SQL in DuckDB, on two scales
and on the copy of the tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from lakeshore.plans import trips as T
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = [
    (T.trips_within_day, T.TRIPS_WITHIN_DAY_SQL),
    (T.trips_started_on_day, T.TRIPS_STARTED_ON_DAY_SQL),
    (T.trips_by_passenger_count, T.TRIPS_BY_PASSENGER_COUNT_SQL),
    (T.longest_distance_day, T.LONGEST_DISTANCE_DAY_SQL),
    (T.largest_tip_dropoff_zone, T.LARGEST_TIP_DROPOFF_ZONE_SQL),
    (T.longest_trips_hours, T.LONGEST_TRIPS_HOURS_SQL),
    (T.longest_distance_per_day, T.LONGEST_DISTANCE_PER_DAY_SQL),
    (T.busiest_pickup_zones, T.BUSIEST_PICKUP_ZONES_SQL),
    (T.zone_pair_trip_counts, T.ZONE_PAIR_TRIP_COUNTS_SQL),
    (T.hourly_pickups_by_borough, T.HOURLY_PICKUPS_BY_BOROUGH_SQL),
    (T.trips_missing_locations, T.TRIPS_MISSING_LOCATIONS_SQL),
    (T.active_bases_in_range, T.ACTIVE_BASES_IN_RANGE_SQL),
    (T.fhv_record_count, T.FHV_RECORD_COUNT_SQL),
    (T.distinct_affiliated_bases, T.DISTINCT_AFFILIATED_BASES_SQL),
    (T.all_trips_union, T.ALL_TRIPS_UNION_SQL),
    (T.daily_trip_counts, T.DAILY_TRIP_COUNTS_SQL),
    (T.monthly_service_summary, T.MONTHLY_SERVICE_SUMMARY_SQL),
    (T.base_daily_trips, T.BASE_DAILY_TRIPS_SQL),
    (T.trips_outside_file_period, T.TRIPS_OUTSIDE_FILE_PERIOD_SQL),
    (T.dedupe_fhv_trips, T.DEDUPE_FHV_TRIPS_SQL),
    (T.shared_ride_share_by_base, T.SHARED_RIDE_SHARE_BY_BASE_SQL),
    (T.late_file_rows_by_month, T.LATE_FILE_ROWS_BY_MONTH_SQL),
    (T.pickups_by_zone_and_hour_of_week, T.PICKUPS_BY_ZONE_AND_HOUR_OF_WEEK_SQL),
    (T.base_id_codes, T.BASE_ID_CODES_SQL),
    (T.fhv_base_id_rows, T.FHV_BASE_ID_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = scale_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).fetchall())


def test_busiest_zones_are_ordered(spark, sf001):
    counts = [r["count"] for r in T.busiest_pickup_zones(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)
