"""Physical-plan properties the jobs rely on for scale."""

from __future__ import annotations

from lakeshore.plans import housing, models, trips
from lakeshore.sources.tables import read_table
from tests.plan_text import plan_of


def test_day_filter_reaches_parquet_scan(spark, sf001):
    q = trips.count_started_on_day(read_table(spark, sf001, "fhv_trips"), "2019-06-15")
    plan = plan_of(q)
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in plan


def test_zone_lookup_is_broadcast(spark, sf001):
    for q in (trips.busiest_pickup_zones(spark, sf001), trips.hourly_pickups_by_borough(spark, sf001),
              models.trip_facts(models.stage_trips(read_table(spark, sf001, "fhv_trips")),
                                models.zone_dimension(read_table(spark, sf001, "taxi_zones")))):
        plan = plan_of(q)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(trips.busiest_pickup_zones(spark, sf001))
    assert "ReadSchema: struct<PULocationID:int>" in plan


def test_rows_at_max_uses_scalar_subquery_not_join(spark, sf001):
    plan = plan_of(trips.longest_distance_day(spark, sf001))
    assert "Subquery" in plan and "Join" not in plan


def test_per_day_maximum_aggregates_partially(spark, sf001):
    plan = plan_of(trips.longest_distance_per_day(spark, sf001))
    assert "partial_max" in plan and "Window" not in plan


def test_ratio_aggregates_each_side_before_join(spark, sf001):
    ratios = housing.ratio_frame(read_table(spark, sf001, "housing_sales"), read_table(spark, sf001, "housing_leases"))
    plan = plan_of(ratios)
    join_at = plan.find("Join")
    assert join_at >= 0 and plan.find("partial_avg", join_at) > join_at


def test_house_sale_filter_is_pushed_to_scan(spark, sf001):
    ratios = housing.ratio_frame(read_table(spark, sf001, "housing_sales"), read_table(spark, sf001, "housing_leases"))
    assert "EqualTo(ParcelNature,200)" in plan_of(ratios)
