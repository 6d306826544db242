"""Trip models, checks, profiles and the quality split against reference SQL."""

from __future__ import annotations

import pytest

from lakeshore.operators.profile import describe_numeric
from lakeshore.plans import models as M
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = [
    (M.stg_trips, M.STG_TRIPS_SQL),
    (M.dim_zones, M.DIM_ZONES_SQL),
    (M.fact_trips, M.FACT_TRIPS_SQL),
    (M.trip_models_with_checks, M.TRIP_MODELS_WITH_CHECKS_SQL),
    (M.check_unique_zone_names, M.CHECK_UNIQUE_ZONE_NAMES_SQL),
    (M.check_not_null_fhv_pickup, M.CHECK_NOT_NULL_FHV_PICKUP_SQL),
    (M.trip_numeric_profile, M.TRIP_NUMERIC_PROFILE_SQL),
    (M.housing_numeric_profile, M.HOUSING_NUMERIC_PROFILE_SQL),
    (M.trip_null_counts, M.TRIP_NULL_COUNTS_SQL),
    (M.housing_schema_report, M.HOUSING_SCHEMA_REPORT_SQL),
    (M.trip_quality_quarantine, M.TRIP_QUALITY_QUARANTINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = scale_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).fetchall())


def test_test_run_switch_caps_rows(spark, sf001):
    full = M.stg_trips(spark, sf001)
    part = M.stg_trips_test_run(spark, sf001)
    rows = part.collect()
    assert len(rows) == 100
    assert part.exceptAll(full).count() == 0


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = describe_numeric(df, ["x"]).collect()[0]
    assert (r["count"], r.p25, r.p50, r.p75, r["min"], r["max"]) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    one = describe_numeric(spark.createDataFrame([(5.0,)], "x double"), ["x"]).collect()[0]
    assert one.std is None and one.p25 == 5.0
    empty = describe_numeric(spark.createDataFrame([(None, 1.0)], "x double, y double"), ["x", "y"]).collect()
    assert [(r.column_name, r["count"], r.mean) for r in empty] == [("x", 0, None), ("y", 1, 1.0)]


def test_checks_find_planted_faults(spark):
    from lakeshore.operators.checks import check_not_null, check_unique
    df = spark.createDataFrame([(1,), (None,), (None,)], "id int")
    assert check_unique(df, "id").count() == 0
    assert check_not_null(df, "id").count() == 2


def test_quality_split_covers_all_rows(spark, sf001):
    import tempfile

    from lakeshore.sources.tables import read_table
    from tests.plan_text import plan_of
    cab = read_table(spark, sf001, "cab_trips")
    checked = M.split_by_quality(cab, tempfile.mkdtemp(prefix="quality-") + "/checked")
    assert checked.columns == [*cab.columns, "quality"] and checked.count() == cab.count()
    assert "PartitionFilters: [isnotnull(quality" in plan_of(checked.where("quality <> 'clean'"))


def test_quarantine_job_registers_both_tables(spark, sf001):
    quarantine = M.trip_quality_quarantine(spark, sf001, "quality_test_clean", "quality_test_quarantine")
    clean = spark.table("quality_test_clean")
    total = spark.read.parquet(f"{sf001}/cab_trips.parquet").count()
    assert clean.count() + quarantine.count() == total
    assert "reason" in spark.table("quality_test_quarantine").columns and "quality" not in clean.columns


def test_quarantine_works_without_clean_or_failed_rows(spark, sf001, tmp_path):
    cab = spark.read.parquet(f"{sf001}/cab_trips.parquet")
    for name, rows in (("no_clean", cab.where("fare_amount < 0")), ("none", cab.where("false"))):
        rows.write.parquet(f"{tmp_path}/{name}/cab_trips.parquet")
        found = M.trip_quality_quarantine(spark, f"{tmp_path}/{name}", f"clean_{name}")
        assert found.count() == rows.count() and spark.table(f"clean_{name}").count() == 0


def test_null_counts_before_and_after_fill(spark):
    from lakeshore.operators.profile import null_counts
    df = spark.createDataFrame([(None, None), (2, "a"), (None, None)], "passenger_count int, flag string")
    got = {r.column_name: (r.nulls_before, r.nulls_after)
           for r in null_counts(df, {"passenger_count": 0}).collect()}
    assert got == {"passenger_count": (2, 0), "flag": (2, 2)}


def test_schema_report_positions_and_types(spark):
    from lakeshore.operators.profile import schema_report
    df = spark.createDataFrame([], "NISCode string, PriceP50 double, n bigint")
    rows = [tuple(r) for r in schema_report(spark, {"t": df}).collect()]
    assert rows == [("t", 1, "NISCode", "string"), ("t", 2, "PriceP50", "double"), ("t", 3, "n", "bigint")]
