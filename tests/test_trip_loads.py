"""Trip load pipelines: outputs against reference SQL, layouts, pruning,
file counts and reruns."""

from __future__ import annotations

import contextlib
import glob
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import trip_loads as L
from lakeshore.sources.tables import read_table, table_path
from tests.conftest import assert_same_rows, duck, scale_dir

CASES = [
    (L.trips_csv_to_lake, L.TRIPS_CSV_TO_LAKE_SQL),
    (L.trips_lake_to_warehouse, L.TRIPS_LAKE_TO_WAREHOUSE_SQL),
    (L.fhv_csv_to_lake, L.FHV_CSV_TO_LAKE_SQL),
    (L.fhv_warehouse_layouts, L.FHV_WAREHOUSE_LAYOUTS_SQL),
    (L.fhvhv_csv_to_parquet, L.FHVHV_CSV_TO_PARQUET_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = scale_dir(scale)
    assert_same_rows(job(spark, folder), duck(folder).execute(sql).fetchall())


def test_month_rerun_replaces_it(spark, sf001):
    lake = tempfile.mkdtemp(prefix="cab-lake-")
    cab = read_table(spark, sf001, "cab_trips")
    L.land_cab_files(cab, lake)
    before = L.read_cab_lake(spark, lake, cab).count()
    L.land_cab_files(cab, lake, colours=["green"], years=[2019], months=[3])
    assert L.read_cab_lake(spark, lake, cab).count() == before
    assert glob.glob(f"{lake}/color=green/file_month=2019-03/*.gz.parquet")


def test_twelve_files_and_overwrite(spark, sf001):
    target = tempfile.mkdtemp(prefix="fhvhv-")
    rows = L.fhvhv_csv_to_parquet(spark, sf001, target).count()
    assert len(glob.glob(os.path.join(target, "*.parquet"))) == 12
    assert rows == read_table(spark, sf001, "fhv_trips").count()


def test_day_filter_prunes_partitions(spark, sf001):
    base = tempfile.mkdtemp(prefix="layouts-")
    names = L.build_fhv_layouts(spark, table_path(sf001, "fhv_trips"), base, "layout_test")
    for layout in ("partitioned", "partitioned_clustered"):
        q = L.bases_on_layout(spark, names[layout], "2019-03-31", "2019-03-31")
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            q.explain()
        assert "PartitionFilters: [isnotnull(pickup_date" in plan.getvalue()
        files = spark.table(names[layout]).where(F.col("pickup_date") == "2019-03-31").inputFiles()
        assert files and all("pickup_date=2019-03-31" in f for f in files)
    answers = [sorted(r[0] or "" for r in L.bases_on_layout(spark, names[x], "2019-03-01", "2019-03-31").collect())
               for x in L.LAYOUTS]
    assert all(a == answers[0] for a in answers)


def test_landing_only_chosen_colours_and_months(spark, sf001):
    lake = tempfile.mkdtemp(prefix="cab-select-")
    out = L.trips_csv_to_lake(spark, sf001, lake, colours=["yellow"], years=[2020], months=[1, 2])
    got = {(r.color, r.file_month) for r in out.select("color", "file_month").distinct().collect()}
    assert got == {("yellow", "2020-01"), ("yellow", "2020-02")}
    want = read_table(spark, sf001, "cab_trips").where(
        F.col("source_file").isin("yellow_tripdata_2020-01.csv.gz", "yellow_tripdata_2020-02.csv.gz")).count()
    assert out.count() == want


def test_fhv_month_rerun_replaces_it(spark, sf001):
    lake = tempfile.mkdtemp(prefix="fhv-lake-")
    first = {r.source_file: r.rows_landed for r in L.fhv_csv_to_lake(spark, sf001, lake).collect()}
    again = {r.source_file: r.rows_landed for r in L.fhv_csv_to_lake(spark, sf001, lake).collect()}
    assert first == again
    assert glob.glob(f"{lake}/file_month=2019-03/*.gz.parquet")
    assert dict(spark.read.parquet(lake).dtypes)["dispatching_base_num"] == "string"


def test_warehouse_load_reports_its_total(spark, sf0001):
    cab = read_table(spark, sf0001, "cab_trips")
    report, total = L.load_cab_files(cab, "cab_total_test")
    assert total == cab.count() == report.agg({"rows_loaded": "sum"}).first()[0]
    assert spark.table("cab_total_test").where("passenger_count is null").count() == 0


def test_timestamps_are_parsed_from_text(spark):
    # Made-up cells: a good time, one without seconds, a wrong one and a missing one.
    text = spark.createDataFrame([("2019-03-10 02:30:00", "2019-03-10 02:45"), ("31/03/2019", None)], "pickup_datetime string, dropoff_datetime string")
    rows = L.parse_timestamps(text, lenient=True).collect()
    assert [[str(cell) for cell in row] for row in rows] == [["2019-03-10 02:30:00", "2019-03-10 02:45:00"], ["None", "None"]]
    with pytest.raises(Exception):
        L.parse_timestamps(text).collect()
