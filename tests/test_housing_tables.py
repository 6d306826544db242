"""Housing tables by name, one set per geographic level."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import housing_tables as H
from lakeshore.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, scale_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, scale):
    folder = scale_dir(scale)
    want = duck(folder).execute(H.HOUSING_TABLES_BY_LEVEL_SQL).fetchall()
    assert_same_rows(H.housing_tables_by_level(spark, folder), want)


def test_a_level_that_is_gone_loses_its_tables(spark, sf0001, tmp_path):
    sales, leases = (read_table(spark, sf0001, name) for name in ("housing_sales", "housing_leases"))
    first = H.publish_level_tables(spark, sales, leases, str(tmp_path))
    rows = {name: spark.table(f"`{name}`").count() for name in first}
    assert H.publish_level_tables(spark, sales, leases, str(tmp_path)) == first
    assert {name: spark.table(f"`{name}`").count() for name in first} == rows
    gone = f"Municipality{H.RATIOS}"
    assert gone in first
    kept = [df.where(~F.col("source_file").startswith("Municipality")) for df in (sales, leases)]
    assert set(H.publish_level_tables(spark, *kept, str(tmp_path))) == {n for n in first if not n.startswith("Municipality")}
    assert not spark.catalog.tableExists(gone)
