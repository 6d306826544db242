"""Ratios kept current by delivery, against the table built anew after each one.

The deliveries are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from lakeshore.plans import ratio_updates as U
from lakeshore.plans.housing import ratio_frame
from lakeshore.plans.housing_loads import land_archives, load_warehouse, warehouse_tables
from tests.conftest import assert_same_rows
from tests.test_housing_loads import RENTS_HEAD, SALES_HEAD, SALES_HEAD_NO_FICT, _zip

SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def deliveries(n: int) -> list[tuple]:
    pick = random.Random(2)
    sale = lambda area, head: (f"{area};{'0;' if head is SALES_HEAD else ''}F{pick.randint(1, 3)};D;G;{pick.choice(['VENTEIMMEUB'] * 3 + ['AUTRE'])};200;"
                               f"{pick.randint(1, 3)};1;{pick.randint(1, 3)}00000;3;4;5;6")
    lease = lambda area: f"{area};F{pick.randint(1, 3)};D;G;NEW;PRIVATE;PRIVATE;{pick.randint(1, 3)};1;{pick.randint(0, 2)}00;3;4;5;6;7;8;9"
    out = []
    for k in range(n):
        quarter, head = pick.choice(["20200331", "20200630"]), pick.choice([SALES_HEAD, SALES_HEAD_NO_FICT])
        areas = [f"0{pick.randint(1, 4)}000" for _ in range(4)]
        members = {}
        if k % 3 != 1:
            members[f"RegionalWideRealEstateTransactions_{quarter}.csv"] = "\r\n".join([head, *(sale(a, head) for a in areas)]) + "\r\n"
        if k % 3 != 2:
            members[f"RegionalWideRealEstateRents_{quarter}.csv"] = "\r\n".join([RENTS_HEAD, *(lease(a) for a in areas)]) + "\r\n"
        content = _zip(members)
        # Two deliveries share each time, so that their paths decide.
        out.append((f"file:/l/{k:02d}.zip", dt.datetime(2020, 4, 1 + k // 2), len(content), content))
    return out


def rebuilt(spark, archives) -> dict:
    base = tempfile.mkdtemp(prefix="ratio-whole-")
    land_archives(spark, archives, f"{base}/lake", write_csv=False)
    load_warehouse(spark, f"{base}/lake", f"{base}/warehouse")
    return {(r.NISCode, r.Date): tuple(r) for r in ratio_frame(*warehouse_tables(spark, f"{base}/warehouse")).drop("level").collect()}


@pytest.fixture(scope="module")
def stages(spark):
    """The deliveries and the table after each of them."""
    rows = deliveries(7)
    return rows, [rebuilt(spark, spark.createDataFrame(rows[:k + 1], SCHEMA)) for k in range(len(rows))]


def test_log_follows_the_table(spark, stages):
    rows, tables = stages
    base = tempfile.mkdtemp(prefix="ratio-once-")
    U.take_in(spark, spark.createDataFrame(rows, SCHEMA), base)
    assert_same_rows(U.current_ratios(spark, base), tables[-1].values())
    log = {(r.path, r.NISCode, r.Date): r for r in U.committed(spark, base, "log").collect()}
    before = {}
    for (path, *_), table in zip(rows, tables):
        changed = {key for key in table if before.get(key) != table[key]}
        logged = {key[1:] for key in log if key[0] == path}
        assert changed <= logged
        for key in logged:
            entry = log[(path, *key)]
            assert entry.change == ("revised" if key in before else "added")
            assert (entry.RentP50, entry.PriceP50, entry.PriceToRentRatio) == pytest.approx((table[key][2], table[key][5], table[key][9]))
        before = table


def test_runs_and_restarts_change_nothing(spark, stages):
    rows, tables = stages
    once, often = tempfile.mkdtemp(prefix="ratio-a-"), tempfile.mkdtemp(prefix="ratio-b-")
    U.take_in(spark, spark.createDataFrame(rows, SCHEMA), once)
    U.take_in(spark, spark.createDataFrame(rows[:3], SCHEMA), often)
    # Rows of a run that stopped before its archives were listed don't count.
    half = spark.createDataFrame([("leases", "01000", dt.date(2020, 3, 31), 1, 2, "stopped")], U.TABLES["rows"])
    half.write.mode("append").parquet(f"{often}/rows")
    for _ in range(2):
        U.take_in(spark, spark.createDataFrame(rows, SCHEMA), often)
    assert_same_rows(U.current_ratios(spark, often), tables[-1].values())
    assert_same_rows(U.committed(spark, often, "log").drop("run"), U.committed(spark, once, "log").drop("run").collect())
