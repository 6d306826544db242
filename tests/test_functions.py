"""Column functions: base ids (native against the Python rule), dates and ratios."""

from __future__ import annotations

import datetime as dt
from lakeshore.functions.dates import (date_from_file_name, duration_hours, epoch_seconds, level_from_file_name,
                                       period_key, truncate_to_day)
from lakeshore.functions.arith import safe_ratio

# Made-up base numbers covering every branch of the rule.
CASES = {
    "B02884": "s/b44", "B00021": "s/015", "B00003": "a/003", "B00001": "e/001", "B00000": "s/000",
    "B70000": "s/11170", "B-7": "s/-07", "B": "n/0", "bad": "n/0", "": "n/0", None: "n/0",
    "B00012 ": "a/00c", "b00010": "e/00a", "B１２": "n/0", "B-0": "s/000",
    "B9223372036854775807": "s/7fffffffffffffff", "B9223372036854775808": "n/0",
    "B-9223372036854775808": "e/-8000000000000000", "B+5": "n/0", "B1_000": "n/0",
    "B00021\n": "n/0", "B00021\r\n": "n/0", "B00021\u2028": "n/0", "B00021\r": "n/0",
}


def test_dates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 6, 15, 23, 50, 0, 900000), dt.datetime(2021, 6, 16, 0, 0, 1, 100000),
          "MunicipalityWideRealEstateRents_20200331.csv")],
        "a timestamp_ntz, b timestamp_ntz, f string")
    r = df.select(truncate_to_day("a").alias("day"), epoch_seconds("a").alias("ea"),
                  duration_hours("a", "b").alias("h"), date_from_file_name("f").alias("d"),
                  level_from_file_name("f").alias("lvl"), period_key(2020, 3).alias("k3"),
                  period_key(2020, 6).alias("k6")).collect()[0]
    assert r.day == dt.datetime(2021, 6, 15)
    assert r.ea == int(dt.datetime(2021, 6, 15, 23, 50, tzinfo=dt.timezone.utc).timestamp())
    assert r.h == 601 / 3600
    assert r.d == dt.date(2020, 3, 31) and r.lvl == "Municipality"
    assert (r.k3, r.k6) == ("20200331", "20200630")


def test_fraction_of_seconds_is_dropped(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1, 0, 0, 0, 900000), dt.datetime(2021, 1, 1, 0, 0, 1, 100000))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(duration_hours("a", "b")).first()[0] == 1 / 3600


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (6.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [None, None, 3.0]
