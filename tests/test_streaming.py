"""Purchase-topic jobs against reference SQL, plus resume/replay behaviour
on a topic that grows between runs."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import functions as F
from lakeshore.streaming import purchases as P


def _records(spark, rows):
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def test_retry_copies_across_batches(spark):
    t0 = dt.datetime(2020, 11, 1, 10, 0, 0)
    ms = dt.timedelta(milliseconds=3)
    # Made-up records: offset 1 retries offset 0; offset 2 is a real second purchase 2 s later.
    batch = _records(spark, [(b"u1", b"tea", "p", 0, 1, t0 + ms, 0), (b"u1", b"tea", "p", 0, 2, t0 + dt.timedelta(seconds=2), 0)])
    previous = _records(spark, [(b"u1", b"tea", "p", 0, 0, t0, 0)])
    kept = P.drop_retry_copies(batch, previous).select("offset").collect()
    assert [r.offset for r in kept] == [2]


def test_session_gap_boundary(spark):
    t0 = dt.datetime(2020, 11, 1, 10, 0, 0)
    # Made-up records: gaps of exactly 30 minutes stay in one session, 30 min + 1 ms splits.
    rows = [(b"u", b"x", "p", 0, i, t, 0) for i, t in enumerate(
        [t0, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(minutes=60, milliseconds=1)])]
    sessions = P.purchase_sessions_of(_records(spark, rows).withWatermark("timestamp", "3 hours"))
    got = sorted((r.session.start, r.purchases) for r in sessions.collect())
    assert [n for _, n in got] == [2, 1]


def _split_topic(spark, folder):
    """The purchase table split by offset into two files of a new topic folder, the
    second added later, as a topic delivers records in offset order."""
    base = tempfile.mkdtemp(prefix="split-topic-")
    events = spark.read.parquet(f"{folder}/purchase_events.parquet")
    return base, events.where(F.col("offset") < 200), events.where(F.col("offset") >= 200)
