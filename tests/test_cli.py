"""The command-line runner writes a job's result."""

from __future__ import annotations

import tempfile

from lakeshore.__main__ import main
from tests.conftest import scale_dir


def test_cli_writes_result(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    main(["plans.trips.trips_missing_locations", scale_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["trips"]
