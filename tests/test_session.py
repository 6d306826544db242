"""Session helpers: the master and the shared work folder."""

from __future__ import annotations

import os
import subprocess
import sys
from types import SimpleNamespace

import pytest

from lakeshore.session import checkpoint_root, work_dir


def test_work_folders_live_under_the_configured_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/")


def test_master_is_kept_unless_given():
    code = "from lakeshore.session import build_session as b; s = b(); print(s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))"
    run = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120,
                         env=os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"},
                         cwd=os.path.dirname(os.path.dirname(__file__)))
    assert run.stdout.split() == ["local[2]", "200"]


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError):
        checkpoint_root(session)
