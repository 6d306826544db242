"""Ship modules that run Python inside Spark tasks by value.

Functions handed to ``mapInArrow``, Python UDFs and stateful stream
operators are pickled and run in Python workers on the executors.  Those
workers need not have this package installed, so the few modules holding
task-side code are registered to be pickled by value, together with the
code they call.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
