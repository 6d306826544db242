"""Jobs: trip questions, trip models, housing ratios and the load pipelines.

Each job is a function of ``(spark, folder, ...)`` that reads the named
tables in ``folder`` and returns a DataFrame; the transforms they are built
from take and return DataFrames.
"""
