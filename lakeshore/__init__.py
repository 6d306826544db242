"""Trip, housing-market and purchase-stream analytics on Apache Spark.

Every job is a DataFrame-in, DataFrame-out function; only the modules in
``sources`` and ``sinks`` touch storage.  See the README for the job list.
"""

__version__ = "0.1.0"
