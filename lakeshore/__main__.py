"""Run one job from the command line and write its result.

    python -m lakeshore plans.housing.price_to_rent /data/tables --out /data/out/price_to_rent

The job is named by its module path under ``lakeshore`` and function name;
it is called as ``job(spark, folder)`` and its result is written as Parquet
to ``--out`` (or shown, when no output is given).
"""

from __future__ import annotations

import argparse
import importlib

from lakeshore.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakeshore", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under lakeshore, e.g. plans.trips.busiest_pickup_zones")
    parser.add_argument("folder", help="folder holding the input tables as {name}.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--master", default=None, help="Spark master when no session is configured")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"lakeshore.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
