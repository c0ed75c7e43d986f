"""Run one job from the command line and write its result as Parquet.

    python -m sparkwrangle daily_trip_stats /data/tables /data/out/daily_trip_stats
    python -m sparkwrangle --list

The job name is a function ``<name>_job`` of one of the ``plans`` modules; it reads the
tables in the data folder and its result goes to a new output folder.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

from pyspark.sql import SparkSession

import sparkwrangle.plans as plans


def available_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"sparkwrangle.plans.{info.name}")
        for name in dir(module):
            if name.endswith("_job") and callable(getattr(module, name)):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparkwrangle")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.data_dir or not args.output:
        parser.error("give a known job name, a data folder and a new output folder")
    spark = SparkSession.builder.appName(f"sparkwrangle-{args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
