"""Command-line runner: ``python -m tessera list`` and ``python -m tessera run NAME TABLES``.

``run`` executes one job over a folder of raw tables and either shows the
first rows or writes the result as Parquet (``--out``). Works the same under
``spark-submit`` (pass this module's path as the application).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tessera.plans import (bike, bike_months, catalog, census, clicks, crawl, funnel, gamers, ledger,
                           students, survey, trip_profiles, warehouse_views)
from tessera.streaming import bike_stream, funnel_stream, ledger_stream, students_stream

MODULES = [bike, bike_months, warehouse_views, trip_profiles, students, funnel, census, ledger, gamers, survey, crawl, clicks, catalog,
           bike_stream, funnel_stream, ledger_stream, students_stream]
SUFFIX = "_job"


def available_jobs() -> dict:
    """Job name -> function of (spark, tables_dir), from every ``*_job`` in the plan modules."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith(SUFFIX) and fn.__module__ == module.__name__:
                jobs[name[: -len(SUFFIX)]] = fn
    return jobs


def describe(name: str, job) -> str:
    """First docstring line of the function the job runs (or of the job itself)."""
    module = inspect.getmodule(job)
    target = getattr(module, name, None) or job
    doc = inspect.getdoc(target) or inspect.getdoc(job) or ""
    first = " ".join(doc.split("\n\n")[0].split())
    return first.split(". ")[0].rstrip(".") if first else ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of raw tables")
    run.add_argument("name")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name:34} {describe(name, jobs[name])}")
        return 0
    if args.name not in jobs:
        print(f"unknown job {args.name!r}; see 'python -m tessera list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tessera-{args.name}").getOrCreate()
    result = jobs[args.name](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
