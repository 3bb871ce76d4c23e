"""Run one job of the catalogue and write its result as Parquet.

    python -m crease JOB TABLES_ROOT OUTPUT [--master local[8]]

JOB is a job name (``python -m crease --list`` prints them), TABLES_ROOT the
folder of the league's Parquet tables and OUTPUT a new folder for the
result; an existing OUTPUT is never overwritten.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crease.plans import catalog


def job_names() -> list[str]:
    """Public functions of the catalogue taking (spark, root, ...)."""
    names = []
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crease", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master when no session is configured")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_root and args.output):
        parser.error("JOB, TABLES_ROOT and OUTPUT are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    from crease.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    getattr(catalog, args.job)(spark, args.tables_root).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
