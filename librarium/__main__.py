"""Run one catalogue job from the command line and write its result.

    python -m librarium recent_fiction /data/catalogue /data/out/recent_fiction
    python -m librarium --list

Jobs that need a model (the embedding jobs) or their own output folders take
Python arguments and are run from code instead; see ``librarium.plans.jobs``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from librarium.plans import jobs


def runnable_jobs() -> dict:
    """Jobs whose only arguments are the session and the tables folder."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name == "table":
            continue
        required = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
        if [p.name for p in required] == ["spark", "tables"]:
            found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m librarium", description="Run one catalogue job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the catalogue's Parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default: fail if the output exists)")
    parser.add_argument("--list", action="store_true", help="list the jobs that can run from here")
    args = parser.parse_args(argv)
    available = runnable_jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables or not args.output:
        parser.error("give a job from --list, a tables folder and an output path")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"librarium-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    result.write.mode(args.mode).format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
