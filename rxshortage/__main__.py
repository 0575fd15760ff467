"""Run one job from the command line and write its result.

    python -m rxshortage risk_scores /data/shortages /data/out/risk_scores --format parquet
    python -m rxshortage --list
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from rxshortage import jobs
from rxshortage.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters) == ["spark", "base_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rxshortage", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master when no session is configured")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.base_dir and args.output) or args.job not in table:
        parser.error("give a known job, the input folder and an output path")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master) if args.master else build_session()
    result = table[args.job](spark, args.base_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
