"""Command line: run one report over a folder of raw tables and write it as Parquet.

    python -m schoolpulse ping_hourly /data/raw /warehouse/ping_hourly --as-of 2025-07-01
    spark-submit schoolpulse/__main__.py consistency_history_frame /data/raw \
        /warehouse/consistency --partition-by snapshot_date

The report name is any function of `schoolpulse.jobs` that takes
(spark, source_dir); `--as-of` and `--table-root` are passed to reports that accept them.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

jobs = importlib.import_module("schoolpulse.jobs")
build_session = importlib.import_module("schoolpulse.session").build_session


def report_names() -> list[str]:
    """Names of the job functions that take (spark, source_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the report and write it."""
    parser = argparse.ArgumentParser(prog="schoolpulse", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=report_names())
    parser.add_argument("source_dir", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("output", help="folder to write the report to (Parquet)")
    parser.add_argument("--as-of", dest="as_of", help="reporting date, YYYY-MM-DD")
    parser.add_argument("--table-root", dest="table_root",
                        help="folder where reports that store a table keep it between runs")
    parser.add_argument("--partition-by", dest="partition_by", action="append", default=[],
                        help="output column to partition the written report by (repeatable)")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "ignore", "append"])
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"schoolpulse-{args.report}")
    fn = getattr(jobs, args.report)
    accepted = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in (("as_of", args.as_of), ("table_root", args.table_root)) if v and k in accepted}
    df = fn(spark, args.source_dir, **kwargs)
    writer = df.write.mode(args.mode)
    if args.partition_by:
        writer = df.hint("rebalance", *args.partition_by).write.mode(args.mode).partitionBy(*args.partition_by)
    writer.parquet(args.output)


if __name__ == "__main__":
    main()
