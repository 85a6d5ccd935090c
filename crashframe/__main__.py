"""Command line: run one job, or the whole standard report.

    python -m crashframe list
    python -m crashframe run top_speeding_makes --data /data/crash --out /out/top --format parquet
    python -m crashframe report --data /data/crash --out /out/report --format csv
    python -m crashframe report --settings report.json

Settings such as the master, executor sizes and ``spark.checkpoint.dir``
come from ``spark-submit`` or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crashframe import queries
from crashframe.plans.batch import default_outputs, report_from_settings, run_crash_report
from crashframe.session import build_session, new_work_dir
from crashframe.sources.sink import write_table
from crashframe.sources.tables import load_crash_tables


def jobs() -> dict:
    """Every ``(spark, data_dir)`` job in ``crashframe.queries`` by name."""
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashframe")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    report = sub.add_parser("report", help="run the ten standard analyses")
    report.add_argument("--settings", help="JSON file naming every input, output and the format, in place of the others")
    for p in (run, report):
        p.add_argument("--data", required=p is run, help="folder holding <table>.parquet")
        p.add_argument("--out", required=p is run, help="output folder")
        p.add_argument("--format", default="parquet", help="csv, parquet, json or orc")
    args = parser.parse_args(argv)

    if args.command == "report" and not args.settings and not (args.data and args.out):
        parser.error("report needs --settings, or --data and --out")
    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip()}")
        return 0
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session("crashframe", conf=conf)
    if args.command == "run":
        write_table(jobs()[args.job](spark, args.data), args.out, args.format)
    else:
        work = new_work_dir(spark, "report")
        if args.settings:
            counts = report_from_settings(spark, args.settings, work)
        else:
            counts = run_crash_report(spark, load_crash_tables(spark, args.data), default_outputs(args.out), work, args.format)
        for row in counts.collect():
            print(f"{row.analysis}: {row.row_count} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
