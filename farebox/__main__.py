"""Command line: run one job, or the whole trip report, over a folder of tables.

    python -m farebox list
    python -m farebox run JOB SOURCE_DIR OUTPUT_DIR
    python -m farebox report SOURCE_DIR OUTPUT_ROOT [--run-id ID]

Tables are Parquet, or CSV files with a header with ``--format csv``.  A table that
lies elsewhere is named with ``--table``, as often as needed:

    python -m farebox report . OUTPUT_ROOT --format csv --table yellow_trips=s3a://cabs/yellow

``run`` writes the job's result as JSON Lines to a new ``OUTPUT_DIR``;
``report`` publishes the twelve report results under ``OUTPUT_ROOT/<run id>``.
Spark settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

JOB_PACKAGES = ("farebox.plans", "farebox.streaming")


def discover_jobs() -> dict[str, Callable]:
    """Every public job function: defined in a plans or streaming module and
    taking ``(spark, source_dir)`` as its first two parameters."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(package_name)
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package_name}.{info.name}")
            for name, fn in vars(module).items():
                if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                    continue
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "source_dir"]:
                    jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as JSON Lines")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("output_dir")
    report = sub.add_parser("report", help="publish the twelve trip report results")
    report.add_argument("source_dir")
    report.add_argument("output_root")
    report.add_argument("--run-id", default=None)
    for command in (run, report):
        command.add_argument("--format", default="parquet", choices=("parquet", "csv"))
        command.add_argument("--table", action="append", default=[], metavar="NAME=PATH", help="where a table lies")
    args = parser.parse_args(argv)

    jobs = discover_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return 0

    from pyspark.sql import SparkSession

    from farebox.plans.reports import trip_report_run
    from farebox.sources.raw import TripTables
    from farebox.sources.results import sink_json

    if wrong := [t for t in args.table if "=" not in t]:
        parser.error(f"--table takes NAME=PATH, not {wrong[0]}")
    source = TripTables(args.source_dir, args.format, dict(t.split("=", 1) for t in args.table))
    spark = SparkSession.builder.appName(f"farebox {args.command}").getOrCreate()
    if args.command == "run":
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'python -m farebox list'")
        sink_json(jobs[args.job](spark, source), args.output_dir)
    else:
        trip_report_run(spark, source, root=args.output_root, run_id=args.run_id).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
