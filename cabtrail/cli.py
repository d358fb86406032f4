"""Command-line runner.

* ``python -m cabtrail JOB TABLES_DIR [--output PATH]`` runs one job over a
  tables folder and prints the answer or writes it as Parquet (a new
  folder; an existing path is refused).
* ``python -m cabtrail load TARGET SOURCE...`` checks the landing folders
  and consolidates them into the fact table at TARGET.
* ``python -m cabtrail report {destinations,earnings} FACT ZONES MONTHS TARGET``
  writes a text report from a fact table and the zone and month tables.

With ``spark-submit``, ship the package with ``--py-files`` and call this
module.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import reports as report_lines
from cabtrail.plans import approximate, borders, destinations, drivers, earnings, learning, loading, quality, reports, rides
from cabtrail.plans import streaming as streaming_jobs
from cabtrail.sources import fact_table

JOB_MODULES = [
    destinations,
    earnings,
    drivers,
    quality,
    rides,
    loading,
    borders,
    reports,
    streaming_jobs,
    approximate,
    learning,
]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function ``(spark, tables_dir) -> DataFrame`` of the plans."""
    jobs = {}
    for module in JOB_MODULES:
        for name, value in vars(module).items():
            if not callable(value) or name.startswith("_") or getattr(value, "__module__", "") != module.__name__:
                continue
            if list(inspect.signature(value).parameters) == ["spark", "tables_dir"]:
                jobs[name] = value
    return jobs


def load(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="cabtrail load", description="Consolidate landing folders into a fact table.")
    parser.add_argument("target", help="fact table folder (an earlier table there is set aside)")
    parser.add_argument("sources", nargs="+", help="landing folders or Parquet datasets, one per delivery")
    parser.add_argument("--no-landing-check", action="store_true", help="read the sources without listing them first")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cabtrail-load").getOrCreate()
    written = fact_table.load_fact_table(spark, args.sources, args.target, check_landing=not args.no_landing_check)
    print(written)
    return 0


def report(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="cabtrail report", description="Write a text report from a fact table.")
    parser.add_argument("kind", choices=["destinations", "earnings"])
    parser.add_argument("fact", help="fact table folder written by 'load'")
    parser.add_argument("zones", help="zone table (Parquet)")
    parser.add_argument("months", help="month-name table (Parquet)")
    parser.add_argument("target", help="report folder (an earlier report there is set aside)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cabtrail-{args.kind}-report").getOrCreate()
    trips = fact_table.read_fact_table(spark, args.fact)
    months = spark.read.parquet(args.months)
    if args.kind == "destinations":
        lines = report_lines.destination_report(trips, spark.read.parquet(args.zones), months)
    else:
        lines = report_lines.earnings_report(trips, months)
    print(report_lines.write_report(lines, args.target))
    return 0


def main(argv: list[str] | None = None) -> int:
    if argv is None:
        argv = sys.argv[1:]
    if argv and argv[0] == "load":
        return load(argv[1:])
    if argv and argv[0] == "report":
        return report(argv[1:])
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="cabtrail", description="Run one trip-analytics job on Spark.")
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB", help="job name; see --list")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("--output", help="write the answer as Parquet to this new folder instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print when not writing (default 50)")
    if argv and argv[0] == "--list":
        print("\n".join(sorted(jobs)))
        return 0
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cabtrail-{args.job}").getOrCreate()
    answer = jobs[args.job](spark, args.tables_dir)
    if args.output:
        answer.write.mode("errorifexists").parquet(args.output)
    else:
        answer.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
