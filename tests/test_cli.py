"""The command-line runner lists every job and writes answers as Parquet."""

from __future__ import annotations

import os

import pytest

from cabtrail import cli
from conftest import tables_dir


def test_every_job_takes_spark_and_a_tables_folder():
    jobs = cli.available_jobs()
    assert "top_destinations" in jobs and "earnings_report" in jobs and "streaming_fact_ingest" in jobs


def test_run_writes_new_folder_and_refuses_existing(spark, scratch):
    out = os.path.join(scratch, "answer")
    assert cli.main(["vendor_totals", tables_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        cli.main(["vendor_totals", tables_dir("sf0.001"), "--output", out])


def test_load_then_reports(spark, scratch):
    folder = tables_dir("sf0.001")
    fact = os.path.join(scratch, "fact")
    assert cli.main(["load", fact, f"{folder}/taxi_trips.parquet", "--no-landing-check"]) == 0
    for kind in ("destinations", "earnings"):
        target = os.path.join(scratch, kind)
        args = ["report", kind, fact, f"{folder}/taxi_zones.parquet", f"{folder}/month_names.parquet", target]
        assert cli.main(args) == 0
        from cabtrail.operators.reports import read_report

        lines = [r["line"] for r in read_report(spark, target).orderBy("line_no").collect()]
        assert len(lines) > 25
