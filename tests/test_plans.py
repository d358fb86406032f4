"""Plan checks: scans read only the columns they need, filters reach the
Parquet reader, and no Python runs on trip rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cabtrail.plans import destinations as dst
from cabtrail.plans import earnings as ern
from conftest import tables_dir

NEEDED = {
    dst.top_destinations: {"tpep_dropoff_datetime", "DOLocationID"},
    dst.destination_counts: {"tpep_dropoff_datetime", "DOLocationID"},
    ern.overall_totals: {"payment_type", "fare_amount", "total_amount", "trip_distance"},
    ern.overall_earnings_per_mile: {"payment_type", "fare_amount", "total_amount", "trip_distance"},
    ern.vendor_totals: {"VendorID", "payment_type", "fare_amount", "total_amount", "trip_distance"},
    ern.vendor_earnings_per_trip: {"VendorID", "payment_type", "fare_amount", "total_amount", "trip_distance"},
    ern.vendor_month_totals: {
        "VendorID", "tpep_dropoff_datetime", "payment_type", "fare_amount", "total_amount", "trip_distance"
    },
    ern.vendor_month_earnings_per_mile: {
        "VendorID", "tpep_dropoff_datetime", "payment_type", "fare_amount", "total_amount", "trip_distance"
    },
}


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _trip_scans(plan: str) -> list[set[str]]:
    scans = []
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        cols = {part.split(":")[0] for part in schema.split(",")}
        if "LocationID" not in cols:
            scans.append(cols)
    return scans


@pytest.mark.parametrize("job", list(NEEDED), ids=[j.__name__ for j in NEEDED])
def test_scan_reads_only_needed_columns(spark, job):
    plan = formatted_plan(job(spark, tables_dir("sf0.01")))
    scans = _trip_scans(plan)
    assert scans, plan
    for cols in scans:
        assert cols <= NEEDED[job], cols
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert len(re.findall(r"Location: InMemoryFileIndex \[[^\]]*taxi_trips", plan)) == 1


def test_year_restriction_is_pushed_to_parquet(spark):
    plan = formatted_plan(dst.top_destinations_year(spark, tables_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(tpep_dropoff_datetime", plan)
    assert re.search(r"LessThan\(tpep_dropoff_datetime", plan)


def test_monthly_ranking_limits_before_the_window(spark):
    df = dst.top_destinations(spark, tables_dir("sf0.01"))
    plan = formatted_plan(df)
    assert "WindowGroupLimit" in plan


def test_month_filter_prunes_month_partitions(spark, scratch):
    import os

    from cabtrail.operators.destinations import in_month
    from cabtrail.sources import fact_table
    from cabtrail.sources.tables import read_trips

    trips = read_trips(spark, tables_dir("sf0.001"))
    path = fact_table.write_partitioned_by_month(trips, os.path.join(scratch, "bymonth"))
    july = in_month(spark.read.parquet(path), 7)
    plan = formatted_plan(july)
    assert re.search(r"PartitionFilters: \[[^\]]*\(month#\d+ = 7\)", plan), plan
    assert sorted(map(tuple, july.collect()), key=str) == sorted(map(tuple, in_month(trips, 7).collect()), key=str)
