"""Fares, shared rides, onward earnings and the public release: against SQL, and on
small trips whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from cabtrail.operators import fares, onward, release, sharing, yearly
from cabtrail.plans import earnings, quality, reports, rides
from cabtrail.sources import tablestore
from cabtrail.sources.tables import TRIP_SCHEMA, read_backfill, read_months, read_trips, read_zones
from conftest import assert_rows_equal, duck, duck_rows, spark_rows, tables_dir

JOBS = {
    rides.total_amount_check: rides.TOTAL_AMOUNT_CHECK_SQL,
    rides.unusual_fares: rides.UNUSUAL_FARES_SQL,
    rides.shared_ride_potential: rides.SHARED_RIDE_POTENTIAL_SQL,
    rides.zone_onward_earnings: rides.ZONE_ONWARD_EARNINGS_SQL,
    rides.public_trip_release: rides.PUBLIC_TRIP_RELEASE_SQL,
    quality.month_delivery_progress: quality.MONTH_DELIVERY_PROGRESS_SQL,
    earnings.backfill_restatement: earnings.BACKFILL_RESTATEMENT_SQL,
    reports.yearly_reports: reports.YEARLY_REPORTS_SQL,
}
NOON = dt.datetime(2022, 5, 1, 12)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_matches_sql(spark, job):
    tables = tables_dir("sf0.01")
    assert_rows_equal(spark_rows(job(spark, tables)), duck_rows(duck(tables), JOBS[job]))


def trips_of(spark, rows):
    """Trips with the given values; all others are NULL."""
    usual = dict.fromkeys(TRIP_SCHEMA.names) | {"tpep_pickup_datetime": NOON, "source_file": "f"}
    return spark.createDataFrame([tuple((usual | r).values()) for r in rows], TRIP_SCHEMA)


def test_totals_against_their_charges(spark):
    right = {"VendorID": 1, "total_amount": 3.3, **dict.fromkeys(fares.CHARGES, 0.0), "fare_amount": 1.1, "extra": 2.2}
    rows = [right, right, right | {"total_amount": None}, right | {"extra": None}, {"VendorID": None, "total_amount": -2.5}]
    found = {tuple(map(str, r))[:4] for r in fares.total_amount_check(trips_of(spark, rows)).collect()}
    assert found == {("1", "0.00", "False", "2"), ("1", "None", "False", "1"), ("1", "2.20", "True", "1"), ("None", "-2.50", "True", "1")}


def test_a_fare_of_exactly_three_times_the_usual_one_is_no_fault(spark):
    route = lambda to, amounts: [{"PULocationID": 1, "DOLocationID": to, "fare_amount": a} for a in amounts]
    rows = route(2, [14.1] * 30 + [42.3, 42.31, 4.7, 4.69, -5.0, None]) + route(3, [1.0] * 18 + [99.0]) + route(None, [1.0] * 30 + [99.0])
    rows += route(4, [10.0] * 10 + [11.0] * 10 + [31.5, 31.51, 3.5, 3.49])  # middle fares 10 and 11
    found = sorted((r["dropoff_zone"], r["fare_amount"], r["usual_fare"], r["route_trips"]) for r in fares.unusual_fares(trips_of(spark, rows)).collect())
    assert found == [(2, 4.69, 14.1, 34), (2, 42.31, 14.1, 34), (4, 3.49, 10.5, 24), (4, 31.51, 10.5, 24)]


def most_pairs(minutes):
    """The most pairs at most five minutes apart, by trying all ways."""
    if len(minutes) < 2:
        return 0
    first, *rest = minutes
    return max([most_pairs(rest)] + [1 + most_pairs(rest[:k] + rest[k + 1 :]) for k, m in enumerate(rest) if abs(m - first) <= 5])


def test_shared_pairs_are_the_most_possible(spark):
    rng = np.random.default_rng(3)
    zones = spark.createDataFrame([(z,) for z in (*range(1, 8), 264)], "LocationID long")
    midnight = dt.datetime(2022, 5, 2)
    starts = {(p, d): rng.integers(-20, 20, rng.integers(1, 9)).tolist() for p, d in itertools.product(range(1, 8), repeat=2)}
    ride = lambda p, d, m: {"PULocationID": p, "DOLocationID": d, "passenger_count": 2.0, "tpep_pickup_datetime": midnight + dt.timedelta(minutes=m)}
    rows = [ride(p, d, m) | {"fare_amount": float(k)} for (p, d), all_of in starts.items() for k, m in enumerate(all_of)]
    extra = [rows[0], ride(264, 1, 0), ride(1, 99, 0), ride(1, 1, 0) | {"passenger_count": 3.0}, ride(1, 1, 0) | {"is_cancelled": True}]
    found = {(r["pickup_zone"], r["dropoff_zone"]): (r["trip_count"], r["shared_pairs"]) for r in sharing.shared_ride_potential(trips_of(spark, rows + extra), zones).collect()}
    assert found == {route: (len(all_of), most_pairs(all_of)) for route, all_of in starts.items()}


def test_onward_earnings_solve_their_equations(spark):
    flows = [(1, 2, 10.0), (1, 1, 20.0), (2, 1, 5.0), (2, None, 7.0), (3, 9, -4.0), (4, 4, 1.0), (None, 1, 9.0), (5, 1, None)]
    rows = [{"PULocationID": p, "DOLocationID": d, "total_amount": t} for p, d, t in flows]
    found = {r["zone_id"]: tuple(r)[1:] for r in onward.zone_onward_earnings(trips_of(spark, rows)).collect()}
    one, two = np.linalg.solve([[1 - 0.45, -0.45], [-0.45, 1]], [15.0, 6.0])
    expected = {1: (2, 15.0, one), 2: (2, 6.0, two), 3: (1, -4.0, -4.0), 4: (1, 1.0, 10.0)}
    assert found.keys() == expected.keys()
    for zone, values in expected.items():
        assert found[zone] == pytest.approx(values, rel=1e-12)


def test_release_hides_every_driver_in_a_crowd(spark, scratch):
    zones = spark.createDataFrame([(1, "North"), (2, "North"), (3, "South")], "LocationID long, Borough string")
    ride = lambda to, driver, day=1: {"PULocationID": 1, "DOLocationID": to, "driver_id": driver, "total_amount": float(driver or 0), "tpep_pickup_datetime": dt.datetime(2022, 5, day, 8, (driver or 0) * 7 % 60)}
    rows = [ride(1, n) for n in (*range(5), None)]  # five drivers between two zones
    rows += [ride(2, n) for n in range(4)] + [ride(2, 3)] * 9  # four only, however many trips
    rows += [ride(3, n) for n in range(2)] + [ride(None, 9)]
    rows += [ride(1, n, day=2) for n in range(3)] + [ride(2, n, day=2) for n in range(2, 5)]  # five in the borough
    target = os.path.join(scratch, "release")
    for _ in range(2):  # the second release replaces the first
        found = spark.read.parquet(release.release_trips(trips_of(spark, rows), zones, target)).collect()
    counts = {r["level"]: r["trips"] for r in spark.read.parquet(f"{target}/counts").collect()}
    # day 1: what the first level leaves has drivers 0 to 3 and 9, enough for the day alone
    assert counts == {"zone": 6, "day": 16, "borough": 6} and sum(counts.values()) == len(rows) == len(found)
    assert {(r["level"], r["pickup_zone"], r["pickup_borough"]) for r in found} == {("zone", 1, "North"), ("borough", None, "North"), ("day", None, None)}
    few = spark.read.parquet(release.release_trips(trips_of(spark, rows[6:10]), zones, target))
    assert few.count() == 0 and [tuple(r) for r in spark.read.parquet(f"{target}/counts").collect()] == [("withheld", 4)]


def test_a_stopped_yearly_run_leaves_all_earlier_results(spark, scratch, monkeypatch):
    tables = tables_dir("sf0.001")
    zones, months = read_zones(spark, tables), read_months(spark, tables)
    trips, backfill = read_trips(spark, tables), read_backfill(spark, tables)
    target = os.path.join(scratch, "year")
    yearly.publish_year(spark, [trips, backfill], zones, months, target)
    before = yearly.read_reports(spark, target).collect()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(tablestore, "publish_folder", stop)
        with pytest.raises(KeyboardInterrupt):
            yearly.publish_year(spark, [trips.limit(50)], zones, months, target)
    assert yearly.read_reports(spark, target).collect() == before
    # rows that are delivered again change no line
    yearly.publish_year(spark, [trips, backfill, trips, backfill], zones, months, target)
    assert yearly.read_reports(spark, target).collect() == before
