"""Shifts, waits and overlaps of drivers, worked out by hand and for a driver
with a third of all trips."""

from __future__ import annotations

import datetime as dt

from cabtrail.operators.shifts import driver_shifts, simultaneous_driver_trips, wait_after_dropoff

SCHEMA = (
    "driver_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, DOLocationID long,"
    " trip_distance double, total_amount double"
)


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2022, 1, day, hour, minute)


TRIPS = [
    (1, at(1, 20), at(1, 21), 7, 2.0, 10.0),
    (1, at(2, 1), at(2, 1, 30), 7, None, 20.0),  # exactly 4 hours later: the same shift, over midnight
    (1, at(2, 5, 31), at(2, 6), 8, 1.0, 5.0),  # a minute too late: a new shift
    (1, at(2, 5, 40), at(2, 5, 50), 8, 1.0, 5.0),
    (2, at(3, 9), at(3, 9), 9, None, None),  # no time at all
    (2, at(3, 9), at(3, 9, 20), 9, None, None),
    (3, at(4, 8), at(5, 9), 7, 1.0, 1.0),  # longer than a day
    (4, at(4, 8), at(4, 7), 7, 1.0, 1.0),  # ends before it begins
    (None, at(4, 8), at(4, 9), 7, 1.0, 1.0),
]


def test_shifts(spark):
    rows = sorted(map(tuple, driver_shifts(spark.createDataFrame(TRIPS, SCHEMA)).collect()))
    assert rows == [
        (1, at(1, 20), at(2, 1, 30), 2, 2.0, 30.0, 30 / 5.5),
        (1, at(2, 5, 31), at(2, 6), 2, 2.0, 10.0, 10 / (29 / 60)),
        (2, at(3, 9), at(3, 9, 20), 2, None, None, None),
    ]


def test_waits(spark):
    rows = {r["zone_id"]: tuple(r)[1:] for r in wait_after_dropoff(spark.createDataFrame(TRIPS, SCHEMA)).collect()}
    # zone 7: 21:00 to 1:00; after 1:30 the next pick-up is too late.  Zone 8: the trip to 6:00 and
    # that to 5:50 have none.  Zone 9: the trip without length is not followed by one of the same moment.
    assert rows == {7: (2, 1, 0.5, 240.0), 8: (2, 0, 0.0, None), 9: (2, 0, 0.0, None)}


def test_overlaps(spark):
    trips = [
        (1, at(1, 8), at(1, 9)), (1, at(1, 9), at(1, 10)),  # touching is not overlapping
        (2, at(1, 8), at(3, 9)), (2, at(2, 9), at(2, 10)), (2, at(2, 10), at(2, 11)), (2, at(4, 1), at(4, 2)),
        (3, at(1, 23), at(2, 1)), (3, at(2, 1), at(2, 2)),  # alone over midnight
        (4, at(1, 8), at(1, 9)), (4, at(1, 8), at(1, 9)),  # one trip, delivered twice
        (5, at(1, 8), at(1, 8)),
    ]
    rows = simultaneous_driver_trips(spark.createDataFrame([(*t, 1, 1.0, 1.0) for t in trips], SCHEMA)).collect()
    assert sorted(map(tuple, rows)) == [(1, 2, 0, 1), (2, 4, 3, 2), (3, 2, 0, 1), (4, 1, 0, 1)]


def test_a_driver_with_a_third_of_all_trips_is_sorted_day_by_day(spark):
    busy = [(0, at(d, h, m), at(d, h, m) + dt.timedelta(minutes=3), 5, 1.0, 1.0) for d in range(1, 29) for h in range(8, 18) for m in range(0, 60, 5)]
    others = [(1 + k % 500, at(1 + k % 28, 12), at(1 + k % 28, 13), 6, 1.0, 1.0) for k in range(2 * len(busy))]
    trips = spark.createDataFrame(busy + others, SCHEMA)
    shifts = [r for r in driver_shifts(trips).collect() if r["driver_id"] == 0]
    assert len(shifts) == 28 and {r["trip_count"] for r in shifts} == {120}
    waits = {r["zone_id"]: r for r in wait_after_dropoff(trips).collect()}
    assert waits[5]["followed_trips"] == len(busy) - 28 and waits[5]["average_wait_minutes"] == 2.0
    assert (0, len(busy), 0, 1) in {tuple(r) for r in simultaneous_driver_trips(trips).collect()}
    for job in (driver_shifts, wait_after_dropoff, simultaneous_driver_trips):
        plan = job(trips)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(driver_id" in plan and ", day" in plan  # no trip is sorted by driver alone
