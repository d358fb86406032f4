"""Property tests: generated trips with NULLs, repeats and odd values, checked
against brute-force Python versions of the same definitions."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabtrail.operators import earnings as ern
from cabtrail.operators.destinations import monthly_top_zones

SCHEMA = (
    "VendorID bigint, tpep_dropoff_datetime timestamp_ntz, DOLocationID bigint, payment_type bigint, "
    "trip_distance double, fare_amount double, total_amount double"
)

money = st.one_of(st.none(), st.sampled_from([0.0, -12.5, 3.0, 10.25, 52.0, 1000.0]))
trip = st.tuples(
    st.sampled_from([1, 2, 5, 6, None]),
    st.one_of(
        st.none(),
        st.datetimes(min_value=dt.datetime(2021, 12, 30), max_value=dt.datetime(2023, 1, 2)).map(
            lambda d: d.replace(microsecond=0)
        ),
    ),
    st.sampled_from([1, 2, 3, 236, 0, 266, -1, None]),
    st.sampled_from([0, 1, 2, 3, 4, None]),
    st.one_of(st.none(), st.sampled_from([0.0, -1.5, 0.5, 3.25, 60000.0])),
    money,
    money,
)
trips_strategy = st.lists(trip, min_size=1, max_size=60).map(lambda rows: rows + rows[: len(rows) // 3])


def fee(row):
    _, _, _, pay, _, fare, total = row
    if pay == 1:
        return None if fare is None or total is None else total + 0.02 * fare
    return total


def brute_top(rows, k):
    counts = {}
    for r in rows:
        if r[1] is None:
            continue
        key = (r[1].month, r[2])
        counts[key] = counts.get(key, 0) + 1
    out = {}
    for month in {m for m, _ in counts}:
        zones = [(z, c) for (m, z), c in counts.items() if m == month]
        zones.sort(key=lambda zc: (-zc[1], zc[0] is None, zc[0] if zc[0] is not None else 0))
        for rank, (z, c) in enumerate(zones[:k], start=1):
            out[(month, rank)] = (z, c)
    return out


def nsum(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def div(a, b):
    return None if a is None or b is None or b == 0 else a / b


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trips_strategy, k=st.integers(min_value=1, max_value=6))
def test_monthly_top_zones_match_brute_force(spark, rows, k):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["month"], r["rank"]): (r["zone_id"], r["trip_count"]) for r in monthly_top_zones(df, k).collect()}
    assert got == brute_top(rows, k)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=trips_strategy)
def test_earnings_levels_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["level"], r["vendor_id"], r["month"]): r for r in ern.earnings_levels(df).collect()}
    groups = {("overall", None, None): rows}
    for r in rows:
        groups.setdefault(("vendor", r[0], None), []).append(r)
        if r[1] is not None:
            groups.setdefault(("monthly", r[0], r[1].month), []).append(r)
    assert set(got) == set(groups)
    for key, members in groups.items():
        g = got[key]
        d = nsum([r[4] for r in members])
        e = nsum([r[6] for r in members])
        f = nsum([fee(r) for r in members])
        assert g["trip_count"] == len(members)
        assert close(g["total_distance"], d)
        assert close(g["earnings_per_mile"], div(e, d))
        assert close(g["earnings_per_mile_with_fee"], div(f, d))
        assert close(g["earnings_per_trip"], div(e, len(members)))
        assert close(g["earnings_per_trip_with_fee"], div(f, len(members)))
