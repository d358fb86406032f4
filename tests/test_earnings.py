"""Earnings jobs against their SQL statements on DuckDB, plus edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from cabtrail.operators import earnings as ern
from cabtrail.plans import earnings as plans
from conftest import assert_rows_equal, duck, duck_rows, spark_rows, tables_dir

CASES = [
    (plans.card_fee, plans.CARD_FEE_SQL),
    (plans.earnings_without_suspect_trips, plans.EARNINGS_WITHOUT_SUSPECT_TRIPS_SQL),
    (plans.overall_totals, plans.OVERALL_TOTALS_SQL),
    (plans.overall_earnings_per_mile, plans.OVERALL_EARNINGS_PER_MILE_SQL),
    (plans.vendor_totals, plans.VENDOR_TOTALS_SQL),
    (plans.vendor_earnings_per_trip, plans.VENDOR_EARNINGS_PER_TRIP_SQL),
    (plans.vendor_month_totals, plans.VENDOR_MONTH_TOTALS_SQL),
    (plans.vendor_month_earnings_per_mile, plans.VENDOR_MONTH_EARNINGS_PER_MILE_SQL),
    (plans.earnings_levels, plans.EARNINGS_LEVELS_SQL),
    (plans.card_fee_impact_by_vendor, plans.CARD_FEE_IMPACT_BY_VENDOR_SQL),
    (plans.zone_earnings_per_mile, plans.ZONE_EARNINGS_PER_MILE_SQL),
    (plans.fee_rate_sensitivity, plans.FEE_RATE_SENSITIVITY_SQL),
    (plans.zone_month_earnings_per_mile, plans.ZONE_MONTH_EARNINGS_PER_MILE_SQL),
    (plans.vendor_fee_by_month, plans.VENDOR_FEE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_rows_equal(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


EDGE_SCHEMA = (
    "VendorID bigint, tpep_dropoff_datetime timestamp_ntz, DOLocationID bigint, payment_type bigint, "
    "trip_distance double, fare_amount double, total_amount double"
)


def edge_rows():
    t = dt.datetime
    return [
        (1, t(2022, 1, 10, 8), 236, 1, 2.0, 10.0, 14.0),
        (1, t(2022, 1, 31, 23, 59, 59), 236, 2, 8.0, 20.0, 21.0),
        (1, t(2022, 2, 1), 237, 1, 1.0, 5.0, 8.0),
        (2, t(2023, 1, 1, 0, 10), 237, 1, 4.0, 25.0, 30.0),
        (2, t(2022, 1, 15, 12), 56, None, 1.0, 5.0, 6.0),
        (2, t(2022, 1, 16, 12), 57, 1, 3.0, None, 12.0),
        (2, t(2022, 1, 17, 12), 264, 1, 2.0, -10.0, -12.0),
        (2, t(2022, 1, 18, 12), 265, 2, 0.0, 3.0, 4.0),
        (6, None, 161, 0, 5.0, 40.0, 45.0),
        (5, t(2022, 3, 5, 12), 1, 0, 0.0, 50.0, 60.0),
        (None, t(2022, 4, 1, 12), 0, 2, 8.0, 1.0, 1.0),
        (6, t(2022, 5, 1, 12), 266, 2, 40.0, 100.0, 107.0),
        (6, t(2022, 6, 1, 12), None, 2, None, 3.0, 4.0),
        (6, t(2022, 7, 1, 12), -1, 2, 2.0, 3.0, None),
    ]


def test_card_fee_edge_rows(spark):
    df = spark.createDataFrame(edge_rows(), EDGE_SCHEMA)
    fees = [r["total_amount_with_fee"] for r in ern.card_fee(df).collect()]
    expected = [14.2, 21.0, 8.1, 30.5, 6.0, None, -12.2, 4.0, 45.0, 60.0, 1.0, 107.0, 4.0, None]
    for got, want in zip(fees, expected):
        assert (got is None and want is None) or abs(got - want) < 1e-9


def test_earnings_levels_edge_rows(spark):
    df = spark.createDataFrame(edge_rows(), EDGE_SCHEMA)
    rows = {(r["level"], r["vendor_id"], r["month"]): r for r in ern.earnings_levels(df).collect()}
    overall = rows[("overall", None, None)]
    assert overall["trip_count"] == 14 and overall["total_distance"] == 76.0
    assert round(overall["earnings_per_mile"], 4) == 3.9474
    assert round(overall["earnings_per_mile_with_fee"], 4) == 3.7974
    assert round(overall["earnings_per_trip"], 4) == 21.4286
    v5 = rows[("vendor", 5, None)]
    assert v5["earnings_per_mile"] is None and v5["earnings_per_trip"] == 60.0
    v6 = rows[("vendor", 6, None)]
    assert v6["trip_count"] == 4 and v6["earnings_per_trip"] == 39.0
    v2 = rows[("monthly", 2, 1)]
    assert v2["trip_count"] == 5 and round(v2["earnings_per_mile_with_fee"], 4) == 2.83
    assert rows[("monthly", 6, 7)]["earnings_per_mile"] is None
    assert ("monthly", 6, None) not in rows
    assert ("vendor", None, None) in rows


def test_vendor_counts_add_up(spark):
    folder = tables_dir("sf0.01")
    trips = spark.read.parquet(f"{folder}/taxi_trips.parquet")
    total = sum(r["trip_count"] for r in ern.vendor_totals(trips).collect())
    assert total == trips.count()


def test_zero_fee_rate_changes_nothing_when_fares_known(spark):
    df = spark.createDataFrame([r for r in edge_rows() if r[5] is not None and r[6] is not None], EDGE_SCHEMA)
    rows = {r["fee_rate"]: r for r in ern.fee_rate_sensitivity(df).collect()}
    plain = ern.overall_earnings_per_mile(df).first()
    assert rows[0.0]["earnings_per_mile"] == pytest.approx(plain["earnings_per_mile"])


def test_destinations_on_edge_rows(spark):
    from cabtrail.operators.destinations import top_destinations

    df = spark.createDataFrame(edge_rows(), EDGE_SCHEMA)
    zones = spark.read.parquet(f"{tables_dir('sf0.001')}/taxi_zones.parquet")
    rows = {(r["month"], r["rank"]): (r["zone_id"], r["trip_count"], r["zone_label"]) for r in top_destinations(df, zones).collect()}
    assert len(rows) == 11
    assert [rows[(1, rank)][:2] for rank in range(1, 6)] == [(236, 2), (56, 1), (57, 1), (237, 1), (264, 1)]
    assert [rows[(m, 1)][0] for m in range(2, 8)] == [237, 1, 0, 266, None, -1]
    assert all(rows[(m, 1)][2] is None for m in (4, 5, 6, 7))
    assert rows[(1, 1)][2] is not None
