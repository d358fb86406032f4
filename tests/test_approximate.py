"""Approximate jobs checked against exact answers and their stated bounds."""

from __future__ import annotations

import bisect

import pytest

from cabtrail.operators import approximate as approx
from cabtrail.operators import earnings as ern
from cabtrail.plans import approximate as plans
from cabtrail.plans import destinations as exact
from conftest import duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_drivers_within_bound(spark, scale):
    folder = tables_dir(scale)
    got = {(r[0], r[1]): r[2] for r in plans.approx_distinct_drivers_by_zone_month(spark, folder).collect()}
    truth = {
        (r[0], r[1]): r[2]
        for r in duck(folder).execute(
            "SELECT CAST(month(tpep_dropoff_datetime) AS INT), DOLocationID, count(DISTINCT driver_id) FROM taxi_trips "
            "WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    assert got.keys() == truth.keys()
    for key, n in truth.items():
        assert abs(got[key] - n) <= 0.05 * n + 1, key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quartiles_within_rank_error(spark, scale):
    folder = tables_dir(scale)
    got = {r["vendor_id"]: r for r in plans.approx_earnings_per_mile_quantiles(spark, folder).collect()}
    rates = {}
    for vendor, rate in duck(folder).execute(
        "SELECT VendorID, total_amount / trip_distance FROM taxi_trips WHERE trip_distance > 0 AND total_amount IS NOT NULL"
    ).fetchall():
        rates.setdefault(vendor, []).append(rate)
    assert got.keys() == rates.keys()
    for vendor, values in rates.items():
        values.sort()
        n = len(values)
        assert got[vendor]["rated_trips"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[vendor][col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo <= (q + 0.01) * n + 1 and hi >= (q - 0.01) * n - 1, (vendor, col)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_destinations_within_bound(spark, scale):
    folder = tables_dir(scale)
    ranks = exact.destination_ranks(spark, folder).collect()
    counts, n, c5 = {}, {}, {}
    for r in ranks:
        counts[(r["month"], r["zone_id"])] = r["trip_count"]
        n[r["month"]] = n.get(r["month"], 0) + r["trip_count"]
        if r["rank"] == 5:
            c5[r["month"]] = r["trip_count"]
    got = plans.approx_top_destinations(spark, folder).collect()
    for r in got:
        m = r["month"]
        true = counts[(m, r["zone_id"])]
        assert abs(r["trip_count"] - true) <= 0.01 * n[m]
        assert true >= c5.get(m, 0) - 0.02 * n[m]
    returned = {(r["month"], r["zone_id"]) for r in got}
    for (m, z), c in counts.items():
        if c > c5.get(m, 0) + 0.02 * n[m]:
            assert (m, z) in returned


def test_top_zones_with_one_hot_zone_and_many_partitions(spark):
    # Made-up trips: one zone holds a third of the rows, many zones hold one each.
    rows = [(1, 236)] * 3000 + [(1, z) for z in range(1, 6001)] + [(1, None)] * 50
    df = spark.createDataFrame(rows, "m int, zone bigint").repartition(7)
    trips = df.selectExpr(
        "make_timestamp_ntz(2022, m, 1, 0, 0, 0) AS tpep_dropoff_datetime", "zone AS DOLocationID"
    )
    top = approx.approx_top_destinations(trips, k=5, tracked=1024).collect()
    assert top[0]["zone_id"] == 236
    assert abs(top[0]["trip_count"] - 3001) <= 3.5 * 9050 / 1024
    assert top[1]["zone_id"] is None
    assert abs(top[1]["trip_count"] - 50) <= 3.5 * 9050 / 1024


def test_sample_with_full_fraction_is_exact(spark):
    trips = spark.read.parquet(f"{tables_dir('sf0.01')}/taxi_trips.parquet")
    full = approx.sampled_overall_earnings_per_mile(trips, fraction=1.0).first()
    exact_rate = ern.overall_earnings_per_mile(trips).first()
    assert full["earnings_per_mile"] == pytest.approx(exact_rate["earnings_per_mile"])
    part = plans.sampled_overall_earnings_per_mile(spark, tables_dir("sf0.1")).first()
    assert 0 < part["sampled_trips"] < trips.count()


def test_sampled_rate_is_near_the_exact_one(spark):
    from cabtrail.operators.approximate import sampled_overall_earnings_per_mile
    from cabtrail.operators.earnings import overall_earnings_per_mile

    trips = spark.read.parquet(f"{tables_dir('sf0.1')}/taxi_trips.parquet")
    exact = overall_earnings_per_mile(trips).first()["earnings_per_mile"]
    for seed in (1, 2, 3):
        estimate = sampled_overall_earnings_per_mile(trips, seed=seed).first()["earnings_per_mile"]
        assert abs(estimate / exact - 1) < 0.05
