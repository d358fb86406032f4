"""Destination jobs against their SQL statements on DuckDB."""

from __future__ import annotations

import pytest

from cabtrail.plans import destinations as plans
from conftest import assert_rows_equal, duck, duck_rows, spark_rows, tables_dir

CASES = [
    (plans.top_destinations, plans.TOP_DESTINATIONS_SQL),
    (plans.destination_counts, plans.DESTINATION_COUNTS_SQL),
    (plans.destination_ranks, plans.DESTINATION_RANKS_SQL),
    (plans.month_filter, plans.MONTH_FILTER_SQL),
    (plans.top_destinations_one_month, plans.TOP_DESTINATIONS_ONE_MONTH_SQL),
    (plans.month_trip_calendar, plans.MONTH_TRIP_CALENDAR_SQL),
    (plans.zone_dimension, plans.ZONE_DIMENSION_SQL),
    (plans.top_destinations_year, plans.TOP_DESTINATIONS_YEAR_SQL),
    (plans.top_destinations_by_vendor, plans.TOP_DESTINATIONS_BY_VENDOR_SQL),
    (plans.top_destination_distribution, plans.TOP_DESTINATION_DISTRIBUTION_SQL),
    (plans.top_destination_drivers, plans.TOP_DESTINATION_DRIVERS_SQL),
    (plans.driver_top_destinations, plans.DRIVER_TOP_DESTINATIONS_SQL),
    (plans.top_destination_neighbors, plans.TOP_DESTINATION_NEIGHBORS_SQL),
    (plans.top_destination_rank_changes, plans.TOP_DESTINATION_RANK_CHANGES_SQL),
    (plans.borough_month_trip_counts, plans.BOROUGH_MONTH_TRIP_COUNTS_SQL),
    (plans.vendor_month_share, plans.VENDOR_MONTH_SHARE_SQL),
    (plans.absent_vendor_months, plans.ABSENT_VENDOR_MONTHS_SQL),
    (plans.pickup_dropoff_flows, plans.PICKUP_DROPOFF_FLOWS_SQL),
    (plans.hourly_demand_profile, plans.HOURLY_DEMAND_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_rows_equal(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


def test_top_destinations_shape(spark):
    df = plans.top_destinations(spark, tables_dir("sf0.01"))
    assert [f.simpleString() for f in df.schema.fields] == [
        "month:int",
        "rank:int",
        "zone_id:bigint",
        "zone_label:string",
        "trip_count:bigint",
    ]
    rows = df.collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r["month"], []).append(r)
    for month, rs in by_month.items():
        ranks = sorted(r["rank"] for r in rs)
        assert ranks == list(range(1, len(rs) + 1))
        counts = [r["trip_count"] for r in sorted(rs, key=lambda r: r["rank"])]
        assert counts == sorted(counts, reverse=True)


def test_top_k_is_prefix_of_top_k_plus_one(spark):
    from cabtrail.operators.destinations import monthly_top_zones
    from cabtrail.sources.tables import read_trips

    trips = read_trips(spark, tables_dir("sf0.01"))
    five = {(r["month"], r["rank"]): r["zone_id"] for r in monthly_top_zones(trips, 5).collect()}
    six = {(r["month"], r["rank"]): r["zone_id"] for r in monthly_top_zones(trips, 6).collect()}
    assert all(six[key] == zone for key, zone in five.items())


def test_results_do_not_depend_on_partitioning(spark):
    from cabtrail.operators.destinations import top_destinations
    from cabtrail.sources.tables import read_trips, read_zones

    folder = tables_dir("sf0.01")
    trips = read_trips(spark, folder)
    zones = read_zones(spark, folder)
    a = spark_rows(top_destinations(trips, zones))
    b = spark_rows(top_destinations(trips.repartition(13), zones))
    assert_rows_equal(a, b)
