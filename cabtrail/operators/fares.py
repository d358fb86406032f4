"""Checking what trips were charged: totals against their parts, and fares
against what is usual on the same route."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.columns import PICKUP

CHARGES = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]
#: How often a route must be driven before its usual fare says anything.
LEAST_TRIPS = 20
#: A fare is unusual beyond this multiple of the usual one, or below that part of it.
TIMES_USUAL = 3

#: The decimals that amounts print as; sums and small multiples of them stay exact.
AS_PRINTED = "decimal(34,17)"


def total_amount_check(trips: DataFrame) -> DataFrame:
    """How far totals are from the sum of their charges, and how often each
    difference occurs per vendor.

    Amounts are taken to the cent.  A missing charge counts as nothing and is told by
    ``charge_missing``; a trip without a total has no difference.  Tasks send one
    row per difference, so the many trips whose total is right are no burden.
    """
    cents = lambda name: F.col(name).try_cast("decimal(18,2)")
    charged = reduce(Column.__add__, (F.coalesce(cents(c), F.lit(Decimal("0.00"))) for c in CHARGES))
    missing = reduce(Column.__or__, (cents(c).isNull() for c in CHARGES))
    return trips.groupBy(
        F.col("VendorID").alias("vendor_id"),
        (cents("total_amount") - charged).try_cast("decimal(18,2)").alias("difference"),
        missing.alias("charge_missing"),
    ).agg(F.count(F.lit(1)).alias("trip_count"), F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias("last_pickup"))


def usual_fares(trips: DataFrame, least_trips: int = LEAST_TRIPS) -> DataFrame:
    """``(pickup_zone, dropoff_zone, route_trips, lower, upper)``: the two middle fares
    of every route driven ``least_trips`` times or more, equal for odd numbers.

    Equal fares of a route are counted before they are sorted, so a route with a
    large part of all trips is as many rows as it has different fares.
    """
    route = Window.partitionBy("pickup_zone", "dropoff_zone")
    counts = trips.groupBy("pickup_zone", "dropoff_zone", "fare_amount").agg(F.count(F.lit(1)).alias("n"))
    placed = counts.withColumns(
        {
            "total": F.sum("n").over(route),
            "upto": F.sum("n").over(route.orderBy("fare_amount").rowsBetween(Window.unboundedPreceding, 0)),
        }
    ).where(F.col("total") >= least_trips)
    at = lambda place: F.min(F.when(F.col("upto") >= place, F.col("fare_amount")))
    return placed.groupBy("pickup_zone", "dropoff_zone").agg(
        F.first("total").alias("route_trips"),
        at(F.floor((F.col("total") + 1) / 2)).alias("lower"),
        at(F.floor(F.col("total") / 2) + 1).alias("upper"),
    )


def unusual_fares(trips: DataFrame, least_trips: int = LEAST_TRIPS) -> DataFrame:
    """Trips charged more than three times the median fare of their route, or less than
    a third of it.

    Refunds and trips without both zones are left out, as are routes with few trips.
    Fares are compared as the decimals they print as.
    """
    printed = lambda name: F.col(name).try_cast(AS_PRINTED)
    used = trips.select(
        F.col("VendorID").alias("vendor_id"),
        "driver_id",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        F.col("PULocationID").alias("pickup_zone"),
        F.col("DOLocationID").alias("dropoff_zone"),
        "trip_distance",
        "fare_amount",
    ).where((F.col("fare_amount") > 0) & F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull() & printed("fare_amount").isNotNull())
    # twice the median and twice the fare, so that no half cent is lost
    usual, fare = printed("lower") + printed("upper"), printed("fare_amount") * F.lit(Decimal(2))
    times = F.lit(Decimal(TIMES_USUAL))
    judged = used.join(usual_fares(used, least_trips), ["pickup_zone", "dropoff_zone"])
    return judged.where((fare > usual * times) | (fare * times < usual)).select(
        *used.columns, ((F.col("lower") + F.col("upper")) / 2).alias("usual_fare"), "route_trips"
    )
