"""How many taxi rides parties could share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.columns import PICKUP, ratio

#: Parties wait this long for each other at most.
WAIT = dt.timedelta(minutes=5)
#: Zone ids that stand for unknown places.
NO_PLACE = [264, 265]


def _together(rows: DataFrame, *within: str) -> DataFrame:
    """``rows`` of ``start``, ``end`` and ``trips``, put together where one starts at
    most a wait after the one before it ends."""
    order = Window.partitionBy("pickup_zone", "dropoff_zone", *within).orderBy("start")
    begins = F.when(F.col("start") <= F.lag("end").over(order) + F.lit(WAIT), 0).otherwise(1)
    return (
        rows.withColumn("_begins", begins)
        .withColumn("_group", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("pickup_zone", "dropoff_zone", *within, "_group")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("trips").alias("trips"))
    )


def shared_ride_potential(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pair of pick-up and drop-off zone: trips of one or two passengers, and the
    most pairs of them that could have shared a taxi.

    In a run of trips each at most a wait after the one before, neighbours can
    always share, so a run of n trips makes n // 2 pairs, and no way of pairing makes
    more.  Runs are found within each day first.  What is left per route and day is at
    most one row per wait, and these rows are joined over midnight, so
    a route with a large part of all trips is sorted by many tasks.  Repeated rows
    are one trip.
    """
    used = trips.where(
        F.col("passenger_count").isin(1.0, 2.0)
        & ~F.coalesce("is_cancelled", F.lit(False))
        & ~F.col("PULocationID").isin(NO_PLACE)
        & ~F.col("DOLocationID").isin(NO_PLACE)
    )
    pickups = (
        used.distinct()
        .groupBy(F.col("PULocationID").alias("pickup_zone"), F.col("DOLocationID").alias("dropoff_zone"), F.col(PICKUP).alias("start"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumns({"end": F.col("start"), "day": F.to_date("start")})
    )
    routes = (
        _together(_together(pickups, "day").drop("day"))
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(F.sum("trips").alias("trip_count"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs"))
    )
    for side in ("pickup_zone", "dropoff_zone"):
        routes = routes.join(zones.select(F.col("LocationID").alias(side)), side, "left_semi")
    return routes.select(
        "pickup_zone", "dropoff_zone", "trip_count", "shared_pairs", ratio("shared_pairs", "trip_count").alias("saved_share")
    )
