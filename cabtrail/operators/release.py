"""Publishing trips so that where and when somebody travelled singles nobody out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.columns import PICKUP
from cabtrail.sources import tablestore
from cabtrail.sources.workdir import materialize, temporary_tables

#: Fewest different drivers among the trips that look alike in date and places.
LEAST_DRIVERS = 5
#: The places that tell trips apart at each level, the most exact first.
LEVELS = {
    "zone": ["pickup_zone", "dropoff_zone"],
    "borough": ["pickup_borough", "dropoff_borough"],
    "day": [],
}
WITHHELD = "withheld"

_ROUTE = ["pickup_date", *LEVELS["zone"]]


def _with(rows: DataFrame, groups: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with what ``groups`` say of their ``columns``, NULL equal to NULL."""
    keys = {c: f"_{c}" for c in columns}
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(key)) for c, key in keys.items()))
    return rows.join(groups.withColumnsRenamed(keys), same).drop(*keys.values())


def _placed(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"pickup_date": F.to_date(PICKUP), "pickup_zone": F.col("PULocationID"), "dropoff_zone": F.col("DOLocationID")}
    )


def release_levels(trips: DataFrame, zones: DataFrame, least_drivers: int = LEAST_DRIVERS) -> DataFrame:
    """The ``level`` at which the trips of each date and pair of zones can be shown,
    with the ``trips`` they are and both boroughs.

    A level is tried on the trips that no earlier one could show.  Trips are
    counted by driver first, so busy places are spread by their drivers.  Must be
    called within ``temporary_tables``.
    """
    boroughs = zones.groupBy("LocationID").agg(F.min("Borough").alias("borough"))
    rest = _placed(trips).groupBy(*_ROUTE, "driver_id").agg(F.count(F.lit(1)).alias("trips"))
    for side in ("pickup", "dropoff"):
        named = boroughs.select(F.col("LocationID").alias(f"{side}_zone"), F.col("borough").alias(f"{side}_borough"))
        rest = rest.join(named, f"{side}_zone", "left")
    rest = materialize(rest, "trips-by-driver")
    shown = []
    for level, places in LEVELS.items():
        look = ["pickup_date", *places]
        crowds = rest.groupBy(*look).agg((F.count_distinct("driver_id") >= least_drivers).alias("hides"))
        tried = materialize(_with(rest, crowds, look), "tried-level")
        shown.append(tried.where("hides").withColumn("level", F.lit(level)))
        rest = tried.where("NOT hides").drop("hides")
    shown.append(rest.withColumns({"hides": F.lit(False), "level": F.lit(WITHHELD)}))
    return (
        reduce(DataFrame.unionByName, shown)
        .groupBy(*_ROUTE, *LEVELS["borough"])
        .agg(F.first("level").alias("level"), F.sum("trips").alias("trips"))
    )


def release_trips(trips: DataFrame, zones: DataFrame, target: str, least_drivers: int = LEAST_DRIVERS) -> str:
    """Write the trips that can be published to ``target/trips`` and how many trips each
    level has to ``target/counts``, both in place of earlier ones; returns the
    folder of the trips.

    Every combination of level, date and places covers ``least_drivers`` different
    drivers; what a level doesn't show is NULL, and trips that would stand out at
    every level are withheld and only counted.  The trips are stored in the order of the
    published values, which tells nothing about the time of day.
    """
    spark = trips.sparkSession
    tablestore.finish_swap(spark, target)
    staged = tablestore.staging_folder(spark, target)
    with temporary_tables(spark):
        levels = materialize(release_levels(trips, zones, least_drivers), "release-levels")
        known = _with(_placed(trips), levels.where(F.col("level") != WITHHELD), _ROUTE)
        at = lambda place, *shown: F.when(F.col("level").isin(*shown), F.col(place)).alias(place)
        released = known.select(
            "level",
            "pickup_date",
            *(at(c, "zone") for c in LEVELS["zone"]),
            *(at(c, "zone", "borough") for c in LEVELS["borough"]),
            "trip_distance",
            "payment_type",
            "total_amount",
        )
        released.orderBy(*released.columns).write.parquet(f"{staged}/trips")
        levels.groupBy("level").agg(F.sum("trips").alias("trips")).coalesce(1).write.parquet(f"{staged}/counts")
    tablestore.publish_folder(spark, staged, target)
    return f"{target}/trips"
