"""What taxi drivers do over the day: shifts, waits between trips, overlaps.

All three questions need a driver's trips in order of time.  One driver may have a
large part of all trips, so trips are sorted by driver and *day*, and only what a day
leaves over is carried on: the shifts that a day splits into, or the number of trips
still under way.  That is at most a few rows per driver and day of the calendar,
whatever the number of trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.columns import ratio
from cabtrail.operators.quality import deduplicate

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
#: A driver who has no new trip for this long has stopped work.
BREAK = dt.timedelta(hours=4)
LONGEST_TRIP = dt.timedelta(hours=24)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one timestamp without time zone to another, with fractions."""
    parts = end - start
    whole = F.extract(F.lit("DAY"), parts) * 86400 + F.extract(F.lit("HOUR"), parts) * 3600 + F.extract(F.lit("MINUTE"), parts) * 60
    return whole + F.extract(F.lit("SECOND"), parts).cast("double")


def _driven(trips: DataFrame) -> DataFrame:
    """Trips of known drivers that end within a day after they begin."""
    length = F.col(DROPOFF) - F.col(PICKUP)
    return trips.where(F.col("driver_id").isNotNull() & (F.col(DROPOFF) >= F.col(PICKUP)) & (length <= F.lit(LONGEST_TRIP)))


def _joined(rows: DataFrame, *within: str) -> DataFrame:
    """``rows`` of ``start``, ``end`` and sums, put together where one starts at
    most a break after the latest end before it."""
    order = Window.partitionBy("driver_id", *within).orderBy("start", "end")
    latest = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= latest + F.lit(BREAK), 0).otherwise(1)
    return (
        rows.withColumn("_begins", begins)
        .withColumn("_shift", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("driver_id", *within, "_shift")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("trips").alias("trips"),
            F.sum("distance").alias("distance"),
            F.sum("earnings").alias("earnings"),
        )
    )


def driver_shifts(trips: DataFrame) -> DataFrame:
    """One row per driver and shift: a longest run of trips, each starting at most
    a break after the latest drop-off before it.

    The trips of a day are joined first, then the day's parts, of which there are
    at most seven, across days.
    """
    rows = _driven(trips).select(
        "driver_id",
        F.to_date(PICKUP).alias("day"),
        F.col(PICKUP).alias("start"),
        F.col(DROPOFF).alias("end"),
        F.lit(1).cast("long").alias("trips"),
        F.col("trip_distance").alias("distance"),
        F.col("total_amount").alias("earnings"),
    )
    return _joined(_joined(rows, "day")).select(
        "driver_id",
        F.col("start").alias("shift_start"),
        F.col("end").alias("shift_end"),
        F.col("trips").alias("trip_count"),
        F.col("distance").alias("total_distance"),
        F.col("earnings").alias("total_earnings"),
        ratio(F.col("earnings"), seconds_between(F.col("start"), F.col("end")) / 3600).alias("earnings_per_hour"),
    )


def wait_after_dropoff(trips: DataFrame) -> DataFrame:
    """Per drop-off zone: how many trips the driver followed with another one
    within a break, and the mean wait until then.

    Drop-offs and pick-ups of a driver are sorted together, latest first, so the
    smallest pick-up time so far is the next one.  A pick-up soon after midnight
    also takes part in the day before.  A trip that ends the moment it begins is not
    followed by pick-ups of that same moment.
    """
    event = lambda day, time, turn, pickup, zone, is_trip: F.struct(
        F.to_date(day).alias("day"), time.alias("time"), F.lit(turn).alias("turn"), pickup.alias("pickup"), zone.alias("zone"), F.lit(is_trip).alias("is_trip")
    )
    start, end, no_zone = F.col(PICKUP), F.col(DROPOFF), F.lit(None).cast("long")
    no_time = F.lit(None).cast("timestamp_ntz")
    instant = F.when(start == end, event(end, end, 2, no_time, F.col("DOLocationID"), True))
    ends = F.coalesce(instant, event(end, end, 0, no_time, F.col("DOLocationID"), True))
    begins = event(start, start, 1, start, no_zone, False)
    day_before = F.when(F.to_date(start - F.lit(BREAK)) < F.to_date(start), event(start - F.lit(BREAK), start, 1, start, no_zone, False))
    events = _driven(trips).select("driver_id", F.explode(F.array_compact(F.array(ends, begins, day_before))).alias("e")).select("driver_id", "e.*")

    later = Window.partitionBy("driver_id", "day").orderBy(F.desc("time"), F.desc("turn")).rowsBetween(Window.unboundedPreceding, -1)
    waits = events.withColumn("next", F.min("pickup").over(later)).where("is_trip")
    wait = F.when(F.col("next") <= F.col("time") + F.lit(BREAK), seconds_between(F.col("time"), F.col("next")) / 60)
    return (
        waits.select("zone", wait.alias("wait"))
        .groupBy(F.col("zone").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.count("wait").alias("followed_trips"), F.avg("wait").alias("average_wait_minutes"))
        .select("zone_id", "trip_count", "followed_trips", ratio("followed_trips", "trip_count").alias("followed_share"), "average_wait_minutes")
    )


def simultaneous_driver_trips(trips: DataFrame) -> DataFrame:
    """Per driver: trips, trips that overlap another one of the driver, and the
    most trips under way at one moment.  Rows equal in all columns are one trip.

    A running count goes up where trips start and down where they end.  A trip is
    alone if it starts when no other is under way and the next thing to happen is an
    end.  Within a day the count starts from 0; the trips under way at midnight,
    known once the days before are added up, lift the whole day.  A start can
    only be free of other trips where the day's count is lowest.
    """
    used = deduplicate(trips.where(F.col("driver_id").isNotNull() & (F.col(DROPOFF) > F.col(PICKUP))))
    change = lambda time, starts, ends: F.struct(F.col(time).alias("time"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))
    times = (
        used.select("driver_id", F.inline(F.array(change(PICKUP, 1, 0), change(DROPOFF, 0, 1))))
        .groupBy("driver_id", F.to_date("time").alias("day"), "time")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    day = Window.partitionBy("driver_id", "day")
    in_order = day.orderBy("time")
    levels = (
        times.withColumn("level", F.sum(F.col("starts") - F.col("ends")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("before", F.col("level") - F.col("starts"))
        .withColumn("lowest", F.min("before").over(day))
        .withColumn("free_start", (F.col("starts") == 1) & (F.col("before") == F.col("lowest")))
        .withColumn("next_ends", F.lead("ends").over(in_order))
    )
    days = levels.groupBy("driver_id", "day").agg(
        F.sum("starts").alias("trips"),
        F.sum(F.col("starts") - F.col("ends")).alias("left_over"),
        F.max("level").alias("highest"),
        F.min("before").alias("lowest"),
        F.count_if(F.col("free_start") & (F.col("next_ends") > 0)).alias("alone"),
        F.min_by("ends", "time").alias("first_ends"),
        F.max_by("free_start", "time").alias("open_end"),
    )
    by_day = Window.partitionBy("driver_id").orderBy("day")
    carried = F.coalesce(F.sum("left_over").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    over_midnight = (F.col("open_end") & (F.lead("first_ends").over(by_day) > 0)).cast("int")
    alone = F.when(F.col("carried") + F.col("lowest") == 0, F.col("alone") + F.coalesce("over_midnight", F.lit(0))).otherwise(0)
    return (
        days.withColumns({"carried": carried, "over_midnight": over_midnight})
        .groupBy("driver_id")
        .agg(
            F.sum("trips").alias("trip_count"),
            (F.sum("trips") - F.sum(alone)).alias("overlapping_trips"),
            F.max(F.col("carried") + F.col("highest")).alias("max_simultaneous"),
        )
    )
