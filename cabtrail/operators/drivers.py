"""Taxi-driver views: earnings per mile, monthly totals, cancellations.

The trip table is scanned once per job and aggregated per driver, or per driver
and month where the answer is monthly (NULL keys kept as groups where the
definition needs them).  The overall rate and the per-driver rates are then
computed from that aggregate; jobs that use it in several branches write it once
to the shared work folder.  A driver that drives in every batch is one group, so
partial aggregation absorbs it before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.columns import CARD_FEE_RATE, card_fee_total, dropoff_month, has_dropoff, ratio
from cabtrail.operators.ranking import rank_within
from cabtrail.sources.workdir import materialize


def _sums(fee_rate: float = CARD_FEE_RATE) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("total_amount").alias("total_earnings"),
        F.sum(card_fee_total(fee_rate)).alias("total_earnings_with_fee"),
        F.count_if(F.col("is_cancelled")).alias("cancelled_count"),
        F.count("is_cancelled").alias("labelled_count"),
    ]


def driver_sums(trips: DataFrame, fee_rate: float = CARD_FEE_RATE) -> DataFrame:
    """Per driver_id, NULL included: counts, sums and cancellations."""
    return trips.groupBy("driver_id").agg(*_sums(fee_rate))


def driver_month_sums(trips: DataFrame, fee_rate: float = CARD_FEE_RATE) -> DataFrame:
    """Per (driver_id, month) including NULL keys: counts, sums and cancellations."""
    return trips.groupBy("driver_id", dropoff_month().alias("month")).agg(*_sums(fee_rate))


def _earnings(with_fee: bool) -> str:
    return "total_earnings_with_fee" if with_fee else "total_earnings"


def overall_rate(sums: DataFrame, with_fee: bool = False) -> Column:
    """Overall earnings per mile over every row of ``sums``, as a scalar
    subquery (a one-row aggregate evaluated once, no join)."""
    return sums.agg(ratio(F.sum(_earnings(with_fee)), F.sum("total_distance")).alias("r")).scalar()


def driver_earnings_per_mile(trips: DataFrame) -> DataFrame:
    drivers = trips.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("total_amount").alias("e"),
        F.sum(card_fee_total()).alias("f"),
    )
    return drivers.select(
        "driver_id",
        "trip_count",
        "total_distance",
        ratio("e", "total_distance").alias("earnings_per_mile"),
        ratio("f", "total_distance").alias("earnings_per_mile_with_fee"),
    )


def above_average_drivers(trips: DataFrame, with_fee: bool = False) -> DataFrame:
    """Drivers whose earnings per mile over the year exceed the overall rate."""
    sums = materialize(driver_sums(trips), "driver-sums")
    r = overall_rate(sums, with_fee)
    drivers = sums.where(F.col("driver_id").isNotNull()).withColumn("earnings_per_mile", ratio(_earnings(with_fee), "total_distance"))
    return drivers.where(F.col("earnings_per_mile") > r).select(
        "driver_id", "trip_count", "earnings_per_mile", r.alias("overall_rate")
    )


def driver_cancellation_profile(trips: DataFrame) -> DataFrame:
    """Per driver: trips, cancellations, their rate, and whether the driver
    earns above the overall rate (NULL when the driver's rate is NULL)."""
    sums = materialize(driver_sums(trips), "driver-sums")
    r = overall_rate(sums)
    drivers = sums.where(F.col("driver_id").isNotNull())
    rate = ratio("total_earnings", "total_distance")
    return drivers.select(
        "driver_id",
        "trip_count",
        "cancelled_count",
        "labelled_count",
        ratio("cancelled_count", "labelled_count").alias("cancellation_rate"),
        F.when(rate.isNotNull(), rate > r).alias("above_average"),
    )


def above_average_cancellations(trips: DataFrame, with_fee: bool = False) -> DataFrame:
    """Monthly cancellation rate pooled over drivers above the overall rate."""
    sums = materialize(driver_month_sums(trips), "driver-month-sums")
    r = overall_rate(sums, with_fee)
    qualifying = (
        sums.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(ratio(F.sum(_earnings(with_fee)), F.sum("total_distance")).alias("rate"))
        .where(F.col("rate") > r)
    )
    monthly = sums.where(F.col("month").isNotNull() & F.col("driver_id").isNotNull()).join(
        qualifying, "driver_id", "left_semi"
    )
    return monthly.groupBy("month").agg(
        F.count(F.lit(1)).alias("driver_count"),
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        F.sum("cancelled_count").cast("bigint").alias("cancelled_count"),
        ratio(F.sum("cancelled_count"), F.sum("labelled_count")).alias("cancellation_rate"),
    )


def driver_month_totals(trips: DataFrame) -> DataFrame:
    sums = driver_month_sums(trips.where(F.col("driver_id").isNotNull() & has_dropoff()))
    return sums.select(
        "driver_id",
        "month",
        "trip_count",
        "total_distance",
        "total_earnings",
        "total_earnings_with_fee",
        "cancelled_count",
    )


def cancellation_rate_by_month(trips: DataFrame) -> DataFrame:
    monthly = trips.where(has_dropoff()).groupBy(dropoff_month().alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("is_cancelled")).alias("cancelled_count"),
        F.count("is_cancelled").alias("labelled_count"),
    )
    return monthly.withColumn("cancellation_rate", ratio("cancelled_count", "labelled_count"))


def top_drivers_earnings(trips: DataFrame, k: int = 10) -> DataFrame:
    """Earnings per trip of the k drivers with the most miles in each month."""
    sums = driver_month_sums(trips.where(F.col("driver_id").isNotNull() & has_dropoff()))
    ranked = rank_within(
        sums,
        ["month"],
        [F.col("total_distance").desc_nulls_last(), F.col("driver_id").asc()],
        k,
    )
    return ranked.select(
        "month",
        "rank",
        "driver_id",
        "total_distance",
        "trip_count",
        ratio("total_earnings", "trip_count").alias("earnings_per_trip"),
        ratio("total_earnings_with_fee", "trip_count").alias("earnings_per_trip_with_fee"),
    )


def driver_activity_days(trips: DataFrame) -> DataFrame:
    """Per driver and drop-off month: distinct calendar days with a pick-up,
    trips, and trips per working day.  Only rows with a driver and a
    drop-off count; the day is the pick-up date (never NULL)."""
    dated = trips.where(F.col("driver_id").isNotNull() & has_dropoff())
    day = F.to_date("tpep_pickup_datetime").alias("day")
    per_day = dated.groupBy("driver_id", dropoff_month().alias("month"), day).agg(F.count(F.lit(1)).alias("n"))
    monthly = per_day.groupBy("driver_id", "month").agg(
        F.count(F.lit(1)).alias("working_days"), F.sum("n").cast("bigint").alias("trip_count")
    )
    return monthly.withColumn("trips_per_day", ratio("trip_count", "working_days"))
