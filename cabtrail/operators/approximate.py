"""Approximate answers with stated error bounds.

* Distinct drivers per month and zone use HyperLogLog++
  (``approx_count_distinct``) with a 1% relative standard deviation.
* Quartiles of per-trip earnings per mile use Spark's quantile sketch
  (``percentile_approx``); accuracy ``a`` bounds the rank error by n / a.
* The monthly top zones use Spark's frequent-items sketch (``approx_top_k``):
  memory per month never depends on the number of zones or trips, sketches are
  merged across partitions, and with ``m`` tracked items a count is off by at
  most 3.5 * n_month / m.
* The sampled overall rate uses a Bernoulli sample of the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.columns import card_fee_total, dropoff_month, has_dropoff, ratio
from cabtrail.operators.ranking import by_count_then_id, rank_within

#: Stands for a NULL zone in the sketch, which would skip it; no zone has this id.
NO_ZONE = -(2**63)


def approx_distinct_drivers(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL drivers per drop-off month and zone."""
    return (
        trips.where(has_dropoff())
        .groupBy(dropoff_month().alias("month"), F.col("DOLocationID").alias("zone_id"))
        .agg(F.approx_count_distinct("driver_id", rsd).alias("driver_count"))
    )


def approx_rate_quartiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated quartiles of total_amount / trip_distance per vendor, over
    trips with a positive distance and a known total."""
    rated = trips.where((F.col("trip_distance") > 0) & F.col("total_amount").isNotNull()).select(
        F.col("VendorID").alias("vendor_id"), (F.col("total_amount") / F.col("trip_distance")).alias("rate")
    )
    q = F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy)
    return (
        rated.groupBy("vendor_id")
        .agg(F.count(F.lit(1)).alias("rated_trips"), q.alias("q"))
        .select(
            "vendor_id",
            "rated_trips",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def approx_top_destinations(trips: DataFrame, k: int = 5, tracked: int = 1024) -> DataFrame:
    """Each month's k busiest drop-off zones from merged frequent-items sketches.

    With the default number of ``tracked`` items an estimate is off by less
    than 0.5% of the month's trips.  Trips without a zone count as one zone.
    """
    zones = trips.where(has_dropoff()).select(
        dropoff_month().alias("month"), F.coalesce(F.col("DOLocationID").cast("bigint"), F.lit(NO_ZONE)).alias("zone")
    )
    busiest = zones.groupBy("month").agg(F.expr(f"approx_top_k(zone, {k}, {tracked})").alias("top"))
    estimates = busiest.select("month", F.inline("top").alias("zone", "trip_count")).select(
        "month", F.when(F.col("zone") != NO_ZONE, F.col("zone")).alias("zone_id"), "trip_count"
    )
    return rank_within(estimates, ["month"], by_count_then_id(), k).select("month", "rank", "zone_id", "trip_count")


#: Trips longer than this are never left to chance in a sample.
LONG_TRIP_MILES = 100.0


def sampled_overall_earnings_per_mile(trips: DataFrame, fraction: float = 0.01, seed: int = 20220101) -> DataFrame:
    """Overall earnings per mile, with and without the card fee, estimated
    from a sample.

    A few absurd distances make up much of the total, so trips beyond
    ``LONG_TRIP_MILES`` all count; of the others ``fraction`` are drawn and
    stand for the rest.  ``sampled_trips`` counts both.
    """
    long = F.coalesce(F.abs("trip_distance") > LONG_TRIP_MILES, F.lit(False))
    sample = trips.where(long | (F.rand(seed) < fraction))
    weight = F.when(long, 1.0).otherwise(1.0 / fraction)
    sums = sample.agg(
        F.count(F.lit(1)).alias("sampled_trips"),
        F.sum(weight * F.col("trip_distance")).alias("d"),
        F.sum(weight * F.col("total_amount")).alias("e"),
        F.sum(weight * card_fee_total()).alias("f"),
    )
    return sums.select(
        "sampled_trips",
        F.lit(float(fraction)).alias("sample_fraction"),
        ratio("e", "d").alias("earnings_per_mile"),
        ratio("f", "d").alias("earnings_per_mile_with_fee"),
    )
