"""Earnings per mile and per trip, with and without the card fee.

One generic aggregate carries every grouping: a trip count and three
NULL-skipping sums (distance, earnings, earnings with fee).  Rates are
always ratios of sums, never means of per-trip or per-group rates, and a
rate is NULL when its divisor is NULL or zero.  Each aggregate is a single
scan with partial aggregation before the shuffle, so a vendor or zone that
holds a large share of the trips is combined map-side.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.functions.columns import (
    CARD_FEE_RATE,
    CARD_PAYMENT_CODE,
    card_fee_only,
    card_fee_total,
    dropoff_month,
    has_dropoff,
    ratio,
)
from cabtrail.operators.backfill import CONTENT_HASH, dealt_by_content, new_backfill_rows


def earnings_sums(
    trips: DataFrame,
    by: list[Column] | None = None,
    fee_rate: float = CARD_FEE_RATE,
    card_code: int = CARD_PAYMENT_CODE,
) -> DataFrame:
    """trip_count, total_distance, total_earnings, total_earnings_with_fee per group."""
    grouped = trips.groupBy(*(by or []))
    return grouped.agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("total_amount").alias("total_earnings"),
        F.sum(card_fee_total(fee_rate, card_code)).alias("total_earnings_with_fee"),
    )


def with_rates(sums: DataFrame) -> DataFrame:
    """Add earnings per mile and per trip, each with and without the fee."""
    return sums.select(
        "*",
        ratio("total_earnings", "total_distance").alias("earnings_per_mile"),
        ratio("total_earnings_with_fee", "total_distance").alias("earnings_per_mile_with_fee"),
        ratio("total_earnings", "trip_count").alias("earnings_per_trip"),
        ratio("total_earnings_with_fee", "trip_count").alias("earnings_per_trip_with_fee"),
    )


def vendor_col() -> Column:
    return F.col("VendorID").alias("vendor_id")


def month_col() -> Column:
    return dropoff_month().alias("month")


def card_fee(trips: DataFrame, fee_rate: float = CARD_FEE_RATE) -> DataFrame:
    """Every trip with its earnings including the card fee."""
    return trips.select(
        vendor_col(),
        "tpep_dropoff_datetime",
        "payment_type",
        "fare_amount",
        "total_amount",
        card_fee_total(fee_rate).alias("total_amount_with_fee"),
    )


def overall_totals(trips: DataFrame) -> DataFrame:
    return earnings_sums(trips).select("trip_count", "total_earnings", "total_earnings_with_fee", "total_distance")


def overall_earnings_per_mile(trips: DataFrame) -> DataFrame:
    return with_rates(earnings_sums(trips)).select("earnings_per_mile", "earnings_per_mile_with_fee")


def vendor_totals(trips: DataFrame) -> DataFrame:
    return earnings_sums(trips, [vendor_col()]).select(
        "vendor_id", "trip_count", "total_earnings", "total_earnings_with_fee"
    )


def vendor_earnings_per_trip(trips: DataFrame) -> DataFrame:
    """Per vendor: earnings / all of its rows (a NULL total still counts as a trip)."""
    return with_rates(earnings_sums(trips, [vendor_col()])).select(
        "vendor_id", "trip_count", "earnings_per_trip", "earnings_per_trip_with_fee"
    )


def vendor_month_sums(trips: DataFrame) -> DataFrame:
    return earnings_sums(trips.where(has_dropoff()), [month_col(), vendor_col()])


def vendor_month_totals(trips: DataFrame) -> DataFrame:
    return vendor_month_sums(trips).select(
        "month", "vendor_id", "total_distance", "total_earnings", "total_earnings_with_fee"
    )


def vendor_month_earnings_per_mile(trips: DataFrame) -> DataFrame:
    return with_rates(vendor_month_sums(trips)).select(
        "month", "vendor_id", "earnings_per_mile", "earnings_per_mile_with_fee", "total_distance"
    )


def earnings_levels(trips: DataFrame, fee_rate: float | Decimal = CARD_FEE_RATE) -> DataFrame:
    """Overall, per-vendor and per-vendor-and-month earnings in one table.

    The trips are aggregated once by vendor and month (NULL month kept); the
    two coarser levels are a rollup of that small result, and
    ``grouping_id`` tells a subtotal from a real NULL key.  Rows of a NULL
    drop-off month count in the overall and vendor levels only.
    """
    fine = earnings_sums(trips, [vendor_col(), month_col()], fee_rate)
    rolled = fine.rollup("vendor_id", "month").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        F.sum("total_distance").alias("total_distance"),
        F.sum("total_earnings").alias("total_earnings"),
        F.sum("total_earnings_with_fee").alias("total_earnings_with_fee"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "monthly").when(F.col("gid") == 1, "vendor").otherwise("overall")
    kept = rolled.where((F.col("gid") != 0) | F.col("month").isNotNull())
    return with_rates(kept.withColumn("level", level)).select(
        "level",
        "vendor_id",
        "month",
        "trip_count",
        "total_distance",
        "earnings_per_mile",
        "earnings_per_mile_with_fee",
        "earnings_per_trip",
        "earnings_per_trip_with_fee",
    )


def card_fee_impact_by_vendor(trips: DataFrame, fee_rate: float = CARD_FEE_RATE) -> DataFrame:
    """Per vendor: card trips, their share, the fee total and its share of earnings."""
    agg = trips.groupBy(vendor_col()).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("payment_type") == CARD_PAYMENT_CODE).alias("card_trips"),
        F.sum(card_fee_only(fee_rate)).alias("fee_total"),
        F.sum("total_amount").alias("total_earnings"),
    )
    return agg.select(
        "vendor_id",
        "trip_count",
        "card_trips",
        ratio("card_trips", "trip_count").alias("card_share"),
        "fee_total",
        ratio("fee_total", "total_earnings").alias("fee_share"),
    )


def zone_earnings_per_mile(trips: DataFrame, zone_labels: DataFrame) -> DataFrame:
    """Per drop-off zone over all time, labelled (zone_labels: zone_id, zone_label).

    The label join runs after the aggregation, on one row per zone.
    """
    sums = with_rates(earnings_sums(trips, [F.col("DOLocationID").alias("zone_id")]))
    return sums.join(zone_labels, "zone_id", "left").select(
        "zone_id",
        "zone_label",
        "trip_count",
        "total_distance",
        "earnings_per_mile",
        "earnings_per_mile_with_fee",
        "earnings_per_trip",
    )


def fee_rate_sensitivity(trips: DataFrame, rates: tuple[float, ...] = (0.0, 0.01, 0.02, 0.03)) -> DataFrame:
    """Overall earnings per mile and per trip for several fee rates, one scan."""
    sums = trips.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("trip_distance").alias("d"),
        *[F.sum(card_fee_total(r)).alias(f"e{i}") for i, r in enumerate(rates)],
    )
    per_rate = F.explode(
        F.array(
            *[
                F.struct(F.lit(float(r)).alias("fee_rate"), F.col(f"e{i}").alias("earnings"))
                for i, r in enumerate(rates)
            ]
        )
    ).alias("r")
    return sums.select("n", "d", per_rate).select(
        F.col("r.fee_rate").alias("fee_rate"),
        ratio(F.col("r.earnings"), F.col("d")).alias("earnings_per_mile"),
        ratio(F.col("r.earnings"), F.col("n")).alias("earnings_per_trip"),
    )


def zone_month_earnings_per_mile(trips: DataFrame) -> DataFrame:
    """Per drop-off month and zone: trips, distance and earnings per mile
    with and without the card fee, to show where the overall rate comes from."""
    sums = with_rates(earnings_sums(trips.where(has_dropoff()), [month_col(), F.col("DOLocationID").alias("zone_id")]))
    return sums.select(
        "month", "zone_id", "trip_count", "total_distance", "earnings_per_mile", "earnings_per_mile_with_fee"
    )


def vendor_fee_by_month(trips: DataFrame, fee_rate: float = CARD_FEE_RATE) -> DataFrame:
    """Per drop-off month and vendor: card trips, the card-fee total and its
    share of earnings, to follow the fee over the year."""
    agg = trips.where(has_dropoff()).groupBy(month_col(), vendor_col()).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("payment_type") == CARD_PAYMENT_CODE).alias("card_trips"),
        F.sum(card_fee_only(fee_rate)).alias("fee_total"),
        F.sum("total_amount").alias("total_earnings"),
    )
    return agg.select(
        "month",
        "vendor_id",
        "trip_count",
        "card_trips",
        "fee_total",
        ratio("fee_total", "total_earnings").alias("fee_share"),
    )


def earnings_without_suspect_trips(trips: DataFrame, long_miles: float = 100.0) -> DataFrame:
    """Overall earnings per mile without each kind of suspect trip, and without all.

    Every kind but repeated rows is told by the row itself, so trips are added up by
    which kinds they are, once with all copies and once with one copy of each row.
    The seven answers come from these few sums.
    """
    distance = F.col("trip_distance")
    kinds = {
        "cancelled": F.col("is_cancelled"),
        "refunds": F.col("total_amount") < 0,
        "no_distance": distance.isNull() | (distance <= 0),
        "long_distance": distance > long_miles,
    }
    known = {kind: F.coalesce(test, F.lit(False)).alias(kind) for kind, test in kinds.items()}
    values = {"distance": distance, "earnings": F.col("total_amount"), "with_fee": card_fee_total()}
    rows = dealt_by_content(trips).groupBy(CONTENT_HASH, *trips.columns).agg(F.count(F.lit(1)).alias("copies"))
    weights = {"every": F.col("copies"), "once": F.lit(1)}
    sums = [F.sum(w).alias(f"{name}_rows") for name, w in weights.items()]
    sums += [F.sum(v * w).alias(f"{name}_{value}") for name, w in weights.items() for value, v in values.items()]
    groups = rows.groupBy(*known.values()).agg(*sums)

    def left_out(name: str, weight: str, stays: Column) -> Column:
        columns = [F.when(stays, F.col(f"{weight}_{value}")).alias(value) for value in ("rows", *values)]
        return F.struct(F.lit(name).alias("left_out"), F.col("every_rows"), *columns)

    answers = [left_out("none", "every", F.lit(True)), left_out("repeats", "once", F.lit(True))]
    answers += [left_out(kind, "every", ~F.col(kind)) for kind in kinds]
    answers += [left_out("all", "once", ~reduce(Column.__or__, map(F.col, kinds)))]
    return (
        groups.select(F.inline(F.array(*answers)))
        .groupBy("left_out")
        .agg(
            (F.sum("every_rows") - F.coalesce(F.sum("rows"), F.lit(0))).alias("removed_trips"),
            ratio(F.sum("earnings"), F.sum("distance")).alias("earnings_per_mile"),
            ratio(F.sum("with_fee"), F.sum("distance")).alias("earnings_per_mile_with_fee"),
        )
    )


def backfill_restatement(trips: DataFrame, backfill: DataFrame) -> DataFrame:
    """Monthly vendor figures before and after the backfill's new trips are added.

    Both sides come from the same sums: those of ``trips``, and those plus the sums of
    the new trips.  A vendor or month that only the backfill has had no trips before.
    """
    sums = vendor_month_sums(trips).withColumn("before", F.lit(True)).unionByName(
        vendor_month_sums(new_backfill_rows(trips, backfill)).withColumn("before", F.lit(False))
    )
    totals = ["total_distance", "total_earnings", "total_earnings_with_fee"]
    only = lambda name: F.when(F.col("before"), F.col(name))
    both = sums.groupBy("month", "vendor_id").agg(
        F.coalesce(F.sum(only("trip_count")), F.lit(0)).alias("trips_before"),
        F.sum("trip_count").alias("trips_after"),
        *(F.sum(only(name)).alias(f"{name}_before") for name in totals),
        *(F.sum(name).alias(f"{name}_after") for name in totals),
    )
    per_mile = {"earnings_per_mile": "total_earnings", "earnings_per_mile_with_fee": "total_earnings_with_fee"}
    return both.select(
        "month",
        "vendor_id",
        "trips_before",
        "trips_after",
        *(ratio(f"{total}_{when}", f"total_distance_{when}").alias(f"{name}_{when}") for name, total in per_mile.items() for when in ("before", "after")),
    )
