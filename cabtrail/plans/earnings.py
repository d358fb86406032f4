"""Jobs about earnings per mile and per trip, with and without the card fee.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same answers in SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import earnings as ern
from cabtrail.operators.destinations import zone_labels
from cabtrail.plans.loading import BACKFILL_MERGE_SQL
from cabtrail.sources.tables import read_backfill, read_trips, read_zones

# Earnings with the 2% card fee charged on the fare of card trips.
_F = "CASE WHEN payment_type = 1 THEN total_amount + 0.02 * fare_amount ELSE total_amount END"
_MONTH = "CAST(month(tpep_dropoff_datetime) AS INT)"

CARD_FEE_SQL = f"""
SELECT VendorID AS vendor_id, tpep_dropoff_datetime, payment_type, fare_amount, total_amount,
       {_F} AS total_amount_with_fee
FROM taxi_trips
"""

OVERALL_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS trip_count, sum(total_amount) AS total_earnings,
       sum({_F}) AS total_earnings_with_fee, sum(trip_distance) AS total_distance
FROM taxi_trips
"""

OVERALL_EARNINGS_PER_MILE_SQL = f"""
SELECT sum(total_amount) / nullif(sum(trip_distance), 0) AS earnings_per_mile,
       sum({_F}) / nullif(sum(trip_distance), 0) AS earnings_per_mile_with_fee
FROM taxi_trips
"""

VENDOR_TOTALS_SQL = f"""
SELECT VendorID AS vendor_id, CAST(count(*) AS BIGINT) AS trip_count, sum(total_amount) AS total_earnings,
       sum({_F}) AS total_earnings_with_fee
FROM taxi_trips GROUP BY 1
"""

VENDOR_EARNINGS_PER_TRIP_SQL = f"""
SELECT VendorID AS vendor_id, CAST(count(*) AS BIGINT) AS trip_count,
       sum(total_amount) / count(*) AS earnings_per_trip, sum({_F}) / count(*) AS earnings_per_trip_with_fee
FROM taxi_trips GROUP BY 1
"""

VENDOR_MONTH_TOTALS_SQL = f"""
SELECT {_MONTH} AS month, VendorID AS vendor_id, sum(trip_distance) AS total_distance,
       sum(total_amount) AS total_earnings, sum({_F}) AS total_earnings_with_fee
FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2
"""

VENDOR_MONTH_EARNINGS_PER_MILE_SQL = f"""
SELECT {_MONTH} AS month, VendorID AS vendor_id,
       sum(total_amount) / nullif(sum(trip_distance), 0) AS earnings_per_mile,
       sum({_F}) / nullif(sum(trip_distance), 0) AS earnings_per_mile_with_fee,
       sum(trip_distance) AS total_distance
FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2
"""

_LEVEL_COLUMNS = f"""CAST(count(*) AS BIGINT) AS trip_count, sum(trip_distance) AS total_distance,
       sum(total_amount) / nullif(sum(trip_distance), 0) AS earnings_per_mile,
       sum({_F}) / nullif(sum(trip_distance), 0) AS earnings_per_mile_with_fee,
       sum(total_amount) / count(*) AS earnings_per_trip,
       sum({_F}) / count(*) AS earnings_per_trip_with_fee"""

EARNINGS_LEVELS_SQL = f"""
SELECT 'overall' AS level, CAST(NULL AS BIGINT) AS vendor_id, CAST(NULL AS INT) AS month, {_LEVEL_COLUMNS}
FROM taxi_trips
UNION ALL
SELECT 'vendor', VendorID, CAST(NULL AS INT), {_LEVEL_COLUMNS} FROM taxi_trips GROUP BY VendorID
UNION ALL
SELECT 'monthly', VendorID, {_MONTH}, {_LEVEL_COLUMNS} FROM taxi_trips
WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY VendorID, {_MONTH}
"""

CARD_FEE_IMPACT_BY_VENDOR_SQL = """
SELECT VendorID AS vendor_id, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE payment_type = 1) AS BIGINT) AS card_trips,
       count(*) FILTER (WHERE payment_type = 1) / count(*) AS card_share,
       sum(CASE WHEN payment_type = 1 THEN 0.02 * fare_amount END) AS fee_total,
       sum(CASE WHEN payment_type = 1 THEN 0.02 * fare_amount END) / nullif(sum(total_amount), 0) AS fee_share
FROM taxi_trips GROUP BY 1
"""

ZONE_EARNINGS_PER_MILE_SQL = f"""
WITH s AS (
  SELECT DOLocationID AS zone_id, CAST(count(*) AS BIGINT) AS trip_count, sum(trip_distance) AS total_distance,
         sum(total_amount) / nullif(sum(trip_distance), 0) AS earnings_per_mile,
         sum({_F}) / nullif(sum(trip_distance), 0) AS earnings_per_mile_with_fee,
         sum(total_amount) / count(*) AS earnings_per_trip
  FROM taxi_trips GROUP BY 1),
l AS (SELECT LocationID AS zone_id,
             CASE WHEN Borough IS NULL AND Zone IS NULL AND service_zone IS NULL THEN NULL
                  ELSE concat_ws(' ', Borough, Zone, service_zone) END AS zone_label FROM taxi_zones)
SELECT s.zone_id, l.zone_label, trip_count, total_distance, earnings_per_mile, earnings_per_mile_with_fee,
       earnings_per_trip
FROM s LEFT JOIN l ON s.zone_id = l.zone_id
"""

_FEE_RATE_SUM = "sum(CASE WHEN payment_type = 1 THEN total_amount + {r} * fare_amount ELSE total_amount END)"

FEE_RATE_SENSITIVITY_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({r} AS DOUBLE) AS fee_rate, "
    f"{_FEE_RATE_SUM.format(r=f'CAST({r} AS DOUBLE)')} / nullif(sum(trip_distance), 0) AS earnings_per_mile, "
    f"{_FEE_RATE_SUM.format(r=f'CAST({r} AS DOUBLE)')} / count(*) AS earnings_per_trip FROM taxi_trips"
    for r in ("0.0", "0.01", "0.02", "0.03")
)


ZONE_MONTH_EARNINGS_PER_MILE_SQL = f"""
SELECT {_MONTH} AS month, DOLocationID AS zone_id, CAST(count(*) AS BIGINT) AS trip_count,
       sum(trip_distance) AS total_distance,
       sum(total_amount) / nullif(sum(trip_distance), 0) AS earnings_per_mile,
       sum({_F}) / nullif(sum(trip_distance), 0) AS earnings_per_mile_with_fee
FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2
"""


VENDOR_FEE_BY_MONTH_SQL = f"""
SELECT {_MONTH} AS month, VendorID AS vendor_id, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE payment_type = 1) AS BIGINT) AS card_trips,
       sum(CASE WHEN payment_type = 1 THEN 0.02 * fare_amount END) AS fee_total,
       sum(CASE WHEN payment_type = 1 THEN 0.02 * fare_amount END) / nullif(sum(total_amount), 0) AS fee_share
FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2
"""


def card_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its earnings including the 2% card fee on the fare."""
    return ern.card_fee(read_trips(spark, tables_dir))


def overall_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, earnings with and without the fee, and distance over all rows."""
    return ern.overall_totals(read_trips(spark, tables_dir))


def overall_earnings_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall earnings per mile as a ratio of sums, with and without the fee."""
    return ern.overall_earnings_per_mile(read_trips(spark, tables_dir))


def vendor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: trips and summed earnings with and without the fee."""
    return ern.vendor_totals(read_trips(spark, tables_dir))


def vendor_earnings_per_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: earnings per trip with and without the fee."""
    return ern.vendor_earnings_per_trip(read_trips(spark, tables_dir))


def vendor_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month and vendor: distance and earnings sums."""
    return ern.vendor_month_totals(read_trips(spark, tables_dir))


def vendor_month_earnings_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month and vendor: earnings per mile and distance."""
    return ern.vendor_month_earnings_per_mile(read_trips(spark, tables_dir))


def earnings_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall, per-vendor and per-vendor-month earnings in one table."""
    return ern.earnings_levels(read_trips(spark, tables_dir))


def card_fee_impact_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: card trips and how much the card fee adds."""
    return ern.card_fee_impact_by_vendor(read_trips(spark, tables_dir))


def zone_earnings_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off zone: labelled earnings per mile and per trip."""
    return ern.zone_earnings_per_mile(read_trips(spark, tables_dir), zone_labels(read_zones(spark, tables_dir)))


def fee_rate_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall earnings per mile and per trip at fee rates 0, 1, 2 and 3%."""
    return ern.fee_rate_sensitivity(read_trips(spark, tables_dir))


def zone_month_earnings_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month and zone: earnings per mile with and without the fee."""
    return ern.zone_month_earnings_per_mile(read_trips(spark, tables_dir))


def vendor_fee_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month and vendor: card trips and the card-fee total."""
    return ern.vendor_fee_by_month(read_trips(spark, tables_dir))


def earnings_without_suspect_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall earnings per mile when each kind of suspect trip is left out."""
    return ern.earnings_without_suspect_trips(read_trips(spark, tables_dir))


_SUSPECT = {
    "cancelled": "coalesce(is_cancelled, false)",
    "refunds": "coalesce(total_amount < 0, false)",
    "no_distance": "(trip_distance IS NULL OR trip_distance <= 0)",
    "long_distance": "coalesce(trip_distance > 100, false)",
}


def _without(name: str, table: str, where: str) -> str:
    return f"""
SELECT '{name}' AS left_out, CAST((SELECT count(*) FROM taxi_trips) - count(*) AS BIGINT) AS removed_trips,
       sum(total_amount) / nullif(sum(trip_distance), 0) AS earnings_per_mile,
       sum({_F}) / nullif(sum(trip_distance), 0) AS earnings_per_mile_with_fee
FROM {table} WHERE {where}"""


EARNINGS_WITHOUT_SUSPECT_TRIPS_SQL = " UNION ALL ".join(
    [
        _without("none", "taxi_trips", "true"),
        _without("repeats", "(SELECT DISTINCT * FROM taxi_trips)", "true"),
        *(_without(kind, "taxi_trips", f"NOT {test}") for kind, test in _SUSPECT.items()),
        _without("all", "(SELECT DISTINCT * FROM taxi_trips)", f"NOT ({' OR '.join(_SUSPECT.values())})"),
    ]
)


def _monthly(table: str) -> str:
    return f"""
SELECT {_MONTH} AS month, VendorID AS vendor_id, count(*) AS n, sum(total_amount) / nullif(sum(trip_distance), 0) AS rate,
       sum({_F}) / nullif(sum(trip_distance), 0) AS rate_fee
FROM {table} WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2"""


BACKFILL_RESTATEMENT_SQL = f"""
WITH merged AS ({BACKFILL_MERGE_SQL}), b AS ({_monthly("taxi_trips")}), a AS ({_monthly("merged")})
SELECT a.month, a.vendor_id, coalesce(b.n, 0) AS trips_before, a.n AS trips_after, b.rate, a.rate, b.rate_fee, a.rate_fee
FROM a LEFT JOIN b ON a.month = b.month AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id
"""


def backfill_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly vendor figures before and after merging the backfill."""
    return ern.backfill_restatement(read_trips(spark, tables_dir), read_backfill(spark, tables_dir))
