"""Jobs about taxi drivers: earnings, monthly totals and cancellations.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same answers in SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import drivers as drv
from cabtrail.operators import shifts
from cabtrail.sources.tables import read_trips

# Earnings with the 2% card fee charged on the fare of card trips.
_F = "CASE WHEN payment_type = 1 THEN total_amount + 0.02 * fare_amount ELSE total_amount END"
_MONTH = "CAST(month(tpep_dropoff_datetime) AS INT)"
_R = "(SELECT sum(total_amount) / nullif(sum(trip_distance), 0) FROM taxi_trips)"

_R_FEE = f"(SELECT sum({_F}) / nullif(sum(trip_distance), 0) FROM taxi_trips)"

DRIVER_EARNINGS_PER_MILE_SQL = f"""
SELECT driver_id, CAST(count(*) AS BIGINT) AS trip_count, sum(trip_distance) AS total_distance,
       sum(total_amount) / nullif(sum(trip_distance), 0) AS earnings_per_mile,
       sum({_F}) / nullif(sum(trip_distance), 0) AS earnings_per_mile_with_fee
FROM taxi_trips WHERE driver_id IS NOT NULL GROUP BY 1
"""

ABOVE_AVERAGE_DRIVERS_SQL = f"""
SELECT driver_id, trip_count, earnings_per_mile, {_R} AS overall_rate FROM (
  SELECT driver_id, CAST(count(*) AS BIGINT) AS trip_count,
         sum(total_amount) / nullif(sum(trip_distance), 0) AS earnings_per_mile
  FROM taxi_trips WHERE driver_id IS NOT NULL GROUP BY 1) d
WHERE earnings_per_mile > {_R}
"""

ABOVE_AVERAGE_CANCELLATIONS_SQL = f"""
WITH q AS (
  SELECT driver_id FROM taxi_trips WHERE driver_id IS NOT NULL GROUP BY 1
  HAVING sum(total_amount) / nullif(sum(trip_distance), 0) > {_R})
SELECT {_MONTH} AS month, CAST(count(DISTINCT t.driver_id) AS BIGINT) AS driver_count,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancelled_count,
       count(*) FILTER (WHERE is_cancelled) / nullif(count(is_cancelled), 0) AS cancellation_rate
FROM taxi_trips t JOIN q ON t.driver_id = q.driver_id
WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1
"""

ABOVE_AVERAGE_DRIVERS_WITH_FEE_SQL = f"""
SELECT driver_id, trip_count, earnings_per_mile, {_R_FEE} AS overall_rate FROM (
  SELECT driver_id, CAST(count(*) AS BIGINT) AS trip_count,
         sum({_F}) / nullif(sum(trip_distance), 0) AS earnings_per_mile
  FROM taxi_trips WHERE driver_id IS NOT NULL GROUP BY 1) d
WHERE earnings_per_mile > {_R_FEE}
"""

ABOVE_AVERAGE_CANCELLATIONS_WITH_FEE_SQL = f"""
WITH q AS (
  SELECT driver_id FROM taxi_trips WHERE driver_id IS NOT NULL GROUP BY 1
  HAVING sum({_F}) / nullif(sum(trip_distance), 0) > {_R_FEE})
SELECT {_MONTH} AS month, CAST(count(DISTINCT t.driver_id) AS BIGINT) AS driver_count,
       CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancelled_count,
       count(*) FILTER (WHERE is_cancelled) / nullif(count(is_cancelled), 0) AS cancellation_rate
FROM taxi_trips t JOIN q ON t.driver_id = q.driver_id
WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1
"""

TOP_DRIVERS_EARNINGS_SQL = f"""
SELECT month, rank, driver_id, total_distance, trip_count, earnings_per_trip, earnings_per_trip_with_fee FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_distance DESC NULLS LAST, driver_id)
                 AS INT) AS rank
  FROM (SELECT {_MONTH} AS month, driver_id, sum(trip_distance) AS total_distance,
               CAST(count(*) AS BIGINT) AS trip_count,
               sum(total_amount) / count(*) AS earnings_per_trip, sum({_F}) / count(*) AS earnings_per_trip_with_fee
        FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL AND driver_id IS NOT NULL GROUP BY 1, 2) s) r
WHERE rank <= 10
"""

DRIVER_MONTH_TOTALS_SQL = f"""
SELECT driver_id, {_MONTH} AS month, CAST(count(*) AS BIGINT) AS trip_count, sum(trip_distance) AS total_distance,
       sum(total_amount) AS total_earnings, sum({_F}) AS total_earnings_with_fee,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancelled_count
FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL AND driver_id IS NOT NULL GROUP BY 1, 2
"""

CANCELLATION_RATE_BY_MONTH_SQL = f"""
SELECT {_MONTH} AS month, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancelled_count,
       CAST(count(is_cancelled) AS BIGINT) AS labelled_count,
       count(*) FILTER (WHERE is_cancelled) / nullif(count(is_cancelled), 0) AS cancellation_rate
FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1
"""

DRIVER_CANCELLATION_PROFILE_SQL = f"""
SELECT driver_id, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancelled_count,
       CAST(count(is_cancelled) AS BIGINT) AS labelled_count,
       count(*) FILTER (WHERE is_cancelled) / nullif(count(is_cancelled), 0) AS cancellation_rate,
       sum(total_amount) / nullif(sum(trip_distance), 0) > {_R} AS above_average
FROM taxi_trips WHERE driver_id IS NOT NULL GROUP BY 1
"""


DRIVER_ACTIVITY_DAYS_SQL = f"""
SELECT driver_id, {_MONTH} AS month, CAST(count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS BIGINT) AS working_days,
       CAST(count(*) AS BIGINT) AS trip_count,
       count(*) / count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS trips_per_day
FROM taxi_trips WHERE driver_id IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2
"""


def driver_earnings_per_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earnings per mile of every driver over the whole input."""
    return drv.driver_earnings_per_mile(read_trips(spark, tables_dir))


def above_average_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers whose earnings per mile exceed the overall rate."""
    return drv.above_average_drivers(read_trips(spark, tables_dir), with_fee=False)


def above_average_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cancellation rate of the drivers above the overall rate."""
    return drv.above_average_cancellations(read_trips(spark, tables_dir), with_fee=False)


def above_average_drivers_with_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers whose earnings per mile with the card fee exceed the overall
    rate with the fee (both sides include the fee)."""
    return drv.above_average_drivers(read_trips(spark, tables_dir), with_fee=True)


def above_average_cancellations_with_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cancellation rate of the drivers above the overall rate, both
    rates including the card fee."""
    return drv.above_average_cancellations(read_trips(spark, tables_dir), with_fee=True)


def top_drivers_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earnings per trip of the ten drivers with the most miles each month."""
    return drv.top_drivers_earnings(read_trips(spark, tables_dir), k=10)


def driver_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and drop-off month: trips, miles, earnings, cancellations."""
    return drv.driver_month_totals(read_trips(spark, tables_dir))


def cancellation_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cancelled trips per drop-off month."""
    return drv.cancellation_rate_by_month(read_trips(spark, tables_dir))


def driver_cancellation_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver: cancellations and whether the driver earns above the overall rate."""
    return drv.driver_cancellation_profile(read_trips(spark, tables_dir))


def driver_activity_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and month: working days, trips and trips per working day."""
    return drv.driver_activity_days(read_trips(spark, tables_dir))


DRIVER_SHIFTS_SQL = """
WITH used AS (SELECT driver_id, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, trip_distance, total_amount FROM taxi_trips
  WHERE driver_id IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR),
marked AS (SELECT *, CASE WHEN p <= max(d) OVER before + INTERVAL 4 HOUR THEN 0 ELSE 1 END AS begins FROM used
  WINDOW before AS (PARTITION BY driver_id ORDER BY p, d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY driver_id ORDER BY p, d ROWS UNBOUNDED PRECEDING) AS shift FROM marked)
SELECT driver_id, min(p), max(d), count(*), sum(trip_distance), sum(total_amount), sum(total_amount) / nullif(epoch(max(d) - min(p)) / 3600.0, 0)
FROM numbered GROUP BY driver_id, shift
"""

WAIT_AFTER_DROPOFF_SQL = """
WITH used AS (SELECT driver_id, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, DOLocationID AS zone FROM taxi_trips
  WHERE driver_id IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR),
waits AS (SELECT zone, (SELECT epoch(min(o.p) - u.d) / 60.0 FROM used o WHERE o.driver_id = u.driver_id AND o.p > u.p AND o.p >= u.d AND o.p <= u.d + INTERVAL 4 HOUR) AS wait FROM used u)
SELECT zone, count(*), count(wait), count(wait) / count(*), avg(wait) FROM waits GROUP BY zone
"""

SIMULTANEOUS_DRIVER_TRIPS_SQL = """
WITH used AS (SELECT driver_id, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, row_number() OVER () AS n FROM (SELECT DISTINCT * FROM taxi_trips)
  WHERE driver_id IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
met AS (SELECT u.driver_id, u.n, count(*) FILTER (WHERE o.n <> u.n) AS others, count(*) FILTER (WHERE o.p <= u.p) AS at_start
  FROM used u JOIN used o ON o.driver_id = u.driver_id AND o.p < u.d AND u.p < o.d GROUP BY u.driver_id, u.n)
SELECT driver_id, count(*), count(*) FILTER (WHERE others > 0), max(at_start) FROM met GROUP BY driver_id
"""


def driver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working shifts of every driver, with earnings per hour."""
    return shifts.driver_shifts(read_trips(spark, tables_dir))


def wait_after_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off zone, how often and how soon drivers find their next trip."""
    return shifts.wait_after_dropoff(read_trips(spark, tables_dir))


def simultaneous_driver_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers recorded on several trips at once."""
    return shifts.simultaneous_driver_trips(read_trips(spark, tables_dir))
