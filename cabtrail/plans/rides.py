"""Jobs about single rides: what they were charged, how many could be shared, where they
lead and what of them can be published.

Each job takes ``(spark, tables_dir)``.  The ``*_SQL`` constants state the same
answers in SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import fares, onward, release, sharing
from cabtrail.sources import workdir
from cabtrail.sources.tables import read_trips, read_zones

_CENTS = "CAST(coalesce({}, 0) AS DECIMAL(18, 2))"

TOTAL_AMOUNT_CHECK_SQL = f"""
SELECT VendorID AS vendor_id,
       CAST(CAST(total_amount AS DECIMAL(18, 2)) - ({" + ".join(_CENTS.format(c) for c in fares.CHARGES)}) AS DECIMAL(18, 2)) AS difference,
       {" OR ".join(f"{c} IS NULL" for c in fares.CHARGES)} AS charge_missing,
       count(*) AS trip_count, min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM taxi_trips GROUP BY 1, 2, 3
"""

UNUSUAL_FARES_SQL = """
WITH used AS (
  SELECT *, CAST(fare_amount AS DECIMAL(18, 4)) AS fare FROM taxi_trips
  WHERE fare_amount > 0 AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
routes AS (SELECT PULocationID, DOLocationID, median(fare) AS usual, count(*) AS n FROM used GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT VendorID AS vendor_id, driver_id, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID AS pickup_zone,
       DOLocationID AS dropoff_zone, trip_distance, fare_amount, CAST(usual AS DOUBLE) AS usual_fare, n AS route_trips
FROM used JOIN routes USING (PULocationID, DOLocationID) WHERE fare > 3 * usual OR 3 * fare < usual
"""

SHARED_RIDE_POTENTIAL_SQL = """
WITH known AS (SELECT LocationID FROM taxi_zones WHERE LocationID NOT IN (264, 265)),
used AS (
  SELECT PULocationID AS p, DOLocationID AS d, tpep_pickup_datetime AS t FROM (SELECT DISTINCT * FROM taxi_trips)
  WHERE passenger_count IN (1, 2) AND is_cancelled IS DISTINCT FROM true
    AND PULocationID IN (FROM known) AND DOLocationID IN (FROM known)),
marked AS (SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY p, d ORDER BY t) + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS begins FROM used),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY p, d ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM marked),
sizes AS (SELECT p, d, count(*) AS n FROM runs GROUP BY p, d, run)
SELECT p AS pickup_zone, d AS dropoff_zone, CAST(sum(n) AS BIGINT) AS trip_count, CAST(sum(n // 2) AS BIGINT) AS shared_pairs,
       sum(n // 2) / sum(n) AS saved_share
FROM sizes GROUP BY 1, 2
"""

ZONE_ONWARD_EARNINGS_SQL = """
WITH RECURSIVE used AS (SELECT PULocationID AS zone, DOLocationID AS next, total_amount FROM taxi_trips WHERE PULocationID IS NOT NULL AND total_amount IS NOT NULL),
zones AS (SELECT zone, count(*) AS n, avg(total_amount) AS earned FROM used GROUP BY 1),
flows AS (SELECT u.zone, u.next, 0.9 * count(*) / any_value(z.n) AS weight FROM used u JOIN zones z ON u.zone = z.zone GROUP BY 1, 2),
terms AS (
  SELECT 0 AS trips, zone, earned AS term FROM zones
  UNION ALL
  SELECT t.trips + 1, f.zone, sum(f.weight * t.term) FROM terms t JOIN flows f ON f.next = t.zone WHERE t.trips < 400 GROUP BY 1, 2)
SELECT zone AS zone_id, any_value(n) AS trip_count, any_value(earned) AS earnings_per_trip, sum(term) AS onward_earnings
FROM terms JOIN zones USING (zone) GROUP BY 1
"""

PUBLIC_TRIP_RELEASE_SQL = """
WITH placed AS (
  SELECT t.*, CAST(tpep_pickup_datetime AS DATE) AS day, p.Borough AS pb, d.Borough AS db
  FROM taxi_trips t LEFT JOIN taxi_zones p ON PULocationID = p.LocationID LEFT JOIN taxi_zones d ON DOLocationID = d.LocationID),
a AS (SELECT *, count(DISTINCT driver_id) OVER (PARTITION BY day, PULocationID, DOLocationID) >= 5 AS zone FROM placed),
b AS (SELECT *, count(DISTINCT driver_id) OVER (PARTITION BY zone, day, pb, db) >= 5 AS borough FROM a),
c AS (SELECT *, count(DISTINCT driver_id) OVER (PARTITION BY zone OR borough, day) >= 5 AS whole_day FROM b)
SELECT CASE WHEN zone THEN 'zone' WHEN borough THEN 'borough' ELSE 'day' END AS level, day AS pickup_date,
       CASE WHEN zone THEN PULocationID END AS pickup_zone, CASE WHEN zone THEN DOLocationID END AS dropoff_zone,
       CASE WHEN zone OR borough THEN pb END AS pickup_borough, CASE WHEN zone OR borough THEN db END AS dropoff_borough,
       trip_distance, payment_type, total_amount
FROM c WHERE zone OR borough OR whole_day
"""


def total_amount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far trip totals are from the sum of their charges, per vendor and difference."""
    return fares.total_amount_check(read_trips(spark, tables_dir))


def unusual_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips charged far more or less than is usual between the same two zones."""
    return fares.unusual_fares(read_trips(spark, tables_dir))


def shared_ride_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of zones, how many rides could be saved by sharing taxis."""
    return sharing.shared_ride_potential(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def zone_onward_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a free driver can expect to earn from each zone on, all later trips included."""
    return onward.zone_onward_earnings(read_trips(spark, tables_dir))


def public_trip_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips as they can be published without singling out a driver or passenger."""
    target = workdir.fresh_dir(spark, "trip-release")
    return spark.read.parquet(release.release_trips(read_trips(spark, tables_dir), read_zones(spark, tables_dir), target))
