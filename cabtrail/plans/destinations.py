"""Jobs about drop-off destinations.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns its answer as a lazy DataFrame.  The ``*_SQL`` constants
state the same answers in plain SQL over tables registered under their own
names; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import destinations as dst
from cabtrail.sources.tables import read_borders, read_months, read_trips, read_zones

# The month used by the single-month jobs and the year used by the
# year-restricted ranking.
DEFAULT_MONTH_FILTER = 7
DEFAULT_TOP_MONTH = 1
DEFAULT_YEAR = 2022

_LABEL_SQL = """CASE WHEN Borough IS NULL AND Zone IS NULL AND service_zone IS NULL THEN NULL
            ELSE concat_ws(' ', Borough, Zone, service_zone) END"""

_COUNTS_SQL = """
  SELECT CAST(month(tpep_dropoff_datetime) AS INT) AS month, DOLocationID AS zone_id,
         CAST(count(*) AS BIGINT) AS trip_count
  FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2"""

_RANKED_SQL = f"""
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, zone_id ASC NULLS LAST)
                 AS INT) AS rank
  FROM ({_COUNTS_SQL}) c"""

TOP_DESTINATIONS_SQL = f"""
WITH ranked AS ({_RANKED_SQL}),
labels AS (SELECT LocationID AS zone_id, {_LABEL_SQL} AS zone_label FROM taxi_zones)
SELECT month, rank, r.zone_id, zone_label, trip_count
FROM ranked r LEFT JOIN labels l ON r.zone_id = l.zone_id
WHERE rank <= 5
"""

DESTINATION_COUNTS_SQL = _COUNTS_SQL

DESTINATION_RANKS_SQL = f"SELECT month, rank, zone_id, trip_count FROM ({_RANKED_SQL}) r"

MONTH_FILTER_SQL = f"SELECT * FROM taxi_trips WHERE month(tpep_dropoff_datetime) = {DEFAULT_MONTH_FILTER}"

TOP_DESTINATIONS_ONE_MONTH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, zone_id ASC NULLS LAST) AS INT) AS rank,
       zone_id, trip_count
FROM (SELECT DOLocationID AS zone_id, CAST(count(*) AS BIGINT) AS trip_count FROM taxi_trips
      WHERE month(tpep_dropoff_datetime) = {DEFAULT_TOP_MONTH} GROUP BY 1) c
QUALIFY rank <= 5
"""

MONTH_TRIP_CALENDAR_SQL = """
SELECT CAST(m.month AS INT) AS month, m.month_name,
       CAST(coalesce(c.trip_count, 0) AS BIGINT) AS trip_count,
       CAST(coalesce(c.vendor_count, 0) AS BIGINT) AS vendor_count
FROM month_names m LEFT JOIN (
  SELECT month(tpep_dropoff_datetime) AS month, count(*) AS trip_count, count(DISTINCT VendorID) AS vendor_count
  FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1) c ON m.month = c.month
"""

ZONE_DIMENSION_SQL = f"""
WITH l AS (SELECT LocationID AS zone_id, {_LABEL_SQL} AS zone_label FROM taxi_zones)
SELECT zone_id, zone_label,
       CAST(count(*) OVER (PARTITION BY zone_label) AS BIGINT) AS label_zones
FROM l
"""

TOP_DESTINATIONS_YEAR_SQL = f"""
WITH counts AS (
  SELECT CAST(month(tpep_dropoff_datetime) AS INT) AS month, DOLocationID AS zone_id,
         CAST(count(*) AS BIGINT) AS trip_count
  FROM taxi_trips
  WHERE tpep_dropoff_datetime >= TIMESTAMP '{DEFAULT_YEAR}-01-01 00:00:00'
    AND tpep_dropoff_datetime < TIMESTAMP '{DEFAULT_YEAR + 1}-01-01 00:00:00'
  GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, zone_id ASC NULLS LAST)
                       AS INT) AS rank FROM counts),
labels AS (SELECT LocationID AS zone_id, {_LABEL_SQL} AS zone_label FROM taxi_zones)
SELECT month, rank, r.zone_id, zone_label, trip_count
FROM ranked r LEFT JOIN labels l ON r.zone_id = l.zone_id WHERE rank <= 5
"""

TOP_DESTINATIONS_BY_VENDOR_SQL = """
SELECT vendor_id, month, rank, zone_id, trip_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY vendor_id, month ORDER BY trip_count DESC, zone_id ASC NULLS LAST)
                 AS INT) AS rank
  FROM (SELECT VendorID AS vendor_id, CAST(month(tpep_dropoff_datetime) AS INT) AS month,
               DOLocationID AS zone_id, CAST(count(*) AS BIGINT) AS trip_count
        FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2, 3) c) r
WHERE rank <= 5
"""

TOP_DESTINATION_DISTRIBUTION_SQL = f"""
WITH counts AS ({_COUNTS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, zone_id ASC NULLS LAST) AS rank
           FROM counts),
z AS (SELECT DISTINCT zone_id FROM ranked WHERE rank <= 5),
g AS (SELECT zone_id, unnest((SELECT list(DISTINCT month) FROM counts)) AS month FROM z)
SELECT g.month, g.zone_id, CAST(coalesce(c.trip_count, 0) AS BIGINT) AS trip_count
FROM g LEFT JOIN counts c ON c.month = g.month AND c.zone_id IS NOT DISTINCT FROM g.zone_id
"""

TOP_DESTINATION_DRIVERS_SQL = f"""
WITH counts AS ({_COUNTS_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, zone_id ASC NULLS LAST) AS rank
           FROM counts),
z AS (SELECT DISTINCT zone_id FROM ranked WHERE rank <= 5),
g AS (SELECT zone_id, unnest((SELECT list(DISTINCT month) FROM counts)) AS month FROM z),
d AS (SELECT CAST(month(tpep_dropoff_datetime) AS INT) AS month, DOLocationID AS zone_id,
             count(DISTINCT driver_id) AS driver_count
      FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2)
SELECT g.month, g.zone_id, CAST(coalesce(d.driver_count, 0) AS BIGINT) AS driver_count
FROM g LEFT JOIN d ON d.month = g.month AND d.zone_id IS NOT DISTINCT FROM g.zone_id
"""

DRIVER_TOP_DESTINATIONS_SQL = """
SELECT driver_id, month, rank, zone_id, trip_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY driver_id, month ORDER BY trip_count DESC, zone_id ASC NULLS LAST)
                 AS INT) AS rank
  FROM (SELECT driver_id, CAST(month(tpep_dropoff_datetime) AS INT) AS month, DOLocationID AS zone_id,
               CAST(count(*) AS BIGINT) AS trip_count
        FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL AND driver_id IS NOT NULL
        GROUP BY 1, 2, 3) c) r
WHERE rank <= 5
"""

TOP_DESTINATION_NEIGHBORS_SQL = f"""
WITH counts AS ({_COUNTS_SQL}),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, zone_id ASC NULLS LAST)
                          AS INT) AS rank FROM counts),
top AS (SELECT * FROM ranked WHERE rank <= 5),
e AS (SELECT DISTINCT a, b FROM (
        SELECT LocationID AS a, neighbor_id AS b FROM zone_borders
        UNION ALL SELECT neighbor_id AS a, LocationID AS b FROM zone_borders) x WHERE a <> b)
SELECT t.month, t.rank, t.zone_id, t.trip_count,
       CAST(count(e.b) AS BIGINT) AS neighbor_count,
       CAST(coalesce(sum(c.trip_count), 0) AS BIGINT) AS neighbor_trip_count
FROM top t LEFT JOIN e ON e.a = t.zone_id
LEFT JOIN counts c ON c.month = t.month AND c.zone_id = e.b
GROUP BY 1, 2, 3, 4
"""

TOP_DESTINATION_RANK_CHANGES_SQL = f"""
WITH ranked AS ({_RANKED_SQL})
SELECT t.month, t.rank, t.zone_id, t.trip_count, p.rank AS prev_rank, CAST(p.rank - t.rank AS INT) AS rank_change
FROM ranked t LEFT JOIN ranked p ON p.month = t.month - 1 AND p.zone_id IS NOT DISTINCT FROM t.zone_id
WHERE t.rank <= 5
"""

BOROUGH_MONTH_TRIP_COUNTS_SQL = """
WITH c AS (
  SELECT CAST(month(t.tpep_dropoff_datetime) AS INT) AS month, z.Borough AS borough, CAST(count(*) AS BIGINT) AS trip_count
  FROM taxi_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.DOLocationID
  WHERE t.tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2)
SELECT month, borough, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY month) AS month_share FROM c
"""

VENDOR_MONTH_SHARE_SQL = """
WITH c AS (
  SELECT CAST(month(tpep_dropoff_datetime) AS INT) AS month, VendorID AS vendor_id, CAST(count(*) AS BIGINT) AS trip_count
  FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2)
SELECT month, vendor_id, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY month) AS month_share FROM c
"""

ABSENT_VENDOR_MONTHS_SQL = """
WITH v AS (SELECT DISTINCT VendorID AS vendor_id FROM taxi_trips WHERE VendorID IS NOT NULL),
p AS (SELECT DISTINCT VendorID AS vendor_id, month(tpep_dropoff_datetime) AS month FROM taxi_trips
      WHERE VendorID IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL),
g AS (SELECT vendor_id, unnest(range(1, 13)) AS month FROM v)
SELECT g.vendor_id, CAST(g.month AS INT) AS month, m.month_name
FROM g LEFT JOIN month_names m ON m.month = g.month
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.vendor_id = g.vendor_id AND p.month = g.month)
"""


PICKUP_DROPOFF_FLOWS_SQL = """
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, pickup_zone_id ASC NULLS LAST,
                                      dropoff_zone_id ASC NULLS LAST) AS INT) AS rank,
       pickup_zone_id, dropoff_zone_id, trip_count, total_distance, total_earnings
FROM (SELECT CAST(month(tpep_dropoff_datetime) AS INT) AS month, PULocationID AS pickup_zone_id,
             DOLocationID AS dropoff_zone_id, CAST(count(*) AS BIGINT) AS trip_count,
             sum(trip_distance) AS total_distance, sum(total_amount) AS total_earnings
      FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2, 3) f
"""


HOURLY_DEMAND_PROFILE_SQL = """
WITH c AS (
  SELECT z.Borough AS borough, CAST(dayofweek(t.tpep_pickup_datetime) + 1 AS INT) AS weekday,
         CAST(hour(t.tpep_pickup_datetime) AS INT) AS hour, CAST(count(*) AS BIGINT) AS trip_count
  FROM taxi_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID GROUP BY 1, 2, 3)
SELECT borough, weekday, hour, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY borough) AS borough_share
FROM c
"""


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest drop-off zones of each month of the year, labelled."""
    return dst.top_destinations(read_trips(spark, tables_dir), read_zones(spark, tables_dir), k=5)


def destination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per drop-off month and zone."""
    return dst.destination_counts(read_trips(spark, tables_dir))


def destination_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone ranked within its month by trips."""
    return dst.destination_ranks(read_trips(spark, tables_dir))


def month_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips dropped off in July of any year, every column unchanged."""
    return dst.in_month(read_trips(spark, tables_dir), DEFAULT_MONTH_FILTER)


def top_destinations_one_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest drop-off zones of January (any year)."""
    return dst.top_destinations_one_month(read_trips(spark, tables_dir), DEFAULT_TOP_MONTH, k=5)


def month_trip_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve months with names, trip counts and vendor counts."""
    return dst.month_trip_calendar(read_trips(spark, tables_dir), read_months(spark, tables_dir))


def zone_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone lookup with labels and how many zones share each label."""
    return dst.zone_dimension(read_zones(spark, tables_dir))


def top_destinations_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly top five restricted to drop-offs in 2022."""
    return dst.top_destinations_year(read_trips(spark, tables_dir), read_zones(spark, tables_dir), DEFAULT_YEAR)


def top_destinations_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five zones of each vendor in each month."""
    return dst.top_destinations_by_vendor(read_trips(spark, tables_dir))


def top_destination_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips of every zone that is ever in a monthly top five."""
    return dst.top_destination_distribution(read_trips(spark, tables_dir))


def top_destination_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distinct drivers of every zone that is ever in a monthly top five."""
    return dst.top_destination_drivers(read_trips(spark, tables_dir))


def driver_top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five drop-off zones of each driver and month."""
    return dst.driver_top_destinations(read_trips(spark, tables_dir))


def top_destination_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips to each monthly top-five zone and to its bordering zones."""
    return dst.top_destination_neighbors(read_trips(spark, tables_dir), read_borders(spark, tables_dir))


def top_destination_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank moves of each month's top five against the previous month."""
    return dst.top_destination_rank_changes(read_trips(spark, tables_dir))


def borough_month_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-offs per month and borough with the borough's monthly share."""
    return dst.borough_month_trip_counts(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def vendor_month_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's trips and share of trips per drop-off month."""
    return dst.vendor_month_share(read_trips(spark, tables_dir))


def absent_vendor_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a known vendor has no drop-offs."""
    return dst.absent_vendor_months(read_trips(spark, tables_dir), read_months(spark, tables_dir))


def pickup_dropoff_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, miles and earnings per month and pick-up/drop-off zone pair, ranked."""
    return dst.pickup_dropoff_flows(read_trips(spark, tables_dir))


def hourly_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pick-up borough, weekday and hour, with each cell's share."""
    return dst.hourly_demand_profile(read_trips(spark, tables_dir), read_zones(spark, tables_dir))
