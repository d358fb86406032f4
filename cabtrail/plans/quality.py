"""Jobs that show suspect rows and check the landing folders and dimensions.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  The
``*_SQL`` constants state the same answers in SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import quality as qa
from cabtrail.sources import landing
from cabtrail.sources.schema import schema_alignment as _schema_alignment
from cabtrail.sources.tables import (
    TRIP_COLUMNS,
    read_backfill,
    read_borders,
    read_landing,
    read_trips,
    read_zones,
)

_ALL = ", ".join(TRIP_COLUMNS)

TRIPS_BY_YEAR_MONTH_SQL = """
SELECT CAST(year(tpep_dropoff_datetime) AS INT) AS year, CAST(month(tpep_dropoff_datetime) AS INT) AS month,
       CAST(count(*) AS BIGINT) AS trip_count, sum(total_amount) AS total_earnings
FROM taxi_trips GROUP BY 1, 2
"""

UNKNOWN_ZONE_TRIPS_SQL = """
SELECT 'pickup' AS side, PULocationID AS zone_id, CAST(count(*) AS BIGINT) AS trip_count FROM taxi_trips
WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 1, 2
UNION ALL
SELECT 'dropoff', DOLocationID, CAST(count(*) AS BIGINT) FROM taxi_trips
WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 1, 2
"""

TRIP_QUALITY_PROFILE_SQL = """
SELECT CAST(month(tpep_dropoff_datetime) AS INT) AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE VendorID IS NULL) AS BIGINT) AS null_vendor,
       CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS zero_distance,
       CAST(count(*) FILTER (WHERE trip_distance < 0) AS BIGINT) AS negative_distance,
       CAST(count(*) FILTER (WHERE trip_distance > 100) AS BIGINT) AS long_distance,
       CAST(count(*) FILTER (WHERE trip_distance IS NULL) AS BIGINT) AS null_distance,
       CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_total,
       CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS null_total,
       CAST(count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS BIGINT) AS dropoff_before_pickup,
       CAST(count(*) FILTER (WHERE year(tpep_dropoff_datetime) <> 2022) AS BIGINT) AS outside_2022
FROM taxi_trips GROUP BY 1
"""

LATE_ROWS_BY_FILE_SQL = """
WITH f AS (
  SELECT *, try_strptime(nullif(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1),
                                              'trips_([0-9]{4}-[0-9]{2})', 1), '') || '-01', '%Y-%m-%d')::DATE
            AS file_month
  FROM taxi_trips)
SELECT source_file, file_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS BIGINT) AS null_dropoff,
       CASE WHEN file_month IS NOT NULL THEN CAST(count(*) FILTER (
         WHERE tpep_dropoff_datetime >= file_month AND tpep_dropoff_datetime < file_month + INTERVAL 1 MONTH) AS BIGINT)
       END AS in_month,
       CASE WHEN file_month IS NOT NULL THEN CAST(count(*) FILTER (
         WHERE tpep_dropoff_datetime < file_month) AS BIGINT) END AS earlier,
       CASE WHEN file_month IS NOT NULL THEN CAST(count(*) FILTER (
         WHERE tpep_dropoff_datetime >= file_month + INTERVAL 1 MONTH) AS BIGINT) END AS later
FROM f GROUP BY 1, 2
"""

DUPLICATE_TRIP_GROUPS_SQL = f"""
SELECT {_ALL}, CAST(count(*) AS BIGINT) AS copies FROM taxi_trips GROUP BY ALL HAVING count(*) > 1
"""

ZONE_BORDER_CHECK_SQL = """
WITH p AS (SELECT LocationID AS zone_id, neighbor_id, CAST(count(*) AS BIGINT) AS listed
           FROM zone_borders GROUP BY 1, 2),
c AS (
  SELECT p.zone_id, p.neighbor_id, p.listed,
         EXISTS (SELECT 1 FROM p r WHERE r.zone_id = p.neighbor_id AND r.neighbor_id = p.zone_id) AS reverse_listed,
         p.zone_id = p.neighbor_id AS self_pair,
         (p.zone_id NOT IN (SELECT LocationID FROM taxi_zones)
          OR p.neighbor_id NOT IN (SELECT LocationID FROM taxi_zones)) AS unknown_zone
  FROM p)
SELECT * FROM c WHERE listed > 1 OR NOT reverse_listed OR self_pair OR unknown_zone
"""

SOURCE_MANIFEST_SQL = """
SELECT path, regexp_replace(path, '/[^/]*$', '') AS folder, file_name, size_bytes,
       CASE WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'marker'
            WHEN ends_with(file_name, '.parquet') AND size_bytes > 0 THEN 'data'
            WHEN ends_with(file_name, '.parquet') AND size_bytes = 0 THEN 'empty'
            ELSE 'rejected' END AS status
FROM landing_files
"""

LANDING_FOLDER_CHECK_SQL = f"""
WITH m AS ({SOURCE_MANIFEST_SQL})
SELECT folder,
       CAST(count(*) FILTER (WHERE status = 'data') AS BIGINT) AS data_files,
       CAST(count(*) FILTER (WHERE status = 'rejected') AS BIGINT) AS rejected_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE status = 'data'), 0) AS BIGINT) AS data_bytes,
       count(*) FILTER (WHERE status = 'rejected') = 0 AND count(*) FILTER (WHERE status = 'data') > 0 AS loadable,
       min(file_name) FILTER (WHERE status = 'rejected') AS first_rejected
FROM m GROUP BY 1
"""


def trips_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and earnings per calendar year and month of drop-off."""
    return qa.trips_by_year_month(read_trips(spark, tables_dir))


def unknown_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pick-up or drop-off zone is missing or unknown."""
    return qa.unknown_zone_trips(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def trip_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off month: counts of suspect rows the analyses keep."""
    return qa.trip_quality_profile(read_trips(spark, tables_dir), year=2022)


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: drop-offs before, in and after the month it is named for."""
    return qa.late_rows_by_file(read_trips(spark, tables_dir))


def duplicate_trip_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once and how many copies exist."""
    return qa.duplicate_trip_groups(read_trips(spark, tables_dir))


def zone_border_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated, one-way, self and unknown-zone border pairs."""
    return qa.border_check(read_borders(spark, tables_dir), read_zones(spark, tables_dir))


def source_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every landing entry: data, marker, empty or rejected."""
    return landing.source_manifest(read_landing(spark, tables_dir))


def landing_folder_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing folder: whether it can be loaded and what blocks it."""
    return landing.landing_folder_check(read_landing(spark, tables_dir))


def schema_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip column: its type in each delivery and the unified type."""
    return _schema_alignment(spark, read_trips(spark, tables_dir), read_backfill(spark, tables_dir))


LOAD_RECONCILIATION_SQL = """
WITH t AS (SELECT source_file AS path, count(*) AS n FROM taxi_trips GROUP BY 1),
b AS (SELECT source_file AS path, count(*) AS n FROM trip_backfill GROUP BY 1),
paths AS (SELECT path FROM landing_files UNION SELECT path FROM t UNION SELECT path FROM b)
SELECT p.path, l.size_bytes, CAST(coalesce(t.n, 0) AS BIGINT) AS trip_rows, CAST(coalesce(b.n, 0) AS BIGINT) AS backfill_rows,
       CASE WHEN l.path IS NULL THEN 'unlisted'
            WHEN ends_with(l.file_name, '.parquet') AND NOT starts_with(l.file_name, '_') AND NOT starts_with(l.file_name, '.') AND l.size_bytes > 0
            THEN CASE WHEN t.n IS NULL AND b.n IS NULL THEN 'missing' ELSE 'loaded' END
            WHEN t.n IS NULL AND b.n IS NULL THEN 'ignored' ELSE 'unexpected' END AS status
FROM paths p LEFT JOIN landing_files l ON p.path = l.path LEFT JOIN t ON p.path = t.path LEFT JOIN b ON p.path = b.path
"""


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which listed files were loaded or are missing, and which were never listed."""
    loads = {"trip_rows": read_trips(spark, tables_dir), "backfill_rows": read_backfill(spark, tables_dir)}
    return landing.load_reconciliation(read_landing(spark, tables_dir), loads)


MONTH_DELIVERY_PROGRESS_SQL = """
WITH days AS (
  SELECT CAST(date_trunc('month', tpep_dropoff_datetime) AS DATE) AS month, CAST(modified_at AS DATE) AS arrival_date, count(*) AS n
  FROM taxi_trips JOIN landing_files ON path = source_file WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2)
SELECT month, arrival_date, CAST(arrival_date - last_day(month) AS INT) AS days_after_month, n AS new_trips,
       CAST(sum(n) OVER so_far AS BIGINT) AS trips_so_far, sum(n) OVER so_far / sum(n) OVER (PARTITION BY month) AS share_so_far
FROM days WINDOW so_far AS (PARTITION BY month ORDER BY arrival_date)
"""


def month_delivery_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each month was after every day on which files with its trips came in."""
    return landing.month_delivery_progress(read_landing(spark, tables_dir), read_trips(spark, tables_dir))
