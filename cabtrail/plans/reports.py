"""Jobs that render and write the two text reports.

Each job takes ``(spark, tables_dir)``, writes its report as one UTF-8 text
file into a new folder under the cluster's shared folder, and returns the
numbered lines read back from that file.  The ``*_SQL`` constants state the same lines in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import reports as rep
from cabtrail.operators import yearly
from cabtrail.plans.loading import TRUSTED_FACT_TABLE_SQL
from cabtrail.sources import workdir
from cabtrail.sources.tables import read_backfill, read_months, read_trips, read_zones

_F = "CASE WHEN payment_type = 1 THEN total_amount + 0.02 * fare_amount ELSE total_amount END"


def _money(x: str) -> str:
    return f"coalesce(regexp_replace(printf('%.2f', {x}), '0$', ''), 'n/a')"


DESTINATION_REPORT_SQL = f"""
WITH counts AS (
  SELECT CAST(month(tpep_dropoff_datetime) AS INT) AS month, DOLocationID AS zone_id, count(*) AS trip_count
  FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, zone_id ASC NULLS LAST) AS rank
           FROM counts),
labels AS (SELECT LocationID AS zone_id,
                  CASE WHEN Borough IS NULL AND Zone IS NULL AND service_zone IS NULL THEN NULL
                       ELSE concat_ws(' ', Borough, Zone, service_zone) END AS zone_label FROM taxi_zones),
lines AS (
  SELECT 0 AS s, 0 AS m, 0 AS sub, 0 AS r, '{rep.DESTINATION_TITLE}' AS line
  UNION ALL SELECT 1, month, 0, 0, month_name FROM month_names
  UNION ALL SELECT 1, r.month, 1, r.rank,
                   CAST(r.rank AS VARCHAR) || '. Regiao: ' || coalesce(l.zone_label, 'n/a') || ' Frequencia: '
                   || CAST(r.trip_count AS VARCHAR)
            FROM ranked r LEFT JOIN labels l ON r.zone_id = l.zone_id WHERE r.rank <= 5
  UNION ALL SELECT 1, month, 2, 0, '' FROM month_names)
SELECT CAST(row_number() OVER (ORDER BY s, m, sub, r) AS INT) AS line_no, line FROM lines
"""

EARNINGS_REPORT_SQL = f"""
WITH trips AS (
  SELECT VendorID, tpep_dropoff_datetime, payment_type, CAST(trip_distance AS DECIMAL(28, 10)) AS trip_distance,
         CAST(total_amount AS DECIMAL(28, 10)) AS total_amount, CAST(fare_amount AS DECIMAL(28, 10)) AS fare_amount
  FROM taxi_trips),
o AS (SELECT sum(total_amount) / nullif(sum(trip_distance), 0) AS e, sum({_F}) / nullif(sum(trip_distance), 0) AS f
           FROM trips),
v AS (SELECT VendorID AS vendor_id, count(*) AS n, sum(total_amount) / count(*) AS e, sum({_F}) / count(*) AS f
      FROM trips GROUP BY 1),
vm AS (SELECT VendorID AS vendor_id, CAST(month(tpep_dropoff_datetime) AS INT) AS month,
              sum(total_amount) / nullif(sum(trip_distance), 0) AS e, sum({_F}) / nullif(sum(trip_distance), 0) AS f,
              sum(trip_distance) AS d
       FROM trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2),
lines AS (
  SELECT 0 AS s, 0 AS m, 0 AS sub, 0 AS vnull, 0 AS v,
         'Ganho medio geral no ano por milha: ' || {_money('e')} || '$ Com taxa de CC: ' || {_money('f')} || '$.' AS line
  FROM o
  UNION ALL SELECT 0, 0, 1, 0, 0, ''
  UNION ALL SELECT 1, 0, 0, vendor_id IS NULL, coalesce(vendor_id, 0),
         'Id Agencia ' || coalesce(CAST(vendor_id AS VARCHAR), 'n/a') || ' Total de viagens: ' || CAST(n AS VARCHAR)
         || ' Ganho medio: ' || {_money('e')} || '$ Ganho medio com taxa CC: ' || {_money('f')} || '$'
  FROM v
  UNION ALL SELECT 1, 0, 1, 0, 0, ''
  UNION ALL SELECT 1, 0, 2, 0, 0, '{rep.EARNINGS_MONTHLY_TITLE}'
  UNION ALL SELECT 2, month, 0, 0, 0, month_name FROM month_names
  UNION ALL SELECT 2, month, 1, vendor_id IS NULL, coalesce(vendor_id, 0),
         'Id agencia: ' || coalesce(CAST(vendor_id AS VARCHAR), 'n/a') || ' Ganho medio por milha: ' || {_money('e')}
         || '$ Ganho medio por milha com CC: ' || {_money('f')} || '$ Distancia total percorrida: '
         || coalesce(regexp_replace(CAST(d AS VARCHAR), '(\\.[0-9]+?)0+$', '\\1'), 'n/a')
  FROM vm
  UNION ALL SELECT 2, month, 2, 0, 0, '' FROM month_names)
SELECT CAST(row_number() OVER (ORDER BY s, m, sub, vnull, v) AS INT) AS line_no, line FROM lines
"""


def destination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render and write the yearly report of each month's five busiest zones."""
    lines = rep.destination_report(
        read_trips(spark, tables_dir), read_zones(spark, tables_dir), read_months(spark, tables_dir)
    )
    target = workdir.fresh_dir(spark, "destination-report")
    return rep.read_report(spark, rep.write_report(lines, target))


def earnings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render and write the earnings report with and without the card fee."""
    lines = rep.earnings_report(read_trips(spark, tables_dir), read_months(spark, tables_dir))
    target = workdir.fresh_dir(spark, "earnings-report")
    return rep.read_report(spark, rep.write_report(lines, target))


YEARLY_REPORTS_SQL = f"""
WITH trusted AS ({TRUSTED_FACT_TABLE_SQL})
SELECT 'destinations' AS report, * FROM ({DESTINATION_REPORT_SQL.replace("taxi_trips", "trusted")})
UNION ALL SELECT 'earnings', * FROM ({EARNINGS_REPORT_SQL.replace("taxi_trips", "trusted")})
"""


def yearly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all deliveries, set bad rows aside, drop copies and publish both reports."""
    deliveries = [read_trips(spark, tables_dir), read_backfill(spark, tables_dir)]
    target = workdir.fresh_dir(spark, "year")
    return yearly.read_reports(spark, yearly.publish_year(spark, deliveries, read_zones(spark, tables_dir), read_months(spark, tables_dir), target))
