"""Jobs that load, clean and maintain the fact table.

Each job takes ``(spark, tables_dir)``, writes its tables into a new folder
under the cluster's shared folder (``spark.checkpoint.dir``) and returns the
written table read back, so the answer is what a later reader would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import backfill as bf
from cabtrail.operators import quality as qa
from cabtrail.sources import fact_table as fact
from cabtrail.sources import workdir
from cabtrail.sources.tables import (
    BACKFILL,
    TRIP_COLUMNS,
    TRIP_CONTENT_COLUMNS,
    TRIPS,
    read_backfill,
    read_trips,
    read_zones,
    table_path,
)

# Month replaced by the incremental load job.
INCREMENTAL_MONTH = 12

_ALL = ", ".join(TRIP_COLUMNS)
_CONTENT = TRIP_CONTENT_COLUMNS

# trip_backfill typed as the fact table: integer ids BIGINT, passenger_count and
# RatecodeID DOUBLE, Airport_fee named airport_fee, is_cancelled NULL.
_BACKFILL_TYPED = """
  SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
         store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, Airport_fee AS airport_fee, driver_id, CAST(NULL AS BOOLEAN) AS is_cancelled,
         source_file
  FROM trip_backfill"""

_RESENT = " AND ".join(f"t.{c} IS NOT DISTINCT FROM b.{c}" for c in _CONTENT)

BACKFILL_RESEND_REPORT_SQL = f"""
WITH b AS ({_BACKFILL_TYPED}),
flagged AS (SELECT b.source_file, EXISTS (SELECT 1 FROM taxi_trips t WHERE {_RESENT}) AS resent FROM b)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE resent) AS BIGINT) AS resent_rows,
       CAST(count(*) FILTER (WHERE NOT resent) AS BIGINT) AS new_rows
FROM flagged GROUP BY 1
"""

LOAD_FACT_TABLE_SQL = f"SELECT {_ALL} FROM taxi_trips UNION ALL SELECT {_ALL} FROM ({_BACKFILL_TYPED}) b"

DEDUPLICATED_TRIPS_SQL = "SELECT DISTINCT * FROM taxi_trips"

QUARANTINE_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT {_ALL},
         CASE WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff'
              WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
              WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'bad_distance'
              WHEN DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) THEN 'unknown_zone'
              WHEN year(tpep_dropoff_datetime) <> 2022 THEN 'outside_2022' END AS reason
  FROM taxi_trips) q
WHERE reason IS NOT NULL
"""

BACKFILL_MERGE_SQL = f"""
SELECT {_ALL} FROM taxi_trips
UNION ALL
SELECT {_ALL} FROM ({_BACKFILL_TYPED}) b WHERE NOT EXISTS (SELECT 1 FROM taxi_trips t WHERE {_RESENT})
"""

PARTITIONED_FACT_WRITE_SQL = f"SELECT {_ALL}, CAST(month(tpep_dropoff_datetime) AS INT) AS month FROM taxi_trips"

INCREMENTAL_MONTH_LOAD_SQL = f"""
SELECT {_ALL}, CAST(month(tpep_dropoff_datetime) AS INT) AS month FROM taxi_trips
WHERE tpep_dropoff_datetime IS NULL OR month(tpep_dropoff_datetime) <> {INCREMENTAL_MONTH}
UNION ALL
SELECT {_ALL}, CAST(month(tpep_dropoff_datetime) AS INT) AS month FROM ({_BACKFILL_TYPED}) b
WHERE month(tpep_dropoff_datetime) = {INCREMENTAL_MONTH}
"""


def load_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate taxi_trips and trip_backfill into one fact table."""
    target = workdir.fresh_dir(spark, "fact")
    sources = [table_path(tables_dir, TRIPS), table_path(tables_dir, BACKFILL)]
    return spark.read.parquet(fact.load_fact_table(spark, sources, target))


def deduplicated_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table without exact repeated rows, written as a table."""
    target = workdir.fresh_dir(spark, "deduplicated")
    return spark.read.parquet(fact.publish_frame(qa.deduplicate(read_trips(spark, tables_dir)), target))


def quarantine_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that cannot be placed in time or space, with the first reason."""
    target = workdir.fresh_dir(spark, "quarantine")
    _, held = fact.split_quarantine(read_trips(spark, tables_dir), read_zones(spark, tables_dir), target)
    return spark.read.parquet(held)


def backfill_resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per backfill file: rows resending known trips and new rows."""
    return bf.resend_report(read_trips(spark, tables_dir), read_backfill(spark, tables_dir))


def backfill_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after merging the backfill delivery into it."""
    target = workdir.fresh_dir(spark, "merged")
    fact.publish_frame(read_trips(spark, tables_dir), target)
    return spark.read.parquet(fact.merge_backfill_into(spark, target, read_backfill(spark, tables_dir)))


def partitioned_fact_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table written partitioned by drop-off month, read back."""
    target = workdir.fresh_dir(spark, "by-month")
    return spark.read.parquet(fact.write_partitioned_by_month(read_trips(spark, tables_dir), target))


def incremental_month_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month-partitioned fact table after replacing December with the
    backfill delivery's December rows."""
    target = workdir.fresh_dir(spark, "by-month")
    fact.write_partitioned_by_month(read_trips(spark, tables_dir), target)
    fact.replace_month(spark, target, read_backfill(spark, tables_dir), INCREMENTAL_MONTH)
    return fact.read_fact_table(spark, target)


FACT_TABLE_UPKEEP_SQL = f"""
WITH fact AS ({BACKFILL_MERGE_SQL})
SELECT {_ALL}, CAST(month(tpep_dropoff_datetime) AS INT) AS month FROM fact
WHERE tpep_dropoff_datetime IS NULL OR month(tpep_dropoff_datetime) <> {INCREMENTAL_MONTH}
UNION ALL
SELECT {_ALL}, CAST(month(tpep_dropoff_datetime) AS INT) AS month FROM ({_BACKFILL_TYPED}) b
WHERE month(tpep_dropoff_datetime) = {INCREMENTAL_MONTH}
"""

TRUSTED_FACT_TABLE_SQL = f"""
WITH arrived AS (SELECT {_ALL}, 0 AS delivery FROM taxi_trips UNION ALL SELECT {_ALL}, 1 FROM ({_BACKFILL_TYPED}) b),
placed AS (
  SELECT * FROM arrived
  WHERE tpep_dropoff_datetime >= tpep_pickup_datetime AND trip_distance >= 0 AND year(tpep_dropoff_datetime) = 2022
    AND DOLocationID IN (SELECT LocationID FROM taxi_zones)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(_CONTENT)}
    ORDER BY delivery, source_file, CASE WHEN is_cancelled THEN 0 WHEN NOT is_cancelled THEN 1 ELSE 2 END) AS copy
  FROM placed)
SELECT {_ALL}, CAST(month(tpep_dropoff_datetime) AS INT) AS month FROM ranked WHERE copy = 1
"""


def fact_table_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month-partitioned fact table after the backfill's new trips were added
    and December was replaced by its new delivery."""
    target = workdir.fresh_dir(spark, "upkeep")
    backfill = read_backfill(spark, tables_dir)
    fact.write_partitioned_by_month(read_trips(spark, tables_dir), target)
    fact.merge_backfill_into(spark, target, backfill)
    fact.replace_month(spark, target, backfill, INCREMENTAL_MONTH)
    return fact.read_fact_table(spark, target)


def trusted_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per placeable trip of all deliveries; the others are quarantined."""
    target = workdir.fresh_dir(spark, "trusted")
    deliveries = [read_trips(spark, tables_dir), read_backfill(spark, tables_dir)]
    return spark.read.parquet(fact.build_trusted_table(spark, deliveries, read_zones(spark, tables_dir), target))
