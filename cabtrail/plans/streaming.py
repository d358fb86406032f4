"""Streaming jobs run over the trip tables until every file is processed.

Each job takes ``(spark, tables_dir)``, streams the table's files from that
folder with a declared schema (``availableNow``: process what has landed,
then stop), keeps its checkpoint and output in a new folder under the
cluster's shared folder, and returns the final answer read back.  Run again
with the same checkpoint, a job picks up only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.plans.destinations import TOP_DESTINATIONS_SQL
from cabtrail.plans.earnings import VENDOR_MONTH_EARNINGS_PER_MILE_SQL
from cabtrail.sources import workdir
from cabtrail.sources.tables import (
    BACKFILL,
    BACKFILL_SCHEMA,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    TRIPS,
    read_trips,
    read_zones,
)
from cabtrail.streaming import trips as streams

STREAMING_FACT_INGEST_SQL = "SELECT * FROM taxi_trips"
STREAMING_TOP_DESTINATIONS_SQL = TOP_DESTINATIONS_SQL
STREAMING_VENDOR_MONTH_EARNINGS_SQL = VENDOR_MONTH_EARNINGS_PER_MILE_SQL
STREAMING_DAILY_ZONE_COUNTS_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, DOLocationID AS zone_id, CAST(count(*) AS BIGINT) AS trip_count
FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2
"""

_ALL = ", ".join(TRIP_COLUMNS)
_CONTENT = [c for c in TRIP_COLUMNS if c not in ("is_cancelled", "source_file")]
STREAMING_BACKFILL_MERGE_SQL = f"""
WITH b AS (
  SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
         store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, Airport_fee AS airport_fee, driver_id, CAST(NULL AS BOOLEAN) AS is_cancelled,
         source_file
  FROM trip_backfill),
d AS (SELECT {", ".join(_CONTENT)}, min(source_file) AS source_file FROM b GROUP BY ALL)
SELECT {_ALL} FROM taxi_trips
UNION ALL
SELECT {", ".join(_CONTENT)}, CAST(NULL AS BOOLEAN) AS is_cancelled, source_file FROM d
WHERE NOT EXISTS (SELECT 1 FROM taxi_trips t WHERE {" AND ".join(f"t.{c} IS NOT DISTINCT FROM d.{c}" for c in _CONTENT)})
"""


def _trip_files(spark: SparkSession, tables_dir: str, name: str = TRIPS, schema=TRIP_SCHEMA) -> DataFrame:
    # a file stream takes no single file as its root, but a pattern that matches one file or a folder of part files
    return streams.file_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]", schema)


def streaming_fact_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append landing trip files to the fact table, exactly once."""
    work = workdir.fresh_dir(spark, "stream-ingest")
    query = streams.ingest_trips(_trip_files(spark, tables_dir), f"{work}/fact", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/fact")


def streaming_top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's five busiest zones, maintained as trips stream in."""
    work = workdir.fresh_dir(spark, "stream-top")
    query = streams.maintain_top_destinations(
        _trip_files(spark, tables_dir), read_zones(spark, tables_dir), f"{work}/answer", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/answer")


def streaming_vendor_month_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly earnings per mile per vendor, maintained as trips stream in."""
    work = workdir.fresh_dir(spark, "stream-earnings")
    query = streams.maintain_vendor_month_earnings(
        _trip_files(spark, tables_dir), f"{work}/answer", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/answer")


def streaming_daily_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-offs per day and zone from the stream, late rows of any age counted."""
    work = workdir.fresh_dir(spark, "stream-daily")
    query = streams.maintain_daily_zone_counts(_trip_files(spark, tables_dir), f"{work}/answer", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/answer")


def streaming_watermarked_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly drop-offs per zone, each hour closed after two hours of lateness."""
    work = workdir.fresh_dir(spark, "stream-hourly")
    query = streams.watermarked_zone_counts(_trip_files(spark, tables_dir), f"{work}/answer", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/answer")


def streaming_backfill_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after streaming the backfill delivery into it."""
    work = workdir.fresh_dir(spark, "stream-merge")
    fact_path = f"{work}/fact"
    read_trips(spark, tables_dir).write.mode("errorifexists").parquet(fact_path)
    backfill = _trip_files(spark, tables_dir, BACKFILL, BACKFILL_SCHEMA)
    query = streams.merge_backfill_stream(backfill, fact_path, f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(fact_path)
