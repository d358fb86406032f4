"""Structured Streaming versions of the load and the running analyses.

Trip files are read as a file stream with a declared schema.  Every query
keeps its progress in a checkpoint folder, so a stopped query resumes where
it left off:

* :func:`ingest_trips` appends each micro-batch to the fact table through
  the file sink, whose commit log makes the appends exactly-once.
* :func:`maintain_top_destinations`, :func:`maintain_vendor_month_earnings`
  and :func:`maintain_daily_zone_counts` keep running aggregates as
  streaming state (bounded by months x zones, months x vendors and days x
  zones) and publish the current answer after every micro-batch.  A
  replayed batch publishes the same answer again, so nothing is counted
  twice.
* :func:`watermarked_zone_counts` closes each hour once the watermark
  passes it and drops rows that arrive later than the allowed lateness.
* :func:`merge_backfill_stream` adds resent trips to the fact table unless
  an equal trip is already there, testing each batch against the table as
  it stands, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabtrail.functions.columns import DROPOFF, card_fee_total, dropoff_month, has_dropoff
from cabtrail.operators.backfill import distinct_new_contents
from cabtrail.operators.destinations import zone_labels
from cabtrail.operators.earnings import with_rates
from cabtrail.operators.ranking import by_count_then_id, rank_within
from cabtrail.sources import tablestore
from cabtrail.sources.schema import conform
from cabtrail.sources.tables import TRIP_CONTENT_COLUMNS


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, with a declared schema.

    ``file_pattern`` restricts the files by name (a glob such as
    ``trips_*.parquet``); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(path) if path else writer.start()


def ingest_trips(trips: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every micro-batch of trips, unchanged, to the Parquet fact table."""
    writer = trips.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, available_now, target)


def maintain_top_destinations(
    trips: DataFrame, zones: DataFrame, target: str, checkpoint: str, k: int = 5, available_now: bool = True
) -> StreamingQuery:
    """Keep trip counts per month and zone as state; after each micro-batch
    publish the top k zones of every month, labelled, to ``target``."""
    counts = (
        trips.where(has_dropoff())
        .groupBy(dropoff_month().alias("month"), F.col("DOLocationID").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    labels = zone_labels(zones)

    def publish(batch: DataFrame, batch_id: int) -> None:
        top = rank_within(batch, ["month"], by_count_then_id(), k).join(labels, "zone_id", "left")
        tablestore.replace_table(top.select("month", "rank", "zone_id", "zone_label", "trip_count"), target)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def maintain_vendor_month_earnings(
    trips: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep distance and earnings sums per month and vendor as state; after
    each micro-batch publish earnings per mile with and without the fee."""
    sums = (
        trips.where(has_dropoff())
        .groupBy(dropoff_month().alias("month"), F.col("VendorID").alias("vendor_id"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("trip_distance").alias("total_distance"),
            F.sum("total_amount").alias("total_earnings"),
            F.sum(card_fee_total()).alias("total_earnings_with_fee"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        rates = with_rates(batch).select(
            "month", "vendor_id", "earnings_per_mile", "earnings_per_mile_with_fee", "total_distance"
        )
        tablestore.replace_table(rates, target)

    writer = sums.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def maintain_daily_zone_counts(
    trips: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count drop-offs per calendar day and zone with no watermark, so a late
    row of any age still updates its own day; publish after each batch."""
    counts = (
        trips.where(has_dropoff())
        .groupBy(F.to_date(F.col(DROPOFF)).alias("dropoff_date"), F.col("DOLocationID").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        tablestore.replace_table(batch, target)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def watermarked_zone_counts(
    trips: DataFrame, target: str, checkpoint: str, lateness: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    """Hourly drop-offs per zone.  An hour is written once the watermark
    (latest drop-off seen minus ``lateness``) passes its end; rows for an
    hour already closed are dropped.  Hours are those of the trips' own clock,
    whatever the session's time zone."""
    since = f"CAST(CAST({DROPOFF} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL SECOND) AS DECIMAL(18, 6))"
    events = trips.where(has_dropoff()).withColumn("event_time", F.expr(f"timestamp_micros(CAST({since} * 1000000 AS BIGINT))"))
    own_clock = lambda time: F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({time}))")
    counts = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("hour"), F.col("DOLocationID").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select(
            own_clock("hour.start").alias("hour_start"),
            own_clock("hour.end").alias("hour_end"),
            "zone_id",
            "trip_count",
        )
    )
    writer = counts.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, available_now, target)


def merge_backfill_stream(
    backfill: DataFrame, fact_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each micro-batch's trips whose content the fact table lacks.

    The fact side is read at the batch's pick-up time range and where that time
    is NULL, so the Parquet scan skips the other row groups; one row is added per new content.
    """
    spark = backfill.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        fact = spark.read.parquet(fact_path)
        if batch.isEmpty():
            return
        bounds = batch.agg(F.min("tpep_pickup_datetime").alias("lo"), F.max("tpep_pickup_datetime").alias("hi")).first()
        pickup = F.col("tpep_pickup_datetime")
        nearby = fact.where(pickup.isNull() | pickup.between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
        fresh = distinct_new_contents(nearby, conform(batch, fact.schema), TRIP_CONTENT_COLUMNS)
        fresh.select(*fact.columns).write.mode("append").parquet(fact_path)

    writer = backfill.writeStream.foreachBatch(merge)
    return _start(writer, checkpoint, available_now)
