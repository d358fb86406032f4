"""Streaming jobs: final answers against SQL, and restarts without doubling."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cabtrail.plans import streaming as plans
from cabtrail.sources.tables import TRIP_SCHEMA, read_trips
from cabtrail.streaming import trips as streams
from conftest import assert_rows_equal, duck, duck_rows, spark_rows, tables_dir

CASES = [
    (plans.streaming_fact_ingest, plans.STREAMING_FACT_INGEST_SQL),
    (plans.streaming_top_destinations, plans.STREAMING_TOP_DESTINATIONS_SQL),
    (plans.streaming_vendor_month_earnings, plans.STREAMING_VENDOR_MONTH_EARNINGS_SQL),
    (plans.streaming_daily_zone_counts, plans.STREAMING_DAILY_ZONE_COUNTS_SQL),
    (plans.streaming_backfill_merge, plans.STREAMING_BACKFILL_MERGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_rows_equal(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


def _landing_in_parts(spark, scratch, parts=4):
    """Splits the small trip table into several landing files (test input)."""
    trips = read_trips(spark, tables_dir("sf0.001"))
    land = os.path.join(scratch, "landing")
    trips.repartition(parts).write.parquet(os.path.join(scratch, "staged"))
    os.makedirs(land)
    files = sorted(f for f in os.listdir(os.path.join(scratch, "staged")) if f.endswith(".parquet"))
    return trips, land, [os.path.join(scratch, "staged", f) for f in files]


def test_ingest_resumes_without_loss_or_doubling(spark, scratch):
    trips, land, files = _landing_in_parts(spark, scratch)
    target, ckpt = os.path.join(scratch, "fact"), os.path.join(scratch, "ckpt")
    for f in files[:2]:
        shutil.copy(f, land)
    streams.ingest_trips(streams.file_stream(spark, land, TRIP_SCHEMA), target, ckpt).awaitTermination()
    for f in files[2:]:
        shutil.copy(f, land)
    streams.ingest_trips(streams.file_stream(spark, land, TRIP_SCHEMA), target, ckpt).awaitTermination()
    streams.ingest_trips(streams.file_stream(spark, land, TRIP_SCHEMA), target, ckpt).awaitTermination()
    assert_rows_equal(spark_rows(spark.read.parquet(target)), spark_rows(trips))


def test_running_counts_resume_without_double_counting(spark, scratch):
    trips, land, files = _landing_in_parts(spark, scratch)
    target, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    for f in files[:1]:
        shutil.copy(f, land)
    stream = streams.file_stream(spark, land, TRIP_SCHEMA, max_files_per_trigger=1)
    streams.maintain_daily_zone_counts(stream, target, ckpt).awaitTermination()
    for f in files[1:]:
        shutil.copy(f, land)
    stream = streams.file_stream(spark, land, TRIP_SCHEMA, max_files_per_trigger=1)
    streams.maintain_daily_zone_counts(stream, target, ckpt).awaitTermination()
    total = sum(r["trip_count"] for r in spark.read.parquet(target).collect())
    assert total == trips.where("tpep_dropoff_datetime IS NOT NULL").count()


def test_watermark_drops_rows_later_than_allowed(spark, scratch):
    import datetime as dt

    t = dt.datetime
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    base = read_trips(spark, tables_dir("sf0.001")).limit(1)

    def batch(name, times):
        rows = base.collect()[0].asDict()
        data = [dict(rows, tpep_dropoff_datetime=x, DOLocationID=7) for x in times]
        spark.createDataFrame(data, TRIP_SCHEMA).coalesce(1).write.parquet(os.path.join(scratch, name))
        f = [x for x in os.listdir(os.path.join(scratch, name)) if x.endswith(".parquet")][0]
        dest = os.path.join(land, f"{name}.parquet")
        shutil.copy(os.path.join(scratch, name, f), dest)
        stamp = 1_600_000_000 + 100 * ord(name)
        os.utime(dest, (stamp, stamp))

    # Made-up arrivals: hour 10 twice, then 15:00 and 15:30 move the watermark
    # past 13:00 (late rows are judged against the previous batch's watermark),
    # so the later 10:30 row is dropped while 14:10 still counts.
    batch("a", [t(2022, 3, 1, 10, 5), t(2022, 3, 1, 10, 20)])
    batch("b", [t(2022, 3, 1, 15, 0)])
    batch("c", [t(2022, 3, 1, 15, 30)])
    batch("d", [t(2022, 3, 1, 10, 30), t(2022, 3, 1, 14, 10)])
    batch("e", [t(2022, 3, 1, 23, 0)])
    target, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")
    stream = streams.file_stream(spark, land, TRIP_SCHEMA, max_files_per_trigger=1)
    streams.watermarked_zone_counts(stream, target, ckpt, lateness="2 hours").awaitTermination()
    got = {r["hour_start"]: r["trip_count"] for r in spark.read.parquet(target).collect()}
    assert got[t(2022, 3, 1, 10)] == 2
    assert got[t(2022, 3, 1, 14)] == 1
    assert got[t(2022, 3, 1, 15)] == 2


def test_backfill_stream_restarts_without_doubling(spark, scratch):
    from cabtrail.sources.tables import BACKFILL_SCHEMA, read_backfill

    folder = tables_dir("odd")
    fact_path = os.path.join(scratch, "fact")
    read_trips(spark, folder).write.parquet(fact_path)
    staged = os.path.join(scratch, "staged")
    read_backfill(spark, folder).repartition(3).write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    ckpt = os.path.join(scratch, "ckpt")
    for i, name in enumerate(parts):
        shutil.copy(os.path.join(staged, name), os.path.join(land, name))
        stream = streams.file_stream(spark, land, BACKFILL_SCHEMA, max_files_per_trigger=1)
        streams.merge_backfill_stream(stream, fact_path, ckpt).awaitTermination()
        if i == 0:
            # A second run over the same files must add nothing.
            stream = streams.file_stream(spark, land, BACKFILL_SCHEMA, max_files_per_trigger=1)
            streams.merge_backfill_stream(stream, fact_path, ckpt).awaitTermination()
    expected = duck_rows(duck(folder), plans.STREAMING_BACKFILL_MERGE_SQL)
    got = spark_rows(spark.read.parquet(fact_path))
    # Which file name an added trip keeps is open when equal trips came in several files.
    assert_rows_equal([r[:-1] for r in got], [r[:-1] for r in expected])


def test_backfill_stream_adds_trips_without_a_pickup_time_once(spark, scratch):
    from cabtrail.sources.tables import BACKFILL_SCHEMA, read_backfill

    folder, fact_path, land = tables_dir("sf0.001"), os.path.join(scratch, "fact"), os.path.join(scratch, "landing")
    trips = read_trips(spark, folder)
    trips.write.parquet(fact_path)
    undated = read_backfill(spark, folder).limit(5).withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz"))
    undated.write.parquet(land)
    added = undated.drop("source_file").distinct().count()
    for run in ("first", "second"):
        stream = streams.file_stream(spark, land, BACKFILL_SCHEMA)
        streams.merge_backfill_stream(stream, fact_path, os.path.join(scratch, run)).awaitTermination()
        assert spark.read.parquet(fact_path).count() == trips.count() + added


@pytest.mark.parametrize("kind", ["top", "earnings"])
def test_running_answers_after_restarts_equal_batch_sql(spark, scratch, kind):
    from cabtrail.sources.tables import read_zones

    folder = tables_dir("odd")
    staged = os.path.join(scratch, "staged")
    read_trips(spark, folder).repartition(3).write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    land = os.path.join(scratch, "landing")
    os.makedirs(land)
    target, ckpt = os.path.join(scratch, "answer"), os.path.join(scratch, "ckpt")
    for name in parts:
        shutil.copy(os.path.join(staged, name), os.path.join(land, name))
        stream = streams.file_stream(spark, land, TRIP_SCHEMA, max_files_per_trigger=1)
        if kind == "top":
            query = streams.maintain_top_destinations(stream, read_zones(spark, folder), target, ckpt)
        else:
            query = streams.maintain_vendor_month_earnings(stream, target, ckpt)
        query.awaitTermination()
    sql = plans.STREAMING_TOP_DESTINATIONS_SQL if kind == "top" else plans.STREAMING_VENDOR_MONTH_EARNINGS_SQL
    assert_rows_equal(spark_rows(spark.read.parquet(target)), duck_rows(duck(folder), sql))
