"""Exact results when one key or one repeated row holds a third of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabtrail.operators import backfill as bf
from cabtrail.operators import earnings, quality as qa, shifts
from cabtrail.operators.destinations import monthly_top_zones
from cabtrail.sources.fact_table import with_month
from cabtrail.sources.tables import TRIP_CONTENT_COLUMNS, read_backfill, read_trips
from conftest import tables_dir


def _repeat(df, times):
    return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(times))).alias("_copy")).drop("_copy")


def _hot_table(spark):
    trips = read_trips(spark, tables_dir("sf0.001"))
    hot_row = trips.where(F.col("tpep_dropoff_datetime").isNotNull()).limit(1)
    n = trips.count()
    hot = _repeat(hot_row, n // 2).select(*trips.columns)
    return trips, hot_row, trips.unionByName(hot).repartition(7), n // 2


def test_hot_copy_counted_exactly(spark):
    trips, hot_row, skewed, extra = _hot_table(spark)
    base_copies = trips.join(hot_row, [trips[c].eqNullSafe(hot_row[c]) for c in trips.columns], "left_semi").count()
    groups = qa.duplicate_trip_groups(skewed)
    hot = groups.join(hot_row, [groups[c].eqNullSafe(hot_row[c]) for c in trips.columns], "left_semi").collect()
    assert len(hot) == 1 and hot[0]["copies"] == base_copies + extra
    assert qa.deduplicate(skewed).count() == trips.distinct().count()


def test_hot_zone_ranks_first_with_exact_count(spark):
    trips, hot_row, skewed, extra = _hot_table(spark)
    row = hot_row.first()
    month, zone = row["tpep_dropoff_datetime"].month, row["DOLocationID"]
    base = trips.where(
        (F.month("tpep_dropoff_datetime") == month) & F.col("DOLocationID").eqNullSafe(F.lit(zone))
    ).count()
    top = [r for r in monthly_top_zones(skewed, 5).collect() if r["month"] == month and r["rank"] == 1][0]
    assert top["zone_id"] == zone and top["trip_count"] == base + extra


def test_hot_backfill_contents(spark):
    trips, hot_row, skewed, extra = _hot_table(spark)
    backfill = read_backfill(spark, tables_dir("sf0.001"))
    # A known trip resent many times adds nothing; a new trip sent many times is added every time.
    resent = _repeat(hot_row.drop("is_cancelled"), 100)
    fresh = resent.withColumn("fare_amount", F.lit(123456.0))
    delivery = backfill.unionByName(resent, allowMissingColumns=True).unionByName(fresh, allowMissingColumns=True)
    added = bf.new_backfill_rows(skewed, delivery)
    assert added.where(F.col("fare_amount") == 123456.0).count() == 100
    assert added.count() == bf.new_backfill_rows(skewed, backfill).count() + 100


def _operators_before_first_shuffle(df):
    """Operators of the plan that run on the trips as they are read."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange hashpartitioning")[2]


def test_scan_tasks_keep_no_trips_in_memory_to_find_copies(spark):
    trips, backfill = read_trips(spark, tables_dir("sf0.001")), read_backfill(spark, tables_dir("sf0.001"))
    jobs = [
        qa.duplicate_trip_groups(trips),
        qa.deduplicate(trips),
        earnings.earnings_without_suspect_trips(trips),
        shifts.simultaneous_driver_trips(trips),
        bf.one_copy_each(trips.withColumn("delivery", F.lit(0)), "delivery"),
        bf.new_backfill_rows(trips, backfill),
    ]
    for job in jobs:
        assert "Aggregate" not in _operators_before_first_shuffle(job)


def test_a_merge_sends_only_a_digest_of_each_fact_row(spark):
    trips, backfill = read_trips(spark, tables_dir("sf0.001")), read_backfill(spark, tables_dir("sf0.001"))
    known = bf.known_contents(trips, TRIP_CONTENT_COLUMNS)
    assert known.dtypes == [(bf.CONTENT_KEY, "binary")]
    assert {len(r[0]) for r in known.collect()} == {32}
    # every trip sent again is known, whatever file it comes in
    again = trips.drop("is_cancelled").withColumn("source_file", F.lit("resent"))
    assert bf.new_backfill_rows(trips, backfill.unionByName(again, allowMissingColumns=True)).where("source_file = 'resent'").isEmpty()


def test_a_merge_sends_few_fact_rows_that_no_backfill_row_equals(spark):
    trips, backfill = read_trips(spark, tables_dir("sf0.01")), read_backfill(spark, tables_dir("sf0.01"))
    # made up for this test: one trip in fifty sent again, with -0.0 where there was 0.0
    resent = trips.where(F.xxhash64(*trips.columns) % 50 == 0)
    minus = F.when(F.col("tolls_amount") == 0.0, F.lit("-0.0").cast("double")).otherwise(F.col("tolls_amount"))
    again = resent.withColumn("tolls_amount", minus)
    sent = bf.possibly_resent(trips, again, TRIP_CONTENT_COLUMNS)
    assert sent.columns == trips.columns
    equal = resent.select(TRIP_CONTENT_COLUMNS)
    assert equal.exceptAll(sent.select(TRIP_CONTENT_COLUMNS)).isEmpty()
    assert sent.count() < trips.count() / 20
    # the merge itself sends no more than these rows and the backfill
    plan = bf.new_backfill_rows(trips, backfill)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan.partition("Join LeftAnti")[2]


def test_trips_with_negative_zero_are_copies(spark):
    # made up for this test: one trip sent with 0.0 and with -0.0 as its toll
    trip = read_trips(spark, tables_dir("sf0.001")).limit(1)
    twice = trip.withColumn("tolls_amount", F.explode(F.array(F.lit(0.0), F.lit("-0.0").cast("double"))))
    assert [r["copies"] for r in qa.duplicate_trip_groups(twice).collect()] == [2]
    assert qa.deduplicate(twice).count() == 1
    assert bf.one_copy_each(twice.withColumn("delivery", F.lit(0)), "delivery").count() == 1


def test_trips_written_by_month_are_sent_once_and_sorted_once(spark):
    trips = with_month(read_trips(spark, tables_dir("sf0.001"))).withColumn("delivery", F.lit(0))
    once = bf.one_copy_each(trips, "delivery", by="month", parts=3)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
    months = [{r["month"] for r in part} for part in once.select("month").rdd.glom().collect()]
    assert sum(map(len, months)) <= 12 + len(months)
    assert once.count() == bf.one_copy_each(trips, "delivery").count()


def test_digest_tells_neighbouring_values_apart(spark):
    # made up for this test: texts that look alike once they are joined
    rows = [("a,", "b", None), ("a", ",b", None), ("a,1:b", None, None), ("", None, 1.0), (None, "", 1.0), (None, None, 1.0), (None, None, None)]
    texts = spark.createDataFrame(rows, "x string, y string, z double")
    assert texts.select(bf.content_key(texts, texts.columns)).distinct().count() == len(rows)
