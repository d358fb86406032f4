"""Loading jobs: results against SQL on DuckDB, reruns, refusals and drift."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cabtrail.plans import loading as plans
from cabtrail.sources import fact_table as fact
from cabtrail.sources import tablestore
from cabtrail.sources.schema import SchemaConflict
from cabtrail.sources.tables import read_backfill, read_trips, read_zones
from conftest import assert_rows_equal, duck, duck_rows, spark_rows, tables_dir

CASES = [
    (plans.load_fact_table, plans.LOAD_FACT_TABLE_SQL),
    (plans.fact_table_upkeep, plans.FACT_TABLE_UPKEEP_SQL),
    (plans.trusted_fact_table, plans.TRUSTED_FACT_TABLE_SQL),
    (plans.deduplicated_trips, plans.DEDUPLICATED_TRIPS_SQL),
    (plans.quarantine_trips, plans.QUARANTINE_TRIPS_SQL),
    (plans.backfill_resend_report, plans.BACKFILL_RESEND_REPORT_SQL),
    (plans.backfill_merge, plans.BACKFILL_MERGE_SQL),
    (plans.partitioned_fact_write, plans.PARTITIONED_FACT_WRITE_SQL),
    (plans.incremental_month_load, plans.INCREMENTAL_MONTH_LOAD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_rows_equal(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


def test_load_schema_is_fact_schema(spark):
    df = plans.load_fact_table(spark, tables_dir("sf0.001"))
    trips = read_trips(spark, tables_dir("sf0.001"))
    assert df.schema.simpleString() == trips.schema.simpleString()


def test_load_replaces_and_reruns_identically(spark, scratch):
    folder = tables_dir("sf0.001")
    sources = [f"{folder}/taxi_trips.parquet", f"{folder}/trip_backfill.parquet"]
    target = os.path.join(scratch, "fact")
    fact.load_fact_table(spark, sources, target)
    first = spark_rows(fact.read_fact_table(spark, target))
    fact.load_fact_table(spark, sources, target)
    second = spark_rows(fact.read_fact_table(spark, target))
    assert_rows_equal(first, second)


def test_load_refuses_overlapping_paths(spark, scratch):
    folder = tables_dir("sf0.001")
    with pytest.raises(fact.OverlappingPaths):
        fact.load_fact_table(spark, [folder], os.path.join(folder, "fact"))
    with pytest.raises(fact.OverlappingPaths):
        fact.load_fact_table(spark, [os.path.join(scratch, "a", "b")], os.path.join(scratch, "a"))
    assert not os.path.exists(os.path.join(scratch, "a"))


def test_failed_load_keeps_earlier_table(spark, scratch):
    folder = tables_dir("sf0.001")
    target = os.path.join(scratch, "fact")
    fact.load_fact_table(spark, [f"{folder}/taxi_trips.parquet"], target)
    before = fact.read_fact_table(spark, target).count()
    bad = os.path.join(scratch, "bad")
    spark.createDataFrame([("x",)], "VendorID string").write.parquet(bad)
    with pytest.raises(SchemaConflict, match="VendorID"):
        fact.load_fact_table(spark, [f"{folder}/taxi_trips.parquet", bad], target)
    assert fact.read_fact_table(spark, target).count() == before


def test_column_missing_from_one_delivery_is_null(spark, scratch):
    a = os.path.join(scratch, "a")
    b = os.path.join(scratch, "b")
    spark.createDataFrame([(1, 2.0)], "VendorID int, fare double").write.parquet(a)
    spark.createDataFrame([(3, "x")], "vendorid bigint, note string").write.parquet(b)
    target = os.path.join(scratch, "fact")
    fact.load_fact_table(spark, [a, b], target)
    df = fact.read_fact_table(spark, target)
    assert df.schema.simpleString() == "struct<VendorID:bigint,fare:double,note:string>"
    assert sorted(spark_rows(df), key=str) == sorted([(1, 2.0, None), (3, None, "x")], key=str)


def test_landing_check_ignores_markers_and_rejects_strays(spark, scratch):
    from cabtrail.sources.landing import LandingRejected

    src = os.path.join(scratch, "landing")
    spark.createDataFrame([(1,)], "VendorID bigint").write.parquet(src)
    target = os.path.join(scratch, "fact")
    fact.load_fact_table(spark, [src], target, check_landing=True)
    assert fact.read_fact_table(spark, target).count() == 1
    with open(os.path.join(src, "notes.txt"), "w") as fh:
        fh.write("made-up stray file for the test\n")
    with pytest.raises(LandingRejected, match="notes.txt"):
        fact.load_fact_table(spark, [src], os.path.join(scratch, "fact2"), check_landing=True)
    assert not os.path.exists(os.path.join(scratch, "fact2"))


def test_backfill_merge_rerun_adds_nothing(spark, scratch):
    folder = tables_dir("odd")
    target = os.path.join(scratch, "fact")
    fact.publish_frame(read_trips(spark, folder), target)
    fact.merge_backfill_into(spark, target, read_backfill(spark, folder))
    once = fact.read_fact_table(spark, target).count()
    fact.merge_backfill_into(spark, target, read_backfill(spark, folder))
    assert fact.read_fact_table(spark, target).count() == once


def test_quarantine_counts_add_up(spark, scratch):
    from cabtrail.sources.tables import read_zones

    folder = tables_dir("odd")
    trips = read_trips(spark, folder)
    clean, held = fact.split_quarantine(trips, read_zones(spark, folder), os.path.join(scratch, "split"))
    assert spark.read.parquet(clean).count() + spark.read.parquet(held).count() == trips.count()


def test_a_stopped_quarantine_run_leaves_both_earlier_tables(spark, scratch, monkeypatch):
    from cabtrail.sources.tables import read_zones

    folder, target = tables_dir("sf0.001"), os.path.join(scratch, "split")
    trips, zones = read_trips(spark, folder), read_zones(spark, folder)
    tables = fact.split_quarantine(trips, zones, target)
    before = [spark.read.parquet(t).count() for t in tables]

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(fact.tablestore, "swap_in", stop)
    with pytest.raises(KeyboardInterrupt):
        fact.split_quarantine(trips.limit(10), zones, target)
    assert [spark.read.parquet(t).count() for t in tables] == before


def test_incremental_month_load_keeps_other_folders(spark, scratch):
    folder = tables_dir("sf0.001")
    target = os.path.join(scratch, "bymonth")
    fact.write_partitioned_by_month(read_trips(spark, folder), target)
    path = target
    before = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("month=")}
    fact.replace_month(spark, target, read_backfill(spark, folder), 12)
    first = spark_rows(fact.read_fact_table(spark, target))
    fact.replace_month(spark, target, read_backfill(spark, folder), 12)
    second = spark_rows(fact.read_fact_table(spark, target))
    assert_rows_equal(first, second)
    after = {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("month=")}
    for d, files in before.items():
        if d != "month=12":
            assert after[d] == files
    assert "month=__HIVE_DEFAULT_PARTITION__" in after


def test_backfill_merge_writes_only_new_rows(spark, scratch):
    folder = tables_dir("sf0.001")
    target = os.path.join(scratch, "fact")
    fact.publish_frame(read_trips(spark, folder), target)
    before = {f for f in os.listdir(target) if f.endswith(".parquet")}
    fact.merge_backfill_into(spark, target, read_backfill(spark, folder))
    after = {f for f in os.listdir(target) if f.endswith(".parquet")}
    assert before < after
    added = [os.path.join(target, f) for f in after - before]
    expected_new = duck(folder).execute(
        "SELECT count(*) FROM trip_backfill b WHERE NOT EXISTS (SELECT 1 FROM taxi_trips t WHERE "
        + " AND ".join(
            f"t.{c} IS NOT DISTINCT FROM b.{'Airport_fee' if c == 'airport_fee' else c}"
            for c in plans.TRIP_CONTENT_COLUMNS
        )
        + ")"
    ).fetchall()[0][0]
    assert spark.read.parquet(*added).count() == expected_new


def test_missing_and_empty_sources_fail(spark, scratch):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        fact.load_fact_table(spark, [os.path.join(scratch, "absent")], os.path.join(scratch, "fact"))
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        fact.load_fact_table(spark, [empty], os.path.join(scratch, "fact"), check_landing=True)
    assert not os.path.exists(os.path.join(scratch, "fact"))


def test_long_and_double_deliveries_become_double(spark, scratch):
    a = os.path.join(scratch, "a")
    b = os.path.join(scratch, "b")
    spark.createDataFrame([(1, 5)], "VendorID bigint, fare_amount bigint").write.parquet(a)
    spark.createDataFrame([(2, 7.5)], "VendorID bigint, fare_amount double").write.parquet(b)
    target = os.path.join(scratch, "fact")
    fact.load_fact_table(spark, [a, b], target)
    df = fact.read_fact_table(spark, target)
    assert dict(df.dtypes)["fare_amount"] == "double"
    assert sorted(r["fare_amount"] for r in df.collect()) == [5.0, 7.5]


def test_month_partitioned_table_takes_merges_and_a_new_month(spark, scratch):
    folder, target = tables_dir("sf0.001"), os.path.join(scratch, "bymonth")
    trips, backfill = read_trips(spark, folder), read_backfill(spark, folder)
    fact.write_partitioned_by_month(trips, target)
    fact.merge_backfill_into(spark, target, backfill)
    once = spark.read.parquet(target)
    assert once.count() > trips.count()
    assert once.where("month IS DISTINCT FROM month(tpep_dropoff_datetime)").count() == 0
    rows, others = once.count(), "month IS DISTINCT FROM 12"
    kept = once.where(others).count()
    fact.merge_backfill_into(spark, target, backfill)
    assert spark.read.parquet(target).count() == rows
    fact.replace_month(spark, target, backfill, 12)
    table = spark.read.parquet(target)
    assert table.where("month = 12").count() == backfill.where("month(tpep_dropoff_datetime) = 12").count()
    assert table.where(others).count() == kept


def test_load_keeps_columns_that_only_some_files_have(spark, scratch):
    source, target = os.path.join(scratch, "landing"), os.path.join(scratch, "fact")
    spark.createDataFrame([(1,)], "VendorID bigint").write.parquet(source)
    spark.createDataFrame([(2, 3.5)], "VendorID bigint, fare_amount double").write.mode("append").parquet(source)
    for _ in range(2):
        fact.load_fact_table(spark, [source], target)
    assert sorted(map(tuple, spark.read.parquet(target).collect())) == [(1, None), (2, 3.5)]


def test_drifted_files_inside_one_landing_folder(spark, scratch):
    import shutil

    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    parts = [
        ([(1, 5)], "VendorID bigint, fare_amount bigint"),
        ([(2, 7.5)], "VendorID bigint, fare_amount double"),
        ([(3, 2.0, "Y")], "VendorID bigint, fare_amount double, store_and_fwd_flag string"),
    ]
    for i, (rows, schema) in enumerate(parts):
        out = os.path.join(scratch, f"part{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(out, name), os.path.join(src, f"trips_2022-0{i + 1}_0000{i}.parquet"))
    target = os.path.join(scratch, "fact")
    fact.load_fact_table(spark, [src], target, check_landing=True)
    df = fact.read_fact_table(spark, target)
    assert dict(df.dtypes) == {"VendorID": "bigint", "fare_amount": "double", "store_and_fwd_flag": "string"}
    got = sorted((r["VendorID"], r["fare_amount"], r["store_and_fwd_flag"]) for r in df.collect())
    assert got == [(1, 5.0, None), (2, 7.5, None), (3, 2.0, "Y")]


def test_trusted_table_counts_every_row_and_ignores_redelivery(spark, scratch):
    folder, target = tables_dir("odd"), os.path.join(scratch, "trusted")
    deliveries, zones = [read_trips(spark, folder), read_backfill(spark, folder)], read_zones(spark, folder)
    read = lambda name: spark.read.parquet(f"{target}/{name}")
    fact.build_trusted_table(spark, deliveries, zones, target)
    trips, counts = sorted(map(tuple, read("trips").collect()), key=repr), read("counts").first()
    assert counts["input_rows"] == sum(d.count() for d in deliveries)
    assert counts["kept_rows"] == len(trips) and counts["quarantined_rows"] == read("quarantine").count()
    assert counts["input_rows"] == counts["kept_rows"] + counts["quarantined_rows"] + counts["dropped_copies"]
    fact.build_trusted_table(spark, [*deliveries, deliveries[1]], zones, target)
    assert sorted(map(tuple, read("trips").collect()), key=repr) == trips


def test_a_merge_stopped_before_its_step_is_valid_adds_all_rows_when_run_again(spark, scratch, monkeypatch):
    target = os.path.join(scratch, "fact")
    trips = read_trips(spark, tables_dir("sf0.001")).limit(50)
    fact.write_partitioned_by_month(trips, target)
    new = trips.limit(1).withColumn("fare_amount", F.lit(4321.0)).drop("is_cancelled")
    backfill = new.unionByName(new)  # two equal new trips
    with monkeypatch.context() as patch:
        patch.setattr(tablestore, "_rename", lambda *paths: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            fact.merge_backfill_into(spark, target, backfill)
    assert fact.read_fact_table(spark, target).count() == 50
    for _ in range(2):
        fact.merge_backfill_into(spark, target, backfill)
        assert fact.read_fact_table(spark, target).count() == 52
