"""Report jobs: lines against SQL on DuckDB, layout and number formats."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cabtrail.functions.columns import money_text, plain_number_text
from cabtrail.operators import reports as rep
from cabtrail.plans import reports as plans
from conftest import assert_rows_equal, duck, duck_rows, spark_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_destination_report_matches_sql(spark, scale):
    folder = tables_dir(scale)
    assert_rows_equal(spark_rows(plans.destination_report(spark, folder)), duck_rows(duck(folder), plans.DESTINATION_REPORT_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_earnings_report_money_lines_match_sql(spark, scale):
    folder = tables_dir(scale)
    ours = spark_rows(plans.earnings_report(spark, folder))
    theirs = duck_rows(duck(folder), plans.EARNINGS_REPORT_SQL)
    assert len(ours) == len(theirs)
    for (na, la), (nb, lb) in zip(sorted(ours), sorted(theirs)):
        assert na == nb
        # Distances are compared as numbers: text of long doubles differs between engines.
        if "Distancia total percorrida: " in la:
            head_a, da = la.rsplit(" ", 1)
            head_b, db = lb.rsplit(" ", 1)
            assert head_a == head_b
            assert da == db or float(da) == pytest.approx(float(db), rel=1e-12)
        else:
            assert la == lb


def test_destination_report_layout(spark):
    lines = [r["line"] for r in plans.destination_report(spark, tables_dir("sf0.01")).orderBy("line_no").collect()]
    assert lines[0] == rep.DESTINATION_TITLE
    assert lines[1] == "Janeiro"
    assert lines[2].startswith("1. Regiao: ") and " Frequencia: " in lines[2]
    assert len(lines) == 1 + 12 * 2 + 60
    assert "Março" in lines


def test_report_written_as_one_ordered_file(spark, scratch):
    lines = rep.destination_report(
        spark.read.parquet(f"{tables_dir('sf0.001')}/taxi_trips.parquet"),
        spark.read.parquet(f"{tables_dir('sf0.001')}/taxi_zones.parquet"),
        spark.read.parquet(f"{tables_dir('sf0.001')}/month_names.parquet"),
    )
    target = os.path.join(scratch, "report")
    rep.write_report(lines, target)
    rep.write_report(lines, target)
    folder = target
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
        written = fh.read().split("\n")[:-1]
    expected = [r["line"] for r in lines.orderBy("line_no").collect()]
    assert written == expected


def test_number_formats(spark):
    values = [2.675, 0.125, 46.8, 3.0, -12.2, 10975038.979999885, 40.0, 0.375, None, 21.125, 1.005]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [(r[0], r[1]) for r in df.select(money_text(df.x), plain_number_text(df.x)).collect()]
    assert [m for m, _ in got] == [
        "2.67", "0.12", "46.8", "3.0", "-12.2", "10975038.98", "40.0", "0.38", "n/a", "21.12", "1.0"
    ]
    assert [d for _, d in got][:8] == ["2.675", "0.125", "46.8", "3.0", "-12.2", "10975038.979999885", "40.0", "0.375"]


def test_earnings_report_edge_rows(spark):
    t = dt.datetime
    rows = [
        (1, t(2022, 1, 10, 8), 1, 2.0, 10.0, 14.0),
        (None, t(2022, 4, 1, 12), 2, 8.0, 1.0, 1.0),
        (6, t(2022, 5, 1, 12), 2, 40.0, 100.0, 107.0),
        (6, None, 0, 5.0, 40.0, 45.0),
    ]
    trips = spark.createDataFrame(
        rows, "VendorID bigint, tpep_dropoff_datetime timestamp_ntz, payment_type bigint, trip_distance double, "
        "fare_amount double, total_amount double"
    )
    months = spark.read.parquet(f"{tables_dir('sf0.001')}/month_names.parquet")
    lines = [r["line"] for r in rep.earnings_report(trips, months).orderBy("line_no").collect()]
    assert lines[0] == "Ganho medio geral no ano por milha: 3.04$ Com taxa de CC: 3.04$."
    assert lines[2].startswith("Id Agencia 1 Total de viagens: 1 Ganho medio: 14.0$ Ganho medio com taxa CC: 14.2$")
    assert lines[4].startswith("Id Agencia n/a Total de viagens: 1")
    assert "Id agencia: n/a Ganho medio por milha: 0.12$ Ganho medio por milha com CC: 0.12$ Distancia total percorrida: 8.0" in lines
    assert "Id agencia: 6 Ganho medio por milha: 2.67$ Ganho medio por milha com CC: 2.67$ Distancia total percorrida: 40.0" in lines
    assert len(lines) == 7 + 12 * 2 + 3
