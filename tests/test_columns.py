"""Shared column expressions: NULL handling, the card fee and safe ratios."""

from __future__ import annotations

from cabtrail.functions import columns as C


def test_card_fee_rules(spark):
    rows = [
        (1, 10.0, 14.0),  # card: fee on the fare, added
        (2, 20.0, 21.0),  # cash: no fee
        (None, 5.0, 6.0),  # unknown payment: no fee
        (1, None, 12.0),  # card with unknown fare: unknown
        (1, -10.0, -12.0),  # refund keeps its sign
    ]
    df = spark.createDataFrame(rows, "payment_type bigint, fare_amount double, total_amount double")
    got = [r[0] for r in df.select(C.card_fee_total()).collect()]
    assert got[0] == 14.2 and got[1] == 21.0 and got[2] == 6.0 and got[3] is None and got[4] == -12.2
    fees = [r[0] for r in df.select(C.card_fee_only()).collect()]
    assert fees == [0.2, None, None, None, -0.2]


def test_ratio_is_null_on_zero_or_null_divisor(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0), (None, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(C.ratio("a", "b")).collect()] == [None, None, 1.5, None]


def test_zone_label_skips_null_parts_and_keeps_text(spark):
    rows = [("Central", "Monist Harbor", "Core Zone"), (None, "Dock ", None), (None, None, None), ("Ünter", "", "X")]
    df = spark.createDataFrame(rows, "Borough string, Zone string, service_zone string")
    assert [r[0] for r in df.select(C.zone_label_expr()).collect()] == [
        "Central Monist Harbor Core Zone",
        "Dock ",
        None,
        "Ünter  X",
    ]


def test_dropoff_month_ignores_year(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.datetime(2008, 12, 31, 23, 0),), (dt.datetime(2023, 1, 1, 0, 5),), (None,)], "tpep_dropoff_datetime timestamp_ntz"
    )
    assert [r[0] for r in df.select(C.dropoff_month()).collect()] == [12, 1, None]
