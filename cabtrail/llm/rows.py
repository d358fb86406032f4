"""Picking rows of a large table by key without moving the other rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of the set that keys are folded into; 64 of them make a row of the broadcast table.
CELLS = 1 << 26


def held(documents: DataFrame, **keys: Column) -> DataFrame:
    """The whole ``row``, its ``doc_id`` and the ``keys`` computed from it, so that
    no column of ``documents`` is in the way of another."""
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns))
    return documents.select(row.alias("row"), "doc_id", *(key.alias(name) for name, key in keys.items()))


def released(rows: DataFrame) -> DataFrame:
    """The rows of ``held`` as they were."""
    return rows.select("row.*")


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have a ``key`` among ``keys``, and
    those that have none.

    The keys are folded into a set of ``CELLS`` bits, which is small enough to
    broadcast whatever their number.  With up to some ten million keys nearly all
    rows of the first part have one; with many more, the part grows towards the
    whole table.  A row without a key belongs to the second part.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS))
    place, bit = F.floor(cell / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (cell % 64).cast("int"))
    marked = F.broadcast(keys.select(place.alias("_place"), bit.alias("_bit")).groupBy("_place").agg(F.bit_or("_bit").alias("_bits")))
    tested = rows.withColumns({"_place": place, "_bit": bit}).join(marked, "_place", "left")
    known = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")), F.lit(0)) != 0
    tested = tested.withColumn("_found", F.col(key).isNotNull() & known)
    return tested.where("_found").select(*rows.columns), tested.where("NOT _found").select(*rows.columns)


def first_of_each(rows: DataFrame, group: str) -> DataFrame:
    """The row of every ``group`` with the smallest ``doc_id``, where there is
    one.  Tasks drop all but one row of a group before they send any."""
    order: list[Column] = [F.col("doc_id").asc_nulls_last()]
    return rows.withColumn("_rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where("_rank = 1").drop("_rank")
