"""Numbering the rows of large groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, key: list[str], name: str, cells: int = 256) -> DataFrame:
    """``rows`` with ``name``: gapless numbers from 0 within each ``group``.

    Each group is dealt into ``cells`` parts by a hash of ``key``; a part
    numbers its own rows and starts where the parts before it end.  ``rows``
    is read twice and must be the same both times.  The number of groups must be
    bounded: the starts, groups x ``cells`` rows at most, are broadcast.
    """
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(*key), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_cell")
        .count()
        .select(group, "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(F.xxhash64(*key), *key))
    return (
        dealt.withColumn("_inside", inside)
        .join(F.broadcast(starts), [group, "_cell"])
        .withColumn(name, F.col("_start") + F.col("_inside") - 1)
        .select(*rows.columns, name)
    )
