"""Comparing the members of a group with each other, block against block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024


def in_blocks(rows: DataFrame, group: list[str], block_rows: int) -> DataFrame:
    """``rows`` with ``part``, ``first`` and ``second``, to be grouped by
    ``group``, ``first`` and ``second``.

    A group beyond ``block_rows`` rows is cut into parts by a hash of ``id``,
    and every two parts meet in one of the new groups, as does each part with
    itself.  So any two members meet, and no task holds more than two parts.
    """
    crowded = (
        rows.groupBy(*group)
        .count()
        .where(F.col("count") > block_rows)
        .select(*group, F.ceil(F.col("count") / block_rows).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    return (
        rows.join(crowded, group, "left")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")})
        .drop("parts", "other")
    )


def strays_among(rows: DataFrame, group: str, block_rows: int) -> DataFrame:
    """``rows`` with ``part``, ``turn`` and ``asks``, to be grouped by ``group``,
    ``part`` and ``turn``, so that every row marked ``stray`` meets its whole group.

    Strays *ask*, and all members, strays too, are asked.  Members are cut into
    parts and strays into turns of about ``block_rows``; each stray goes to every
    part and each member to every turn.  With few strays in a large group, members
    are therefore sent once.
    """
    sizes = rows.groupBy(group).agg(
        F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("parts"), F.ceil(F.count_if("stray") / block_rows).cast("int").alias("turns")
    )
    crowded = sizes.where("parts > 1")
    parts, turns = F.coalesce("parts", F.lit(1)), F.coalesce("turns", F.lit(1))
    place = lambda part, turn, asks: F.struct(part.alias("part"), turn.alias("turn"), F.lit(asks).alias("asks"))
    upto = lambda count: F.sequence(F.lit(0), count - 1)
    part, turn = F.pmod(F.xxhash64("id"), parts).cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), turns).cast("int")
    asked = F.transform(upto(turns), lambda t: place(part, t, False))
    asking = F.when(F.col("stray"), F.transform(upto(parts), lambda p: place(p, turn, True)))
    return (
        rows.join(crowded.where("turns > 0"), group, "left")
        .withColumn("places", F.concat(asked, F.coalesce(asking, F.array().cast("array<struct<part:int,turn:int,asks:boolean>>"))))
        .select(*rows.columns, F.inline("places"))
    )
