"""Numbering rows within groups and keeping the top k.

``row_number`` gives tied rows different, consecutive ranks.  With a
``rank <= k`` filter Spark plans a ``WindowGroupLimit`` before the window's
shuffle, so only k rows per group and partition cross the network.  The
inputs here are always aggregates (one row per group and key), so a single
window partition holds at most the number of distinct keys of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_count_then_id(count_col: str = "trip_count", id_col: str = "zone_id") -> list[Column]:
    """Busiest first; ties broken by ascending id, NULL id last."""
    return [F.col(count_col).desc(), F.col(id_col).asc_nulls_last()]


def rank_within(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[Column],
    k: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add consecutive ranks (1, 2, 3, ...) per group; keep ranks 1..k when k is given."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def top_k(df: DataFrame, order_by: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Top k rows of an ungrouped result, numbered from 1.

    Sort and limit fuse into one ``TakeOrderedAndProject``; the window that
    numbers the rows then sees at most k rows.
    """
    limited = df.orderBy(*order_by).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
