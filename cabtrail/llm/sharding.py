"""Dealing rows into shards on a consistent-hash ring with bounded loads.

The ring has ``RING_POSITIONS`` positions.  Every shard owns several of them,
its virtual nodes, and a row belongs at the first virtual node at or after the
position its key hashes to.  No shard takes more than its capacity; the
capacities are the row count divided by the number of shards, rounded up for
the first shards and down for the others, so that row counts are at most one
apart.  Rows that find their shard full continue clockwise to the next virtual
node with room, and all other rows stay where plain consistent hashing puts
them.

Only the number of rows at each ring position is needed to say which rows
overflow and where they go.  That table has ``RING_POSITIONS`` rows whatever
the input, so :func:`fill_ring` works it out on the driver, and its result,
intervals of rows per position, is joined back to the rows.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.positions import numbered
from cabtrail.sources.workdir import materialize

RING_POSITIONS = 4096
VIRTUAL_NODES = 64


def virtual_nodes(shards: int) -> dict[int, int]:
    """Ring position of every virtual node and the shard that owns it."""
    if not 0 < shards * VIRTUAL_NODES <= RING_POSITIONS // 2:
        raise ValueError(f"a ring of {RING_POSITIONS} positions takes 1 to {RING_POSITIONS // 2 // VIRTUAL_NODES} shards")
    owners: dict[int, int] = {}
    for shard in range(shards):
        for node in range(VIRTUAL_NODES):
            position = zlib.crc32(f"{shard}/{node}".encode()) % RING_POSITIONS
            while position in owners:
                position = (position + 1) % RING_POSITIONS
            owners[position] = shard
    return owners


def fill_ring(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """``(position, first, last, shard, slot)``: rows ``first`` to ``last`` of
    a ring position go to ``shard``, the first of them into ``slot``."""
    owners = virtual_nodes(shards)
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    taken = [0] * shards
    placed = []

    def take(position: int, first: int, node: int) -> int:
        """Place what fits of the position's rows from ``first`` on; return the first row left over."""
        shard = owners[node]
        fits = min(counts[position] - first, room[shard] - taken[shard])
        if fits > 0:
            placed.append((position, first, first + fits - 1, shard, taken[shard]))
            taken[shard] += fits
        return first + max(fits, 0)

    clockwise = sorted(owners)
    after = {}
    node = 0
    for position in range(RING_POSITIONS):
        while node < len(clockwise) and clockwise[node] < position:
            node += 1
        after[position] = node % len(clockwise)
    left = {p: take(p, 0, clockwise[after[p]]) for p in sorted(counts)}
    for position, first in left.items():
        step = after[position]
        while first < counts[position]:
            step = (step + 1) % len(clockwise)
            first = take(position, first, clockwise[step])
    return placed


def assign_shards(rows: DataFrame, key: str, shards: int = 16) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from
    0 within the shard).

    ``rows`` should be narrow: it is written once to the shared work folder.
    Rows with a NULL or repeated ``key`` are dealt like any others; which of
    two such rows gets which slot is open.  Columns named ``shard`` and
    ``slot`` are replaced.  An empty table gives no rows.
    """
    rows = rows.drop("shard", "slot")
    position = F.pmod(F.xxhash64(key), F.lit(RING_POSITIONS))
    placed = materialize(rows.withColumn("_position", position), "ring-positions")
    counts = {r["_position"]: r["count"] for r in placed.groupBy("_position").count().collect()}
    plan = rows.sparkSession.createDataFrame(
        fill_ring(counts, shards), "_position long, _first long, _last long, shard int, _slot long"
    )
    return (
        numbered(placed, "_position", [key], "_row", cells=1)
        .join(F.broadcast(plan), "_position")
        .where("_row BETWEEN _first AND _last")
        .select(*rows.columns, "shard", (F.col("_slot") + F.col("_row") - F.col("_first")).alias("slot"))
    )
