"""The bounded-load ring: its plan, and rows dealt by it."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cabtrail.llm.sharding import RING_POSITIONS, assign_shards, fill_ring, virtual_nodes


def dealt(spark, ids, shards=4):
    rows = spark.createDataFrame([(i, "x") for i in ids], "doc_id long, shard string")
    return assign_shards(rows, "doc_id", shards).collect()


@pytest.mark.parametrize("n", [0, 1, 3, 997])
def test_counts_are_at_most_one_apart_and_slots_gapless(spark, n):
    rows = dealt(spark, range(n))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(4)]
    assert sorted(r["doc_id"] for r in rows) == list(range(n))
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_null_and_repeated_keys_are_dealt_like_others(spark):
    rows = dealt(spark, [None] * 40 + [7] * 40 + list(range(20)))
    assert sorted(Counter(r["shard"] for r in rows).values()) == [25, 25, 25, 25]


def test_only_rows_of_full_shards_move():
    counts = {p: 3 for p in range(RING_POSITIONS)}
    owners = virtual_nodes(16)
    home, nodes = {}, sorted(owners)
    for p in counts:
        home[p] = owners[next((n for n in nodes if n >= p), nodes[0])]
    plain = Counter(home[p] for p in counts for _ in range(3))
    capacity = sum(counts.values()) // 16
    moved = sum(last - first + 1 for p, first, last, shard, _ in fill_ring(counts, 16) if shard != home[p])
    assert moved == sum(max(0, n - capacity) for n in plain.values())


def test_too_many_shards():
    with pytest.raises(ValueError):
        virtual_nodes(RING_POSITIONS)
