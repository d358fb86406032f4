"""Connected components against a union-find over the same edges."""

from __future__ import annotations

import random

from cabtrail.operators.borders import border_regions
from cabtrail.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert len(rows) == len({r["id"] for r in rows})
    return {r["id"]: r["component"] for r in rows}


def test_stars_chains_repeats_and_nulls(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1300), 300)
    edges = list(zip(chain, chain[1:]))
    edges += [(500, leaf) for leaf in range(1, 80)]
    edges += [(7000, 7001), (7001, 7000), (7000, 7001), (8000, 8000), (None, 5), (9000, None)]
    assert components(spark, edges) == union_find(edges)


def test_no_edges(spark):
    assert components(spark, []) == {}


def test_one_region_when_zones_form_a_single_path_in_any_order(spark):
    path = random.Random(11).sample(range(1, 266), 265)
    zones = spark.createDataFrame([(z,) for z in path] + [(999,)], "LocationID long")
    borders = spark.createDataFrame(list(zip(path, path[1:])), "LocationID long, neighbor_id long")
    rows = {r["zone_id"]: (r["region_id"], r["region_size"]) for r in border_regions(zones, borders).collect()}
    assert rows == {z: (1, 265) for z in path} | {999: (999, 1)}
