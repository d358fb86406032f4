"""Splitting a table by keys, and one row per group."""

from __future__ import annotations

from collections import defaultdict

from cabtrail.llm.blocks import strays_among
from cabtrail.llm.rows import first_of_each, held, released, split_by_keys


def test_rows_with_a_key_are_never_in_the_second_part(spark):
    rows = spark.createDataFrame([(k if k % 7 else None, "x") for k in range(500)], "k long, text string")
    keys = spark.createDataFrame([(k,) for k in range(0, 500, 3)], "k long")
    likely, others = split_by_keys(rows, keys, "k")
    wanted = {k for k in range(0, 500, 3) if k % 7}
    assert wanted <= {r["k"] for r in likely.collect()}
    assert likely.count() + others.count() == 500 and likely.count() < 200
    assert others.where("k IS NULL").count() == 72
    assert split_by_keys(rows, keys.limit(0), "k")[0].count() == 0


def test_first_of_each_group(spark):
    rows = spark.createDataFrame([(3, "a"), (1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, g string")
    assert sorted((r["g"], r["doc_id"]) for r in first_of_each(rows, "g").collect()) == [("a", 1), ("b", None)]


def test_held_rows_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([(1, "a", "b", 2)], "doc_id long, row string, _bits string, `a.b` int")
    assert released(held(rows, key=rows["doc_id"])).collect() == rows.collect()


def test_every_stray_meets_its_whole_group_and_others_are_sent_once(spark):
    members = {("a", k): k < 5 for k in range(400)} | {("b", k): k < 3 for k in range(6)} | {("c", k): k % 2 == 0 for k in range(60)}
    rows = spark.createDataFrame([(g, k, s) for (g, k), s in members.items()], "g string, id long, stray boolean")
    tasks = defaultdict(lambda: (set(), set()))
    for r in strays_among(rows, "g", 20).collect():
        tasks[r["g"], r["part"], r["turn"]][r["asks"]].add(r["id"])
    met = {(g, asker, asked) for (g, *_), (members_here, askers) in tasks.items() for asker in askers for asked in members_here}
    assert met == {(g, k, other) for (g, k), stray in members.items() if stray for h, other in members if g == h}
    assert sum(len(here) for (g, *_), (here, _) in tasks.items() if g == "a") == 400
