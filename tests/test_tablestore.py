"""Replaced tables: the target always reads as one whole table."""

from __future__ import annotations

import os

import pytest

from cabtrail.sources import tablestore, workdir
from cabtrail.sources.fact_table import read_fact_table


def test_target_holds_the_last_table_alone(spark, scratch):
    target = os.path.join(scratch, "table")
    spark.range(4).write.parquet(target)  # written by someone else, so it is set aside and not deleted
    for rows in (5, 7):
        tablestore.replace_table(spark.range(rows), target)
        assert spark.read.parquet(target).count() == rows
        assert spark.read.parquet(target).columns == ["id"]
    aside = [f for f in os.listdir(scratch) if "replaced" in f]
    assert len(aside) == 1 and spark.read.parquet(os.path.join(scratch, aside[0])).count() == 4


@pytest.mark.parametrize("stopped_at", [1, 2])
def test_a_run_stopped_at_a_rename_leaves_the_old_or_the_new_table(spark, scratch, monkeypatch, stopped_at):
    target = os.path.join(scratch, "table")
    tablestore.replace_table(spark.range(3), target)
    rename, calls = tablestore._rename, []

    def stop(*paths):
        calls.append(paths)
        if len(calls) == stopped_at:
            raise KeyboardInterrupt
        rename(*paths)

    monkeypatch.setattr(tablestore, "_rename", stop)
    with pytest.raises(KeyboardInterrupt):
        tablestore.replace_table(spark.range(9), target)
    monkeypatch.undo()
    tablestore.finish_swap(spark, target)
    assert spark.read.parquet(target).count() == (3 if stopped_at == 1 else 9)


def test_paths_overlap(spark):
    overlap = lambda a, b: tablestore.paths_overlap(spark, a, b)
    assert overlap("/a/b", "/a/b/c") and overlap("/a/b/", "/a/b") and overlap("file:/a/b", "/a/b/../b/c")
    assert not overlap("/a/b", "/a/bc")


def test_materialize_reads_back(spark):
    assert workdir.materialize(spark.range(3), "unit").count() == 3


def changed(spark, target, tag):
    """Add two equal rows to months 1 and 2, and replace month 3."""
    rows = lambda values: spark.createDataFrame(values, "id long, month int")
    added = rows([(tag, 1), (tag, 1), (tag, 2)]).coalesce(1)
    tablestore.change_table(spark, target, added, ["month"], {"month=3": rows([(tag, 3)]).drop("month").coalesce(1)})


def test_a_change_stopped_at_any_rename_happens_whole_or_not_at_all(spark, scratch, monkeypatch):
    outcomes = []
    for stopped_at in range(1, 20):
        target = os.path.join(scratch, f"table{stopped_at}")
        spark.createDataFrame([(0, m) for m in (1, 2, 3, 4)], "id long, month int").write.partitionBy("month").parquet(target)
        rename, calls = tablestore._rename, []

        def stop(*paths):
            calls.append(paths)
            if len(calls) == stopped_at:
                raise KeyboardInterrupt
            rename(*paths)

        with monkeypatch.context() as patch:
            patch.setattr(tablestore, "_rename", stop)
            try:
                changed(spark, target, 9)
            except KeyboardInterrupt:
                pass
        rows = sorted(map(tuple, read_fact_table(spark, target).collect()))
        before = [(0, 1), (0, 2), (0, 3), (0, 4)]
        after = [(0, 1), (0, 2), (0, 4), (9, 1), (9, 1), (9, 2), (9, 3)]
        assert rows in (before, after)
        outcomes.append(rows == after)
        if len(calls) < stopped_at:
            break
    assert outcomes == [False] + [True] * (len(outcomes) - 1) and len(outcomes) > 5


def test_a_table_that_someone_else_wrote_in_between_is_not_deleted(spark, scratch):
    target, other = os.path.join(scratch, "table"), os.path.join(scratch, "other")
    tablestore.replace_table(spark.range(3), target)
    os.rename(target, other)
    spark.range(8).write.parquet(target)
    tablestore.replace_table(spark.range(5), target)
    assert [spark.read.parquet(os.path.join(scratch, f)).count() for f in os.listdir(scratch) if "replaced" in f] == [8]


def test_temporary_tables_are_removed(spark):
    with workdir.temporary_tables(spark):
        inner = workdir.materialize(spark.range(3), "unit").inputFiles()[0]
        kept = workdir.materialize(spark.range(4), "unit", result=True)
    assert kept.count() == 4 and not os.path.exists(inner.removeprefix("file://"))
