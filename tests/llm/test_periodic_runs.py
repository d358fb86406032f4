"""Runs of repeated words against a search through all periods."""

from __future__ import annotations

import random

import numpy as np

from cabtrail.llm.periodic_runs import periodic_runs, z_function


def runs_by_trying_all_periods(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def patchwork(draw: random.Random, kinds: int, length: int) -> list[str]:
    """Words with many overlapping repetitions."""
    words: list[str] = []
    while len(words) < length:
        block = [f"w{draw.randrange(kinds)}" for _ in range(draw.randint(1, draw.choice([3, 12, 60])))]
        words += block * draw.choice([1, 1, 3, 8]) + block[: draw.randint(0, len(block))]
    return words


def test_z_function():
    draw = np.random.default_rng(1)
    for size in (1, 2, 30):
        values = draw.integers(0, 2, size).tolist()
        shared = lambda i: next((k for k in range(size - i) if values[k] != values[i + k]), size - i)
        assert z_function(values)[1:] == [shared(i) for i in range(1, size)]


def test_all_runs_of_random_texts(spark):
    draw = random.Random(2)
    texts = {k: patchwork(draw, draw.choice([1, 2, 3, 5, 40]), draw.randint(1, 700)) for k in range(300)}
    texts[300] = [f"v{k % 1500}" for k in range(5000)]
    texts[301] = ["same"] * 3000
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()], "doc_id long, text string")
    rows = periodic_runs(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r["doc_id"]]
        expected = runs_by_trying_all_periods(words)
        assert [tuple(run) for run in r["runs"]] == expected
        assert r["n_words"] == len(words) and r["collapsed"] == collapsed(words, expected)


def test_odd_rows(spark):
    chant = "ho \t" * 30
    rows = [(1, None), (2, ""), (3, " \n "), (None, chant), (4, chant), (4, chant), (5, "no break  here")]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, row int, tiles string")
    found = sorted(((r["doc_id"] or 0, r["n_words"], len(r["runs"]), r["collapsed"]) for r in periodic_runs(docs).collect()))
    assert found == [(0, 30, 1, "ho"), (1, 0, 0, ""), (2, 0, 0, ""), (3, 0, 0, ""), (4, 30, 1, "ho"), (4, 30, 1, "ho"), (5, 2, 0, "no break here")]
    assert periodic_runs(docs.limit(0)).count() == 0
