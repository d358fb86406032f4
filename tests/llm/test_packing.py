"""Length buckets against every possible choice, and packed rows."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import corpus_pipeline
import pytest

from cabtrail.llm.packing import length_buckets, pack

DOCUMENT = "doc_id long, text string, part string, batch string"


def padding(histogram, bounds):
    return sum((min(b for b in bounds if b >= n) - n) * count for n, count in histogram.items())


def test_buckets_have_the_least_padding():
    rng = random.Random(5)
    for _ in range(30):
        histogram = {n: rng.randint(1, 50) for n in rng.sample(range(1, 60), rng.randint(1, 9))}
        top = max(histogram)
        for k in (1, 2, 3, 4):
            chosen = length_buckets(histogram, k)
            rest = [n for n in histogram if n != top]
            every = [(*c, top) for size in range(min(k, len(histogram))) for c in combinations(rest, size)]
            assert len(chosen) <= k
            assert padding(histogram, chosen) == min(padding(histogram, c) for c in every)
    assert length_buckets({}) == []


def test_short_texts_get_buckets_of_their_own(spark):
    documents = spark.createDataFrame([(n, "x" * n, "", "") for n in range(3, 16)], DOCUMENT)
    rows = pack(documents, buckets=12).collect()
    assert sum(r["padded_tokens"] - r["n_tokens"] for r in rows) == 1  # 13 lengths in 12 buckets


def test_every_token_has_one_place_and_batches_keep_the_budget(spark):
    rng = random.Random(8)
    texts = {i: "é" * rng.randint(0, 400) for i in range(300)} | {300: None, 301: "", 302: "z" * 5000}
    documents = spark.createDataFrame([(i, t, "", "") for i, t in texts.items()], DOCUMENT)
    rows = pack(documents, context=512, buckets=4, batch_tokens=2048).collect()
    parts, batches = defaultdict(list), defaultdict(list)
    for r in rows:
        parts[r["doc_id"]].append((r["first_token"], r["n_tokens"]))
        batches[r["padded_tokens"], r["batch"]].append(r["slot"])
        assert 0 < r["n_tokens"] <= r["padded_tokens"] <= 512
    for i, text in texts.items():
        end = 0
        for first, n in sorted(parts[i]):
            assert first == end
            end += n
        assert end == len((text or "").encode()) + 1
    newest = {length: max(b for p, b in batches if p == length) for length, _ in batches}
    for (length, batch), slots in batches.items():
        full = 2048 // length
        assert sorted(slots) == list(range(len(slots))) and len(slots) <= full
        assert len(slots) == full or batch == newest[length]
    assert len(newest) <= 4


def test_content_is_whole_and_beside_its_place(spark):
    texts = {1: "é" * 700, 2: None, 3: "", 4: "x" * 511, 5: "y" * 512, 6: "short"}
    documents = spark.createDataFrame([(i, t, "", "") for i, t in texts.items()], DOCUMENT)
    rows = pack(documents, context=512, batch_tokens=2048, with_content=True).collect()
    places = {tuple(r)[:-1] for r in rows}
    assert places == set(map(tuple, pack(documents, context=512, batch_tokens=2048).collect()))
    for i, text in texts.items():
        parts = sorted((r["part"], bytes(r["content"]), r["n_tokens"]) for r in rows if r["doc_id"] == i)
        assert b"".join(content for _, content, _ in parts) == (text or "").encode()
        assert [len(content) for _, content, _ in parts] == [n for *_, n in parts[:-1]] + [parts[-1][2] - 1]


def test_batches_hold_the_masked_text(spark):
    # the address is made up for the test
    documents = spark.createDataFrame([(1, "write to a@b.co today", "", "")], DOCUMENT)
    rows = documents
    for name, stage in corpus_pipeline.STAGES[-2:]:
        rows = stage(spark, rows, "")
    assert [bytes(r["content"]) for r in rows.collect()] == [b"write to <email> today"]


def test_empty_table_and_bad_context(spark):
    documents = spark.createDataFrame([], DOCUMENT)
    assert pack(documents).count() == 0
    for context in (0, 3000):
        with pytest.raises(ValueError):
            pack(documents, context=context, batch_tokens=2048)
