"""Fingerprints: what they keep, how well they estimate, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabtrail.llm.fingerprints import (
    FEWEST, FRACTION, containment, containment_of, fingerprint, merged, packed, retained, similarity, similarity_of, unpacked,
)


def some_hashes(count: int, seed: int) -> np.ndarray:
    return np.unique(np.random.default_rng(seed).integers(0, 2**48, count, dtype=np.uint64))


def test_every_hash_below_the_fraction_is_kept():
    hashes = some_hashes(5000, 1)
    kept = retained(hashes)
    assert kept.tolist() == [h for h in hashes.tolist() if h < FRACTION * 2**48]
    assert unpacked(packed(kept)).tolist() == kept.tolist()
    assert len(retained(some_hashes(20, 2))) == 20 and len(retained(some_hashes(100, 2))) == FEWEST


@pytest.mark.parametrize("sizes", [(10, 15, 20), (3000, 200, 3000), (30_000, 20, 400), (40_000, 40_000, 0)])
def test_estimates_are_near_the_true_shares(sizes):
    common, only_a, only_b = sizes
    hashes = np.random.default_rng(3).permutation(some_hashes(sum(sizes), 3))
    a, b = np.sort(hashes[: common + only_a]), np.sort(np.concatenate([hashes[:common], hashes[common + only_a :]]))
    one, other = packed(retained(a)), packed(retained(b))
    assert similarity_of(one, other) == pytest.approx(common / sum(sizes), abs=0.06)
    assert containment_of(one, other) == pytest.approx(common / len(a), abs=0.06)


def test_small_sets_are_compared_exactly():
    a, b = some_hashes(30, 4), some_hashes(30, 4)[10:]
    assert similarity_of(packed(retained(a)), packed(retained(b))) == 20 / 30


def test_merging_gives_the_fingerprint_of_the_union():
    for size in (5, 40, 3000):
        a, b = some_hashes(size, 5), some_hashes(2 * size, 6)
        assert merged(packed(retained(a)), packed(retained(b))) == packed(retained(np.union1d(a, b)))


def test_texts_and_odd_rows(spark):
    draw = random.Random(7)
    story = " ".join(f"w{draw.randrange(500)}" for _ in range(3000))
    part = " ".join(story.split()[1000:1300])
    rows = [(1, story), (2, part), (3, story.replace(" ", "\n")), (4, "one word"), (5, None), (6, ""), (7, " \t"), (1, story)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    marks = [r[0] for r in docs.select(fingerprint(F.col("text"))).collect()]
    assert marks[0] == marks[2] == marks[7] and len(marks[3]) == 12
    assert marks[4] == marks[5] == marks[6] == ""

    pairs = spark.createDataFrame([(marks[1], marks[0]), (marks[0], marks[0]), ("", ""), (None, marks[0])], "a string, b string")
    found = pairs.select(similarity(F.col("a"), F.col("b")), containment(F.col("a"), F.col("b"))).collect()
    assert found[0][0] < 0.25 and found[0][1] > 0.9
    assert [tuple(r) for r in found[1:]] == [(1, 1), (1, 1), (0, 1)]
    assert docs.limit(0).select(fingerprint(F.col("text"))).count() == 0
