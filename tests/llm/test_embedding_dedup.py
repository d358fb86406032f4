"""Embedding links against the cosine of every pair."""

from __future__ import annotations

import numpy as np

from cabtrail.llm import embedding_dedup
from cabtrail.llm.embedding_dedup import learn_codes, near_vectors, table_shape

VECTOR = "vec_id long, embedding array<float>, label int, copies string"


def expected(vectors, cosine=0.9):
    ids = sorted(vectors)
    unit = np.array([np.asarray(vectors[i], dtype=float) / np.linalg.norm(vectors[i]) for i in ids])
    alike = unit @ unit.T >= cosine
    group = list(range(len(ids)))
    for a, b in np.argwhere(alike):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return {i: (int(alike[k].sum()) - 1, ids[group[k]], group[k] == k) for k, i in enumerate(ids)}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 64)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 40)
    monkeypatch.setattr(embedding_dedup, "STRIPE_ROWS", 16)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(60, 16))
    spread = np.repeat(centres, rng.choice([1, 3, 60], 60, p=[0.5, 0.4, 0.1]), axis=0)
    spread = (spread + rng.normal(size=spread.shape) * 0.15).astype(np.float32)
    vectors = {int(i): v.tolist() for i, v in zip(rng.permutation(5000), spread)}
    vectors |= {6000 + k: vectors[min(vectors)] for k in range(90)}
    odd = {7000: None, 7001: [0.0] * 16, 7002: [float("nan")] + [1.0] * 15, 7003: [None] + [1.0] * 15, 7004: [], 7005: [float("inf")] * 16}
    rows = [(i, v, 1, "x") for i, v in (vectors | odd).items()] + [(None, spread[0].tolist(), None, None)]
    result = near_vectors(spark.createDataFrame(rows, VECTOR)).collect()
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in result}
    assert len(result) == len(rows)
    assert found.pop(None) == (0, None, True)
    for i in odd:
        assert found.pop(i) == (0, i, True)
    want = expected(vectors)
    assert all(found[i][0] <= want[i][0] for i in want)  # no link below the threshold
    assert sum(n for n, *_ in found.values()) >= 0.97 * sum(n for n, *_ in want.values())
    assert sum(found[i] == want[i] for i in want) >= 0.9 * len(want)


def test_tables_find_pairs_at_the_threshold():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    aside = rng.normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    near = 0.9 * vectors + np.sqrt(1 - 0.81) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    tables, bits = table_shape(1_000_000, 32, 0.9)
    mean, directions = learn_codes(vectors, tables, bits)
    codes = [np.tensordot(v - mean, directions, axes=([1], [2])) >= 0 for v in (vectors, near)]
    assert (codes[0] == codes[1]).all(axis=2).any(axis=1).mean() >= 0.9


def test_links_among_vectors_with_a_common_direction(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BUCKET_ROWS", 16)
    rng = np.random.default_rng(4)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    own = unit(rng.normal(size=(2000, 31)))
    aside = rng.normal(size=own.shape)
    aside = unit(aside - (aside * own).sum(axis=1, keepdims=True) * own)
    beside = 0.68 * own + np.sqrt(1 - 0.68**2) * aside
    # all vectors have a cosine near 0.7 to each other, and each has a partner just above 0.9
    rows = np.concatenate([np.full((4000, 1), np.sqrt(0.7)), np.sqrt(0.3) * np.concatenate([own, beside])], axis=1)
    vectors = {i: v.tolist() for i, v in enumerate(rows.astype(np.float32))}
    result = near_vectors(spark.createDataFrame([(i, v, 1, "x") for i, v in vectors.items()], VECTOR)).collect()
    want = (unit(rows) @ unit(rows).T >= 0.9).sum() - len(rows)
    assert 0.96 * want <= sum(r["n_links"] for r in result) <= want


def test_a_large_group_of_similar_vectors(spark):
    rng = np.random.default_rng(8)
    similar = rng.normal(size=64) + 0.3 * rng.normal(size=(6000, 64))  # cosines around 0.92
    rows = np.concatenate([similar, rng.normal(size=(4000, 64))]).astype(np.float32)
    found = near_vectors(spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in enumerate(rows)], VECTOR)).collect()
    unit = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    links = np.array([r["n_links"] for r in sorted(found)])
    assert (links <= want).all() and links.sum() >= 0.98 * want.sum()
    assert sum(r["component_id"] == 0 for r in found) >= 0.99 * (want > 0).sum()


def test_no_usable_vectors(spark):
    assert near_vectors(spark.createDataFrame([], VECTOR)).count() == 0
    assert near_vectors(spark.createDataFrame([(1, None, 0, "")], VECTOR)).collect()[0][1:] == (0, 1, True)
