"""Near copies against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from cabtrail.llm.minhash_dedup import near_copies, without_near_copies
from cabtrail.llm.shingles import shingle_sets

DOCUMENT = "doc_id long, text string, size long, bucket string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles_of(text, k):
    words = words_of(text)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1)))


def expected(texts, k, similarity=80):
    sets = {i: shingles_of(t, k) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def corpus():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {}
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([6, 40, 120, 300]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[rng.randrange(10**6)] = rng.choice([" ", "\n", " \t"]).join(copy)
    drifting = rng.choices(vocabulary, k=200)
    for step in range(12):  # a chain of texts of which only neighbours are alike
        texts[2_000_000 - step] = " ".join(drifting)
        drifting = drifting[10:] + rng.choices(vocabulary, k=10)
    texts |= {3: None, 4: "", 5: " \n", 6: "One two", 7: "one\ttwo", 8: "two one", 9: "É one two", 10: "é one two"}
    return texts | {11: "same " * 60_000, 12: "same " * 70_000}


def test_groups_match_all_pairs(spark):
    texts = corpus()
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()] + [(None, "one two", 1, "x")], DOCUMENT)
    rows = near_copies(documents, words=5).collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows}
    assert len(rows) == len(texts) + 1
    assert found.pop(None) == (1, None, True)
    assert found == expected(texts, 5)


def test_one_document_of_a_group_stays(spark):
    text = " ".join(map(str, range(100)))
    rows = [(1, text, 0, "a"), (2, text + " end", 0, "b"), (2, text + " end", 0, "b"), (3, "other", 0, None), (3, "other", 0, None)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    left = without_near_copies(documents)
    assert left.schema == documents.schema
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3]


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    text = " ".join(map(str, range(100)))
    rows = [(3, text), (5, text + " end"), (5, "other"), (None, text), (None, "no id"), (None, "no id"), (6, None), (6, None)]
    documents = spark.createDataFrame([(i, t, 0, "") for i, t in rows], DOCUMENT)
    left = [(r["doc_id"], r["text"]) for r in without_near_copies(documents).collect()]
    assert sorted(left, key=repr) == sorted([(3, text), (5, "other"), (None, "no id"), (6, None), (6, None)], key=repr)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], DOCUMENT)).count() == 0


def test_sets_do_not_depend_on_where_a_text_lies():
    texts = ["a b c d", None, "", "A b", " x", "y ", "a b c d"] * 3
    together = [s.tolist() for s in shingle_sets(pa.array(texts), 3)]
    assert together == [next(iter(shingle_sets(pa.array([t], pa.string()), 3))).tolist() for t in texts]
    sliced = pa.array(["skipped", *texts]).slice(1)
    assert together == [s.tolist() for s in shingle_sets(sliced, 3)]
    assert all(np.all(np.diff(s) > 0) for s in map(np.array, together) if len(s) > 1)
