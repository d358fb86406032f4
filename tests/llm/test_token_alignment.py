"""Token alignment against a plain comparison of byte ranges."""

from __future__ import annotations

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from cabtrail.llm.queries import byte_level_file, piece_model_file
from cabtrail.llm.token_alignment import BOTH, ONLY_A, ONLY_B, align_tokens, groups_of, links_of
from cabtrail.llm.vocabularies import byte_level, pieces

TEXTS = [
    "The driver's unbelievable re-routing cost 12,345.67 dollars.", "Zürich – naïve façade, 日本語 🙂🙂", "a", " two  spaces\n\tand a tab ",
    "plain <|endoftext|> and </s> <unk> <0x41>", "The driver's unbelievable re-routing cost 12,345.67 dollars.", "é é", "x\x00y",
]
CHANGED = "a▁b"  # SentencePiece reads this character as a space


def ranges(vocabulary, ids):
    ends = np.cumsum([len(vocabulary.bytes_of[n]) for n in ids]).tolist()
    return list(zip([0, *ends], ends))


def test_links_and_groups_of_ends():
    a, b = [2, 5, 6, 9, 12, 14], [1, 2, 3, 6, 9, 11, 14]
    groups = groups_of(a, b)
    assert groups == ([1, 3, 4, 6], [2, 4, 5, 7])
    links = [(0, 0), (0, 1), (1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]
    *found, steps = (x.tolist() for x in links_of(np.array(a), np.array(b), groups))
    assert list(zip(*found)) == links
    assert steps == [BOTH, ONLY_B, BOTH, ONLY_B, ONLY_A, BOTH, BOTH, ONLY_B, ONLY_A]


def test_byte_level_ids_equal_the_file_format_s_own_library():
    own = Tokenizer.from_file(byte_level_file())
    own.encode_special_tokens = True
    assert [ids.tolist() for ids in byte_level(byte_level_file()).encode(TEXTS)] == [own.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_alignment_of_texts_and_odd_rows(spark):
    a, b = byte_level(byte_level_file()), pieces(piece_model_file())
    texts = [*TEXTS, CHANGED, None, ""]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(texts)], "doc_id long, text string, pairs string, part int")
    links, ids = {}, {}
    for k, text in enumerate(TEXTS):
        ids[k] = a.encode([" " + text])[0].tolist(), b.encode([text])[0]
        sides = ranges(a, ids[k][0]), ranges(b, ids[k][1])
        links[k] = [(m, n) for m, x in zip(ids[k][0], sides[0]) for n, y in zip(ids[k][1], sides[1]) if x[0] < y[1] and y[0] < x[1]]
    counts = Counter(pair for found in links.values() for pair in found)
    most = {n: max(c for (_, other), c in counts.items() if other == n) for _, n in counts}

    rows = {r["doc_id"]: r for r in align_tokens(docs, byte_level_file(), piece_model_file()).collect()}
    assert len(rows) == len(texts)
    for k, found in links.items():
        r = rows[k]
        assert (r["n_a"], r["n_b"], r["n_links"]) == (len(ids[k][0]), len(ids[k][1]), len(found))
        assert (r["count_sum"], r["n_best"]) == (sum(counts[p] for p in found), sum(counts[p] == most[p[1]] for p in found))
        groups = [[side.split(",") for side in group.split("|")] for group in r["groups"].split(";")]
        assert len(groups) == r["n_groups"]
        for side in (0, 1):
            assert [int(n) for group in groups for n in group[side]] == ids[k][side]
        spelled = lambda vocabulary, names: b"".join(vocabulary.bytes_of[int(n)] for n in names)
        assert all(spelled(a, one) == spelled(b, other) for one, other in groups)
    for k in range(len(TEXTS), len(texts)):
        assert tuple(rows[k])[1:] == (0, 0, 0, 0, 0, 0, "")
    assert align_tokens(docs.limit(0), byte_level_file(), piece_model_file()).count() == 0
