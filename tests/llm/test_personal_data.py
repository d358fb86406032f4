"""Personal data: exact rules against plain regular expressions on random
strings, and the classifier on numbers with known meaning.  All addresses and
numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cabtrail.llm.personal_data import (
    KINDS, LOOSE_NUMBER, estimate_labels, find_personal_data, learn, mask_personal_data, masked, spans_of, spans_text,
)

DOCUMENT = "doc_id long, text string, n_chars long, numbers string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    spans = [(m.start(), k, m.end(), kind) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def test_exact_spans_match_plain_rules(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choices("ab1234567890.@+-_ ()%é\n", [1, 1] + [2] * 10 + [3, 2, 2, 2, 1, 2, 1, 1, 1, 1, 1], k=rng.randint(1, 60))) for _ in range(3000)]
    texts += [None, "", "a@b.co", "x@y.com_z@w.org", "0000000000000000012.1.1.255", "1.2.3.256 1.2.3.4.5.6.7.8", "+1 (017) 555-7713."]
    texts += ["4111 1111-1111 1111", "😀 a@b.co", "1 " * 30_000, "a" * 4_000 + "@", "7" * 50_000, "a@" + "b." * 20_000 + "c", "+1" + " " * 30_000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(documents, {}).select("doc_id", spans_text(F.col("exact_spans")).alias("spans"), "all_spans", "exact_spans").collect()
    assert len(found) == len(texts)
    for r in found:
        assert r["spans"] == expected(texts[r["doc_id"]]), texts[r["doc_id"]][:200]
        assert r["all_spans"] == r["exact_spans"]


def test_votes_give_reliabilities():
    # the third labeler guesses, the first two agree
    votes = {(1, 1, 0): 50, (1, 1, 1): 50, (0, 0, 0): 200, (0, 0, 1): 200, (None, 1, 0): 10, (0, None, 1): 10}
    personal = estimate_labels(votes)
    assert personal[1, 1, 0] > 0.95 and personal[None, 1, 0] > 0.9
    assert personal[0, 0, 1] < 0.05 and personal[0, None, 1] < 0.1


def test_classifier_adds_numbers_that_labelers_support(spark):
    rng = random.Random(3)
    phone = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    texts = [f"please call {phone()} today" for _ in range(60)] + [f"{phone()} is where to reach me" for _ in range(20)]
    texts += [f"order {rng.randint(10**7, 10**8 - 1)} was sent" for _ in range(100)]
    documents = spark.createDataFrame([(i, t, len(t), "") for i, t in enumerate(texts)], DOCUMENT)
    found = find_personal_data(documents, learn(documents)).collect()
    marked = {r["doc_id"] for r in found if r["all_spans"]}
    assert marked == set(range(80))
    assert not any(r["exact_spans"] for r in found)


def test_lists_of_local_numbers_are_masked(spark):
    rng = random.Random(5)
    number = lambda: f"{rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    texts = [f"please call {number()} today" for _ in range(60)] + [f"order {rng.randint(10**7, 10**8 - 1)} was sent" for _ in range(100)]
    lists = {
        "415-555-0132\n415-555-0199": "<phone>\n<phone>",
        "(415) 555-0132 (415) 555-0199": "<phone> <phone>",
        "\n".join(["(415) 555-0132"] * 9): "\n".join(["<phone>"] * 9),
        "555-0132\n555-0199\n": "<phone>\n<phone>\n",
        "415-555\n0132": "<phone>",
    }
    documents = spark.createDataFrame([(i, t, len(t), "") for i, t in enumerate([*lists, *texts])], DOCUMENT)
    result = {r["doc_id"]: r["text"] for r in mask_personal_data(documents).collect()}
    assert [result[i] for i in range(len(lists))] == list(lists.values())


def test_numbers_in_a_column_stay_apart(spark):
    text = "020 7946 0958\n020 7946 0999\n020 7946 0123"
    found = spark.range(1).select(spans_of(F.lit(text), LOOSE_NUMBER)["value"].alias("v")).first()
    assert found["v"] == text.split("\n")


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, "to a@b.co, é +44 20 7946 0958!", 99, "x"), (2, None, None, None), (3, "", 0, ""), (4, "clean 12", 8, ""), (4, "clean 12", 8, "")]
    documents = spark.createDataFrame(rows, DOCUMENT)
    result = mask_personal_data(documents)
    assert result.schema.names == documents.schema.names
    assert sorted(map(tuple, result.collect()), key=repr) == sorted([(1, "to <email>, é <phone>!", 22, "x"), *rows[1:]], key=repr)
    assert mask_personal_data(documents.limit(0)).count() == 0


def test_overlapping_spans_are_removed_whole(spark):
    spans = F.array(*(F.struct(F.lit(a).alias("start"), F.lit(0).alias("order"), F.lit(b).alias("end"), F.lit(k).alias("kind")) for a, b, k in [(1, 4, "x"), (2, 6, "y"), (6, 7, "z")]))
    row = spark.range(1).select(masked(F.lit("0123456789"), spans).alias("t")).first()
    assert row["t"] == "0<x><z>789"


def test_columns_of_any_name_stay(spark):
    # the address and the number are made up for the test
    text = "mail a@b.co or call 415-555-0132"
    documents = spark.createDataFrame(
        [(1, text, "n", "e", "a", "f"), (1, text, "n", "e", "a", "f")],
        "doc_id long, text string, numbers string, exact_spans string, all_spans string, `found email` string",
    )
    rows = mask_personal_data(documents).collect()
    assert [tuple(r)[2:] for r in rows] == [("n", "e", "a", "f")] * 2
    assert all("a@b.co" not in r["text"] for r in rows)
