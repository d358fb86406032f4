"""Quality scores: held-out accuracy, odd rows and missing labels."""

from __future__ import annotations

import random

from conftest import tables_dir
from pyspark.sql import functions as F

from cabtrail.llm import queries
from cabtrail.llm.quality_classifier import good_documents, quality_scores, text_statistics

DOCUMENT = "doc_id long, text string, score string, label int"


def test_held_out_accuracy(spark):
    folder = tables_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    rows = {(r["quality"], r["predicted"]): r["count"] for r in scored.groupBy("quality", "predicted").count().collect()}
    good, bad = rows[1, 1] + rows.get((1, 0), 0), rows[0, 0] + rows.get((0, 1), 0)
    assert good + bad > 500
    assert rows[1, 1] / good >= 0.98
    assert rows[0, 0] / bad >= 0.9


def prose(rng):
    return " ".join(rng.choice(["the", "house", "of", "a", "river", "runs", "slowly", "by"]) for _ in range(rng.randint(5, 200))) + "."


def test_odd_rows_and_a_corpus_learned_from_labels(spark):
    rng = random.Random(1)
    texts = {i: prose(rng) if i % 3 else prose(rng).upper().replace(" ", "!! ") for i in range(150)}
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(90, None), (91, 7), (1, 1), (9999, 0)], "doc_id long, label int")
    odd = [(200, None, "", 1), (201, "", "", 1), (202, "a river runs " * 40_000, "", 1), (1, texts[1], "", 1), (1, texts[0], "", 1), (None, texts[0], "", 1), (None, texts[1], "", 1)]
    documents = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()] + odd, DOCUMENT)
    rows = quality_scores(documents, labels).collect()
    assert len(rows) == documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    unseen = [r["score"] >= 0.3 for r in rows if r["doc_id"] is not None and 90 <= r["doc_id"] < 150]
    assert unseen == [r["doc_id"] % 3 > 0 for r in rows if r["doc_id"] is not None and 90 <= r["doc_id"] < 150]
    left = good_documents(documents, labels)
    assert left.schema == documents.schema
    ids = [r["doc_id"] for r in left.collect()]
    assert ids.count(1) == 2 and ids.count(None) == 1 and not {0, 3, 96} & set(ids)


def test_missing_labels_and_empty_table(spark):
    documents = spark.createDataFrame([(1, "a b", "", 0), (2, "C!", "", 0)], DOCUMENT)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    assert {r["score"] for r in quality_scores(documents, labels.limit(0)).collect()} == {0.5}
    assert {r["score"] for r in quality_scores(documents, labels).collect()} == {1.0}
    assert {r["score"] for r in quality_scores(documents, labels.withColumn("label", F.lit(0))).collect()} == {0.0}
    assert quality_scores(documents.limit(0), labels).count() == 0


def test_statistics_do_not_depend_on_neighbours():
    texts = ["One two two!", None, "", "ünïcödé | x", " edge ", "two"]
    together = text_statistics(texts).tolist()
    assert together == [text_statistics([t]).tolist()[0] for t in texts]
