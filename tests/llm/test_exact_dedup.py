"""Exact copies against the same question in SQL, and on odd rows."""

from __future__ import annotations

import duckdb
import pytest
from conftest import tables_dir

from cabtrail.llm import queries
from cabtrail.llm.exact_dedup import exact_copies, without_copies

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, tables):
    folder = tables_dir(tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    expected = con.execute(queries.EXACT_COPIES_SQL).fetchall()
    result = queries.exact_copies(spark, folder)
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)


def test_odd_rows(spark):
    long = "word " * 50_000
    rows = [(1, "a b"), (2, "a \t\r\n b"), (3, " a b"), (4, None), (5, ""), (6, long), (7, long + " "), (8, long + "x")]
    rows += [(9, "twice"), (9, "twice"), (None, "a b"), (None, "alone")]
    documents = spark.createDataFrame([(i, t, "cell", "digest", 0) for i, t in rows], DOCUMENT)
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies(documents).collect()}
    assert found == {
        (1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False), (3, 3, 1, True), (4, 4, 2, True), (5, 4, 2, False),
        (6, 6, 2, True), (7, 6, 2, False), (8, 8, 1, True), (9, 9, 2, True), (None, None, 1, True),
    }
    left = without_copies(documents.withColumn("length", documents["text"]))
    assert left.columns == [*documents.columns, "length"]
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 1, 3, 4, 6, 8, 9]


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    rows = [(3, "A"), (5, "A"), (5, "B"), (5, "B"), (None, "B"), (None, "C"), (None, "C")]
    documents = spark.createDataFrame([(i, t, "", "", 0) for i, t in rows], DOCUMENT)
    assert sorted((r["text"], r["doc_id"]) for r in without_copies(documents).collect()) == [("A", 3), ("B", 5), ("C", None)]


def test_empty_table(spark):
    documents = spark.createDataFrame([], DOCUMENT)
    assert exact_copies(documents).count() == 0
    assert without_copies(documents).count() == 0
