"""Exact copies of texts, found by progressive refinement.

Texts count as equal when they are the same after every run of white space
is replaced by one space.  Three tests of growing cost narrow the rows down:

1. the length of the normalised text,
2. within lengths that occur twice, the hash of the first ``PREFIX_CHARS``
   characters,
3. within prefixes that occur twice, SHA-256 of the whole normalised text.

Tests 1 and 2 run on a narrow table of sizes and prefix hashes.  The texts
that may have a copy are then recognised while the table is read again: their
(length, prefix) pairs are folded into a set of at most ``SUSPECT_CELLS``
numbers, which has a fixed size and is therefore broadcast.  So no text is
shuffled, and only suspected texts are hashed in full.  Two pairs that fold
into the same number cost a needless hash and never a wrong result, because
the last test compares the whole digest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.rows import first_of_each, held, released, split_by_keys
from cabtrail.sources.workdir import materialize, temporary_tables

PREFIX_CHARS = 256
SUSPECT_CELLS = 1 << 20
SUSPECTED = "digest NOT LIKE 'alone %'"


def normalised(text: Column) -> Column:
    """``text`` with runs of white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return F.sha2(normalised(text), 256)


def exact_copies(documents: DataFrame, also: Mapping[str, Column] | None = None) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept)`` and the columns of ``also``,
    one row per row of ``documents``.

    ``keep_id`` is the smallest ``doc_id`` among equal texts and ``group_size``
    the number of rows that share the text.  ``also`` names expressions over
    ``documents`` to carry along from the same read.  NULL texts equal empty
    ones.  A row repeated with the same ``doc_id`` is the same document, so
    each such row says the same; rows without a ``doc_id`` are kept only when
    their whole group has none.  An empty table gives no rows.
    """
    carried = dict(also or {})
    rows = _digests(documents, carried)
    groups = (
        rows.where(SUSPECTED)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return rows.join(groups, "digest", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        *(F.col(f"also {n}").alias(n) for n in carried),
    )


def _sizes() -> tuple[Column, Column]:
    text = normalised(F.col("text"))
    return F.length(text).alias("length"), F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix")


def _shared_beginnings(documents: DataFrame) -> DataFrame:
    """The lengths and prefixes that several texts have in common."""
    narrow = materialize(documents.select(*_sizes()), "text-sizes")
    lengths = narrow.groupBy("length").count().where("count > 1").select("length")
    return narrow.join(lengths, "length", "left_semi").groupBy("length", "prefix").count().where("count > 1")


def _digests(documents: DataFrame, carried: Mapping[str, Column]) -> DataFrame:
    """``doc_id``, ``digest`` and the ``carried`` columns of every row, written;
    only rows that are ``SUSPECTED`` have the digest of their text."""
    suspects = F.broadcast(_shared_beginnings(documents).select(_cell().alias("cell"), F.lit(True).alias("suspect")).distinct())
    rows = documents.select("doc_id", "text", *_sizes(), *(c.alias(f"also {n}") for n, c in carried.items()))
    rows = rows.withColumn("cell", _cell()).join(suspects, "cell", "left")
    # texts without a suspected copy get a key of their own, so that they spread over all tasks
    digest = F.when(F.col("suspect"), text_digest(F.col("text"))).otherwise(F.concat(F.lit("alone "), _own_number()))
    return materialize(
        rows.select(
            "doc_id",
            digest.alias("digest"),
            *(F.col(f"also {n}") for n in carried),
        ),
        "text-digests",
    )


def _own_number() -> Column:
    return F.coalesce(F.col("doc_id").cast("string"), F.xxhash64("length", "prefix").cast("string"))


def _cell() -> Column:
    return F.pmod(F.xxhash64("length", "prefix"), F.lit(SUSPECT_CELLS))


def without_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every group of equal texts: the one with
    the smallest ``doc_id``.  Columns and all other rows stay as they are.

    Texts that share their length and prefix with no other are not moved.  Of the
    others each task sends one row per digest at most.
    """
    with temporary_tables(documents.sparkSession):
        shared = _shared_beginnings(documents).select(F.xxhash64("length", "prefix").alias("start"))
        shared = materialize(shared, "shared-beginnings", result=True)
    suspected, alone = split_by_keys(held(documents, start=F.xxhash64(*_sizes())), shared, "start")
    first = first_of_each(suspected.withColumn("digest", text_digest(F.col("row.text"))), "digest")
    return released(first).unionByName(released(alone))
