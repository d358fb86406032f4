"""Merging a resent delivery into the fact table.

A backfill row is a *resend* when some fact row is equal to it in every
content column (all shared columns except the file it came in), NULL equal
to NULL.  Most fact rows resemble no backfill row, which a small summary of the
backfill tells where they are read (:func:`possibly_resent`).  The others and the
backfill are keyed by a digest of the content columns, so that of the fact table only
32 bytes for each of these trips are sent and sorted.  New rows are what an anti
join leaves of the backfill, so a row repeated very many times stays spread
over the tasks that adaptive execution splits its key into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.sources.schema import conform
from cabtrail.sources.tables import TRIP_CONTENT_COLUMNS

CONTENT_KEY = "_content"
CONTENT_HASH = "_content_hash"

# A backfill is summed up in at most 2 ** SUMMARY_BITS numbers: some 40 MB in every executor.
SUMMARY_BITS = 20


def content_key(rows: DataFrame, columns: list[str]) -> Column:
    """The SHA-256 digest of the content columns; equal digests mean equal trips.

    It takes 32 bytes however many columns there are.  Every value is told from its
    neighbours and NULL from an empty text: texts stand behind their length.
    """
    kinds = dict(rows.dtypes)

    def text(name: str) -> Column:
        value = F.col(name)
        if kinds[name] == "string":
            value = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        elif kinds[name] in ("double", "float"):
            value = value + F.lit(0.0)  # turns -0.0 into 0.0
        elif kinds[name] == "timestamp":
            value = F.unix_micros(value)  # as text, two moments can look the same when clocks change
        return F.coalesce(value.cast("string"), F.lit(""))

    return F.unhex(F.sha2(F.concat_ws(",", *map(text, columns)), 256))


def content_hash(rows: DataFrame, columns: list[str]) -> Column:
    """A number that equal trips share, and now and then others do."""
    kinds = dict(rows.dtypes)
    return F.xxhash64(*[F.col(c) + F.lit(0.0) if kinds[c] in ("double", "float") else F.col(c) for c in columns])


def dealt_by_content(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``rows`` with ``CONTENT_HASH``, those equal in ``columns`` (or all) in one partition.

    Grouping by the hash and these columns then needs no further shuffle.  It is
    meant for trips that mostly came once: scan tasks that look for copies first keep
    all their trips in memory, however many a task has, and drop few.
    """
    return rows.withColumn(CONTENT_HASH, content_hash(rows, columns or rows.columns)).repartition(CONTENT_HASH)


def _with_marks(rows: DataFrame, content: list[str]) -> DataFrame:
    """``rows`` plus ``_number``, below 2 ** SUMMARY_BITS, and ``_bits``, with up to three of 64 bits
    set; both follow from the content."""

    def bit(place: int) -> str:
        return f"shiftleft(1L, CAST(shiftright({CONTENT_HASH}, {place}) & 63 AS INT))"

    hashed = rows.withColumn(CONTENT_HASH, content_hash(rows, content))
    number = F.shiftrightunsigned(CONTENT_HASH, 64 - SUMMARY_BITS)
    return hashed.withColumns({"_number": number, "_bits": F.expr(f"{bit(0)} | {bit(6)} | {bit(12)}")})


def possibly_resent(fact: DataFrame, backfill: DataFrame, content: list[str]) -> DataFrame:
    """The rows of ``fact`` that equal a backfill row in ``content``, and few others.

    ``backfill`` has the types of the fact table.  Its contents are summed up in a Bloom
    filter of bounded size, which every executor gets, so fact rows are tested where
    they are read.  The more trips the backfill has, the more other rows pass: about one in
    sixteen with ten million.
    """
    # dealt out first, so that tasks reading the backfill keep no summary of their own
    marks = _with_marks(backfill, content).select(F.col("_number").alias("_summed"), "_bits").repartition("_summed")
    summary = marks.groupBy("_summed").agg(F.bit_or("_bits").alias("_set"))
    passes = (F.col("_number") == F.col("_summed")) & (F.col("_set").bitwiseAND(F.col("_bits")) == F.col("_bits"))
    return _with_marks(fact, content).join(F.broadcast(summary), passes, "left_semi").select(*fact.columns)


def known_contents(fact: DataFrame, content: list[str]) -> DataFrame:
    """The key of every row of ``fact``, copies included.

    Looking for copies in every scan task would keep all its trips in memory or on
    disk and drop few, as most trips came once.
    """
    return fact.select(content_key(fact, content).alias(CONTENT_KEY))


def _flag_resent(grouped: DataFrame, fact: DataFrame, content: list[str]) -> DataFrame:
    """``grouped`` (which carries CONTENT_KEY) plus ``_resent``."""
    known = known_contents(fact, content).repartition(CONTENT_KEY).distinct().withColumn("_known", F.lit(True))
    joined = grouped.join(known, CONTENT_KEY, "left")
    return joined.withColumn("_resent", F.coalesce(F.col("_known"), F.lit(False))).drop("_known")


def resend_report(fact: DataFrame, backfill: DataFrame, content: list[str] | None = None) -> DataFrame:
    """Per backfill file: rows, rows resending a fact trip, and new rows."""
    content = content or TRIP_CONTENT_COLUMNS
    typed = conform(backfill, fact.schema)
    grouped = typed.groupBy(content_key(typed, content).alias(CONTENT_KEY), "source_file").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    flagged = _flag_resent(grouped, possibly_resent(fact, typed, content), content)
    return flagged.groupBy("source_file").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_resent"), F.col("_copies"))), F.lit(0)).cast("bigint").alias("resent_rows"),
    ).withColumn("new_rows", F.col("rows") - F.col("resent_rows"))


def new_backfill_rows(fact: DataFrame, backfill: DataFrame, content: list[str] | None = None) -> DataFrame:
    """Backfill rows (typed as the fact table) whose content the fact table
    lacks.  Each row is tested alone: equal new rows are all kept."""
    content = content or TRIP_CONTENT_COLUMNS
    typed = conform(backfill, fact.schema)
    keyed = typed.withColumn(CONTENT_KEY, content_key(typed, content))
    known = known_contents(possibly_resent(fact, typed, content), content)
    return keyed.join(known, CONTENT_KEY, "left_anti").select(*typed.columns)


def merge_backfill(fact: DataFrame, backfill: DataFrame, content: list[str] | None = None) -> DataFrame:
    """Every fact row unchanged plus the backfill rows that are new."""
    return fact.unionByName(new_backfill_rows(fact, backfill, content))


def distinct_new_contents(fact: DataFrame, backfill: DataFrame, content: list[str] | None = None) -> DataFrame:
    """One row per backfill content absent from ``fact`` (smallest file name kept)."""
    content = content or TRIP_CONTENT_COLUMNS
    typed = conform(backfill, fact.schema)
    fresh = new_backfill_rows(fact, typed, content)
    return conform(fresh.groupBy(*content).agg(F.min("source_file").alias("source_file")), fact.schema)


def one_copy_each(trips: DataFrame, delivery: str, content: list[str] | None = None, by: str | None = None, parts: int = 1) -> DataFrame:
    """One row of every set of trips with equal content, without ``delivery``.

    The copy of the smallest ``delivery`` stays, then that of the smallest
    ``source_file``, then a cancelled one before one that is not or not known to be.
    Trips are dealt out by content before they are compared, and each is sent once.

    ``by`` names a column that follows from the content.  The trips then come in about
    ``parts`` equal parts in its order, ready to be written to a folder for each
    value without being sent again.
    """
    content = content or TRIP_CONTENT_COLUMNS
    if by:
        dealt = trips.withColumn(CONTENT_HASH, content_hash(trips, content)).repartitionByRange(parts, by, CONTENT_HASH)
    else:
        dealt = dealt_by_content(trips, content)
    cancelled = F.when(F.col("is_cancelled"), 0).when(~F.col("is_cancelled"), 1).otherwise(2)
    copies = Window.partitionBy(*[by] if by else [], CONTENT_HASH, CONTENT_KEY).orderBy(delivery, "source_file", cancelled)
    ranked = dealt.withColumn(CONTENT_KEY, content_key(trips, content)).withColumn("_copy", F.row_number().over(copies))
    return ranked.where(F.col("_copy") == 1).select(*[c for c in trips.columns if c != delivery])
