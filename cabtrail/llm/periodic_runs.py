"""Passages of a text that repeat the same words over and over.

A *run* of period ``q`` is a stretch of words in which words ``q`` apart are
identical, ``q`` is the smallest such distance, the stretch is at least ``MIN_WORDS``
words and three periods long, and no neighbouring word belongs to it.

Periods are searched by octave: from one power of two, the scale, to the next.  For
every octave a text is cut into overlapping tiles of four scales, one tile for each
multiple of the scale.  A tile knows by two Z-functions, one to each side of its
boundary, how far any period of its octave holds there, so tiles are solved apart
from each other in time that grows with their length.  The pieces that they find are
dealt out by text and period and joined where they overlap by a period or more.

Only tiles in which some ``GRAM`` words recur at a distance of their octave are made.
No others can hold a part of a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.sources.workdir import materialize

MIN_WORDS = 24
#: Scale of the first octave, which has all periods below twice its scale.
FIRST_SCALE = 8
GRAM = 8

#: Texts taken up together.
TEXTS = 256

_TILE = pa.struct([("scale", pa.int32()), ("boundary", pa.int32()), ("first", pa.int32()), ("width", pa.int32()), ("words", pa.binary())])
_RUNS = "array<struct<start:long,length:long,period:long>>"


def _grams(words: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` words from every position on."""
    grams = np.zeros(max(0, len(words) - GRAM + 1), dtype=np.uint64)
    for k in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(grams)].astype(np.uint64) + np.uint64(1)
    return grams


def tiles_of(words: np.ndarray) -> list[tuple[int, int, int, int, bytes]]:
    """``(scale, boundary, first, width, words)`` of the tiles that may hold part of
    a run.  ``first`` is the place of the tile's first word; ``words`` are numbers
    that stand for words, of ``width`` bytes each."""
    n = len(words)
    width = 2 if n <= 1 << 16 else 4
    if n < MIN_WORDS:
        return []
    grams = _grams(words)
    order = np.argsort(grams, kind="stable")
    same = np.cumsum(np.concatenate([[False], grams[order][1:] != grams[order][:-1]]))
    if same[-1] + 1 == len(grams):
        return []
    keys = same * (2 * n) + order  # ascending: equal grams side by side, in the order of their places
    tiles, scale = [], FIRST_SCALE
    while 3 * scale <= n or scale == FIRST_SCALE:
        least = 1 if scale == FIRST_SCALE else scale
        after = np.searchsorted(keys, keys + least)
        recurs = (after < len(keys)) & (keys[np.minimum(after, len(keys) - 1)] < keys + 2 * scale)
        seen = np.zeros(n + 1, dtype=np.int64)
        seen[order[recurs] + 1] = 1
        seen = np.cumsum(seen)
        boundary = np.arange(0, n, scale)
        first, last = np.maximum(boundary - scale, 0), np.minimum(boundary + 3 * scale, n)
        fits = np.maximum(last - least - GRAM + 1, first)  # from here on the words cannot recur inside the tile
        for k in np.flatnonzero(seen[fits] > seen[first]).tolist():
            tiles.append((scale, int(boundary[k]), int(first[k]), width, words[first[k] : last[k]].astype(f"u{width}").tobytes()))
        scale *= 2
    return tiles


def z_function(values: list[int]) -> list[int]:
    """For every place how many values from there on equal those from the start on."""
    n = len(values)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and values[k] == values[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def pieces_of(scale: int, boundary: int, first: int, words: list[int]) -> list[tuple[int, int, int]]:
    """``(period, start, end)`` of the stretches in a tile that hold one period
    from the boundary on and continue it for ``scale`` words or more."""
    at = boundary - first
    right = words[at:]
    onward = z_function(right)
    near = words[: at + 2 * scale]
    back = z_function([*reversed(words[:at]), -1, *reversed(near)])
    whole = next((p for p in range(1, min(2 * scale, len(right))) if onward[p] >= min(2 * scale, len(right)) - p), 0)
    found = []
    for period in range(1 if scale == FIRST_SCALE else scale, min(2 * scale, len(right) + 1)):
        if whole and period > whole and period % whole == 0:
            continue  # a multiple of the period that the words already have
        ahead = onward[period] if period < len(right) else 0
        place = at + 1 + len(near) - at - period
        behind = back[place] if place < len(back) else 0
        if ahead + behind >= scale:
            found.append((period, boundary - behind, boundary + period + ahead))
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(first, TEXTS) for whole in batches for first in range(0, len(whole), TEXTS)):
        texts, counts, tiles = [], [], []
        for text in batch.column("text").cast(pa.large_binary()).to_pylist():
            words, numbers = (text or b"").split(), {}
            texts.append(b" ".join(words))
            counts.append(len(words))
            tiles.append(tiles_of(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int32)))
        ends = np.cumsum([0] + [len(t) for t in tiles], dtype=np.int32)
        flat = [pa.array(column, field.type) for column, field in zip(zip(*(t for each in tiles for t in each)), _TILE)]
        flat = pa.StructArray.from_arrays(flat or [pa.array([], field.type) for field in _TILE], fields=list(_TILE))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), flat)],
            ["row", "doc_id", "text", "n_words", "tiles"],
        )


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row, scale, boundary, first, width, words in zip(*(column.to_pylist() for column in batch.columns)):
            words = np.frombuffer(words, dtype=f"u{width}").tolist()
            found += ((row, *piece) for piece in pieces_of(scale, boundary, first, words))
        columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "period", "start", "end"])


def _stitched(pieces: DataFrame) -> DataFrame:
    """``(row, runs)`` from the pieces that the tiles found."""
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") > reached - F.col("period")).cast("int"), F.lit(1))
    stretches = (
        pieces.withColumn("apart", apart)
        .withColumn("stretch", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "period", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    long_enough = F.col("end") - F.col("start") >= F.greatest(F.lit(MIN_WORDS), 3 * F.col("period"))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    # a stretch also has the multiples of its period
    smallest = stretches.where(long_enough).groupBy("row", "start", "end").agg(F.min("period").alias("period"))
    return smallest.groupBy("row").agg(F.array_sort(F.collect_list(run)).alias("runs"))


def _without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    kept = []
    for text, found in zip(texts.to_pylist(), runs.to_pylist()):
        words = text.split(" ")
        stays = np.ones(len(words), dtype=bool)
        for run in found:
            stays[run["start"] + run["period"] : run["start"] + run["length"]] = False
        kept.append(" ".join(w for w, stay in zip(words, stays.tolist()) if stay))
    return pa.array(kept, pa.string())


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)``, one row per row of ``documents``.

    Words are what lies between white space (space and the control characters tab
    to carriage return) and count from 0.  ``runs`` are the text's runs in the order
    of ``start``, then ``period``.  ``collapsed`` is the text with the first period
    of every run only, its words joined by single spaces.  NULL and empty texts have
    no words.  Repeated rows and rows without a ``doc_id`` are treated like any
    others.  An empty table gives no rows.
    """
    cut = materialize(
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            _cut, "row long, doc_id long, text string, n_words long, tiles array<struct<scale:int,boundary:int,first:int,width:int,words:binary>>"
        ),
        "word-tiles",
    )
    tiles = cut.select("row", F.inline("tiles")).repartition("row", "scale", "boundary")
    runs = _stitched(tiles.mapInArrow(_solve, "row long, period long, start long, end long"))
    texts = cut.select("row", "doc_id", "n_words", "text", (F.size("tiles") > 0).alias("tiled"))
    none = F.array().cast(_RUNS)
    plain = texts.where("NOT tiled").select("doc_id", "n_words", none.alias("runs"), F.col("text").alias("collapsed"))
    found = texts.where("tiled").join(runs, "row", "left").withColumn("runs", F.coalesce("runs", none))
    collapsed = F.arrow_udf(_without_repeats, "string")("text", "runs")
    return plain.unionByName(found.select("doc_id", "n_words", "runs", collapsed.alias("collapsed")))


def runs_text(runs: Column) -> Column:
    """``start,length,period`` and a line break for every run."""
    return F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")


def strongest(runs: Column) -> Column:
    """The run with the most repetitions; of equal ones the first, then the one
    with the smallest period."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    return F.array_min(ranked)
