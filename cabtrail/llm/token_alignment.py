"""Aligning the tokens of two tokenizers by the bytes they cover.

Both tokenizers spell the same bytes, so the places where a token ends can be
compared.  For each text a dictionary per tokenizer leads from such places to token
numbers; the places that both have, in order, slice the two id lists into *groups*.
Inside a group, every token is *linked* with the other tokenizer's tokens that share
a byte with it.  Any two neighbouring ends of either tokenizer enclose exactly one
link, so a group of ``a`` and ``b`` tokens has ``a + b - 1``.

How often two ids are linked in the whole corpus tells which translation of an id is
the usual one.  Texts are tokenized once and stored as their links, a few hundred
kilobytes of text to a row: a row lists its different id pairs, and each link is the
number of its pair.  Only the rows' pair counts are added up over the corpus, and the
totals go back to the rows that asked for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.vocabularies import Vocabulary, byte_level, pieces
from cabtrail.sources.workdir import materialize

ROW_CHARACTERS = 1 << 18

#: How a link follows the one before it: both tokens are new, only A's, or only B's.
BOTH, ONLY_A, ONLY_B = 0, 1, 2
_PACKING = "zstd"


def groups_of(a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[int]]:
    """For every group, how many tokens of either list end with it or before;
    ``a_ends`` and ``b_ends`` say at which byte each token ends."""
    upto_a = dict(zip(a_ends, range(1, len(a_ends) + 1)))
    upto_b = dict(zip(b_ends, range(1, len(b_ends) + 1)))
    common = list(filter(upto_b.__contains__, upto_a))  # in order, as the ends of A are
    return list(map(upto_a.__getitem__, common)), list(map(upto_b.__getitem__, common))


def links_of(a_ends: np.ndarray, b_ends: np.ndarray, groups: tuple[list[int], list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers of the linked tokens, group by group, and how each link follows
    the one before it.

    The ends of both sides together cut every group into its links.
    """
    cuts = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    cuts = cuts[np.diff(cuts, prepend=-1) > 0]
    a, b = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
    steps = np.full(len(cuts), ONLY_B, dtype=np.uint8)
    steps[1:][a[1:] > a[:-1]] = ONLY_A
    upto = np.array(groups, dtype=np.int64).sum(axis=0)
    steps[upto[:-1] - np.arange(1, len(upto))] = BOTH  # a group has a link less than it has tokens
    steps[:1] = BOTH
    return a, b, steps


def _tokenized(texts: list[str], a: Vocabulary, b: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Both id lists of every text; none where B does not spell the text.  A is
    byte-level and spells every text."""
    none = np.zeros(0, dtype=np.int64)
    spaced = [" " + t for t in texts]
    for text, given, a_ids, b_ids in zip(spaced, texts, a.encode(spaced), b.encode(texts)):
        spelled = list(map(b.bytes_of.__getitem__, b_ids))
        same = given and None not in spelled and b"".join(spelled) == text.encode()
        yield (np.array(a_ids, dtype=np.int64), np.array(b_ids, dtype=np.int64)) if same else (none, none)


def _parts(texts: list[str | None]) -> Iterator[slice]:
    """Neighbouring texts of about ``ROW_CHARACTERS`` together."""
    first = size = 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= ROW_CHARACTERS or k == len(texts) - 1:
            yield slice(first, k + 1)
            first, size = k + 1, 0


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec=_PACKING, asbytes=True)


def _unpacked(data: bytes, kind: type, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, count * np.dtype(kind).itemsize, codec=_PACKING), dtype=kind)


def _number_type(pairs: int) -> type:
    return np.uint16 if pairs <= 1 << 16 else np.uint32


_LINKED = pa.schema(
    {
        "part": pa.int64(), "doc_ids": pa.list_(pa.int64()), "n_a": pa.list_(pa.int64()), "n_b": pa.list_(pa.int64()),
        "n_groups": pa.list_(pa.int64()), "n_links": pa.list_(pa.int64()), "links": pa.binary(), "steps": pa.binary(),
        "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int64()),
    }
)


def _linked(a_file: str, b_file: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(a_file), pieces(b_file)
        a_sizes, b_sizes = a.sizes, b.sizes
        for batch in batches:
            texts, numbers = batch.column("text").to_pylist(), batch.column("row").to_pylist()
            for part in _parts(texts):
                counts, linked, steps = [], [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)]
                for a_ids, b_ids in _tokenized([t or "" for t in texts[part]], a, b):
                    a_ends, b_ends = np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids])
                    groups = groups_of(a_ends.tolist(), b_ends.tolist())
                    a_at, b_at, step = links_of(a_ends, b_ends, groups)
                    linked.append(a_ids[a_at] << 32 | b_ids[b_at])
                    steps.append(step)
                    counts.append((len(a_ids), len(b_ids), len(groups[0]), len(a_at)))
                pairs, number, times = np.unique(np.concatenate(linked), return_inverse=True, return_counts=True)
                often = np.argsort(-times, kind="stable")  # small numbers for frequent pairs pack better
                place = np.empty_like(often)
                place[often] = np.arange(len(often))
                values = [numbers[part.start], batch.column("doc_id")[part].to_pylist(), *zip(*counts)]
                values += [_packed(place[number].astype(_number_type(len(pairs)))), _packed(np.concatenate(steps)), pairs[often], times[often]]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _LINKED)], schema=_LINKED)

    return rows


def groups_text(pairs: np.ndarray, names: np.ndarray, links: np.ndarray, steps: np.ndarray, known: dict[bytes, str]) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids of every group of a text.

    ``links`` are numbers of ``pairs``, whose texts as a group of their own are
    ``names``; ``steps`` say how each link follows the one before.  ``known`` keeps
    the texts of longer groups, most of which occur again and again.
    """
    starts = np.flatnonzero(steps == BOTH)
    ends = np.append(starts[1:], len(links))
    groups = names[links[starts]].tolist()
    longer = np.flatnonzero(ends - starts > 1)
    numbers, moves, width = links.tobytes(), steps.tobytes(), links.itemsize
    for k, first, last in zip(longer.tolist(), starts[longer].tolist(), ends[longer].tolist()):
        key = numbers[first * width : last * width] + moves[first:last]
        if key not in known:
            ids, step = pairs[links[first:last]], steps[first:last]
            sides = (ids[step != ONLY_B] >> 32).tolist(), (ids[step != ONLY_A] & 0xFFFFFFFF).tolist()
            known[key] = "|".join(",".join(map(str, side)) for side in sides)
        groups[k] = known[key]
    return ";".join(groups)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``align_tokens`` from stored links and the totals of their pairs."""
    for batch in batches:
        for k in range(len(batch)):
            part = {name: batch.column(name)[k] for name in batch.schema.names}
            numbers = lambda name: part[name].values.to_numpy(zero_copy_only=False) if part[name].is_valid else np.zeros(0, np.int64)
            order = np.argsort(numbers("places"))
            pairs, totals, usual = (numbers(name)[order] for name in ("pairs", "totals", "usual"))
            longer: dict[bytes, str] = {}
            names = np.array([f"{pair >> 32}|{pair & 0xFFFFFFFF}" for pair in pairs.tolist()], dtype=object)
            ends = np.cumsum(numbers("n_links"))
            count = int(ends[-1])
            links = _unpacked(part["links"].as_py(), _number_type(len(pairs)), count)
            steps = _unpacked(part["steps"].as_py(), np.uint8, count)
            texts = [slice(end - size, end) for end, size in zip(ends.tolist(), numbers("n_links").tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    *(part[name].values for name in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")),
                    pa.array([int(usual[links[text]].sum()) for text in texts], pa.int64()),
                    pa.array([int(totals[links[text]].sum()) for text in texts], pa.int64()),
                    pa.array([groups_text(pairs, names, links[text], steps[text], longer) for text in texts], pa.string()),
                ],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )


def align_tokens(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``, one row
    per row of ``documents``.

    Tokenizer A is the byte-level one of ``a_file`` and encodes each text behind a
    space; B is the SentencePiece model of ``b_file``, which puts that space itself.
    ``groups`` lists the ids of every group as ``a1,a2|b1;a3|b2,b3``.  ``count_sum``
    adds up, over the text's links, how many links of the corpus join the same two
    ids, and ``n_best`` counts the links for which no other id of A is joined with
    that id of B more often.

    A text has no tokens, and zeros and an empty ``groups``, when it is NULL or empty
    or when either tokenizer changes it, for example by normalising characters.
    Repeated rows count as often as they occur.  An empty table gives no rows.
    """
    linked = materialize(
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            _linked(a_file, b_file),
            "part long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,"
            " links binary, steps binary, pairs array<long>, times array<long>",
        ),
        "token-links",
    )
    totals = (
        linked.select(F.inline(F.arrays_zip("pairs", "times")))
        .groupBy(F.col("pairs").alias("pair"))
        .agg(F.sum("times").alias("total"))
    )
    totals = materialize(totals.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)), "pair-totals")
    known = totals.join(totals.groupBy("b").agg(F.max("total").alias("most")), "b")
    known = known.select("pair", "total", (F.col("total") == F.col("most")).alias("usual"))
    answers = (
        linked.select("part", F.posexplode("pairs").alias("place", "pair"))
        .join(known, "pair")
        .groupBy("part")
        .agg(F.collect_list(F.struct("place", "pair", "total", "usual")).alias("k"))
        .select("part", F.col("k.place").alias("places"), F.col("k.pair").alias("pairs"), F.col("k.total").alias("totals"), F.col("k.usual").alias("usual"))
    )
    return linked.drop("pairs", "times").join(answers, "part", "left").mapInArrow(
        _described,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
    )
