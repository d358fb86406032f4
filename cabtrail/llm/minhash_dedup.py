"""Near copies of texts by min-max hashing of word shingles.

A text's signature holds both the smallest and the largest value of its
shingles under each random permutation.  Either is equal for two texts with
the probability of their Jaccard similarity, so half the permutations give as
many signature values.  The values form ``BANDS`` bands of ``BAND_ROWS``; two
texts are compared when a whole band agrees.  At similarity 0.8 that misses
one pair in 190,000, and nearly all pairs below 0.3 are never looked at.

Steps, each over the whole table:

1. Texts with equal sets form a class, and one text stands for the class.
2. In every band bucket each text is compared with the bucket's smallest id.
   Comparisons use the full sets and links at the threshold join components.
3. Texts that are still apart from that component are compared with another
   member of each of their buckets, picked at random.
4. Texts still apart then meet every member of their buckets in another
   component inside tasks; only these few texts are sent to several tasks.  There the signatures, cut to a
   byte per value, dismiss pairs five standard deviations below the threshold;
   the full sets decide on the others, and only links leave the task.

A bucket of many similar texts thus costs a few comparisons per text and not all
pairs, and no bucket is gathered into one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.blocks import BLOCK_ROWS, strays_among
from cabtrail.llm.rows import first_of_each, held, released, split_by_keys
from cabtrail.llm.shingles import mixed, shingle_sets
from cabtrail.operators.components import connected_components
from cabtrail.sources.workdir import materialize, temporary_tables

BANDS = 40
BAND_ROWS = 6
SHINGLE_WORDS = 5
#: Least similarity as a percentage.
SIMILARITY = 80

_random = np.random.default_rng(6)
_FACTORS = (_random.integers(1, 2**32, BANDS * BAND_ROWS // 2, dtype=np.uint32) | np.uint32(1))[:, None]
_OFFSETS = _random.integers(0, 2**32, BANDS * BAND_ROWS // 2, dtype=np.uint32)[:, None]
_WEIGHTS = _random.integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def signature_of(shingles: np.ndarray, block: int = 2048) -> np.ndarray:
    """The lowest and highest value of a set under every permutation."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low, high = None, None
    for first in range(0, len(values), block):
        permuted = _FACTORS * values[None, first : first + block] + _OFFSETS
        lowest, highest = permuted.min(axis=1), permuted.max(axis=1)
        low = lowest if low is None else np.minimum(low, lowest)
        high = highest if high is None else np.maximum(high, highest)
    return np.concatenate([low, high])


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """The ``BANDS`` bucket numbers of a signature."""
    signature = signature.astype(np.uint64).reshape(BAND_ROWS, BANDS).T
    return mixed((signature * _WEIGHTS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _signatures(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                counts.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signature = signature_of(shingles) if len(shingles) else None
                bands.append(np.zeros(0, np.int64) if signature is None else band_hashes(signature))
                sketches.append(None if signature is None else (signature >> np.uint32(8)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), _lists(bands), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands", "sketch"],
            )

    return rows


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _sets(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                sets = [np.sort(shingles.view(np.int64)) for shingles in shingle_sets(part.column("text"), words)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(sets)], ["id", "shingles"])

    return rows


def _linked(similarity: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("a_shingles", "b_shingles"):
                column = batch.column(name)
                sides.append((column.offsets.to_numpy(), column.values.to_numpy()))
            keep = np.zeros(len(batch), dtype=bool)
            for i in range(len(batch)):
                a, b = (values[ends[i] : ends[i + 1]] for ends, values in sides)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * common >= similarity * (len(a) + len(b) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return rows


def near_copies(documents: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per document.

    ``n_shingles`` is the size of the text's shingle set and ``component_id``
    the smallest ``doc_id`` that can be reached over links between texts whose
    sets have ``similarity`` percent or more in common.  NULL, empty and
    all-space texts link with nothing.  Rows repeated with one ``doc_id`` are
    one document.  A row without a ``doc_id`` stands alone and has no
    component.  An empty table gives no rows.
    """
    with temporary_tables(documents.sparkSession):
        return materialize(_near_copies(documents.select("doc_id", "text"), words, similarity), "near-copies", result=True)


def _near_copies(texts: DataFrame, words: int, similarity: int) -> DataFrame:
    signed = materialize(
        texts.mapInArrow(_signatures(words), "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"),
        "signatures",
    )
    classes = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    )
    classes = materialize(classes, "shingle-classes")
    members = classes.select(F.explode("bands").alias("bucket"), "id")
    hubs = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("id").alias("n")).where("n > 1")
    members = materialize(members.join(hubs.drop("n"), "bucket"), "bucket-members")

    stars = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = _confirmed(stars, texts, words, similarity)
    components = connected_components(links)

    placed = _placed(members.drop("hub"), components)
    hubs = placed.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id", "bucket").alias("order"), "id", "component")).alias("hub"))
    again = placed.join(hubs, "bucket").where("component <> hub.component")
    again = again.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
    links = links.unionByName(_confirmed(again, texts, words, similarity))
    components = connected_components(links)

    placed = _placed(members.drop("hub"), components)
    hubs = placed.groupBy("bucket").agg(F.min_by("component", F.xxhash64("id", "bucket")).alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    apart = materialize(
        placed.join(hubs.where("low <> high"), "bucket")
        .select("bucket", "id", "component", (F.col("component") != F.col("main")).alias("stray")),
        "members-apart",
    )
    sets = _shingle_sets(apart.select("id").distinct(), texts, words)
    known = sets.join(classes.select("id", "sketch", "bands"), "id")
    more = materialize(
        strays_among(apart, "bucket", BLOCK_ROWS)
        .join(known, "id")
        .groupBy("bucket", "part", "turn")
        .applyInArrow(_links_apart(similarity), "a long, b long"),
        "late-links",
    )
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    component_of = classes.select("digest", "id").join(components, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component_id")
    )
    # rows that belong to no class get a key of their own, so that they spread over all tasks
    has_class = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    own_key = F.concat(F.lit("alone "), F.coalesce("doc_id", F.xxhash64("digest")).cast("string")).cast("binary")
    found = signed.select("doc_id", "n_shingles", F.when(has_class, F.col("digest")).otherwise(own_key).alias("digest"))
    return (
        found.join(component_of, "digest", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _placed(members: DataFrame, components: DataFrame) -> DataFrame:
    """Bucket members with the component they are in so far."""
    return members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _links_apart(similarity: int):
    """Links between the strays of a bucket and its members in other
    components, each found in the first of the buckets that the two share."""
    values, share = BANDS * BAND_ROWS, similarity / 100
    least = values * share - 5 * math.sqrt(values * share * (1 - share))

    def links(key, table):
        bucket = key[0].as_py()
        batch = table.combine_chunks().to_batches()[0]
        ids, component = (batch.column(c).to_numpy() for c in ("id", "component"))
        stray, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("stray", "asks"))
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        bands = batch.column("bands").flatten().to_numpy().reshape(len(ids), -1)
        ends, shingles = batch.column("shingles").offsets.to_numpy(), batch.column("shingles").values.to_numpy()
        found = []
        for i in np.flatnonzero(asks):
            # two strays ask each other; the one with the smaller id decides
            others = np.flatnonzero(~asks & (component != component[i]) & ~(stray & (ids <= ids[i])))
            others = others[(sketches[others] == sketches[i]).sum(axis=1) >= least]
            shared = bands[others] == bands[i]
            others = others[~(shared & (bands[i] < bucket)).any(axis=1)]
            if len(others) == 0:
                continue
            own = shingles[ends[i] : ends[i + 1]]
            sizes = ends[others + 1] - ends[others]
            starts = np.cumsum(sizes) - sizes
            theirs = shingles[np.repeat(ends[others] - starts, sizes) + np.arange(sizes.sum())]
            place = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            common = np.add.reduceat((own[place] == theirs).astype(np.int64), starts)
            for j in others[100 * common >= similarity * (len(own) + sizes - common)]:
                found.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
        a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return links


def _shingle_sets(wanted: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``(id, shingles)``, sorted, of the ``wanted`` ids; reads the texts again."""
    wanted = materialize(wanted.select(F.col("id").alias("doc_id")), "wanted-texts")
    likely, _ = split_by_keys(texts, wanted, "doc_id")
    read_again = (
        likely.join(wanted, "doc_id", "left_semi")
        .mapInArrow(_sets(words), "id long, shingles array<long>")
        .dropDuplicates(["id"])
    )
    return materialize(read_again, "shingle-sets")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    pairs = materialize(pairs, "candidate-pairs")
    wanted = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    sets = _shingle_sets(wanted, texts, words)
    return materialize(
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_shingles")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_shingles")), "b")
        .mapInArrow(_linked(similarity), "a long, b long"),
        "links",
    )


def without_near_copies(documents: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``documents`` with one row of every group of near copies: the one with
    the smallest ``doc_id``.  Columns and all other rows stay.

    Ids may repeat or be missing, so rows go by a 64-bit hash of id and text.  Rows
    without a near copy are not moved.
    """
    key = F.xxhash64("doc_id", "text")
    with temporary_tables(documents.sparkSession):
        found = near_copies(documents.select(key.alias("doc_id"), "text"), words, similarity).where("n_shingles > 0")
        groups = found.groupBy("component_id").count().where("count > 1").select("component_id")
        members = found.join(groups, "component_id").select(F.col("doc_id").alias("key"), "component_id").distinct()
        members = materialize(members, "near-copy-groups", result=True)
    copies, alone = split_by_keys(held(documents, key=key), members, "key")
    # what only looked like a member is a group of its own
    apart = F.when(F.col("component_id").isNull(), F.monotonically_increasing_id())
    copies = copies.join(members, "key", "left").withColumn("group", F.struct("component_id", apart.alias("apart")))
    first = first_of_each(copies, "group")
    return released(first).unionByName(released(alone))
