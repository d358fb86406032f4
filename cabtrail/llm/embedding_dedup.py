"""Near copies among embeddings by iterative quantisation and Hamming tables.

``learn_codes`` learns rotations that turn vectors into balanced binary codes:
after a principal-component projection, sign pattern and rotation are improved
in turn.  The codes are cut into short substrings, one hash table each.  Two
vectors are compared when they agree in any substring, and the original
vectors decide with their cosine in double precision.

The substrings are as long as keeps a bucket near ``BUCKET_ROWS`` vectors at
any table size, and there are as many as it takes to miss at most
``MISSED`` of the pairs that lie exactly at the threshold; closer pairs are
missed far more rarely.  Codes are taken after subtracting the mean, which
widens the angle of a pair when the vectors share a direction, so the number of
tables follows from the distances of a sample to its mean.

Equal vectors are compared once and counted with their number.  A bucket
beyond ``BLOCK_ROWS`` vectors is cut into parts that are compared part against
part, so no task holds more than two parts.  A pair that several tables find
counts in the first of them only, which each task can tell from the codes, so
pairs never leave the tasks: they emit link counts and the edges of a spanning
forest.  Most close pairs already met in one of the first tables, so a task
drops them after looking at a few codes, and a large group of similar vectors
costs little more in each further table than its cosines.
"""

from __future__ import annotations

import bisect
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.blocks import in_blocks
from cabtrail.operators.components import connected_components
from cabtrail.sources.workdir import materialize

BUCKET_ROWS = 256
#: Vectors of one part of a bucket, and how many of them are compared at a time.
BLOCK_ROWS, STRIPE_ROWS = 4096, 256
MISSED = 0.02
#: The rotations are learned on this many numbers: 62,500 vectors of 64 dimensions.
SAMPLE_VALUES = 4_000_000
ITERATIONS = 40


def learn_codes(sample: np.ndarray, tables: int, bits: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Mean and directions ``(tables, bits, dimension)`` whose signs are the codes."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    per_rotation = max(1, sample.shape[1] // max(bits, 1))
    rng = np.random.default_rng(seed)
    directions: list[np.ndarray] = []
    while len(directions) < tables:
        rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
        projected = centred @ axes
        for _ in range(ITERATIONS):
            signs = np.where(projected @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(projected.T @ signs)
            rotation = left @ right
        turned = (axes @ rotation).T
        directions += [turned[k * bits : (k + 1) * bits] for k in range(per_rotation)]
    return mean, np.stack(directions[:tables])


def table_shape(vectors: int, dimension: int, cosine: float, spread: np.ndarray | float = 1.0) -> tuple[int, int]:
    """Number of tables and bits per substring for so many vectors.

    ``spread`` has squared distances of unit vectors to their mean.  Two vectors
    at ``cosine`` and the same distance have the angle used here as seen from
    the mean.  Where that many tables would cost more than comparing all pairs,
    the substrings get shorter.
    """
    bits = min(dimension, max(0, math.ceil(math.log2(max(1, vectors) / BUCKET_ROWS))))
    seen = np.clip(1 - (1 - cosine) / np.maximum(spread, 1e-12), -1, 1)
    same_side = 1 - np.arccos(seen) / math.pi
    while True:
        apart = 1 - same_side**bits
        enough = lambda tables: np.mean(apart**tables) <= MISSED
        if enough(2**bits):
            return 1 + bisect.bisect_left(range(1, 2**bits), True, key=enough), bits
        bits -= 1


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """Vectors as unit rows; shorter ones end in zeros."""
    ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), dimension))
    lengths = np.diff(ends)
    rows[np.arange(dimension)[None, :] < lengths[:, None]] = values[ends[0] : ends[-1]]
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _code_type(bits: int) -> type:
    return np.uint8 if bits <= 8 else np.uint16 if bits <= 16 else np.uint32 if bits <= 32 else np.uint64


def _encoder(mean: np.ndarray, directions: np.ndarray):
    """Adds each vector's ``codes`` and, for the tasks that compare vectors, the same
    numbers in as few bytes as they need."""
    tables, bits, dimension = directions.shape
    weights = 1 << np.arange(bits, dtype=np.int64)

    def rows(batches):
        for batch in batches:
            signs = np.tensordot(_matrix(batch.column("vector"), dimension) - mean, directions, axes=([1], [2])) >= 0
            codes = (signs @ weights).astype(np.int64)
            starts = pa.array(np.arange(0, codes.size + 1, tables, dtype=np.int32))
            packed = pa.array([row.tobytes() for row in codes.astype(_code_type(bits))], pa.binary())
            yield batch.append_column("codes", pa.ListArray.from_arrays(starts, pa.array(codes.ravel()))).append_column("packed", packed)

    return rows


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, where every row points to the smallest row of its group, after the
    groups of the rows ``a`` and ``b`` were joined pair by pair."""
    while True:
        ends = np.sort([root[a], root[b]], axis=0)
        apart = ends[0] != ends[1]
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        root = root.copy()
        np.minimum.at(root, ends[1, apart], ends[0, apart])
        while not np.array_equal(root, root[root]):
            root = root[root]


def _block_links(dimension: int, cosine: float, bits: int):
    """Link counts and forest edges among one block's vectors."""

    def links(key, table):
        number, _, first, second = (k.as_py() for k in key)
        batch = table.combine_chunks().sort_by("id").to_batches()[0]
        ids, copies, part = (batch.column(c).to_numpy() for c in ("id", "copies", "part"))
        unit = _matrix(batch.column("vector"), dimension)
        codes = np.frombuffer(b"".join(batch.column("packed").to_pylist()), _code_type(bits)).reshape(len(ids), -1).T.copy()
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        counts, root = np.zeros(len(ids)), np.arange(len(ids))
        for start in range(0, len(left), STRIPE_ROWS):
            stripe = left[start : start + STRIPE_ROWS]
            a, b = np.nonzero(unit[stripe] @ unit[right].T >= cosine)
            a, b = stripe[a], right[b]
            if first == second:
                a, b = a[a < b], b[a < b]
            for earlier in codes[:number]:
                new = earlier[a] != earlier[b]
                a, b = a[new], b[new]
                if len(a) == 0:
                    break
            counts += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            root = _join_roots(root, a, b)
        found = counts > 0
        return pa.table({"id": ids[found], "links": counts[found].astype(np.int64), "root": ids[root[found]]})

    return links


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    ``n_links`` counts the other vectors at ``cosine`` or more, ``component_id``
    is the smallest ``vec_id`` that links reach.  Vectors that are NULL, all
    zero or have NULL or non-finite components link with nothing; shorter
    vectors count as ending in zeros.  A ``vec_id`` that repeats is linked like
    separate rows.  Rows without a ``vec_id`` link with nothing and have no
    component.  An empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("vector"))
    distinct = (
        rows.where("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    distinct = materialize(distinct, "distinct-vectors")
    total, dimension = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if total == 0:
        return _unlinked(rows)

    sample = distinct.orderBy(F.xxhash64("id")).limit(max(1, SAMPLE_VALUES // dimension)).select("vector").toArrow()
    sample = _matrix(sample.column("vector").combine_chunks(), dimension)
    spread = ((sample - sample.mean(axis=0)) ** 2).sum(axis=1)
    tables, bits = table_shape(total, dimension, cosine, spread)
    mean, directions = learn_codes(sample, tables, bits)
    coded = distinct.select("id", "copies", "vector")
    coded = materialize(
        coded.mapInArrow(_encoder(mean, directions), f"{_ddl(coded)}, codes array<long>, packed binary"), "vector-codes"
    )

    buckets = coded.select("id", "copies", "vector", "packed", F.posexplode("codes").alias("table", "bucket"))
    blocks = in_blocks(buckets, ["table", "bucket"], BLOCK_ROWS)
    found = materialize(
        blocks.groupBy("table", "bucket", "first", "second").applyInArrow(
            _block_links(dimension, cosine, bits), "id long, links long, root long"
        ),
        "vector-links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root"))
    classes = (
        distinct.join(links, "id", "left")
        .join(components, "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = rows.join(classes, "vector").select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")
    )
    return linked.unionByName(_unlinked(rows.where("vector IS NULL")))


def _unlinked(rows: DataFrame) -> DataFrame:
    return rows.select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
