"""Small fingerprints of texts that tell how much two texts have in common.

A fingerprint holds the hashes of a text's word shingles that lie below a fixed
``FRACTION`` of all hash values.  It grows with its text, so a short text can be
looked up inside a much longer one, and the fingerprint of joined texts is made
from theirs.  A text with few such hashes keeps its ``FEWEST`` smallest, because
nothing could be said about it otherwise.  Up to the largest hash that either
rule asks for, a fingerprint is complete, and two fingerprints are compared over
the values that both cover.

A fingerprint is a string: the hashes in ascending order, twelve hexadecimal
digits each.  It depends on the text alone; texts that differ only in white space
or in the case of A to Z have the same one.  NULL and texts without words have an
empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cabtrail.llm.shingles import shingle_sets

SHINGLE_WORDS = 5
FRACTION = 1 / 16
FEWEST = 32

_BITS = 48
_BELOW = np.uint64(int(FRACTION * 2**_BITS))
_ALL = np.uint64(2**_BITS)


def retained(hashes: np.ndarray) -> np.ndarray:
    """What a fingerprint keeps of ascending distinct hashes."""
    return hashes[: max(FEWEST, int(np.searchsorted(hashes, _BELOW)))]


def packed(hashes: np.ndarray) -> str:
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes().hex()


def unpacked(fingerprint: str | None) -> np.ndarray:
    digits = np.frombuffer(bytes.fromhex(fingerprint or ""), dtype=np.uint8).reshape(-1, 6)
    whole = np.zeros((len(digits), 8), dtype=np.uint8)
    whole[:, 2:] = digits
    return whole.view(">u8").ravel().astype(np.uint64)


def _covered(hashes: np.ndarray) -> np.uint64:
    """The value up to which a fingerprint lacks nothing."""
    return _ALL if len(hashes) < FEWEST else max(_BELOW - np.uint64(1), hashes[-1])


def _shared(one: str | None, other: str | None) -> tuple[int, int, int]:
    """How many hashes each has within what both cover, and how many are common."""
    a, b = unpacked(one), unpacked(other)
    limit = min(_covered(a), _covered(b))
    a, b = a[a <= limit], b[b <= limit]
    return len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))


def similarity_of(one: str | None, other: str | None) -> float:
    """Estimated share of common shingles among all shingles of two texts."""
    a, b, common = _shared(one, other)
    return common / (a + b - common) if a + b else 1.0


def containment_of(part: str | None, whole: str | None) -> float:
    """Estimated share of the first text's shingles that the second has too."""
    a, _, common = _shared(part, whole)
    return common / a if a else float(not part)


def _fingerprints(words: int):
    def of(texts: pa.Array) -> pa.Array:
        shift = np.uint64(64 - _BITS)
        return pa.array([packed(retained(np.unique(hashes >> shift))) for hashes in shingle_sets(texts, words)], pa.string())

    return of


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of every text."""
    return F.arrow_udf(_fingerprints(words), "string")(text)


def _each(measure):
    def of(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(map(measure, one.to_pylist(), other.to_pylist()), pa.float64())

    return of


def similarity(one: Column, other: Column) -> Column:
    """Likeness of two texts by their fingerprints, from 0 to 1: the estimated
    share of common shingles.  Two empty fingerprints are alike."""
    return F.arrow_udf(_each(similarity_of), "double")(one, other)


def containment(part: Column, whole: Column) -> Column:
    """How much of the first text is in the second by their fingerprints, from 0
    to 1.  An empty fingerprint is contained in every other."""
    return F.arrow_udf(_each(containment_of), "double")(part, whole)


def merged(one: str | None, other: str | None) -> str:
    """The fingerprint of both shingle sets together."""
    return packed(retained(np.union1d(unpacked(one), unpacked(other))))
