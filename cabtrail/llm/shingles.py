"""Word shingles of texts as sets of 64-bit hashes.

Words are what lies between white space (space and the control characters
tab to carriage return) after lower-casing A to Z.  A text's set holds one
hash for each distinct run of ``words`` consecutive words.  A text with fewer
words is one shingle as a whole, and a text without words has an empty set.

Texts are hashed many at a time with numpy: a running sum over byte values
weighted by powers of an odd number gives every word's hash at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = int(_random.integers(2**40, 2**62)) | 1
_FILL = _random.integers(2**40, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for factor in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; NULL counts as empty."""
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1)
        yield from _chunk_sets(data[ends[first] : ends[last]], ends[first : last + 1] - ends[first], words)
        first = last


def _chunk_sets(data: np.ndarray, ends: np.ndarray, words: int) -> Iterator[np.ndarray]:
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = ends[:-1][ends[:-1] < len(data)]
    begins[at] = inside[at]  # a text's first byte begins a word whatever the text before ends with
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    at = ends[1:][ends[1:] > ends[:-1]] - 1
    stops[at] = inside[at]
    begin, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1

    powers, inverse = _powers(1 << max(10, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * powers[: len(data)], out=sums[1:])
    hashes = mixed((sums[stop] - sums[begin]) * inverse[begin])

    runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        runs += hashes[k : k + len(runs)] * _FILL[k]
    runs = mixed(runs)
    bounds = np.searchsorted(begin, ends)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            yield np.unique(runs[a : b - words + 1])
        elif b > a:
            yield mixed((hashes[a:b] * _FILL[: b - a]).sum(keepdims=True) + _FILL[[-(b - a)]])
        else:
            yield hashes[:0]
