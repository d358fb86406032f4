"""Text quality by regularised quadratic discriminant analysis.

Every text becomes a vector of document statistics (``STATISTICS``),
transformed so that they spread roughly like normal variables.  Each label
class is described by the mean and covariance of its texts; covariances are
shrunk towards the pooled variances, so that classes with few texts still give
stable densities.  The score is the probability of the better class from the
difference of the two log densities.

The class moments are Spark sums over all labelled texts; only these sums, a
few hundred numbers, reach the driver.  The texts are read once: their
statistics are written to the shared work folder, where both training and
scoring read them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.sources.workdir import materialize

#: Logarithms of sizes and square roots of shares.
STATISTICS = (
    "characters", "word_length", "repeated_words", "letters", "capitals", "digits",
    "sentence_marks", "exclamations", "other_marks", "short_words", "long_words", "marked_words",
)
SHRINKAGE = 0.1
#: Least score of a text that counts as good.
GOOD = 0.3

#: Added to the whole of every share, so that very short texts have no extreme shares.
LEAN_CHARACTERS = 60
LEAN_WORDS = 10

CHUNK_BYTES = 1 << 20


def _bytes_in(characters: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(characters.encode())] = True
    return found


_BYTE_VALUES = np.random.default_rng(8).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = _bytes_in(" \t\n\r\v\f")
_CAPITAL = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _bytes_in("0123456789")
_SENTENCE = _bytes_in(".,;:?'\"()-")
_EXCLAMATION = _bytes_in("!")
_CONTINUED = (np.arange(256) & 0xC0) == 0x80
_LETTER = _CAPITAL | _bytes_in("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0xC0)
_OTHER = ~(_SPACE | _DIGIT | _SENTENCE | _EXCLAMATION | _CONTINUED | _LETTER)


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` per text; NULL counts as empty."""
    rows, chunk, size = [np.zeros((0, len(STATISTICS)))], [], 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "replace"))
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            rows.append(_chunk_statistics(chunk))
            chunk, size = [], 0
    return np.concatenate(rows + ([_chunk_statistics(chunk)] if chunk else []))


def _chunk_statistics(texts: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    ends = np.cumsum([0] + [len(t) + 1 for t in texts])

    def total(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked)])[ends]).astype(float)

    starts_character = ~_CONTINUED[data]
    space = _SPACE[data]
    edge = np.diff(np.concatenate([[1], space, [1]]).astype(np.int8))
    begin, stop = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    characters = np.concatenate([[0], np.cumsum(starts_character)])
    length = characters[stop] - characters[begin]
    owner = np.searchsorted(ends, begin, "right") - 1

    def words(marked: np.ndarray) -> np.ndarray:
        return np.bincount(owner[marked], minlength=len(texts)).astype(float)

    n_characters = np.maximum(total(starts_character) - 1, 0)
    n_words = words(length > 0)
    share = lambda part, whole, lean: np.sqrt(part / (whole + lean))
    sums = np.concatenate([[0], np.cumsum(_BYTE_VALUES[data], dtype=np.uint64)])
    spelled = sums[stop] - sums[begin]
    again = np.zeros(len(begin), dtype=bool)
    again[1:] = (spelled[1:] == spelled[:-1]) & (owner[1:] == owner[:-1])
    marks = data[stop - 1]
    columns = (
        np.log1p(n_characters),
        np.log1p(np.bincount(owner, length, len(texts)) / np.maximum(n_words, 1)),
        share(words(again), n_words, LEAN_WORDS),
        share(total(_LETTER[data]), n_characters, LEAN_WORDS),
        share(total(_CAPITAL[data]), n_characters, LEAN_CHARACTERS),
        share(total(_DIGIT[data]), n_characters, LEAN_CHARACTERS),
        share(total(_SENTENCE[data]), n_characters, LEAN_CHARACTERS),
        share(total(_EXCLAMATION[data]), n_characters, LEAN_CHARACTERS),
        share(total(_OTHER[data]), n_characters, LEAN_CHARACTERS),
        share(words(length <= 3), n_words, LEAN_WORDS),
        share(words(length >= 10), n_words, LEAN_WORDS),
        share(words(~_LETTER[marks] & ~_CONTINUED[marks] & ~_DIGIT[marks]), n_words, LEAN_WORDS),
    )
    return np.stack(columns, axis=1)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_statistics(batch.column("text").to_pylist())
        starts = pa.array(np.arange(0, values.size + 1, len(STATISTICS), dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(starts, pa.array(values.ravel()))], ["doc_id", "statistics"]
        )


@dataclass(frozen=True)
class ClassDensity:
    """A normal density: log weight, mean and inverse Cholesky factor."""

    log_weight: float
    mean: np.ndarray
    whiten: np.ndarray

    def log_density(self, values: np.ndarray) -> np.ndarray:
        distance = ((values - self.mean) @ self.whiten.T) ** 2
        return self.log_weight + np.log(np.diag(self.whiten)).sum() - distance.sum(axis=1) / 2


def fit_classes(labelled: DataFrame) -> dict[int, ClassDensity]:
    """The density of each ``label`` (0 and 1) over ``statistics``."""
    n = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(n)]
    products = [F.sum(x[i] * x[j]) for i in range(n) for j in range(i + 1)]
    sums = labelled.where("label IN (0, 1)").groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"), F.array(*map(F.sum, x)).alias("sums"), F.array(*products).alias("products")
    ).collect()
    moments = {}
    for r in sums:
        mean, second = np.array(r["sums"]) / r["rows"], np.zeros((n, n))
        second[np.tril_indices(n)] = np.array(r["products"]) / r["rows"]
        second = second + np.tril(second, -1).T
        moments[r["label"]] = r["rows"], mean, second - np.outer(mean, mean)
    rows = sum(count for count, *_ in moments.values())
    pooled = sum((np.diag(c) * count / rows for count, _, c in moments.values()), np.zeros(n)) + 1e-4
    densities = {}
    for label, (count, mean, covariance) in moments.items():
        shrunk = (1 - SHRINKAGE) * covariance + SHRINKAGE * np.diag(pooled)
        densities[label] = ClassDensity(np.log(count / rows), mean, np.linalg.inv(np.linalg.cholesky(shrunk)))
    return densities


def _scores(densities: dict[int, ClassDensity], values: np.ndarray) -> np.ndarray:
    if len(densities) == 2:
        gap = densities[0].log_density(values) - densities[1].log_density(values)
        return 1 / (1 + np.exp(np.clip(gap, -700, 700)))
    return np.full(len(values), {(): 0.5, (0,): 0.0, (1,): 1.0}[tuple(densities)])


def _scorer(densities: dict[int, ClassDensity]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(densities, values))], ["doc_id", "score"])

    return rows


def _text_score(densities: dict[int, ClassDensity]):
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_scores(densities, text_statistics(texts.to_pylist())))

    return F.arrow_udf(score, "double")


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)``, one row per row of ``documents``: the probability
    from 0 to 1 that the text is good.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad) of texts to learn
    from; other and NULL labels teach nothing, and of several labels for one
    document the smallest counts.  Only the text enters a score, NULL texts as
    empty ones.  Where all labels are alike every text gets that label's
    score, and without labels 0.5.  An empty table gives no rows.
    """
    measured, densities = _learned(documents, labels)
    return measured.mapInArrow(_scorer(densities), "doc_id long, score double")


def _learned(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[int, ClassDensity]]:
    """The written statistics of all texts and the densities of the labels."""
    measured = materialize(
        documents.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, statistics array<double>"),
        "text-statistics",
    )
    labels = labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    return measured, fit_classes(measured.join(labels, "doc_id"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score below ``GOOD``.  Columns stay as
    they are.  Every row is judged by its own text, whatever its ``doc_id``."""
    _, densities = _learned(documents, labels)
    return documents.where(_text_score(densities)("text") >= GOOD)
