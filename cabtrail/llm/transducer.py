"""SentencePiece encoding and decoding with a weighted transducer.

The transducer reads a text and writes piece ids.  It is compiled once from a
model file: the normaliser (spaces become visible, one is put in front), an arc
for every piece, and arcs that write a character outside the vocabulary as its
UTF-8 bytes.  Composing it with a text leaves the arcs that match there, and
the encoding is the path of the least total weight, where weights add along a
path (the tropical semiring).

In a unigram model an arc weighs the negative piece score.  In a BPE model it
weighs nothing where the piece could have stayed apart from the one before it,
and infinitely much elsewhere; exactly one path is then finite.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from cabtrail.llm.piece_model import REMEMBERED_WORDS, SPACE, UNIGRAM, PieceModel, load_model, model_bytes

#: Texts whose ids are held in memory at once.
TEXTS_AT_ONCE = 256


class Transducer:
    def __init__(self, model: PieceModel):
        self.model = model
        self._path = lru_cache(REMEMBERED_WORDS)(self._shortest_path)

    def _shortest_path(self, stretch: str) -> tuple[int, ...]:
        """The ids along the best path through a stretch of text."""
        model = self.model
        apart, unigram = model.stay_apart, model.kind == UNIGRAM
        size = len(stretch)
        weight, came_by, came_from = [None] * (size + 1), [-1] * (size + 1), [0] * (size + 1)
        weight[0] = 0.0
        for last, (length, piece, score) in model.matches.iter(stretch):
            end, start = last + 1, last + 1 - length
            before = weight[start]
            if unigram:
                # of equal paths the one with the longest last piece stays, which comes first
                if before is not None and (weight[end] is None or before - score < weight[end]):
                    weight[end], came_by[end], came_from[end] = before - score, piece, start
            elif weight[end] is None and before is not None and (start == 0 or apart(came_by[start], piece)):
                weight[end], came_by[end], came_from[end] = 0.0, piece, start
        if weight[size] is None:  # a character outside the vocabulary is a stretch of its own
            return tuple(model.bytes[b] for b in stretch.encode("utf-8"))
        path = []
        while size:
            path.append(came_by[size])
            size = came_from[size]
        return tuple(reversed(path))

    def encode(self, text: str | None) -> list[int]:
        """The piece ids of a text; none for NULL and empty texts."""
        found = self.model.stretches.findall(self.model.escaped(text or ""))
        return list(chain.from_iterable(map(self._path, found)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` encode."""
        texts, values = self.model.texts, {i: b for b, i in self.model.bytes.items()}
        parts = (bytes([values[i]]) if i in values else texts[i].encode("utf-8") for i in ids)
        text = b"".join(parts).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if self.model.leading_space and text.startswith(" ") else text


@lru_cache(maxsize=2)
def _transducer(data: bytes) -> Transducer:
    return Transducer(load_model(data))


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, piece_ids)``, one row per row of ``documents``; NULL and
    empty texts have no pieces.  An empty table gives no rows."""
    shared = documents.sparkSession.sparkContext.broadcast(model_bytes(documents.sparkSession, model_file))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared.value)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                ids = pa.array([transducer.encode(t.as_py()) for t in part.column("text")], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "piece_ids"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, piece_ids array<int>")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, piece_ids)``: the inverse of
    :func:`encode_texts`, with empty texts for NULL ones."""
    shared = encoded.sparkSession.sparkContext.broadcast(model_bytes(encoded.sparkSession, model_file))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared.value)
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                texts = pa.array([transducer.decode(ids.as_py() or ()) for ids in part.column("piece_ids")], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), texts], ["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(rows, "doc_id long, text string")
