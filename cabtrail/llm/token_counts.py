"""Token counts without tokens: a Viterbi pass that only counts.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass.
For each position the pass keeps the best score and the number of pieces on the
best way there, and nothing to trace the way back with.  Ties go as in the
tokenizer: the longest last piece wins.  For BPE models the rule that replaces
the score is in ``piece_model``, and the last piece is kept instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from cabtrail.llm.piece_model import REMEMBERED_WORDS, UNIGRAM, PieceModel, load_model, model_bytes


class TokenCounter:
    def __init__(self, model: PieceModel):
        self.model = model
        self._count = lru_cache(REMEMBERED_WORDS)(self._best_scores if model.kind == UNIGRAM else self._merges)

    def _best_scores(self, word: str) -> int:
        scores, counts = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        for last, (length, _, score) in self.model.matches.iter(word):
            before = scores[last + 1 - length]
            if before is not None and (scores[last + 1] is None or before + score > scores[last + 1]):
                scores[last + 1], counts[last + 1] = before + score, counts[last + 1 - length] + 1
        return counts[-1] or len(word.encode("utf-8"))

    def _merges(self, word: str) -> int:
        apart = self.model.stay_apart
        pieces, counts = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for last, (length, piece, _) in self.model.matches.iter(word):
            start = last + 1 - length
            if not counts[last + 1] and (start == 0 or counts[start] and apart(pieces[start], piece)):
                pieces[last + 1], counts[last + 1] = piece, counts[start] + 1
        return counts[-1] or len(word.encode("utf-8"))

    def count(self, text: str | None) -> int:
        """The number of tokens of a text; 0 for NULL and empty texts."""
        return sum(map(self._count, self.model.stretches.findall(self.model.escaped(text or ""))))


@lru_cache(maxsize=2)
def _counter(data: bytes) -> TokenCounter:
    return TokenCounter(load_model(data))


def token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_tokens)``, one row per row of ``documents``.  An empty
    table gives no rows."""
    shared = documents.sparkSession.sparkContext.broadcast(model_bytes(documents.sparkSession, model_file))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = pa.array([counter.count(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts], ["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_tokens long")
