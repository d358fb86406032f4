"""The vocabulary of a SentencePiece model file and its rules.

Two kinds of models exist.  A unigram model takes the segmentation with the
best sum of piece scores.  A BPE model merges neighbouring symbols, best score
first and leftmost first among equals; its result is the one segmentation in
which every two neighbouring pieces could have stayed apart, which
``stay_apart`` decides from the merges that formed the two pieces.  So for both
kinds a text's pieces are a path through the vocabulary's matches that can be
found from left to right.

Characters outside the vocabulary become one piece per UTF-8 byte.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import SparkSession
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, BYTE = 1, 6
REMEMBERED_PAIRS = 1 << 20
#: Words whose pieces a Python process remembers.
REMEMBERED_WORDS = 1 << 17


class PieceModel:
    """``texts`` are the pieces by id, ``matches`` finds the usable ones."""

    def __init__(self, data: bytes):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(data)
        rules, self.kind = model.normalizer_spec, model.trainer_spec.model_type
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces or not model.trainer_spec.byte_fallback:
            raise ValueError("only models that keep texts as they are and fall back to bytes are supported")
        self.leading_space = rules.add_dummy_prefix
        self.texts = [p.piece for p in model.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        characters = {c for piece in self.ids for c in piece}
        if not characters <= self.ids.keys():
            raise ValueError("only models that have all their characters as pieces are supported")
        if self.kind == BPE:
            self._spines = {piece: spines for piece in self.ids if (spines := self._merge_history(piece))}
        self.matches = ahocorasick.Automaton()
        for piece in self.ids if self.kind == UNIGRAM else self._spines:
            self.matches.add_word(piece, (len(piece), self.ids[piece], self.scores[piece]))
        self.matches.make_automaton()
        #: Stretches of text that no piece reaches across: words, and single characters outside the vocabulary.
        known = "[" + re.escape("".join(sorted(characters - {SPACE}))) + "]"
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.stretches = re.compile(rf"(?:{SPACE}|{known})+|." if inner else rf"{SPACE}+{known}*|{known}+|.", re.S)
        self._apart: dict[int, bool] = {}

    def _merge_history(self, piece: str):
        """When the symbols at the two ends of a piece were formed and merged on.

        Returns the right and the left end's ``(symbol, score when merged on)``
        from single characters up to the piece itself; None if merging the
        piece's characters does not end in the piece.
        """
        symbols = list(piece)
        ends = [[(symbols[-1], -math.inf)], [(symbols[0], -math.inf)]]
        while len(symbols) > 1:
            score, at = max((self.scores.get(a + b, -math.inf), -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if score == -math.inf:
                return None
            symbols[-at : 2 - at] = [symbols[-at] + symbols[1 - at]]
            for end, symbol in zip(ends, (symbols[-1], symbols[0])):
                if symbol != end[-1][0]:
                    end[-1] = (end[-1][0], score)
                    end.append((symbol, -math.inf))
        return ends

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins two neighbouring pieces across their border."""
        key = left << 32 | right
        known = self._apart.get(key)
        if known is None:
            before, after = self._spines[self.texts[left]][0], self._spines[self.texts[right]][1]
            a = b = 0
            known = True
            while known:
                (x, x_leaves), (y, y_leaves) = before[a], after[b]
                joined = self.scores.get(x + y, -math.inf)
                # among equal scores the leftmost pair merges first: x with its left neighbour, then x with y, then y with its right one
                if joined > x_leaves and joined >= y_leaves and joined > -math.inf:
                    known = False
                elif x_leaves == y_leaves == -math.inf:
                    break
                elif x_leaves >= y_leaves:
                    a += 1
                else:
                    b += 1
            if len(self._apart) >= REMEMBERED_PAIRS:
                self._apart.clear()
            self._apart[key] = known
        return known

    def escaped(self, text: str) -> str:
        """The text as the vocabulary spells it."""
        return (SPACE if self.leading_space and text else "") + text.replace(" ", SPACE)


def model_bytes(spark: SparkSession, path: str) -> bytes:
    """A model file from any store that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()["content"])


@lru_cache(maxsize=2)
def load_model(data: bytes) -> PieceModel:
    """The model, built once per Python process."""
    return PieceModel(data)
