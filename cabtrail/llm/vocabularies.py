"""Token vocabularies with the bytes that every token stands for."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken

#: How a byte-level tokenizer cuts text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Vocabulary(NamedTuple):
    #: The token ids of a list of texts.
    encode: Callable[[list[str]], list[Sequence[int]]]
    #: The bytes of every id; None for ids that no text has.
    bytes_of: list[bytes | None]

    @property
    def sizes(self) -> np.ndarray:
        return np.array([len(b or b"") for b in self.bytes_of], dtype=np.int64)


def _shown_bytes() -> dict[str, int]:
    """The character that stands for each byte: printable Latin-1 characters for
    themselves, the others for the characters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level(file: str) -> Vocabulary:
    """A byte-level BPE tokenizer from its JSON file.

    Special tokens are never produced; their strings are ordinary text.  Merges
    must be in the order of the ids they make, as ``tiktoken`` takes them.
    """
    with open(file, encoding="utf-8") as source:
        description = json.load(source)
    special = {token["content"] for token in description["added_tokens"] if token["special"]}
    shown = _shown_bytes()
    ranks = {bytes(map(shown.__getitem__, token)): n for token, n in description["model"]["vocab"].items() if token not in special}
    merges = ("".join(m.split(" ") if isinstance(m, str) else m) for m in description["model"]["merges"])
    made = [ranks[bytes(map(shown.__getitem__, m))] for m in merges]
    if made != sorted(made) or description["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{file} is not a byte-level tokenizer with ids in the order of its merges")
    encoding = tiktoken.Encoding(file, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    bytes_of: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, n in ranks.items():
        bytes_of[n] = token
    return Vocabulary(lambda texts: [encoding.encode_to_numpy(t, disallowed_special=()) for t in texts], bytes_of)


@lru_cache(maxsize=2)
def pieces(file: str) -> Vocabulary:
    """A SentencePiece tokenizer from its model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=file)

    def piece(n: int) -> bytes | None:
        if model.is_control(n) or model.is_unknown(n):
            return None
        text = model.id_to_piece(n)
        if model.is_byte(n):
            return bytes.fromhex(_BYTE_PIECE.fullmatch(text)[1])
        return text.replace("▁", " ").encode()

    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), [piece(n) for n in range(model.get_piece_size())])
