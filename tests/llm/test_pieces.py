"""Piece ids and token counts against the public SentencePiece library."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from conftest import tables_dir
from sentencepiece import sentencepiece_model_pb2

from cabtrail.llm.piece_model import BPE, UNIGRAM, PieceModel
from cabtrail.llm.token_counts import TokenCounter, token_counts
from cabtrail.llm.transducer import Transducer, decode_texts, encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def model_data(kind):
    """The model file, or its pieces as a unigram model.

    The library adds scores in single precision; small whole numbers keep its
    sums exact, and give many ties.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(MODEL, "rb") as file:
        model.ParseFromString(file.read())
    if kind == UNIGRAM:
        model.trainer_spec.model_type = kind
        for rank, piece in enumerate(model.pieces):
            piece.score = -1.0 - len(piece.piece) - rank % 7
    return model.SerializeToString()


@pytest.mark.parametrize("kind", [BPE, UNIGRAM])
def test_same_as_the_library(kind):
    library = sentencepiece.SentencePieceProcessor(model_proto=model_data(kind))
    model = PieceModel(model_data(kind))
    transducer, counter = Transducer(model), TokenCounter(model)
    rng = random.Random(6)
    texts = ["".join(rng.choices("the an  in  es\n.,éü😀AB1▁\t\0", k=rng.randint(0, 40))) for _ in range(5000)]
    texts += ["", " ", "    ", "x" * 20_000, "word " * 5000, "漢字かな混じり文", "é"]
    for text in texts:
        ids = library.encode(text)
        assert transducer.encode(text) == ids, text[:100]
        assert counter.count(text) == len(ids), text[:100]
        assert transducer.decode(ids) == text.replace("▁", " ")


def test_whole_table_round_trip(spark):
    documents = spark.read.parquet(f"{tables_dir('odd')}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = [(r["doc_id"], r["text"]) for r in documents.collect()]
    encoded = encode_texts(documents, MODEL)
    key = lambda pair: (str(pair[0]), str(pair[1]))
    assert sorted(map(tuple, encoded.collect()), key=key) == sorted(((i, library.encode(t or "")) for i, t in texts), key=key)
    assert sorted(map(tuple, decode_texts(encoded, MODEL).collect()), key=key) == sorted(((i, t or "") for i, t in texts), key=key)
    counts = sorted(map(tuple, token_counts(documents, MODEL).collect()), key=key)
    assert counts == sorted(((i, len(library.encode(t or ""))) for i, t in texts), key=key)
    assert encode_texts(documents.limit(0), MODEL).count() == token_counts(documents.limit(0), MODEL).count() == 0
