"""Packing texts into batches of nearly equal length.

Sequences in a batch are padded to one length.  ``length_buckets`` chooses the
few lengths to pad to so that the padding over the whole corpus is the least
possible: dynamic programming over the histogram of all sequence lengths.  A
bucket's sequences then fill batches of a fixed token budget.

Lengths are byte tokens, as byte-level models read them: one per UTF-8 byte
and one end mark.  Texts beyond the context length go on in further
sequences, so no token is dropped.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.positions import numbered

CONTEXT_TOKENS = 8192
BUCKETS = 12
BATCH_TOKENS = 131_072


def length_buckets(histogram: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """The at most ``buckets`` padded lengths with the least total padding.

    ``histogram`` counts sequences by length.  The time grows with the square
    of the number of different lengths, of which the context length is the bound.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if len(lengths) == 0:
        return []
    counts = np.cumsum([0] + [histogram[n] for n in lengths])
    # best[j]: least padded tokens of the first j lengths; a bucket over lengths i..j-1 pads to lengths[j-1]
    best = np.concatenate([[0.0], np.full(len(lengths), np.inf)])
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        least, cut = np.full(len(lengths) + 1, 0.0), np.zeros(len(lengths), dtype=np.int64)
        for j, length in enumerate(lengths.tolist()):
            cost = best[: j + 1] + length * (counts[j + 1] - counts[: j + 1]).astype(float)
            cut[j] = cost.argmin()
            least[j + 1] = cost[cut[j]]
        cuts.append(cut)
        best = least
    chosen, end = [], len(lengths)
    for cut in reversed(cuts):
        if end == 0:
            break
        chosen.append(int(lengths[end - 1]))
        end = int(cut[end - 1])
    return sorted(chosen)


def pack(
    documents: DataFrame,
    context: int = CONTEXT_TOKENS,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    with_content: bool = False,
) -> DataFrame:
    """``(doc_id, part, first_token, n_tokens, padded_tokens, batch, slot)``:
    where every sequence of every document goes.

    ``part`` numbers a document's sequences and ``first_token`` is where the
    part starts in the document.  ``batch`` counts from 0 within the sequences
    padded to ``padded_tokens``, and ``slot`` from 0 within the batch; only the
    last batch of a bucket may be short.  NULL and empty texts have the end
    mark alone.  Rows with a NULL or repeated ``doc_id`` are packed like any
    others.  An empty table gives no rows.

    ``documents`` is read three times and must give the same rows every time.

    ``with_content`` adds ``content``, the UTF-8 bytes of every sequence without
    the end mark.  A sequence may start or end inside a character.
    """
    if not 1 <= context <= batch_tokens:
        raise ValueError("a sequence of context length must fit into a batch")
    tokens = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    numbers = F.sequence(F.lit(0), ((F.col("tokens") - 1) / context).cast("int"))
    content = ["content"] if with_content else []
    if with_content:
        piece = lambda data, n: F.struct(n.alias("part"), F.substring(data, n * context + 1, F.lit(context)).alias("content"))
        # the array around the text has its bytes read once and not once per sequence
        whole = F.array(F.coalesce("text", F.lit("")).cast("binary"))
        pieces = F.flatten(F.transform(whole, lambda data: F.transform(numbers, lambda n: piece(data, n))))
        parts = documents.select("doc_id", "text", tokens.alias("tokens")).select("doc_id", "tokens", F.inline(pieces))
    else:
        parts = documents.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens", F.explode(numbers).alias("part"))
    parts = parts.withColumn("first_token", F.col("part").cast("long") * context).select(
        "doc_id",
        "part",
        "first_token",
        F.least(F.lit(context), F.col("tokens") - F.col("first_token")).cast("int").alias("n_tokens"),
        *content,
    )
    histogram = {r["n_tokens"]: r["count"] for r in parts.groupBy("n_tokens").count().collect()}
    lengths = length_buckets(histogram, buckets)
    padded = reduce(
        lambda rest, length: F.when(F.col("n_tokens") <= length, F.lit(length)).otherwise(rest),
        reversed(lengths),
        F.lit(context),
    )
    per_batch = F.floor(F.lit(batch_tokens) / F.col("padded_tokens"))
    return numbered(parts.withColumn("padded_tokens", padded.cast("int")), "padded_tokens", ["doc_id", "part", "n_tokens"], "_row").select(
        "doc_id",
        "part",
        "first_token",
        "n_tokens",
        "padded_tokens",
        F.floor(F.col("_row") / per_batch).alias("batch"),
        (F.col("_row") % per_batch).cast("int").alias("slot"),
        *content,
    )
