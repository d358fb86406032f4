"""The main text of HTML pages by a linear-chain conditional random field.

A page is a chain of text blocks.  Features say which elements and class names
surround a block and how its text looks; the model weighs them and how likely
main text follows main text, and the Viterbi path labels all blocks of a page
together.  The model is trained on labelled pages when a job starts, in a few
seconds, and is a few dozen numbers that travel with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabtrail.llm.html_blocks import TELLING_NAMES, TELLING_TAGS, Block, blocks_of
from cabtrail.llm.html_training import labelled_pages

TRAINING_PAGES = 500
STEPS = 200
RATE = 0.2
PENALTY = 1e-4

FEATURES = (
    "any", *(f"in {t}" for t in TELLING_TAGS), *(f"named {n}" for n in TELLING_NAMES), "1-3 words", "4-9 words", "10-24 words", "25 words or more",
    "some links", "half links", "all links", "sentence end", "copyright", "first", "last",
)
_PLACE = {name: k for k, name in enumerate(FEATURES)}


def features_of(blocks: list[Block]) -> np.ndarray:
    """One row of 0 and 1 per block."""
    rows = np.zeros((len(blocks), len(FEATURES)))
    for row, block in zip(rows, blocks):
        words = block.text.count(" ") + 1
        links = block.linked / len(block.text)
        found = ["any", *(f"in {t}" for t in block.tags), *(f"named {kind}" for kind in block.names)]
        found.append("1-3 words" if words < 4 else "4-9 words" if words < 10 else "10-24 words" if words < 25 else "25 words or more")
        if links > 0:
            found.append("all links" if links > 0.9 else "half links" if links > 0.4 else "some links")
        if block.text[-1] in ".!?…:;\"'”»)":
            found.append("sentence end")
        if "©" in block.text:
            found.append("copyright")
        row[[_PLACE[name] for name in found]] = 1
    if len(blocks):
        rows[0, _PLACE["first"]] = rows[-1, _PLACE["last"]] = 1
    return rows


@dataclass(frozen=True)
class ChainModel:
    """``weights`` speak for main text; ``steps[a, b]`` for label b after a."""

    weights: np.ndarray
    steps: np.ndarray

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a page's blocks (Viterbi)."""
        best, back = np.zeros(2), []
        for score in features @ self.weights:
            through = best[:, None] + self.steps
            back.append(through.argmax(axis=0))
            best = through.max(axis=0) + (0, score)
        path = [int(best.argmax())]
        for choice in reversed(back[1:]):
            path.append(int(choice[path[-1]]))
        return np.array(path[::-1][: len(features)], dtype=bool)


def train(pages: Iterable[tuple[np.ndarray, np.ndarray]]) -> ChainModel:
    """Maximum-likelihood weights for ``(features, labels)`` of whole pages."""
    pages = [p for p in pages if len(p[1])]
    longest = max(len(labels) for _, labels in pages)
    x = np.zeros((len(pages), longest, len(FEATURES)))
    y, real = np.zeros((2, len(pages), longest), dtype=int)
    for k, (features, labels) in enumerate(pages):
        x[k, : len(labels)], y[k, : len(labels)], real[k, : len(labels)] = features, labels, 1
    blocks = real.sum()
    pairs = real[:, 1:].astype(float)
    seen_steps = np.array([[(pairs * (y[:, :-1] == a) * (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])

    weights, steps = np.zeros(len(FEATURES)), np.zeros((2, 2))
    momentum = [np.zeros_like(weights), np.zeros_like(steps), np.zeros_like(weights), np.zeros_like(steps)]
    for step in range(1, STEPS + 1):
        score = np.stack([np.zeros(real.shape), x @ weights], axis=2)
        # real blocks lie at the front, so padding after them only needs to carry the sums on
        forward, backward = np.zeros((2, *score.shape))
        forward[:, 0] = score[:, 0]
        for t in range(1, longest):
            onward = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1) + score[:, t]
            forward[:, t] = np.where(real[:, t, None], onward, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(steps + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], onward, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        main = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * real
        both = np.exp(
            forward[:, :-1, :, None] + steps + (score[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]
        ) * pairs[:, :, None, None]
        slopes = (
            (y * real - main).ravel() @ x.reshape(-1, len(FEATURES)) / blocks - PENALTY * weights,
            (seen_steps - both.sum(axis=(0, 1))) / blocks - PENALTY * steps,
        )
        for k, (values, slope) in enumerate(zip((weights, steps), slopes)):  # Adam
            momentum[k] = 0.9 * momentum[k] + 0.1 * slope
            momentum[k + 2] = 0.99 * momentum[k + 2] + 0.01 * slope**2
            values += RATE * momentum[k] / (1 - 0.9**step) / (np.sqrt(momentum[k + 2] / (1 - 0.99**step)) + 1e-8)
    return ChainModel(weights, steps)


@lru_cache(maxsize=1)
def default_model() -> ChainModel:
    """The model trained on the library's own labelled pages."""
    parsed = ((blocks_of(html), main) for html, main in labelled_pages(TRAINING_PAGES))
    return train((features_of(blocks), np.array([b.text in main for b in blocks])) for blocks, main in parsed)


def main_text_of(html: str | None, model: ChainModel) -> str:
    blocks = blocks_of(html)
    return "\n".join(b.text for b, main in zip(blocks, model.labels(features_of(blocks))) if main)


def main_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)``, one row per row of ``pages``.

    ``text`` joins the main-text blocks by line breaks; it is empty for pages
    without any and for NULL ``html``.  An empty table gives no rows.
    """
    model = model or default_model()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text_of(html.as_py(), model) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(rows, "page_id long, url string, text string, n_chars long")
