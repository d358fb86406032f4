"""Main text of pages: block parsing, held-out accuracy and odd rows."""

from __future__ import annotations

import time
from itertools import product

import numpy as np
import pytest

from cabtrail.llm.html_blocks import blocks_of
from cabtrail.llm.html_training import labelled_pages
from cabtrail.llm.main_text import ChainModel, default_model, features_of, main_text, main_text_of

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- <p>gone</p> -->
<div class="cookie-notice"><p>We use cookies on this page. Do you agree?</p></div>
<article><h1>Tom &amp;  Ann&#39;s day</h1><p><b>First<br>line of the text.<p>Second &lt;b&gt; line
 goes on here, as it should.</p><div class="ad">Buy this now, it is very cheap.</div></article>
<section class="comments"><p>I liked this text a lot.</p></section><footer>&copy; Tom</footer></body></html>"""


def test_article_alone_is_left():
    text = "Tom & Ann's day\nFirst line of the text.\nSecond <b> line goes on here, as it should."
    assert main_text_of(PAGE, default_model()) == text


def test_apostrophes_in_values_without_quotes():
    page = "<article><p title=don't>First paragraph of text.</p><p class = 'a > b'>It's the second one.</p></article>"
    assert main_text_of(page, default_model()) == "First paragraph of text.\nIt's the second one."


@pytest.mark.parametrize(
    "part", ['<a="', "<a ", '<a x=">"', "<!-- ", "<div>x", "<", "<a", 'id="', "</p", "<b><!--x-->"], ids=lambda part: repr(part)
)
def test_broken_pages_take_time_by_their_length(part):
    # pages made up for the test
    for end in ("", ">", "<!--"):
        page, began = part * (1_000_000 // len(part)) + end, time.process_time()
        blocks_of(page)
        assert time.process_time() - began < 10


def test_held_out_pages():
    right = total = 0
    for html, main in labelled_pages(100, seed=99):
        blocks = blocks_of(html)
        labels = default_model().labels(features_of(blocks))
        right += sum((b.text in main) == bool(y) for b, y in zip(blocks, labels))
        total += len(blocks)
    assert right / total > 0.98


def test_viterbi_finds_the_best_of_all_paths():
    rng = np.random.default_rng(0)
    for n in (1, 2, 6):
        features = (rng.random((n, 5)) < 0.5).astype(float)
        model = ChainModel(rng.normal(size=5), rng.normal(size=(2, 2)))
        score = lambda path: features @ model.weights @ np.array(path) + sum(model.steps[a, b] for a, b in zip(path, path[1:]))
        assert model.labels(features).tolist() == list(map(bool, max(product((0, 1), repeat=n), key=score)))


def test_odd_rows(spark):
    broken = "<p>" * 3000 + "One lonely sentence stands here, and it is long enough." + "<div" * 50
    pages = [(1, "u", PAGE, "x"), (2, None, None, None), (3, "u", "", "x"), (4, "u", "no tags < at all & more", "x"), (5, "u", broken, "x"), (5, "u", broken, "x")]
    rows = main_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    assert [r["page_id"] for r in rows] == [1, 2, 3, 4, 5, 5]
    assert [r["text"] for r in rows[1:3]] == ["", ""]
    assert all(r["n_chars"] == len(r["text"]) for r in rows)
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
