"""Pages and texts that broke extraction, packing or the benchmark stage, or lost parts in them."""

from __future__ import annotations

import os
import random
import sys

import pytest

from lakelens.llm.contamination import drop_contaminated
from lakelens.llm.packing import byte_level_encoder
from lakelens.llm.page_text import blocks, extract_text, parse_page, shape


def text(html):
    return list(blocks(parse_page(html)))


# Made-up pages.
@pytest.mark.parametrize(
    ("html", "want"),
    [
        ("<p>a <span class=share><span>x</span>y</span> b</p><p>c</p>", ["a b", "c"]),
        ("<p>a <span class=share>x</p><p>b</p>", ["a", "b"]),
        ('<article class="post has-comments"><p>k</p></article>', ["k"]),
        ('<div class="content has-sidebar">k<div class="sidebar">s</div></div>', ["k"]),
        ("<p>area <math><mi>r</mi><mo>²</mo></math> grows</p>", ["area r² grows"]),
        ("<div>" * 100_000 + "deep" + "</div>" * 100_000 + "<p>after", ["deep", "after"]),
        ("<h1>" * 50_000 + "deep", ["deep"]),
        ("</section><div>" * 50_000 + "deep", ["deep"]),
    ],
)
def test_article_text_stays_whole(html, want):
    assert text(html) == want
    assert len(repr(shape(parse_page(html)))) < 50 * sys.getrecursionlimit()


def test_headings_that_articles_share_stay(spark):
    page = lambda i: f"<div><p>Menu of the site</p></div><div><h2>Summary</h2><p>story {i}</p><h2>Sources</h2><p>source {i}</p></div>"
    pages = spark.createDataFrame([(i, "http://a.example/x", page(i)) for i in range(6)], "page_id int, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages, ["page_id"]).collect()}
    assert got == {i: f"Summary\n\nstory {i}\n\nSources\n\nsource {i}" for i in range(6)}


def test_long_runs_get_the_same_ids():
    import tokenizers

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    encode, whole = byte_level_encoder(vocabulary), tokenizers.Tokenizer.from_str(vocabulary)
    mixed = "".join(random.Random(1).choices(" \t\r\n", k=1_000_000))
    for x in (" " * 1_000_000, " " * 1_000_000 + "x", mixed, "\n" * 400_000, "a" * 200_000, ""):
        assert encode(x).tolist() == whole.encode(x, add_special_tokens=False).ids


def test_benchmark_stage_with_clashing_columns_and_short_items(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, "yes it is", 1, ["a"], 5), (2, f"so {passage} end", 1, None, 5), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, items array<string>, n_hit int")
    items = spark.createDataFrame([("x", "Yes"), ("y", passage)], "item_id string, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
