"""Ranked search against scores of all pairs, with signatures that never rule out too much."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from lakelens.llm import ranked_search
from lakelens.llm.ranked_search import benchmark_matches_job, index_documents, search_documents

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def terms_of(text):
    return [x.lower() if x.isascii() else bytes(c + 32 if 65 <= c <= 90 else c for c in x) for x in TERM.findall((text or "").encode())]


def best_matches(docs, query, best=20):
    """Score every document for a query, term by term."""
    bags = [(doc, collections.Counter(terms_of(text))) for doc, text in docs]
    bags = [(doc, bag) for doc, bag in bags if bag]
    total, held = sum(sum(bag.values()) for _, bag in bags), collections.Counter(x for _, bag in bags for x in bag)
    scored = []
    for doc, bag in bags:
        norm = 100 - 25 + 25 * sum(bag.values()) * len(bags) // total
        score = 0
        for term in terms_of(query):
            weight = math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[term] + 1)))
            score += weight * (10**9 * bag[term] // (1000 * bag[term] + 12 * norm))
        if score:
            scored.append((-score, doc))
    return [(i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scored)[:best])]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"W{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]
    prose = lambda n: " ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(300)], k=n))
    # Made-up texts: equal scores, one very long text, no terms, null.
    return [*(prose(draw.randint(1, 200)) for _ in range(300)), "w7 w8", "W7, w8!", "w8-w7", prose(60_000), None, "", "?!"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, i, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, score string").repartition(3)


def found(matches):
    out = collections.defaultdict(list)
    for row in matches.collect():
        out[row.query].append((row["rank"], row.id, row.score))
    return {k: sorted(v) for k, v in out.items()}


def test_matches_equal_scores_of_all_pairs(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_TEXTS", 5)  # several passes
    asked = ["w7 w8", "w1 w1 w2 W3", texts[3], texts[200], "nowhere", "", None, "W0É w0é " * 3, texts[303][:3000]]
    queries = spark.createDataFrame([(f"q{i}", x, 1) for i, x in enumerate(asked)] + [("q0", "w7 w8", 1)], "item_id string, text string, rank int")
    got = found(search_documents(index_documents(docs), queries))
    for i, text in enumerate(asked):
        assert got.get(f"q{i}", []) == best_matches(list(enumerate(texts)), text), text


def test_signatures_never_stay_below_a_score(texts):
    from lakelens.llm.words import word_spans

    bags = [np.unique(word_spans(np.frombuffer(x.encode(), dtype=np.uint8))[2], return_counts=True) for x in texts[:300]]
    terms = np.unique(np.concatenate([x[0] for x in bags]))
    width, bits = ranked_search.sign_documents([x[0] for x in bags], [x[1] for x in bags])
    lengths, norms = np.array([x[1].sum() for x in bags]), np.full(300, 100)
    weights = np.random.default_rng(1).integers(0, 9000, (4, len(terms)))
    highest = ranked_search.highest_scores(width, bits, lengths, norms, terms, weights.astype(np.float32))
    for doc, (held, times) in enumerate(bags):
        true = weights[:, np.searchsorted(terms, held)] @ (10**9 * times // (1000 * times + 1200))
        assert (highest[:, doc] >= true).all()


def test_empty_tables_and_the_report(spark, scratch_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    query = spark.createDataFrame([("a", "w1")], "item_id string, text string")
    assert search_documents(index_documents(empty), query).count() == 0
    docs = spark.createDataFrame([(4, "w1 w2"), (3, "w1 w2"), (2, "w3")], "doc_id long, text string")
    assert search_documents(index_documents(docs), query.limit(0)).count() == 0
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    query.write.parquet(f"{scratch_dir}/benchmark.parquet")
    want = best_matches([(4, "w1 w2"), (3, "w1 w2"), (2, "w3")], "w1")
    assert sorted(tuple(x) for x in benchmark_matches_job(spark, scratch_dir).collect()) == [("a", *x) for x in want]
