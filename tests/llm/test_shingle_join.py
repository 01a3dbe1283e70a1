"""Links by shared word runs, against all pairs; crowds, odd rows and filters included."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakelens.llm import shingle_join
from lakelens.llm.shingle_join import link_similar_texts, linked_documents_job, rare_prefix


def runs_of(text):
    words = [x.lower() for x in (text or "").encode().split()]
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(rows, percent=85):
    """Smallest id of each text's group, with every pair compared."""
    sets, root = [(i, runs_of(text)) for i, text in rows], {i: i for i, _ in rows}
    for n, (a, x) in enumerate(sets):
        for b, y in sets[:n]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(x), root[i]) for i, x in sets}


@pytest.fixture(scope="module")
def rows():
    """Made-up prose: groups around the threshold, a passage in most texts, copies, and odd rows."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefghé", k=4))
    common, texts = " ".join(word() for _ in range(30)), []
    for changes, copies in ((1, 40), (2, 30), (3, 30), (9, 20)):
        base = [word() for _ in range(110)]
        for _ in range(copies):
            new = list(base)
            for at in draw.sample(range(110), changes):
                new[at] = word()
            texts.append(" ".join(new) + " " + common)
    texts += [common, texts[3].upper(), texts[3].replace(" ", "\n\t"), "a b", "A  b", "a", "a b c d", "a b", None, "", " \n", "x y z w " * 5000]
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("few", [32, 4])
def test_groups_match_a_comparison_of_all_pairs(spark, rows, few, monkeypatch, scratch_dir):
    monkeypatch.setattr(shingle_join, "FEW", few)
    monkeypatch.setattr(shingle_join, "TILE_TEXTS", 16)
    docs = spark.createDataFrame([(i, text, "clash", 0) for i, text in rows], "doc_id long, text string, node string, size int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_documents_job(spark, scratch_dir).collect()}
    assert got == components(rows)


def test_sets_that_overlap_share_a_run_of_their_prefixes():
    draw = np.random.default_rng(2)
    classes = draw.integers(0, 5, 1 << shingle_join.COUNTER_BITS).astype(np.uint64)
    for _ in range(300):
        size = int(draw.integers(1, 60))
        both = draw.integers(0, 2**63, 2 * size).astype(np.uint64)
        lost = int(draw.integers(0, size // 6 + 1))
        x, y = np.unique(both[:size]), np.unique(both[lost : size + lost // 2])
        shared = len(np.intersect1d(x, y))
        if 100 * shared >= 85 * (len(x) + len(y) - shared):
            assert set(rare_prefix(x, classes).tolist()) & set(rare_prefix(y, classes).tolist())


def test_common_runs_stand_out_among_millions_of_others(spark):
    """Three million runs that occur once, and one text of a single run that occurs 40 times."""
    words = "array_join(transform(sequence(id * 100000, id * 100000 + 99999), x -> hex(x)), ' ')"
    texts = spark.range(70).selectExpr(f"IF(id < 30, {words}, 'all rights are reserved') AS text").coalesce(2)
    classes = shingle_join.run_classes(texts)
    common = shingle_join.text_runs(np.frombuffer(b"all rights are reserved", dtype=np.uint8))[0]
    assert classes[int(common) >> (64 - shingle_join.COUNTER_BITS)] == 5
    assert np.mean(classes > 0) < 0.05


def test_counts_never_tell_more_than_the_difference():
    draw = np.random.default_rng(3)
    for _ in range(200):
        both = np.unique(draw.integers(0, 2**63, int(draw.integers(2, 3000))).astype(np.uint64))
        x, y = both[draw.random(len(both)) < 0.9], both[draw.random(len(both)) < draw.random()]
        counts = shingle_join.count_runs(x), shingle_join.count_runs(y)
        assert shingle_join.count_difference(*counts) <= len(np.setxor1d(x, y))


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([("a", "one two three"), ("a", "one two three"), ("b", None)], "doc_id string, text string")
    got = sorted((r.id, r.size, r.label is None) for r in link_similar_texts(docs).collect())
    assert got == [("a", 1, False), ("a", 1, False), ("b", 0, True)]
    assert link_similar_texts(docs.limit(0)).count() == 0
