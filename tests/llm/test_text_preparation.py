"""Operators on small made-up tables with odd rows, against brute force and round trips."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from lakelens.llm import contamination, language, near_copies, packing, page_text, shuffle_shards, url_lists, warc_archive

SCHEMA = "doc_id long, text string, lang string, key long"


@pytest.fixture(scope="module")
def texts():
    """Invented words; copies, near-copies, a shared passage, and odd rows."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghé", k=draw.randint(2, 9))) for _ in range(4000)]
    base = [" ".join(draw.choices(words, k=150)) for _ in range(12)]
    shared = " ".join(draw.choices(words, k=90))
    near = base[0].split()
    near[70] = "changed"
    odd = [None, "", "", " ", "!?", "Ab", "7 8 9", "é" * 900, "x y " * 400]
    return [*base, base[1], base[1], " ".join(near), base[2] + "\n" + shared, shared + "\n" + base[3][:300], *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 else "aa", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], "bb", 1)], SCHEMA)


def test_repeated_passages_of_short_words_are_cut(spark):
    """A made-up passage of 51 short words, in other case and punctuation the second time, and one of 49 words."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefgh", k=3))
    own, shared, short = ([word() for _ in range(n)] for n in (400, 51, 49))
    rows = [
        (1, " ".join([*own[:100], *shared, *own[100:200]])),
        (2, " ".join(own[200:300]) + "\n" + ", ".join(shared).upper() + "."),
        (3, " ".join(shared) + "."),
        (4, " ".join([*own[300:350], *short])),
        (5, " ".join([*short, *own[350:]])),
        (6, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.remove_repeats(spark, docs, "").collect()}
    assert found == {1: " ".join(own[:100]) + "  " + " ".join(own[100:200]), 2: " ".join(own[200:300]) + "\n.", **dict(rows[3:])}


def test_contamination_matches_brute_force(spark, docs, texts):
    items = [(1, texts[2][40:400]), (2, "Ab"), (3, None), (4, "?"), (5, texts[2][200:500].upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda x: x[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for item, text in items:
        own = split(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[i : i + size])].add(str(item))
    want = []
    for r in docs.collect():
        own, hit, found = split(r.text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(own[i : i + size])]
        want.append((r.doc_id, len(own), len(hit), sorted(found)))
    for block in (1, contamination.BLOCK_WORDS):  # one item at a time, and all at once
        got = contamination.mark_contamination(docs, benchmark, ["doc_id"], block_words=block).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_near_copies_join_and_one_stays(docs, texts):
    groups = {(r.id, r.raw): r.label for r in near_copies.group_near_copies(docs).collect()}
    of = {doc: label for (doc, _), label in groups.items()}
    assert of[1] == of[12] == of[13] and of[0] == of[14]
    assert len({of[i] for i in range(12)}) == 12
    assert of[18] == of[19] and of[20] != of[21] and of[17] is None
    kept = sorted(r.doc_id if r.doc_id is not None else -1 for r in near_copies.drop_near_copies(docs).collect())
    assert {12, 13, 19}.isdisjoint(kept) and len({0, 14} & set(kept)) == 1 and 17 in kept and len(kept) == len(set(kept))


def test_signatures_estimate_weighted_likeness():
    rng = np.random.default_rng(3)
    runs = rng.integers(1, 2**63, 400).astype(np.uint64)
    one, other = rng.integers(1, 9, 400), rng.integers(1, 9, 400)
    a, b = near_copies.bag_signatures([runs, runs], [one, other], 4000)
    assert abs((a == b).mean() - np.minimum(one, other).sum() / np.maximum(one, other).sum()) < 0.04


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, filled = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs, path, capacity=256, with_ids=True).collect():
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        pieces[r.doc_id].append((r.start, r.ids))
        filled[r.sequence_id].append((r.offset, r.length))
    for r in docs.where("doc_id is not null and doc_id != 3").collect():
        got = [i for _, ids in sorted(pieces[r.doc_id]) for i in ids]
        assert got == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
    for places in filled.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_shards_are_even_and_repeatable(docs):
    placed = shuffle_shards.assign_shards(docs, ["doc_id", "text"], 4)
    slots = collections.defaultdict(list)
    for r in placed.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(map(str, placed.collect())) == sorted(map(str, shuffle_shards.assign_shards(docs, ["doc_id", "text"], 4).collect()))
    for size in (1, 2, 5, 64, 1000):
        assert sorted(shuffle_shards.scramble(np.arange(size), size)) == list(range(size))


def test_languages_are_told_apart(spark):
    draw = random.Random(2)
    vocabulary = {"aa": ["the", "thing", "ander", "with"], "bb": ["uñez", "ción", "llos", "que"]}  # invented languages
    rows = [(i, " ".join(draw.choices(vocabulary[x], k=30)), x, i) for i, x in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (500, None, "aa", 0), (501, "12 !", "bb", 0), (502, "", None, 0)], SCHEMA)
    field = language.fit_language_field(docs.where("doc_id < 80"))
    found = {r.doc_id: r for r in language.label_languages(docs, field).collect()}
    assert all(found[i].lang_pred == x for i, _, x, _ in rows[80:])
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (500, 501, 502))
    assert language.keep_known_languages(docs).count() == 120


def test_texts_of_many_languages_are_kept(spark):
    draw = random.Random(5)
    vocabulary = {x: ["".join(draw.choices(letters, k=5)) for _ in range(8)] for x, letters in zip("abcde", ("abcd", "efgh", "ijkl", "mnop", "qrst"), strict=True)}  # invented languages
    rows = [(i, " ".join(draw.choices(vocabulary[x], k=40)), x, i) for i, x in enumerate("abcde" * 30)]
    mixed = " ".join(" ".join(draw.choices(x, k=40)) for x in vocabulary.values())
    docs = spark.createDataFrame([*rows, (900, mixed, None, 0), (901, "12 !", None, 0)], SCHEMA)
    kept = {r.doc_id for r in language.keep_known_languages(docs).collect()}
    assert kept == {*range(150), 900}


def test_url_verdicts_follow_the_list_of_the_day(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    changes = [("bad.example", "block", day(10)), ("bad.example", None, day(200)), ("www.bad.example/ok", "allow", day(20)), (None, "block", day(1))]
    urls = [("http://www.bad.example/ok/1", 5), ("http://www.bad.example/ok/1", 15), ("http://www.bad.example/ok/1", 25), ("http://WWW.bad.example:80/x?y", 150), ("http://bad.example", 250), (None, 20), ("bad.example", 20)]
    captures = spark.createDataFrame([(i, u, day(n)) for i, (u, n) in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    listed = spark.createDataFrame(changes, "pattern string, verdict string, changed_at timestamp")
    found = url_lists.judge_captures(captures, listed)
    assert [r.blocked for r in found.orderBy("page_id").collect()] == [False, True, False, True, False, False, False]
    assert url_lists.judge_captures(captures, listed.limit(0)).where("blocked").count() == 0


def test_archives_round_trip_in_history_order(spark):
    long, when = "<p>" + "é" * 800, dt.datetime(2024, 5, 1)
    rows = [(i, f"http://h{i % 3}.example/{i}", x, when - dt.timedelta(days=i)) for i, x in enumerate([long, long, "a\r\n\r\nb", "a\r\n\r\nb", None, "", long])]
    captures = spark.createDataFrame([*rows, (7, None, "x", None)], "page_id long, url string, html string, fetched_at timestamp").repartition(3)
    found = warc_archive.archive_round_trip(captures).collect()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        0: (1603, "revisit", 6), 1: (1603, "revisit", 6), 6: (1603, "response", None), 2: (6, "response", None), 3: (6, "response", None), 4: (0, "response", None), 5: (0, "response", None), 7: (1, "response", None),
    }
    order = [(r.url_key, r.captured_at) for r in found]
    assert order == sorted(order)
    runs = [iter(sorted(random.Random(i).choices(range(50), k=i * 3))) for i in range(7)]
    merged = list(warc_archive.LoserTree(runs, lambda x: x))
    assert merged == sorted(merged) and len(merged) == 63


def test_pages_lose_menus_and_site_template(spark):
    page = "<nav>menu</nav><div class='top'>Our site</div><h1>T &amp; {0}</h1><p>text  {0}<br>more<div id=comments>c</div><footer>f"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(5)] + [(9, None, None), (10, "http://b.example", page.format(1))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages, ["page_id"]).collect()}
    assert found[3] == "T & 3\n\ntext 3 more" and found[9] == "" and found[10].startswith("Our site")


def test_copies_of_a_page_are_not_taken_for_template(spark):
    page = "<div>Our site</div><p>text {0}<p>more {0}"
    rows = [(i, f"http://a.example/{i}", page.format(max(i, 8))) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages, ["page_id"]).collect()}
    assert found == {i: "text {0}\n\nmore {0}".format(max(i, 8)) for i in range(12)}


def test_template_on_some_pages_is_found_across_groups(spark, monkeypatch):
    monkeypatch.setattr(page_text, "GROUP_PAGES", 10)
    page = "<div>Our site</div>{1}<p>text {0}{2}"
    rows = [(i, f"http://a.example/{i}", page.format(i, "<div><p>Offer</div>" * (i % 5 < 3), "<p>rare" * (i % 5 < 2))) for i in range(60)]
    pages = spark.createDataFrame([*rows, (60, "http://a.example/odd", "<p>odd")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages, ["page_id"]).collect()}
    assert found == {i: f"text {i}" + "\n\nrare" * (i % 5 < 2) for i in range(60)} | {60: "odd"}


def test_near_copies_match_brute_force_in_a_crowded_group(spark, monkeypatch):
    """Made-up variants of one text around the threshold, in tiles of a few texts."""
    monkeypatch.setattr(near_copies, "TILE_TEXTS", 20)
    draw = random.Random(9)
    base = [f"w{draw.randrange(5000)}" for _ in range(120)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in draw.choices(range(0, 120, 8), k=draw.randint(2, 6)):
            words[at] = f"v{draw.randrange(3)}"
        texts.append(" ".join(words))
    texts = list(dict.fromkeys(texts))

    def bag(text):
        words = text.split()
        return collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    bags, group = [bag(t) for t in texts], list(range(len(texts)))
    for i, one in enumerate(bags):
        for j, other in enumerate(bags[:i]):
            if group[i] != group[j] and (one & other).total() >= 0.8 * (one | other).total():
                group = [group[j] if g == group[i] else g for g in group]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: r.label for r in near_copies.group_near_copies(table).collect()}
    as_sets = lambda labels: {frozenset(i for i, x in enumerate(labels) if x == label) for label in labels}
    assert len(set(group)) > 3
    assert as_sets([found[i] for i in range(len(texts))]) == as_sets(group)
