"""Runs of words: against a search of all periods, and on odd rows."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakelens.llm.word_cycles import find_runs, run_report, word_runs


def all_runs(words, least=6, turns=4):
    """Every run, by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if length >= max(least, turns * period) and (start, length) not in [x[:2] for x in found]:
                found.append((start, length, period))
            at += 1
    return sorted(found)


def without_repetitions(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(x for i, x in enumerate(words) if i not in dropped)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 9)), max_size=6), st.sampled_from([2, 4]))
def test_runs_match_a_search_of_all_periods(parts, turns):
    words = [x for part, times in parts for x in part * times]
    codes = np.array([*words, 9])
    assert [tuple(x) for x in word_runs(codes, 6, turns).tolist()] == all_runs(words, 6, turns)


def test_odd_rows_and_report(spark):
    long = " ".join(["x", "y", "z"] * 100_000)
    # Made-up texts: null, no words, ties of length and start, repeated rows, case, all kinds of white space.
    texts = {
        1: None, 2: "", 3: " \t\n\v\f\r ", 4: "a " * 5, 5: "a " * 6, 6: "b b b b b b c a a a a a a", 7: "A a " * 4 + "A",
        8: "é é\té é\né é é é é é  é é", 9: long, 10: "one two three",
    }
    rows = [(k, v, "clash", 1) for k, v in texts.items()] + [(10, "one two three", "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, id int")
    found = {r.id: r for r in find_runs(docs).collect()}
    report = [r.asDict() for r in run_report(docs).collect()]
    assert len(report) == len(rows)
    for row in report:
        words = (texts[row["doc_id"]] or "").encode().split()
        words = [x.decode() for x in words]
        runs = [(0, 300_000, 3)] if row["doc_id"] == 9 else all_runs(words)
        rest = without_repetitions(words, runs)
        assert [tuple(x) for x in found[row["doc_id"]].runs] == runs
        assert found[row["doc_id"]].collapsed == rest
        start, length, period = min(runs, key=lambda x: (-x[1], x[0], x[2])) if runs else (None, None, None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert row == {
            "doc_id": row["doc_id"], "n_runs": len(runs), "start": start, "length": length, "period": period,
            "exponent_milli": 1000 * length // period if runs else None,
            "runs_sha256": hashlib.sha256(lines.encode()).hexdigest(),
            "collapsed_sha256": hashlib.sha256(rest.encode()).hexdigest(),
        }


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert run_report(docs).count() == 0
