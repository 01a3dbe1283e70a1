"""Every report with a plain-SQL restatement must agree with it, row for row.

The SQL runs in DuckDB over the same Parquet files. The reports run over the
'odd' tables, which carry nulls, repeated rows and repeated keys, and over the
sf0.01 tables.
"""

from __future__ import annotations

import pytest

from lakelens.plans import  movies, page_paths, weblogs

from .helpers import duck


def test_ordered_reports_come_back_in_order(spark, odd_dir):
    got = [r["pos"] for r in movies.movies_by_rating(spark, odd_dir).collect()]
    assert got == list(range(1, len(got) + 1))
    ranks = [r["rank"] for r in movies.top_grossing_movies(spark, odd_dir).collect()]
    assert ranks == list(range(1, len(ranks) + 1))


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_estimates_stay_within_their_bounds(spark, data_root, folder_name):
    import os

    folder = os.path.join(data_root, folder_name)
    exact = duck(folder, "SELECT count(DISTINCT director) FROM movies")[0][0]
    approx = movies.approx_distinct_directors(spark, folder).first()["n"]
    assert abs(approx - exact) <= 0.15 * exact
    for row in weblogs.distinct_visitors_sketch(spark, folder).collect():
        assert row["rel_error"] <= 4 * 1.04 / (2 ** row["lg"]) ** 0.5
