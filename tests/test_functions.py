"""Column expressions on hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakelens.functions import dates, geo, text


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_split_on_spaces_drops_only_trailing_empties(spark):
    df = _one_col(spark, ["a  b ", "", "   ", None, " x"])
    got = [r[0] for r in df.select(text.split_on_spaces("v")).collect()]
    assert got == [["a", "", "b"], [""], [], None, ["", "x"]]


def test_split_keep_empty_on_spaces_and_commas(spark):
    df = _one_col(spark, ["A, B", "", "Love, Actually"])
    got = [r[0] for r in df.select(text.split_keep_empty("v")).collect()]
    assert got == [["A", "", "B"], [""], ["Love", "", "Actually"]]


@pytest.mark.parametrize(
    "raw,want",
    [
        ("21-Jan-24", dt.date(1924, 1, 21)),
        ("21-Jan-23", dt.date(2023, 1, 21)),
        ("7-Dec-99", dt.date(1999, 12, 7)),
        ("3-4-05", dt.date(2005, 4, 3)),
        ("1-Jan-2005", dt.date(2005, 1, 1)),
        ("29-Feb-2001", None),
        ("45-Jan-99", None),
        ("1-Dez-99", None),
        ("1-13-99", None),
        ("TBD", None),
        ("2001-02-03", None),
        ("1-jan-99", None),
        (None, None),
    ],
)
def test_clean_day_month_year(spark, raw, want):
    df = _one_col(spark, [raw])
    assert df.select(dates.clean_day_month_year("v")).first()[0] == want
    name = dates.register_clean_release_date(spark, "clean_release_date_test")
    df.createOrReplaceTempView("release_probe")
    assert spark.sql(f"SELECT {name}(v) FROM release_probe").first()[0] == want


def test_pivot_is_a_parameter(spark):
    df = _one_col(spark, ["1-Jan-30"])
    assert df.select(dates.clean_day_month_year("v", 31)).first()[0] == dt.date(2030, 1, 1)
    name = dates.register_clean_release_date(spark, "clean_release_date_pivot")
    df.createOrReplaceTempView("pivot_probe")
    assert spark.sql(f"SELECT {name}(v, 31) FROM pivot_probe").first()[0] == dt.date(2030, 1, 1)


@pytest.mark.parametrize(
    "raw,want",
    [
        ("Jan 1 2000", dt.date(2000, 1, 1)),
        ("Jun 17 2007", dt.date(2007, 6, 17)),
        ("Jun  7 2007", None),
        ("2007-06-07", None),
        ("Feb 30 2004", None),
        (None, None),
    ],
)
def test_parse_quote_date(spark, raw, want):
    assert _one_col(spark, [raw]).select(dates.parse_quote_date("v")).first()[0] == want


@pytest.mark.parametrize(
    "raw,want",
    [
        ("[01/Jan/2024:00:19:21 +0000]", dt.datetime(2024, 1, 1, 0, 19, 21)),
        ("[01/Jan/2024:00:19:21 -0500]", dt.datetime(2024, 1, 1, 0, 19, 21)),
        ("[01/Jan/2024:00:19:21]", None),
        ("[31/Feb/2024:00:19:21 +0000]", None),
        ("[01/jan/2024:00:19:21 +0000]", None),
    ],
)
def test_log_wall_clock_ignores_zone(spark, raw, want):
    got = _one_col(spark, [raw]).select(dates.log_wall_clock("v")).first()[0]
    assert (got.replace(tzinfo=None) if got else got) == want


def test_great_circle_distance_units_and_edges(spark):
    df = spark.createDataFrame(
        [(40.75, -73.99, 40.75, -73.99), (40.0, -74.0, 41.0, -74.0), (0.0, 0.0, 0.0, 0.0)],
        "la1 double, lo1 double, la2 double, lo2 double",
    )
    km = [r[0] for r in df.select(geo.great_circle_distance("la1", "lo1", "la2", "lo2", "K")).collect()]
    mi = [r[0] for r in df.select(geo.great_circle_distance("la1", "lo1", "la2", "lo2", "M")).collect()]
    nm = [r[0] for r in df.select(geo.great_circle_distance("la1", "lo1", "la2", "lo2", "N")).collect()]
    assert km[0] == 0.0 and km[2] == 0.0
    # One degree of latitude: 60 x 1.1515 statute miles.
    assert abs(mi[1] - 69.09) < 1e-9
    assert abs(km[1] - 69.09 * 1.609344) < 1e-9
    assert abs(nm[1] - 69.09 * 0.8684) < 1e-9


def test_keyword_matching_is_literal_and_case_rules_hold(spark):
    df = _one_col(spark, ["a+b sprint", "kemura x", "Kemura y", "brenner-kraus z", None])
    words = ["A+B", "Kemura", "Brenner-Kraus"]
    hits = [r[0] for r in df.select(text.keyword_hit("v", words)).collect()]
    assert hits == ["a+b", "kemura", "", "brenner-kraus", None]
    contains = [r[0] for r in df.select(text.contains_any("v", words)).collect()]
    assert contains == [True, True, False, True, None]
    assert text.keyword_alternation([]) is None
    assert df.select(text.contains_any("v", [])).distinct().collect()[0][0] is False


def test_replacement_text_is_literal(spark):
    df = _one_col(spark, ["kemura ishiro kemura"])
    got = df.select(text.replace_matches("v", "kemura|ishiro", "$1 \\x")).first()[0]
    assert got == "$1 \\x $1 \\x $1 \\x"


def test_upper_uses_unicode_rules(spark):
    got = _one_col(spark, ["straße é 1-a"]).select(text.upper_text("v")).first()[0]
    assert got == "STRASSE É 1-A"


def test_age_in_years_is_fractional(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2025, 1, 1),)], "d date")
    got = [r[0] for r in df.select(dates.age_in_years(F.col("d"), F.lit(dt.date(2024, 1, 1)))).collect()]
    assert got == [1.0, -366 / 365]


def test_log_time_with_offset_applied(spark):
    df = _one_col(spark, ["[01/Jan/2024:00:19:21 -0500]", "[01/Jan/2024:00:19:21 +0000]", "[01/Jan/2024:00:19:21 UTC]"])
    got = [r[0] for r in df.select(dates.log_wall_clock("v", apply_offset=True)).collect()]
    assert got[0].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 5, 19, 21)
    assert got[1].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 19, 21)
    assert got[2] is None
