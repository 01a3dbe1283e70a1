"""Visits, registers, trips and returns on made-up rows, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakelens.operators.sessions import session_starts
from lakelens.plans import rides, stocks, weblogs

DAY = dt.date(2000, 1, 1)


def plain(rows):
    return sorted(tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in rows)


@pytest.mark.parametrize("block", [86_400, 700])
def test_sessions_match_a_walk_through_time(spark, block):
    draw = random.Random(block)
    moments, base = [], dt.datetime(2024, 1, 1, 23, 0)
    for key in ("a", "b", None):
        now = 0
        for _ in range(150):
            now += draw.choice([0, 1, 30, 599, 600, 601, 4000])
            moments.append((key, now))
    want = set()
    for key in ("a", "b", None):
        start = before = None
        for now in sorted(t for k, t in moments if k == key):
            start = now if before is None or now - before > 600 else start
            want.add((key, now, start))
            before = now
    rows = [(k, base + dt.timedelta(seconds=t)) for k, t in moments] + [("a", None)]
    table = spark.createDataFrame(rows, "key string, t timestamp")
    got = session_starts(table, ["key"], "t", 600, block).collect()
    seconds = lambda t: int((t.replace(tzinfo=None) - base).total_seconds())
    assert len(got) == len(want) and {(r.key, seconds(r.t), seconds(r.session_start)) for r in got} == want


def test_visits_count_reshipped_lines_once(spark):
    line = lambda ip, time, url: f'{ip} - - [05/Jan/2024:{time} +0000] "GET {url} HTTP/1.1" 200 1 "-" "a"'
    # Made-up log lines: a copy, a visit over midnight, no address, no request, a silence of exactly half an hour.
    lines = [
        line("10.0.0.1", "23:50:00", "/a"), line("10.0.0.1", "23:50:00", "/a"), line("10.0.0.1", "23:50:00", "/b"),
        line("10.0.0.1", "23:59:00", "/a"), line("10.0.0.1", "23:59:00", "/a").replace("05/Jan", "06/Jan"),
        line("10.0.0.1", "00:10:00", "/a").replace("05/Jan", "06/Jan"), line("", "10:00:00", "/a"), "junk",
        line("10.0.0.2", "10:00:00", "/a"), line("10.0.0.2", "10:30:00", "/a"), line("10.0.0.2", "11:00:01", "/a"),
        '10.0.0.3 - - [05/Jan/2024:10:00:00 +0000] "-" 200 1 "-" "a"', line("10.0.0.4", "25:00:00", "/a"),
    ]
    at = lambda day, h, m, s=0: dt.datetime(2024, 1, day, h, m, s)
    got = plain(weblogs.visitor_sessions(spark.createDataFrame([(x,) for x in lines], "line string")).collect())
    assert got == [
        ("10.0.0.1", at(5, 23, 50), at(6, 0, 10), 4, 2),
        ("10.0.0.1", at(6, 23, 59), at(6, 23, 59), 1, 1),
        ("10.0.0.2", at(5, 10, 0), at(5, 10, 30), 2, 1),
        ("10.0.0.2", at(5, 11, 0, 1), at(5, 11, 0, 1), 1, 1),
        ("10.0.0.3", at(5, 10, 0), at(5, 10, 0), 1, 1),
    ]


def test_trips_take_first_deliveries_in_any_order(spark):
    start, end = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 7)
    line = lambda ride, tag, driver, stop: f"{ride},{tag},{start},{stop},1.5,2,3,4,2,900,{driver}"
    # Made-up feed: the END first, redeliveries with other drivers, one-sided rides, a ride that ends before it starts.
    feed = [
        (5, line(1, "START", 17, "1970-01-01 00:00:00")), (4, line(1, "END", 18, end)), (9, line(1, "END", 19, start)),
        (6, line(2, "START", 17, "1970-01-01 00:00:00")), (3, line(2, "START", 16, "1970-01-01 00:00:00")),
        (7, line(3, "END", 17, start - dt.timedelta(seconds=5))), (8, "4,END,broken"),
    ]
    events = rides.ride_events(spark.createDataFrame(feed, "msg_id long, line string"))
    got = plain(rides.ride_trips(events).select("ride_id", "complete", "driver_id", "start_time", "trip_seconds", "end_lat").collect())
    assert got == [(1, True, 18, start, 420, 4.0), (2, False, 16, start, None, 4.0), (3, False, 17, start, -5, 4.0)]
    assert rides.ride_trips(events).where("ride_id = 2").first().end_time is None


def test_monthly_returns_match_a_loop(spark):
    draw, rows = random.Random(6), []
    for symbol in ("AAA", "aaa", "B"):
        for _ in range(120):
            day = dt.date(2001, 1, 1) + dt.timedelta(days=draw.randrange(500))
            if day.month not in (3, 4):
                rows.append((symbol, f"{day:%b} {day.day} {day.year}", float(draw.choice([0, 1, 2, 5]))))
    rows += rows[:40] + [("B", "2001-01-05", 9.0), ("B", None, 9.0), ("B", "Jan 1 2001", None), ("B", "Jan 1 2001", float("nan")), ("B", "Jan 1 2001", float("inf"))]
    days = defaultdict(set)
    for symbol, text, price in rows[:-5]:
        days[symbol, dt.datetime.strptime(text, "%b %d %Y").date()].add(price)
    months = defaultdict(dict)
    for (symbol, day), prices in days.items():
        months[symbol, day.replace(day=1)][day] = sum(prices) / len(prices)
    want, last = [], {}
    for (symbol, month), prices in sorted(months.items()):
        close, before = prices[max(prices)], last.get(symbol)
        want.append((symbol, month, close, min(prices.values()), max(prices.values()), close / before - 1 if before else None))
        last[symbol] = close
    got = plain(stocks.monthly_returns(spark.createDataFrame(rows, stocks.QUOTE_SCHEMA)).collect())
    assert [r[:2] for r in got] == [r[:2] for r in want]
    for a, b in zip(got, want, strict=True):
        assert a[2:] == pytest.approx(b[2:])


def test_sketch_of_a_log_without_hosts(spark):
    lines = spark.createDataFrame([("n/access.log", "junk")], "source_file string, line string")
    assert [(r.exact, r.rel_error) for r in weblogs.distinct_hosts_sketch(lines, (4, 12)).collect()] == [(0, None)] * 2


def test_dates_must_end_where_the_text_ends(spark):
    from lakelens.functions import dates

    name = dates.register_clean_release_date(spark)
    texts = spark.createDataFrame([("7-Dec-1999\n", "Jan 1 2000\n"), ("7-Dec-1999", "Jan 1 2000")], "release string, quote string")
    got = texts.select(dates.clean_day_month_year("release"), F.call_function(name, F.col("release")), dates.parse_quote_date("quote")).collect()
    assert [tuple(r) for r in got] == [(None, None, None), (dt.date(1999, 12, 7), dt.date(1999, 12, 7), dt.date(2000, 1, 1))]
