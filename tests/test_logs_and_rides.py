"""Log-line and ride-line parsing on made-up lines, plus the windowed URL ranking."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakelens.plans import rides, weblogs

# Made-up log lines covering the shapes the parser must accept or reject.
LOG_LINES = [
    (1, '10.0.0.1 - - [05/Jan/2024:10:15:32 +0000] "GET /view/8 HTTP/1.1" 200 512 "-" "agent-3"'),
    (2, ' - - [05/Jan/2024:10:15:33 -0500] "GET /a?q=x y HTTP/1.1" 404 - "-" ""'),
    (3, 'fe80::1 - - [05/Jan/2024:10:15:34 +0000] "GET / HTTP/1.1" 200 5 "-" "a"'),
    (4, '10.0.0.2 - - [05/Jan/2024:10:15:35 +0000] "-" 2000 5 "-" "a"'),
    (5, '10.0.0.3 - - [05/Jan/2024:10:15:36] "POST / HTTP/1.1" 301 5 "-" "say "hi" é"'),
    (6, ""),
    (7, "junk"),
    (8, '10.0.0.4 - - [05/Jan/2024:10:15:37 +0000] "GET /x" 200 5 "-" "b"'),
]


@pytest.fixture
def log_lines(spark):
    return spark.createDataFrame(LOG_LINES, "line_id bigint, line string").withColumn(
        "received_at", F.lit(dt.datetime(2024, 1, 5, 10, 16, 0))
    )


def test_access_log_table_marks_and_splits(log_lines):
    got = {r["line_id"]: r for r in weblogs.access_log_table(log_lines).collect()}
    assert got[1]["matched"] and got[1]["ip"] == "10.0.0.1" and got[1]["date_time"].startswith("[05/Jan")
    assert got[2]["matched"] and got[2]["ip"] == "" and got[2]["bytes"] == "-" and got[2]["agent"] == ""
    assert not got[3]["matched"] and got[3]["ip"] is None
    assert not got[4]["matched"]
    assert got[5]["matched"] and got[5]["agent"] == 'say "hi" é'
    assert not got[6]["matched"] and not got[7]["matched"]
    dropped = weblogs.access_log_table(log_lines, on_error="drop").collect()
    assert sorted(r["line_id"] for r in dropped) == [1, 2, 5, 8]
    quarantined = weblogs.unmatched_lines(log_lines).collect()
    assert sorted(r["line_id"] for r in quarantined) == [3, 4, 6, 7]


def test_event_time_and_requests(log_lines):
    times = {r["line_id"]: r["event_time"] for r in weblogs.access_log_event_time(log_lines).collect()}
    assert times[1].replace(tzinfo=None) == dt.datetime(2024, 1, 5, 10, 15, 32)
    assert times[2].replace(tzinfo=None) == dt.datetime(2024, 1, 5, 10, 15, 33)
    assert times[5] is None
    reqs = {r["line_id"]: (r["url"], r["status"], r["agent"]) for r in weblogs.request_columns(log_lines).collect()}
    assert reqs[1] == ("/view/8", 200, "agent-3")
    assert reqs[2] == ("/a?q=x", 404, "")
    assert reqs[8] == ("/x", 200, "b")
    assert reqs[7] == ("error", 0, "error")


def _brute_force_top_urls(events, window=300, k=10):
    """events: list of (epoch_second_float, url) -> {(end, url): (hits, rank)}."""
    out = {}
    ends = {int(t // 1) + d for t, _ in events for d in range(1, window + 1)}
    for e in ends:
        c = Counter(u for t, u in events if e - window <= t < e)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        for i, (u, h) in enumerate(ranked, start=1):
            out[(e, u)] = (h, i)
    return out


def test_sliding_top_urls_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 5, 10, 0, 0)
    # Made-up arrivals: several URLs close together so windows overlap and ranks tie.
    events = [(i * 37 % 400 + 0.5 * (i % 2), f"/p{i % 13}") for i in range(60)]
    rows = []
    for i, (off, url) in enumerate(events):
        req = f"GET {url} HTTP/1.1" if i % 9 else "GET"
        line = f'10.0.0.1 - - [05/Jan/2024:10:00:00 +0000] "{req}" 200 1 "-" "a"'
        rows.append((i, base + dt.timedelta(seconds=off), line))
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, line string")
    t0 = base.replace(tzinfo=dt.timezone.utc).timestamp()
    urls = [u if i % 9 else "[error]" for i, (_, u) in enumerate(events)]
    want = _brute_force_top_urls([(t0 + off, u) for (off, _), u in zip(events, urls)], k=3)
    # The default block and a small one, so windows straddle block edges.
    for block in (3600, 301, 457):
        got = {
            (int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp()), r["url"]): (r["hits"], r["rank"])
            for r in weblogs.sliding_top_urls(df, k=3, block_seconds=block).collect()
        }
        assert got == want


def test_top_urls_rank_only_those_that_can_be_among_the_best(spark):
    """Three URLs hit every second, or every other, leave no place for the hundreds hit once; results stay those of brute force."""
    steady = [(s, u) for s in range(900) for u in ("/a", "/b", "/c") if u != "/c" or s % 2]
    events = steady + [(s, f"/once/{s}") for s in range(900)] + [(s, "/burst") for s in range(700, 720) for _ in range(20)]
    hits = spark.createDataFrame([(s, u, n) for (s, u), n in Counter(events).items()], "sec long, url string, c long")
    got = {(int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.url): (r.hits, r.rank) for r in weblogs.top_urls_per_window(hits, k=3).collect()}
    assert got == _brute_force_top_urls(events, k=3)

    # In the window throughout three parts: URLs 0 to 9 twice, 10 to 99 once.
    ranges = spark.range(100).selectExpr("id AS uid", "0L AS blk", "0L AS n", f"{3 * weblogs.PART_MOMENTS - 1}L AS stop", "IF(id < 10, 2L, 1L) AS hits")
    kept = weblogs._without_hopeless(ranges, 12).groupBy("part").agg(F.collect_set("uid").alias("uids")).collect()
    assert {r.part: sorted(r.uids) for r in kept} == {part: list(range(12)) for part in range(3)}


# Made-up ride lines: one valid START, one END, and a spread of broken ones.
RIDE_LINES = [
    (1, "41,START,2024-01-05 10:00:00,1970-01-01 00:00:00,-73.99,40.75,-73.97,40.78,2,900,17"),
    (2, "41,END,2024-01-05 10:00:00,2024-01-05 10:12:00,-73.99,40.75,,,2,900,17,,"),
    (3, "42,start,2024-01-05 10:00:00,2024-01-05 10:12:00,-73.99,40.75,-73.97,40.78,2,900,17"),
    (4, "43,BEGIN,2024-01-05 10:00:00,2024-01-05 10:12:00,-73.99,40.75,-73.97,40.78,2,900,17"),
    (5, "44,END,2024-01-05T10:00:00,2024-01-05 10:12:00,-73.99,40.75,-73.97,40.78,2,900,17"),
    (6, "45,END,2024-02-30 10:00:00,2024-01-05 10:12:00,-73.99,40.75,-73.97,40.78,2,900,17"),
    (7, "46,END,2024-01-05 10:00:00,2024-01-05 10:12:00,-73.99,40.75,-73.97,40.78,,900,17"),
    (8, "47,END,2024-01-05 10:00:00,2024-01-05 10:12:00,-73.99,40.75,-73.97,40.78,70000,900,17"),
    (9, "48,END,2024-01-05 10:00:00,2024-01-05 10:12:00,-73.99,40.75,-73.97,2,900,17"),
    (10, "49,END,2024-01-05 10:00:00,2024-01-05 10:12:00,-73.99,40.75,-73.97,40.78,2,900,17,5"),
    (11, ""),
    (12, "50,END,2024-01-05 10:00:00,2024-01-05 10:12:00,x,40.75,-73.97,40.78,2,900,17"),
]


@pytest.fixture
def feed(spark):
    return spark.createDataFrame(RIDE_LINES, "msg_id bigint, line string").withColumn(
        "received_at", F.lit(dt.datetime(2024, 1, 5, 10, 0, 0, 500000))
    )


def test_ride_validation(feed):
    events = {r["msg_id"]: r for r in rides.ride_events(feed).collect()}
    assert sorted(events) == [1, 2]
    assert events[1]["is_start"] and not events[2]["is_start"]
    assert events[2]["end_lon"] == 0.0 and events[2]["end_lat"] == 0.0
    assert events[1]["end_time"].replace(tzinfo=None) == dt.datetime(1970, 1, 1)
    bad = sorted(r["msg_id"] for r in rides.invalid_ride_lines(feed).collect())
    assert bad == list(range(3, 13))


def test_strict_ingest_fails_on_a_bad_line(feed):
    with pytest.raises(Exception):
        rides.ride_events(feed, on_error="fail").collect()


def test_driver_averages_truncate_millis(feed):
    avg = rides.driver_averages(rides.ride_events(feed)).collect()
    assert len(avg) == 1
    row = avg[0]
    start_ms = -int(dt.datetime(2024, 1, 5, 10, 0, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert row["avg_trip_millis"] == int((start_ms + 12 * 60 * 1000) / 2)
    assert row["events"] == 2 and row["avg_passengers"] == 2.0
    msg = rides.driver_messages(rides.driver_averages(rides.ride_events(feed))).first()["message"]
    assert msg.startswith("DriverID[17] AvgTripTime[") and msg.endswith("AvgPassengers[2.0] SumEvents[2]")


def test_publish_rejects_zero_and_limits(spark, feed):
    df = feed.withColumn("send_nanos", F.col("msg_id") * 1000)
    with pytest.raises(ValueError):
        rides.publish_feed(df, 0)
    first3 = rides.publish_feed(df, 3).collect()
    assert sorted(r["msg_id"] for r in first3) == [1, 2, 3]
    assert rides.publish_feed(df, -1).count() == len(RIDE_LINES)


def test_partition_profile_counts_every_row(feed):
    events = rides.ride_events(feed)
    prof = rides.partition_profile(events, 4).collect()
    assert sum(r["rows"] for r in prof) == 2
    assert all(0 <= r["partition"] < 4 for r in prof)


def test_range_total(spark):
    assert rides.range_total(spark, 1, 1_000_000).first()["total"] == 500_000_500_000
    assert rides.range_total(spark, 5, 4).first()["total"] == 0


def test_a_long_feed_is_published_to_more_topic_partitions(spark, monkeypatch):
    monkeypatch.setattr(rides, "LINES_PER_PARTITION", 50)
    feed = spark.range(1000).selectExpr("id as msg_id", "id * 7 as send_nanos", "string(id) as line")
    parts = [[r.msg_id for r in p] for p in rides.publish_feed(feed).rdd.glom().collect()]
    assert sorted(sum(parts, [])) == list(range(1000)) and all(p == sorted(p) for p in parts)
    assert len(parts) == 20 and max(map(len, parts)) < 100
