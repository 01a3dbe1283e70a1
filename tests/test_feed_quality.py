"""Late log lines, redelivered rides and unknown departments, counted again in plain Python."""

from __future__ import annotations

from collections import Counter

from lakelens.plans import rides, weblogs
from lakelens.tables import read_table


def test_redelivered_rides(spark, odd_dir):
    feed = read_table(spark, odd_dir, "ride_feed")
    rows = feed.select("send_nanos", "line").collect()
    found = rides.redelivered_rides_job(spark, odd_dir).collect()
    assert sum(r.redelivered for r in found) == len(rows) - len(set(rows))
    valid = Counter(r.driver_id for r in rides.ride_events(feed).collect())
    assert found and all(r.messages == valid[r.driver_id] for r in found if r.driver_id is not None)


def test_late_log_lines(spark, odd_dir):
    lines = read_table(spark, odd_dir, "access_lines")
    timed = weblogs.with_event_time(weblogs.with_log_fields(lines)).select("source_file", "received_at", "event_time").collect()
    count, late = Counter(), Counter()
    for r in timed:
        if r.event_time and r.received_at and r.source_file is not None:
            key = r.source_file.split("/")[0], r.event_time.date()
            count[key] += 1
            late[key] += (r.received_at - r.event_time).total_seconds() > 3600
    found = {(r.node, r.day): (r.lines, r.late_lines) for r in weblogs.late_log_lines_job(spark, odd_dir).collect() if r.node is not None}
    assert found == {k: (count[k], n) for k, n in late.items() if n}
