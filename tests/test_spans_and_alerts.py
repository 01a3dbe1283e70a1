"""Merged spans, page moves, busy time and ride alerts on made-up rows, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from lakelens.operators.spans import merged_spans
from lakelens.plans import driver_shifts, page_paths, staff_history
from lakelens.session import shared_dir
from lakelens.streaming import ride_alerts, sources

DAY = dt.date(2000, 1, 1)


def test_merged_spans_match_a_set_of_days(spark):
    draw = random.Random(3)
    rows = [(draw.choice("ab"), s := draw.randrange(200), s + draw.randrange(-2, 6)) for _ in range(90)]
    days = defaultdict(set)
    for key, start, end in rows:
        days[key].update(range(start, end))
    want = set()
    for key, covered in days.items():
        for start in (d for d in covered if d - 1 not in covered):
            end = start
            while end in covered:
                end += 1
            want.add((key, start, end))
    spans = spark.createDataFrame(rows + rows[:30] + [("a", None, 5), ("a", 5, None)], "key string, s long, e long")
    merged = merged_spans(spans, ["key"], "s", "e")
    got = [tuple(r) for r in merged.collect()]
    assert len(got) == len(want) and set(got) == want
    assert {tuple(r) for r in merged_spans(merged.union(spans), ["key"], "s", "e").collect()} == want


def test_intake_is_saved_and_unknown_departments_are_set_aside(spark, scratch_dir):
    table = lambda rows, columns, name: spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/{name}.parquet")
    day = lambda n: DAY + dt.timedelta(days=n)
    spell = "emp_no long, dept_no string, from_date date, to_date date"
    table([(1, "d1", day(0), day(5)), (1, "d2", day(3), day(9))], spell, "dept_emp")
    table([(1, "d1", day(5), dt.date(9999, 1, 1)), (1, "D1", day(0), day(5)), (2, None, day(0), day(5)), (3, "d2", day(1), day(1))], spell, "dept_emp_intake")
    table([("d1", "One"), ("d2", "Two")], "dept_no string, dept_name string", "departments")
    got = staff_history.merge_intake(spark, scratch_dir, "merged_history_test", f"{scratch_dir}/aside")
    assert sorted(map(tuple, got.collect())) == [(1, "d1", day(0), dt.date(9999, 1, 1)), (1, "d2", day(3), day(9))]
    assert spark.table("merged_history_test").count() == 2
    assert {(r.emp_no, r.dept_no) for r in spark.read.parquet(f"{scratch_dir}/aside").collect()} == {(1, "D1"), (2, None)}


def test_turnover_balances_month_by_month(spark):
    draw, far = random.Random(8), dt.date(9999, 1, 1)
    day = lambda: DAY + dt.timedelta(days=draw.randrange(400))
    spells = [(e, draw.choice(["d1", "d2", "d3"]), a := day(), draw.choice([None, far, a + dt.timedelta(days=draw.randrange(200))])) for e in range(40) for _ in range(3)]
    pay = [(e, draw.choice([None, 10, 20]), DAY, far) for e in range(0, 40, 2)]
    staff = spark.createDataFrame([(e,) for e in range(38)] * 2, "emp_no long")
    dates = "from_date date, to_date date"
    report = staff_history.department_turnover(staff, spark.createDataFrame(spells * 2, f"emp_no long, dept_no string, {dates}"), spark.createDataFrame(pay, f"emp_no long, salary long, {dates}"))
    salary = {e: s or 0 for e, s, *_ in pay}
    months = [dt.date(2000 + m // 12, m % 12 + 1, 1) for m in range(15)]
    first, last = min(s[2] for s in spells), max(s[2] for s in spells)
    want, before = set(), {}
    for month in [m for m in months if m >= first.replace(day=1) and m <= (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)]:
        now = {}
        for e in range(38):
            held = [(-s[2].toordinal(), s[1]) for s in spells if s[0] == e and s[2] <= month and (s[3] is None or month < s[3])]
            if held:
                now[e] = min(held)[1]
        for d in set(now.values()) | set(before.values()):
            here, then = {e for e in now if now[e] == d}, {e for e in before if before[e] == d}
            want.add((month, d, len(here), sum(salary.get(e, 0) for e in here), len(here - then), len(then - here)))
        before = now
    got = [tuple(r) for r in report.collect()]
    assert len(got) == len(want) and set(got) == want
    assert staff_history.department_turnover(staff, spark.createDataFrame([], f"emp_no long, dept_no string, {dates}"), spark.createDataFrame(pay, f"emp_no long, salary long, {dates}")).count() == 0


def test_page_moves_do_not_depend_on_the_block(spark):
    draw, lines = random.Random(5), []
    for i in range(300):
        at = dt.datetime(2024, 1, 5, 22) + dt.timedelta(seconds=draw.randrange(40) * draw.choice([1, 60, 700]))
        url = draw.choice(["/a", "/a?x=1", "/b?", "/B", "?"])
        lines.append((i * 7 % 300, f'10.0.0.{i % 3} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" 200 1 "-" "a"'))
    first = {}
    for line_id, line in sorted(lines):
        first.setdefault(line, line_id)
    visitors = defaultdict(list)
    for line, line_id in first.items():
        ip, at, url = line.split()[0], line.split("[")[1].split()[0], line.split('"')[1].split()[1]
        visitors[ip].append((dt.datetime.strptime(at, "%d/%b/%Y:%H:%M:%S"), line_id, url.split("?")[0]))
    want = Counter()
    for hits in visitors.values():
        before = None
        for hit in sorted(hits):
            if before and (hit[0] - before[0]).total_seconds() > 1800:
                want[before[2], None] += 1
                before = None
            want[before and before[2], hit[2]] += 1
            before = hit
        want[before[2], None] += 1
    table = spark.createDataFrame(lines + [(999, "junk")], "line_id long, line string")
    for block in (60, 1, 100_000):
        got = page_paths.page_paths(table, block=block).collect()
        assert {(r.from_page, r.to_page): r.moves for r in got} == want and len(got) == len(want)


def test_busy_time_counts_overlaps_once_and_splits_at_midnight(spark):
    at = lambda d, h, m=0, s=0: dt.datetime(2024, 1, d, h, m, s)
    trips = [
        (7, True, at(1, 10), at(1, 11)), (7, True, at(1, 10), at(1, 10, 30)), (7, True, at(1, 10, 30), at(1, 11, 30)),
        (7, True, at(1, 23, 59), at(2, 0, 1)), (7, True, at(3, 23), at(4, 0)), (7, False, at(5, 1), None), (7, True, at(5, 2), at(5, 2)), (8, True, at(1, 0), at(3, 0)),
    ]
    report = driver_shifts.driver_busy_time(spark.createDataFrame(trips, "driver_id long, complete boolean, start_time timestamp, end_time timestamp"))
    day = lambda d: dt.date(2024, 1, d)
    assert sorted(map(tuple, report.collect())) == [
        (7, day(1), 4, 5460, 50400), (7, day(2), 1, 60, 60), (7, day(3), 1, 3600, 3600), (8, day(1), 1, 86400, 86400), (8, day(2), 1, 86400, 86400),
    ]


def test_alerts_come_while_the_feed_runs_and_only_once(spark):
    base = dt.datetime(2024, 1, 1, 10)
    line = lambda ride, tag, driver: f"{ride},{tag},2024-01-01 10:00:00,2024-01-01 10:07:00,1.5,2,3,4,2,900,{driver}"
    # Made-up feed in three pieces: seconds after ten, message, line. The wait is 100 seconds.
    pieces = [
        [(0, 1, line(1, "START", 11)), (1, 2, line(2, "END", 12)), (2, 3, line(2, "START", 12)), (3, 4, line(3, "START", 13)), (3, 5, line(4, "START", 14))],
        [(50, 9, line(1, "START", 99)), (103, 6, line(4, "END", 14)), (101, 7, "broken")],
        [(104, 8, line(3, "END", 13)), (150, 10, line(1, "START", 99)), (160, 11, line(1, "END", 11)), (170, 12, line(5, "START", 15)), (270, 13, "broken")],
    ]
    folder, out, checkpoint = (shared_dir(spark, "alerts_test") for _ in range(3))
    seen = []
    for piece in pieces:
        rows = [(message, base + dt.timedelta(seconds=s), text) for s, message, text in piece]
        feed = spark.createDataFrame(rows, "msg_id long, received_at timestamp, line string")
        feed.coalesce(1).write.mode("append").parquet(folder)
        stream = sources.watch_parquet(spark, folder, feed.schema)
        ride_alerts.unfinished_rides_stream(stream, out, checkpoint, wait=100).awaitTermination()
        alerts = spark.read.schema(ride_alerts.ALERT_SCHEMA).parquet(out).collect()
        seen.append(sorted((r.ride_id, r.driver_id, int((r.deadline.replace(tzinfo=None) - base).total_seconds())) for r in alerts))
    # Ride 1 is due at 100, ride 3 at 103: the END of ride 3 came a second too late. Ride 5 is due at the last row's moment, not before it.
    assert seen == [[], [(1, 11, 100)], [(1, 11, 100), (3, 13, 103)]]


def test_a_ride_is_late_within_the_millisecond_after_its_deadline(spark):
    base = dt.datetime(2024, 1, 1, 10)
    line = "1,START,2024-01-01 10:00:00,2024-01-01 10:07:00,1.5,2,3,4,2,900,11"
    rows = [(1, base, line), (2, base + dt.timedelta(seconds=100, microseconds=400), "broken")]  # made up for the test
    feed = spark.createDataFrame(rows, "msg_id long, received_at timestamp, line string")
    folder, out, checkpoint = (shared_dir(spark, "alerts_test") for _ in range(3))
    feed.coalesce(1).write.parquet(folder)
    ride_alerts.unfinished_rides_stream(sources.watch_parquet(spark, folder, feed.schema), out, checkpoint, wait=100).awaitTermination()
    assert [r.ride_id for r in spark.read.schema(ride_alerts.ALERT_SCHEMA).parquet(out).collect()] == [1]
