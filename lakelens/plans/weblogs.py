"""Web access-log analytics over combined-format log lines.

Input: a table (batch or streaming) with a ``line`` column and, depending on
the report, ``line_id``, ``received_at`` (arrival time) and ``source_file``.

Parsing is one anchored regex. Instead of running it once per field, the line
is rewritten in one pass into its nine groups joined by a separator that
cannot appear in a well-formed field, then split; a line whose fields do
contain the separator falls back to extracting each group. Matching is a
second pass (``rlike``). Everything stays in JVM column expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelens.functions import dates, text
from lakelens.operators import aggregates
from lakelens.operators.sessions import session_starts
from lakelens.session import cut_lineage
from lakelens.tables import read_table

# Combined log format: optional IPv4 host, client, user, [date], "request",
# three-digit status, bytes, "referer", "agent"; single spaces, whole line.
# (?d) makes only '\n' a line terminator, so '.' and '$' mean what they say.
ACCESS_LOG_PATTERN = (
    r'(?d)^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"\z'
)
LOG_FIELDS = ("ip", "client", "user", "date_time", "request", "status", "bytes", "referer", "agent")
_SEP = "\u0001"

# Stand-ins for lines that do not parse, as the request report writes them.
ERROR_URL = "error"
ERROR_AGENT = "error"
ERROR_STATUS = 0
# URL given to a parsed line whose request has no usable URL.
MISSING_URL = "[error]"
PART_MOMENTS = 120  # window ends that are ranked together


def _split_groups(line: Column) -> Column:
    joined = F.regexp_replace(line, ACCESS_LOG_PATTERN, _SEP.join(f"${i}" for i in range(1, 10)))
    return F.split(joined, _SEP, -1)


def _fields_from(line: Column, matched: Column, parts: Column) -> dict[str, Column]:
    clean = F.size(parts) == 9
    fields = {}
    for i, name in enumerate(LOG_FIELDS):
        fast = F.get(parts, i)
        slow = F.regexp_extract(line, ACCESS_LOG_PATTERN, i + 1)
        fields[name] = F.when(matched, F.when(clean, fast).otherwise(slow))
    return fields


def with_log_fields(lines: DataFrame) -> DataFrame:
    """Add ``matched`` and the nine text fields to a table of lines.

    The match test and the one-pass group split are computed in their own
    projection, so each runs once per line however many fields read them.
    """
    staged = lines.select(
        "*",
        F.col("line").rlike(ACCESS_LOG_PATTERN).alias("matched"),
        _split_groups(F.col("line")).alias("_groups"),
    )
    fields = _fields_from(F.col("line"), F.col("matched"), F.col("_groups"))
    return staged.select(*lines.columns, "matched", *[c.alias(n) for n, c in fields.items()])


def access_log_table(lines: DataFrame, on_error: str = "mark") -> DataFrame:
    """Nine text fields per line plus ``matched``.

    ``on_error='mark'`` keeps unmatched lines with null fields; ``'drop'``
    keeps matched lines only.
    """
    out = with_log_fields(lines).select("line_id", "matched", *LOG_FIELDS)
    if on_error == "drop":
        return out.where(F.col("matched"))
    if on_error != "mark":
        raise ValueError("on_error must be 'mark' or 'drop'")
    return out


def unmatched_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: the lines that do not fit the log format, with their line_id."""
    return lines.where(~F.col("line").rlike(ACCESS_LOG_PATTERN)).select("line_id", "line")


def with_event_time(parsed: DataFrame, apply_offset: bool = False) -> DataFrame:
    """Add ``event_time`` from the bracketed date.

    By default the wall-clock time is read as UTC and the zone ignored; with
    ``apply_offset`` the zone offset is applied, giving the true instant.
    """
    return parsed.withColumn("event_time", dates.log_wall_clock(F.col("date_time"), apply_offset))


def access_log_event_time(lines: DataFrame) -> DataFrame:
    parsed = access_log_table(lines, on_error="drop")
    return with_event_time(parsed).select("line_id", "status", "event_time")


def request_url(request: Column, strict: bool) -> Column:
    """Second piece of the request split on single spaces, trailing empties dropped.

    ``strict`` demands exactly three pieces; otherwise any second piece will
    do. A request without a usable URL gives '[error]'.
    """
    pieces = text.split_on_spaces(request)
    ok = F.size(pieces) == 3 if strict else F.size(pieces) >= 2
    return F.when(ok, F.get(pieces, 1)).otherwise(F.lit(MISSING_URL))


def request_columns(lines: DataFrame) -> DataFrame:
    """url, status and agent per line, with fixed stand-ins for unmatched lines."""
    parsed = with_log_fields(lines)
    matched = F.col("matched")
    url = F.when(matched, request_url(F.col("request"), strict=False)).otherwise(F.lit(ERROR_URL))
    status = F.when(matched, F.col("status").cast("int")).otherwise(F.lit(ERROR_STATUS))
    agent = F.when(matched, F.col("agent")).otherwise(F.lit(ERROR_AGENT))
    keep = [c for c in ("line_id", "received_at", "source_file") if c in lines.columns]
    return parsed.select(*keep, url.alias("url"), status.alias("status"), agent.alias("agent"))


def arrival_second(col: str = "received_at") -> Column:
    """The one-second arrival bucket a line falls in."""
    return F.date_trunc("second", F.col(col))


def agent_hits(batch: DataFrame, time_col: str | None = "received_at") -> DataFrame:
    """Hits per user agent via SQL over the batch, per arrival second if ``time_col``."""
    reqs = request_columns(batch)
    spark = batch.sparkSession
    # A view name of its own per call, so concurrent batches never share one.
    view = f"log_requests_{uuid.uuid4().hex[:12]}"
    if time_col:
        reqs = reqs.withColumn("batch_time", arrival_second(time_col))
    keys = "batch_time, agent" if time_col else "agent"
    reqs.createOrReplaceTempView(view)
    try:
        return spark.sql(f"SELECT {keys}, COUNT(*) AS total FROM {view} GROUP BY {keys}")
    finally:
        spark.catalog.dropTempView(view)  # the plan is resolved, and a long stream would pile views up


def bucket_counts(batch: DataFrame, value: str = "line_id", modulus: int = 10) -> DataFrame:
    """Rows per (arrival second, value mod ``modulus``)."""
    return batch.groupBy(
        arrival_second().alias("batch_time"), F.pmod(F.col(value), F.lit(modulus)).cast("long").alias("bucket")
    ).agg(F.count(F.lit(1)).alias("n"))


def long_enough(df: DataFrame, column: str = "line", min_chars: int = 3) -> DataFrame:
    """Rows whose value, as text, has at least ``min_chars`` code points."""
    return df.where(F.length(F.col(column).cast("string")) >= min_chars)


def hourly_status_counts(lines: DataFrame, watermark: str | None = None) -> DataFrame:
    """Hits per status per tumbling UTC hour of event time.

    ``watermark`` (streams only) bounds the state: lines later than the
    watermark are dropped and finished hours can be emitted once.
    """
    fields = with_log_fields(lines.select("line")).where(F.col("matched"))
    parsed = with_event_time(fields)
    if watermark:
        parsed = parsed.withWatermark("event_time", watermark)
    # Tumbling hours aligned to UTC hours are exactly the truncated hour. Lines
    # without an event time are dropped by counting only non-null times and
    # removing the empty group afterwards: a filter on the parsed time would
    # be pushed below the parse and repeat it.
    hour = F.date_trunc("hour", F.col("event_time"))
    return (
        parsed.groupBy("status", hour.alias("window_start"))
        .agg(F.count(F.col("event_time")).alias("hits"))
        .where(F.col("hits") > 0)
        .select(
            "status",
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "hits",
        )
    )


def url_hits_per_second(lines: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Lines per whole second of ``time_col`` and URL: ``sec``, ``url``, ``c``."""
    reqs = with_log_fields(lines.select(time_col, "line")).select(
        F.col(time_col).alias("t"),
        F.when(F.col("matched"), request_url(F.col("request"), strict=True))
        .otherwise(F.lit(MISSING_URL))
        .alias("url"),
    )
    second = F.floor(F.unix_micros(F.col("t")) / F.lit(1_000_000))
    return reqs.groupBy(second.alias("sec"), "url").agg(F.count(F.lit(1)).alias("c"))


def sliding_top_urls(
    lines: DataFrame, time_col: str = "received_at", window_seconds: int = 300, k: int = 10, block_seconds: int = 3600
) -> DataFrame:
    """The ``k`` most-hit URLs of every ``window_seconds`` window ending on each whole second."""
    return top_urls_per_window(url_hits_per_second(lines, time_col), window_seconds, k, block_seconds)


def _changes(hits: DataFrame, window_seconds: int, block_seconds: int) -> DataFrame:
    """How much a URL's hits in the window change (``d``) at each window end ``at``, by time block.

    A hit at second s enters the windows that end at s+1 and leaves those that end at
    s+window+1. What is in the window when a block begins enters that block anew.
    """
    block, enter = F.lit(block_seconds), F.col("sec") + 1
    leave = enter + window_seconds
    enter_block, leave_block = F.floor(enter / block), F.floor(leave / block)
    point = lambda blk, at, d: F.struct(blk.alias("blk"), at.alias("at"), d.alias("d"))
    points = F.array(
        point(enter_block, enter, F.col("c")),
        point(leave_block, leave, -F.col("c")),
        F.when(leave_block != enter_block, point(leave_block, leave_block * block, F.col("c"))),
    )
    points = hits.select("uid", F.explode(F.array_compact(points)).alias("x")).select("uid", "x.*")
    return points.groupBy("uid", "blk", "at").agg(F.sum("d").alias("d"))


def _without_hopeless(stretches: DataFrame, k: int) -> DataFrame:
    """Cut stretches at every ``PART_MOMENTS`` moments and drop those that ``k`` URLs surpass throughout such a part.

    A URL that is in the window during the whole part never falls below its least hits there.
    """
    part, size = F.col("part"), F.lit(PART_MOMENTS)
    parts = F.explode(F.sequence(F.floor(F.col("n") / size), F.floor(F.col("stop") / size))).alias("part")
    pieces = stretches.select("*", parts).select(
        "uid", "blk", "part", "hits", F.greatest("n", part * size).alias("n"), F.least("stop", part * size + size - 1).alias("stop")
    )
    steady = pieces.groupBy("blk", "part", "uid").agg(F.sum(F.col("stop") - F.col("n") + 1).alias("held"), F.min("hits").alias("least"))
    place = F.row_number().over(Window.partitionBy("blk", "part").orderBy(F.col("least").desc(), "uid"))
    bar = steady.where(F.col("held") == size).withColumn("place", place).where(F.col("place") == k)
    bar = bar.select("blk", "part", "least", F.col("uid").alias("last_uid"))
    reaches = (F.col("hits") > F.col("least")) | ((F.col("hits") == F.col("least")) & (F.col("uid") <= F.col("last_uid")))
    return pieces.join(bar, ["blk", "part"], "left").where(F.col("least").isNull() | reaches).drop("least", "last_uid")


def top_urls_per_window(
    per_second: DataFrame, window_seconds: int = 300, k: int = 10, block_seconds: int = 3600
) -> DataFrame:
    """From hits per second (``url_hits_per_second``), the ``k`` most-hit URLs of every ``window_seconds`` window ending on each whole second.

    The ranking can only change where the hits of some URL change, so URLs are
    ranked at those moments alone, and the best are written out for every second
    until the next one:

    1. distinct URLs are numbered in binary order, so the heavy steps carry longs (URLs can run to thousands of
       characters) and the tie-break on URL becomes a tie-break on the number;
    2. the moments at which anything changes are numbered within each time block,
       of which there are at most ``block_seconds``;
    3. a running sum per URL and block gives its hits from one of its changes to the
       next, as a range of moments. Blocks keep a busy URL spread over many tasks;
    4. ranges that can't be among the best are dropped before the others are written out
       moment by moment, which happens where they are ranked.
    """
    if window_seconds >= block_seconds:
        raise ValueError("block_seconds must exceed window_seconds")
    per_second = cut_lineage(per_second)
    url_ids = cut_lineage(per_second.select("url").distinct().orderBy("url").withColumn("uid", F.monotonically_increasing_id()))
    changes = cut_lineage(_changes(per_second.join(url_ids, "url").select("sec", "uid", "c"), window_seconds, block_seconds))

    in_block = Window.partitionBy("blk").orderBy("at")
    moments = changes.select("blk", "at").distinct().select(
        "blk",
        "at",
        (F.row_number().over(in_block) - 1).cast("long").alias("n"),
        F.coalesce(F.lead("at").over(in_block), (F.col("blk") + 1) * block_seconds).alias("until"),
        (F.count(F.lit(1)).over(Window.partitionBy("blk")) - 1).alias("last"),
    )
    along = Window.partitionBy("uid", "blk").orderBy("n")
    stretches = changes.join(moments, ["blk", "at"]).select(
        "uid",
        "blk",
        "n",
        F.coalesce(F.lead("n").over(along) - 1, "last").alias("stop"),
        F.sum("d").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("hits"),
    )
    partitions = int(per_second.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rivals = _without_hopeless(stretches.where(F.col("hits") > 0), k).repartition(partitions, "blk", "part")
    hits = rivals.select("uid", "blk", "part", "hits", F.explode(F.sequence("n", "stop")).alias("n"))
    best = F.row_number().over(Window.partitionBy("blk", "part", "n").orderBy(F.col("hits").desc(), "uid"))
    ranked = hits.withColumn("rank", best).where(F.col("rank") <= k).drop("part").join(moments, ["blk", "n"]).join(url_ids, "uid")
    # The rows written out outnumber those read here by far, which adaptive execution can't foresee.
    ranked = ranked.repartition(partitions)
    ends = ranked.select("url", "hits", "rank", F.explode(F.sequence("at", F.col("until") - 1)).alias("end"))
    return ends.select(F.timestamp_seconds("end").alias("window_end"), "url", "hits", F.col("rank").cast("int").alias("rank"))


def distinct_hosts_sketch(lines: DataFrame, lgs=(4, 18)) -> DataFrame:
    """Distinct client hosts from per-node HLL sketches merged, beside the exact count.

    One row per sketch size ``lg``; the lines are parsed once for all sizes.
    """
    # Lines without a host keep a null ip, which the sketches and the exact
    # count skip; filtering them out instead would repeat the parse below it.
    hosts = with_log_fields(lines.select("source_file", "line")).select(
        F.split(F.col("source_file"), "/").getItem(0).alias("node"),
        F.when(F.col("matched") & (F.col("ip") != ""), F.col("ip")).alias("ip"),
    )
    est = aggregates.sketch_distinct_many(hosts, "ip", "node", lgs)
    return est.select(
        F.col("lg").cast("int").alias("lg"),
        F.col("estimate").cast("long").alias("estimate"),
        F.col("exact").cast("long").alias("exact"),
        F.try_divide(F.abs(F.col("estimate") - F.col("exact")), "exact").alias("rel_error"),
    )


# ---- jobs over a folder holding access_lines.parquet -------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_lines")


def access_log_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return access_log_table(_lines(spark, folder))


def access_log_event_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return access_log_event_time(_lines(spark, folder))


def access_log_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return request_columns(_lines(spark, folder)).select("line_id", "url", "status", "agent")


def agent_hits_per_second(spark: SparkSession, folder: str) -> DataFrame:
    return agent_hits(_lines(spark, folder))


def line_buckets_per_second(spark: SparkSession, folder: str) -> DataFrame:
    return bucket_counts(_lines(spark, folder))


def hourly_status_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_status_counts(_lines(spark, folder)).orderBy("window_start", "status")


def sliding_top_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    return sliding_top_urls(_lines(spark, folder))


def distinct_visitors_sketch(spark: SparkSession, folder: str, lgs=(4, 18)) -> DataFrame:
    return distinct_hosts_sketch(_lines(spark, folder), lgs)


def log_length_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return long_enough(_lines(spark, folder)).select("line_id", "line")


# ---- the reports restated in plain SQL over an ``access_lines`` view, for checking ----

_CHECK_PATTERN = r'^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"\z'
_PARSED_CHECK = (
    "SELECT line_id, received_at, source_file, line, regexp_matches(line, '{p}') AS matched, "
    + ", ".join(
        f"CASE WHEN regexp_matches(line, '{{p}}') THEN regexp_extract(line, '{{p}}', {i}) END AS {n}"
        for i, n in enumerate(LOG_FIELDS, start=1)
    )
    + " FROM access_lines"
).format(p=_CHECK_PATTERN.replace("'", "''"))

ACCESS_LOG_TABLE_SQL = f"""
SELECT line_id, matched, {", ".join(LOG_FIELDS)} FROM ({_PARSED_CHECK})
"""
ACCESS_LOG_EVENT_TIME_SQL = f"""
SELECT line_id, status,
  CASE WHEN regexp_matches(date_time,
         '^\\[(\\d{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\\d{{4}}:\\d{{2}}:\\d{{2}}:\\d{{2}}) [^ \\]]+\\]$')
       THEN try_strptime(substr(date_time, 2, 20), '%d/%b/%Y:%H:%M:%S') END AS event_time
FROM ({_PARSED_CHECK}) WHERE matched
"""
_REQUESTS_CHECK = f"""
SELECT line_id, received_at, matched,
  CASE WHEN NOT matched THEN 'error'
       WHEN len(CASE WHEN request = '' THEN [''] WHEN rtrim(request, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(request, ' '), ' ') END) >= 2
       THEN string_split(rtrim(request, ' '), ' ')[2] ELSE '[error]' END AS url,
  CASE WHEN matched THEN CAST(status AS INTEGER) ELSE 0 END AS status,
  CASE WHEN matched THEN agent ELSE 'error' END AS agent
FROM ({_PARSED_CHECK})
"""
ACCESS_LOG_REQUESTS_SQL = f"SELECT line_id, url, status, agent FROM ({_REQUESTS_CHECK})"
AGENT_HITS_PER_BATCH_SQL = f"""
SELECT date_trunc('second', received_at) AS batch_time, agent, count(*) AS total
FROM ({_REQUESTS_CHECK}) GROUP BY ALL
"""
LINE_BUCKET_COUNTS_SQL = """
SELECT date_trunc('second', received_at) AS batch_time, (line_id % 10)::BIGINT AS bucket, count(*) AS n
FROM access_lines GROUP BY ALL
"""
LOG_LENGTH_FILTER_SQL = "SELECT line_id, line FROM access_lines WHERE length(line) >= 3"
HOURLY_STATUS_COUNTS_SQL = f"""
WITH t AS ({ACCESS_LOG_EVENT_TIME_SQL})
SELECT status, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, count(*) AS hits
FROM t WHERE event_time IS NOT NULL GROUP BY ALL ORDER BY window_start
"""
SLIDING_TOP_URLS_SQL = f"""
WITH r AS (
  SELECT floor(epoch(received_at))::BIGINT AS sec,
    CASE WHEN matched AND len(CASE WHEN request = '' THEN [''] WHEN rtrim(request, ' ') = '' THEN []::VARCHAR[]
                                   ELSE string_split(rtrim(request, ' '), ' ') END) = 3
         THEN string_split(rtrim(request, ' '), ' ')[2] ELSE '[error]' END AS url
  FROM ({_PARSED_CHECK})
), w AS (
  SELECT unnest(range(sec + 1, sec + 301)) AS end_sec, url FROM r
), h AS (
  SELECT end_sec, url, count(*) AS hits FROM w GROUP BY ALL
), k AS (
  SELECT *, row_number() OVER (PARTITION BY end_sec ORDER BY hits DESC, url ASC) AS rank FROM h
)
SELECT to_timestamp(end_sec) AS window_end, url, hits, rank::INTEGER AS rank FROM k WHERE rank <= 10
"""


def values_plus_one(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids plus one, computed a partition at a time, with a named even-value metric.

    The metric ``even_seen`` is attached with ``observe`` under the name
    'values_plus_one' and reported to Spark listeners when the job ends.
    """
    from lakelens.operators.user_code import add_one_by_partition

    values = add_one_by_partition(_lines(spark, folder), "line_id", "value")
    return values.observe(
        "values_plus_one", F.count_if(F.pmod(F.col("value"), F.lit(2)) == 0).alias("even_seen")
    )


VALUES_PLUS_ONE_SQL = "SELECT line_id + 1 AS value FROM access_lines"


def access_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that do not fit the combined format, with their line_id."""
    return unmatched_lines(_lines(spark, folder))


ACCESS_LOG_QUARANTINE_SQL = f"SELECT line_id, line FROM ({_PARSED_CHECK}) WHERE NOT matched"


def late_log_lines(lines: DataFrame, allowed_seconds: int = 3600) -> DataFrame:
    """Per node and day of the event, how many lines arrived later than allowed, and the longest delay.

    Tells how wide a stream's watermark must be. Lines without an event time are
    left out, and so are days on which nothing was late.
    """
    timed = with_event_time(with_log_fields(lines))
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    node = F.substring_index("source_file", "/", 1)
    days = timed.groupBy(node.alias("node"), F.to_date("event_time").alias("day")).agg(
        F.count(delay).alias("lines"),
        F.count_if(delay > allowed_seconds * 1_000_000).alias("late_lines"),
        F.floor(F.max(delay) / 1_000_000).alias("max_delay_seconds"),
    )
    return days.where("late_lines > 0")


def late_log_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_log_lines(read_table(spark, folder, "access_lines"))


def visitor_sessions(lines: DataFrame, silence: int = 1800) -> DataFrame:
    """Visits per client address: first and last request, number of requests and of distinct URLs.

    A visit ends when its visitor is silent for more than ``silence`` seconds of event
    time. Equal lines are copies shipped again and count once. Lines that do not
    parse, or have no address or event time, belong to no visit.
    """
    parsed = with_event_time(with_log_fields(lines.select("line").distinct()))
    url = request_url(F.col("request"), strict=False).alias("url")
    # One row for each address, second and URL: a busy visitor is thinned out before any join.
    hits = cut_lineage(parsed.groupBy("ip", "event_time", url).agg(F.count(F.lit(1)).alias("requests")))
    hits = hits.where("ip != '' and event_time is not null")
    visits = hits.join(session_starts(hits, ["ip"], "event_time", silence), ["ip", "event_time"])
    return visits.groupBy("ip", F.col("session_start").alias("visit_start")).agg(
        F.max("event_time").alias("visit_end"), F.sum("requests").alias("requests"), F.count_distinct("url").alias("urls")
    )


def visitor_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return visitor_sessions(read_table(spark, folder, "access_lines"))


VISITOR_SESSIONS_SQL = f"""
WITH r AS (
  SELECT min(line_id) AS line_id FROM access_lines GROUP BY line
), e AS (
  SELECT p.ip, t.event_time, q.url
  FROM r JOIN ({_PARSED_CHECK}) p USING (line_id) JOIN ({ACCESS_LOG_EVENT_TIME_SQL}) t USING (line_id)
    JOIN ({ACCESS_LOG_REQUESTS_SQL}) q USING (line_id)
  WHERE p.matched AND p.ip <> '' AND t.event_time IS NOT NULL
), g AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) <= INTERVAL 1800 SECOND AS goes_on FROM e
), v AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY ip ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS visit FROM g
)
SELECT ip, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS requests, count(DISTINCT url) AS urls
FROM v GROUP BY ip, visit
"""
