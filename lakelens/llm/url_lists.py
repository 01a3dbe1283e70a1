"""Judge captures of web pages by the URL lists that were in force when they were fetched.

A list is a history of dated changes: on a day, a pattern (a host with all below
it, or a path prefix on a host) is blocked, allowed or removed. Each change holds
until the next one of the same pattern, which makes validity intervals. A capture
looks up every host suffix and path prefix of its URL, and the interval that holds
at its fetch time answers. The most specific pattern in force decides.

Intervals are dealt into periods, so the join compares a capture only with the
changes of one pattern in one period, however long the history of a pattern is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PERIOD_DAYS = 30


def _period(when: Column) -> Column:
    return F.floor(F.unix_timestamp(when) / (PERIOD_DAYS * 86400))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals [since, until) in which a pattern has a verdict.

    ``changes`` has pattern, verdict (``block``, ``allow``, or null for removed)
    and changed_at. Of changes of a pattern at one time, ``block`` goes before
    ``allow`` before removal. Changes without pattern or time are ignored.
    """
    rank = F.when(F.col("verdict") == "block", 0).when(F.col("verdict") == "allow", 1).otherwise(2)
    once = changes.where("pattern is not null and changed_at is not null").groupBy("pattern", "changed_at").agg(F.min_by("verdict", rank).alias("verdict"))
    after = F.lead("changed_at").over(Window.partitionBy("pattern").orderBy("changed_at"))
    return once.select("pattern", "verdict", F.col("changed_at").alias("since"), after.alias("until")).where("verdict is not null")


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: host suffixes, then prefixes of its path on the full host."""
    host = F.rtrim(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#]*@)?([^/?#:@]+)", 1)), F.lit("."))
    path = F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*(/[^?#]*)", 1)
    labels, steps = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda x: x != "")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(
        F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i), "/")),
    )
    return F.when(host != "", F.array_distinct(F.concat(hosts, paths))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Each capture with the list entry that decides on it.

    Returns the id, url and fetch time, ``blocked``, and the deciding ``pattern``
    with its ``listed_since`` (null where no entry was in force). Captures with a
    null or unusable URL, or without a fetch time, are covered by nothing and not
    blocked. Repeated rows are judged once each.
    """
    own = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at"))
    first, last = own.agg(_period(F.min("at")), _period(F.max("at"))).first()
    first, last = (F.lit(x).cast("long") for x in (first or 0, last or 0))
    begin, end = F.greatest(_period(F.col("since")), first), F.least(F.coalesce(_period(F.col("until")), last), last)
    intervals = validity_intervals(changes).where(begin <= end).select("pattern", "verdict", "since", "until", F.explode(F.sequence(begin, end)).alias("period"))

    asked = own.where("at is not null").select("url", "at").distinct()
    asked = asked.select("url", "at", F.explode(url_patterns(F.col("url"))).alias("pattern"), _period(F.col("at")).alias("period"))
    in_force = (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    found = asked.join(intervals, ["pattern", "period"]).where(in_force)
    # A longer pattern of one URL is more specific; a path goes before any host.
    best = F.max(F.struct(F.contains("pattern", F.lit("/")).alias("path"), F.length("pattern").alias("size"), "pattern", "verdict", "since"))
    found = found.groupBy("url", "at").agg(best.alias("best"))
    out = own.join(found, ["url", "at"], "left")
    blocked = F.coalesce(F.col("best.verdict") == "block", F.lit(False))
    return out.select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col), blocked.alias("blocked"), F.col("best.pattern").alias("pattern"), F.col("best.since").alias("listed_since"))
