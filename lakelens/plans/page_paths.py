"""How visitors move through a site: counts of moves from page to page within visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelens.plans import weblogs
from lakelens.session import cut_lineage
from lakelens.tables import read_table


def page_paths(lines: DataFrame, silence: int = 1800, block: int = 60) -> DataFrame:
    """Moves between pages, with a null page before a visit's first and after its last.

    Visits are those of ``weblogs.visitor_sessions``. A page is a URL up to its first
    question mark. Lines of the same second follow each other by ``line_id``; equal lines
    count once, under the smallest. A task orders ``block`` seconds of a visitor at a time,
    and only the first and last line of each block meet in the next step.
    """
    once = lines.groupBy("line").agg(F.min("line_id").alias("line_id"))
    parsed = weblogs.with_event_time(weblogs.with_log_fields(once))
    page = F.substring_index(weblogs.request_url(F.col("request"), strict=False), "?", 1)
    hit = F.struct(F.unix_seconds("event_time").alias("at"), "line_id", page.alias("page"))
    hits = cut_lineage(parsed.select("ip", hit.alias("hit"))).where("ip != '' and hit.at is not null")
    hits = hits.withColumn("block", F.floor(F.col("hit.at") / block))

    in_block = Window.partitionBy("ip", "block").orderBy("hit")
    inside = hits.select(F.col("hit").alias("a"), F.lead("hit").over(in_block).alias("b")).where("b is not null")
    edges = hits.groupBy("ip", "block").agg(F.min("hit").alias("first"), F.max("hit").alias("last"))
    by_block = Window.partitionBy("ip").orderBy("block")
    edges = edges.select("first", "last", F.lag("last").over(by_block).alias("before"), F.lead("block").over(by_block).isNull().alias("ends"))
    entered = edges.select(F.col("before").alias("a"), F.col("first").alias("b"))
    left = edges.where("ends").select(F.col("last").alias("a"), F.lit(None).alias("b"))

    move = lambda a, b: F.struct(a.alias("from_page"), b.alias("to_page"))
    a, b, nowhere = F.col("a.page"), F.col("b.page"), F.lit(None).cast("string")
    silent = F.col("b.at") - F.col("a.at") > silence  # null at either end of a visitor's history
    moves = F.when(silent, F.array(move(a, nowhere), move(nowhere, b))).otherwise(F.array(move(a, b)))
    steps = inside.union(entered).union(left).select(F.explode(moves).alias("m"))
    return steps.groupBy("m.from_page", "m.to_page").agg(F.count(F.lit(1)).alias("moves"))


def page_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    return page_paths(read_table(spark, folder, "access_lines"))


# ---- the report restated in plain SQL over an ``access_lines`` view, for checking ----

PAGE_PATHS_SQL = f"""
WITH e AS (
  SELECT ip, event_time, line_id, string_split(url, '?')[1] AS page
  FROM (SELECT min(line_id) AS line_id FROM access_lines GROUP BY line) JOIN ({weblogs.ACCESS_LOG_TABLE_SQL}) USING (line_id)
    JOIN (SELECT line_id, event_time FROM ({weblogs.ACCESS_LOG_EVENT_TIME_SQL})) USING (line_id)
    JOIN (SELECT line_id, url FROM ({weblogs.ACCESS_LOG_REQUESTS_SQL})) USING (line_id)
  WHERE matched AND ip <> '' AND event_time IS NOT NULL
), g AS (
  SELECT *, event_time - lag(event_time) OVER w <= INTERVAL 1800 SECOND AS goes_on FROM e WINDOW w AS (PARTITION BY ip ORDER BY event_time, line_id)
), v AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY ip ORDER BY event_time, line_id ROWS UNBOUNDED PRECEDING) AS visit FROM g
), n AS (
  SELECT page, lag(page) OVER w AS before, lag(line_id) OVER w IS NULL AS opens, lead(line_id) OVER w IS NULL AS ends
  FROM v WINDOW w AS (PARTITION BY ip, visit ORDER BY event_time, line_id)
)
SELECT from_page, to_page, count(*) AS moves
FROM (SELECT before AS from_page, page AS to_page FROM n UNION ALL SELECT page, NULL FROM n WHERE ends) GROUP BY ALL
"""
