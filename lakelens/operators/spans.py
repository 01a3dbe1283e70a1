"""Spans of time per key: half-open stretches from a start up to, but not including, an end.

Spans with the same key and start are reduced to the longest before any window,
so a key holds at most one row per distinct start, however often its rows repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def covered_until(keys: Sequence[str], start: str, end: str) -> Column:
    """The latest end among the key's spans that start before this one; null for the first."""
    before = Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    return F.max(end).over(before)


def merged_spans(spans: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Join each key's overlapping and touching spans into unbroken ones.

    Spans that end where they start, or before, cover nothing and are left out,
    as are those without a start or an end.
    """
    longest = spans.where(F.col(start) < F.col(end)).groupBy(*keys, start).agg(F.max(end).alias(end))
    until = covered_until(keys, start, end)
    opens = longest.withColumn("__opens", F.when(until.isNull() | (F.col(start) > until), F.col(start)))
    so_far = Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, 0)
    runs = opens.withColumn("__run", F.max("__opens").over(so_far))
    return runs.groupBy(*keys, F.col("__run").alias(start)).agg(F.max(end).alias(end)).select(*keys, start, end)
