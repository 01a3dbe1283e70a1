"""Global order, positions and top-k.

``with_positions`` numbers rows 1..N in a global order without a window over
the whole table (which would pull every row into one task): the table is
range-partitioned and sorted, each row gets a partition-local index, and a tiny
table of per-partition counts turns those into global offsets. The sorted copy
is checkpointed first so both uses read identical rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelens.session import cut_lineage


def sort_rows(df: DataFrame, *order: Column) -> DataFrame:
    """Global sort (range-partitioned, so it scales past one task)."""
    return df.orderBy(*order)


def with_positions(df: DataFrame, order: Sequence[Column], alias: str = "pos") -> DataFrame:
    """Add a 1-based position in the given global order, gap-free.

    Returned rows are in position order: they come from the stored partitions of the
    one sort, one after the other, so no second sort is needed.
    """
    sorted_df = df.orderBy(*order).withColumn("__part", F.spark_partition_id()).withColumn(
        "__rid", F.monotonically_increasing_id()
    )
    sorted_df = cut_lineage(sorted_df)
    counts = sorted_df.groupBy("__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__rid").alias("__first")
    )
    # One row per partition: the window below runs over a table of partition counts only.
    offsets = counts.select(
        "__part",
        "__first",
        (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"),
    )
    numbered = sorted_df.join(F.broadcast(offsets), "__part").withColumn(
        alias, F.col("__offset") + (F.col("__rid") - F.col("__first")) + F.lit(1)
    )
    return numbered.drop("__part", "__rid", "__offset", "__first")


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_alias: str = "rank") -> DataFrame:
    """First ``k`` rows in the given order, numbered 1..k.

    ``orderBy().limit(k)`` plans as a bounded top-k: each task keeps k rows, so
    the numbering window only ever sees k rows.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_alias, F.row_number().over(Window.orderBy(*order)))


def any_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows (all if fewer), for a quick look."""
    return df.limit(n)
