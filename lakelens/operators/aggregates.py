"""Aggregates: counts, means, deviations, correlation, keyed means, sketches.

All of them are built-in Spark aggregates, so every grouping gets a map-side
partial aggregate before the shuffle and a hot key costs one partial row per
input partition, never a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.session import cut_lineage


def count_rows(df: DataFrame, alias: str = "n") -> DataFrame:
    """Number of rows, nulls and repeats included."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_distinct(df: DataFrame, column: str, alias: str = "n") -> DataFrame:
    """Exact number of distinct non-null values."""
    return df.agg(F.count_distinct(F.col(column)).alias(alias))


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.05, alias: str = "n") -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values at relative error ``rsd``."""
    return df.agg(F.approx_count_distinct(F.col(column), rsd).alias(alias))


def mean_stddev(df: DataFrame, column: str) -> DataFrame:
    """Mean and sample standard deviation of the non-null values."""
    c = F.col(column).cast("double")
    return df.agg(F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"))


def sum_of_sum(df: DataFrame, a: str, b: str, alias: str) -> DataFrame:
    """Sum of ``a + b``; rows where either is null add nothing.

    Integer sums stay exact; an overflow raises under ANSI mode instead of
    wrapping.
    """
    return df.agg(F.sum(F.col(a) + F.col(b)).alias(alias))


def group_count(df: DataFrame, *keys: str, alias: str = "n") -> DataFrame:
    """Rows per key; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def pearson(df: DataFrame, a: str, b: str, nulls: str = "zero", alias: str = "corr") -> DataFrame:
    """Pearson correlation of two columns.

    ``nulls='zero'`` reads a missing value as 0 and counts every row;
    ``nulls='skip'`` counts only rows with both values. The result is null with
    fewer than two counted rows or when either side is constant, and is clamped
    to [-1, 1] against rounding.
    """
    if nulls not in ("zero", "skip"):
        raise ValueError("nulls must be 'zero' or 'skip'")
    x = F.col(a).cast("double")
    y = F.col(b).cast("double")
    if nulls == "zero":
        x, y = F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0))
        rows = df
    else:
        rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    # corr() divides by zero on a constant column under ANSI mode, so the
    # coefficient is assembled from its parts with a null-safe division.
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("sx"),
        F.stddev_samp(y).alias("sy"),
    )
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    guarded = (
        F.when((F.col("n") < 2) | (F.col("sx") == 0) | (F.col("sy") == 0), F.lit(None))
        .when(F.isnan(r), F.lit(None))
        .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    )
    return stats.select(guarded.cast("double").alias(alias))


def mean_null_as_zero(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Whole-number mean counting null as 0, the division truncated; a double."""
    total = F.sum(F.coalesce(F.col(column), F.lit(0)).cast("long"))
    return df.agg(total.alias("_t"), F.count(F.lit(1)).alias("_n")).select(
        F.when(F.col("_n") > 0, F.expr("_t div _n").cast("double")).alias(alias)
    )


def keyed_mean(df: DataFrame, key: str, value: str, key_alias: str | None = None) -> DataFrame:
    """Mean per key from mergeable (sum, count) pairs, over rows with both present."""
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    return (
        rows.groupBy(F.col(key).alias(key_alias or key))
        .agg(F.sum(F.col(value).cast("double")).alias("total"), F.count(F.lit(1)).alias("n"))
        .withColumn("mean", F.col("total") / F.col("n"))
    )


def min_record(df: DataFrame, value: str, tie_breaks: Sequence[str] = ()) -> DataFrame:
    """The whole record with the smallest ``value``; ties go by ``tie_breaks``.

    Rows with a null value are skipped. Planned as a bounded top-1: each task
    keeps its own best row and only those reach the final step.
    """
    order: list[Column] = [F.col(value).asc()] + [F.col(t).asc_nulls_last() for t in tie_breaks]
    return df.where(F.col(value).isNotNull()).orderBy(*order).limit(1)


def sketch_distinct(df: DataFrame, column: str, group: str, lg_config_k: int) -> DataFrame:
    """Distinct estimate from one HLL sketch per ``group``, merged, beside the exact count.

    Each group's sketch is built by a partial aggregate, so a hot group never
    lands whole in one task; the union of sketches is a tiny second aggregate.
    The exact count comes from the distinct values, fed through the same final
    aggregate so the two figures come out in one row without a join.
    Returns ``estimate`` and ``exact``.
    """
    sketches = df.groupBy(group).agg(
        F.hll_sketch_agg(F.col(column), lg_config_k).alias("sketch")
    ).select("sketch", F.lit(None).cast("string").alias("value"))
    values = (
        df.where(F.col(column).isNotNull())
        .select(F.col(column).cast("string").alias("value"))
        .distinct()
        .select(F.lit(None).cast("binary").alias("sketch"), "value")
    )
    return sketches.unionByName(values).agg(
        F.hll_sketch_estimate(F.hll_union_agg(F.col("sketch"), True)).alias("estimate"),
        F.count(F.col("value")).alias("exact"),
    )


def sketch_distinct_many(df: DataFrame, column: str, group: str, lg_config_ks) -> DataFrame:
    """``sketch_distinct`` for several sketch sizes in one pass; one row per size (``lg``).

    ``df`` is read once: its distinct (group, value) pairs feed both figures.
    """
    lgs = list(lg_config_ks)
    df = cut_lineage(df.select(group, column).distinct())
    sketches = df.groupBy(group).agg(
        *[F.hll_sketch_agg(F.col(column), lg).alias(f"s{lg}") for lg in lgs]
    ).select(*[f"s{lg}" for lg in lgs], F.lit(None).cast("string").alias("value"))
    values = (
        df.where(F.col(column).isNotNull())
        .select(F.col(column).cast("string").alias("value"))
        .distinct()
        .select(*[F.lit(None).cast("binary").alias(f"s{lg}") for lg in lgs], "value")
    )
    merged = sketches.unionByName(values).agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(F.col(f"s{lg}"), True)).alias(f"e{lg}") for lg in lgs],
        F.count(F.col("value")).alias("exact"),
    )
    rows = F.array(*[F.struct(F.lit(lg).alias("lg"), F.col(f"e{lg}").alias("estimate")) for lg in lgs])
    return merged.select(F.inline(rows), "exact")
