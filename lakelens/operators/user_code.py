"""Hooks for user logic: partition-at-a-time maps, keyed combines, job metrics.

User code runs in Arrow batches (``mapInPandas``, ``applyInArrow``), never a
Python call per row. The package is shipped to the Python workers on first
use (``session.ship_package``), so library functions used inside user code
import there too. Metrics use ``DataFrame.observe``: Spark aggregates them
from successful tasks only, so retried or speculative tasks are not counted
twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakelens.session import ship_package


def add_one_by_partition(df: DataFrame, column: str, alias: str = "value") -> DataFrame:
    """Add one to an integer column, a partition's Arrow batches at a time."""

    ship_package(df.sparkSession)

    def plus_one(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({alias: pdf[column].astype("int64") + 1})

    return df.select(column).mapInPandas(plus_one, f"{alias} bigint")


def observed(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named metrics to ``df``; read them from the Observation after an action."""
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs


def combine_by_key(
    df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """User-defined keyed aggregate in two steps.

    ``combine`` turns a batch of input rows into partial rows, one per key in the
    batch. ``merge`` turns partial rows into one row per key. Both take and return
    pandas frames holding the key columns; ``merge`` has to be associative. Partial
    rows are sorted by key and merged as they come, first within each partition and
    then across them. So a task holds one batch and one key's partial row however
    many keys it has, each row is merged once, and a hot key sends no more
    rows than there are partitions.
    """

    ship_package(df.sparkSession)
    keys = list(keys)

    def combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield combine(pdf)

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last key's partial row, which the next batch may continue
        for pdf in batches:
            if not len(pdf):
                continue
            last = pdf[keys].iloc[-1]
            rows = merge(pdf if held is None else pd.concat([held, pdf], ignore_index=True))
            goes_on = ((rows[keys] == last) | (rows[keys].isna() & last.isna())).all(axis=1)
            held = rows[goes_on]
            yield rows[~goes_on]
        if held is not None:
            yield held

    partial = df.mapInPandas(combined, schema).sortWithinPartitions(*keys).mapInPandas(merged, schema)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(merged, schema)


def vectorized_function(fn: Callable[..., pd.Series], return_type: str):
    """Wrap a pandas Series function as an Arrow-batched column function."""
    return F.pandas_udf(fn, return_type)
