"""Null handling: fallbacks, dropping, filling and the SQL null functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_present(*cols: Column) -> Column:
    """The first non-null of the given expressions."""
    return F.coalesce(*cols)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any of ``columns`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(columns) if columns else None)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column; other columns keep their nulls.

    Written as ``coalesce`` per column so each default keeps its column's type
    (``na.fill`` silently skips a column whose type differs from the value's).
    """
    cols = []
    for name in df.columns:
        if name in defaults:
            dtype = df.schema[name].dataType
            cols.append(F.coalesce(F.col(name), F.lit(defaults[name]).cast(dtype)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def null_function_columns(r: Column, i: Column) -> dict[str, Column]:
    """``ifnull``, ``nvl``, ``nullif`` and ``nvl2`` of two expressions, side by side."""
    return {
        "ifnull": F.ifnull(r, i),
        "nvl": F.nvl(r, i),
        "nullif": F.nullif(r, i),
        "nvl2": F.nvl2(r, i, F.lit(0.0)),
    }
