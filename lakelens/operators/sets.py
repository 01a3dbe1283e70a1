"""Set operations over rows that hold map columns.

Spark refuses ``UNION``/``INTERSECT``/``DISTINCT`` on map columns because maps
have no order. Each map is turned into its entries sorted by key (an array of
structs, which does compare), the set operation runs on that, and the maps are
rebuilt afterwards. Two maps with the same entries in different insertion
orders therefore compare equal. Null equals null, as in every Spark set
operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _map_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]


def maps_to_entries(df: DataFrame) -> DataFrame:
    """Replace every map column by its entries sorted by key."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            cols.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def entries_to_maps(df: DataFrame, like: DataFrame) -> DataFrame:
    """Undo ``maps_to_entries`` for the map columns of ``like``."""
    maps = set(_map_columns(like))
    return df.select(
        *[F.map_from_entries(F.col(c)).alias(c) if c in maps else F.col(c) for c in df.columns]
    )


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional union keeping duplicates; map columns are fine here."""
    return a.union(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Duplicate-free union, comparing maps by content."""
    return entries_to_maps(maps_to_entries(a).union(maps_to_entries(b)).distinct(), a)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Duplicate-free intersection, comparing maps by content."""
    return entries_to_maps(maps_to_entries(a).intersect(maps_to_entries(b)), a)
