"""Joins Spark has no single operator for.

``array_contains_join`` joins rows whose array holds the other side's key.
Written as a predicate, Catalyst can only plan it as a nested loop over all
pairs; exploding the distinct array elements turns it into an equi-join that
shuffles (or broadcasts) like any other. Skewed keys on the exploded side are
split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ELEMENT = "__element"


def _elements(left: DataFrame, array_col: str) -> DataFrame:
    return left.withColumn(_ELEMENT, F.explode(F.array_distinct(F.col(array_col))))


def array_contains_join(
    left: DataFrame, array_col: str, right: DataFrame, key_col: str
) -> DataFrame:
    """Inner join of (left, right) pairs where ``left[array_col]`` contains ``right[key_col]``.

    Repeated elements in an array do not multiply rows; null elements and null
    keys never match. Output: all left columns, then all right columns.
    """
    exploded = _elements(left, array_col).where(F.col(_ELEMENT).isNotNull())
    return exploded.join(right, exploded[_ELEMENT] == right[key_col], "inner").drop(_ELEMENT)


def array_contains_join_outer(
    left: DataFrame,
    left_id: Sequence[str],
    array_col: str,
    right: DataFrame,
    key_col: str,
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """Full outer array-membership join of whole records.

    Each side comes back as one struct column, null as a whole where that side
    is absent. ``left_id`` must identify left rows (it decides which left rows
    found a partner). The result is the inner pairs, plus left rows matching
    nothing, plus right rows matched by nothing; an ``explode_outer`` with an
    outer join would invent extra unmatched rows instead.
    """
    left_rec = left.select(*left_id, F.struct(*left.columns).alias(left_name), array_col)
    right_rec = right.select(key_col, F.struct(*right.columns).alias(right_name))
    exploded = (
        _elements(left_rec, array_col)
        .where(F.col(_ELEMENT).isNotNull())
        .select(*left_id, left_name, _ELEMENT)
    )
    pairs = exploded.join(
        right_rec, exploded[_ELEMENT] == right_rec[key_col], "inner"
    ).select(*left_id, left_name, right_name, right_rec[key_col].alias("__key"))
    matched_left = pairs.select(*left_id).distinct()
    matched_right = pairs.select(F.col("__key").alias(key_col)).distinct()
    lonely_left = left_rec.join(matched_left, list(left_id), "left_anti").select(
        left_name, F.lit(None).cast(right_rec.schema[right_name].dataType).alias(right_name)
    )
    lonely_right = right_rec.join(matched_right, key_col, "left_anti").select(
        F.lit(None).cast(left_rec.schema[left_name].dataType).alias(left_name), right_name
    )
    return pairs.select(left_name, right_name).unionByName(lonely_left).unionByName(lonely_right)


def record_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_name: str = "left",
    right_name: str = "right",
    how: str = "inner",
) -> DataFrame:
    """Join two tables keeping each side whole as one struct column."""
    lrec = left.select(F.col(left_key).alias("__lk"), F.struct(*left.columns).alias(left_name))
    rrec = right.select(F.col(right_key).alias("__rk"), F.struct(*right.columns).alias(right_name))
    return lrec.join(rrec, lrec["__lk"] == rrec["__rk"], how).select(left_name, right_name)
