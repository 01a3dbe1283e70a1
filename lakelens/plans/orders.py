"""Order and part reports built on array-membership joins.

Each order carries the array of part keys of its line items; a part matches an
order when the order's array contains the part key. The joins run as
equi-joins on the exploded, de-duplicated array elements (see
``operators.joins``), never as a nested loop over all order-part pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.operators import joins
from lakelens.tables import read_table

# Parts taking part in the membership reports: those of size 10 or less.
MAX_PART_SIZE = 10


def orders_with_parts(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One row per order: o_orderkey and the array of its line items' part keys.

    Orders without line items get an empty array. The arrays are built by a
    grouped aggregate with a partial step, so a large order never ships its
    line items to one place before they are combined.
    """
    parts = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.collect_list("l_partkey").alias("parts")
    )
    return orders.select("o_orderkey").join(parts, "o_orderkey", "left").select(
        "o_orderkey", F.coalesce(F.col("parts"), F.array().cast("array<bigint>")).alias("parts")
    )


def small_parts(part: DataFrame, max_size: int = MAX_PART_SIZE) -> DataFrame:
    return part.where(F.col("p_size") <= max_size).select("p_partkey", "p_name", "p_size")


def order_parts_array_join(spark: SparkSession, folder: str) -> DataFrame:
    """(order, part) pairs where the order's part-key array contains the part key."""
    orders = orders_with_parts(read_table(spark, folder, "orders"), read_table(spark, folder, "lineitem"))
    parts = small_parts(read_table(spark, folder, "part"))
    return joins.array_contains_join(orders, "parts", parts, "p_partkey").select(
        "o_orderkey", "p_partkey", "p_name"
    )


def order_parts_pairs_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer membership join of whole order and part records."""
    orders = orders_with_parts(read_table(spark, folder, "orders"), read_table(spark, folder, "lineitem"))
    parts = small_parts(read_table(spark, folder, "part"))
    return joins.array_contains_join_outer(
        orders, ["o_orderkey"], "parts", parts, "p_partkey", left_name="order", right_name="part"
    )


# ---- the reports restated in plain SQL over the table views, for checking ----

ORDER_PARTS_ARRAY_JOIN_SQL = """
SELECT o.o_orderkey, p.p_partkey, p.p_name
FROM orders o
JOIN (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem) l ON l.l_orderkey = o.o_orderkey
JOIN part p ON p.p_partkey = l.l_partkey
WHERE p.p_size <= 10
"""
