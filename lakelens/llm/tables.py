"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelens.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that every executor can read, so losing
    an executor costs only the tasks it was running.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


KEY_BITS = 1 << 24


def mark_likely(df: DataFrame, key: str, among: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: false where the long ``key`` is surely not among the keys of another table.

    A bitmap of fixed size holds the other table's keys, so rows that a join would
    drop anyway need not be shuffled for it. The larger the other table, the fewer
    rows it rules out. The bitmap has at most 2**18 rows of 64 bits, whatever the
    size of either table.
    """
    place = F.pmod(F.col(key), F.lit(KEY_BITS))
    bit = F.expr("shiftleft(1L, cast(__place & 63 as int))")
    words = among.select(place.alias("__place")).groupBy(F.shiftright("__place", 6).alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    marked = df.withColumn("__place", place).withColumn("__word", F.shiftright("__place", 6)).join(F.broadcast(words), "__word", "left")
    found = F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.withColumn(flag, found).drop("__place", "__word", "__bits")
