"""Shuffle a table into shards with a Feistel permutation over global row numbers.

Rows are numbered in id order. The permutation scrambles these numbers within the
table's size: a Feistel network permutes the next power of four, and a number that
lands outside is sent through again until it falls inside. The scrambled number
gives shard and slot by division alone, so where any row lies can be computed from
its number, the row count and the seed, without looking at the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm.tables import stored
from lakelens.llm.words import mix
from lakelens.session import ship_package
from lakelens.tables import read_table

SHARDS = 24
SEED = 2024
ROUNDS = 6


def scramble(numbers: np.ndarray, size: int, seed: int = SEED) -> np.ndarray:
    """A permutation of 0 to ``size`` - 1, applied to each number."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(ROUNDS))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def number_rows(df: DataFrame, *order: str, name: str = "row_number") -> DataFrame:
    """Add a column ``name``, gapless from 0 in the given order, without one task for all rows."""
    parts = df.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = stored(parts.withColumn("__place", F.monotonically_increasing_id()), "sorted-rows")
    # The id holds the number of the sorted part above its lower 33 bits.
    sizes = parts.groupBy(F.shiftright("__place", 33).alias("__part")).count().orderBy("__part").collect()
    before, total = [], 0
    for part, count in sizes:
        before.append((part, total))
        total += count
    offsets = df.sparkSession.createDataFrame(before, "__part long, __before long")
    numbered = parts.withColumn("__part", F.shiftright("__place", 33)).join(F.broadcast(offsets), "__part")
    return numbered.withColumn(name, F.col("__before") + F.col("__place").bitwiseAND(2**33 - 1)).drop("__part", "__before", "__place")


def assign_shards(df: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; shards differ by one row at most.

    ``order`` must tell rows apart, up to rows that are equal in all columns given:
    then the result is the same on every run. Nulls sort first. An empty table
    stays empty. Columns named ``shard`` or ``slot`` are replaced; they may take part in ``order``.
    """
    ship_package(df.sparkSession)
    numbered = number_rows(df, *order, name="__row")
    size = numbered.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(scramble(numbers.to_numpy(), size, seed))

    placed = numbered.withColumn("__place", place("__row")).drop("__row")
    return placed.withColumns({"shard": (F.col("__place") % shards).cast("int"), "slot": F.floor(F.col("__place") / shards).cast("long")}).drop("__place")


def write_shards(df: DataFrame, path: str, order: list[str], shards: int = SHARDS, seed: int = SEED) -> None:
    """Write a shuffled copy of a table, one folder for each shard, rows in slot order."""
    placed = assign_shards(df, order, shards, seed)
    placed.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a shuffle over 24 shards of equal row counts.

    Each row carries the size (UTF-8 bytes and eight more) and CRC-32 of its text.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, folder, "documents")
    documents = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(documents, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
