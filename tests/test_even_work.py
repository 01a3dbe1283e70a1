"""Work stays even and bounded: database slices, keyed combines, positions, stream history."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import functions as F

from lakelens.operators.ordering import with_positions
from lakelens.operators.user_code import combine_by_key


def test_keyed_combine_with_more_keys_than_a_batch(spark):
    rows = spark.range(120_000).select((F.col("id") % 50_000 + F.when(F.col("id") % 4 == 0, 0).otherwise(1)).alias("k"), F.lit(1).alias("n"))
    rows = rows.withColumn("k", F.when(F.col("k") > 40_000, 0).otherwise(F.col("k")))  # one hot key

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby("k", as_index=False, sort=False)["n"].sum()

    got = combine_by_key(rows.repartition(3), ["k"], add, add, "k long, n long")
    want = rows.groupBy("k").agg(F.sum("n").alias("n"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_positions_come_in_order_without_a_second_sort(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("v")).repartition(5)
    placed = with_positions(rows, [F.desc("v")])
    got = placed.collect()
    assert [r.pos for r in got] == list(range(1, 5001)) and [r.v for r in got] == sorted((r.v for r in got), reverse=True)
    assert "rangepartitioning" not in placed._jdf.queryExecution().executedPlan().toString()
