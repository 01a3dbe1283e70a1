"""Operators on small hand-built tables, checked against brute-force answers."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from lakelens.operators import aggregates, joins, nulls, ordering, sets, user_code

from .helpers import as_bag

LEFT_ROWS = [
    (1, [10, 20, 20]),  # repeated element
    (2, [30]),  # matches nothing
    (3, []),  # empty array
    (4, None),  # null array
    (5, [10, None]),  # null element
    (6, [20]),
]
RIGHT_ROWS = [(10, "a"), (20, "b"), (40, "c"), (None, "d")]


def _sides(spark):
    left = spark.createDataFrame(LEFT_ROWS, "id bigint, arr array<bigint>")
    right = spark.createDataFrame(RIGHT_ROWS, "k bigint, name string")
    return left, right


def _naive_pairs():
    return [
        (lid, arr, k, name)
        for (lid, arr), (k, name) in itertools.product(LEFT_ROWS, RIGHT_ROWS)
        if arr is not None and k is not None and k in arr
    ]


def test_array_contains_join_equals_brute_force(spark):
    left, right = _sides(spark)
    got = joins.array_contains_join(left, "arr", right, "k").collect()
    assert as_bag(got) == as_bag(_naive_pairs())


def test_array_contains_join_is_an_equi_join(spark):
    left, right = _sides(spark)
    plan = joins.array_contains_join(left, "arr", right, "k")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_array_contains_join_outer_equals_brute_force(spark):
    left, right = _sides(spark)
    got = joins.array_contains_join_outer(left, ["id"], "arr", right, "k", "l", "r").collect()
    pairs = _naive_pairs()
    matched_left = {p[0] for p in pairs}
    matched_right = {p[2] for p in pairs}
    want = [((a, b), (c, d)) for a, b, c, d in pairs]
    want += [((lid, arr), None) for lid, arr in LEFT_ROWS if lid not in matched_left]
    want += [(None, (k, n)) for k, n in RIGHT_ROWS if k not in matched_right]
    assert as_bag(got) == as_bag(want)


def test_map_set_operations_compare_by_content(spark):
    schema = "name string, miles map<string,double>"
    a = spark.createDataFrame(
        [("x", {"city": 1.0, "highway": 2.0}), ("y", {"city": None}), ("y", {"city": None}), (None, None)], schema
    )
    b = spark.createDataFrame(
        [("x", {"highway": 2.0, "city": 1.0}), ("z", {"city": 3.0}), (None, None)], schema
    )
    b = b.select("name", F.map_from_entries(F.reverse(F.map_entries("miles"))).alias("miles"))
    assert sets.union_all(a, b).count() == 7
    union = as_bag(sets.union_distinct(a, b).collect())
    assert len(union) == 4
    inter = as_bag(sets.intersect_distinct(a, b).collect())
    assert inter == as_bag([("x", {"city": 1.0, "highway": 2.0}), (None, None)])


def test_positions_are_gap_free_across_partitions(spark):
    rows = [(i % 7 if i % 5 else None, f"t{i % 3}") for i in range(200)]
    df = spark.createDataFrame(rows, "v int, t string").repartition(5)
    got = ordering.with_positions(df, [F.col("v").desc_nulls_last(), F.col("t").asc()]).collect()
    assert [r["pos"] for r in got] == list(range(1, 201))
    keys = [(-(r["v"]) if r["v"] is not None else 1, r["t"]) for r in got]
    assert keys == sorted(keys)


def test_top_k_with_fewer_rows_than_k(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    got = ordering.top_k(df, 10, [F.col("v").desc()]).collect()
    assert [(r["rank"], r["v"]) for r in got] == [(1, 3), (2, 2), (3, 1)]


def test_pearson_null_handling_and_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 6.0), (None, 1.0)], "a double, b double")
    skip = aggregates.pearson(df, "a", "b", nulls="skip").first()["corr"]
    assert abs(skip - 1.0) < 1e-12
    zero = aggregates.pearson(df, "a", "b", nulls="zero").first()["corr"]
    assert -1.0 <= zero <= 1.0 and abs(zero - 1.0) > 1e-3
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "a double, b double")
    assert aggregates.pearson(const, "a", "b").first()["corr"] is None
    one = spark.createDataFrame([(1.0, 5.0)], "a double, b double")
    assert aggregates.pearson(one, "a", "b").first()["corr"] is None


def test_truncated_mean_with_nulls_and_empty_input(spark):
    df = spark.createDataFrame([(10,), (None,), (5,)], "hp bigint")
    assert aggregates.mean_null_as_zero(df, "hp", "m").first()["m"] == 5.0
    empty = spark.createDataFrame([], "hp bigint")
    assert aggregates.mean_null_as_zero(empty, "hp", "m").first()["m"] is None


def test_sum_of_sum_skips_incomplete_rows(spark):
    df = spark.createDataFrame([(1, 2), (None, 5), (3, None), (4, 4)], "a bigint, b bigint")
    assert aggregates.sum_of_sum(df, "a", "b", "t").first()["t"] == 11


def test_min_record_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("B", "Jan 2 2000", 1.0), ("A", None, 1.0), ("A", "Jan 1 2000", 1.0), ("C", "x", None)],
        "symbol string, quote_date string, price double",
    )
    got = aggregates.min_record(df, "price", ("symbol", "quote_date")).collect()
    assert [tuple(r) for r in got] == [("A", "Jan 1 2000", 1.0)]


def test_fill_defaults_keeps_blank_text_and_types(spark):
    df = spark.createDataFrame([(None, None, ""), (7.5, 80, None)], "imdb double, rt bigint, director string")
    got = nulls.fill_defaults(df, {"imdb": 0.0, "rt": 10, "director": "Unknown"}).collect()
    assert [tuple(r) for r in got] == [(0.0, 10, ""), (7.5, 80, "Unknown")]


def test_sketch_estimate_within_bound_and_merge_equals_direct(spark):
    rows = [(f"node-{i % 4}", f"10.0.{i % 97}.{i % 251}") for i in range(5000)]
    df = spark.createDataFrame(rows, "node string, ip string")
    exact = df.select("ip").distinct().count()
    for lg in (4, 18):
        got = aggregates.sketch_distinct(df, "ip", "node", lg).first()
        assert got["exact"] == exact
        assert abs(got["estimate"] - exact) / exact <= 4 * 1.04 / (2**lg) ** 0.5
        direct = df.agg(F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg))).first()[0]
        assert abs(direct - got["estimate"]) / exact <= 4 * 1.04 / (2**lg) ** 0.5


def test_combine_by_key_does_not_depend_on_partitioning(spark):
    import pandas as pd

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby("k", as_index=False).agg(v=("v", "sum"))

    rows = [(i % 3, i) for i in range(100)]
    want = {k: sum(v for kk, v in rows if kk == k) for k in range(3)}
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(parts)
        got = user_code.combine_by_key(df, ["k"], total, total, "k bigint, v bigint").collect()
        assert {r["k"]: r["v"] for r in got} == want


def test_add_one_by_partition_and_observed_metric(spark):
    df = spark.range(0, 101).repartition(3)
    out, obs = user_code.observed(
        user_code.add_one_by_partition(df, "id"), "evens", even_seen=F.count_if(F.col("value") % 2 == 0)
    )
    assert sorted(r["value"] for r in out.collect()) == list(range(1, 102))
    assert obs.get["even_seen"] == 50


def test_combine_by_key_merges_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:

        def total(pdf):
            return pdf.groupby("k", as_index=False).agg(v=("v", "sum"))

        df = spark.range(0, 1000, 1, 4).selectExpr("id % 3 AS k", "id AS v")
        got = user_code.combine_by_key(df, ["k"], total, total, "k bigint, v bigint").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.k, r.v) for r in got) == [(k, sum(range(k, 1000, 3))) for k in range(3)]
