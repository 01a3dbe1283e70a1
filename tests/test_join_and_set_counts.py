"""Record pairs, membership joins, set operations on maps and catalog helpers on small tables.

The rows are made up for the test: parcels, the depots they wait in and the stamps on them.
"""

from __future__ import annotations

from lakelens.operators import joins, sets
from lakelens.sources import catalog


def test_membership_joins_keep_unmatched_rows(spark):
    parcels = spark.createDataFrame([(70, "x", ["red", "blue", "red"]), (71, "y", []), (72, "y", None), (73, "z", ["grey"])], "parcel int, depot string, stamps array<string>")
    stamps = spark.createDataFrame([("red", 5), ("blue", 9), ("gold", 40)], "stamp string, cents int")
    depots = spark.createDataFrame([("y", "Yard"), ("w", "Wharf")], "code string, title string")

    pairs = joins.record_pairs(parcels, depots, "depot", "code", "parcel", "depot").collect()
    assert sorted((r[0]["parcel"], r[1]["title"]) for r in pairs) == [(71, "Yard"), (72, "Yard")]
    inner = joins.array_contains_join(parcels, "stamps", stamps, "stamp").collect()
    assert sorted((r["parcel"], r["cents"]) for r in inner) == [(70, 5), (70, 9)]
    outer = joins.array_contains_join_outer(parcels, ["parcel"], "stamps", stamps, "stamp", "p", "s").collect()
    got = {(r["p"]["parcel"] if r["p"] else None, r["s"]["stamp"] if r["s"] else None) for r in outer}
    assert got == {(70, "red"), (70, "blue"), (71, None), (72, None), (73, None), (None, "gold")} and len(outer) == 6


def test_map_rows_are_compared_by_their_entries(spark):
    schema = "tag string, weights map<string,int>"
    one = spark.createDataFrame([("k", {"n": 1, "s": 2}), ("k", {"s": 2, "n": 1}), ("m", None)], schema)
    other = spark.createDataFrame([("k", {"s": 2, "n": 1}), ("m", {})], schema)
    plain = lambda df: sorted([(r.tag, None if r.weights is None else sorted(r.weights.items())) for r in df.collect()], key=str)
    assert len(plain(sets.union_all(one, other))) == 5
    assert len(plain(sets.union_distinct(one, other))) == 3
    assert plain(sets.intersect_distinct(one, other)) == [("k", [("n", 1), ("s", 2)])]


def test_catalog_helpers(spark, scratch_dir):
    import os
    import uuid

    db = f"cat_{uuid.uuid4().hex[:8]}"
    catalog.use_database(spark, db, os.path.join(scratch_dir, "db"))
    try:
        assert db in [r[0] for r in catalog.list_databases(spark).collect()]
        catalog.save_table(spark.range(5), "numbers")
        catalog.save_table(spark.range(3), "numbers")
        assert catalog.read_named_table(spark, f"{db}.numbers").count() == 3
        got = catalog.sql_over_view(spark, spark.range(10), "ten", "SELECT count(*) AS n FROM ten WHERE id >= :lo", lo=4)
        assert got.first()["n"] == 6
    finally:
        spark.catalog.setCurrentDatabase("default")
