"""File and database round trips, and streams checked against their batch results."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from lakelens.plans import cars, rides
from lakelens.sources import files
from lakelens.streaming import launcher
from lakelens.tables import read_table

from .helpers import as_bag


def test_tsv_roundtrip_keeps_nulls_and_spaces(spark, scratch_dir):
    df = spark.createDataFrame(
        [("AB", " Jan  1 2000 ", 1.5), ("CD", None, None)], "symbol string, quote_date string, price double"
    )
    out = os.path.join(scratch_dir, "tsv")
    files.write_csv(df, out, sep="\t")
    files.write_csv(df, out, sep="\t")
    back = files.read_csv(spark, out, schema="symbol string, quote_date string, price double", sep="\t")
    assert as_bag(back.collect()) == as_bag(df.collect())


def test_table_from_rows_checks_types(spark):
    rows = [("a b 1", 20.0, 4, 100.0, 90, 2000, 12.0, "1970-01-01", "USA"), (None,) * 9]
    assert cars.table_from_rows(spark, rows).count() == 2
    with pytest.raises(Exception):
        cars.table_from_rows(spark, [("a", "not a number", 4, 1.0, 1, 1, 1.0, "y", "o")])
    named = cars.table_from_rows(spark, [(1, "x")], names=["a", "b"])
    assert named.columns == ["a", "b"]


def _write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_launcher_rejects_unknown_choice(spark, scratch_dir):
    with pytest.raises(ValueError):
        launcher.run(spark, 9, scratch_dir, scratch_dir)


@pytest.mark.parametrize("choice, report", [(1, rides.driver_counts), (2, rides.driver_averages)])
def test_launcher_keeps_seconds_whole_over_batches(spark, data_root, scratch_dir, choice, report):
    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "ride_feed")
    folder, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    for part in (0, 1):
        feed.where(f"pmod(hash(line), 2) = {part}").write.mode("append").parquet(folder)
        launcher.run(spark, choice, folder, out).awaitTermination()
    want = report(rides.ride_events(feed))
    got = spark.read.parquet(f"{out}/results")
    assert got.count() == want.count()
    keys = ["batch_time", "driver_id", "events"]
    assert as_bag(got.select(keys).collect()) == as_bag(want.select(keys).collect())


def test_launcher_writes_text(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    _write_lines(folder, "a.txt", ["b a b"])
    launcher.run(spark, 3, folder, out, source="text", sink="text").awaitTermination()
    assert sorted(r.value for r in spark.read.text(f"{out}/results").collect()) == ["(a,1)", "(b,2)"]
