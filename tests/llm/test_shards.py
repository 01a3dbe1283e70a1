"""The shuffle into shards against its law and a plain permutation; columns with clashing names."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np

from lakelens.llm import shuffle_shards


def test_report_keeps_its_law(spark, scratch_dir):
    texts = [None, "", "é", "same", "same", *(f"text {i}" * (i % 7) for i in range(200))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = shuffle_shards.document_shards_job(spark, scratch_dir).collect()
    data = [(t or "").encode() for t in texts]
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == [(i, len(x) + 8, zlib.crc32(x)) for i, x in enumerate(data)]
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} <= {len(texts) // 24, len(texts) // 24 + 1}
    places = shuffle_shards.scramble(np.arange(len(texts)), len(texts))  # ids are row numbers here
    assert {r.doc_id: (r.shard, r.slot) for r in rows} == {i: (p % 24, p // 24) for i, p in enumerate(places.tolist())}


def test_clashing_columns_are_kept_or_replaced(spark):
    table = spark.createDataFrame([(i, 90 + i, "a", "b") for i in range(10)], "id long, row_number long, shard string, slot string")
    placed = shuffle_shards.assign_shards(table, ["id"], 3)
    assert placed.columns == table.columns
    assert {(r.id, r.row_number) for r in placed.collect()} == {(i, 90 + i) for i in range(10)}
    assert sorted(r.shard for r in placed.collect()) == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]
