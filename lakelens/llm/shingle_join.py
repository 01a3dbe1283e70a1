"""Link texts that share most of their word n-grams.

A text is the set of its runs of four words. All runs have one order, the rarest
first. Two sets that overlap by 85 % must then share a run in their prefixes, the
first 15 % or so. Texts that meet at a run are compared only if their sizes, the
places of that run (what follows must suffice) and the spread of all their runs
over stretches of hash values allow the overlap. What remains is verified, each
pair once. Runs that stand for the same texts are looked at once, at the first.

Where many texts meet, each is compared with the one that meets most others. Those
that don't link with it are compared with the whole crowd, in tiles of many
texts against many, which return only as many links as they have texts. Texts with
equal sets are one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm.components import connected_components
from lakelens.llm.near_copies import tile_links
from lakelens.llm.tables import mark_likely, stored
from lakelens.llm.words import NOT_SPACE, byte_views, mix, run_hashes, slices, word_spans
from lakelens.session import ship_package
from lakelens.tables import read_table

RUN_WORDS = 4
PERCENT = 85
COUNTER_BITS = 24  # with fewer counters, common runs of a large corpus look as rare as all others
STRETCHES = 32
FEW = 32  # texts that meet at a run up to which pairs are listed
TILE_TEXTS, TILE_RUNS = 1024, 1 << 18  # about what one side of a tile holds, or one longer text

_u64 = np.uint64


def text_runs(data: np.ndarray, length: int = RUN_WORDS) -> np.ndarray:
    """The distinct word runs of a text as sorted hashes; a shorter text is one run."""
    words = word_spans(data, NOT_SPACE)[2]
    return np.unique(run_hashes(words, min(length, max(1, len(words)))))


def _all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in slices(batches, "text"):
        yield batch, [np.zeros(0, dtype=np.uint64) if x is None else text_runs(x) for x in byte_views(batch.column("text"))]


def run_classes(texts: DataFrame) -> np.ndarray:
    """For each counter, in how many texts its runs occur, as a power of two; over all texts.

    Tasks leave out what they counted once. That keeps their messages in proportion to
    the texts, and runs that occur here and there from hiding which are common.
    """
    piece = 1 << (COUNTER_BITS // 2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int32)
        for _, runs in _all_runs(batches):
            np.add.at(counts, (np.concatenate(runs) >> _u64(64 - COUNTER_BITS)).astype(np.int64), 1)
        found = np.flatnonzero(counts > 1)
        pieces, starts = np.unique(found // piece, return_index=True)
        offsets = pa.array(np.append(starts, len(found)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (found % piece, counts[found])]
        yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.int64()), *lists], names=["piece", "places", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, places, counts in zip(batch.column("piece").to_pylist(), batch.column("places"), batch.column("counts"), strict=True):
                sums.setdefault(at, np.zeros(piece, dtype=np.int64))[places.values.to_numpy()] += counts.values.to_numpy()
        classes = [np.log2(np.maximum(x, 1)).astype(np.uint8).tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array(classes, pa.binary())], names=["piece", "classes"])

    counted = texts.select("text").mapInArrow(count, "piece long, places array<int>, counts array<int>")
    total = np.zeros(((1 << COUNTER_BITS) // piece, piece), dtype=np.uint8)
    for at, classes in counted.repartition("piece").mapInArrow(add, "piece long, classes binary").collect():
        total[at] = np.frombuffer(classes, dtype=np.uint8)
    return np.minimum(total.ravel(), 31)


def rare_prefix(runs: np.ndarray, classes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The first runs of a set, rarest first, of which every set that overlaps enough shares one."""
    order = (classes[(runs >> _u64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64) << _u64(58)) | (runs >> _u64(6))
    return np.sort(order)[: len(runs) - -(-len(runs) * percent // 100) + 1].view(np.int64)


def _least_shared(percent: int) -> Column:
    """How many runs texts with sets of ``size_a`` and ``size_b`` must share."""
    return F.ceil(percent * (F.col("size_a") + F.col("size_b")) / F.lit(100 + percent))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    pairs = pairs.join(sets.select(F.col("node").alias("a"), F.col("bag").alias("bag_a")), "a")
    pairs = pairs.join(sets.select(F.col("node").alias("b"), F.col("bag").alias("bag_b")), "b")
    shared = F.size(F.array_intersect("bag_a", "bag_b"))
    return pairs.where(100 * shared >= percent * (F.size("bag_a") + F.size("bag_b") - shared)).select("a", "b")


def _listed_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts that meet at a run and pass the filters on length, position and spread."""
    side = lambda x: members.select("token", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "at", "size", "spread")))
    least = _least_shared(percent)
    length = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    position = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b")) >= least
    apart = F.aggregate(F.zip_with("spread_a", "spread_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda x, y: x + y)
    pairs = side("a").join(side("b"), "token").where("node_a < node_b").where(length & position)
    pairs = pairs.where(apart <= F.col("size_a") + F.col("size_b") - 2 * least)
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def may_overlap(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose runs spread alike over many stretches of hash values, more of them for longer texts.

    Two sets differ by at least as many runs as their counts per stretch do.
    """
    for x in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("counts").alias(f"counts_{x}")), x)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("counts_a").to_pylist(), batch.column("counts_b").to_pylist(), batch.column("most").to_pylist(), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([count_difference(x, y) <= most for x, y, most in rows], pa.bool_()))

    most = (F.col("size_a") + F.col("size_b") - 2 * _least_shared(percent)).alias("most")
    return pairs.select("a", "b", "counts_a", "counts_b", most).mapInArrow(run, "a long, b long")


def count_runs(runs: np.ndarray) -> bytes:
    """How many runs fall in each stretch, at most 255; a stretch holds 16 or fewer on average."""
    stretches = max(STRETCHES, 1 << (len(runs) >> 4).bit_length())
    return np.minimum(np.bincount((runs & _u64(stretches - 1)).astype(np.int64), minlength=stretches), 255).astype(np.uint8).tobytes()


def count_difference(x: bytes, y: bytes) -> int:
    """A number that the runs in which two sets differ can't stay below, from their counts."""
    few = min(len(x), len(y))
    x, y = (np.minimum(np.frombuffer(c, dtype=np.uint8).reshape(-1, few).sum(axis=0, dtype=np.int64), 255) for c in (x, y))
    return int(np.abs(x - y).sum())


def _links_outside(crowds: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of the texts that don't link with the hub of their crowd, to all of the crowd."""
    inside = links.union(links.select("b", "a")).toDF("node", "hub").withColumn("inside", F.lit(True))
    named = crowds.join(inside, ["node", "hub"], "left").join(sets.select("node", F.size("bag").alias("size")), "node")
    named = named.select("hub", "node", "size", (F.col("inside").isNull() & (F.col("node") != F.col("hub"))).alias("outside"))
    tiles = lambda texts, runs: F.greatest(F.ceil(texts / TILE_TEXTS), F.ceil(runs / TILE_RUNS))
    sizes = named.groupBy("hub").agg(
        tiles(F.count_if("outside"), F.sum(F.when(F.col("outside"), F.col("size")))).alias("rows"),
        tiles(F.count("*"), F.sum("size")).alias("columns"),
    )
    named, draw = stored(named.join(stored(sizes.where("rows > 0"), "crowd-sizes"), "hub"), "sized-crowds"), F.xxhash64("node")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    asking = named.where("outside").select("hub", "node", F.lit(True).alias("outer"), F.pmod(draw, "rows").alias("row"), every("columns").alias("column"))
    asked = named.select("hub", "node", F.lit(False).alias("outer"), every("rows").alias("row"), F.pmod(draw, "columns").alias("column"))

    def compare(table: pa.Table) -> pa.Table:
        return tile_links(table, percent / 100)

    sides = asking.union(asked).join(sets, "node")
    return sides.groupBy("hub", "row", "column").applyInArrow(compare, "a long, b long")


def link_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """The linked group of every text of a table.

    Two texts link when the runs they share are ``percent`` of all their runs or more.
    Returns one row per input row: ``id``, ``size`` (distinct runs) and ``label``, equal
    for texts that a chain of links connects. Words are parted by ASCII white space,
    with A-Z lower-cased. A text without words, null included, has a null label.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    classes = run_classes(texts)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _all_runs(batches):
            content = [int(mix(mix(x).sum(keepdims=True)).view(np.int64)[0]) if len(x) else None for x in sets]
            prefixes = [rare_prefix(x, classes, percent) if len(x) else None for x in sets]
            spreads = [np.bincount((x & _u64(STRETCHES - 1)).astype(np.int64), minlength=STRETCHES) for x in sets]
            values = [pa.array(map(len, sets), pa.int64()), pa.array(content, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(spreads, pa.list_(pa.int32())), pa.array(map(count_runs, sets), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), *values], names=["id", "row", "size", "node", "prefix", "spread", "counts"])

    id_type = docs.schema[id_col].dataType.simpleString()
    sketches = stored(texts.mapInArrow(sketch, f"id {id_type}, row long, size long, node long, prefix array<long>, spread array<int>, counts binary"), "sketches")
    nodes = stored(sketches.where("node is not null").dropDuplicates(["node"]), "nodes")

    # Runs at which the same texts meet count once; the first of them tells most by its places.
    postings = nodes.select("node", F.posexplode("prefix").alias("at", "token"))
    meeting = postings.groupBy("token").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who")).where("n > 1")
    meeting = stored(meeting.groupBy("n", "who").agg(F.min("token").alias("token")).drop("who"), "meeting-points")
    members = stored(mark_likely(postings, "token", meeting, "near").where("near").drop("near").join(meeting, "token"), "meetings")

    few = members.where(F.col("n") <= FEW).join(nodes.select("node", "size", "spread"), "node")
    pairs = _listed_pairs(few, percent)
    crowded = members.where(F.col("n") > FEW)
    weight = crowded.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = crowded.join(weight, "node").groupBy("token").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    crowds = stored(crowded.join(stored(hubs, "hubs"), "token").select("hub", "node").distinct(), "crowds")
    with_hub = crowds.where("node != hub").select(F.least("node", "hub"), F.greatest("node", "hub"))
    pairs = stored(may_overlap(pairs.union(with_hub).distinct(), nodes, percent), "pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(crowds.select("node")).distinct()
    wanted = stored(wanted.join(nodes.select("node", "row"), "node"), "wanted")
    of_text = mark_likely(texts, "row", wanted, "near").where("near").join(wanted, "row").dropDuplicates(["row"]).select("node", "text")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _all_runs(batches):
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], names=["node", "bag"])

    sets = stored(of_text.mapInArrow(collect, "node long, bag array<long>"), "sets")

    links = stored(_verified(pairs, sets, percent), "links")
    links = stored(links.union(_links_outside(crowds, links, sets, percent)), "all-links")
    roots = connected_components(links).toDF("node", "root")
    return sketches.join(roots, "node", "left").select("id", "size", F.coalesce("root", "node").alias("label"))


def linked_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many distinct runs it has, and the smallest id among the documents it is linked with."""
    linked = stored(link_similar_texts(read_table(spark, folder, "documents")), "linked")
    least = linked.where("label is not null").groupBy("label").agg(F.min("id").alias("least"))
    out = linked.join(least, "label", "left")
    return out.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
