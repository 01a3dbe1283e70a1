"""Group near-copies of texts by the weighted Jaccard likeness of their word runs.

A text is the multiset of its runs of five words. BagMinHash turns it into a
signature whose parts agree between two texts as often as their multisets
overlap. Each run owns Poisson processes over its weight axis, cut into the
blocks [0, 1), [1, 2), [2, 4), [4, 8) and so on; a point's place inside a block
comes from halving the block again and again, and only points below the run's
count matter. The earliest point of each signature part is its value. Processes
are followed only up to the time by which all parts are filled, so a long text
costs little more than one draw per run.

Texts that agree on all parts of a band are candidates. The true overlap of
their multisets then decides. Most of a group joins through one text that all of
them meet. What stays outside the main group of a band is compared with the whole
band, pair by pair in a small band, and in tiles of many texts against many in a
crowded one. A tile returns no more links than it has texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm.components import connected_components
from lakelens.llm.tables import mark_likely, stored
from lakelens.llm.words import BASE, byte_views, mix, run_hashes, slices, word_spans
from lakelens.session import ship_package
from lakelens.tables import read_table

RUN_WORDS = 5
LIKENESS = 0.8
TRIES = 8  # texts of a band's main group that a text outside it meets at a time
FEW = 16  # texts of a band up to which its pairs are listed
TILE_TEXTS, TILE_RUNS = 1024, 1 << 18  # about what one side of a tile holds, or one longer text
BANDS, ROWS = 24, 5  # a pair at likeness 0.8 is missed once in 14,000

_u64 = np.uint64


def text_runs(data: np.ndarray, length: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word runs of a text and how often each occurs; a shorter text is one run."""
    words = word_spans(data)[2]
    return np.unique(run_hashes(words, min(length, max(1, len(words)))), return_counts=True)


def bag_signatures(runs: list[np.ndarray], counts: list[np.ndarray], parts: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures, one row of point times for each non-empty multiset."""
    times = np.full((len(runs), parts), np.inf)
    todo, patience = np.arange(len(runs)), np.log(parts) + 2
    while len(todo):
        own = np.repeat(todo, [len(runs[i]) for i in todo])
        run, count = np.concatenate([runs[i] for i in todo]), np.concatenate([counts[i] for i in todo])
        limit = np.zeros(len(runs))
        limit[todo] = parts * patience / np.array([counts[i].sum() for i in todo])
        block = 0
        while len(run):
            low, width = (0, 1) if not block else (1 << (block - 1), 1 << (block - 1))
            _follow(times, own, mix(run + _u64(BASE * (block + 1) % 2**64)), count, low, width, limit)
            more = count > low + width
            own, run, count, block = own[more], run[more], count[more], block + 1
        todo, patience = todo[np.isinf(times[todo]).any(axis=1)], patience * 2
    return times


def _follow(times, own, seed, count, low, width, limit) -> None:
    """Enter the points of one block of every run's weight axis, up to each text's time limit."""
    parts, flat = times.shape[1], times.reshape(-1)
    now, end, step = np.zeros(len(own)), limit[own], 0
    while len(own):
        draw = mix(seed + _u64((2 * step + 1) * BASE % 2**64))
        now = now - np.log(((draw >> _u64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width
        alive = now < end
        own, seed, count, now, end = own[alive], seed[alive], count[alive], now[alive], end[alive]
        draw = mix(seed + _u64((2 * step + 2) * BASE % 2**64))
        part = ((draw >> _u64(32)) * _u64(parts) >> _u64(32)).astype(np.int64)
        place = low + (draw & _u64(width - 1)).astype(np.int64)  # one bit for each halving
        inside = place < count
        np.minimum.at(flat, own[inside] * parts + part[inside], now[inside])
        step += 1


def band_keys(times: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash for each band of each signature."""
    values = times.view(np.uint64).reshape(len(times), bands, -1)
    total = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(times), 1))
    for i in range(values.shape[2]):
        total = mix(total * _u64(BASE) + values[:, :, i])
    return total


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        content, found = [], []
        for data in byte_views(batch.column("text")):
            words = word_spans(data)[2] if data is not None else ()
            if len(words):
                place = np.arange(1, len(words) + 1, dtype=np.uint64)
                content.append(int(mix(mix(words + place * _u64(BASE)).sum(keepdims=True)).view(np.int64)[0]))
                found.append(np.unique(run_hashes(words, min(RUN_WORDS, len(words))), return_counts=True))
            else:
                content.append(None)
                found.append(None)
        real = [x for x in found if x is not None]
        keys = iter(band_keys(bag_signatures([x[0] for x in real], [x[1] for x in real])).view(np.int64) if real else ())
        bands = pa.array([None if x is None else next(keys) for x in found], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("id", "raw", "row")), pa.array(content, pa.int64()), bands], names=["id", "raw", "row", "content", "bands"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's multiset as a set: the nth occurrence of a run is an element of its own."""
    for batch in slices(batches, "text"):
        bags = []
        for data in byte_views(batch.column("text")):
            runs, counts = text_runs(data)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            bags.append((np.repeat(runs, counts) + mix(nth.astype(np.uint64))).view(np.int64))
        sizes = pa.array([len(x) for x in bags], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("node"), sizes, pa.array(bags, pa.list_(pa.int64()))], names=["node", "size", "bag"])


def _alike(pairs: DataFrame, bags: DataFrame, likeness: float) -> DataFrame:
    """The pairs (a, b) whose multisets overlap by at least ``likeness``."""
    bags = bags.select("node", "bag")
    pairs = pairs.join(bags.toDF("a", "bag_a"), "a").join(bags.toDF("b", "bag_b"), "b")
    shared, total = F.size(F.array_intersect("bag_a", "bag_b")), F.size("bag_a") + F.size("bag_b")
    possible = F.least(F.size("bag_a"), F.size("bag_b")) >= likeness * F.greatest(F.size("bag_a"), F.size("bag_b"))
    return pairs.where(possible).where(shared >= likeness * (total - shared)).select("a", "b")


def _shared_runs(bags: pa.ListArray, outer: np.ndarray, columns: int = 4096) -> np.ndarray:
    """How many elements each text of the outer side shares with each of the other side."""
    row = np.repeat(np.arange(len(bags)), bags.value_lengths().to_numpy())
    _, code, times = np.unique(bags.flatten().to_numpy(), return_inverse=True, return_counts=True)
    again = times[code] > 1
    row, code = row[again], (np.cumsum(times > 1) - 1)[code[again]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    shared = np.zeros((outer.sum(), (~outer).sum()), dtype=np.float32)
    for low in range(0, int((times > 1).sum()), columns):
        start, end = np.searchsorted(code, [low, low + columns])
        held = np.zeros((len(bags), columns), dtype=np.float32)
        held[row[start:end], code[start:end] - low] = 1
        shared += held[outer] @ held[~outer].T
    return shared


def tile_links(table: pa.Table, likeness: float = LIKENESS) -> pa.Table:
    """Pairs (a, b) that connect the texts of a tile just as all links between its two sides do."""
    table = table.combine_chunks()
    node, outer = table.column("node").to_numpy(), table.column("outer").to_numpy().astype(bool)
    if outer.all() or not outer.any():
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    bags = table.column("bag").chunk(0)
    size = bags.value_lengths().to_numpy().astype(np.float64)
    shared = _shared_runs(bags, outer).astype(np.float64)
    linked = shared >= likeness * (size[outer][:, None] + size[~outer] - shared)
    none = linked.shape[1]
    root = np.arange(none)
    while True:
        reached = np.where(linked, root, none).min(axis=1)
        lower = np.minimum(root, np.where(linked, reached[:, None], none).min(axis=0))
        if (lower == root).all():
            break
        root = lower
    met, inner = reached < none, node[~outer]
    a, b = np.concatenate([node[outer][met], inner]), np.concatenate([inner[reached[met]], inner[root]])
    return pa.table({"a": a[a != b], "b": b[a != b]})


def _links_outside(named: DataFrame, bags: DataFrame, likeness: float) -> DataFrame:
    """Links of all texts outside the main group of a band to other groups of the band."""
    outside = F.col("label") != F.col("main")
    tiles = lambda texts, runs: F.greatest(F.ceil(texts / TILE_TEXTS), F.ceil(runs / TILE_RUNS))
    sized = named.join(bags.select("node", "size"), "node").groupBy("band")
    sized = sized.agg(
        F.count("*").alias("n"),
        tiles(F.count_if(outside), F.sum(F.when(outside, F.col("size")))).alias("rows"),
        tiles(F.count("*"), F.sum("size")).alias("columns"),
    )
    named = stored(named.join(stored(sized, "band-sizes"), "band"), "sized-bands")

    few = named.where(F.col("n") <= FEW).select("band", "node", "label")
    pairs = few.toDF("band", "a", "label_a").join(few.toDF("band", "b", "label_b"), "band")
    pairs = pairs.where("a < b and label_a != label_b").select("a", "b").distinct()

    many, draw = named.where(F.col("n") > FEW), F.xxhash64("node")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    asking = many.where(outside).select("band", "node", F.lit(True).alias("outer"), F.pmod(draw, "rows").alias("row"), every("columns").alias("column"))
    asked = many.select("band", "node", F.lit(False).alias("outer"), every("rows").alias("row"), F.pmod(draw, "columns").alias("column"))
    sides = asking.union(asked).join(bags.select("node", "bag"), "node")

    def compare(table: pa.Table) -> pa.Table:
        return tile_links(table, likeness)

    return _alike(pairs, bags, likeness).union(sides.groupBy("band", "row", "column").applyInArrow(compare, "a long, b long"))


def _relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Join the groups that new links connect; ``labels`` maps nodes to their group."""
    of_a, of_b = labels.toDF("a", "group_a"), labels.toDF("b", "group_b")
    between = links.join(of_a, "a").join(of_b, "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    roots = connected_components(stored(between.distinct(), "group-links")).toDF("label", "root")
    return stored(labels.join(roots, "label", "left").select("node", F.coalesce("root", "label").alias("label")), "groups")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", likeness: float = LIKENESS) -> DataFrame:
    """The group of every distinct (id, text) of a table of documents.

    Returns ``id``, ``raw`` (a hash of the text) and ``label``: texts with equal
    labels are linked by a chain of texts that overlap by ``likeness`` or more.
    Texts with the same words are copies. Texts without any word are copies only
    if they are equal, and a null text has a null label: it is like no other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("raw"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    sketches = texts.mapInArrow(_sketch, f"id {id_type}, raw long, row long, content long, bands array<long>")
    sketches = stored(sketches, "sketches")

    # One node for each content; its sketch stands for all copies.
    nodes = sketches.where("content is not null").groupBy("content").agg(F.first("bands").alias("bands"), F.min("row").alias("row"))
    members = nodes.select(F.col("content").alias("node"), "row", F.explode("bands").alias("band"))
    # What is joined by band is a table of its own, so that Spark can split a hot band.
    crowded = stored(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "crowded-bands")
    members = members.join(crowded, "band")
    # The original of many copies sits in the most crowded bands, so it is met first.
    wanted = stored(members.groupBy("node").agg(F.first("row").alias("row"), F.sum("n").alias("weight")), "candidates")
    members = stored(members.select("band", "node").join(wanted.select("node", "weight"), "node"), "bands")
    of_text = mark_likely(texts, "row", wanted, "near").where("near").join(wanted, "row").select("node", "text")
    bags = of_text.mapInArrow(_bags, "node long, size long, bag array<long>").groupBy("node").agg(F.first("size").alias("size"), F.first("bag").alias("bag"))
    bags = stored(bags, "bags")

    # First each text meets one text of its bands, the same for most of a group.
    rank = F.struct("weight", "node")
    first = stored(members.groupBy("band").agg(F.max(rank).alias("hub")), "first-hubs")
    pairs = members.join(first, "band").groupBy(F.col("node").alias("a")).agg(F.max("hub").alias("hub")).select("a", F.col("hub.node").alias("b")).where("a != b")
    links = stored(_alike(pairs, bags, likeness), "links")
    labels = _relabel(bags.select("node", F.col("node").alias("label")), links)

    turn, linked = 0, True
    while True:
        # Then, in each band that still holds several groups, the texts outside its
        # main group look for a link.
        named = members.join(labels, "node")
        main = named.groupBy("band").agg(F.mode("label").alias("main"), (F.min("label") != F.max("label")).alias("open"))
        main = stored(main.where("open").drop("open"), "main-groups")
        named = stored(named.join(main, "band"), "open-bands")
        outside = named.where("label != main")
        left = outside.select("node").distinct().count()
        if not left:
            break
        if not linked:
            # The rest meets the whole band and is done then.
            labels = _relabel(labels, stored(_links_outside(named, bags, likeness), "links"))
            break
        # While that goes well, each meets a text of one main group, a new one each time.
        turn += 1
        draw = F.xxhash64("node", F.lit(turn))
        met = named.where("label = main").groupBy("band", F.pmod(draw, F.lit(TRIES)).alias("part"))
        met = stored(met.agg(F.max_by("node", rank).alias("b")).select("band", "b"), "hubs")
        one = outside.groupBy("node").agg(F.min_by("band", F.xxhash64("band", F.lit(turn))).alias("band"))
        links = stored(_alike(one.join(met, "band").select(F.col("node").alias("a"), "b"), bags, likeness), "links")
        found = links.select("a").distinct().count()
        linked = found > 0.05 * left
        if found:
            labels = _relabel(labels, links)

    named = sketches.drop("bands").join(labels.toDF("content", "label"), "content", "left")
    wordless = F.when(F.col("raw") != F.xxhash64(F.lit(None).cast("string")), F.col("raw"))
    return named.select("id", "raw", F.coalesce("label", "content", wordless).alias("label"))


def near_copy_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies that each document belongs to.

    One row per document: its id, the smallest id of its group, and the number
    of documents in the group. A document without near-copies is its own group.
    """
    named = stored(group_near_copies(read_table(spark, folder, "documents")), "named")
    groups = named.where("label is not null").groupBy("label").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    out = named.join(groups, "label", "left")
    return out.select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near-copies, the one with the smallest id.

    Null texts are like no other and all stay. Of fully repeated rows one stays.
    """
    named = stored(group_near_copies(docs, id_col, text_col), "named")
    kept = named.where("label is not null").groupBy("label").agg(F.min(F.struct("id", "raw")).alias("kept")).select("kept.*").toDF("__id", "__raw")
    keyed = docs.withColumns({"__id": F.col(id_col), "__raw": F.xxhash64(text_col)})
    same = F.col("left.__id").eqNullSafe(F.col("right.__id")) & (F.col("left.__raw") == F.col("right.__raw"))
    stay = keyed.where(F.col(text_col).isNotNull()).alias("left").join(kept.alias("right"), same, "left_semi")
    stay = stay.dropDuplicates(["__id", "__raw"]).select(*docs.columns)
    return stay.union(docs.where(F.col(text_col).isNull()))
