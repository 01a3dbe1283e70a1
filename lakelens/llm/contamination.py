"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

A pattern is a window of consecutive item words. All patterns of one length are
searched together: a table says, for each block of two words, how far the search
may jump ahead because no pattern ends sooner. Where the jump is zero, the hash
of the pattern's words picks the patterns that could stand there, and comparing
the words themselves confirms them.

The search runs in numpy over many starting points at once. Patterns travel to
the tasks as broadcast tables of at most ``BLOCK_WORDS`` benchmark words; a
larger benchmark is searched block by block, and the blocks' hits are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm.words import BASE, LOWER, byte_views, mix, run_hashes, slices, word_spans
from lakelens.session import ship_package
from lakelens.tables import read_tables

WINDOW_WORDS = 10
LEAST_ITEM_WORDS = 5  # shorter items don't cost a document its place
BLOCK_WORDS = 2_000_000  # benchmark words searched in one pass
STRETCH = 64  # words that one starting point covers

_u64 = np.uint64


def _plain(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> bytes:
    """The words of a passage, lower-cased and joined by single spaces."""
    return b" ".join(LOWER[data[s:e]].tobytes() for s, e in zip(start.tolist(), end.tolist(), strict=True))


class PatternSet:
    """The patterns of one length in words, with their jump table and hash buckets."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.items: dict[bytes, set[str]] = defaultdict(set)
        self._blocks: list[np.ndarray] = []
        self._hashes: list[np.ndarray] = []

    def add(self, item: str, data: np.ndarray, start: np.ndarray, end: np.ndarray, words: np.ndarray) -> None:
        for i in range(len(words) - self.length + 1):
            self.items[_plain(data, start[i : i + self.length], end[i : i + self.length])].add(item)
        blocks = run_hashes(words, self.block)
        count = len(words) - self.length + 1
        self._blocks.append(np.stack([blocks[i : i + count] for i in range(self.length - self.block + 1)]))
        self._hashes.append(run_hashes(words, self.length))

    def close(self) -> None:
        """Build the tables once all items are in."""
        blocks, self.hashes = np.concatenate(self._blocks, axis=1), np.unique(np.concatenate(self._hashes))
        self._blocks = self._hashes = []
        bits = max(16, int(blocks.size * 4).bit_length())
        self.shift = np.full(1 << bits, self.length - self.block + 1, dtype=np.uint8)
        for i, row in enumerate(blocks):  # the last block of a pattern allows no jump
            slots = (row >> _u64(64 - bits)).astype(np.int64)
            self.shift[slots] = np.minimum(self.shift[slots], self.length - self.block - i)
        self.drop = _u64(64 - bits)
        self.items = dict(self.items)

    def search(self, words: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Places in ``words`` whose pattern-long run has the hash of a pattern.

        ``first`` and ``stop`` bound the places that each starting point tries.
        """
        at, found = first, [np.zeros(0, dtype=np.int64)]
        while len(at):
            last = at + (self.length - self.block)
            total = words[last]
            if self.block == 2:
                total = total * _u64(BASE) + words[last + 1]
            jump = self.shift[(mix(total) >> self.drop).astype(np.int64)]
            found.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        at = np.concatenate(found)
        total = np.zeros(len(at), dtype=np.uint64)
        for i in range(self.length):
            total = total * _u64(BASE) + words[at + i]
        total = mix(total)
        near = np.minimum(np.searchsorted(self.hashes, total), len(self.hashes) - 1)
        return np.sort(at[self.hashes[near] == total])


def build_patterns(items: list[tuple[str, str]], window: int = WINDOW_WORDS) -> list[PatternSet]:
    """Pattern sets of (item id, text) pairs; items without words have no pattern."""
    sets: dict[int, PatternSet] = {}
    for item, text in items:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        start, end, words = word_spans(data)
        if len(words):
            length = min(window, len(words))
            sets.setdefault(length, PatternSet(length)).add(item, data, start, end, words)
    for x in sets.values():
        x.close()
    return list(sets.values())


def find_hits(texts: Iterable[np.ndarray | None], patterns: list[PatternSet]) -> Iterator[tuple[int, np.ndarray, set[str]]]:
    """For each text, its number of words, the sorted numbers of its hit words and the items found.

    All texts are searched at once; a null text has no words.
    """
    none = np.zeros(0, dtype=np.int64)
    texts = list(texts)
    spans = [word_spans(x) if x is not None else (none, none, none.astype(np.uint64)) for x in texts]
    sizes = np.array([len(x[2]) for x in spans], dtype=np.int64)
    ends = np.cumsum(sizes)
    words = np.concatenate([none.astype(np.uint64), *[x[2] for x in spans]])
    places: dict[int, list[np.ndarray]] = defaultdict(list)
    items: dict[int, set[str]] = defaultdict(set)
    for x in patterns:
        tries = np.maximum(sizes - x.length + 1, 0)
        points = -(-tries // STRETCH)  # starting points of each text
        nth = np.arange(points.sum()) - np.repeat(np.cumsum(points) - points, points)
        first = np.repeat(ends - sizes, points) + nth * STRETCH
        at = x.search(words, first, np.minimum(first + STRETCH, np.repeat(ends - sizes + tries, points)))
        for i, k in zip(at.tolist(), np.searchsorted(ends, at, side="right").tolist(), strict=True):
            start, end, _ = spans[k]
            own = i - int(ends[k] - sizes[k])
            found = x.items.get(_plain(texts[k], start[own : own + x.length], end[own : own + x.length]))
            if found:
                places[k].append(np.arange(own, own + x.length))
                items[k] |= found
    for k, n in enumerate(sizes.tolist()):
        yield n, np.unique(np.concatenate(places[k])) if k in places else none, items.get(k, set())


def _item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of bounded size, never all on the driver."""
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).where(f"`{text_col}` is not null and `{item_col}` is not null")
    block, size = [], 0
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > block_words * 6:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The columns ``keep`` of each document with what the benchmark shares with it.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a benchmark
    window) and ``items`` (sorted ids of the items found). Null texts have no
    words. An item shorter than the window is one window; items without words or
    with a null id are never found. Repeated rows are reported once each, and an
    empty benchmark marks nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    many: list[DataFrame] = []
    source = docs.select(*keep, F.col(text_col).alias("__text"))
    blocks = list_ahead(_item_blocks(benchmark, item_col, item_text_col, block_words))
    for block, more in blocks:
        alone = not many and not more
        if not alone and not many:  # hits of several passes meet by a row number that all passes share
            source = source.withColumn("__row", F.monotonically_increasing_id())
        table = spark.sparkContext.broadcast(build_patterns(block, window))
        many.append(_search(source, table))
    if len(many) == 1:
        found = many[0]
        hits = F.size("__hits")
    else:
        parts = many[0]
        for x in many[1:]:
            parts = parts.unionByName(x)
        parts = parts.groupBy("__row").agg(
            *[F.first(c).alias(c) for c in [*keep, "n_words"]],
            F.array_distinct(F.flatten(F.collect_list("__hits"))).alias("__hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        found, hits = parts, F.size("__hits")
    return found.select(*keep, "n_words", hits.cast("long").alias("n_hit"), "items")


def list_ahead(blocks: Iterator) -> Iterator[tuple[list, bool]]:
    """Each block with whether another one follows."""
    now = next(blocks)
    for later in blocks:
        yield now, True
        now = later
    yield now, False


def _search(source: DataFrame, table) -> DataFrame:
    kept = [c for c in source.columns if c != "__text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = table.value
        for batch in slices(batches, "__text"):
            counts, hits, items = [], [], []
            for n, hit, found in find_hits(byte_views(batch.column("__text")), patterns):
                counts.append(n)
                hits.append(hit)
                items.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
                names=[*kept, "n_words", "__hits", "items"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "__text")
    return source.mapInArrow(run, f"{fields}, n_words long, __hits array<long>, items array<string>")


def document_contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in how many of its items.

    One row per document: its words, the words inside benchmark windows, the
    items found, a digest of their ids and whether anything was found.
    """
    documents, benchmark = read_tables(spark, folder, "documents", "benchmark")
    found = mark_contamination(documents, benchmark, ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", least_words: int = LEAST_ITEM_WORDS) -> DataFrame:
    """The documents without any benchmark passage, with their columns as they were.

    Items of fewer than ``least_words`` words are passed over: a text isn't
    contaminated because it holds an answer such as "yes". Columns may have any names.
    """
    words = F.regexp_extract_all("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    marked = mark_contamination(plain, benchmark.where(F.size(words) >= least_words), plain.columns, text_col=f"c{docs.columns.index(text_col)}")
    return marked.where("n_hit = 0").select(*plain.columns).toDF(*docs.columns)
