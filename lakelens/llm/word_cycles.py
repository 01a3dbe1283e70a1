"""Find stretches of a text that repeat the same few words over and over.

A run is a stretch of words that are equal ``period`` words apart and that no
neighbouring word extends. Generated and badly scraped text is full of them.

The suffixes of all texts of a slice are sorted by doubling their compared
prefixes, with word numbers of their own for each text, so that texts never mix.
Two suffixes that stand ``d`` words apart and agree on exactly ``d`` words are the
last square of a run: the next word breaks it. In the sorted order such suffixes
lie on the two sides of a boundary of depth ``d``. So, for each boundary, the
suffixes of its smaller side look whether the suffix ``d`` words before or behind
them lies on the other side. Each square is then rotated to the left for as long
as its period lasts, and squares that end up with the same bounds are one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelens.llm.words import mix, prefix_sums, slices, span_hashes
from lakelens.session import ship_package

LEAST_WORDS, LEAST_TURNS = 6, 4
LOOKUPS = 1 << 20  # suffixes that are looked up together, which bounds the memory of long texts
RUN_FIELDS = ("start", "length", "period")


def sort_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array of numbered words, its inverse, and how many words neighbours share.

    The last number must occur nowhere else.
    """
    order = np.argsort(codes)
    rank, shared = np.empty(len(codes), dtype=np.int64), np.zeros(len(codes), dtype=np.int64)
    tied, key, group, width = np.arange(len(codes)), codes[order], None, 0
    while len(tied):
        new = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        if width:
            shared[tied[1:][new[1:] & (group[1:] == group[:-1])]] = width
        tied, width = tied[~(new & np.append(new[1:], True))], max(1, 2 * width)
        suffix = order[tied]
        group = rank[suffix]
        key = group * len(codes) + rank[suffix + width]
        by_key = np.argsort(key)
        order[tied], key = suffix[by_key], key[by_key]

    # So far, shares are known down to a power of two.
    sums = prefix_sums(mix(codes.astype(np.uint64)))
    slot = np.flatnonzero(shared > 1)
    step = shared[slot] // 2
    while len(slot):
        a, b = order[slot - 1] + shared[slot], order[slot] + shared[slot]
        same = np.maximum(a, b) + step <= len(codes)
        a, b, more = a[same], b[same], step[same]
        same[same] = span_hashes(sums, a, a + more) == span_hashes(sums, b, b + more)
        shared[slot[same]] += step[same]
        slot, step = slot[step > 1], step[step > 1] // 2
    return order, rank, shared


def _reach(values: np.ndarray, slot: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The first position from which all values before ``slot`` are ``least`` (1 or more) or higher."""
    lowest, width = [values], 1
    while len(lowest[-1]) > width and lowest[-1].any():
        lowest.append(np.minimum(lowest[-1][width:], lowest[-1][:-width]))
        width *= 2
    for window in reversed(lowest):
        before = np.maximum(slot - width, 0)
        slot = np.where((slot >= width) & (window[before] >= least), before, slot)
        width //= 2
    return slot


def _last_squares(codes: np.ndarray, turns: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word breaks, if its run may have ``turns`` periods."""
    order, rank, shared = sort_suffixes(codes)
    slot = np.flatnonzero(shared)
    depth = shared[slot]
    low = _reach(shared, slot, depth) - 1
    # Of equal boundaries the last one parts two suffixes, so none is looked at twice.
    high = len(codes) - _reach(shared[::-1], len(codes) - 1 - slot, depth + 1)
    # All suffixes of a run that lie a period or more before its last one are on one side.
    crowded = np.maximum(slot - low, high - slot) >= turns - 1
    low, slot, high, depth = low[crowded], slot[crowded], high[crowded], depth[crowded]
    left = slot - low <= high - slot
    first, size = np.where(left, low, slot), np.where(left, slot - low, high - slot)
    other_low, other_high = np.where(left, slot, low), np.where(left, high, slot)

    starts, periods = [], []
    for part in np.split(np.arange(len(slot)), np.flatnonzero(np.diff(np.cumsum(size) // LOOKUPS)) + 1):
        times = size[part]
        own = np.repeat(part, times)
        suffix = order[first[own] + np.arange(len(own)) - np.repeat(np.cumsum(times) - times, times)]
        for away in (depth[own], -depth[own]):
            partner = suffix + away
            at = rank[np.maximum(partner, 0)]
            found = (partner >= 0) & (at >= other_low[own]) & (at < other_high[own])
            starts.append(np.minimum(suffix, partner)[found])
            periods.append(depth[own][found])
    return np.concatenate(starts), np.concatenate(periods)


def word_runs(codes: np.ndarray, least: int = LEAST_WORDS, turns: int = LEAST_TURNS) -> np.ndarray:
    """All runs of ``least`` words and ``turns`` periods or more, as rows (start, length, period) in order.

    ``turns`` is at least 2. The last number must occur nowhere else.
    """
    start, period = _last_squares(codes, turns)
    end, sums = start + 2 * period, prefix_sums(mix(codes.astype(np.uint64)))
    for step in (1 << i for i in reversed(range(len(codes).bit_length()))):
        before = np.maximum(start - step, 0)
        same = span_hashes(sums, before, start) == span_hashes(sums, before + period, start + period)
        start = np.where((start >= step) & same, before, start)
    length = end - start
    long = length >= np.maximum(least, turns * period)
    runs = np.stack([start[long], length[long], period[long]], axis=1)
    runs = runs[np.lexsort(runs.T[::-1])]
    # A multiple of a period has the same bounds; the smallest comes first.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))] if len(runs) else runs


def _runs_and_rest(texts: list[bytes | None], least: int, turns: int) -> tuple[list[np.ndarray], list[bytes]]:
    """For each text its runs, and its words without the repetitions, joined by one space."""
    words, codes, starts, used = [], [], [0], 0
    for text in texts:
        numbers: dict[bytes, int] = {}
        words.append((text or b"").split())
        own = [numbers.setdefault(word, len(numbers)) for word in words[-1]]
        codes.append(np.array([*own, len(numbers)], dtype=np.int64) + used)
        starts.append(starts[-1] + len(codes[-1]))
        used += len(numbers) + 1
    runs = word_runs(np.concatenate(codes), least, turns)
    cuts = np.searchsorted(runs[:, 0], starts)
    found, rest = [], []
    for own, start, low, high in zip(words, starts[:-1], cuts[:-1], cuts[1:], strict=True):
        mine = runs[low:high] - [start, 0, 0]
        if len(mine):
            edges = np.zeros(len(own) + 1, dtype=np.int64)
            np.add.at(edges, mine[:, 0] + mine[:, 2], 1)
            np.add.at(edges, mine[:, 0] + mine[:, 1], -1)
            own = compress(own, (np.cumsum(edges) == 0).tolist())
        found.append(mine)
        rest.append(b" ".join(own))
    return found, rest


def find_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS, turns: int = LEAST_TURNS
) -> DataFrame:
    """The runs of words of every text, and the text with one period left of each.

    Returns one row per input row: ``id``, ``runs`` (start, length and smallest
    period in words, in order) and ``collapsed`` (the words left, joined by one
    space). Words are parted by ASCII white space and compared exactly. Each run has
    ``least`` words and ``turns`` periods or more. A null text has no words.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, rest = _runs_and_rest(batch.column("text").cast(pa.binary()).to_pylist(), least, turns)
            ends = np.cumsum([0, *map(len, found)])
            fields = pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(found).T)), RUN_FIELDS)
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields)
            yield pa.RecordBatch.from_arrays([batch.column("id"), runs, pa.array(rest, pa.string())], names=["id", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    fields = ",".join(f"{x}:bigint" for x in RUN_FIELDS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(search, f"id {id_type}, runs array<struct<{fields}>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    ``exponent_milli`` is how often the longest run's period fits, in thousandths.
    ``runs_sha256`` digests a line ``start,length,period`` for every run.
    """
    longest = F.array_max(F.transform("runs", lambda x: F.struct(x["length"], -x["start"], -x["period"])))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", *(x[y].cast("string") for y in RUN_FIELDS)), F.lit("\n")))
    found = find_runs(docs).withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
