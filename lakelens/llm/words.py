"""Words, word hashes and substring hashes of UTF-8 text as numpy arrays.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased. Every byte of a multi-byte character is above 0x7F, so words can
be found on bytes. Hashes are polynomials modulo 2**64 over prefix sums: the
hash of any substring takes one subtraction and one product, whatever its
length, and does not depend on where the substring stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SEGMENT = 1 << 20  # bytes hashed at a time, which bounds the memory of long texts
SLICE_BYTES = 1 << 20  # text that a task works on together

_u64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _u64(30))) * _u64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _u64(27))) * _u64(0x94D049BB133111EB)
    return x ^ (x >> _u64(31))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[32] = NOT_SPACE[9:14] = False
BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _u64(BASE))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base & (2**64 - 1), dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables: dict[str, np.ndarray] = {}


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    if not _tables or len(_tables["power"]) < size:
        count = max(1 << 16, 1 << int(size - 1).bit_length())
        _tables["power"] = _powers(BASE, count)
        _tables["inverse"] = _powers(pow(BASE, -1, 2**64), count)
    return _tables["power"], _tables["inverse"]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial sums of every prefix of ``data`` (bytes or word hashes), one longer than it."""
    power, _ = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    codes = BYTE_CODE[data] if data.dtype == np.uint8 else data
    np.cumsum(codes * power[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the substrings [start, end) from the prefix sums of their text."""
    _, inverse = power_tables(len(sums))
    return mix((sums[end] - sums[start]) * inverse[start])


def _segments(data: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Lower-cased stretches of about SEGMENT bytes that cut no word."""
    at = 0
    while at < len(data):
        end, step = min(at + SEGMENT, len(data)), 4096
        while end < len(data) and letters[LOWER[data[end - 1]]]:
            gaps = np.flatnonzero(~letters[LOWER[data[end : end + step]]])
            end = end + int(gaps[0]) + 1 if len(gaps) else min(end + step, len(data))
        yield at, LOWER[data[at:end]]
        at = end


def word_spans(data: np.ndarray, letters: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of a text given as UTF-8 bytes.

    ``letters`` marks the lower-cased bytes that words consist of.
    """
    parts = []
    for at, low in _segments(data, letters):
        inside = np.zeros(len(low) + 2, dtype=bool)
        inside[1:-1] = letters[low]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        parts.append((start + at, end + at, span_hashes(prefix_sums(low), start, end)))
    if len(parts) == 1:
        return parts[0]
    if not parts:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(0, dtype=np.uint64)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes (none if there are fewer)."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total = total * _u64(BASE) + words[i : i + count]
    return mix(total)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``limit`` bytes of text, or of one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_views(column: pa.Array) -> Iterator[np.ndarray | None]:
    """Each value of an Arrow string column as a view of its bytes, null as None."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1].tolist()
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    valid = column.is_valid().to_pylist() if column.null_count else [True] * len(column)
    for i, there in enumerate(valid):
        yield data[at[i] : at[i + 1]] if there else None
