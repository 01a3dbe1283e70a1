"""Pack tokenised documents into sequences of fixed capacity by Karmarkar-Karp differencing.

Each document becomes token ids and an end mark. Whole sequences are cut off its
front, and what is left is cut into short pieces. Blocks of such pieces are then
shared out: differencing holds partial partitions, each a set of windows with
their loads, and keeps merging the two whose loads differ most, the fullest
windows of one with the emptiest of the other, so imbalances cancel. If a window
of the final partition exceeds the capacity, the block is shared out anew over
more windows.

The work stays in the tasks that read the documents. Nothing is shuffled, and a
task holds one block of pieces at a time.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lakelens.llm.words import slices
from lakelens.session import ship_package
from lakelens.tables import read_table

CAPACITY = 2048
END_ID = 1
PIECE = 512  # longest piece of what is left of a document after whole sequences
BLOCK = 1024  # pieces shared out together


def byte_level_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """Function from text to token ids, for a byte-level BPE vocabulary in the JSON format of ``tokenizers``.

    Byte-level vocabularies number their tokens in merge order, so the token
    table serves as merge ranks, and the ids are those of the ``tokenizers``
    library at about five times its speed. That library itself takes over where the
    fast encoder gives up, as on a million spaces in a row.
    """
    import tiktoken
    import tokenizers

    model = json.loads(vocabulary)
    special = {x["content"]: x["id"] for x in model["added_tokens"]}
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in model["model"]["vocab"].items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    fast, slow = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special), []

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # too long a run for the pattern's matcher
            slow[:] = slow or [tokenizers.Tokenizer.from_str(vocabulary)]
            return np.array(slow[0].encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def share_out(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Assign items to windows of near-equal load by multiway differencing."""
    items = len(sizes)
    left, right = np.full(2 * items * 8, -1), np.full(2 * items * 8, -1)
    used = items  # nodes below this are items, the others join two nodes
    partial = {}
    queue = []
    for i in np.argsort(-sizes, kind="stable").tolist():
        loads, nodes = np.zeros(windows, dtype=np.int64), np.full(windows, -1)
        loads[-1], nodes[-1] = sizes[i], i
        partial[i] = (loads, nodes)
        queue.append((-int(sizes[i]), i))
    heapq.heapify(queue)
    fresh = items
    while len(queue) > 1:
        (_, a), (_, b) = heapq.heappop(queue), heapq.heappop(queue)
        (loads, nodes), (more, others) = partial.pop(a), partial.pop(b)
        loads, others = loads + more[::-1], others[::-1]
        both = np.flatnonzero((nodes >= 0) & (others >= 0))
        joined = np.where(nodes >= 0, nodes, others)
        new = np.arange(used, used + len(both))
        if used + len(both) > len(left):
            left, right = np.append(left, np.full(len(left), -1)), np.append(right, np.full(len(right), -1))
        left[new], right[new], joined[both] = nodes[both], others[both], new
        used += len(both)
        order = np.argsort(loads, kind="stable")
        loads = loads[order] - loads[order[0]]
        partial[fresh] = (loads, joined[order])
        heapq.heappush(queue, (-int(loads[-1]), fresh))
        fresh += 1
    window = np.zeros(items, dtype=np.int64)
    for w, node in enumerate(partial[queue[0][1]][1].tolist()):
        stack = [node] if node >= 0 else []
        while stack:
            node = stack.pop()
            if node < items:
                window[node] = w
            else:
                stack += (int(left[node]), int(right[node]))
    return window


def fill_windows(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Windows for items of at most ``capacity`` each, as few as differencing can fill."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    windows += windows // 200  # half a per cent of room mostly saves a second try
    while True:
        window = share_out(sizes, windows)
        fullest = int(np.bincount(window, weights=sizes).max())
        if fullest <= capacity:
            return window
        windows = max(windows + 1, windows * fullest // capacity)


def _pack(sizes: list[int], capacity: int) -> Iterator[tuple[int, list[int]]]:
    """Windows of pieces given by their sizes, as (window, pieces in it)."""
    window = fill_windows(np.array(sizes), capacity)
    order = np.argsort(window, kind="stable")
    for w, places in enumerate(np.split(order, np.cumsum(np.bincount(window))[:-1])):
        yield w, places.tolist()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Token sequences of at most ``capacity`` ids, one row per piece of a document.

    ``doc_id`` names the document, ``start`` and ``length`` say which of its
    ``doc_tokens`` ids the piece holds (the last is ``end_id``), ``sequence_id``
    and ``offset`` say where they lie, and ``ids_crc32`` checks them. With
    ``with_ids`` the ids themselves follow. A null text is empty: its document is
    the end mark alone. Repeated rows are packed once each. Sequence ids are
    unique but not consecutive, and no sequence is fuller than ``capacity``.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(vocabulary.value)
        next_sequence = TaskContext.get().partitionId() << 40
        doc_type = None
        waiting: list[tuple] = []  # pieces that are not packed yet

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True))
            arrays = [pa.array(columns[0], doc_type), *[pa.array(x, pa.int64()) for x in columns[1:7]]]
            if with_ids:
                arrays.append(pa.array(columns[7], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays(arrays, names=names)

        def packed(pieces: list[tuple]) -> list[tuple]:
            nonlocal next_sequence
            out = []
            for _, places in _pack([x[2] for x in pieces], capacity):
                offset = 0
                for i in places:
                    out.append((*pieces[i][:5], next_sequence, offset, *pieces[i][5:]))
                    offset += pieces[i][2]
                next_sequence += 1
            return out

        for batch in slices(batches, text_col):
            out = []
            doc_type = batch.column(id_col).type
            for doc, text in zip(batch.column(id_col).to_pylist(), batch.column(text_col).to_pylist(), strict=True):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                whole = len(ids) // capacity * capacity
                cuts = [*range(0, whole, capacity), *range(whole, len(ids), PIECE), len(ids)]
                for start, end in zip(cuts, cuts[1:], strict=False):
                    own = ids[start:end]
                    piece = (doc, start, end - start, zlib.crc32(own), len(ids), *[own.astype(np.int32)] * with_ids)
                    if end <= whole:
                        out.append((*piece[:5], next_sequence, 0, *piece[5:]))
                        next_sequence += 1
                    else:
                        waiting.append(piece)
            while len(waiting) >= BLOCK:
                out += packed(waiting[:BLOCK])
                del waiting[:BLOCK]
            if out:
                yield rows(out)
        if waiting:
            yield rows(packed(waiting))

    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def packed_documents_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens.

    ``tokenizer_path`` is a byte-level BPE file; by default ``byte_bpe_50k.json``
    in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), path)
