"""Write captures to WARC archives, read them back, and index them in one global order.

Each task writes one archive. It sorts its captures in runs that fit in memory, so
an archive is a series of sorted runs. Reading an archive yields its index entries
run by run, and runs from all archives that fall into one range of URL keys are
merged by a loser tree. The result lists all captures by URL key and time: every
page's history, in order, with the place of each record.

A payload that was captured before is not stored again: a revisit record names the
capture that holds it. Records are compressed one by one, as WARC readers expect,
so any of them can be read from its offset alone.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelens.llm.tables import stored
from lakelens.llm.words import slices
from lakelens.session import shared_dir, ship_package

REVISIT_BYTES = 1000  # smaller payloads are always stored
RUN_BYTES = 1 << 23  # payload sorted together
READ_BYTES = 1 << 20

ENTRY = "archive string, run long, place long, offset long, url_key string, captured_at timestamp, page_id {id}, payload_bytes long, payload_digest string, record_type string, refers_to {id}"


def url_key(url: str | None) -> str:
    """Sortable form of a URL: host labels from the right, then path and query, in lower case."""
    match = re.match(r"[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)(?::\d*)?([^#]*)", url or "")
    if not match:
        return (url or "").lower()
    return ",".join(reversed(match[1].lower().strip(".").split("."))) + ")" + (match[2].lower() or "/")


class LoserTree:
    """Merge sorted iterators; each step replays one path of a tournament of ``log2(k)`` games."""

    def __init__(self, runs: list[Iterator], key: Callable):
        self.runs, self.key, self.size = runs, key, max(1, len(runs))
        self.heads = [next(x, None) for x in runs] or [None]
        self.losers = [-1] * self.size
        self.winner = -1
        for leaf in range(self.size):
            self._play(leaf)

    def _before(self, a: int, b: int) -> bool:
        one, other = self.heads[a], self.heads[b]
        if one is None or other is None:
            return other is None and one is not None
        return self.key(one) <= self.key(other)

    def _play(self, leaf: int) -> None:
        winner, node = leaf, (leaf + self.size) // 2
        while node:
            if self.losers[node] < 0:  # the first to come waits for an opponent
                self.losers[node] = winner
                return
            if self._before(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.winner = winner

    def __iter__(self) -> Iterator:
        while self.heads[self.winner] is not None:
            leaf = self.winner
            yield self.heads[leaf]
            self.heads[leaf] = next(self.runs[leaf], None)
            self._play(leaf)


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by Spark, on any store that pyarrow reaches."""
    folder = re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))


def record_bytes(capture: dict) -> bytes:
    """One compressed WARC record of a capture; a revisit holds the response's head alone."""
    payload = (capture["html"] or "").encode()
    revisit = capture["refers_to"] is not None
    when = (capture["at"] or dt.datetime(1970, 1, 1)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    url = re.sub(r"[\x00-\x20]", lambda x: f"%{ord(x[0]):02X}", capture["url"] or "")
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:capture:{'' if capture['page_id'] is None else capture['page_id']}>",
        f"WARC-Date: {when}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:capture:{capture['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_records(file) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and content block of every record of an archive."""
    offset, left = 0, b""
    while True:
        unpacker, parts, used = zlib.decompressobj(wbits=31), [], 0
        while not unpacker.eof:
            chunk = left or file.read(READ_BYTES)
            if not chunk:
                if used:
                    raise ValueError(f"the archive ends inside the record at {offset}")
                return
            parts.append(unpacker.decompress(chunk))
            left, used = unpacker.unused_data, used + len(chunk) - len(unpacker.unused_data)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        yield offset, fields, rest[: int(fields["Content-Length"])]
        offset += used


def write_archives(captures: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", time_col: str = "fetched_at") -> DataFrame:
    """Write every capture to an archive below ``folder`` and return the archives' names.

    Of captures with equal payloads of at least 1000 bytes, the one with the largest
    id is stored and the others revisit it. Null payloads are empty, a null time is
    1970. A task that runs again writes a new archive, and only archives of tasks
    that ended well are returned.
    """
    ship_package(captures.sparkSession)
    own = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.col(time_col).alias("at"))
    digest = F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1("html"))
    originals = own.select("page_id", digest.alias("digest")).where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    own = own.withColumn("digest", digest).join(originals.where("n > 1").drop("n"), "digest", "left")
    own = own.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))).drop("digest", "original")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open_folder(folder)
        name, held, size, file = f"{uuid.uuid4().hex}.warc.gz", [], 0, None
        for batch in slices(batches, "html"):
            if file is None:
                files.create_dir(path, recursive=True)
                file = files.open_output_stream(f"{path}/{name}", compression=None)
            held += batch.to_pylist()
            size += batch.column("html").nbytes
            if size >= RUN_BYTES:
                _write_run(file, held)
                held, size = [], 0
        if file is not None:
            _write_run(file, held)
            file.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return stored(own.mapInArrow(run, "archive string"), "archives")


def _order(entry: dict) -> tuple:
    return entry["url_key"], entry["captured_at"], entry["page_id"] is not None, entry["page_id"]


def _write_run(file, captures: list[dict]) -> None:
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
    for x in captures:
        x["at"] = x["at"] or epoch
        x["url_key"], x["captured_at"] = url_key(x["url"]), x["at"]
    for x in sorted(captures, key=lambda x: (*_order(x)[:3], x["page_id"] or 0)):
        file.write(record_bytes(x))


def read_archives(archives: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """An index entry for every record, from the archives alone; ``run`` numbers its sorted runs."""
    ship_package(archives.sparkSession)
    number = float if id_type in ("float", "double") else str if id_type == "string" else int
    names = [x.split()[0] for x in ENTRY.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open_folder(folder)
        for name in (x for batch in batches for x in batch.column("archive").to_pylist()):
            rows, runs, last = [], 0, None
            with files.open_input_stream(f"{path}/{name}", compression=None) as file:
                for place, (offset, fields, block) in enumerate(read_records(file)):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["WARC-Type"] == "revisit"
                    ids = [re.sub(r"^<urn:capture:|>$", "", fields.get(x, "")) for x in ("WARC-Record-ID", "WARC-Refers-To")]
                    when = dt.datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.UTC)
                    length = int(re.search(rb"Content-Length: (\d+)", head)[1]) if revisit else len(payload)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()
                    key = url_key(fields["WARC-Target-URI"])
                    runs += last is not None and (key, when) < last
                    last = key, when
                    rows.append((name, runs, place, offset, key, when, *[number(x) if x else None for x in ids[:1]], length, digest, fields["WARC-Type"], number(ids[1]) if ids[1] else None))
                    if len(rows) == 10_000:
                        yield _entries(rows, names, id_type)
                        rows = []
            if rows:
                yield _entries(rows, names, id_type)

    return archives.repartition(max(1, archives.count())).mapInArrow(run, ENTRY.format(id=id_type))


def _entries(rows: list[tuple], names: list[str], id_type: str) -> pa.RecordBatch:
    ids = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}[id_type]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.timestamp("us", "UTC"), ids, pa.int64(), pa.string(), pa.string(), ids]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def merge_index(entries: DataFrame) -> DataFrame:
    """Index entries in one global order by URL key, time and id, merged from their sorted runs.

    Every task merges the part of all runs that falls into its range of keys.
    """
    ship_package(entries.sparkSession)
    ranged = entries.repartitionByRange("url_key", "captured_at", "page_id").sortWithinPartitions("archive", "run", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [x for x in batches if x.num_rows]
        if not table:
            return
        table = pa.Table.from_batches(table).combine_chunks()
        columns = [table.column(x).to_pylist() for x in ("archive", "run", "url_key", "captured_at", "page_id")]
        keys = [(k, t, i is not None, i) for k, t, i in zip(*columns[2:], strict=True)]
        starts = [i for i in range(len(keys)) if not i or (columns[0][i], columns[1][i]) != (columns[0][i - 1], columns[1][i - 1])]
        runs = [iter(range(a, b)) for a, b in zip(starts, [*starts[1:], len(keys)], strict=True)]
        merged = table.take(pa.array(LoserTree(runs, lambda i: (*keys[i][:3], keys[i][3] or 0)), pa.int64()))
        yield from merged.combine_chunks().to_batches(max_chunksize=10_000)

    return ranged.mapInArrow(run, entries.schema)


def archive_round_trip(captures: DataFrame) -> DataFrame:
    """Archive captures in the shared folder and return what the archives hold, in history order.

    One row per capture: its payload's length and SHA-1, whether its record stores
    the payload (``response``) or refers to the capture that does (``revisit``),
    and where the record lies.
    """
    folder = shared_dir(captures.sparkSession, "warc")
    archives = write_archives(captures, folder)
    entries = stored(read_archives(archives, folder, captures.schema["page_id"].dataType.simpleString()), "capture-runs")
    return merge_index(entries).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")
