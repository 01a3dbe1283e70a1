"""The best-matching documents for each text of a query set, by an exact term-weight score.

Documents are indexed in blocks of similar length. The terms of a block's documents
are hashed to the rows of a bitmap that has one column for each document: a
Bloom signature per document, stored slice by slice. The rows of a term, combined,
mark every document that holds it and a few that do not. Terms that occur
several times are entered again for each level of frequency they reach.

A search adds up the weights of the marked terms. That is never less than a
document's score, so documents that stay below the best ones found so far are left
out, and all others are scored exactly from their text.

Terms are runs of ASCII letters, digits and other non-ASCII characters, with A-Z
lower-cased. A term weighs ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, with N
documents that have terms and df that hold this one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelens.llm.tables import stored
from lakelens.llm.words import BASE, byte_views, mix, slices, word_spans
from lakelens.session import shared_dir, ship_package
from lakelens.tables import read_table

BEST = 20
LEVELS = (1, 2, 4, 8)  # occurrences from which a term is entered again
HASHES, ROWS_PER_TERM = 3, 13  # a fifth of the bits is set; one in 120 absent terms seems present
BLOCK_BYTES = 8 << 20  # text that is indexed together
QUERY_TEXTS, QUERY_TERMS = 256, 1 << 15  # about what is searched for in one pass

_u64 = np.uint64


def _rows(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bitmap rows of each term at a level of frequency, one line for each hash."""
    seed = mix(terms + _u64((level + 1) * BASE % 2**64))
    return np.stack([((mix(seed + _u64(i)) >> _u64(32)) * _u64(width) >> _u64(32)).astype(np.int64) for i in range(HASHES)])


def sign_documents(terms: list[np.ndarray], counts: list[np.ndarray]) -> tuple[int, np.ndarray]:
    """Bit-sliced signatures of documents given as distinct term hashes and their counts: rows, packed bits."""
    held, times = np.concatenate(terms), np.concatenate(counts)
    doc = np.repeat(np.arange(len(terms)), [len(x) for x in terms])
    reached = [times >= least for least in LEVELS]
    width = ROWS_PER_TERM * max(1, int(np.bincount(doc, weights=np.sum(reached, axis=0)).max(initial=0)))
    bits = np.zeros((width, len(terms)), dtype=bool)
    for level, at in enumerate(reached):
        bits[_rows(held[at], level, width), doc[at]] = True
    return width, np.packbits(bits, axis=1)


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each block of documents: ids, lengths in terms, signatures, texts, and the block's terms.

    ``held`` tells how many of the block's documents hold each of ``terms``.
    Documents without a term, null texts included, can't be found and are left out.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            words = [np.unique(word_spans(data)[2], return_counts=True) for data in byte_views(batch.column("text"))]
            classes = np.array([len(x[0]).bit_length() for x in words])
            for size in np.unique(classes[classes > 0]):
                members = np.flatnonzero(classes == size)
                terms, counts = zip(*(words[i] for i in members), strict=True)
                width, bits = sign_documents(terms, counts)
                known, held = np.unique(np.concatenate(terms), return_counts=True)
                whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                lists = [batch.column("id").take(pa.array(members)), pa.array([int(x.sum()) for x in counts], pa.int64())]
                lists += [batch.column("text").take(pa.array(members)), pa.array(known.view(np.int64)), pa.array(held, pa.int64())]
                values = [*map(whole, lists), pa.array([width], pa.int32()), pa.array([bits.tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(values, names=["ids", "lengths", "texts", "terms", "held", "width", "bits"])

    id_type = texts.schema["id"].dataType.simpleString()
    lists = f"ids array<{id_type}>, lengths array<long>, texts array<string>, terms array<long>, held array<long>"
    return stored(texts.mapInArrow(build, f"{lists}, width int, bits binary"), "signatures")


def _document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of a sorted set of terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            known = batch.column("terms").flatten().to_numpy().view(np.uint64)
            at = np.minimum(np.searchsorted(terms, known), len(terms) - 1)
            wanted = terms[at] == known
            np.add.at(total, at[wanted], batch.column("held").flatten().to_numpy()[wanted])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "held"])

    out = np.zeros(len(terms), dtype=np.int64)
    for row in index.select("terms", "held").mapInArrow(count, "at long, held long").groupBy("at").agg(F.sum("held")).collect():
        out[row[0]] = row[1]
    return out


def _gain(times, norm):
    """What a term that occurs ``times`` times adds to a score, per unit of its weight."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def highest_scores(width: int, bits: np.ndarray, lengths: np.ndarray, norms: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each query and document of a block, a number that its score does not exceed."""
    bits = bits.reshape(width, -1)
    total, before = np.zeros((len(weights), len(lengths)), dtype=np.float32), 0
    for level, most in enumerate([*(x - 1 for x in LEVELS[1:]), None]):
        marked = np.bitwise_and.reduce(bits[_rows(terms, level, width)], axis=0)
        seen = marked.any(axis=1)
        terms, weights = terms[seen], weights[:, seen]
        gain = _gain(lengths if most is None else np.minimum(most, lengths), norms)
        held = np.unpackbits(marked[seen], axis=1, count=len(lengths)).astype(np.float32)
        total += (weights @ held) * (gain - before).astype(np.float32)
        before = gain
    return total * np.float32(1.0001)  # covers rounding


def search_documents(index: DataFrame, queries: DataFrame, id_col: str = "item_id", text_col: str = "text", best: int = BEST) -> DataFrame:
    """The ``best`` documents with the highest scores above 0 for each query.

    ``index`` comes from ``index_documents``. Returns ``query``, ``rank`` (from 1),
    ``id`` and ``score``; equal scores rank by id. Queries with equal ids and texts
    are one; those with equal ids only are ranked each for itself. A query without
    terms finds nothing. Queries are searched for in blocks of about ``QUERY_TEXTS``.
    """
    spark = index.sparkSession
    size = F.size(F.col("lengths")).cast("long")
    n_docs, n_terms = index.agg(F.sum(size), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    queries = stored(queries.select(F.col(id_col).alias("query"), F.col(text_col).alias("text")).where("text is not null").distinct(), "queries")
    n_queries, n_bytes = queries.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    query_type, id_type = queries.schema["query"].dataType.simpleString(), index.schema["ids"].dataType.elementType.simpleString()
    schema, path = f"query {query_type}, part long, id {id_type}, score long", shared_dir(spark, "matches")
    spark.createDataFrame([], schema).write.parquet(path)

    blocks = max(math.ceil(n_queries / QUERY_TEXTS), math.ceil((n_bytes or 0) / (8 * QUERY_TERMS))) if n_docs else 0
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("query", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        words = [word_spans(data)[2] for chunk in asked.column("text").chunks for data in byte_views(chunk)]
        terms = np.unique(np.concatenate(words)) if words else ()
        if not len(terms):
            continue
        weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in _document_counts(index, terms).tolist()]
        times = np.stack([np.bincount(np.searchsorted(terms, x), minlength=len(terms)) for x in words])
        names = asked.column("query").combine_chunks()
        found = index.select("ids", "lengths", "texts", "width", "bits").mapInArrow(_matcher(names, block << 32, terms, times * np.array(weight), n_docs, n_terms, best), schema)
        found.write.mode("append").parquet(path)

    matches = spark.read.schema(schema).parquet(path)
    # Every task sends its best; a query's matches are thinned out in many places first.
    for keys in (("query", "part", F.pmod(F.xxhash64("id"), F.lit(64))), ("query", "part")):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        matches = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return matches.select("query", "rank", "id", "score")


def _matcher(names: pa.Array, first: int, terms: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, best: int):
    """Task that finds, for each query, all documents that may be among the best; queries count from ``first``."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, rough = np.zeros((len(weights), best), dtype=np.int64), weights.astype(np.float32)
        for batch in batches:
            for row in range(len(batch)):
                column = {x: batch.column(x)[row] for x in batch.schema.names}
                lengths = column["lengths"].values.to_numpy()
                norms = 75 + 25 * lengths * n_docs // n_terms
                bits = np.frombuffer(column["bits"].as_buffer(), dtype=np.uint8)
                highest = highest_scores(column["width"].as_py(), bits, lengths, norms, terms, rough)
                scores = np.zeros(highest.shape, dtype=np.int64)
                possible = (highest > 0) & (highest >= top[:, :1])
                at = np.flatnonzero(possible.any(axis=0))
                for doc, data in zip(at, byte_views(column["texts"].values.take(pa.array(at))), strict=True):
                    words = word_spans(data)[2]
                    place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                    place, times = np.unique(place[terms[place] == words], return_counts=True)
                    asking = np.flatnonzero(possible[:, doc])
                    scores[asking, doc] = weights[np.ix_(asking, place)] @ _gain(times, norms[doc])
                top = np.partition(np.concatenate([top, scores], axis=1), -best, axis=1)[:, -best:]
                query, doc = np.nonzero((scores > 0) & (scores >= top[:, :1]))
                values = [names.take(pa.array(query)), pa.array(query + first), column["ids"].values.take(pa.array(doc)), pa.array(scores[query, doc])]
                yield pa.RecordBatch.from_arrays(values, names=["query", "part", "id", "score"])

    return match


def benchmark_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best: item_id, rank, doc_id and score."""
    matches = search_documents(index_documents(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
    return matches.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
