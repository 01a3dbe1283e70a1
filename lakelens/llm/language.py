"""Name the language of texts, word by word, with a linear-chain conditional random field.

Every word votes through its affixes, its inner letters and itself (which serves
as a lexicon), all hashed into one table of weights. Learned transitions say how
readily one language follows another, and forward-backward turns both into the
probability of each language at each word. So a text that switches languages is
labelled piece by piece, and the language with the most words names it.

The field is fitted on the driver to a bounded sample of short passages. Passages
of different languages follow each other in training, which teaches the switches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm.words import LOWER, SEGMENT, byte_views, mix, prefix_sums, slices, span_hashes, word_spans
from lakelens.session import ship_package
from lakelens.tables import read_table

PASSAGES = 1500  # passages sampled for each language, about
PASSAGE_CHARS = 400
UNKNOWN = "und"
SLOTS = 1 << 16  # rows of the weight table
CHAIN = 224  # words labelled together; longer texts are cut into overlapping chains
MARGIN = 32  # words of context on either side, beyond which a neighbour has no say

_u64 = np.uint64
_LETTER = re.compile(r"[^\W\d_]")


def word_features(data: np.ndarray) -> np.ndarray:
    """Slots of the features of every word of a text, one row per word."""
    start, end, words = word_spans(data)
    low, parts = LOWER[data], [words]
    for first in range(0, len(words), SEGMENT // 4):  # long texts in stretches
        own = slice(first, first + SEGMENT // 4)
        s, e = start[own], end[own]
        base = int(s[0])
        sums = prefix_sums(low[base : int(e[-1])])
        s, e, middle = s - base, e - base, (s + e) // 2 - base
        spans = [(s, np.minimum(s + 2, e)), (s, np.minimum(s + 4, e)), (np.maximum(e - 2, s), e), (np.maximum(e - 3, s), e), (np.maximum(e - 5, s), e), (np.maximum(middle - 1, s), np.minimum(middle + 2, e))]
        parts.append(np.stack([span_hashes(sums, a, b) for a, b in spans]))
    if not len(words):
        return np.zeros((0, 7), dtype=np.int64)
    hashes = np.vstack([words[None, :], np.concatenate(parts[1:], axis=1)])
    kinds = np.arange(1, 8, dtype=np.uint64)[:, None] * _u64(0xA24BAED4963EE407)
    return ((hashes ^ kinds) * _u64(0x9FB21C651E98DF25) >> _u64(48)).astype(np.int64).T


@dataclass
class LanguageField:
    """Weights of a fitted field: one column for each language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def votes(self, features: np.ndarray) -> np.ndarray:
        """How strongly each word speaks for each language, at most 1."""
        scores = self.weights[features[..., 0]]
        for i in range(1, features.shape[-1]):
            scores += self.weights[features[..., i]]
        return np.exp(scores - scores.max(axis=-1, keepdims=True))

    def chances(self, votes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each language at each word of several chains.

        ``votes`` is (chains, words, languages); words from a chain's length on are
        padding and say nothing.
        """
        scores = np.where((np.arange(votes.shape[1]) < lengths[:, None])[:, :, None], votes, votes.dtype.type(1))
        follow = np.exp(self.transitions).astype(votes.dtype)
        ahead, behind = scores.copy(), np.ones_like(scores)
        ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, scores.shape[1]):
            ahead[:, t] *= ahead[:, t - 1] @ follow
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(scores.shape[1] - 2, -1, -1):
            behind[:, t] = (scores[:, t + 1] * behind[:, t + 1]) @ follow.T
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        self._ends = ahead, behind, scores, follow
        both = ahead * behind
        return both / both.sum(axis=2, keepdims=True)

    def fit(self, features: np.ndarray, labels: np.ndarray, rounds: int = 6, rate: float = 0.3) -> None:
        """Raise the likelihood of labelled words by adaptive gradient steps over chains of 50 words."""
        count, kinds = len(labels) // 50, len(self.languages)
        features, labels = features[: count * 50].reshape(count, 50, -1), labels[: count * 50].reshape(count, 50)
        seen, seen_moves = np.full_like(self.weights, 1e-3), np.full_like(self.transitions, 1e-3)
        order = np.random.default_rng(7)
        for _ in range(rounds):
            for own in np.array_split(order.permutation(count), max(1, count // 64)):
                found = self.chances(self.votes(features[own]), np.full(len(own), 50))
                ahead, behind, scores, follow = self._ends
                step = (np.eye(kinds)[labels[own]] - found) / len(own)
                slots, back = np.unique(features[own], return_inverse=True)
                change = np.zeros((len(slots), kinds))
                np.add.at(change, back.reshape(-1), np.repeat(step.reshape(-1, kinds), features.shape[2], axis=0))
                moves = ahead[:, :-1, :, None] * follow * (scores[:, 1:] * behind[:, 1:])[:, :, None, :]
                moves /= moves.sum(axis=(2, 3), keepdims=True)
                real = np.zeros_like(self.transitions)
                np.add.at(real, (labels[own][:, :-1].ravel(), labels[own][:, 1:].ravel()), 1)
                shift = (real - moves.sum(axis=(0, 1))) / len(own)
                seen[slots] += change**2
                seen_moves += shift**2
                self.weights[slots] += rate * change / np.sqrt(seen[slots])
                self.transitions += rate * shift / np.sqrt(seen_moves)


def fit_language_field(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", passages: int = PASSAGES) -> LanguageField:
    """Fit a field to about ``passages`` short passages of each language of a labelled table.

    Rows without text or language teach nothing. A passage starts anywhere in its
    text. The driver holds the sample only, whatever the size of the table.
    """
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {x[0]: x[1] for x in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(counts)
    room = F.greatest(F.length(text_col) - PASSAGE_CHARS, F.lit(1))
    passage = F.substring(F.col(text_col), (F.rand(3) * room).cast("int") + 1, F.lit(PASSAGE_CHARS))
    sample = labelled.sampleBy(lang_col, {x: min(1.0, passages / n) for x, n in counts.items()}, seed=5)
    rows = sample.select(F.col(lang_col), passage).limit(2 * passages * max(1, len(languages))).collect()
    field = LanguageField(languages, np.zeros((SLOTS, max(1, len(languages)))), np.zeros((max(1, len(languages)),) * 2))
    found = [(languages.index(x[0]), word_features(np.frombuffer(x[1].encode(), dtype=np.uint8))) for x in sorted(map(tuple, rows))]
    found = [found[i] for i in np.random.default_rng(11).permutation(len(found))]
    if found:
        field.fit(np.concatenate([x for _, x in found]), np.repeat([i for i, _ in found], [len(x) for _, x in found]))
    field._ends = None
    field.weights = field.weights.astype(np.float32)
    return field


def label_texts(texts: list[np.ndarray | None], field: LanguageField) -> list[tuple[str, float, float]]:
    """The language of each text, the mean probability of it over the text's words, and how sure the words are.

    The last is the mean of each word's highest probability, whichever language has it.
    """
    features = [word_features(x) if x is not None else np.zeros((0, 7), dtype=np.int64) for x in texts]
    sizes = np.array([len(x) for x in features], dtype=np.int64)
    votes = field.votes(np.concatenate(features))
    chains = -(-sizes // CHAIN)
    owner = np.repeat(np.arange(len(texts)), chains)
    first = (np.arange(len(owner)) - np.repeat(np.cumsum(chains) - chains, chains)) * CHAIN
    total, sure = np.zeros((len(texts), len(field.languages))), np.zeros(len(texts))
    begins = np.cumsum(sizes) - sizes
    for own in np.array_split(np.arange(len(owner)), len(owner) // 512 + 1):
        if not len(own):
            continue
        low, high = np.maximum(first[own] - MARGIN, 0), np.minimum(first[own] + CHAIN + MARGIN, sizes[owner[own]])
        width = int((high - low).max())
        place = np.minimum(low[:, None] + np.arange(width), high[:, None] - 1) + begins[owner[own]][:, None]
        found = field.chances(votes[place], high - low)
        at = low[:, None] + np.arange(width)
        core = (at >= first[own][:, None]) & (at < np.minimum(first[own] + CHAIN, high)[:, None])
        np.add.at(total, owner[own], (found * core[:, :, None]).sum(axis=1))
        np.add.at(sure, owner[own], (found.max(axis=2) * core).sum(axis=1))
    best, out = total.argmax(axis=1).tolist(), []
    for i, data in enumerate(texts):
        if not sizes[i] or not _LETTER.search(data[:4096].tobytes().decode(errors="ignore")) and not _LETTER.search(data.tobytes().decode(errors="ignore")):
            out.append((UNKNOWN, 0.0, 0.0))
        else:
            out.append((field.languages[best[i]], min(1.0, float(total[i, best[i]] / sizes[i])), min(1.0, float(sure[i] / sizes[i]))))
    return out


def label_languages(docs: DataFrame, field: LanguageField, text_col: str = "text", names: tuple[str, ...] = ("lang_pred", "score")) -> DataFrame:
    """The documents with their language and its score (0 to 1), from the whole text alone.

    A third name adds how sure the words' own labels are (0 to 1), which stays high in
    texts that switch languages. Texts that are null or have no letter are ``und`` with
    score 0; so is all text if the field knows no language. Columns that already have
    one of the ``names`` are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*names)
    shared, columns = docs.sparkSession.sparkContext.broadcast(field), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts = list(byte_views(batch.column(text_col)))
            found = label_texts(texts, shared.value) if shared.value.languages else [(UNKNOWN, 0.0, 0.0)] * len(texts)
            new = [pa.array([x[i] for x in found], pa.float64() if i else pa.string()) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*columns, *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, ", ".join([fields, f"{names[0]} string", *(f"{x} double" for x in names[1:])]))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that the field never learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    documents = read_table(spark, folder, "documents")
    field = fit_language_field(documents.where(~held_out()))
    found = label_languages(documents.select("doc_id", "text"), field)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_known_languages(docs: DataFrame, least_sure: float = 0.3) -> DataFrame:
    """The documents whose language can be told; texts without any letter go.

    ``least_sure`` only rejects texts whose words speak for no language at all. Texts
    that switch between languages stay, however many these are.
    """
    found = label_languages(docs, fit_language_field(docs), names=("__lang", "__score", "__sure"))
    return found.where((F.col("__lang") != UNKNOWN) & (F.col("__sure") >= least_sure)).select(*docs.columns)
