"""From raw documents to packed training sequences, in five stages.

Every stage gets what the one before it kept. All but the last return documents
with the columns they came with. Stages meet in Parquet tables in the shared
folder, so a lost executor or a failed stage costs no more than that stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakelens.llm.contamination import drop_contaminated
from lakelens.llm.language import keep_known_languages
from lakelens.llm.near_copies import drop_near_copies
from lakelens.llm.packing import pack_documents
from lakelens.llm.repeated_text import cut_repeats
from lakelens.llm.tables import stored
from lakelens.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_known_languages(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return drop_near_copies(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages of 50 words or more, or of 400 bytes, that stand in several places."""
    return cut_repeats(docs, words=50)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("languages", identify_languages),
    ("near copies", remove_near_copies),
    ("repeats", remove_repeats),
    ("benchmark", remove_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
