"""Streaming sources: watched folders, sockets and message topics.

Every source takes a declared schema where the format has one; streams never
infer schemas. File sources can cap how much each micro-batch takes, which is
how a backlog is replayed in bounded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _capped(reader, max_files_per_trigger: int | None):
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def watch_text(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files (gzip included) appearing in ``folder``; one ``value`` column.

    Only a line feed ends a line; a carriage return is part of it.
    """
    return _capped(spark.readStream, max_files_per_trigger).option("lineSep", "\n").text(folder)


def watch_csv(
    spark: SparkSession,
    folder: str,
    schema: str,
    date_format: str | None = None,
    header: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """CSV files appearing in ``folder``, typed by the declared ``schema`` by position.

    Quoted values may hold line breaks, so one task reads each file; lines end in a line feed.
    """
    reader = _capped(spark.readStream, max_files_per_trigger).schema(schema).option("header", str(header).lower())
    reader = reader.option("multiLine", "true").option("lineSep", "\n").option("escape", '"')
    if date_format:
        reader = reader.option("dateFormat", date_format)
    return reader.csv(folder)


def watch_parquet(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files appearing in ``folder``, read with a declared schema."""
    return _capped(spark.readStream, max_files_per_trigger).schema(schema).parquet(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (no replay: for demonstrations, not for production)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def kafka_values(
    spark: SparkSession,
    servers: str,
    topics: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of Kafka topics with ``value`` as text and the record key as a long.

    Needs the Kafka connector on the classpath. ``max_offsets_per_trigger``
    bounds each micro-batch, the replayable form of receiver rate caps.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        F.conv(F.hex(F.col("key")), 16, -10).cast("long").alias("key"),
        F.col("value").cast("string").alias("line"),
        F.col("timestamp").alias("received_at"),
        F.col("partition"),
        F.col("offset"),
    )
