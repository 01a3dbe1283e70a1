"""Command-line launcher for the streaming jobs.

Pick a job by menu number and give its input and output:

    python -m lakelens.streaming.launcher 1 --input FOLDER --output FOLDER [--source parquet|text] [--sink parquet|text|console]

Menu:
  1  ride events per driver in each one-second batch
  2  ride averages per driver in each one-second batch
  3  word counts per micro-batch of text lines

The input folder holds Parquet files of the feed (``msg_id, received_at, line``)
or with a ``text`` column, or text files of lines, gzip included; new files are
picked up as they arrive. Results of a second are whole even if it is spread over
several micro-batches; the console shows each micro-batch by itself. Progress is
checkpointed under ``<output>/_checkpoint``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelens.plans import rides
from lakelens.streaming import jobs, sinks, sources

FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("send_nanos", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
TEXT_SCHEMA = T.StructType([T.StructField("text", T.StringType())])

MENU: dict[int, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    1: ("ride driver counts", rides.driver_counts),
    2: ("ride driver averages", rides.driver_averages),
    3: ("word counts", jobs.word_counts),
}
SOURCES, SINKS = ("parquet", "text"), ("parquet", "text", "console")


def _as_line(rows: DataFrame) -> DataFrame:
    """Each row as '(value,value,...)', without the hour."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in rows.columns if c != "hour"]
    line = F.concat(F.lit("("), F.concat_ws(",", *values), F.lit(")")).alias("value")
    return rows.select(*[c for c in rows.columns if c == "hour"], line)


def run(
    spark: SparkSession,
    choice: int,
    input_folder: str,
    output_folder: str,
    available_now: bool = True,
    trigger: str | None = None,
    source: str = "parquet",
    sink: str = "parquet",
):
    """Start the chosen job; returns the running query."""
    if choice not in MENU or source not in SOURCES or sink not in SINKS:
        raise ValueError(f"choose a job of {sorted(MENU)}, a source of {SOURCES} and a sink of {SINKS}")
    report, on_rides = MENU[choice][1], choice != 3
    if source == "text":
        stream = sources.watch_text(spark, input_folder).withColumnRenamed("value", "line" if on_rides else "text")
        stream = stream.withColumn("received_at", F.current_timestamp()) if on_rides else stream
    else:
        stream = sources.watch_parquet(spark, input_folder, FEED_SCHEMA if on_rides else TEXT_SCHEMA)
    results, checkpoint = f"{output_folder}/results", f"{output_folder}/_checkpoint"
    when = {"trigger": trigger, "available_now": available_now}

    if on_rides and sink != "console":

        def rows(events: DataFrame) -> DataFrame:
            rows = report(events).withColumn("hour", jobs.hour_of(F.unix_seconds("batch_time")))
            return _as_line(rows) if sink == "text" else rows

        return jobs.whole_hours(stream, rows, results, checkpoint, sink, **when)

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = report(rides.ride_events(batch) if on_rides else batch)
        if sink == "console":
            for row in _as_line(rows).toLocalIterator():
                print(row.value)
        else:
            sinks.write_batch(_as_line(rows) if sink == "text" else rows, batch_id, results, sink)

    return sinks.for_each_batch(stream, each, checkpoint, **when)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a streaming job by menu number.")
    parser.add_argument("choice", type=int, choices=sorted(MENU))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--source", default="parquet", choices=SOURCES)
    parser.add_argument("--sink", default="parquet", choices=SINKS)
    parser.add_argument("--trigger", default=None, help="processing-time trigger, e.g. '1 second'")
    args = parser.parse_args(argv)
    from lakelens.session import build_session

    query = run(
        build_session(), args.choice, args.input, args.output, available_now=args.trigger is None,
        trigger=args.trigger, source=args.source, sink=args.sink,
    )
    query.awaitTermination()


if __name__ == "__main__":
    main()
