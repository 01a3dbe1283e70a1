"""Taxi-ride event feed: ingest, validation and per-driver aggregates.

Input: a batch or streaming table of feed messages with ``msg_id``,
``received_at`` and ``line``; a line is
``rideId,START|END,startTime,endTime,startLon,startLat,endLon,endLat,passengerCnt,taxiId,driverId``
with UTC times written ``yyyy-MM-dd HH:mm:ss``.

Counts are events, not rides: START and END both count, redeliveries count
again, and a START event's placeholder end time makes its trip time negative.
One driver may carry a large share of all events; every per-driver aggregate
is a built-in aggregate with a map-side partial step, so that driver costs one
partial row per input partition rather than one oversized task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.functions.geo import great_circle_distance
from lakelens.functions.text import piece
from lakelens.operators import user_code
from lakelens.tables import read_table

RIDE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_INTEGER_SHAPE = r"^[+-]?\d+\z"
_DECIMAL_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
RIDE_COLUMNS = (
    "msg_id",
    "ride_id",
    "is_start",
    "start_time",
    "end_time",
    "start_lon",
    "start_lat",
    "end_lon",
    "end_lat",
    "passenger_cnt",
    "taxi_id",
    "driver_id",
)


def _pieces(line: Column) -> Column:
    """Split on commas, dropping trailing empty pieces (an empty line keeps one)."""
    trimmed = F.regexp_replace(line, r",+\z", "")
    return F.when(trimmed == "", F.array(F.lit(""))).otherwise(F.split(trimmed, ",", -1))


def _integer(p: Column, kind: str) -> Column:
    return F.when(p.rlike(_INTEGER_SHAPE), p.try_cast(kind))


def _time(p: Column) -> Column:
    return F.when(p.rlike(_TIME_SHAPE), F.try_to_timestamp(p, F.lit(RIDE_TIME_PATTERN)))


def _coordinate(p: Column) -> Column:
    return F.when(p == "", F.lit(0.0).cast("float")).when(p.rlike(_DECIMAL_SHAPE), p.try_cast("float"))


def parse_ride_lines(feed: DataFrame) -> DataFrame:
    """Typed ride columns plus ``valid`` for every feed row.

    Valid lines have exactly 11 pieces, tag START or END, real times, 64-bit
    ride/taxi/driver ids, a 16-bit passenger count and decimal or empty
    coordinates (empty reads 0).
    """
    keep = [c for c in ("msg_id", "received_at", "send_nanos", "partition", "offset", "deliveries", "line") if c in feed.columns]
    # Split once into its own column; the typed pieces below all read it.
    split = feed.select(*keep, _pieces(F.col("line")).alias("_p"))
    p = F.col("_p")
    cols = {
        "ride_id": _integer(piece(p, 1), "bigint"),
        "tag": piece(p, 2),
        "start_time": _time(piece(p, 3)),
        "end_time": _time(piece(p, 4)),
        "start_lon": _coordinate(piece(p, 5)),
        "start_lat": _coordinate(piece(p, 6)),
        "end_lon": _coordinate(piece(p, 7)),
        "end_lat": _coordinate(piece(p, 8)),
        "passenger_cnt": _integer(piece(p, 9), "smallint"),
        "taxi_id": _integer(piece(p, 10), "bigint"),
        "driver_id": _integer(piece(p, 11), "bigint"),
    }
    typed = split.select(*keep, F.size(p).alias("_n"), *[c.alias(k) for k, c in cols.items()])
    # The checks read the typed columns of the projection above, so every
    # piece is parsed once however many tests look at it.
    valid = (F.col("_n") == 11) & F.col("tag").isin("START", "END")
    for k in cols:
        if k != "tag":
            valid = valid & F.col(k).isNotNull()
    return typed.select(
        *keep,
        *cols,
        (F.col("tag") == "START").alias("is_start"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def _keep_valid(parsed: DataFrame, columns) -> DataFrame:
    """Rows whose ``valid`` flag is set, selecting ``columns``.

    A plain ``where(valid)`` would be pushed below the split and re-run the
    split once per check inside one oversized generated method; exploding a
    zero-or-one element array keeps the test where the pieces already exist.
    """
    record = F.struct(*[F.col(c) for c in columns])
    kept = F.filter(F.array(F.struct(F.col("valid").alias("v"), record.alias("r"))), lambda x: x["v"])
    return parsed.select(F.explode(kept).alias("_k")).select(
        *[F.col("_k.r").getField(c).alias(c) for c in columns]
    )


def ride_events(feed: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid ride events in the ride schema.

    ``on_error='drop'`` sets invalid lines aside; ``'fail'`` stops the job on
    the first invalid line.
    """
    parsed = parse_ride_lines(feed)
    if on_error == "fail":
        parsed = parsed.withColumn(
            "valid",
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid ride line: "), F.coalesce("line", F.lit("null"))))
            ),
        )
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    extra = [c for c in ("received_at",) if c in feed.columns]
    # A plain text feed (such as gzip files of lines) has no message id.
    columns = [c for c in RIDE_COLUMNS if c != "msg_id" or "msg_id" in feed.columns]
    return _keep_valid(parsed, [*columns, *extra])


def invalid_ride_lines(feed: DataFrame) -> DataFrame:
    """Quarantine: lines that fail validation, with what the feed tells about where they came from."""
    parsed = parse_ride_lines(feed).withColumn("valid", ~F.col("valid"))
    return _keep_valid(parsed, [*[c for c in ("msg_id", "partition", "offset") if c in feed.columns], "line"])


def with_trip_measures(events: DataFrame, unit: str = "K") -> DataFrame:
    """Add millis (end minus start), distance in ``unit`` and passengers."""
    return events.withColumns(
        {
            "millis": F.unix_millis(F.col("end_time")) - F.unix_millis(F.col("start_time")),
            "km": great_circle_distance("start_lat", "start_lon", "end_lat", "end_lon", unit),
            "passengers": F.col("passenger_cnt").cast("long"),
        }
    )


def batch_second(col: str = "received_at") -> Column:
    """The one-second arrival bucket standing in for a one-second micro-batch."""
    return F.date_trunc("second", F.col(col))


def driver_counts(events: DataFrame, by_batch: bool = True) -> DataFrame:
    keys = [batch_second().alias("batch_time")] if by_batch else []
    return events.groupBy(*keys, "driver_id").agg(F.count(F.lit(1)).alias("events"))


def driver_averages(events: DataFrame, by_batch: bool = True) -> DataFrame:
    """Per driver (and batch): mean trip millis truncated, mean km, mean passengers, count."""
    keys = [batch_second().alias("batch_time")] if by_batch else []
    m = with_trip_measures(events)
    agg = m.groupBy(*keys, "driver_id").agg(
        F.sum("millis").alias("_ms"),
        F.avg("km").alias("avg_km"),
        F.avg(F.col("passengers").cast("double")).alias("avg_passengers"),
        F.count(F.lit(1)).alias("events"),
    )
    return agg.select(
        *(["batch_time"] if by_batch else []),
        "driver_id",
        F.expr("_ms div events").alias("avg_trip_millis"),
        "avg_km",
        "avg_passengers",
        "events",
    )


def _double_text(c: Column) -> Column:
    """Shortest text that reads back as the same double (JVM rendering)."""
    return c.cast("string")


def driver_messages(averages: DataFrame) -> DataFrame:
    """One readable text message per (batch, driver) row of averages."""
    msg = F.concat(
        F.lit("DriverID["), F.col("driver_id").cast("string"),
        F.lit("] AvgTripTime["), F.col("avg_trip_millis").cast("string"),
        F.lit("] AvgDistance["), _double_text(F.col("avg_km")),
        F.lit("] AvgPassengers["), _double_text(F.col("avg_passengers")),
        F.lit("] SumEvents["), F.col("events").cast("string"),
        F.lit("]"),
    )
    keys = [c for c in ("batch_time",) if c in averages.columns]
    return averages.select(*keys, "driver_id", msg.alias("message"))


RAW_SUMS_SCHEMA = "driver_id bigint, sum_millis bigint, sum_km double, sum_passengers bigint, events bigint"


def _sum_by_driver(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.groupby("driver_id", as_index=False, sort=False).agg(
        sum_millis=("sum_millis", "sum"),
        sum_km=("sum_km", "sum"),
        sum_passengers=("sum_passengers", "sum"),
        events=("events", "sum"),
    )
    return out.astype({"sum_millis": "int64", "sum_passengers": "int64", "events": "int64"})


def driver_raw_sums(events: DataFrame) -> DataFrame:
    """Per-driver sums over the whole feed through a user-defined keyed combine.

    Each partition first sums its own rows per driver; the partial sums are
    then merged by driver. Integer sums are 64-bit and never wrap.
    """
    measured = with_trip_measures(events).select(
        "driver_id",
        F.col("millis").alias("sum_millis"),
        F.col("km").alias("sum_km"),
        F.col("passengers").alias("sum_passengers"),
        F.lit(1).cast("long").alias("events"),
    )
    return user_code.combine_by_key(measured, ["driver_id"], _sum_by_driver, _sum_by_driver, RAW_SUMS_SCHEMA)


def partition_profile(events: DataFrame, partitions: int, key: str = "driver_id") -> DataFrame:
    """Rows landing in each of ``partitions`` hash partitions of ``key``."""
    partition = F.pmod(F.hash(key), F.lit(partitions))  # where a hash shuffle would put the row
    return events.groupBy(partition.alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def range_total(spark: SparkSession, begin: int, end: int) -> DataFrame:
    """Exact sum of the integers begin..end, generated in parallel; 0 when empty."""
    if end < begin:
        return spark.range(1).select(F.lit(0).cast("long").alias("total"))
    return spark.range(begin, end + 1).agg(F.sum("id").alias("total")).select(
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")
    )


# ---- jobs over a folder holding ride_feed.parquet ---------------------------


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ride_feed")


def ride_event_table(spark: SparkSession, folder: str) -> DataFrame:
    return ride_events(_feed(spark, folder)).select(*RIDE_COLUMNS)


def ride_driver_counts(spark: SparkSession, folder: str) -> DataFrame:
    return driver_counts(ride_events(_feed(spark, folder)))


def ride_driver_averages(spark: SparkSession, folder: str) -> DataFrame:
    return driver_averages(ride_events(_feed(spark, folder)))


def ride_trip_distance(spark: SparkSession, folder: str, unit: str = "K") -> DataFrame:
    events = ride_events(_feed(spark, folder))
    return events.select(
        "msg_id",
        "driver_id",
        great_circle_distance("start_lat", "start_lon", "end_lat", "end_lon", unit).alias("distance"),
    )


def ride_driver_messages(spark: SparkSession, folder: str) -> DataFrame:
    return driver_messages(driver_averages(ride_events(_feed(spark, folder))))


def driver_raw_sums_job(spark: SparkSession, folder: str) -> DataFrame:
    return driver_raw_sums(ride_events(_feed(spark, folder)))


def key_partition_profile(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    return partition_profile(ride_events(_feed(spark, folder)), partitions)


def range_sum(spark: SparkSession, folder: str, begin: int = 1, end: int | None = None) -> DataFrame:
    """Sum of begin..end; ``end`` defaults to the feed's row count."""
    if end is None:
        end = _feed(spark, folder).count()
    return range_total(spark, begin, end)


def ride_events_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest with metrics attached and return the metrics as one row."""
    events = ride_events(_feed(spark, folder))
    watched, obs = user_code.observed(
        events,
        "ride_ingest",
        rides_seen=F.count(F.lit(1)),
        even_rides=F.count_if(F.pmod(F.col("ride_id"), F.lit(2)) == 0),
    )
    watched.write.format("noop").mode("overwrite").save()
    got = obs.get
    return spark.createDataFrame(
        [(int(got.get("rides_seen", 0)), int(got.get("even_rides", 0)))],
        "rides_seen bigint, even_rides bigint",
    )


# ---- the jobs restated in plain SQL over a ``ride_feed`` view, for checking ----

_INT_CHECK = "CASE WHEN regexp_full_match(x[{i}], '[+-]?[0-9]+') THEN TRY_CAST(x[{i}] AS {t}) END"
_TIME_CHECK = (
    "CASE WHEN regexp_full_match(x[{i}], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime(x[{i}], '%Y-%m-%d %H:%M:%S') END"
)
_COORD_CHECK = (
    "CASE WHEN x[{i}] = '' THEN 0.0::FLOAT "
    "WHEN regexp_full_match(x[{i}], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(x[{i}] AS FLOAT) END"
)
_RIDE_PARTS = f"""
SELECT msg_id, received_at, len(x) AS n, x[2] AS tag,
  {_INT_CHECK.format(i=1, t="BIGINT")} AS ride_id,
  {_TIME_CHECK.format(i=3)} AS start_time, {_TIME_CHECK.format(i=4)} AS end_time,
  {_COORD_CHECK.format(i=5)} AS start_lon, {_COORD_CHECK.format(i=6)} AS start_lat,
  {_COORD_CHECK.format(i=7)} AS end_lon, {_COORD_CHECK.format(i=8)} AS end_lat,
  {_INT_CHECK.format(i=9, t="SMALLINT")} AS passenger_cnt,
  {_INT_CHECK.format(i=10, t="BIGINT")} AS taxi_id, {_INT_CHECK.format(i=11, t="BIGINT")} AS driver_id
FROM (SELECT msg_id, received_at,
        CASE WHEN rtrim(line, ',') = '' THEN [''] ELSE string_split(rtrim(line, ','), ',') END AS x
      FROM ride_feed)
"""
_VALID_RIDES = f"""
SELECT msg_id, received_at, ride_id, tag = 'START' AS is_start, start_time, end_time,
       start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id
FROM ({_RIDE_PARTS})
WHERE n = 11 AND tag IN ('START', 'END') AND ride_id IS NOT NULL AND start_time IS NOT NULL
  AND end_time IS NOT NULL AND start_lon IS NOT NULL AND start_lat IS NOT NULL
  AND end_lon IS NOT NULL AND end_lat IS NOT NULL AND passenger_cnt IS NOT NULL
  AND taxi_id IS NOT NULL AND driver_id IS NOT NULL
"""
RIDE_EVENT_TABLE_SQL = f"""
SELECT msg_id, ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat,
       passenger_cnt, taxi_id, driver_id FROM ({_VALID_RIDES})
"""
_KM_CHECK = """
CASE WHEN start_lat::DOUBLE = end_lat::DOUBLE AND start_lon::DOUBLE = end_lon::DOUBLE THEN 0.0
ELSE degrees(acos(greatest(-1.0, least(1.0,
       sin(radians(start_lat::DOUBLE)) * sin(radians(end_lat::DOUBLE))
       + cos(radians(start_lat::DOUBLE)) * cos(radians(end_lat::DOUBLE))
         * cos(radians(start_lon::DOUBLE - end_lon::DOUBLE)))))) * 60 * 1.1515 * 1.609344 END
"""
RIDE_TRIP_DISTANCE_SQL = f"SELECT msg_id, driver_id, {_KM_CHECK} AS distance FROM ({_VALID_RIDES})"
RIDE_DRIVER_COUNTS_SQL = f"""
SELECT date_trunc('second', received_at) AS batch_time, driver_id, count(*) AS events
FROM ({_VALID_RIDES}) GROUP BY ALL
"""
_MEASURED = f"""
SELECT received_at, driver_id,
       epoch_ms(end_time) - epoch_ms(start_time) AS millis, {_KM_CHECK} AS km,
       passenger_cnt::BIGINT AS passengers
FROM ({_VALID_RIDES})
"""
RIDE_DRIVER_AVERAGES_SQL = f"""
SELECT date_trunc('second', received_at) AS batch_time, driver_id,
       (sum(millis)::BIGINT // count(*))::BIGINT AS avg_trip_millis, avg(km) AS avg_km,
       avg(passengers)::DOUBLE AS avg_passengers, count(*) AS events
FROM ({_MEASURED}) GROUP BY ALL
"""
DRIVER_RAW_SUMS_SQL = f"""
SELECT driver_id, sum(millis)::BIGINT AS sum_millis, sum(km) AS sum_km,
       sum(passengers)::BIGINT AS sum_passengers, count(*) AS events
FROM ({_MEASURED}) GROUP BY ALL
"""
RIDE_EVENTS_OBSERVED_SQL = f"""
SELECT count(*) AS rides_seen, count(*) FILTER (WHERE ride_id % 2 = 0) AS even_rides FROM ({_VALID_RIDES})
"""
RANGE_SUM_SQL = "SELECT (sum(i))::BIGINT AS total FROM range(1, (SELECT count(*) FROM ride_feed) + 1) t(i)"


LINES_PER_PARTITION = 1_000_000  # of a topic; one task sorts them


def publish_feed(feed: DataFrame, max_count: int = -1, partitions: int | None = None) -> DataFrame:
    """Ride lines shaped as topic records (long key, text value), first ``max_count`` by msg_id.

    ``max_count`` = -1 publishes every line, 0 is rejected before anything is
    written. Each record names its topic partition from its key and rows are
    sorted by msg_id within each partition, so message order holds per
    partition without funnelling the feed through one task. By default the topic has
    eight partitions, or as many as it takes for about a million lines in each.
    """
    if max_count == 0:
        raise ValueError("max_count must be -1 (all lines) or positive")
    rows = feed.select("msg_id", "send_nanos", "line")
    if max_count > 0:
        rows = rows.orderBy("msg_id").limit(max_count)
    if partitions is None:
        partitions = max(8, -(-(max_count if max_count > 0 else feed.count()) // LINES_PER_PARTITION))
    records = rows.select(
        "msg_id",
        F.col("send_nanos").alias("key"),
        F.col("line").alias("value"),
        F.pmod(F.xxhash64(F.col("send_nanos")), F.lit(partitions)).cast("int").alias("partition"),
    )
    return records.repartitionById(partitions, "partition").sortWithinPartitions("partition", "msg_id")


def ride_feed_publish(
    spark: SparkSession, folder: str, max_count: int = -1, topic_dir: str | None = None
) -> DataFrame:
    """Publish ride lines to a folder-backed topic and read the records back.

    With the Kafka connector available, write ``publish_feed`` through
    ``streaming.sinks.kafka_records`` with ``format('kafka')`` instead.
    """
    from lakelens.session import shared_dir

    out = topic_dir or shared_dir(spark, "ride_feed_topic")
    records = publish_feed(_feed(spark, folder), max_count)
    records.drop("msg_id").write.mode("overwrite").partitionBy("partition").parquet(out)
    return spark.read.parquet(out).select(F.col("key").cast("long"), "value")

RIDE_FEED_PUBLISH_SQL = "SELECT send_nanos AS key, line AS value FROM ride_feed"
RIDE_COUNTS_TO_TEXT_FILES_SQL = f"""
SELECT epoch_ms(date_trunc('second', received_at)) AS batch_millis, driver_id, count(*) AS events
FROM ({_VALID_RIDES}) GROUP BY ALL
"""
STREAM_APP_LAUNCHER_SQL = RIDE_DRIVER_COUNTS_SQL


def ride_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed messages whose line fails validation, with msg_id and the raw line."""
    return invalid_ride_lines(_feed(spark, folder))


RIDE_FEED_QUARANTINE_SQL = f"""
SELECT msg_id, line FROM ride_feed WHERE msg_id NOT IN (SELECT msg_id FROM ({_VALID_RIDES}))
"""


def redelivered_rides(feed: DataFrame) -> DataFrame:
    """Per driver, its messages and how many of them were repeats of one already delivered.

    A repeat has the key and the line of another message. Invalid lines count
    together under a null driver. Drivers without repeats are left out.
    """
    once = parse_ride_lines(feed.groupBy("send_nanos", "line").agg(F.count(F.lit(1)).alias("deliveries")))
    driver = F.when(F.col("valid"), F.col("driver_id"))
    counts = once.groupBy(driver.alias("driver_id")).agg(F.sum("deliveries").alias("messages"), F.sum(F.col("deliveries") - 1).alias("redelivered"))
    return counts.where("redelivered > 0")


def redelivered_rides_job(spark: SparkSession, folder: str) -> DataFrame:
    return redelivered_rides(read_table(spark, folder, "ride_feed"))


TRIP_COLUMNS = ("driver_id", "taxi_id", "passenger_cnt", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat")


def ride_trips(events: DataFrame) -> DataFrame:
    """One row per ride, from its START and END events in whatever order they arrived.

    Of several events of a kind the one with the smallest ``msg_id`` counts, so
    redeliveries add nothing. A ride without an END takes its columns from the START,
    with a null ``end_time``. ``trip_seconds`` may be negative if the feed is wrong.
    """
    event = F.struct("msg_id", *TRIP_COLUMNS)
    ends = events.groupBy("ride_id").agg(
        F.min(F.when(~F.col("is_start"), event)).alias("end"), F.min(F.when(F.col("is_start"), event)).alias("start")
    )
    both, known = F.col("end").isNotNull() & F.col("start").isNotNull(), F.coalesce("end", "start")
    trips = ends.select("ride_id", both.alias("complete"), *[known[c].alias(c) for c in TRIP_COLUMNS if c != "end_time"], F.col("end.end_time").alias("end_time"))
    seconds = F.unix_seconds("end_time") - F.unix_seconds("start_time")
    return trips.select(
        "ride_id", "complete", "driver_id", "taxi_id", "passenger_cnt", "start_time", "end_time", seconds.alias("trip_seconds"),
        "start_lon", "start_lat", "end_lon", "end_lat",
    )


def ride_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return ride_trips(ride_events(_feed(spark, folder)))


RIDE_TRIPS_SQL = f"""
WITH f AS (
  SELECT * FROM ({_VALID_RIDES}) QUALIFY row_number() OVER (PARTITION BY ride_id, is_start ORDER BY msg_id) = 1
), r AS (
  SELECT *, count(*) OVER (PARTITION BY ride_id) = 2 AS complete FROM f
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY is_start) = 1
)
SELECT ride_id, complete, driver_id, taxi_id, passenger_cnt, start_time, CASE WHEN NOT is_start THEN end_time END AS end_time,
  CASE WHEN NOT is_start THEN epoch(end_time)::BIGINT - epoch(start_time)::BIGINT END AS trip_seconds, start_lon, start_lat, end_lon, end_lat
FROM r
"""
