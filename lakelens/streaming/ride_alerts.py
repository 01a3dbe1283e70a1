"""Alerts on taxi rides that don't end in time, raised while the feed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelens.plans import rides
from lakelens.streaming import sinks

ALERT_SCHEMA = "ride_id long, driver_id long, taxi_id long, start_time timestamp, deadline timestamp"
# A ride as far as it is known: the START that counts, when its first END arrived and which micro-batch raised its alert.
RIDE_STATE = """ride_id long, start struct<msg_id: long, driver_id: long, taxi_id: long, start_time: timestamp, arrived: timestamp>,
    ended timestamp, alerted long"""


def watch_rides(known: DataFrame, feed: DataFrame) -> DataFrame:
    """The known rides with what further rows of the feed tell about them, one row per ride."""
    start = F.struct("msg_id", "driver_id", "taxi_id", "start_time", F.col("received_at").alias("arrived"))
    new = rides.ride_events(feed).select(
        "ride_id", F.when(F.col("is_start"), start).alias("start"), F.when(~F.col("is_start"), F.col("received_at")).alias("ended"), F.lit(None).cast("long").alias("alerted")
    )
    return known.union(new).groupBy("ride_id").agg(*[F.min(c).alias(c) for c in ("start", "ended", "alerted")])


def unfinished_rides_stream(feed: DataFrame, path: str, checkpoint: str, wait: int = 7200, trigger: str | None = None, available_now: bool = True):
    """Write an alert for each ride without an END event ``wait`` seconds after its START arrived, as Parquet under ``path``.

    The clock is the latest ``received_at`` of any row read, invalid lines included; the feed
    should be read in about that order. Of several STARTs the one with the smallest ``msg_id``
    counts. An END that came before the START finishes the ride, and one after the deadline
    doesn't take the alert back.

    What is known of each ride lies in ``<path>-rides``, so events delivered again never
    raise a second alert. Every micro-batch reads what the one before it left and writes it anew
    beside it. One that runs again after a restart replaces its own rides and alerts.
    """
    state = f"{path.rstrip('/')}-rides"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, before, now = batch.sparkSession, f"{state}/{(batch_id + 1) % 2}", f"{state}/{batch_id % 2}"
        clock = batch.agg(F.max("received_at").alias("clock"))
        known = spark.createDataFrame([], RIDE_STATE)
        if batch_id:
            clock = clock.union(spark.read.parquet(f"{before}/clock")).agg(F.max("clock").alias("clock"))
            known = spark.read.schema(RIDE_STATE).parquet(f"{before}/rides")
        clock.write.mode("overwrite").parquet(f"{now}/clock")
        deadline = F.col("start.arrived") + F.make_interval(secs=F.lit(wait))
        due = (deadline < F.col("clock")) & (F.col("ended").isNull() | (F.col("ended") > deadline))
        seen = watch_rides(known, batch).join(F.broadcast(spark.read.parquet(f"{now}/clock")))
        seen = seen.withColumn("alerted", F.coalesce("alerted", F.when(due, F.lit(batch_id)))).drop("clock")
        seen.write.mode("overwrite").parquet(f"{now}/rides")
        alerts = spark.read.schema(RIDE_STATE).parquet(f"{now}/rides").where(F.col("alerted") == batch_id)
        sinks.write_batch(alerts.select("ride_id", "start.driver_id", "start.taxi_id", "start.start_time", deadline.alias("deadline")), batch_id, path)

    return sinks.for_each_batch(feed, run, checkpoint, trigger=trigger, available_now=available_now)


# ---- the alerts restated in plain SQL over a ``ride_feed`` view, for checking ----

UNFINISHED_RIDES_SQL = f"""
WITH v AS (
  SELECT f.received_at, e.* FROM ({rides.RIDE_EVENT_TABLE_SQL}) e JOIN ride_feed f USING (msg_id)
), s AS (
  SELECT *, received_at + INTERVAL 7200 SECOND AS deadline FROM v WHERE is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY msg_id) = 1
)
SELECT ride_id, driver_id, taxi_id, start_time, deadline FROM s
WHERE deadline < (SELECT max(received_at) FROM ride_feed)
  AND NOT EXISTS (SELECT 1 FROM v WHERE NOT v.is_start AND v.ride_id = s.ride_id AND v.received_at <= s.deadline)
"""
