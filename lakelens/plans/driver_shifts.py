"""How much of each day taxi drivers spend on trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.operators.spans import covered_until
from lakelens.plans import rides

DAY = 86_400


def driver_busy_time(trips: DataFrame) -> DataFrame:
    """Per driver and UTC day: trips, seconds on at least one trip, and seconds from the first to the last of them.

    ``trips`` is the result of ``rides.ride_trips``. Trips without both events, or that
    end no later than they start, are left out. A trip past midnight counts on each of its days.
    """
    begins, ends = F.unix_seconds("start_time"), F.unix_seconds("end_time")
    whole = trips.where("complete").select("driver_id", begins.alias("begins"), ends.alias("ends")).where("ends > begins")
    days = F.sequence(F.floor(F.col("begins") / DAY), F.floor((F.col("ends") - 1) / DAY))
    parts = whole.withColumn("day", F.explode(days))
    midnight = F.col("day") * DAY
    since, until = F.greatest("begins", midnight), F.least("ends", midnight + DAY)
    # A driver has one row for each second of a day at most from here on.
    parts = parts.groupBy("driver_id", "day", since.alias("since")).agg(F.max(until).alias("until"), F.count(F.lit(1)).alias("trips"))
    seen = covered_until(["driver_id", "day"], "since", "until")
    parts = parts.withColumn("fresh", F.greatest(F.lit(0), F.col("until") - F.greatest("since", seen)))
    return parts.groupBy("driver_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg(
        F.sum("trips").alias("trips"), F.sum("fresh").alias("busy_seconds"), (F.max("until") - F.min("since")).alias("span_seconds")
    )


def driver_busy_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return driver_busy_time(rides.ride_trips_job(spark, folder))


# ---- the report restated in plain SQL over a ``ride_feed`` view, second by second, for checking ----

DRIVER_BUSY_TIME_SQL = f"""
WITH t AS (
  SELECT ride_id, driver_id, unnest(range(epoch(start_time)::BIGINT, epoch(end_time)::BIGINT)) AS s
  FROM ({rides.RIDE_TRIPS_SQL}) WHERE complete AND end_time > start_time
)
SELECT driver_id, DATE '1970-01-01' + (s // 86400)::INTEGER AS day, count(DISTINCT ride_id) AS trips,
  count(DISTINCT s) AS busy_seconds, max(s) - min(s) + 1 AS span_seconds
FROM t GROUP BY driver_id, s // 86400
"""
