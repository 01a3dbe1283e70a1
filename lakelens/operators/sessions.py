"""Cut each key's moments into sessions separated by silence.

A window over all moments of a key would put a busy key into one task. Here a
task sees one key and one day at a time. A table with one row for each key and
day then tells which session is still open when the day begins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelens.session import cut_lineage

DAY = 86_400


def session_starts(moments: DataFrame, keys: Sequence[str], time: str, silence: int, block: int = DAY) -> DataFrame:
    """Distinct (keys, time) with ``session_start``, the first moment of the session they belong to.

    A session goes on as long as each moment comes at most ``silence`` seconds after
    the one before. Rows whose time is null belong to no session and are left out.
    ``block`` is the stretch of seconds that one task handles per key.
    """
    micros = lambda column: F.unix_micros(column)
    after_silence = lambda now, before: micros(now) - micros(before) > silence * 1_000_000
    moments = moments.select(*keys, time).where(F.col(time).isNotNull()).distinct()
    moments = moments.withColumn("__block", F.floor(F.unix_seconds(time) / block))

    in_block = Window.partitionBy(*keys, "__block").orderBy(time)
    before = F.lag(time).over(in_block)
    marked = moments.withColumn("__opens", F.when(after_silence(F.col(time), before), F.col(time)))
    marked = cut_lineage(marked.withColumn("__start", F.last("__opens", ignorenulls=True).over(in_block)))

    # The first session of a block may have begun in an earlier one.
    blocks = marked.groupBy(*keys, "__block").agg(F.min(time).alias("first"), F.max(time).alias("last"), F.max("__opens").alias("opened"))
    by_block = Window.partitionBy(*keys).orderBy("__block")
    last_before = F.lag("last").over(by_block)
    blocks = blocks.withColumn("new", F.when(last_before.isNull() | after_silence(F.col("first"), last_before), F.col("first")))
    blocks = blocks.withColumn("running", F.last(F.coalesce("opened", "new"), ignorenulls=True).over(by_block.rowsBetween(Window.unboundedPreceding, -1)))
    entries = blocks.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__block").alias("__at"), F.coalesce("new", "running").alias("__entry"))

    same = F.col("__block") == F.col("__at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    return marked.join(entries, same).select(*keys, time, F.coalesce("__start", "__entry").alias("session_start"))
