"""As-of lookups: the nearest marked time before or after each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import utc_date


def with_nearest(rows: DataFrame, marks: DataFrame, keys: list[str], out: str, after: bool = True,
                 same: bool = True) -> DataFrame:
    """``rows`` with ``out``: the ``timestamp`` in ``marks`` that follows the
    row's own most closely (``after``) or precedes it, among those with equal
    ``keys``; null where there is none or a key is null. ``same`` lets a mark
    at the very time of the row count.

    Nothing is paired. Marks are sorted in with the rows of one day, and a row
    without one in its day takes that of the nearest other day from a summary
    of the days, so a busy key is spread over as many tasks as it has days.
    """
    held = rows.select(*keys, "timestamp", F.struct("*").alias("_row"), F.lit(1).alias("_kind"))
    known = marks.where(F.col("timestamp").isNotNull()).dropna(subset=keys)
    marked = known.select(*keys, "timestamp", F.lit(None).cast(held.schema["_row"].dataType).alias("_row"),
                          F.lit(2 if after == same else 0).alias("_kind"))
    events = held.unionByName(marked).withColumn("_day", utc_date("timestamp"))
    mark = F.when(F.col("_kind") != 1, F.col("timestamp"))
    pick = F.min if after else F.max
    span = (1, Window.unboundedFollowing) if after else (Window.unboundedPreceding, -1)
    around = (0, Window.unboundedFollowing) if after else (Window.unboundedPreceding, 0)
    in_day = Window.partitionBy(*keys, "_day").orderBy("timestamp", "_kind").rowsBetween(*around)
    other_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(*span)
    days = (events.groupBy(*keys, "_day").agg(pick(mark).alias("_mark"))
            .withColumn("_other", pick("_mark").over(other_days)).drop("_mark"))
    found = events.withColumn("_near", pick(mark).over(in_day)).where(F.col("_kind") == 1)
    return found.join(days, [*keys, "_day"], "left").select("_row.*", F.coalesce("_near", "_other").alias(out))
