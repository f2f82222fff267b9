"""Edge-triggered Critical events and the detector runs they trigger.

All sensors of a machine report at one timestamp, so row order means
nothing: readings are first reduced to the worst usable level per machine
and timestamp. An event fires at a Critical timestamp whose previous usable
timestamp was not Critical (or does not exist).

The batch form is a ``lag`` split in two levels so that a hot machine never
lands in one task: the lag runs per machine and UTC day, and the first
timestamp of each day takes the last level of the machine's previous day
from a small per-day summary.

The stream form stores the worst levels of every batch. A batch decides anew
the machine days that it adds any reading to, and the days after them: their
first event follows the last level of the day before, and the detector compares
with the readings of the last 24 hours. Readers take the newest decision for
each machine day. Late rows therefore count as if they had come in order, those
without a usable level too. The events of these days run the statistical
detector at their own times over the stored telemetry of these days. A replayed batch rewrites its own folders, so a restart neither
repeats nor loses events or alerts.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright import schemas
from millwright.functions.columns import utc_date
from millwright.operators import zscore as Z
from millwright.session import exists
from millwright.streaming.runner import batch_path, read_stream, run_batches

CRITICAL = 3
LEVEL_NAMES = {1: "Normal", 2: "Warning", 3: "Critical"}


def level_rank(c: Column) -> Column:
    return F.when(c == "Critical", 3).when(c == "Warning", 2).when(c == "Normal", 1)


def level_name(c: Column) -> Column:
    out = F.lit(None).cast("string")
    for rank, name in LEVEL_NAMES.items():
        out = F.when(c == rank, F.lit(name)).otherwise(out)
    return out


def worst_levels(tel: DataFrame) -> DataFrame:
    """(machine_id, timestamp, rank) with the worst usable level per
    machine and timestamp; timestamps without a usable level are skipped."""
    r = level_rank(F.col("alert_level"))
    return tel.where(r.isNotNull()).groupBy("machine_id", "timestamp").agg(F.max(r).alias("rank"))


def _day_ends(levels: DataFrame) -> DataFrame:
    """The last timestamp and its worst level per machine and UTC day."""
    return levels.groupBy("machine_id", "day").agg(F.max(F.struct("timestamp", "rank")).alias("last"))


def _events(levels: DataFrame, ends: DataFrame) -> DataFrame:
    """Transitions into Critical within ``levels``, whole machine days of worst
    levels; ``ends`` holds the last level of all days."""
    by_machine = Window.partitionBy("machine_id").orderBy("day")
    carry = ends.select("machine_id", "day", F.lag("last.rank").over(by_machine).alias("carry"))
    before = F.lag("rank").over(Window.partitionBy("machine_id", "day").orderBy("timestamp"))
    seen = levels.withColumn("_prev", before).join(carry, ["machine_id", "day"])
    return (seen.withColumn("_p", F.coalesce("_prev", "carry"))
            .where((F.col("rank") == CRITICAL) & (F.col("_p").isNull() | (F.col("_p") != CRITICAL)))
            .select("machine_id", "timestamp", level_name(F.col("_p")).alias("previous_level")))


def becomes_critical(tel: DataFrame) -> DataFrame:
    """Events (machine_id, timestamp, previous_level) over a whole table."""
    levels = worst_levels(tel).withColumn("day", utc_date("timestamp"))
    return _events(levels, _day_ends(levels))


def triggered_alerts(tel: DataFrame, catalog: DataFrame, events: DataFrame, threshold: float = 50.0) -> DataFrame:
    """For each event (machine m, time t), the detector's alert row for m
    scored at ``as_of = t`` over ``tel``, when m reaches the threshold. All
    events are scored in one distributed pass."""
    moments = events.select("machine_id", F.col("timestamp").alias("_as_of"))
    z = Z.zscores_at(tel, moments)
    return Z.alerts_from_zscores(z, catalog, threshold, keys=("machine_id", "_as_of"))


def _upto(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """What the batches up to ``batch_id`` wrote."""
    return spark.read.schema(f"{schema}, batch_id long").parquet(root).where(F.col("batch_id") <= batch_id)


def _days_to_decide(ends: DataFrame, touched: DataFrame) -> DataFrame:
    """The machine days in ``ends`` whose events or alerts new readings on the
    days in ``touched`` may change."""
    new = touched.select("machine_id", "day", F.lit(True).alias("_new"))
    day_after = touched.select("machine_id", F.date_add("day", 1).alias("day"), F.lit(True).alias("_after"))
    keys = ["machine_id", "day"]
    follows = F.lag("_new").over(Window.partitionBy("machine_id").orderBy("day"))  # the next day with levels, however far
    marked = ends.join(new, keys, "left").join(day_after, keys, "left").withColumn("_follows", follows)
    return marked.where(F.coalesce("_new", "_after", "_follows", F.lit(False))).select(*keys)


def _on_days(tel: DataFrame, days: list[date]) -> DataFrame:
    """Readings on these UTC days and the days before them, by time ranges
    that a Parquet scan can skip files with."""
    wanted = sorted({day - timedelta(days=back) for day in days for back in (0, 1)})
    ranges: list[list[date]] = []
    for day in wanted:
        if ranges and day == ranges[-1][1]:
            ranges[-1][1] = day + timedelta(days=1)
        else:
            ranges.append([day, day + timedelta(days=1)])
    at = lambda day: F.lit(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))
    return tel.where(reduce(or_, ((F.col("timestamp") >= at(a)) & (F.col("timestamp") < at(b)) for a, b in ranges)))


def critical_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str,
                   history: str | None = None, catalog: DataFrame | None = None) -> None:
    """One micro-batch: store its worst levels, decide the machine days that
    its readings may change, and score the events of these days when a telemetry
    history and catalogue are given.

    Stored levels lie in a folder per day, so a batch reads the days it decides
    and a summary of one row per machine and day.
    """
    readings = batch.where(F.col("timestamp").isNotNull() & F.col("machine_id").isNotNull())
    touched = readings.select("machine_id", utc_date("timestamp").alias("day")).distinct().checkpoint()
    if touched.isEmpty():
        return
    mine = batch_path(f"{out}/levels", batch_id)
    levels = worst_levels(readings).withColumn("day", utc_date("timestamp")).withColumn("date", F.col("day"))
    levels.write.mode("overwrite").partitionBy("date").parquet(mine)
    schema = "machine_id string, timestamp timestamp, rank int, day date"
    _day_ends(spark.read.schema(schema).parquet(mine)).write.mode("overwrite").parquet(batch_path(f"{out}/days", batch_id))
    stored_ends = _upto(spark, f"{out}/days", "machine_id string, day date, last struct<timestamp: timestamp, rank: int>", batch_id)
    ends = stored_ends.groupBy("machine_id", "day").agg(F.max("last").alias("last"))

    decided = _days_to_decide(ends, touched).checkpoint()
    dates = [row[0] for row in decided.select("day").distinct().collect()]
    if not dates:
        return
    stored = (_upto(spark, f"{out}/levels", f"{schema}, date date", batch_id).where(F.col("date").isin(dates))
              .join(decided, ["machine_id", "day"], "left_semi")
              .groupBy("machine_id", "day", "timestamp").agg(F.max("rank").alias("rank")))
    # A row without a timestamp marks each decided day, with or without events.
    marks = decided.select("machine_id", "day", F.lit(None).cast("timestamp").alias("timestamp"),
                           F.lit(None).cast("string").alias("previous_level"))
    path = batch_path(f"{out}/events", batch_id)
    _events(stored, ends).withColumn("day", utc_date("timestamp")).unionByName(marks).write.mode("overwrite").parquet(path)
    if history is not None and catalog is not None:
        events = spark.read.parquet(path).where(F.col("timestamp").isNotNull())
        tel = _on_days(spark.read.schema(schemas.TELEMETRY).parquet(history), dates)
        triggered_alerts(tel, catalog, events).write.mode("overwrite").parquet(batch_path(f"{out}/alerts", batch_id))


def stream_becomes_critical(spark: SparkSession, source: str, out: str, catalog: DataFrame | None = None,
                            score: bool = False, max_files: int | None = None) -> None:
    """Run the edge trigger over the telemetry stream at ``source``; with
    ``score``, each event also runs the detector over ``source``'s stored
    readings and appends the alert."""
    stream = read_stream(spark, source, schemas.TELEMETRY, max_files)
    history = source if score else None
    run_batches(stream, lambda df, bid: critical_batch(spark, df, bid, out, history, catalog), f"{out}/_checkpoint")


def _newest(spark: SparkSession, out: str, rows: DataFrame) -> DataFrame:
    """Those of ``rows`` that the newest decision on their machine day wrote."""
    decisions = spark.read.parquet(f"{out}/events").groupBy("machine_id", "day").agg(F.max("batch_id").alias("batch_id"))
    return rows.withColumn("day", utc_date("timestamp")).join(decisions, ["machine_id", "day", "batch_id"], "left_semi")


def stream_events(spark: SparkSession, out: str) -> DataFrame:
    """The events decided so far."""
    if not exists(f"{out}/events"):
        return spark.createDataFrame([], "machine_id string, timestamp timestamp, previous_level string")
    return _newest(spark, out, spark.read.parquet(f"{out}/events")).select("machine_id", "timestamp", "previous_level")


def stream_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The detector's alerts at the events decided so far."""
    if not exists(f"{out}/alerts"):
        return spark.createDataFrame([], schemas.ANOMALY_LOG)
    return _newest(spark, out, spark.read.parquet(f"{out}/alerts")).select(*schemas.ALERT_COLUMNS)
