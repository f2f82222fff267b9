"""Telemetry selections, classification and dashboard aggregates.

Selections keep every stored row (repeated rows included) and push their
predicates into the scan. Aggregates group by machine, sensor or time bin;
all use partial aggregation before the shuffle, so a hot machine costs one
partial row per task, not one shuffle row per reading.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.columns import between_inclusive, bin_start, seconds_between, usable, usable_value, \
    window_filter
from millwright.functions.joins import broadcast_if_small

LEVELS = ("Normal", "Warning", "Critical")


def sensor_series(tel: DataFrame, sensor: str, prefix: str = "CNC-", start: datetime | None = None,
                  end: datetime | None = None) -> DataFrame:
    """Raw points of one sensor (exact name) for machines whose id starts with
    ``prefix``, in a time range with both ends inclusive."""
    return (
        tel.where((F.col("sensor_name") == sensor) & F.col("machine_id").startswith(prefix)
                  & between_inclusive("timestamp", start, end))
        .select("timestamp", "machine_id", "value")
        .orderBy("timestamp", "machine_id")
    )


def labelled_series(tel: DataFrame, machines: list[str], sensors: list[str], start: datetime | None = None,
                    end: datetime | None = None) -> DataFrame:
    """Several sensors of several machines as one chart's labelled series."""
    return (
        tel.where(F.col("machine_id").isin(machines) & F.col("sensor_name").isin(sensors)
                  & between_inclusive("timestamp", start, end))
        .select("timestamp", F.concat_ws(" ", "machine_id", "sensor_name").alias("series"), "value")
    )


def sensor_term_search(tel: DataFrame, term: str) -> DataFrame:
    """Readings whose sensor name holds ``term`` as a whole word, ignoring
    case; words are runs of letters and digits."""
    words = F.split(F.lower(F.col("sensor_name")), r"[^\p{L}\p{N}]+")
    return tel.where(F.array_contains(words, term.lower()))


def classify_readings(tel: DataFrame, catalog: DataFrame) -> DataFrame:
    """Recompute each reading's level from its sensor's catalogue bands.

    Critical when strictly outside the critical band, Warning when strictly
    outside the warning band, else Normal; the normal band is not used. A
    null or NaN value, or a sensor missing from the catalogue, gives null.
    The catalogue is a bounded dimension, broadcast after a size check.
    """
    bands = broadcast_if_small(catalog.select(
        "sensor_id", "warning_min", "warning_max", "critical_min", "critical_max"))
    v = F.col("value")
    level = (
        F.when(~usable(v) | F.col("critical_min").isNull() & F.col("critical_max").isNull()
               & F.col("warning_min").isNull() & F.col("warning_max").isNull(), None)
        .when((v < F.col("critical_min")) | (v > F.col("critical_max")), "Critical")
        .when((v < F.col("warning_min")) | (v > F.col("warning_max")), "Warning")
        .otherwise("Normal")
    )
    return (
        tel.join(bands, "sensor_id", "left")
        .select("timestamp", "machine_id", "sensor_id", "value", level.alias("level"))
        .withColumn("is_anomaly", F.col("level") != F.lit("Normal"))
    )


def telemetry_profile(tel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count, first and last time and an approximate machine count."""
    return tel.agg(
        F.count(F.lit(1)).alias("row_count"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"), F.approx_count_distinct("machine_id", rsd).alias("machines"))


def ingestion_rate(tel: DataFrame) -> DataFrame:
    """Readings per minute of event time; empty minutes are absent."""
    return tel.groupBy(bin_start("timestamp", 60).alias("minute")).agg(F.count(F.lit(1)).alias("readings"))


def alert_level_counts(tel: DataFrame) -> DataFrame:
    """Readings per stored alert level (null is its own group)."""
    return tel.groupBy("alert_level").agg(F.count(F.lit(1)).alias("readings"))


def machine_alert_counts(tel: DataFrame) -> DataFrame:
    """Critical and Warning reading counts for machines that have either."""
    level = F.col("alert_level")
    return (
        tel.where(level.isin("Critical", "Warning"))
        .groupBy("machine_id")
        .agg(F.count_if(level == "Critical").alias("critical"), F.count_if(level == "Warning").alias("warning"))
        .orderBy(F.col("critical").desc(), F.col("warning").desc(), "machine_id")
    )


def alert_level_timeline(tel: DataFrame, seconds: int = 300) -> DataFrame:
    """Readings per five-minute bin and alert level."""
    return (
        tel.groupBy(bin_start("timestamp", seconds).alias("bin_start"), F.col("alert_level"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def latest_readings(tel: DataFrame, machine: str | None = None) -> DataFrame:
    """Newest reading per machine and sensor: latest timestamp, then later
    arrival, then larger value (null last). Values are rounded to 3
    decimals, or 4 when one machine is asked for."""
    if machine is not None:
        tel = tel.where(F.col("machine_id") == machine)
    order = F.struct("timestamp", "ingested_at", "value")
    newest = F.max_by(F.struct("timestamp", "sensor_name", "value", "unit", "alert_level"), order)
    return (
        tel.groupBy("machine_id", "sensor_id").agg(newest.alias("_n"))
        .select("machine_id", "sensor_id", F.col("_n.timestamp").alias("timestamp"),
                F.col("_n.sensor_name").alias("sensor_name"),
                F.round(F.col("_n.value"), 4 if machine is not None else 3).alias("value"),
                F.col("_n.unit").alias("unit"), F.col("_n.alert_level").alias("alert_level"))
    )


def machine_alert_timeline(tel: DataFrame, prefix: str) -> DataFrame:
    """Warning and Critical readings per machine, minute and level for
    machines whose id starts with ``prefix``."""
    return (
        tel.where(F.col("machine_id").startswith(prefix) & F.col("alert_level").isin("Warning", "Critical"))
        .groupBy("machine_id", bin_start("timestamp", 60).alias("minute"), "alert_level")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def sensor_stats(tel: DataFrame) -> DataFrame:
    """Mean, minimum and maximum at 2 decimals and the usable-reading count
    per machine, sensor name and unit."""
    v = usable_value("value")
    return tel.groupBy("machine_id", "sensor_name", "unit").agg(
        F.round(F.avg(v), 2).alias("mean"), F.round(F.min(v), 2).alias("min"), F.round(F.max(v), 2).alias("max"),
        F.count(v).alias("readings"))


def ingestion_lag(tel: DataFrame, late_after: timedelta = timedelta(minutes=2)) -> DataFrame:
    """How late telemetry arrives, per machine and hour of event time."""
    lag = seconds_between("ingested_at", "timestamp")
    return tel.groupBy("machine_id", bin_start("timestamp", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(lag > F.lit(late_after.total_seconds())).alias("late"),
        F.max(lag).alias("max_lag_seconds"))


def apply_retention(tel: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Rows of the last ``days`` days before ``as_of``, unchanged."""
    cond = F.col("timestamp") > F.lit(as_of - timedelta(days=days))
    if "date" in tel.columns:
        cond = cond & (F.col("date") >= F.lit((as_of - timedelta(days=days)).date()))
    return tel.where(cond)


def lookback(df: DataFrame, span: timedelta, as_of: datetime, column: str = "timestamp") -> DataFrame:
    """``as_of - span < column <= as_of``."""
    return df.where(window_filter(df, as_of, span, column))


def dedup_counts(tel: DataFrame, distinct: DataFrame) -> DataFrame:
    """Stored and distinct row counts per machine, and the removed copies."""
    stored = tel.groupBy("machine_id").agg(F.count(F.lit(1)).alias("rows"))
    kept = distinct.groupBy("machine_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return (
        stored.join(kept, stored["machine_id"].eqNullSafe(kept["machine_id"]), "left")
        .select(stored["machine_id"], "rows", F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"))
        .withColumn("removed", F.col("rows") - F.col("distinct_rows"))
    )


def remove_copies(tel: DataFrame) -> DataFrame:
    """One row of each group of exact copies (null equals null and NaN equals
    NaN).

    Rows are dealt out before copies are looked for. Otherwise each task that
    reads the table first keeps nearly all its rows in memory, as few have
    copies there. Fractions take no part in the dealing: equal ones may differ
    in their bytes."""
    whole = [f.name for f in tel.schema if f.dataType.typeName() not in ("float", "double")]
    return tel.repartition(*whole).dropDuplicates()


def telemetry_dedup(spark: SparkSession, tel: DataFrame, target: str) -> DataFrame:
    """Write the de-duplicated telemetry table to ``target`` and report the
    removed copies per machine from what was written."""
    remove_copies(tel).write.mode("overwrite").parquet(target)
    return dedup_counts(tel, spark.read.parquet(target))
