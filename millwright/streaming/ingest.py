"""Restartable ingest of the raw message stream into typed tables.

A message may be delivered again at any time. Which copy counts is settled in
keyed state: for every message id, the state store keeps the first accepted
copy by (enqueued_at, shard, seq) and the number of copies. The store lies on
the executors' disks (RocksDB) and a batch touches only the ids that it
delivers, so no batch reads the history of ids. A message whose body is not a
JSON object with a parseable timestamp never competes with good copies; it goes
to a quarantine table with its raw body.

Each batch appends the messages that it touched to a folder of its own, which
makes a replayed batch idempotent. Where a message has more than one copy, the
batch also notes its id, and readers leave out what older batches wrote for it.
These notes are as few as the redeliveries. The result is therefore the same
whatever order and whatever batches the copies come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import schemas
from millwright.functions.joins import broadcast_if_small
from millwright.sources.messages import CLOCK_TOPIC, TELEMETRY_TOPIC, clock_fields, is_object, parse_body, \
    telemetry_fields
from millwright.streaming.runner import batch_path, keyed_state, read_stream, run_batches

ALL_FIELDS = list(dict.fromkeys(schemas.TELEMETRY_EVENT_COLUMNS + schemas.CLOCK_EVENT_COLUMNS))
META = ["message_id", "shard", "seq", "enqueued_at"]


def first_copies(raw: DataFrame) -> DataFrame:
    """The first accepted copy of every message as ``first`` with its number
    of ``copies``. Bad copies come as groups of their own, with their ``body``."""
    parsed = raw.withColumn("_j", parse_body(F.col("body"), ALL_FIELDS))
    known = F.col("topic").isin(TELEMETRY_TOPIC, CLOCK_TOPIC)
    ok = is_object(F.col("body")) & F.try_to_timestamp("_j.timestamp").isNotNull() & known
    copy = F.struct("topic", "shard", "seq", "enqueued_at", F.when(~F.col("_ok"), F.col("body")).alias("body"),
                    F.when(F.col("_ok"), F.col("_j")).alias("_j"))
    return (parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
            .groupBy("message_id", F.when(~F.col("_ok"), F.struct("shard", "seq")).alias("bad"))
            .agg(F.min_by(copy, F.struct("enqueued_at", "shard", "seq")).alias("first"), F.count(F.lit(1)).alias("copies")))


def ingest_batch(firsts: DataFrame, batch_id: int, out: str) -> None:
    """Write what one micro-batch changed (see the module text)."""
    # Kept for the four writes of this batch, as one column: Spark fails to plan
    # a query of a cached streaming aggregate that leaves out its grouping keys.
    firsts = firsts.select(F.struct("message_id", "first.*", "bad", "copies").alias("row")).persist()
    rows = firsts.select("row.*")
    good = rows.where(F.col("bad").isNull())
    for name, found in {
        "quarantine": rows.where(F.col("bad").isNotNull()).select("message_id", "topic", "shard", "seq", "enqueued_at", "body"),
        "telemetry": good.where(F.col("topic") == TELEMETRY_TOPIC).select(*META, *telemetry_fields()),
        "clock": good.where(F.col("topic") == CLOCK_TOPIC).select(*META, *clock_fields()),
        "redelivered": good.where("copies > 1").select("message_id"),
    }.items():
        found.write.mode("overwrite").parquet(batch_path(f"{out}/{name}", batch_id))
    firsts.unpersist()


def stream_ingest(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> None:
    """Run the ingest over everything available at ``source``; rerunning with
    the same ``out`` continues from its checkpoint."""
    stream = first_copies(read_stream(spark, source, schemas.STREAM_MESSAGES, max_files))
    with keyed_state(spark):
        run_batches(stream, lambda df, bid: ingest_batch(df, bid, out), f"{out}/_checkpoint", output_mode="update")


def ingested_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The typed ``telemetry`` or ``clock`` table as it stands: one row for
    each accepted message."""
    newest = spark.read.parquet(f"{out}/redelivered").groupBy("message_id").agg(F.max("batch_id").alias("_newest"))
    rows = spark.read.parquet(f"{out}/{name}").join(broadcast_if_small(newest), "message_id", "left")
    return rows.where(F.col("_newest").isNull() | (F.col("batch_id") >= F.col("_newest"))).drop("_newest", "batch_id")


def ingested(spark: SparkSession, out: str) -> DataFrame:
    """One row per accepted message: target table, message id, event time,
    machine or employee, and the reading value for telemetry."""
    tel = ingested_table(spark, out, "telemetry").select(
        "message_id", F.lit("telemetry").alias("target"), F.col("timestamp").alias("event_time"),
        F.col("machine_id").alias("machine_or_employee"), "value")
    clock = ingested_table(spark, out, "clock").select(
        "message_id", F.lit("clock").alias("target"), F.col("timestamp").alias("event_time"),
        F.col("employee_id").alias("machine_or_employee"), F.lit(None).cast("double").alias("value"))
    return tel.unionByName(clock)
