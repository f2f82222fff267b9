"""Sinks round-trip exactly; streams equal their batch form, also when the
input arrives in two parts with a restart in between."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from millwright import schemas
from millwright.operators import health as H
from millwright.sources import files
from millwright.sources.tables import read_table
from millwright.streaming import critical, health, ingest, projection
from tests.oracle import same_rows, spark_rows

UTC = timezone.utc


def test_alert_csv_round_trip_with_awkward_text(spark, tmp_path):
    # Made-up alert text with commas, quotes, line breaks, spaces and empty strings.
    rows = [(datetime(2026, 3, 2, 1, 2, 3, 456789, tzinfo=UTC), "CNC-001", 'Bearing "wear", stage 2', 51.3, 168,
             "a: 1.00 g (Z=2.0);\nb: 2.00  (Z=1.0)", 1.5, " leading and trailing ", "Medium"),
            (datetime(2026, 3, 2, 1, 2, 4, tzinfo=UTC), "CNC-002", "", None, None, None, None, "", None)]
    log = spark.createDataFrame(rows, schemas.ANOMALY_LOG)
    path = str(tmp_path / "alerts")
    files.alerts_to_csv(log, path)
    back = spark_rows(files.read_alerts_csv(spark, path))
    assert back == spark_rows(log)


def test_reload_continues_after_a_failed_table(spark, sf, tmp_path):
    sources = {"machines": f"{sf}/machines.parquet", "projects": f"{tmp_path}/missing.parquet",
               "tasks": f"{sf}/tasks.parquet"}
    got = {r["table_name"]: (r["status"], r["row_count"]) for r in
           files.reload_tables(spark, sources, str(tmp_path / "out")).collect()}
    assert got["projects"] == ("failed", None)
    assert got["machines"][0] == "ok" and got["tasks"] == ("ok", read_table(spark, sf, "tasks").count())


def _split(spark, df, column, folder, parts=2):
    """Write ``df`` as consecutive files ordered by ``column``; returns the paths."""
    ordered = df.withColumn("_rank", F.ntile(parts).over(Window.orderBy(column)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i}"
        ordered.where(F.col("_rank") == i).drop("_rank").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, part_path, inbox):
    """Deliver one part into the folder a stream watches."""
    spark.read.parquet(part_path).coalesce(1).write.mode("append").parquet(inbox)


def test_stream_ingest_equals_batch_across_a_restart(spark, sf, tmp_path):
    raw = read_table(spark, sf, "stream_messages")
    parts = _split(spark, raw, "enqueued_at", str(tmp_path / "parts"))
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    for part in parts:
        _stage(spark, part, inbox)
        ingest.stream_ingest(spark, inbox, out)
    ingest.stream_ingest(spark, inbox, out)
    got = ingest.ingested(spark, out)
    one = str(tmp_path / "one")
    ingest.stream_ingest(spark, f"{sf}/stream_messages.parquet", one)
    assert same_rows(spark_rows(got), spark_rows(ingest.ingested(spark, one)))
    assert got.groupBy("message_id").count().where("count > 1").count() == 0


def test_stream_health_alerts_equal_batch_across_a_restart(spark, sf, tmp_path):
    tel = read_table(spark, sf, "telemetry")
    parts = _split(spark, tel, "timestamp", str(tmp_path / "parts"))
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    for part in parts:
        _stage(spark, part, inbox)
        health.stream_health_alerts(spark, inbox, out, watermark="7 days")
    as_of = tel.agg(F.max("timestamp")).first()[0]
    batch = H.health_alerts(tel, as_of, lookback=None)
    assert same_rows(spark_rows(health.current_alerts(spark, out)), spark_rows(batch))


def test_critical_events_equal_batch_across_a_restart(spark, sf, tmp_path):
    tel = read_table(spark, sf, "telemetry")
    parts = _split(spark, tel, "timestamp", str(tmp_path / "parts"))
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    for part in parts:
        _stage(spark, part, inbox)
        critical.stream_becomes_critical(spark, inbox, out)
    assert same_rows(spark_rows(critical.stream_events(spark, out)), spark_rows(critical.becomes_critical(tel)))


def test_alert_projection_restart_adds_nothing(spark, sf, tmp_path):
    out = str(tmp_path / "out")
    source = f"{sf}/anomaly_log.parquet"
    projection.stream_alert_projection(spark, source, out)
    projection.stream_alert_projection(spark, source, out)
    log = read_table(spark, sf, "anomaly_log")
    assert same_rows(spark_rows(projection.projected(spark, out)), spark_rows(projection.project_alerts(log)))
