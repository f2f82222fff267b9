"""Fleet health alerts kept current as telemetry streams in.

The stream runs the same shared per-minute aggregate as the batch job, by
event-time window with a watermark. In update mode every micro-batch emits
the minutes whose averages changed; each emitted minute is scored for all
rules and written to the batch's folder. Reading the latest version of every
(minute, machine, rule) gives the current scores, and the alerts are the
rows above threshold, so a late reading inside the watermark can raise or
clear an alert. Readings later than the watermark are left to the batch
backfill over the stored history, which remains the authority.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import schemas
from millwright.operators import health as H
from millwright.streaming.runner import batch_path, latest_versions, read_stream, run_batches

# Readings arrive up to six hours late; a minute stays open for longer than that.
DEFAULT_WATERMARK = "8 hours"
SCORED = ["timestamp", "machine_id", "rule", "composite_score", "description", "alert"]


def stream_health_alerts(spark: SparkSession, source: str, out: str, watermark: str = DEFAULT_WATERMARK,
                         rules: tuple[H.HealthRule, ...] = H.RULES, max_files: int | None = None) -> None:
    """Score the telemetry stream at ``source`` into ``out``."""
    tel = read_stream(spark, source, schemas.TELEMETRY, max_files).withWatermark("timestamp", watermark)
    minutes = H.minute_signals(tel, rules, None, None, only_rule_sensors=True, event_time_window=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        (H.score_all_rules(batch, rules, alerts_only=False).select(*SCORED)
         .write.mode("overwrite").parquet(batch_path(f"{out}/scores", batch_id)))

    run_batches(minutes, handle, f"{out}/_checkpoint", output_mode="update")


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerting rows of the latest score of every minute, machine and rule."""
    scores = spark.read.parquet(f"{out}/scores")
    return (latest_versions(scores, ["timestamp", "machine_id", "rule"])
            .where(F.col("alert") == "ALERT").select(*SCORED))
