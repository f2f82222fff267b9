"""Alert-log views and alert consolidation.

Model alerts come from the alert log; rule alerts from the health rules.
Picks of "the newest row per machine" are ``min_by``/``max_by`` aggregates
with an explicit tiebreak, so they are deterministic and aggregate
partially before the shuffle instead of sorting whole partitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import between_inclusive, in_lookback
from millwright.schemas import ALERT_COLUMNS

RECENT = timedelta(minutes=15)


def anomaly_feed(log: DataFrame, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Alert-log rows in a time range (both ends inclusive), newest first,
    with display column names."""
    return (
        log.where(between_inclusive("timestamp", start, end))
        .select(F.col("timestamp").alias("scored_at"), F.col("machine_id").alias("machine"),
                F.col("anomaly_type").alias("alert_type"), F.col("anomaly_confidence_pct").alias("confidence"),
                F.col("estimated_rul_hours").alias("rul_hours"), "severity",
                F.col("top_deviating_sensors").alias("sensors"))
        .orderBy(F.col("scored_at").desc(), F.col("machine").asc())
    )


def confidence_series(log: DataFrame, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Alert confidence over time per machine, for the feed's chart."""
    return (log.where(between_inclusive("timestamp", start, end))
            .select("timestamp", "machine_id", "anomaly_confidence_pct"))


def anomalies_by_machine(log: DataFrame) -> DataFrame:
    """Alert count and highest confidence per machine."""
    return log.groupBy("machine_id").agg(F.count(F.lit(1)).alias("alerts"),
                                         F.max("anomaly_confidence_pct").alias("max_confidence"))


def severity_counts(log: DataFrame) -> DataFrame:
    """Alerts per stored severity (null is its own group)."""
    return log.groupBy("severity").agg(F.count(F.lit(1)).alias("alerts"))


def critical_alerts(log: DataFrame, as_of: datetime, span: timedelta = RECENT, min_confidence: float = 80.0):
    """Alert-log rows of the last 15 minutes with confidence of at least 80,
    highest first."""
    return (
        log.where(in_lookback("timestamp", as_of, span) & (F.col("anomaly_confidence_pct") >= min_confidence))
        .orderBy(F.col("anomaly_confidence_pct").desc(), F.col("timestamp").desc(), F.col("machine_id"))
    )


def latest_model_alerts(log: DataFrame, as_of: datetime, span: timedelta = RECENT,
                        min_confidence: float = 70.0) -> DataFrame:
    """Filter to recent strong alerts first, then keep the newest per
    machine (ties: higher confidence, then type); exact repeats collapse."""
    rank = F.struct(-F.unix_micros("timestamp"), -F.col("anomaly_confidence_pct"), F.col("anomaly_type"),
                    F.col("estimated_rul_hours"), F.col("top_deviating_sensors"), F.col("composite_score"),
                    F.col("description"), F.col("severity"))
    row = F.struct(*[c for c in ALERT_COLUMNS if c != "machine_id"])
    return (
        log.where(in_lookback("timestamp", as_of, span) & (F.col("anomaly_confidence_pct") >= min_confidence))
        .groupBy("machine_id").agg(F.min_by(row, rank).alias("_r"))
        .select("machine_id", *[F.col(f"_r.{c}").alias(c) for c in ALERT_COLUMNS if c != "machine_id"])
    )


UNIFIED_COLUMNS = ["machine_id", "alert_type", "confidence", "rul_hours", "severity", "description", "sensors",
                   "source"]


def unified_alerts(model: DataFrame, rules: DataFrame, critical_above: float = 0.85) -> DataFrame:
    """One alert list: every model alert, plus the newest rule alerts of
    machines that have no model alert. Rule rows get confidence
    ``round(100 * score, 1)`` (not capped), remaining life -1 and severity
    Critical above 0.85, else High."""
    from_model = model.select(
        "machine_id", F.col("anomaly_type").alias("alert_type"), F.col("anomaly_confidence_pct").alias("confidence"),
        F.col("estimated_rul_hours").alias("rul_hours"), "severity", "description",
        F.col("top_deviating_sensors").alias("sensors"), F.lit("model").alias("source"))
    from_rules = (
        rules.join(model.select("machine_id").distinct(), "machine_id", "left_anti")
        .select("machine_id", F.col("rule").alias("alert_type"),
                F.round(F.lit(100.0) * F.col("composite_score"), 1).alias("confidence"),
                F.lit(-1).alias("rul_hours"),
                F.when(F.col("composite_score") > F.lit(critical_above), "Critical").otherwise("High").alias("severity"),
                "description", F.lit(None).cast("string").alias("sensors"), F.lit("rule").alias("source"))
    )
    return from_model.unionByName(from_rules)


def alert_digest(alerts: DataFrame, k: int = 5) -> DataFrame:
    """One notification payload row: alert count, any-Critical flag and the
    first ``k`` alerts (model alerts first, then by confidence), with
    remaining life only when positive, plus the payload as JSON text.

    The first ``k`` come from a top-k (a per-partition bounded heap), never a
    global sort or a collected list of all alerts.
    """
    ordered = alerts.orderBy(F.col("source").asc(), F.col("confidence").desc_nulls_last(), F.col("machine_id"),
                             F.col("alert_type"))
    first = ordered.limit(k).select(F.struct(
        "machine_id", "alert_type", "confidence",
        F.when(F.col("rul_hours") > 0, F.col("rul_hours")).alias("rul_hours"),
        "severity", "description", "source").alias("a"))
    count = alerts.select(F.count(F.lit(1))).scalar()
    critical = alerts.select(F.coalesce(F.bool_or(F.col("severity") == "Critical"), F.lit(False))).scalar()
    # The two totals are scalar subqueries of the one payload row.
    digest = first.agg(F.collect_list("a").alias("_top")).select(
        count.alias("alert_count"), critical.alias("any_critical"),
        F.array_sort(F.col("_top"), lambda x, y: _compare(x, y)).alias("alerts"))
    return digest.withColumn("payload", F.to_json(F.struct("alert_count", "any_critical", "alerts")))


def _compare(x, y):
    """Order digest entries like the top-k: model first, then confidence
    descending, then machine and type."""
    def cmp(a, b):
        return F.when(a < b, -1).when(a > b, 1).otherwise(0)
    by_source = cmp(x["source"], y["source"])
    by_conf = F.when(x["confidence"].isNull() & y["confidence"].isNull(), 0) \
        .when(x["confidence"].isNull(), 1).when(y["confidence"].isNull(), -1) \
        .otherwise(cmp(y["confidence"], x["confidence"]))
    by_machine = cmp(x["machine_id"], y["machine_id"])
    by_type = cmp(x["alert_type"], y["alert_type"])
    return F.when(by_source != 0, by_source).when(by_conf != 0, by_conf).when(by_machine != 0, by_machine) \
        .otherwise(by_type)


def escalation_summary(log: DataFrame, min_confidence: float = 70.0) -> DataFrame:
    """One line of text per alert with confidence of at least 70."""
    line = F.format_string(
        "%s: %s alert at %.1f%% confidence, severity %s, remaining life %s h",
        F.col("machine_id"), F.col("anomaly_type"), F.col("anomaly_confidence_pct"),
        F.coalesce(F.col("severity"), F.lit("unknown")),
        F.coalesce(F.col("estimated_rul_hours").cast("string"), F.lit("unknown")))
    return (log.where(F.col("anomaly_confidence_pct") >= min_confidence)
            .select("timestamp", "machine_id", "anomaly_confidence_pct", "severity", line.alias("line")))
