"""Alert-log views and consolidated alert jobs over a folder of plant tables.

Jobs that read only the alert log take its latest alert as ``as_of``; jobs
that merge rule alerts take the latest telemetry reading, one ``as_of`` for
both sources.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import alerts as A
from millwright.operators import health as H
from millwright.plans.anomaly import round_sql
from millwright.plans.health import alerts_sql
from millwright.session import latest_timestamp
from millwright.sources.tables import read_table

LOG_AS_OF_SQL = '(SELECT max("timestamp") FROM anomaly_log)'
TEL_AS_OF_SQL = '(SELECT max("timestamp") FROM telemetry)'


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "anomaly_log")


def anomaly_feed(spark: SparkSession, base: str) -> DataFrame:
    """The whole alert log, newest first, with display column names."""
    return A.anomaly_feed(_log(spark, base))


ANOMALY_FEED_SQL = """
SELECT "timestamp" AS scored_at, machine_id AS machine, anomaly_type AS alert_type,
       anomaly_confidence_pct AS confidence, estimated_rul_hours AS rul_hours, severity,
       top_deviating_sensors AS sensors
FROM anomaly_log ORDER BY scored_at DESC, machine
"""


def anomalies_by_machine(spark: SparkSession, base: str) -> DataFrame:
    """Alert count and highest confidence per machine."""
    return A.anomalies_by_machine(_log(spark, base))


ANOMALIES_BY_MACHINE_SQL = """
SELECT machine_id, count(*) AS alerts, max(anomaly_confidence_pct) AS max_confidence FROM anomaly_log GROUP BY 1
"""


def severity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per severity."""
    return A.severity_counts(_log(spark, base))


SEVERITY_COUNTS_SQL = "SELECT severity, count(*) AS alerts FROM anomaly_log GROUP BY 1"


def critical_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Strong alerts of the last 15 minutes, highest confidence first."""
    log = _log(spark, base)
    return A.critical_alerts(log, latest_timestamp(log))


CRITICAL_ALERTS_SQL = f"""
SELECT * FROM anomaly_log
WHERE "timestamp" > {LOG_AS_OF_SQL} - INTERVAL 15 MINUTE AND "timestamp" <= {LOG_AS_OF_SQL}
  AND anomaly_confidence_pct >= 80
ORDER BY anomaly_confidence_pct DESC, "timestamp" DESC, machine_id
"""


def latest_model_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Newest recent alert per machine among those of confidence 70 or more."""
    log = _log(spark, base)
    return A.latest_model_alerts(log, latest_timestamp(log))


def _latest_model_sql(as_of: str) -> str:
    return f"""
SELECT machine_id, "timestamp", anomaly_type, anomaly_confidence_pct, estimated_rul_hours, top_deviating_sensors,
       composite_score, description, severity FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY "timestamp" DESC, anomaly_confidence_pct DESC,
         anomaly_type, estimated_rul_hours NULLS FIRST, top_deviating_sensors NULLS FIRST, composite_score NULLS FIRST,
         description NULLS FIRST, severity NULLS FIRST) AS rn
  FROM anomaly_log
  WHERE "timestamp" > {as_of} - INTERVAL 15 MINUTE AND "timestamp" <= {as_of} AND anomaly_confidence_pct >= 70)
WHERE rn = 1
"""


LATEST_MODEL_ALERTS_SQL = _latest_model_sql(LOG_AS_OF_SQL)


def escalation_summary(spark: SparkSession, base: str) -> DataFrame:
    """One escalation line per alert of confidence 70 or more."""
    return A.escalation_summary(_log(spark, base))


ESCALATION_SUMMARY_SQL = """
SELECT "timestamp", machine_id, anomaly_confidence_pct, severity,
       printf('%s: %s alert at %.1f%% confidence, severity %s, remaining life %s h', machine_id, anomaly_type,
              anomaly_confidence_pct, coalesce(severity, 'unknown'),
              coalesce(CAST(estimated_rul_hours AS VARCHAR), 'unknown')) AS line
FROM anomaly_log WHERE anomaly_confidence_pct >= 70
"""


def _unified(spark: SparkSession, base: str) -> DataFrame:
    tel = read_table(spark, base, "telemetry")
    as_of = latest_timestamp(tel)
    model = A.latest_model_alerts(_log(spark, base), as_of)
    rules = H.latest_per_machine_rule(H.alert_minutes(tel, as_of, timedelta(minutes=15)))
    return A.unified_alerts(model, rules)


def unified_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Model alerts of the last 15 minutes, plus the newest rule alerts of
    machines without one, tagged by source."""
    return _unified(spark, base)


UNIFIED_ALERTS_SQL = f"""
WITH m AS ({_latest_model_sql(TEL_AS_OF_SQL)}),
r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY machine_id, rule ORDER BY "timestamp" DESC) AS rn
    FROM ({alerts_sql(15)}) a) WHERE rn = 1)
SELECT machine_id, anomaly_type AS alert_type, anomaly_confidence_pct AS confidence,
       estimated_rul_hours AS rul_hours, severity, description, top_deviating_sensors AS sensors, 'model' AS source
FROM m
UNION ALL
SELECT machine_id, rule AS alert_type, {round_sql('100.0 * composite_score', 1)} AS confidence, -1 AS rul_hours,
       CASE WHEN composite_score > 0.85 THEN 'Critical' ELSE 'High' END AS severity, description,
       CAST(NULL AS VARCHAR) AS sensors, 'rule' AS source
FROM r WHERE machine_id NOT IN (SELECT machine_id FROM m)
"""


def alert_digest(spark: SparkSession, base: str) -> DataFrame:
    """Notification payload: count, any-critical flag and first five alerts."""
    return A.alert_digest(_unified(spark, base))
