"""Streaming and workforce jobs over a folder of plant tables.

Streams read the table files as a file source and run to completion with an
``availableNow`` trigger; outputs and checkpoints live in a fresh folder
below the session's shared folder, and each job returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.plans.anomaly import round_sql
from millwright.plans.health import alerts_sql
from millwright.session import new_run_dir
from millwright.sources.files import write_snapshot
from millwright.sources.tables import read_table, table_path
from millwright.streaming import critical, health, ingest, projection, workforce


def stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Route raw messages into typed telemetry and clock tables as a stream."""
    out = new_run_dir(spark, "stream_ingest")
    ingest.stream_ingest(spark, table_path(base, "stream_messages"), out)
    return ingest.ingested(spark, out)


STREAM_INGEST_SQL = """
WITH m AS (
  SELECT *, TRY_CAST(json_extract_string(body, '$.timestamp') AS TIMESTAMPTZ) AS ts
  FROM stream_messages
  WHERE topic IN ('plant.telemetry', 'plant.clockin') AND json_valid(body)
    AND json_type(CAST(body AS JSON)) = 'OBJECT'),
f AS (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY enqueued_at, shard, seq) AS rn
      FROM m WHERE ts IS NOT NULL)
SELECT message_id, CASE WHEN topic = 'plant.telemetry' THEN 'telemetry' ELSE 'clock' END AS target, ts AS event_time,
       CASE WHEN topic = 'plant.telemetry' THEN nullif(json_extract_string(body, '$.machine_id'), '')
            ELSE nullif(json_extract_string(body, '$.employee_id'), '') END AS machine_or_employee,
       CASE WHEN topic = 'plant.telemetry' THEN TRY_CAST(json_extract_string(body, '$.value') AS DOUBLE) END AS value
FROM f WHERE rn = 1
"""


def stream_health_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Fleet health alerts maintained by a watermarked stream over telemetry."""
    out = new_run_dir(spark, "stream_health_alerts")
    health.stream_health_alerts(spark, table_path(base, "telemetry"), out)
    return health.current_alerts(spark, out)


STREAM_HEALTH_ALERTS_SQL = alerts_sql(None)


def becomes_critical(spark: SparkSession, base: str) -> DataFrame:
    """Edge-triggered Critical events from the telemetry stream."""
    out = new_run_dir(spark, "becomes_critical")
    critical.stream_becomes_critical(spark, table_path(base, "telemetry"), out)
    return critical.stream_events(spark, out)


BECOMES_CRITICAL_SQL = """
WITH l AS (
  SELECT machine_id, "timestamp",
         max(CASE alert_level WHEN 'Critical' THEN 3 WHEN 'Warning' THEN 2 WHEN 'Normal' THEN 1 END) AS r
  FROM telemetry WHERE alert_level IN ('Critical', 'Warning', 'Normal') GROUP BY 1, 2),
p AS (SELECT *, lag(r) OVER (PARTITION BY machine_id ORDER BY "timestamp") AS prev FROM l)
SELECT machine_id, "timestamp",
       CASE prev WHEN 3 THEN 'Critical' WHEN 2 THEN 'Warning' WHEN 1 THEN 'Normal' END AS previous_level
FROM p WHERE r = 3 AND (prev IS NULL OR prev <> 3)
"""


def triggered_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Run the statistical detector at every Critical event and append the alerts."""
    out = new_run_dir(spark, "triggered_scoring")
    catalog = read_table(spark, base, "sensor_catalog")
    critical.stream_becomes_critical(spark, table_path(base, "telemetry"), out, catalog, score=True)
    return critical.stream_alerts(spark, out)


TRIGGERED_SCORING_SQL = f"""
WITH ev AS ({BECOMES_CRITICAL_SQL}),
g AS (
  SELECT t.machine_id, e."timestamp" AS ev_ts, t.sensor_name, t.unit,
         avg(t.value) FILTER (WHERE t."timestamp" > e."timestamp" - INTERVAL 5 MINUTE) AS recent_mean,
         avg(t.value) AS baseline_mean,
         CASE WHEN stddev_samp(t.value) IS NULL OR stddev_samp(t.value) = 0 THEN 0.001
              ELSE stddev_samp(t.value) END AS baseline_std,
         count(t.value) AS n
  FROM ev e JOIN telemetry t ON t.machine_id = e.machine_id
   AND t."timestamp" > e."timestamp" - INTERVAL 24 HOUR AND t."timestamp" <= e."timestamp"
  WHERE t.value IS NOT NULL AND NOT isnan(t.value)
  GROUP BY 1, 2, 3, 4),
z AS (SELECT *, abs(recent_mean - baseline_mean) / baseline_std AS z FROM g WHERE n >= 5 AND recent_mean IS NOT NULL),
c AS (
  SELECT machine_id, ev_ts, least(greatest(20.0 * (0.4 * avg(least(z, 5.0)) + 0.6 * max(least(z, 5.0))), 0.0), 99.9)
         AS confidence
  FROM z GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id, ev_ts ORDER BY z DESC, sensor_name, unit NULLS LAST) AS rank,
         printf('%s: %.2f %s (Z=%.1f)', sensor_name, {round_sql('recent_mean', 2)}, coalesce(unit, ''),
                {round_sql('z', 1)}) AS text
  FROM z),
s AS (SELECT machine_id, ev_ts, string_agg(text, '; ' ORDER BY rank) AS summary FROM r WHERE rank <= 3 GROUP BY 1, 2),
k AS (SELECT machine_id, ev_ts, {round_sql('avg(least(z, 3.0))', 3)} AS composite_score FROM z GROUP BY 1, 2),
m AS (SELECT machine_id, sensor_name, min(failure_mode) AS failure_mode FROM sensor_catalog GROUP BY 1, 2)
SELECT c.ev_ts AS "timestamp", c.machine_id, coalesce(m.failure_mode, 'Unknown') AS anomaly_type,
       {round_sql('c.confidence', 1)} AS anomaly_confidence_pct,
       CASE WHEN c.confidence >= 90 THEN 4 WHEN c.confidence >= 80 THEN 24 WHEN c.confidence >= 70 THEN 72
            WHEN c.confidence >= 50 THEN 168 ELSE 720 END AS estimated_rul_hours,
       s.summary AS top_deviating_sensors, k.composite_score,
       printf('Statistical anomaly on %s: %s deviates most (Z=%.1f)', c.machine_id, r.sensor_name,
              {round_sql('r.z', 1)}) AS description,
       CASE WHEN c.confidence >= 85 THEN 'Critical' WHEN c.confidence >= 70 THEN 'High'
            WHEN c.confidence >= 50 THEN 'Medium' ELSE 'Low' END AS severity
FROM c JOIN k ON k.machine_id = c.machine_id AND k.ev_ts = c.ev_ts
JOIN s ON s.machine_id = c.machine_id AND s.ev_ts = c.ev_ts
JOIN r ON r.machine_id = c.machine_id AND r.ev_ts = c.ev_ts AND r.rank = 1
LEFT JOIN m ON m.machine_id = c.machine_id AND m.sensor_name = r.sensor_name
WHERE c.confidence >= 50
"""


def stream_alert_projection(spark: SparkSession, base: str) -> DataFrame:
    """Stream the alert log into a copy with timestamp renamed scored_at."""
    out = new_run_dir(spark, "alert_projection")
    projection.stream_alert_projection(spark, table_path(base, "anomaly_log"), out)
    return projection.projected(spark, out)


STREAM_ALERT_PROJECTION_SQL = """
SELECT "timestamp" AS scored_at, machine_id, anomaly_type, anomaly_confidence_pct, estimated_rul_hours,
       top_deviating_sensors, composite_score, description, severity
FROM anomaly_log
"""


def apply_task_events(spark: SparkSession, base: str) -> DataFrame:
    """Task table updated from task punches, written as a new snapshot."""
    updated = workforce.apply_task_events(read_table(spark, base, "tasks"), read_table(spark, base, "clock_events"))
    written = write_snapshot(spark, updated, new_run_dir(spark, "tasks"))
    return written.select("Task_ID", "Actual_Start", "Actual_End", "Complete_Percentage")


APPLY_TASK_EVENTS_SQL = """
WITH p AS (
  SELECT task_id AS Task_ID,
         min(CASE WHEN event_type = 'task_start' THEN CAST(timezone('UTC', "timestamp") AS DATE) END) AS s,
         max(CASE WHEN event_type = 'task_complete' THEN CAST(timezone('UTC', "timestamp") AS DATE) END) AS e,
         count(*) FILTER (WHERE event_type = 'task_complete') AS done
  FROM clock_events WHERE event_type IN ('task_start', 'task_complete') AND task_id IS NOT NULL AND task_id <> ''
  GROUP BY 1)
SELECT t.Task_ID, least(t.Actual_Start, p.s) AS Actual_Start, greatest(t.Actual_End, p.e) AS Actual_End,
       CASE WHEN p.done > 0 THEN 100 ELSE t.Complete_Percentage END AS Complete_Percentage
FROM tasks t LEFT JOIN p ON p.Task_ID = t.Task_ID
"""


def work_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Badge-in/out pairs into work sessions with breaks subtracted."""
    return workforce.work_sessions(read_table(spark, base, "clock_events"))


WORK_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM clock_events),
p AS (
  SELECT employee_id, "timestamp", event_type,
         CASE event_type WHEN 'badge_in' THEN 0 WHEN 'break_start' THEN 1 WHEN 'break_end' THEN 2
                         WHEN 'badge_out' THEN 4 ELSE 3 END AS o
  FROM c WHERE event_type IN ('badge_in', 'break_start', 'break_end', 'task_start', 'task_complete', 'badge_out')),
s AS (
  SELECT *, sum(CASE WHEN event_type = 'badge_in' THEN 1 ELSE 0 END)
              OVER (PARTITION BY employee_id ORDER BY "timestamp", o ROWS UNBOUNDED PRECEDING) AS sid FROM p),
shift AS (
  SELECT b.employee_id, b.sid, b."timestamp" AS badge_in,
         (SELECT min(x."timestamp") FROM s x WHERE x.employee_id = b.employee_id AND x.sid = b.sid
            AND x.event_type = 'badge_out') AS badge_out
  FROM s b WHERE b.event_type = 'badge_in' AND b.sid > 0),
br AS (
  SELECT s.employee_id, s.sid, s."timestamp", s.event_type,
         lead(s.event_type) OVER (PARTITION BY s.employee_id, s.sid ORDER BY s."timestamp", s.o) AS nxt,
         lead(s."timestamp") OVER (PARTITION BY s.employee_id, s.sid ORDER BY s."timestamp", s.o) AS nxt_ts
  FROM s JOIN shift h ON h.employee_id = s.employee_id AND h.sid = s.sid
  WHERE s.event_type IN ('break_start', 'break_end')
    AND (h.badge_out IS NULL OR s."timestamp" <= h.badge_out)),
bm AS (
  SELECT employee_id, sid, sum((epoch_us(nxt_ts) - epoch_us("timestamp")) / 60000000.0) AS break_minutes
  FROM br WHERE event_type = 'break_start' AND nxt = 'break_end' GROUP BY 1, 2)
SELECT h.employee_id, h.badge_in, h.badge_out, coalesce(bm.break_minutes, 0.0) AS break_minutes,
       CASE WHEN h.badge_out IS NOT NULL
            THEN (epoch_us(h.badge_out) - epoch_us(h.badge_in)) / 60000000.0 - coalesce(bm.break_minutes, 0.0)
       END AS worked_minutes
FROM shift h LEFT JOIN bm ON bm.employee_id = h.employee_id AND bm.sid = h.sid
"""
