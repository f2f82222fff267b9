"""Statistical detector jobs over a folder of plant tables.

``as_of`` is the latest telemetry reading, shared by the baseline and the
recent window. The detector job adds its alerts to the lasting alert log in
the shared folder and returns them as they stand there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import zscore as Z
from millwright.session import lasting_dir, latest_timestamp
from millwright.sources.alert_log import AlertLog
from millwright.sources.tables import read_table

AS_OF_SQL = '(SELECT max("timestamp") FROM telemetry)'


def _tel(spark: SparkSession, base: str):
    tel = read_table(spark, base, "telemetry")
    return tel, latest_timestamp(tel)


def sensor_baselines(spark: SparkSession, base: str) -> DataFrame:
    """Per machine, sensor and unit: mean, deviation and count over the last day."""
    tel, as_of = _tel(spark, base)
    return Z.sensor_baselines(tel, as_of)


def sensor_zscores(spark: SparkSession, base: str) -> DataFrame:
    """Deviation of each sensor's last five minutes from its day baseline."""
    tel, as_of = _tel(spark, base)
    return Z.sensor_zscores(tel, as_of)


def machine_confidence(spark: SparkSession, base: str) -> DataFrame:
    """Per machine anomaly confidence, severity and remaining-life hours."""
    tel, as_of = _tel(spark, base)
    return Z.machine_confidence(Z.sensor_zscores(tel, as_of))


def top_deviating_sensors(spark: SparkSession, base: str) -> DataFrame:
    """The three most deviating sensors per machine with a summary text."""
    tel, as_of = _tel(spark, base)
    return Z.top_deviating_sensors(Z.sensor_zscores(tel, as_of))


def zscore_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Score every machine at as_of and add the alerts to the lasting alert log."""
    tel, as_of = _tel(spark, base)
    alerts = Z.zscore_alerts(tel, read_table(spark, base, "sensor_catalog"), as_of)
    return AlertLog(spark, lasting_dir(spark, "alert_log", base)).add(alerts, "zscore")


def high_z_report(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 sensors by their most extreme reading of the last 30 days."""
    tel, as_of = _tel(spark, base)
    return Z.high_z_report(tel, as_of)


def vibration_trend_health(spark: SparkSession, base: str) -> DataFrame:
    """Spindle vibration trend, confidence and bearing remaining life per machine."""
    tel, as_of = _tel(spark, base)
    return Z.vibration_trend_health(tel, read_table(spark, base, "sensor_catalog"), as_of)


# ---------------------------------------------------------------- the same results in SQL

def round_sql(expr: str, digits: int) -> str:
    """Decimal rounding, half away from zero, as Spark's ``round`` does."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


_WINDOW = (f'"timestamp" > {AS_OF_SQL} - INTERVAL 24 HOUR AND "timestamp" <= {AS_OF_SQL} '
           "AND value IS NOT NULL AND NOT isnan(value)")

SENSOR_BASELINES_SQL = f"""
SELECT machine_id, sensor_name, unit, avg(value) AS baseline_mean,
       CASE WHEN stddev_samp(value) IS NULL OR stddev_samp(value) = 0 THEN 0.001 ELSE stddev_samp(value) END
         AS baseline_std,
       count(value) AS n
FROM telemetry WHERE {_WINDOW}
GROUP BY 1, 2, 3 HAVING count(value) >= 5
"""

ZSCORES_SQL = f"""
SELECT machine_id, sensor_name, unit, recent_mean, baseline_mean, baseline_std,
       abs(recent_mean - baseline_mean) / baseline_std AS z
FROM (
  SELECT machine_id, sensor_name, unit,
         avg(value) FILTER (WHERE "timestamp" > {AS_OF_SQL} - INTERVAL 5 MINUTE) AS recent_mean,
         avg(value) AS baseline_mean,
         CASE WHEN stddev_samp(value) IS NULL OR stddev_samp(value) = 0 THEN 0.001 ELSE stddev_samp(value) END
           AS baseline_std,
         count(value) AS n
  FROM telemetry WHERE {_WINDOW} GROUP BY 1, 2, 3)
WHERE n >= 5 AND recent_mean IS NOT NULL
"""

SENSOR_ZSCORES_SQL = ZSCORES_SQL

MACHINE_CONFIDENCE_SQL = f"""
SELECT machine_id, avg_z, max_z, confidence,
       CASE WHEN confidence >= 85 THEN 'Critical' WHEN confidence >= 70 THEN 'High'
            WHEN confidence >= 50 THEN 'Medium' ELSE 'Low' END AS severity,
       CASE WHEN confidence >= 90 THEN 4 WHEN confidence >= 80 THEN 24 WHEN confidence >= 70 THEN 72
            WHEN confidence >= 50 THEN 168 ELSE 720 END AS rul_hours
FROM (
  SELECT machine_id, avg_z, max_z, least(greatest(20.0 * (0.4 * avg_z + 0.6 * max_z), 0.0), 99.9) AS confidence
  FROM (SELECT machine_id, avg(least(z, 5.0)) AS avg_z, max(least(z, 5.0)) AS max_z
        FROM ({ZSCORES_SQL}) z GROUP BY 1))
"""

_RANKED_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY machine_id ORDER BY z DESC, sensor_name, unit NULLS LAST) AS INTEGER)
         AS rank,
       printf('%s: %.2f %s (Z=%.1f)', sensor_name, {round_sql('recent_mean', 2)}, coalesce(unit, ''),
              {round_sql('z', 1)}) AS text
FROM ({ZSCORES_SQL}) z
"""

TOP_DEVIATING_SENSORS_SQL = f"""
SELECT r.machine_id, r.rank, r.sensor_name, r.unit, r.recent_mean, r.z, s.summary
FROM ({_RANKED_SQL}) r
JOIN (SELECT machine_id, string_agg(text, '; ' ORDER BY rank) AS summary FROM ({_RANKED_SQL}) WHERE rank <= 3
      GROUP BY 1) s ON r.machine_id = s.machine_id
WHERE r.rank <= 3
"""

ZSCORE_ALERTS_SQL = f"""
SELECT {AS_OF_SQL} AS "timestamp", c.machine_id, coalesce(m.failure_mode, 'Unknown') AS anomaly_type,
       {round_sql('c.confidence', 1)} AS anomaly_confidence_pct, c.rul_hours AS estimated_rul_hours,
       t.summary AS top_deviating_sensors, k.composite_score,
       printf('Statistical anomaly on %s: %s deviates most (Z=%.1f)', c.machine_id, t.sensor_name,
              {round_sql('t.z', 1)}) AS description,
       c.severity
FROM ({MACHINE_CONFIDENCE_SQL}) c
JOIN (SELECT machine_id, {round_sql('avg(least(z, 3.0))', 3)} AS composite_score FROM ({ZSCORES_SQL}) z GROUP BY 1) k
  ON c.machine_id = k.machine_id
JOIN ({TOP_DEVIATING_SENSORS_SQL}) t ON c.machine_id = t.machine_id AND t.rank = 1
LEFT JOIN (SELECT machine_id, sensor_name, min(failure_mode) AS failure_mode FROM sensor_catalog GROUP BY 1, 2) m
  ON m.machine_id = c.machine_id AND m.sensor_name = t.sensor_name
WHERE c.confidence >= 50
"""

HIGH_Z_REPORT_SQL = f"""
WITH b AS (
  SELECT machine_id, sensor_name, avg(value) AS mean, stddev_samp(value) AS std FROM telemetry
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
  HAVING stddev_samp(value) IS NOT NULL AND stddev_samp(value) <> 0),
z AS (
  SELECT t.machine_id, t.sensor_name, abs(t.value - b.mean) / b.std AS z FROM telemetry t
  JOIN b ON t.machine_id = b.machine_id AND t.sensor_name = b.sensor_name
  WHERE t."timestamp" > {AS_OF_SQL} - INTERVAL 30 DAY AND t."timestamp" <= {AS_OF_SQL}
    AND t.value IS NOT NULL AND NOT isnan(t.value))
SELECT machine_id, sensor_name, count(*) AS high_count, avg(z) AS mean_z, max(z) AS max_z
FROM z WHERE z > 2.0 GROUP BY 1, 2 ORDER BY max_z DESC, machine_id, sensor_name LIMIT 20
"""

VIBRATION_TREND_HEALTH_SQL = f"""
WITH m AS (
  SELECT machine_id, date_trunc('minute', "timestamp") AS bin, avg(value) AS mean FROM telemetry
  WHERE sensor_name = 'Spindle Vibration' AND value IS NOT NULL AND NOT isnan(value)
    AND "timestamp" > {AS_OF_SQL} - INTERVAL 15 MINUTE AND "timestamp" <= {AS_OF_SQL}
  GROUP BY 1, 2),
t AS (
  SELECT machine_id, regr_slope(mean, (epoch_us(bin) - epoch_us({AS_OF_SQL})) / 3.6e9) AS s,
         count(*) AS bins, arg_max(mean, bin) AS v
  FROM m GROUP BY 1),
l AS (
  SELECT machine_id, min(warning_max) AS warn, min(critical_max) AS crit FROM sensor_catalog
  WHERE sensor_name = 'Spindle Vibration' GROUP BY 1),
j AS (
  SELECT t.machine_id, t.v, CASE WHEN t.bins >= 2 THEN t.s END AS slope, l.warn, l.crit FROM t
  JOIN l ON t.machine_id = l.machine_id)
SELECT machine_id, v, slope, confidence, rul_hours FROM (
  SELECT machine_id, v, slope,
         CASE WHEN v < warn THEN 0.0 WHEN v >= crit THEN 99.9
              ELSE {round_sql('60.0 + 40.0 * (v - warn) / (crit - warn)', 1)} END AS confidence,
         CAST(least(greatest(floor((crit - v) / CASE WHEN slope IS NULL OR slope <= 0 THEN 0.001 ELSE slope END),
                             0), 720) AS INTEGER) AS rul_hours
  FROM j)
WHERE confidence >= 50
"""
