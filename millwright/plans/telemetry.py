"""Telemetry dashboard and housekeeping jobs over a folder of plant tables.

``as_of`` defaults to the latest reading in the table, so results are
reproducible. SQL constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import telemetry as T
from millwright.operators.health import MILLS
from millwright.session import lasting_dir, latest_timestamp, new_run_dir
from millwright.sources.archive import TelemetryArchive
from millwright.sources.tables import read_table

SPINDLE_FEATURES = ["Spindle Vibration", "Spindle Temperature", "Coolant Flow Rate", "Power Consumption"]
AS_OF_SQL = '(SELECT max("timestamp") FROM telemetry)'


def _tel(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "telemetry")


def sensor_series(spark: SparkSession, base: str) -> DataFrame:
    """Spindle vibration of every mill over the whole history."""
    return T.sensor_series(_tel(spark, base), "Spindle Vibration", "CNC-")


SENSOR_SERIES_SQL = """
SELECT "timestamp", machine_id, value FROM telemetry
WHERE sensor_name = 'Spindle Vibration' AND starts_with(machine_id, 'CNC-')
ORDER BY "timestamp", machine_id
"""


def labelled_series(spark: SparkSession, base: str) -> DataFrame:
    """The four spindle features of the bearing-rule mills as labelled series."""
    return T.labelled_series(_tel(spark, base), list(MILLS), SPINDLE_FEATURES)


LABELLED_SERIES_SQL = """
SELECT "timestamp", machine_id || ' ' || sensor_name AS series, value FROM telemetry
WHERE machine_id IN ('CNC-001', 'CNC-002', 'CNC-003', 'CNC-005')
  AND sensor_name IN ('Spindle Vibration', 'Spindle Temperature', 'Coolant Flow Rate', 'Power Consumption')
"""


def sensor_term_search(spark: SparkSession, base: str) -> DataFrame:
    """Readings of every sensor whose name holds the word 'spindle'."""
    return T.sensor_term_search(_tel(spark, base), "Spindle")


SENSOR_TERM_SEARCH_SQL = """
SELECT * FROM telemetry
WHERE list_contains(regexp_split_to_array(lower(sensor_name), '[^\\p{L}\\p{N}]+'), 'spindle')
"""


def classify_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every reading re-classified from the sensor catalogue bands."""
    return T.classify_readings(_tel(spark, base), read_table(spark, base, "sensor_catalog"))


CLASSIFY_READINGS_SQL = """
SELECT t."timestamp", t.machine_id, t.sensor_id, t.value, l.level, l.level <> 'Normal' AS is_anomaly
FROM telemetry t LEFT JOIN sensor_catalog c ON t.sensor_id = c.sensor_id,
LATERAL (SELECT CASE
  WHEN t.value IS NULL OR isnan(t.value) OR c.sensor_id IS NULL THEN NULL
  WHEN t.value < c.critical_min OR t.value > c.critical_max THEN 'Critical'
  WHEN t.value < c.warning_min OR t.value > c.warning_max THEN 'Warning'
  ELSE 'Normal' END AS level) l
"""


def telemetry_profile(spark: SparkSession, base: str) -> DataFrame:
    """Size and time range of the telemetry table."""
    return T.telemetry_profile(_tel(spark, base))


TELEMETRY_PROFILE_SQL = """
SELECT count(*) AS row_count, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT machine_id) AS machines
FROM telemetry
"""


def ingestion_rate(spark: SparkSession, base: str) -> DataFrame:
    """Readings per minute of event time."""
    return T.ingestion_rate(_tel(spark, base))


INGESTION_RATE_SQL = """
SELECT date_trunc('minute', "timestamp") AS minute, count(*) AS readings FROM telemetry GROUP BY 1
"""


def alert_level_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings per producer alert level."""
    return T.alert_level_counts(_tel(spark, base))


ALERT_LEVEL_COUNTS_SQL = "SELECT alert_level, count(*) AS readings FROM telemetry GROUP BY 1"


def machine_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    """Critical and warning counts for machines with any."""
    return T.machine_alert_counts(_tel(spark, base))


MACHINE_ALERT_COUNTS_SQL = """
SELECT machine_id, count(*) FILTER (WHERE alert_level = 'Critical') AS critical,
       count(*) FILTER (WHERE alert_level = 'Warning') AS warning
FROM telemetry WHERE alert_level IN ('Critical', 'Warning')
GROUP BY machine_id ORDER BY critical DESC, warning DESC, machine_id
"""


def alert_level_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Readings per five-minute bin and alert level."""
    return T.alert_level_timeline(_tel(spark, base))


ALERT_LEVEL_TIMELINE_SQL = """
SELECT time_bucket(INTERVAL '5 minutes', "timestamp") AS bin_start, alert_level, count(*) AS readings
FROM telemetry GROUP BY 1, 2
"""


def latest_readings(spark: SparkSession, base: str) -> DataFrame:
    """Newest reading of every sensor of the fleet."""
    return T.latest_readings(_tel(spark, base))


LATEST_READINGS_SQL = """
SELECT machine_id, sensor_id, "timestamp", sensor_name, CAST(round(CAST(value AS DECIMAL(38, 12)), 3) AS DOUBLE)
       AS value, unit, alert_level FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_id, sensor_id
                               ORDER BY "timestamp" DESC, ingested_at DESC, value DESC NULLS LAST) AS rn
  FROM telemetry) WHERE rn = 1
"""


def machine_alert_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Warning and critical readings per mill, minute and level."""
    return T.machine_alert_timeline(_tel(spark, base), "CNC-")


MACHINE_ALERT_TIMELINE_SQL = """
SELECT machine_id, date_trunc('minute', "timestamp") AS minute, alert_level, count(*) AS readings
FROM telemetry WHERE starts_with(machine_id, 'CNC-') AND alert_level IN ('Warning', 'Critical')
GROUP BY 1, 2, 3
"""


def sensor_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, min, max and count per machine, sensor and unit."""
    return T.sensor_stats(_tel(spark, base))


SENSOR_STATS_SQL = """
SELECT machine_id, sensor_name, unit,
       CAST(round(CAST(avg(v) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS mean,
       CAST(round(CAST(min(v) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS min,
       CAST(round(CAST(max(v) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS max, count(v) AS readings
FROM (SELECT machine_id, sensor_name, unit, CASE WHEN NOT isnan(value) THEN value END AS v FROM telemetry)
GROUP BY 1, 2, 3
"""


def stream_ingestion_lag(spark: SparkSession, base: str) -> DataFrame:
    """Readings, late arrivals and the largest arrival delay per machine and hour."""
    return T.ingestion_lag(_tel(spark, base))


STREAM_INGESTION_LAG_SQL = """
SELECT machine_id, date_trunc('hour', "timestamp") AS hour, count(*) AS readings,
       count(*) FILTER (WHERE lag > 120.0) AS late, max(lag) AS max_lag_seconds
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us("timestamp")) / 1000000.0 AS lag FROM telemetry)
GROUP BY 1, 2
"""


def apply_retention(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry of the 30 days before the latest reading."""
    tel = _tel(spark, base)
    return T.apply_retention(tel, latest_timestamp(tel), 30)


APPLY_RETENTION_SQL = f"""
SELECT * FROM telemetry WHERE "timestamp" > {AS_OF_SQL} - INTERVAL 30 DAY
"""


def telemetry_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Write telemetry without exact copies and count the removed copies."""
    return T.telemetry_dedup(spark, _tel(spark, base), new_run_dir(spark, "telemetry_dedup"))


TELEMETRY_DEDUP_SQL = """
SELECT s.machine_id, s.rows, d.distinct_rows, s.rows - d.distinct_rows AS removed
FROM (SELECT machine_id, count(*) AS rows FROM telemetry GROUP BY 1) s
JOIN (SELECT machine_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM telemetry) GROUP BY 1) d
  ON s.machine_id IS NOT DISTINCT FROM d.machine_id
"""


def telemetry_archive(spark: SparkSession, base: str) -> DataFrame:
    """Hourly history of every sensor, kept when raw readings are deleted after 30 days."""
    tel, archive = read_table(spark, base, "telemetry"), TelemetryArchive(spark, lasting_dir(spark, "telemetry_archive", base))
    archive.take_in(tel)
    archive.expire(latest_timestamp(tel))
    return archive.history()


TELEMETRY_ARCHIVE_SQL = """
SELECT machine_id, sensor_id, date_trunc('hour', "timestamp") AS hour, count(*) AS readings,
       avg(value) FILTER (WHERE NOT isnan(value)) AS mean_value, min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
       count(*) FILTER (WHERE "timestamp" > (SELECT max("timestamp") FROM telemetry) - INTERVAL 30 DAY) AS raw_kept
FROM telemetry GROUP BY 1, 2, 3
"""
