"""Health-rule jobs over a folder of plant tables.

Each job reads the telemetry table, takes the latest reading time as
``as_of`` and evaluates rules over the default 30-minute lookback. The SQL
constants state the same results for DuckDB over views named after the
tables; the tests compare the two.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import health as H
from millwright.session import latest_timestamp
from millwright.sources.tables import read_table

AS_OF_SQL = '(SELECT max("timestamp") FROM telemetry)'


def _telemetry(spark: SparkSession, base: str):
    tel = read_table(spark, base, "telemetry")
    return tel, latest_timestamp(tel)


def _rule_job(name: str):
    rule = H.RULES_BY_NAME[name]

    def job(spark: SparkSession, base: str) -> DataFrame:
        tel, as_of = _telemetry(spark, base)
        return H.rule_scores(tel, rule, as_of)

    job.__name__ = f"health_{name}"
    job.__doc__ = f"Per-minute {rule.description.lower()} score and alert flag over the last 30 minutes."
    return job


health_bearing_wear = _rule_job("bearing_wear")
health_coolant_failure = _rule_job("coolant_failure")
health_laser_nozzle = _rule_job("laser_nozzle")
health_hydraulic_leak = _rule_job("hydraulic_leak")
health_weld_gas = _rule_job("weld_gas")
health_metrology_drift = _rule_job("metrology_drift")
health_reflow_profile = _rule_job("reflow_profile")
health_oxygen_ingress = _rule_job("oxygen_ingress")
health_crane_brake = _rule_job("crane_brake")
health_pump_cavitation = _rule_job("pump_cavitation")
health_edm_wire = _rule_job("edm_wire")
health_lathe_spindle = _rule_job("lathe_spindle")
health_paint_booth = _rule_job("paint_booth")
health_assembly_station = _rule_job("assembly_station")


def health_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: alerting minutes of all fourteen rules over the last 30 minutes."""
    tel, as_of = _telemetry(spark, base)
    return H.health_alerts(tel, as_of)


def health_alert_history(spark: SparkSession, base: str) -> DataFrame:
    """Backfill: alerting minutes of all rules over the whole telemetry
    history, the batch authority that repairs what a live stream missed."""
    tel, as_of = _telemetry(spark, base)
    return H.health_alerts(tel, as_of, lookback=None)


def latest_rule_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Newest alerting minute per machine and rule over the last 15 minutes."""
    tel, as_of = _telemetry(spark, base)
    return H.latest_per_machine_rule(H.alert_minutes(tel, as_of, timedelta(minutes=15)))


DASHBOARD_SPAN = timedelta(hours=24)


def fleet_status(spark: SparkSession, base: str) -> DataFrame:
    """Newest alerting rule row per machine over the dashboard span (24 hours)."""
    tel, as_of = _telemetry(spark, base)
    return H.fleet_status(H.alert_minutes(tel, as_of, DASHBOARD_SPAN))


def fleet_peak_scores(spark: SparkSession, base: str) -> DataFrame:
    """Highest alerting rule score per machine over the dashboard span (24 hours)."""
    tel, as_of = _telemetry(spark, base)
    return H.fleet_peak_scores(H.alert_minutes(tel, as_of, DASHBOARD_SPAN))


def active_rule_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Rule alerts of the last 30 minutes whose minute starts in the last 15."""
    tel, as_of = _telemetry(spark, base)
    return H.active_rule_alerts(tel, as_of)


def rule_alert_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Alerting rule rows per minute over the dashboard span (24 hours)."""
    tel, as_of = _telemetry(spark, base)
    return H.rule_alert_timeline(H.alert_minutes(tel, as_of, DASHBOARD_SPAN))



def alert_history_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Alerting minutes, peak score and first and last alerting minute per
    machine, rule and UTC day over the whole telemetry history."""
    tel, as_of = _telemetry(spark, base)
    return H.alert_history_rollup(H.alert_minutes(tel, as_of, lookback=None))


def rule_precision(spark: SparkSession, base: str) -> DataFrame:
    """Per rule, the share of its alerting minutes over the whole history
    that an alert-log row on the same machine follows within a day."""
    tel, as_of = _telemetry(spark, base)
    return H.rule_precision(H.alert_minutes(tel, as_of, lookback=None), read_table(spark, base, "anomaly_log"))

# ---------------------------------------------------------------- the same results in SQL

def _num(x: float) -> str:
    return f"CAST({float(x)!r} AS DOUBLE)"


def _term_sql(term: H.Term, x: str) -> str:
    a = _num(term.a)
    if term.kind == "up":
        body = f"(({x} - {a}) / ({_num(term.b)} - {a}))"
    elif term.kind == "down":
        body = f"(1.0 - ({x} - {a}) / ({_num(term.b)} - {a}))"
    elif term.kind == "ratio":
        body = f"({x} / {a})"
    else:
        body = f"(abs({x} - {a}) / {_num(term.b)})"
    return f"{_num(term.weight)} * coalesce({body}, 0.0)"


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def rule_sql(rule: H.HealthRule, span_minutes: int | None = 30, only_alerts: bool = False) -> str:
    """DuckDB SQL for one rule's per-minute scores."""
    avgs = []
    for s in rule.signals:
        v = "abs(value)" if s.absolute else "value"
        avgs.append(f"avg(CASE WHEN sensor_name IN ({_in_list(s.sensors)}) AND NOT isnan(value) "
                    f"THEN {v} END) AS {s.column}")
    window = f'"timestamp" <= {AS_OF_SQL}'
    if span_minutes is not None:
        window += f' AND "timestamp" > {AS_OF_SQL} - INTERVAL {span_minutes} MINUTE'
    score = " + ".join(_term_sql(t, t.signal) for t in rule.terms)
    outputs = ", ".join(rule.output_columns)
    sql = (
        f"SELECT ts AS \"timestamp\", machine_id, {outputs}, composite_score, "
        f"CASE WHEN composite_score > {_num(rule.threshold)} THEN 'ALERT' ELSE 'OK' END AS alert FROM ("
        f"SELECT ts, machine_id, {', '.join(s.column for s in rule.signals)}, {score} AS composite_score FROM ("
        f"SELECT date_trunc('minute', \"timestamp\") AS ts, machine_id, {', '.join(avgs)} FROM telemetry "
        f"WHERE machine_id IN ({_in_list(rule.machines)}) AND {window} GROUP BY 1, 2) a) b"
    )
    if only_alerts:
        sql = (f"SELECT \"timestamp\", machine_id, '{rule.name}' AS rule, composite_score, "
               f"'{rule.description}' AS description, alert FROM ({sql}) r WHERE alert = 'ALERT'")
    return sql


def alerts_sql(span_minutes: int | None = 30) -> str:
    """DuckDB SQL for the fleet alert list: a union of every rule's alerts."""
    return " UNION ALL ".join(f"({rule_sql(r, span_minutes, only_alerts=True)})" for r in H.RULES)


HEALTH_BEARING_WEAR_SQL = rule_sql(H.RULES_BY_NAME["bearing_wear"])
HEALTH_COOLANT_FAILURE_SQL = rule_sql(H.RULES_BY_NAME["coolant_failure"])
HEALTH_LASER_NOZZLE_SQL = rule_sql(H.RULES_BY_NAME["laser_nozzle"])
HEALTH_HYDRAULIC_LEAK_SQL = rule_sql(H.RULES_BY_NAME["hydraulic_leak"])
HEALTH_WELD_GAS_SQL = rule_sql(H.RULES_BY_NAME["weld_gas"])
HEALTH_METROLOGY_DRIFT_SQL = rule_sql(H.RULES_BY_NAME["metrology_drift"])
HEALTH_REFLOW_PROFILE_SQL = rule_sql(H.RULES_BY_NAME["reflow_profile"])
HEALTH_OXYGEN_INGRESS_SQL = rule_sql(H.RULES_BY_NAME["oxygen_ingress"])
HEALTH_CRANE_BRAKE_SQL = rule_sql(H.RULES_BY_NAME["crane_brake"])
HEALTH_PUMP_CAVITATION_SQL = rule_sql(H.RULES_BY_NAME["pump_cavitation"])
HEALTH_EDM_WIRE_SQL = rule_sql(H.RULES_BY_NAME["edm_wire"])
HEALTH_LATHE_SPINDLE_SQL = rule_sql(H.RULES_BY_NAME["lathe_spindle"])
HEALTH_PAINT_BOOTH_SQL = rule_sql(H.RULES_BY_NAME["paint_booth"])
HEALTH_ASSEMBLY_STATION_SQL = rule_sql(H.RULES_BY_NAME["assembly_station"])

FLEET_ALERTS_SQL = alerts_sql(30)
FLEET_ALERT_HISTORY_SQL = alerts_sql(None)

LATEST_RULE_ALERTS_SQL = (
    "SELECT \"timestamp\", machine_id, rule, composite_score, description, alert FROM ("
    "SELECT *, row_number() OVER (PARTITION BY machine_id, rule ORDER BY \"timestamp\" DESC) AS rn "
    f"FROM ({alerts_sql(15)}) a) WHERE rn = 1"
)

FLEET_STATUS_SQL = (
    "SELECT machine_id, \"timestamp\", rule, round(composite_score, 2) AS composite_score, description FROM ("
    "SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY \"timestamp\" DESC, composite_score DESC, "
    f"rule) AS rn FROM ({alerts_sql(24 * 60)}) a) WHERE rn = 1"
)

FLEET_PEAK_SCORES_SQL = (
    "SELECT machine_id, max(composite_score) AS peak_score, count(*) AS alert_rows "
    f"FROM ({alerts_sql(24 * 60)}) a GROUP BY machine_id"
)

ACTIVE_RULE_ALERTS_SQL = (
    f"SELECT * FROM ({FLEET_ALERTS_SQL}) a WHERE \"timestamp\" > {AS_OF_SQL} - INTERVAL 15 MINUTE"
)

RULE_ALERT_TIMELINE_SQL = (
    f"SELECT \"timestamp\" AS minute, count(*) AS alerts FROM ({alerts_sql(24 * 60)}) a GROUP BY 1"
)

ALERT_HISTORY_ROLLUP_SQL = (
    "SELECT machine_id, rule, CAST(\"timestamp\" AS DATE) AS day, count(*) AS alert_minutes, "
    "max(composite_score) AS peak_score, min(\"timestamp\") AS first_minute, max(\"timestamp\") AS last_minute "
    f"FROM ({alerts_sql(None)}) a GROUP BY 1, 2, 3"
)

RULE_PRECISION_SQL = (
    "SELECT rule, count(*) AS alert_minutes, count(*) FILTER (WHERE f) AS followed, "
    "CAST(count(*) FILTER (WHERE f) AS DOUBLE) / count(*) AS precision FROM ("
    "SELECT a.rule, EXISTS (SELECT 1 FROM anomaly_log l WHERE l.machine_id = a.machine_id "
    "AND l.\"timestamp\" >= a.\"timestamp\" AND l.\"timestamp\" < a.\"timestamp\" + INTERVAL 1 DAY) AS f "
    f"FROM ({alerts_sql(None)}) a) GROUP BY rule"
)
