"""Health rules on hand-built readings: a bearing fault, edge cases and the
fleet alert list against the union of the single rules."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from millwright import schemas
from millwright.operators import alerts as A
from millwright.operators import health as H

UTC = timezone.utc
DAY = datetime(2026, 4, 23, tzinfo=UTC)


def reading(minute, second, machine, sensor, value, level="Normal"):
    ts = DAY.replace(hour=12, minute=minute, second=second)
    return (ts, machine, f"S-{sensor}", "cat", sensor, value, "u", level, level != "Normal", ts)


# A bearing fault on one mill over three minutes (made-up readings).
FAULT = [
    (35, "Spindle Temperature", 68.5), (35, "Spindle Vibration", 0.19), (35, "Coolant Flow Rate", 5.2),
    (35, "Power Consumption", 31.5),
    (36, "Spindle Temperature", 72.0), (36, "Spindle Vibration", 0.22), (36, "Coolant Flow Rate", 4.0),
    (36, "Power Consumption", 34.0),
    (37, "Spindle Temperature", 74.5), (37, "Spindle Vibration", 0.24), (37, "Coolant Flow Rate", 3.5),
    (37, "Power Consumption", 35.0),
]
AS_OF = DAY.replace(hour=12, minute=38)


@pytest.fixture(scope="module")
def fault(spark):
    rows = [reading(m, 10, "CNC-001", s, v) for m, s, v in FAULT]
    return spark.createDataFrame(rows, schemas.TELEMETRY)


def scores(df):
    return {r["timestamp"].astimezone(UTC).minute: round(r["composite_score"], 6) for r in df.collect()}


def test_bearing_and_coolant_scores(fault):
    bearing = H.rule_scores(fault, H.RULES_BY_NAME["bearing_wear"], AS_OF)
    coolant = H.rule_scores(fault, H.RULES_BY_NAME["coolant_failure"], AS_OF)
    assert scores(bearing) == {35: 0.742111, 36: 0.828, 37: 0.882111}
    assert scores(coolant) == {35: 0.690458, 36: 0.749804, 37: 0.783791}
    assert {r["alert"] for r in bearing.collect()} == {"ALERT"}


def test_fleet_alerts_equal_union_of_rules(fault):
    fleet = H.health_alerts(fault, AS_OF)
    assert fleet.count() == 6
    union = None
    for rule in H.RULES:
        part = (H.rule_scores(fault, rule, AS_OF).where(F.col("alert") == "ALERT")
                .select("timestamp", "machine_id", F.lit(rule.name).alias("rule"), "composite_score"))
        union = part if union is None else union.unionByName(part)
    got = sorted((r[0], r[1], r[2], round(r[3], 9)) for r in fleet.select("timestamp", "machine_id", "rule",
                                                                          "composite_score").collect())
    want = sorted((r[0], r[1], r[2], round(r[3], 9)) for r in union.collect())
    assert got == want


def test_latest_rule_alerts_and_unified_list(spark, fault):
    rules = H.latest_per_machine_rule(H.health_alerts(fault, AS_OF, timedelta(minutes=15)))
    assert {r["timestamp"].astimezone(UTC).minute for r in rules.collect()} == {37}
    empty_log = spark.createDataFrame([], schemas.ANOMALY_LOG)
    unified = A.unified_alerts(A.latest_model_alerts(empty_log, AS_OF), rules)
    got = sorted((r["confidence"], r["severity"], r["rul_hours"]) for r in unified.collect())
    assert got == [(78.4, "High", -1), (88.2, "Critical", -1)]
    log = spark.createDataFrame([(AS_OF, "CNC-001", "Bearing wear", 92.5, 4, "text", 1.2, "made-up alert", "Critical")],
                                schemas.ANOMALY_LOG)
    assert A.critical_alerts(log, AS_OF).count() == 1
    only_model = A.unified_alerts(A.latest_model_alerts(log, AS_OF), rules).collect()
    assert [(r["source"], r["confidence"]) for r in only_model] == [("model", 92.5)]


def test_missing_sensor_scores_zero_and_stays_visible(spark):
    rows = [reading(10, 0, "CNC-002", "Spindle Speed", 9000.0)]
    df = H.rule_scores(spark.createDataFrame(rows, schemas.TELEMETRY), H.RULES_BY_NAME["bearing_wear"],
                       DAY.replace(hour=12, minute=20))
    r = df.collect()[0]
    assert r["avg_spindle_temp"] is None and r["composite_score"] == 0.0 and r["alert"] == "OK"


def test_negative_term_threshold_edge_and_lookback(spark):
    rule = H.RULES_BY_NAME["hydraulic_leak"]
    # Oil at 20 C gives a zero first term; level 150 gives a negative second term.
    rows = [reading(1, 0, "PRB-001", "Hydraulic Oil Temperature", 20.0),
            reading(1, 0, "PRB-001", "Hydraulic Oil Level", 150.0),
            # A score of exactly 0.55 is not above the threshold.
            reading(5, 0, "PRB-001", "Hydraulic Oil Temperature", 75.0),
            reading(5, 0, "PRB-001", "Hydraulic Oil Level", 100.0 - 0.1 / 0.35 * 50.0)]
    df = spark.createDataFrame(rows, schemas.TELEMETRY)
    got = {r["timestamp"].astimezone(UTC).minute: r for r in H.rule_scores(df, rule, DAY.replace(hour=12, minute=30))
           .collect()}
    assert got[1]["composite_score"] == pytest.approx(-0.35)
    assert got[5]["composite_score"] == pytest.approx(0.55)
    # A reading at exactly as_of - 30 min is outside the lookback.
    assert H.rule_scores(df, rule, DAY.replace(hour=12, minute=31)).count() == 1
    assert H.rule_scores(df, rule, DAY.replace(hour=12, minute=30, second=59)).count() == 2


def test_absolute_value_before_averaging(spark):
    rule = H.RULES_BY_NAME["laser_nozzle"]
    rows = [reading(1, 0, "LSR-001", "Beam Alignment", 0.1), reading(1, 0, "LSR-001", "Beam Alignment", -0.1)]
    r = H.rule_scores(spark.createDataFrame(rows, schemas.TELEMETRY), rule, DAY.replace(hour=12, minute=5)).first()
    assert r["avg_beam_align"] == pytest.approx(0.1)


def test_fleet_alerts_scan_telemetry_once(spark, fault):
    plan = H.health_alerts(fault, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") + plan.count("FileScan") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rule_precision_matches_brute_force(spark):
    # Made-up rule minutes and alert-log rows for the test: a log row at the
    # very minute, one exactly a day later (outside), rows across the UTC
    # day boundary, a machine with no log rows and a busy machine.
    import random
    rng = random.Random(7)
    base = datetime(2026, 3, 2, 0, 0, tzinfo=UTC)
    minutes = [(base + timedelta(minutes=rng.randrange(0, 4 * 1440)), m, r)
               for m in ("CNC-001", "CNC-001", "CNC-001", "LSR-001", "WLD-001") for r in ("a", "b")
               for _ in range(30)]
    minutes = [(t.replace(second=0), m, r) for t, m, r in minutes]
    log = [(base + timedelta(minutes=rng.randrange(0, 5 * 1440), seconds=rng.randrange(60)), m)
           for m in ("CNC-001",) * 20 + ("LSR-001",) * 3 for _ in range(3)]
    log += [(minutes[0][0], minutes[0][1]), (minutes[-1][0] + timedelta(days=1), minutes[-1][1])]
    alerts = spark.createDataFrame(minutes, "timestamp timestamp, machine_id string, rule string")
    logs = spark.createDataFrame(log, "timestamp timestamp, machine_id string")
    got = {r.rule: (r.alert_minutes, r.followed) for r in H.rule_precision(alerts, logs).collect()}
    want = {}
    for t, m, r in minutes:
        hit = any(lm == m and t <= lt < t + timedelta(days=1) for lt, lm in log)
        n, f = want.get(r, (0, 0))
        want[r] = (n + 1, f + hit)
    assert got == want


def test_alert_history_rollup_counts_per_day(spark):
    # Made-up alerting minutes for the test, two on each side of midnight UTC.
    rows = [(datetime(2026, 3, 2, 23, 58, tzinfo=UTC), "CNC-001", "bearing_wear", 60.0),
            (datetime(2026, 3, 2, 23, 59, tzinfo=UTC), "CNC-001", "bearing_wear", 75.0),
            (datetime(2026, 3, 3, 0, 0, tzinfo=UTC), "CNC-001", "bearing_wear", 65.0),
            (datetime(2026, 3, 3, 0, 1, tzinfo=UTC), "CNC-001", "coolant_failure", 80.0)]
    alerts = spark.createDataFrame(rows, "timestamp timestamp, machine_id string, rule string, composite_score double")
    got = sorted((str(r.day), r.rule, r.alert_minutes, r.peak_score) for r in H.alert_history_rollup(alerts).collect())
    assert got == [("2026-03-02", "bearing_wear", 2, 75.0), ("2026-03-03", "bearing_wear", 1, 65.0),
                   ("2026-03-03", "coolant_failure", 1, 80.0)]
