"""The lasting alert log: nothing is added twice, changed or dropped. All
alerts are made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

from millwright import schemas
from millwright.plans import anomaly, multivariate, upkeep
from millwright.sources.alert_log import AlertLog

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _alerts(spark, rows):
    return spark.createDataFrame([
        (START + timedelta(minutes=minute), machine, kind, confidence, 4, text, 1.0, "made up", None)
        for minute, machine, kind, confidence, text in rows], schemas.ANOMALY_LOG)


def _held(log, *detectors):
    return Counter(tuple(r) for r in log.rows(*detectors).collect())


def test_a_second_run_adds_nothing_and_late_changes_keep_the_first_alert(spark, tmp_path):
    log = AlertLog(spark, f"{tmp_path}/log")
    first = _alerts(spark, [(0, "M1", "wear", 80.0, None), (5, "M1", "wear", 81.0, "a; b"), (0, "M2", "wear", 60.0, "")])
    again = _alerts(spark, [(0, "M1", "wear", 99.0, None), (10, "M2", "wear", 70.0, None)])
    for _ in range(2):
        assert log.add(first, "mean").count() == 3
        assert log.add(first.limit(1), "other").count() == 1
    assert {r["anomaly_confidence_pct"] for r in log.add(again, "mean").collect()} == {80.0, 70.0}
    assert len(_held(log, "mean")) == 4 and _held(log, "mean") == Counter(tuple(r) for r in [*first.collect(), again.collect()[1]])
    assert log.rows().count() == 5


def test_another_log_is_taken_over_row_by_row_and_outlives_the_session_table(spark, tmp_path):
    log = AlertLog(spark, f"{tmp_path}/log")
    one, two = (0, "M1", "wear", 80.0, ""), (0, "M1", "wear", 80.0, None)
    log.take_over(_alerts(spark, [one, one, two]), "stored")
    log.take_over(_alerts(spark, [two, one, one]), "stored")
    longer = _alerts(spark, [one, two, one, one, (1, "M1", "wear", 80.0, "")])
    log.take_over(longer, "stored")
    spark.sql(f"DROP TABLE {log.table}")
    assert _held(AlertLog(spark, f"{tmp_path}/log")) == Counter(tuple(r) for r in longer.collect())


def test_looking_up_missing_alerts_does_not_shuffle_the_log(spark, tmp_path):
    log = AlertLog(spark, f"{tmp_path}/log")
    log.add(_alerts(spark, [(i, "M1", "wear", 80.0, "") for i in range(50)]), "mean")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = log.rows().selectExpr("concat(machine_id, timestamp) AS alert_id").checkpoint()
        plan = log.missing(new)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_jobs_share_the_log_and_repeat_their_results(spark, sf):
    jobs = [upkeep.alert_log_build, anomaly.zscore_alerts, multivariate.multivariate_alerts]
    first = [Counter(tuple(r) for r in job(spark, sf).collect()) for job in jobs]
    assert [Counter(tuple(r) for r in job(spark, sf).collect()) for job in jobs] == first
    assert sum(map(len, first)) > 0
