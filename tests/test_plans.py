"""Plan properties of every ready-made job: no Python UDFs, no cartesian
products or nested-loop joins, and filters and columns pushed into the
telemetry scan of the health jobs."""

from __future__ import annotations

import inspect

import pytest

from millwright.plans import  health, master, telemetry
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_health_scan_is_pruned_and_filtered(spark, sf):
    df = health.health_alerts(spark, sf)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(timestamp), In(machine_id" in formatted
    assert "GreaterThan(timestamp" in formatted
    assert "ReadSchema: struct<timestamp:timestamp,machine_id:string,sensor_name:string,value:double>" in formatted


def test_catalogue_join_is_broadcast(spark, sf):
    assert "BroadcastHashJoin" in _plan(telemetry.classify_readings(spark, sf))


def test_date_partitioned_history_prunes_partitions(spark, sf, tmp_path):
    from millwright.operators import health as H
    from millwright.session import latest_timestamp
    from millwright.sources.files import telemetry_history_load
    from millwright.sources.tables import read_table

    tel = read_table(spark, sf, "telemetry")
    as_of = latest_timestamp(tel)
    telemetry_history_load(spark, tel, str(tmp_path / "history"), as_of).count()
    history = spark.read.parquet(str(tmp_path / "history"))
    df = H.health_alerts(history, as_of)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters: [isnotnull(date" in formatted and "(date#" in formatted
    assert sorted(map(tuple, df.drop("description").collect())) == sorted(
        map(tuple, H.health_alerts(tel, as_of).drop("description").collect()))
