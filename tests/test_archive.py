"""The telemetry archive: late readings, retention and repeated runs. All
readings are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from millwright import schemas
from millwright.sources.archive import TelemetryArchive
from tests.oracle import same_rows, spark_rows

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _readings(spark, rows):
    """Rows of (event hour, arrival hour, value)."""
    return spark.createDataFrame([
        {"timestamp": START + timedelta(hours=hour, minutes=3), "ingested_at": START + timedelta(hours=arrival), "value": value,
         "machine_id": "M1", "sensor_id": f"S{i % 2}", "sensor_name": "s"} for i, (hour, arrival, value) in enumerate(rows)],
        schemas.TELEMETRY)


def _files(folder):
    return {os.path.join(top, name): os.path.getmtime(os.path.join(top, name))
            for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_runs_on_what_had_arrived_equal_one_run(spark, tmp_path):
    rows = [(h, h + 1, float(h)) for h in range(0, 120, 2)] * 2
    rows += [(5, 90, 100.0), (5, 90, float("nan")), (6, 110, None), (50, 110, -7.0)]  # late ones, partly past the retention
    tel, as_of = _readings(spark, rows), START + timedelta(hours=119)
    steps, whole = TelemetryArchive(spark, f"{tmp_path}/steps"), TelemetryArchive(spark, f"{tmp_path}/whole")
    for hour in (30, 30, 95, 200, 200):
        arrived = tel.where(tel.ingested_at <= START + timedelta(hours=hour))
        steps.take_in(arrived)
        steps.expire(min(as_of, START + timedelta(hours=hour)), days=2)
    whole.take_in(tel)
    whole.expire(as_of, days=2)
    assert same_rows(spark_rows(steps.history()), spark_rows(whole.history()))
    limit = as_of - timedelta(days=2)
    left = tel.where(tel.timestamp > limit)
    assert same_rows(spark_rows(steps.readings().select(*tel.columns)), spark_rows(left))
    found = {(r["sensor_id"], r["hour"].astimezone(timezone.utc)): r for r in whole.history().collect()}
    assert sum(r["readings"] for r in found.values()) == len(rows) and sum(r["raw_kept"] for r in found.values()) == left.count()
    late = found["S0", START + timedelta(hours=5)]
    assert (late["readings"], late["mean_value"], late["raw_kept"]) == (1, 100.0, 0)


def test_only_expired_days_and_the_day_of_the_limit_are_written(spark, tmp_path):
    archive = TelemetryArchive(spark, str(tmp_path))
    archive.take_in(_readings(spark, [(h, h, 1.0) for h in range(0, 24 * 5)]))
    before = _files(archive.raw)
    archive.expire(START + timedelta(days=4, hours=12), days=2)
    after = _files(archive.raw)
    untouched = {name for name in before if after.get(name) == before[name]}
    assert {name.split("date=")[1][:10] for name in untouched} == {"2026-03-05", "2026-03-06"}
    assert archive.readings().agg({"timestamp": "min"}).first()[0].astimezone(timezone.utc) == START + timedelta(days=2, hours=12, minutes=3)
    archive.expire(START + timedelta(days=4, hours=12), days=2)
    assert _files(archive.raw) == after
