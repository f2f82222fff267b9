"""Clauses that are easy to break: strict JSON, late redeliveries, orders and
bounds. All messages are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from millwright import schemas
from millwright.operators import schedule, telemetry
from millwright.plans import master
from millwright.sources import files

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _body(value):
    return f'{{"timestamp":"2026-03-02T00:00:00Z","machine_id":"M","value":{value}}}'


def test_csv_tells_null_from_empty_text(spark, tmp_path):
    log = spark.createDataFrame([(START, "M", "x", 1.0, 1, text, 1.0, "d", "Low") for text in ("", None, 'a,"b"')], schemas.ANOMALY_LOG)
    files.alerts_to_csv(log, str(tmp_path / "csv"))
    back = files.read_alerts_csv(spark, str(tmp_path / "csv"))
    assert {r[5] for r in back.collect()} == {"", None, 'a,"b"'}


def test_template_offsets_follow_the_chain_and_survive_a_circle():
    step = lambda n, days, after: schedule.TemplateStep(n, "", "", "", days, after, 0)
    assert schedule.template_offsets([step(1, 5, None), step(2, 3, 1), step(3, 2, 2), step(4, 1, 5), step(5, 1, 4)]) == {
        1: 0, 2: 5, 3: 8, 4: 0, 5: 0}


def test_words_of_a_sensor_name_keep_their_accents(spark):
    tel = spark.createDataFrame([("Température",), ("Temp-2",), ("temp²",), ("spindle TEMP",)], "sensor_name string")
    assert {r[0] for r in telemetry.sensor_term_search(tel, "temp").collect()} == {"Temp-2", "spindle TEMP"}
