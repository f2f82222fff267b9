"""Order files, late readings and the lasting alert log. All rows are made up."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from millwright import schemas
from millwright.sources.orders import load_orders
from millwright.streaming import critical

START = datetime(2026, 3, 2, 23, 50, tzinfo=timezone.utc)


def _at(minutes):
    return START + timedelta(minutes=minutes)


def test_order_files(spark, tmp_path):
    head = "po_id,supplier,quantity_ordered,unit_cost_usd,order_date,notes"
    files = [
        (1, _at(0), f'﻿{head}\r\nA,"Bolt, ""B"" & Co",3,1.5,2026-01-02,"two\nlines"\r\n\r\nB,x,1,2,2026-01-02,\r\n'),
        (2, _at(5), "quantity_ordered,po_id,notes\n4,A, padded \n5,A,\n"),
        (3, _at(5), f"{head}\nB,x,1 pcs,2,2026-01-02,\nB,x,1,2,2026-02-30,\nC,x\n,x,1,2,2026-01-02,\nD,x,1,2,2026-01-02,,more\n"),
        (4, _at(9), ""), (5, _at(9), None), (6, _at(9), head),
    ]
    df = spark.createDataFrame(files, "file_id long, received_at timestamp, content string")
    got = {r["po_id"]: r for r in load_orders(spark, df, str(tmp_path / "o")).collect()}
    assert sorted(got) == ["A", "B"]
    assert (got["A"]["quantity_ordered"], got["A"]["notes"], got["A"]["supplier"]) == (5, None, None)
    assert (got["B"]["quantity_ordered"], got["B"]["unit_cost_usd"], got["B"]["order_date"]) == (1, 2.0, date(2026, 1, 2))
    bad = [r["record"] for r in spark.read.parquet(str(tmp_path / "o" / "rejected")).orderBy("record").collect()]
    assert len(bad) == 5 and "C,x" in bad


@pytest.mark.parametrize("late", ["Critical", "Normal", "Warning"])
def test_late_readings_count_in_event_order(spark, tmp_path, late):
    """A reading that arrives two batches late, across midnight, gives the
    events that the whole table gives."""
    def batch(*rows):
        return spark.createDataFrame([
            {"timestamp": _at(m), "machine_id": machine, "alert_level": level} for m, machine, level in rows], schemas.TELEMETRY)

    batches = [
        batch((0, "M1", "Normal"), (5, "M1", "Critical"), (0, "M2", "Critical")),
        batch((15, "M1", "Critical"), (20, "M1", "Critical"), (3000, "M2", "Critical")),
        batch((7, "M1", late), (1500, "M2", late)),
        batch((7, "M1", None)),
    ]
    out = str(tmp_path / "out")
    for i, rows in enumerate(batches):
        critical.critical_batch(spark, rows, i, out)
    critical.critical_batch(spark, batches[3], 3, out)  # a replay
    whole = batches[0].union(batches[1]).union(batches[2])
    expected = sorted(map(tuple, critical.becomes_critical(whole).collect()))
    assert sorted(map(tuple, critical.stream_events(spark, out).collect())) == expected


def test_late_readings_without_a_level_still_change_the_alerts(spark, tmp_path):
    """Readings that only shift a baseline, some of them for the day after,
    and whatever batches they come in."""
    def reading(minute, machine, value, level="Normal"):
        return {"timestamp": _at(minute), "machine_id": machine, "sensor_name": "s", "sensor_id": "s", "value": value, "alert_level": level}

    steady = [reading(m, machine, 10.0 + m % 3) for m in range(0, 600, 30) for machine in ("M1", "M2")]
    batches = [
        [*steady, reading(700, "M1", 50.0, "Critical"), reading(1500, "M1", 60.0, "Critical"), reading(1500, "M2", 60.0, "Critical")],
        [reading(9000, "M2", 1.0)],
        [reading(650, "M1", 500.0, None), reading(652, "M1", -500.0, None), reading(1400, "M2", 900.0, None), reading(20, "M3", 1.0, None)],
    ]
    catalog = spark.createDataFrame([], schemas.SENSOR_CATALOG)
    inbox, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    found = []
    for rows in batches:
        spark.createDataFrame(rows, schemas.TELEMETRY).coalesce(1).write.mode("append").parquet(inbox)
        critical.stream_becomes_critical(spark, inbox, out, catalog, score=True)
        tel = spark.read.parquet(inbox)
        want = critical.triggered_alerts(tel, catalog, critical.becomes_critical(tel))
        found.append(sorted(map(tuple, want.collect())))
        assert sorted(map(tuple, critical.stream_alerts(spark, out).collect())) == found[-1]
    assert found[0] == found[1] != found[2]
