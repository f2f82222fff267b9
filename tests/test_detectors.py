"""Statistical and multivariate detectors on hand-built rows, checked
against worked values, brute-force recomputation and held-out accuracy."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from millwright import schemas
from millwright.operators import multivariate as M
from millwright.operators import zscore as Z
from millwright.streaming import critical

UTC = timezone.utc
T0 = datetime(2026, 3, 10, 8, 0, tzinfo=UTC)


def row(ts, machine, sensor, value, level="Normal", unit="u"):
    return (ts, machine, f"S-{machine}-{sensor}", "cat", sensor, value, unit, level, level != "Normal", ts)


def test_confidence_severity_and_remaining_life(spark):
    z = spark.createDataFrame([("M", "a", "u", 1.0), ("M", "b", "u", 2.0), ("M", "c", "u", 7.0)],
                              "machine_id STRING, sensor_name STRING, unit STRING, z DOUBLE")
    r = Z.machine_confidence(z).first()
    assert round(r["confidence"], 1) == 81.3 and r["severity"] == "High" and r["rul_hours"] == 24
    assert r["max_z"] == 5.0


def test_zscores_against_python(spark):
    rnd = random.Random(7)
    rows, values = [], {}
    for i in range(200):
        ts = T0 + timedelta(minutes=7 * i)
        for sensor in ("temp", "flow"):
            v = rnd.gauss(50, 5) if sensor == "temp" else rnd.gauss(10, 1)
            rows.append(row(ts, "CNC-009", sensor, v))
            values.setdefault(sensor, []).append((ts, v))
    # Odd rows: a NaN, a null value and a constant sensor with one reading too few.
    rows.append(row(T0 + timedelta(minutes=700), "CNC-009", "temp", float("nan")))
    rows.append(row(T0 + timedelta(minutes=701), "CNC-009", "temp", None))
    for i in range(4):
        rows.append(row(T0 + timedelta(minutes=1390 - i), "CNC-009", "const", 3.0))
    tel = spark.createDataFrame(rows, schemas.TELEMETRY)
    as_of = T0 + timedelta(minutes=7 * 199)
    got = {r["sensor_name"]: r for r in Z.sensor_zscores(tel, as_of).collect()}
    assert set(got) == {"temp", "flow"}
    for sensor, pts in values.items():
        base = [v for ts, v in pts if as_of - timedelta(hours=24) < ts <= as_of]
        recent = [v for ts, v in pts if as_of - timedelta(minutes=5) < ts <= as_of]
        mean = sum(base) / len(base)
        std = math.sqrt(sum((v - mean) ** 2 for v in base) / (len(base) - 1))
        z = abs(sum(recent) / len(recent) - mean) / std
        assert got[sensor]["z"] == pytest.approx(z, rel=1e-9)


def test_alerts_for_many_moments_equal_single_runs(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        ts = T0 + timedelta(minutes=5 * i)
        spike = 40.0 if i in (150, 290) else 0.0
        for sensor, mu in (("Spindle Temperature", 50.0), ("Coolant Flow Rate", 12.0), ("Spindle Vibration", 0.05)):
            rows.append(row(ts, "CNC-004", sensor, rnd.gauss(mu, mu / 20) + (spike if sensor != "Spindle Vibration"
                                                                             else 0.0)))
    tel = spark.createDataFrame(rows, schemas.TELEMETRY)
    catalog = spark.createDataFrame([("S1", "CNC-004", "cat", "Spindle Temperature", "u", 0.0, 1.0, 0.0, 1.0, 0.0,
                                      1.0, "Spindle overheating")], schemas.SENSOR_CATALOG)
    moments = [T0 + timedelta(minutes=5 * 150), T0 + timedelta(minutes=5 * 290), T0 + timedelta(minutes=5 * 50)]
    events = spark.createDataFrame([("CNC-004", t, None) for t in moments],
                                   "machine_id STRING, timestamp TIMESTAMP, previous_level STRING")
    many = sorted(tuple(r) for r in critical.triggered_alerts(tel, catalog, events).collect())
    single = sorted(tuple(r) for t in moments for r in Z.zscore_alerts(tel, catalog, t).collect())
    assert many == single and len(single) >= 1


def test_vibration_trend_worked_values(spark):
    rows = [row(T0 + timedelta(minutes=m), "CNC-001", "Spindle Vibration", v)
            for m, v in ((0, 0.19), (1, 0.22), (2, 0.24))]
    tel = spark.createDataFrame(rows, schemas.TELEMETRY)
    catalog = spark.createDataFrame([("S1", "CNC-001", "Vibration", "Spindle Vibration", "g", 0.0, 0.1, 0.0, 0.15,
                                      0.0, 0.25, "Bearing wear")], schemas.SENSOR_CATALOG)
    r = Z.vibration_trend_health(tel, catalog, T0 + timedelta(minutes=3)).first()
    assert r["confidence"] == 96.0 and r["slope"] == pytest.approx(1.5) and r["rul_hours"] == 0


@pytest.fixture(scope="module")
def normal_matrix(spark):
    rnd = random.Random(11)
    rows = []
    for machine, shift in (("CNC-001", 0.0), ("CNC-002", 5.0)):
        for i in range(1500):
            a = rnd.gauss(0, 1)
            b = 0.8 * a + 0.6 * rnd.gauss(0, 1)
            rows.append((T0 + timedelta(minutes=i), machine, 0.05 + 0.01 * a, 45 + shift + 3 * b,
                         12 + rnd.gauss(0, 1), 20 + shift + 2 * rnd.gauss(0, 1)))
    return spark.createDataFrame(rows, "timestamp TIMESTAMP, machine_id STRING, Spindle_Vibration DOUBLE, "
                                       "Spindle_Temperature DOUBLE, Coolant_Flow_Rate DOUBLE, Power_Consumption DOUBLE")


def test_model_flags_about_one_percent_and_breaks_of_correlation(spark, normal_matrix):
    train = normal_matrix.where(F.minute("timestamp") % 2 == 0)
    held_out = normal_matrix.where(F.minute("timestamp") % 2 == 1)
    model = M.fit(spark, train)
    assert 0.005 <= model.flagged_share <= 0.02
    scored = M.score(spark, held_out, model)
    assert scored.where("is_anomaly").count() / scored.count() <= 0.03
    shares = scored.select(F.aggregate(F.map_values("interpretation"), F.lit(0.0), lambda a, b: a + b)).collect()
    assert all(abs(s[0] - 1.0) < 1e-6 for s in shares)
    # Ten training deviations on one feature is flagged; so is a broken
    # correlation while each sensor stays in its own range.
    mean_t, std_t = model.stats["CNC-001"][0][1], model.stats["CNC-001"][1][1]
    mean_v, std_v = model.stats["CNC-001"][0][0], model.stats["CNC-001"][1][0]
    probe = spark.createDataFrame(
        [(T0, "CNC-001", mean_v, mean_t + 10 * std_t, 12.0, 20.0),
         (T0 + timedelta(minutes=1), "CNC-001", mean_v + 1.8 * std_v, mean_t - 1.8 * std_t, 12.0, 20.0)],
        normal_matrix.schema)
    flagged = [r["is_anomaly"] for r in M.score(spark, probe, model).orderBy("timestamp").collect()]
    assert flagged == [True, True]


def test_smoothing_drops_warm_up_rows(spark, normal_matrix):
    cols = [M.feature_column(s) for s in M.FEATURES]
    smoothed = M.smooth(normal_matrix, cols, 5)
    assert smoothed.count() == normal_matrix.count() - 2 * 4


def test_smoothing_matches_per_machine_rolling_mean(spark):
    # Made-up readings for the test: two machines, rows across midnight, a null
    # feature value and uneven gaps, so day offsets and null handling matter.
    import pandas as pd
    rows = []
    for m, n in (("CNC-001", 40), ("CNC-002", 7)):
        for i in range(n):
            ts = datetime(2026, 3, 2, 23, 30, tzinfo=UTC) + timedelta(minutes=3 * i + (i % 3))
            rows.append((ts, m, None if i == 5 else float(i * i % 13), float(i)))
    df = spark.createDataFrame(rows, "timestamp timestamp, machine_id string, a double, b double")
    got = M.smooth(df, ["a", "b"], 4).toPandas().sort_values(["machine_id", "timestamp"]).reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["timestamp", "machine_id", "a", "b"]).sort_values(["machine_id", "timestamp"])
    want = []
    for _, g in pdf.groupby("machine_id"):
        r = g[["a", "b"]].rolling(4, min_periods=1).mean()
        r[["timestamp", "machine_id"]] = g[["timestamp", "machine_id"]]
        want.append(r.iloc[3:])
    want = pd.concat(want).sort_values(["machine_id", "timestamp"]).reset_index(drop=True)
    assert len(got) == len(want) == 40 - 3 + 7 - 3
    assert list(pd.to_datetime(got.timestamp)) == list(pd.to_datetime(want.timestamp).dt.tz_convert(None))
    assert all(abs(x - y) < 1e-9 for x, y in zip(got.a, want.a))
    assert all(abs(x - y) < 1e-9 for x, y in zip(got.b, want.b))


@pytest.mark.parametrize("span", [timedelta(hours=24), timedelta(hours=7), timedelta(days=3, hours=5)])
def test_zscores_at_many_moments_match_brute_force(spark, span):
    # Made-up readings for the test: irregular gaps over five days, a sensor
    # without a unit, a null and a NaN value, and moments at reading times,
    # between readings and on a day boundary.
    rnd = random.Random(5)
    rows, t = [], T0
    for i in range(700):
        t += timedelta(minutes=rnd.choice((3, 7, 11, 19)), seconds=rnd.randrange(60))
        rows.append(row(t, "CNC-009", "Spindle Temperature", rnd.gauss(60.0, 2.0) + (15.0 if 400 < i < 420 else 0)))
        rows.append(row(t, "CNC-009", "Coolant Flow Rate", None if i == 10 else float("nan") if i == 11
                        else rnd.gauss(12.0, 0.5), unit=None))
    tel = spark.createDataFrame(rows, schemas.TELEMETRY)
    moments = [rows[2 * 410][0], rows[2 * 650][0] + timedelta(seconds=1), datetime(2026, 3, 12, 0, 0, tzinfo=UTC),
               rows[2 * 5][0]]
    m = spark.createDataFrame([("CNC-009", x) for x in moments], "machine_id STRING, _as_of TIMESTAMP")
    got = {(r["_as_of"].astimezone(UTC) if r["_as_of"].tzinfo else r["_as_of"].replace(tzinfo=UTC), r["sensor_name"]): r
           for r in Z.zscores_at(tel, m, span=span).collect()}
    want = {}
    for at in moments:
        for sensor in ("Spindle Temperature", "Coolant Flow Rate"):
            vals = [(r[0], r[5]) for r in rows if r[4] == sensor and r[5] is not None and not math.isnan(r[5])]
            base = [x for ts, x in vals if at - span < ts <= at]
            rec = [x for ts, x in vals if at - Z.RECENT_SPAN < ts <= at]
            if len(base) >= Z.MIN_BASELINE_READINGS and rec:
                mean = sum(base) / len(base)
                std = math.sqrt(sum((x - mean) ** 2 for x in base) / (len(base) - 1))
                want[(at, sensor)] = (sum(rec) / len(rec), mean, std)
    assert set(got) == set(want) and len(want) >= 4
    for k, (rm, bm, sd) in want.items():
        r = got[k]
        assert r["recent_mean"] == pytest.approx(rm, rel=1e-9)
        assert r["baseline_mean"] == pytest.approx(bm, rel=1e-9)
        assert r["baseline_std"] == pytest.approx(sd, rel=1e-7)


def test_trailing_means_across_stretches(spark, monkeypatch):
    monkeypatch.setattr(M, "STRETCH_ROWS", 7)
    rows = [("M1", T0 + timedelta(minutes=17 * i), float(i * i % 23)) for i in range(60)]
    matrix = spark.createDataFrame(rows, "machine_id string, timestamp timestamp, x double")
    for w in (2, 5, 9):
        got = [r["x"] for r in M.smooth(matrix, ["x"], w).orderBy("timestamp").collect()]
        want = [sum(r[2] for r in rows[i - w + 1 : i + 1]) / w for i in range(w - 1, len(rows))]
        assert got == pytest.approx(want)
