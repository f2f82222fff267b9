"""Jobs whose work must not outgrow their tables: what they write, send between
tasks and hold in memory."""

from __future__ import annotations

from datetime import date, datetime, timezone

from millwright import schemas
from millwright.operators import telemetry as T
from millwright.sources import files


def test_published_messages_are_compressed(spark, tmp_path):
    # Made-up messages for the test.
    texts = [f'{{"machine_id":"CNC-{i % 3}","value":{i}}}' for i in range(2000)]
    files.publish_json(spark.createDataFrame([(t,) for t in texts], "message string").coalesce(1), str(tmp_path / "out"))
    written = list((tmp_path / "out").glob("part-*"))
    assert sum(f.stat().st_size for f in written) < len("".join(texts)) / 2
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "out")).collect()) == sorted(texts)


def test_copies_are_looked_for_after_the_shuffle(spark):
    # Made-up readings for the test.
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)
    reading = lambda value: (at, "CNC-001", "S1", None, "n", value, "u", "Normal", False, at)
    rows = [reading(v) for v in (0.0, -0.0, float("nan"), float("nan"), None, None, 1.5)]
    kept = T.remove_copies(spark.createDataFrame(rows, schemas.TELEMETRY))
    assert sorted(str(abs(r["value"]) if r["value"] is not None else None) for r in kept.collect()) == ["0.0", "1.5", "None", "nan"]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")  # the tree lists later steps first
