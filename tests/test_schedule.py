"""Schedule analytics against the template's worked schedule and a
brute-force walk of every chain, including a cycle and a missing
predecessor."""

from __future__ import annotations

from datetime import date, timedelta

from millwright import schemas
from millwright.operators import quality as Q
from millwright.operators import schedule as S


def _task(tid, project, pred, dur, initial, actual_start=None, actual_end=None, login=None, pct=0, milestone=None):
    return (tid, f"name {tid}", project, pred, "type", milestone, "Skill", initial, None, actual_start, dur,
            actual_end, login, pct, "someone", date(2026, 3, 1), None)


TASKS = [
    _task("P1-TSK-001", "P1", None, 5, date(2026, 1, 1)),
    _task("P1-TSK-002", "P1", "P1-TSK-001", 10, date(2026, 1, 6), actual_start=date(2026, 1, 20)),
    _task("P1-TSK-003", "P1", "P1-TSK-002", None, date(2026, 1, 16)),
    _task("P1-TSK-004", "P1", "P1-TSK-002", 3, date(2026, 1, 16), actual_end=date(2026, 2, 20)),
    _task("P1-TSK-005", "P1", "P1-TSK-004", 2, date(2026, 1, 19)),
    _task("P2-TSK-001", "P2", "P2-TSK-002", 4, date(2026, 2, 1)),   # a two-task cycle
    _task("P2-TSK-002", "P2", "P2-TSK-001", 4, date(2026, 2, 1)),
    _task("P2-TSK-003", "P2", "P2-TSK-002", 4, date(2026, 2, 1)),   # below the cycle
    _task("P3-TSK-001", "P3", "NO-SUCH-TASK", 7, date(2026, 3, 1)),  # missing predecessor: a root
]
PROJECTS = [("P1", "One", "SIM-1", date(2026, 1, 1), None, 100, None, None, 0, "x", date(2026, 1, 1), "C", "T",
             "R", 1.0, 1.0, 1.0, date(2026, 3, 1), "Yes")]


def _brute_force(tasks):
    """Walk each task's chain up to its root in plain Python."""
    by_id = {t[0]: t for t in tasks}
    start = {"P1": date(2026, 1, 1)}
    out = {}
    for tid in by_id:
        chain = [tid]
        while by_id[chain[-1]][3] in by_id:
            pred = by_id[chain[-1]][3]
            if pred in chain:
                chain = None
                break
            chain.append(pred)
        if chain is None:
            out[tid] = (None, None)
            continue
        es = start.get(by_id[chain[-1]][2])
        if es is not None:
            es = es + timedelta(days=sum(by_id[n][10] or 0 for n in chain[1:]))
        out[tid] = (es, None if es is None else es + timedelta(days=by_id[tid][10] or 0))
    return out


def test_earliest_schedule_matches_walk(spark):
    tasks = spark.createDataFrame(TASKS, schemas.TASKS)
    projects = spark.createDataFrame(PROJECTS, schemas.PROJECTS)
    got = {r["Task_ID"]: (r["early_start"], r["early_end"], r["depth"])
           for r in S.earliest_schedule(spark, tasks, projects).collect()}
    want = _brute_force(TASKS)
    for tid in want:
        assert got[tid][:2] == want[tid][:2], tid
    assert got["P1-TSK-005"] == (date(2026, 1, 19), date(2026, 1, 21), 3)
    assert got["P2-TSK-003"] == (None, None, None)
    assert got["P3-TSK-001"][2] == 0


def test_slip_cascades_and_actual_end_stops_it(spark):
    tasks = spark.createDataFrame(TASKS, schemas.TASKS)
    got = {r["Task_ID"]: r for r in S.propagate_slip(spark, tasks).collect()}
    # TSK-002 started late on 01-20 and runs 10 days, so TSK-003 moves to 01-30.
    assert got["P1-TSK-003"]["new_start"] == date(2026, 1, 30)
    assert got["P1-TSK-003"]["slip_days"] == 14
    # TSK-004 really ended 02-20, so its successor starts then.
    assert got["P1-TSK-005"]["new_start"] == date(2026, 2, 20)
    assert got["P2-TSK-001"]["new_start"] is None


def test_all_overlapping_pairs_equal_brute_force(spark):
    rows = []
    for i in range(40):
        start = date(2026, 1, 1) + timedelta(days=(i * 7) % 60)
        rows.append(_task(f"T{i:03d}", "P", None, 3 + i % 11, start, login=f"w{i % 3}@example.test"))
    tasks = spark.createDataFrame(rows, schemas.TASKS)
    got = {(r["task_a"], r["task_b"]): r["overlap_days"] for r in Q.overlapping_bookings(tasks).collect()}
    want = {}
    for a in rows:
        for b in rows:
            if a[12] == b[12] and a[0] < b[0]:
                sa, ea = a[7], a[7] + timedelta(days=a[10])
                sb, eb = b[7], b[7] + timedelta(days=b[10])
                if sa < eb and sb < ea:
                    want[(a[0], b[0])] = (min(ea, eb) - max(sa, sb)).days
    assert got == want and want


def test_overlapping_pairs_with_a_busy_worker_equal_brute_force(spark):
    # Made-up bookings for the test: one worker holds most tasks, with equal
    # starts, tasks spanning many weeks, ends typed before the start, zero
    # durations, a repeated row and a second worker.
    import random
    rnd = random.Random(17)
    rows = []
    for i in range(260):
        login = "busy@example.test" if i % 5 else "other@example.test"
        start = date(2026, 1, 1) + timedelta(days=rnd.randrange(0, 120))
        dur = rnd.choice((0, 1, 2, 3, 5, 9, 30, 70))
        end = start - timedelta(days=2) if i % 37 == 0 else None
        rows.append(_task(f"T{i:03d}", "P", None, dur, start, actual_end=end, login=login))
    rows.append(rows[10])
    tasks = spark.createDataFrame(rows, schemas.TASKS)
    got = sorted(tuple(r) for r in Q.overlapping_bookings(tasks).collect())
    books = []
    for r in rows:
        if r[12] is not None and r[10] and r[10] > 0:
            s = r[7]
            books.append((r[12], r[0], s, r[11] if r[11] is not None else s + timedelta(days=r[10])))
    want = []
    for i, a in enumerate(books):
        for b in books[i + 1:]:
            if a[0] == b[0] and a[1] != b[1] and a[2] < b[3] and b[2] < a[3]:
                want.append((a[0], min(a[1], b[1]), max(a[1], b[1]), (min(a[3], b[3]) - max(a[2], b[2])).days))
    assert got == sorted(want) and len(want) > 500
