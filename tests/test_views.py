"""Jobs without reference SQL, checked against plain-Python recomputation:
the alert digest, template expansion, entity vertices, column violations
and the nested project task tree."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from millwright import schemas
from millwright.operators import alerts as A
from millwright.operators import graph as G
from millwright.operators import planning as P
from millwright.operators import quality as Q
from millwright.operators import schedule as S
from millwright.sources.tables import read_table

UNIFIED = "machine_id STRING, alert_type STRING, confidence DOUBLE, rul_hours INT, severity STRING, " \
          "description STRING, sensors STRING, source STRING"


def test_alert_digest_counts_flags_and_first_five(spark):
    rows = [(f"M{i}", "t", float(c), r, s, "d", None, src) for i, (c, r, s, src) in enumerate([
        (50.0, 168, "Medium", "model"), (95.0, 4, "Critical", "model"), (70.0, 72, "High", "model"),
        (88.2, -1, "Critical", "rule"), (78.4, -1, "High", "rule"), (60.0, 168, "Medium", "model"),
        (99.0, -1, "Critical", "rule")])]
    d = A.alert_digest(spark.createDataFrame(rows, UNIFIED)).first()
    assert d["alert_count"] == 7 and d["any_critical"] is True
    assert [(a["source"], a["confidence"]) for a in d["alerts"]] == [
        ("model", 95.0), ("model", 70.0), ("model", 60.0), ("model", 50.0), ("rule", 99.0)]
    assert all(a["rul_hours"] is None or a["rul_hours"] > 0 for a in d["alerts"])
    empty = A.alert_digest(spark.createDataFrame([], UNIFIED)).first()
    assert empty["alert_count"] == 0 and empty["any_critical"] is False and empty["alerts"] == []


def test_template_expansion(spark, sf):
    projects = read_table(spark, sf, "projects")
    template = S.task_template(read_table(spark, sf, "tasks"))
    tasks = S.expand_task_templates(projects, template)
    assert tasks.count() == 13 * projects.count()
    first = projects.orderBy("Project_ID").first()
    mine = {r["Task_ID"]: r for r in tasks.where(F.col("Parent_Project_ID") == first["Project_ID"]).collect()}
    start = first["Modified_Planned_Start"] or first["Initial_Planned_Start"]
    offsets = S.template_offsets(template)
    for step in range(1, 14):
        r = mine[f"{first['Project_ID']}-TSK-{step:03d}"]
        assert (r["Initial_Planned_Start"] - start).days == offsets[step]
    assert mine[f"{first['Project_ID']}-TSK-001"]["FS_Task_ID"] is None
    assert sum(r["Milestone"] for r in mine.values()) == sum(s.milestone for s in template) > 0


def test_entity_vertices_cover_every_entity(spark, odd):
    names = ["employees", "machines", "projects", "tasks", "machine_jobs", "maintenance_log"]
    t = {n: read_table(spark, odd, n) for n in names}
    got = Counter(r["vertex_type"] for r in G.entity_vertices(t).collect())
    assert got["machine"] == t["machines"].count()
    assert got["task"] == t["tasks"].where("Task_ID IS NOT NULL").count()
    lines = {r[0] for r in t["machines"].select("production_line_id").union(
        t["employees"].select("production_line_id")).collect() if r[0] is not None}
    assert got["line"] == len(lines)
    assert got["product"] == t["projects"].select("Simulator_ID").distinct().where("Simulator_ID IS NOT NULL").count()


def test_column_violations_find_planted_problems(spark):
    # Made-up employee rows: a null department and an over-long phone number.
    rows = [("E1", "Ann", "Lee", "e1@example.test", None, "Tech", None, "FullTime", date(2020, 1, 1), "Day", "Active",
             None, "555-0100-0100-0100-0100", "North", "B1", "No", "PL-01"),
            ("E2", "Bob", "Ray", "e2@example.test", None, "Tech", "Ops", "FullTime", date(2020, 1, 1), "Day",
             "Active", None, "555-0101", "North", "B2", "No", "PL-01")]
    got = {(r["key"], r["column_name"]) for r in
           Q.column_violations({"employees": spark.createDataFrame(rows, schemas.EMPLOYEES)}).collect()}
    assert got == {("E1", "department"), ("E1", "phone")}


def test_project_task_tree_matches_grouping(spark, odd):
    projects, tasks = read_table(spark, odd, "projects"), read_table(spark, odd, "tasks")
    tree = {r["Project_ID"]: [t["Task_ID"] for t in r["tasks"]] for r in P.project_task_tree(projects, tasks).collect()}
    want = {}
    for r in tasks.collect():
        want.setdefault(r["Parent_Project_ID"], []).append(r["Task_ID"])
    for pid in tree:
        assert tree[pid] == sorted(want.get(pid, []), key=lambda x: (x is None, x))


def test_machine_reliability_worked_values(spark):
    from millwright.operators import measures as B
    # Made-up repair history for the test: three failures on M1 (two on one
    # day), one on M2, none on M3, and an open preventive job on M3.
    history = spark.createDataFrame(
        [("R1", "M1", "Corrective", date(2026, 3, 1), date(2026, 3, 2), 4.0),
         ("R2", "M1", "Corrective", date(2026, 3, 1), date(2026, 3, 1), None),
         ("R3", "M1", "Corrective", date(2026, 3, 11), date(2026, 3, 12), 8.0),
         ("R4", "M1", "Preventive", date(2026, 3, 5), date(2026, 3, 5), 1.0),
         ("R5", "M2", "Corrective", date(2026, 3, 3), date(2026, 3, 4), 2.0),
         ("R6", "M3", "Preventive", date(2026, 3, 6), None, None)],
        "maintenance_id string, machine_id string, maintenance_type string, reported_date date, "
        "completed_date date, downtime_hours double")
    machines = spark.createDataFrame([("M1",), ("M2",), ("M3",)], "machine_id string")
    got = {r.machine_id: (r.failures, r.mtbf_days, r.mttr_hours, r.open_repairs)
           for r in B.machine_reliability(history, machines).collect()}
    assert got == {"M1": (3, 5.0, 6.0, 0), "M2": (1, None, 2.0, 0), "M3": (0, None, None, 1)}
