"""The plant entity graph: typed vertices, typed edges and time-series
bindings, as DataFrames that a graph engine or a BI model can load.

Vertices and edges are plain projections of the master tables put together
with ``unionByName``; bindings aggregate each event stream per entity key
before they meet the vertices, so an event table is never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _props(**cols: Column | str) -> Column:
    """A string map of property name to value text (nulls kept as null)."""
    items = []
    for name, c in cols.items():
        c = F.col(c) if isinstance(c, str) else c
        items += [F.lit(name), c.cast("string")]
    return F.create_map(*items)


def _vertex(df: DataFrame, vtype: str, key: str, name: Column | str, **props) -> DataFrame:
    name = F.col(name) if isinstance(name, str) else name
    return df.where(F.col(key).isNotNull()).select(
        F.lit(vtype).alias("vertex_type"), F.col(key).cast("string").alias("vertex_id"),
        name.cast("string").alias("display_name"), _props(**props).alias("properties"))


def entity_vertices(t: dict[str, DataFrame]) -> DataFrame:
    """Vertices of eight entity types: employees, machines, production
    lines, projects, products, tasks, jobs and repairs."""
    emp, mach, proj = t["employees"], t["machines"], t["projects"]
    lines = (mach.select("production_line_id").unionByName(emp.select("production_line_id"))
             .where(F.col("production_line_id").isNotNull()).distinct())
    products = proj.groupBy("Simulator_ID").agg(F.min("Customer").alias("customer"),
                                                F.count(F.lit(1)).alias("projects"))
    parts = [
        _vertex(emp, "employee", "employee_id", F.concat_ws(" ", "first_name", "last_name"),
                email="email", role="role", department="department", status="employment_status",
                line="production_line_id"),
        _vertex(mach, "machine", "machine_id", "machine_name", type="machine_type", model="model",
                line="production_line_id", status="status", install_date="install_date"),
        _vertex(lines, "line", "production_line_id", "production_line_id"),
        _vertex(proj, "project", "Project_ID", "Project_Name", customer="Customer", product="Simulator_ID",
                deadline="Hard_Deadline", complete="Complete_Percentage"),
        _vertex(products, "product", "Simulator_ID", "Simulator_ID", customer="customer", projects="projects"),
        _vertex(t["tasks"], "task", "Task_ID", "Task_Name", project="Parent_Project_ID", type="Task_Type",
                skill="Skill_Requirement", complete="Complete_Percentage"),
        _vertex(t["machine_jobs"], "job", "job_id", "part_name", machine="machine_id", project="project_id",
                status="status", due_date="due_date"),
        _vertex(t["maintenance_log"], "repair", "maintenance_id", "maintenance_type", machine="machine_id",
                reported="reported_date", completed="completed_date", cause="root_cause"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EDGES = [
    ("employee->line", "employees", "employee_id", "production_line_id"),
    ("machine->line", "machines", "machine_id", "production_line_id"),
    ("project->product", "projects", "Project_ID", "Simulator_ID"),
    ("task->project", "tasks", "Task_ID", "Parent_Project_ID"),
    ("task->machine", "tasks", "Task_ID", "Machine_ID"),
    ("job->project", "machine_jobs", "job_id", "project_id"),
    ("job->machine", "machine_jobs", "job_id", "machine_id"),
    ("repair->machine", "maintenance_log", "maintenance_id", "machine_id"),
]


def entity_edges(t: dict[str, DataFrame], edges=EDGES) -> DataFrame:
    """One edge per non-null foreign value; targets are not checked and a
    repeated source row gives a repeated edge."""
    parts = [t[table].where(F.col(dst).isNotNull())
             .select(F.lit(etype).alias("edge_type"), F.col(src).alias("src_id"), F.col(dst).alias("dst_id"))
             for etype, table, src, dst in edges]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entity_timeseries(vertices: DataFrame, telemetry: DataFrame, alerts: DataFrame, clock: DataFrame) -> DataFrame:
    """Bind event series to vertices: telemetry and alerts to machines,
    clock punches to employees. One row per vertex and series with the
    number of points and the first and last event time; series whose key
    has no vertex are dropped."""
    def summary(df: DataFrame, key: str, series: str, vtype: str) -> DataFrame:
        return (df.groupBy(F.col(key).alias("vertex_id"))
                .agg(F.count(F.lit(1)).alias("points"), F.min("timestamp").alias("first_ts"),
                     F.max("timestamp").alias("last_ts"))
                .select(F.lit(vtype).alias("vertex_type"), "vertex_id", F.lit(series).alias("series"), "points",
                        "first_ts", "last_ts"))

    bound = (summary(telemetry, "machine_id", "telemetry", "machine")
             .unionByName(summary(alerts, "machine_id", "alerts", "machine"))
             .unionByName(summary(clock, "employee_id", "clock_events", "employee")))
    keys = vertices.select("vertex_type", "vertex_id").distinct()
    return bound.join(keys, ["vertex_type", "vertex_id"], "left_semi")
