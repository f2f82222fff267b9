"""Business measures over the plant's semantic model.

The model is a star of many-to-one relationships: tasks and jobs point to
projects, jobs, tasks and repairs point to machines, machines and employees
point to production lines. Every fact is aggregated to the grouping key
*before* facts are combined, so joining two facts never multiplies rows
(tasks and jobs both link projects to machines, which would double count).
Money is summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money_sum(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(MONEY)).cast(MONEY)


def project_measures(projects: DataFrame, by: str = "Customer_Type") -> DataFrame:
    """Total contract value (exact cents), mean completion and project count."""
    return projects.groupBy(by).agg(money_sum("Contract_Value_USD").alias("total_value"),
                                    F.avg("Complete_Percentage").alias("mean_completion"),
                                    F.count(F.lit(1)).alias("projects"))


def task_measures(tasks: DataFrame, by: str = "Parent_Project_ID") -> DataFrame:
    """Tasks, completed tasks (100) and tasks in progress (between 0 and 100)."""
    pct = F.col("Complete_Percentage")
    return tasks.groupBy(by).agg(F.count(F.lit(1)).alias("tasks"), F.count_if(pct == 100).alias("completed"),
                                 F.count_if((pct > 0) & (pct < 100)).alias("in_progress"))


def maintenance_measures(history: DataFrame, by: str = "machine_id") -> DataFrame:
    """Total cost (exact cents), downtime hours and record count."""
    return history.groupBy(by).agg(money_sum("cost_usd").alias("total_cost"),
                                   F.sum("downtime_hours").alias("downtime_hours"),
                                   F.count(F.lit(1)).alias("records"))


def machine_reliability(history: DataFrame, machines: DataFrame, failure_type: str = "Corrective") -> DataFrame:
    """Per machine of the fleet: failures (repairs of ``failure_type``), the
    first and last failure date, mean time between failures in days, mean
    time to repair in downtime hours, and repairs of any type still open.

    The mean gap between consecutive failures equals (last - first) / (n - 1),
    so it needs no per-machine ordering, only a partial aggregate; machines
    without failures keep null figures."""
    failed = F.col("maintenance_type") == failure_type
    per_machine = history.groupBy("machine_id").agg(
        F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.col("reported_date"))).alias("first_failure"),
        F.max(F.when(failed, F.col("reported_date"))).alias("last_failure"),
        F.avg(F.when(failed, F.col("downtime_hours"))).alias("mttr_hours"),
        F.count_if(F.col("completed_date").isNull()).alias("open_repairs"))
    n = F.col("failures")
    return (machines.select("machine_id").join(per_machine, "machine_id", "left")
            .select("machine_id", F.coalesce(n, F.lit(0)).alias("failures"), "first_failure", "last_failure",
                    F.when(n >= 2, F.datediff("last_failure", "first_failure") / (n - 1)).alias("mtbf_days"),
                    "mttr_hours", F.coalesce("open_repairs", F.lit(0)).alias("open_repairs")))


def resource_counts(machines: DataFrame, jobs: DataFrame, employees: DataFrame) -> DataFrame:
    """Machines, jobs and employees per production line, each counted on
    its own and only then joined, so no count multiplies another."""
    line = F.col("production_line_id")
    m = machines.where(line.isNotNull()).groupBy("production_line_id").agg(F.count(F.lit(1)).alias("machines"))
    machine_line = machines.select("machine_id", "production_line_id")
    j = (jobs.groupBy("machine_id").agg(F.count(F.lit(1)).alias("_jobs")).join(machine_line, "machine_id")
         .where(line.isNotNull()).groupBy("production_line_id").agg(F.sum("_jobs").alias("jobs")))
    e = employees.where(line.isNotNull()).groupBy("production_line_id").agg(F.count(F.lit(1)).alias("employees"))
    lines = m.select("production_line_id").unionByName(e.select("production_line_id")).distinct()
    return (lines.join(m, "production_line_id", "left").join(j, "production_line_id", "left")
            .join(e, "production_line_id", "left")
            .select("production_line_id", F.coalesce("machines", F.lit(0)).cast("bigint").alias("machines"),
                    F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"),
                    F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees")))


def single_value(c: str) -> Column:
    """The group's value when it holds exactly one distinct non-null value,
    else the empty string (min equals max exactly then)."""
    return F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.lit(""))


def selected_employee_name(employees: DataFrame, by: str = "department") -> DataFrame:
    """Per group, the first and last name when the selection holds one value."""
    return employees.groupBy(by).agg(single_value("first_name").alias("first_name"),
                                     single_value("last_name").alias("last_name"))


#: What identifies a row of each dimension.
DIMENSION_KEYS = {"projects": "Project_ID", "machines": "machine_id", "employees": "email"}
#: The column by which each table refers to a dimension.
RELATIONSHIPS = {
    "projects": {"projects": "Project_ID"},
    "machines": {"machines": "machine_id"},
    "employees": {"employees": "email"},
    "tasks": {"projects": "Parent_Project_ID", "machines": "Machine_ID", "employees": "Resource_Login"},
    "machine_jobs": {"projects": "project_id", "machines": "machine_id", "employees": "assigned_operator"},
    "maintenance_log": {"machines": "machine_id", "employees": "technician_email"},
}


def _rows() -> Column:
    return F.count(F.lit(1))


#: Measures by name: the table they are taken over and how.
MEASURES = {
    "projects": ("projects", _rows),
    "contract_value": ("projects", lambda: money_sum("Contract_Value_USD")),
    "machines": ("machines", _rows),
    "employees": ("employees", _rows),
    "tasks": ("tasks", _rows),
    "open_tasks": ("tasks", lambda: F.count_if(F.coalesce("Complete_Percentage", F.lit(0)) < 100)),
    "jobs": ("machine_jobs", _rows),
    "open_jobs": ("machine_jobs", lambda: F.count_if(F.col("status").isin("Queued", "Running"))),
    "maintenance_cost": ("maintenance_log", lambda: money_sum("cost_usd")),
    "downtime_hours": ("maintenance_log", lambda: F.sum("downtime_hours")),
}


def slice_measures(tables: dict[str, DataFrame], measures: list[str], dimension: str, by: str,
                   where: dict[str, Column] | None = None) -> DataFrame:
    """Measures by name for each value of the column ``by`` of a dimension,
    under filters on any dimensions.

    A filter flows from its dimension to the tables that refer to it; tables
    that don't are not filtered by it. It keeps or drops a row once, however
    many filters reach it, and a key that a dimension repeats counts once.
    Each table is read once for all its measures. Sums without rows are null,
    counts 0; measures of tables that don't refer to ``dimension`` can't be
    split by it and raise a ``ValueError``.
    """
    def members(name: str) -> DataFrame:
        key = DIMENSION_KEYS[name]
        rows = tables[name].where(F.col(key).isNotNull()).dropDuplicates([key])
        return rows.where(where[name]) if where and name in where else rows

    out = members(dimension).select(by).distinct()
    for table in dict.fromkeys(MEASURES[m][0] for m in measures):
        refers = RELATIONSHIPS[table]
        if dimension not in refers:
            raise ValueError(f"{table} can't be split by {dimension}")
        facts = members(table) if table in DIMENSION_KEYS else tables[table]
        for other in where or {}:
            if other in refers and other not in (dimension, table):
                keys = members(other).select(F.col(DIMENSION_KEYS[other]).alias("_key"))
                facts = facts.join(keys, facts[refers[other]] == F.col("_key"), "left_semi")
        split = members(dimension).select(F.col(DIMENSION_KEYS[dimension]).alias("_key"), F.col(by).alias("_by"))
        mine = [m for m in measures if MEASURES[m][0] == table]
        found = (facts.join(split, facts[refers[dimension]] == F.col("_key")).groupBy("_by")
                 .agg(*(MEASURES[m][1]().alias(m) for m in mine)))
        out = out.join(found, out[by].eqNullSafe(F.col("_by")), "left").drop("_by")
    counts = {m for m in measures if m not in ("contract_value", "maintenance_cost", "downtime_hours")}
    return out.select(by, *(F.coalesce(m, F.lit(0)).alias(m) if m in counts else F.col(m) for m in measures))
