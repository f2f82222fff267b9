"""Task, project and workforce views over the plant master data.

Effective dates follow one rule everywhere: a task starts at its actual
start, else its moved plan, else its first plan; it ends at its actual end,
else its start plus the standard duration in calendar days (a null duration
counts as 0).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MILESTONE_SUFFIXES = ("-TSK-001", "-TSK-010", "-TSK-012")


def calc_start() -> Column:
    return F.coalesce("Actual_Start", "Modified_Planned_Start", "Initial_Planned_Start")


def calc_end() -> Column:
    return F.coalesce(F.col("Actual_End"), F.date_add(calc_start(), F.coalesce(F.col("Standard_Duration"), F.lit(0))))


def planned_start() -> Column:
    return F.coalesce("Modified_Planned_Start", "Initial_Planned_Start")


def with_effective_dates(tasks: DataFrame) -> DataFrame:
    """The tasks with ``calc_start``, ``calc_end`` and ``is_milestone``."""
    return (tasks.withColumn("calc_start", calc_start()).withColumn("calc_end", calc_end())
            .withColumn("is_milestone", F.coalesce(F.col("Milestone") == 1, F.lit(False))))


def effective_dates(tasks: DataFrame) -> DataFrame:
    """Each task's effective start and end and its milestone flag."""
    return with_effective_dates(tasks).select("Task_ID", "Parent_Project_ID", "calc_start", "calc_end",
                                              "is_milestone")


def active_tasks(tasks: DataFrame, project: str | None = None) -> DataFrame:
    """Tasks not yet complete (unstarted ones included), optionally of one
    project, in planned-start order."""
    cond = F.col("Complete_Percentage") < 100
    if project is not None:
        cond = cond & (F.col("Parent_Project_ID") == project)
    return (tasks.where(cond)
            .select("Task_ID", "Task_Name", "Parent_Project_ID", "Resource_Login", "Complete_Percentage",
                    planned_start().alias("planned_start"))
            .orderBy("planned_start", "Task_ID"))


def flag_milestones(tasks: DataFrame, suffixes: tuple[str, ...] = MILESTONE_SUFFIXES) -> DataFrame:
    """The task table with ``Milestone = 1`` on the fixed milestone steps of
    every project; other rows keep their stored value."""
    hit = F.lit(False)
    for s in suffixes:
        hit = hit | F.col("Task_ID").endswith(s)
    return tasks.withColumn("Milestone", F.when(hit, F.lit(1)).otherwise(F.col("Milestone")))


def milestone_list(tasks: DataFrame) -> DataFrame:
    """Milestone tasks in id order with their effective dates."""
    return (with_effective_dates(tasks).where(F.col("Milestone") == 1)
            .select("Task_ID", "Task_Name", "Parent_Project_ID", "calc_start", "calc_end").orderBy("Task_ID"))


def milestone_counts(tasks: DataFrame) -> DataFrame:
    """Milestones per task name plus a total row (task name null)."""
    return (tasks.where(F.col("Milestone") == 1).rollup("Task_Name")
            .agg(F.count(F.lit(1)).alias("milestones")))


def gantt_view(tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Tasks with effective dates and their project's name, customer and
    product, for a timeline chart."""
    p = projects.select(F.col("Project_ID").alias("Parent_Project_ID"), "Project_Name", "Customer", "Simulator_ID")
    return (with_effective_dates(tasks).join(p, "Parent_Project_ID", "left")
            .select("Task_ID", "Task_Name", "Parent_Project_ID", "calc_start", "calc_end", "is_milestone",
                    "Resource_Login", "Complete_Percentage", "Project_Name", "Customer", "Simulator_ID"))


def project_task_tree(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each project with its tasks nested as a list in id order (empty when
    it has none). Tasks are grouped per project before the join, and a
    project holds a bounded number of steps."""
    nested = (tasks.groupBy(F.col("Parent_Project_ID").alias("Project_ID"))
              .agg(F.array_sort(F.collect_list(F.struct("Task_ID", "Task_Name", "Complete_Percentage"))).alias("tasks")))
    empty = F.array().cast("array<struct<Task_ID:string,Task_Name:string,Complete_Percentage:int>>")
    return (projects.select("Project_ID", "Project_Name").join(nested, "Project_ID", "left")
            .select("Project_ID", "Project_Name", F.coalesce("tasks", empty).alias("tasks")))


def in_progress_assignments(tasks: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """Tasks under way (0 < percent < 100) with the worker doing them and
    their project."""
    pct = F.col("Complete_Percentage")
    e = employees.select(F.col("email").alias("Resource_Login"), "employee_id", "first_name", "last_name")
    p = projects.select(F.col("Project_ID").alias("Parent_Project_ID"), "Project_Name")
    return (tasks.where((pct > 0) & (pct < 100)).join(e, "Resource_Login").join(p, "Parent_Project_ID")
            .select("Task_ID", "Task_Name", "Complete_Percentage", "employee_id", "first_name", "last_name",
                    "Project_Name"))


def project_floor_status(projects: DataFrame) -> DataFrame:
    """Every project with deadline, value, penalty rate and completion,
    nearest deadline first."""
    return (projects.select("Project_ID", "Project_Name", "Simulator_ID", "Customer", "Hard_Deadline",
                            "Contract_Value_USD", "Penalty_Per_Day_USD", "Complete_Percentage")
            .orderBy(F.col("Hard_Deadline").asc_nulls_last(), "Project_ID"))


def available_employees(employees: DataFrame, skills: DataFrame, skill: str | None = None,
                        exclude: list[str] = ()) -> DataFrame:
    """Active staff with their current skills. The skill test is part of the
    join, so staff without a matching skill stay, once, with null skill
    columns; repeated skill rows each give a row."""
    staff = employees.where(F.col("employment_status") == "Active")
    if exclude:
        staff = staff.where(~F.col("employee_id").isin(list(exclude)))
    cond = F.col("is_current") == "Yes"
    if skill is not None:
        cond = cond & (F.col("skill_category") == skill)
    s = skills.where(cond).select(F.col("employee_id").alias("_eid"), "skill_category", "skill_name",
                                  "certification_level")
    return (staff.join(s, staff["employee_id"] == s["_eid"], "left")
            .select("employee_id", "first_name", "last_name", "email", "department", "skill_category", "skill_name",
                    "certification_level"))


def future_actuals(tasks: DataFrame, as_of: date) -> DataFrame:
    """Actual start or end dates recorded after ``as_of``, one row each."""
    fields = F.array(F.struct(F.lit("Actual_Start").alias("field"), F.col("Actual_Start").alias("value")),
                     F.struct(F.lit("Actual_End").alias("field"), F.col("Actual_End").alias("value")))
    return (tasks.select("Task_ID", F.inline(fields)).where(F.col("value") > F.lit(as_of)))


def latest_modification(tasks: DataFrame) -> date | None:
    """The latest ``Last_Modified_On``, the default as-of date of task checks."""
    return tasks.agg(F.max("Last_Modified_On")).first()[0]
