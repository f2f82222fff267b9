"""Staffing of tasks: who can't do the work assigned to them, and how long the
work really took."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.nearest import with_nearest
from millwright.operators.planning import with_effective_dates


def _covers(day: Column, start: Column, end: Column) -> Column:
    """Whether a period holds ``day``; its last day belongs to it, and without
    one it is open-ended."""
    return F.coalesce((start <= day) & (end.isNull() | (day <= end)), F.lit(False))


def staffing_gaps(tasks: DataFrame, employees: DataFrame, records: DataFrame, as_of) -> DataFrame:
    """Open tasks whose assigned worker is unknown, not active, on approved
    leave, a contractor out of contract, or without a current certificate for
    the task's machine. ``records`` holds one personnel file per person."""
    worker = (employees.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("Resource_Login"))
              .agg(F.min_by(F.struct("employee_id", "employment_status", "employee_type"), "employee_id").alias("w")))
    files = records.select("employee_id", "time_off", "contracts", "certificates").dropDuplicates(["employee_id"])
    task = (with_effective_dates(tasks).where(F.col("Complete_Percentage") < 100)
            .select("Task_ID", "Resource_Login", "Machine_ID", "calc_start", "calc_end")
            .join(worker, "Resource_Login", "left").select("*", "w.*").join(files, "employee_id", "left"))
    none = F.array()
    last = F.date_sub("calc_end", 1)
    booked = F.when(F.col("calc_start") <= last, F.sequence("calc_start", last)).otherwise(none.cast("array<date>"))

    def held(name: str, test) -> Column:
        return F.coalesce(F.exists(name, lambda r: F.coalesce(test(r), F.lit(False))), F.lit(False))

    leave = F.filter("booked", lambda d: held(
        "time_off", lambda r: (r["status"] == "Approved") & _covers(d, r["start_date"], r["end_date"])))
    bare = F.filter("booked", lambda d: ~held("contracts", lambda r: _covers(d, r["contract_start"], r["contract_end"])))
    valid = held("certificates", lambda r: (r["machine_id"] == F.col("Machine_ID")) & (r["is_current"] == "Yes")
                 & (r["expiry_date"].isNull() | (r["expiry_date"] >= F.lit(as_of))))
    known = F.col("w").isNotNull()
    gaps = task.withColumn("booked", booked).select(
        "Task_ID", "employee_id",
        F.when(known, ~F.col("employment_status").eqNullSafe("Active")).alias("inactive"),
        F.when(known, F.size(leave)).alias("leave_days"),
        F.when(known, F.when(F.col("employee_type") == "Contractor", F.size(bare)).otherwise(0)).alias("uncontracted_days"),
        F.when(known, F.col("Machine_ID").isNotNull() & ~valid).alias("uncertified"))
    return gaps.where(F.col("inactive").isNull() | F.col("inactive") | F.col("uncertified")
                      | (F.col("leave_days") > 0) | (F.col("uncontracted_days") > 0))


def _pairs(starts: DataFrame, ends: DataFrame, rivals: DataFrame, keys: list[str]) -> DataFrame:
    """``starts`` with ``end``, the next of ``ends`` with equal ``keys``, unless
    another of the person's ``rivals`` comes before it."""
    found = with_nearest(starts, ends, keys, "end", same=False)
    found = with_nearest(found.where(F.col("end").isNotNull()), rivals, ["employee_id"], "_rival", same=False)
    return found.where(F.col("_rival").isNull() | (F.col("_rival") >= F.col("end"))).drop("_rival")


def task_labour_hours(punches: DataFrame, tasks: DataFrame) -> DataFrame:
    """Hours worked on each task, breaks taken off, with its project, planned
    duration in days and number of workers.

    A start of work lasts until the person completes the same task; it is
    ignored if they start anything else before. A break lies within the work
    that began last before it.
    """
    p = punches.select("employee_id", "task_id", "event_type", "timestamp").where(F.col("timestamp").isNotNull())

    def of(event: str, *columns: str) -> DataFrame:
        return p.where(F.col("event_type") == event).select("employee_id", *columns, "timestamp").distinct()

    starts, done = (of(e, "task_id").where(F.col("task_id") != "") for e in ("task_start", "task_complete"))
    work = _pairs(starts, done, starts, ["employee_id", "task_id"])
    pauses = of("break_start")
    breaks = with_nearest(_pairs(pauses, of("break_end"), pauses, ["employee_id"]), starts, ["employee_id"], "began", after=False)
    seconds = lambda a, b: (F.unix_micros(b) - F.unix_micros(a)) / 1e6
    rest = breaks.select("employee_id", F.col("began").alias("timestamp"), F.col("end").alias("break_end"),
                         seconds("timestamp", "end").alias("rest"))
    inside = F.when(F.col("break_end") <= F.col("end"), F.col("rest"))
    netted = (work.join(rest, ["employee_id", "timestamp"], "left").groupBy("employee_id", "task_id", "timestamp", "end")
              .agg(F.coalesce(F.sum(inside), F.lit(0.0)).alias("rest")))
    hours = netted.groupBy("task_id").agg(
        F.countDistinct("employee_id").alias("workers"),
        (F.sum(seconds("timestamp", "end") - F.col("rest")) / 3600).alias("hours"))
    plan = tasks.select(F.col("Task_ID").alias("task_id"), "Parent_Project_ID", "Standard_Duration").dropDuplicates(["task_id"])
    return hours.join(plan, "task_id", "left").select("task_id", "Parent_Project_ID", "Standard_Duration", "workers", "hours")
