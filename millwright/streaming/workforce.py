"""Workforce punches: task updates and work sessions.

Task punches update the task table: the earliest start punch and the
latest completion punch widen the stored actual dates, and a completion
sets 100 percent. Badge punches pair into work sessions with paired breaks
subtracted. Both group by the task or the employee; a person punches a few
times a day, so an employee's sequence is bounded by the calendar, not by
the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import seconds_between, utc_date

# Order of punches at the same instant: in, break start, break end, task events, out.
PUNCH_ORDER = {"badge_in": 0, "break_start": 1, "break_end": 2, "task_start": 3, "task_complete": 3,
               "badge_out": 4}


def _order(c):
    out = F.lit(3)
    for name, rank in PUNCH_ORDER.items():
        out = F.when(c == name, F.lit(rank)).otherwise(out)
    return out


def apply_task_events(tasks: DataFrame, clock: DataFrame) -> DataFrame:
    """The task table updated from task punches (see the module text);
    punches naming no existing task are ignored."""
    kind = F.col("event_type")
    punches = (clock.where(kind.isin("task_start", "task_complete") & F.col("task_id").isNotNull()
                           & (F.col("task_id") != ""))
               .groupBy(F.col("task_id").alias("Task_ID"))
               .agg(F.min(F.when(kind == "task_start", utc_date("timestamp"))).alias("_start"),
                    F.max(F.when(kind == "task_complete", utc_date("timestamp"))).alias("_end"),
                    F.count_if(kind == "task_complete").alias("_done")))
    joined = tasks.join(punches, "Task_ID", "left")
    return (joined
            .withColumn("Actual_Start", F.least("Actual_Start", "_start"))
            .withColumn("Actual_End", F.greatest("Actual_End", "_end"))
            .withColumn("Complete_Percentage",
                        F.when(F.col("_done") > 0, F.lit(100)).otherwise(F.col("Complete_Percentage")))
            .drop("_start", "_end", "_done"))


def work_sessions(clock: DataFrame) -> DataFrame:
    """One row per work session: badge in, badge out (null when the next
    badge-in came first), paired break minutes and worked minutes.

    Sessions are numbered by a running count of badge-ins per employee; a
    session closes at its first badge-out, later badge-outs are ignored, and
    each break start pairs with a break end that directly follows it among
    the session's break punches.
    """
    p = (clock.dropDuplicates().select("employee_id", "timestamp", "event_type")
         .where(F.col("event_type").isin(*PUNCH_ORDER)))
    p = p.withColumn("_o", _order(F.col("event_type"))).withColumn("_day", utc_date("timestamp"))
    is_in = F.when(F.col("event_type") == "badge_in", 1).otherwise(0)
    # The running badge-in count is split in two levels so that no task holds
    # a person's whole history: a running count within each UTC day, plus the
    # badge-ins of all earlier days from a per-day summary.
    in_day = (Window.partitionBy("employee_id", "_day").orderBy("timestamp", "_o")
              .rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy("employee_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (p.groupBy("employee_id", "_day").agg(F.sum(is_in).alias("_ins"))
            .withColumn("_before", F.coalesce(F.sum("_ins").over(earlier), F.lit(0))).drop("_ins"))
    p = (p.withColumn("_within", F.sum(is_in).over(in_day)).join(days, ["employee_id", "_day"])
         .withColumn("sid", F.col("_before") + F.col("_within")).drop("_before", "_within", "_day"))
    p = p.where(F.col("sid") > 0)
    # One ordered pass per session: a break punch counts while no badge-out
    # has come yet, and pairs with the punch right after it when that is a
    # break end. Task punches are dropped first, so they never sit between
    # a break start and its end. The group-by that follows keeps the
    # session partitioning of the window, so it adds no shuffle.
    sess = ["employee_id", "sid"]
    kind = F.col("event_type")
    bw = Window.partitionBy(*sess).orderBy("timestamp", "_o")
    scanned = (p.where(kind.isin("badge_in", "badge_out", "break_start", "break_end"))
               .withColumn("_outs", F.count(F.when(kind == "badge_out", 1)).over(
                   bw.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_next", F.lead("event_type").over(bw))
               .withColumn("_next_ts", F.lead("timestamp").over(bw)))
    paired = (kind == "break_start") & (F.col("_outs") == 0) & (F.col("_next") == "break_end")
    sessions = scanned.groupBy(*sess).agg(
        F.max(F.when(kind == "badge_in", F.col("timestamp"))).alias("badge_in"),
        F.min(F.when(kind == "badge_out", F.col("timestamp"))).alias("badge_out"),
        F.sum(F.when(paired, seconds_between("_next_ts", "timestamp") / 60.0)).alias("break_minutes"))
    return sessions.select(
        "employee_id", "badge_in", "badge_out", F.coalesce("break_minutes", F.lit(0.0)).alias("break_minutes"),
        F.when(F.col("badge_out").isNotNull(),
               seconds_between("badge_out", "badge_in") / 60.0 - F.coalesce("break_minutes", F.lit(0.0)))
        .alias("worked_minutes"))
