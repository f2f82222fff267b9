"""Upkeep of machines and their parts: how fast faults are noticed, whether
repairs follow alerts, when to service, and which parts projects lack."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import in_lookback, utc_date
from millwright.functions.joins import broadcast_if_small
from millwright.functions.nearest import with_nearest
from millwright.operators.planning import planned_start, with_effective_dates


def alert_response_time(episodes: DataFrame, log: DataFrame) -> DataFrame:
    """Per machine and UTC day: fault episodes that started, how many were
    followed by an alert of the machine, and the mean and longest time to it
    in minutes. ``episodes`` holds the ``machine_id`` and ``timestamp`` at
    which each began."""
    answered = with_nearest(episodes.select("machine_id", "timestamp"), log, ["machine_id"], "answer")
    minutes = (F.unix_micros("answer") - F.unix_micros("timestamp")) / 60e6
    return answered.groupBy("machine_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("episodes"), F.count("answer").alias("answered"),
        F.avg(minutes).alias("mean_minutes"), F.max(minutes).alias("max_minutes"))


def repair_after_alert(log: DataFrame, repairs: DataFrame, days: int = 7) -> DataFrame:
    """Per alert type: how many alerts had a corrective repair of the machine
    reported within ``days`` days, by that repair's root cause, and their
    share of the type's alerts.

    Repairs are spread over the days on which an alert would lead to them, so
    alerts meet one repair per machine and day at most.
    """
    order = F.struct("reported_date", F.col("maintenance_id").isNull(), "maintenance_id", "root_cause")
    repair = (
        repairs.where((F.col("maintenance_type") == "Corrective") & F.col("reported_date").isNotNull())
        .select("machine_id", order.alias("repair"),
                F.explode(F.sequence(F.date_sub("reported_date", days), F.col("reported_date"))).alias("day"))
        .groupBy("machine_id", "day").agg(F.min("repair").alias("repair")))
    alerts = log.distinct().groupBy("anomaly_type", "machine_id", utc_date("timestamp").alias("day")).count()
    counts = (alerts.join(repair, ["machine_id", "day"], "left")
              .groupBy("anomaly_type", F.col("repair").isNotNull().alias("repaired"),
                       F.col("repair.root_cause").alias("root_cause"))
              .agg(F.sum("count").alias("alerts")))
    return counts.withColumn("share", F.col("alerts") / F.sum("alerts").over(Window.partitionBy("anomaly_type")))


def maintenance_schedule(machines: DataFrame, log: DataFrame, tasks: DataFrame, as_of: datetime,
                         min_confidence: float = 70.0) -> DataFrame:
    """A day for each machine's next service: the one with the fewest booked
    tasks up to its planned service date or, if earlier, the failure that
    alerts of the last day predict. An overdue machine is serviced today."""
    today = utc_date(F.lit(as_of))
    fails = utc_date(F.col("timestamp") + F.make_dt_interval(hours=F.col("estimated_rul_hours")))
    predicted = (
        log.where(in_lookback("timestamp", as_of, timedelta(hours=24)) & (F.col("anomaly_confidence_pct") >= min_confidence))
        .groupBy("machine_id").agg(F.min(fails).alias("failure")))
    planned = machines.where(F.col("machine_id").isNotNull()).groupBy("machine_id").agg(F.min("next_pm_date").alias("planned"))
    sooner = F.col("failure").isNotNull() & (F.col("planned").isNull() | (F.col("failure") < F.col("planned")))
    due = (planned.join(predicted, "machine_id", "left").withColumn("due_date", F.least("planned", "failure"))
           .where(F.col("due_date").isNotNull())
           .select("machine_id", F.greatest("due_date", today).alias("due_date"), sooner.alias("from_alert")))
    first, last = F.greatest("calc_start", today), F.least(F.date_sub("calc_end", 1), F.col("due_date"))
    booked = (
        with_effective_dates(tasks).where(F.coalesce("Complete_Percentage", F.lit(0)) < 100)
        .select(F.col("Machine_ID").alias("machine_id"), "calc_start", "calc_end")
        .join(broadcast_if_small(due), "machine_id").where(first <= last)
        .select("machine_id", F.explode(F.sequence(first, last)).alias("day"))
        .groupBy("machine_id", "day").agg(F.count(F.lit(1)).alias("tasks")))
    days = due.select("*", F.explode(F.sequence(today, F.col("due_date"))).alias("day"))
    choice = F.min(F.struct(F.coalesce("tasks", F.lit(0)).cast("bigint").alias("tasks"), "day")).alias("choice")
    return (days.join(booked, ["machine_id", "day"], "left").groupBy("machine_id", "due_date", "from_alert").agg(choice)
            .select("machine_id", "due_date", F.col("choice.day").alias("service_date"),
                    F.col("choice.tasks").alias("booked_tasks"), "from_alert"))


def _amount(quantity: Column) -> Column:
    return F.greatest(F.coalesce(quantity, F.lit(0)), F.lit(0)).cast("bigint")


def material_shortages(projects: DataFrame, parts: DataFrame) -> DataFrame:
    """What each unfinished project needs of each part, how much of it stock
    and open orders cover, and what is short. Projects are served in the order
    of their planned start.

    What earlier projects take of a part is a running sum, taken within a month
    and over the months before, so a part that all projects need is not summed
    in one task.
    """
    order = parts.select("part_number", F.explode("orders").alias("o"))
    open_order = F.aggregate(F.filter("orders", lambda o: o["actual_delivery"].isNull()), F.lit(0).cast("bigint"),
                             lambda n, o: n + _amount(o["quantity_ordered"]))
    supply = parts.groupBy("part_number").agg(
        F.sum(_amount(F.col("quantity_available")) + F.coalesce(open_order, F.lit(0))).alias("supply"))
    delivered = order.where(F.col("o.actual_delivery").isNotNull()).groupBy(
        "part_number", F.col("o.destination_simulator").alias("Simulator_ID")).agg(
        F.sum(_amount(F.col("o.quantity_ordered"))).alias("delivered"))
    required = parts.select("part_number", F.explode("used_in").alias("u")).groupBy(
        "part_number", F.col("u.simulator_id").alias("Simulator_ID")).agg(
        F.sum(_amount(F.col("u.quantity_required"))).alias("required"))
    open_need = required.join(delivered, ["part_number", "Simulator_ID"], "left").select(
        "part_number", "Simulator_ID", (F.col("required") - F.coalesce("delivered", F.lit(0))).alias("needed")).where("needed > 0")
    start = F.coalesce(planned_start(), F.lit("9999-12-31").cast("date"))
    wants = (projects.where(F.col("Actual_End").isNull()).select("Project_ID", "Simulator_ID", start.alias("start"))
             .join(open_need, "Simulator_ID").withColumn("month", F.trunc("start", "month")))
    running = (Window.partitionBy("part_number", "month").orderBy("start", "Project_ID")
               .rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy("part_number").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (wants.groupBy("part_number", "month").agg(F.sum("needed").alias("n"))
              .select("part_number", "month", F.sum("n").over(earlier).alias("before")))
    taken = F.coalesce(F.sum("needed").over(running), F.lit(0))
    left = F.greatest(F.col("supply") - F.col("taken") - F.coalesce("before", F.lit(0)), F.lit(0))
    return (wants.withColumn("taken", taken).join(months, ["part_number", "month"]).join(supply, "part_number")
            .withColumn("covered", F.least("needed", left))
            .select("Project_ID", "part_number", "needed", "covered", (F.col("needed") - F.col("covered")).alias("short")))
