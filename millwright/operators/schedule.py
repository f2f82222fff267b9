"""Schedule analytics over the finish-to-start task graph.

Each stored task names at most one predecessor, so the graph is a forest of
chains that may branch. Start dates along a chain follow a max-plus
recurrence, ``start(t) = max(a_t, start(pred) + b_t)``, and such steps
compose into steps of the same form. :func:`fold_chains` composes them by
pointer jumping: every round joins each task with the task its pointer names
and doubles the distance covered, so a chain of depth d needs about log2(d)
rounds of one shuffle join each, however many tasks there are. Lineage is cut
after every round with a reliable checkpoint. Tasks on a cycle, or below
one, never reach a root and get null dates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators.planning import calc_end, calc_start, planned_start, with_effective_dates
from millwright.session import shared_dir

EPOCH = date(1970, 1, 1)


def _days(c: Column) -> Column:
    return F.datediff(c, F.lit(EPOCH))


def _date(days: Column) -> Column:
    return F.date_add(F.lit(EPOCH), days.cast("int"))


def _max(a: Column, b: Column) -> Column:
    """Max where null stands for minus infinity."""
    return F.greatest(a, b)


def predecessor_edges(tasks: DataFrame) -> DataFrame:
    """(Task_ID, pred) for tasks whose stored predecessor exists."""
    ids = tasks.select(F.col("Task_ID").alias("pred")).distinct()
    return tasks.select("Task_ID", F.col("FS_Task_ID").alias("pred")).join(ids, "pred", "left_semi")


def fold_chains(spark: SparkSession, steps: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Compose chain steps until every pointer reaches a root.

    ``steps`` has (Task_ID, ptr, a, b, hops): ``ptr`` is the predecessor, or
    null for a root; a task's value is ``max(a, value(ptr) + b)``, with null
    ``a`` or ``b`` meaning minus infinity. Returns (Task_ID, root, a, b,
    hops) where the value is ``max(a, value(root) + b)`` and ``hops`` counts
    the edges to the root; tasks that never reach one (cycles) have a null
    root.
    """
    shared_dir(spark)
    state = steps.select("Task_ID", F.coalesce("ptr", "Task_ID").alias("ptr"), F.col("a").cast("bigint").alias("a"),
                         F.col("b").cast("bigint").alias("b"), F.col("ptr").isNull().alias("done"),
                         F.col("hops").cast("bigint").alias("hops"))
    # A task on a cycle never becomes done; ``max_rounds`` bounds the rounds
    # (log2 of the task count suffices for every chain that has a root).
    for _ in range(max_rounds):
        state = state.checkpoint()
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        nxt = state.select(F.col("Task_ID").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("a").alias("a2"),
                           F.col("b").alias("b2"), F.col("done").alias("done2"), F.col("hops").alias("hops2"))
        joined = state.join(nxt, "ptr", "left")
        moving = ~F.col("done") & F.col("ptr2").isNotNull()
        state = joined.select(
            "Task_ID",
            F.when(moving, F.col("ptr2")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(moving, _max(F.col("a"), F.col("a2") + F.col("b"))).otherwise(F.col("a")).alias("a"),
            F.when(moving, F.col("b") + F.col("b2")).otherwise(F.col("b")).alias("b"),
            F.when(moving, F.col("done2")).otherwise(F.col("done")).alias("done"),
            F.when(moving, F.col("hops") + F.col("hops2")).otherwise(F.col("hops")).alias("hops"),
        )
    return state.select("Task_ID", F.when(F.col("done"), F.col("ptr")).alias("root"),
                        F.when(F.col("done"), F.col("a")).alias("a"), F.when(F.col("done"), F.col("b")).alias("b"),
                        F.when(F.col("done"), F.col("hops")).alias("hops"))


def _cycle_safe_rounds(n_tasks: int) -> int:
    rounds = 1
    while (1 << rounds) < max(n_tasks, 2):
        rounds += 1
    return rounds + 2


def earliest_schedule(spark: SparkSession, tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Earliest start and end of every task when each starts as soon as its
    stored predecessor ends; roots start at their project's (moved, else
    first) planned start. ``depth`` is the number of edges from the root."""
    edges = predecessor_edges(tasks)
    dur = F.coalesce(F.col("Standard_Duration"), F.lit(0))
    durations = tasks.select(F.col("Task_ID").alias("pred"), dur.alias("pred_dur"))
    steps = (tasks.select("Task_ID").join(edges, "Task_ID", "left").join(durations, "pred", "left")
             .select("Task_ID", F.col("pred").alias("ptr"), F.lit(None).cast("int").alias("a"),
                     F.when(F.col("pred").isNull(), F.lit(0)).otherwise(F.col("pred_dur")).alias("b"),
                     F.when(F.col("pred").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("hops")))
    folded = fold_chains(spark, steps, _cycle_safe_rounds(tasks.count()))
    start = projects.select(F.col("Project_ID"), _days(F.coalesce("Modified_Planned_Start", "Initial_Planned_Start"))
                            .alias("project_start"))
    roots = (tasks.select(F.col("Task_ID").alias("root"), F.col("Parent_Project_ID").alias("Project_ID"))
             .join(start, "Project_ID", "left").select("root", "project_start"))
    out = (tasks.select("Task_ID", "Parent_Project_ID", dur.alias("dur")).join(folded, "Task_ID", "left")
           .join(roots, "root", "left"))
    es = F.when(F.col("root").isNotNull(), _max(F.col("a"), F.col("project_start") + F.col("b")))
    return out.select("Task_ID", "Parent_Project_ID", _date(es).alias("early_start"),
                      _date(es + F.col("dur")).alias("early_end"), F.col("hops").cast("int").alias("depth"))


def propagate_slip(spark: SparkSession, tasks: DataFrame) -> DataFrame:
    """Cascade delays: a task starts no earlier than its actual (else
    planned) start and no earlier than its predecessor's new end; a
    predecessor with an actual end ends then. Reports each task's slip in
    days against its plan (negative when ahead)."""
    edges = predecessor_edges(tasks)
    dur = F.coalesce(F.col("Standard_Duration"), F.lit(0))
    not_before = _days(F.coalesce("Actual_Start", "Modified_Planned_Start", "Initial_Planned_Start"))
    info = tasks.select("Task_ID", not_before.alias("nb"), dur.alias("dur"), _days(F.col("Actual_End")).alias("ae"),
                        _days(planned_start()).alias("plan"))
    pred_info = info.select(F.col("Task_ID").alias("pred"), F.col("dur").alias("pdur"), F.col("ae").alias("pae"))
    # start(t) = max(nb(t), end(p)); end(p) = ae(p) if known, else start(p) + dur(p).
    steps = (info.join(edges, "Task_ID", "left").join(pred_info, "pred", "left")
             .select("Task_ID", F.col("pred").alias("ptr"),
                     F.when(F.col("pred").isNull(), F.col("nb"))
                     .when(F.col("pae").isNotNull(), _max(F.col("nb"), F.col("pae")))
                     .otherwise(F.col("nb")).alias("a"),
                     F.when(F.col("pred").isNull() | F.col("pae").isNotNull(), F.lit(None).cast("int"))
                     .otherwise(F.col("pdur")).alias("b"),
                     F.when(F.col("pred").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("hops")))
    folded = fold_chains(spark, steps, _cycle_safe_rounds(tasks.count()))
    roots = info.select(F.col("Task_ID").alias("root"), F.col("nb").alias("root_nb"))
    out = info.join(folded, "Task_ID", "left").join(roots, "root", "left")
    ns = F.when(F.col("root").isNotNull(), _max(F.col("a"), F.col("root_nb") + F.col("b")))
    ne = F.when(ns.isNotNull(), F.coalesce(F.col("ae"), ns + F.col("dur")))
    return out.select("Task_ID", _date(ns).alias("new_start"), _date(ne).alias("new_end"),
                      (ns - F.col("plan")).cast("int").alias("slip_days"))


def task_progress(tasks: DataFrame, as_of: date) -> DataFrame:
    """The task table with percent complete and actual dates recomputed as
    of a date: ended tasks 100, started ones by elapsed share of their
    duration clamped to 5..95, others 0."""
    s, e = calc_start(), calc_end()
    today = F.lit(as_of)
    elapsed = F.floor(F.try_divide(F.datediff(today, s).cast("double"), F.col("Standard_Duration").cast("double"))
                      * F.lit(100.0))
    pct = (F.when(e <= today, F.lit(100))
           .when(s <= today, F.least(F.greatest(elapsed, F.lit(5)), F.lit(95)))
           .otherwise(F.lit(0))).cast("int")
    return tasks.select(
        "*", pct.alias("_pct"),
        F.when(s <= today, s).alias("_as"),
        F.when(e <= today, e).alias("_ae"),
    ).withColumn("Complete_Percentage", F.col("_pct")).withColumn("Actual_Start", F.col("_as")) \
        .withColumn("Actual_End", F.col("_ae")).drop("_pct", "_as", "_ae")


def driving_predecessor(tasks: DataFrame) -> DataFrame:
    """For each task with an existing stored predecessor, that predecessor
    and its effective end (with one stored predecessor it always drives)."""
    ends = with_effective_dates(tasks).select(F.col("Task_ID").alias("driver"), F.col("calc_end").alias("driver_end"))
    return (tasks.select("Task_ID", F.col("FS_Task_ID").alias("driver")).join(ends, "driver")
            .select("Task_ID", "driver", "driver_end"))


def project_rollup(tasks: DataFrame) -> DataFrame:
    """Per project: start, span in days, count of tasks and of done tasks,
    unweighted percent done, and the actual end once every task is done."""
    t = with_effective_dates(tasks)
    return (t.groupBy("Parent_Project_ID").agg(
        F.min("calc_start").alias("start"), F.max("calc_end").alias("_end"), F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("Complete_Percentage") == 100).alias("done"), F.max("Actual_End").alias("_actual"))
        .select("Parent_Project_ID", "start", F.datediff("_end", "start").alias("span_days"), "tasks", "done",
                F.floor(F.col("done") * 100 / F.col("tasks")).cast("int").alias("pct"),
                F.when(F.col("done") == F.col("tasks"), F.col("_actual")).alias("actual_end")))


def resource_utilisation(tasks: DataFrame) -> DataFrame:
    """Booked days and task count per worker and skill."""
    return (tasks.where(F.col("Resource_Login").isNotNull()).groupBy("Resource_Login", "Skill_Requirement")
            .agg(F.sum(F.coalesce(F.col("Standard_Duration"), F.lit(0))).cast("bigint").alias("booked_days"),
                 F.count(F.lit(1)).alias("tasks")))


@dataclass(frozen=True)
class TemplateStep:
    """One step of the usual build; ``after`` is the step it waits for."""

    step: int
    name: str
    kind: str
    skill: str
    days: int
    after: int | None
    milestone: int


MAX_TEMPLATE_STEPS = 999  # task ids have three digits for the step


def task_template(tasks: DataFrame) -> list[TemplateStep]:
    """The usual build, learned from past projects: for each step number in
    the task ids, the most common name, type, skill, predecessor and milestone
    mark, and the median duration."""
    number = lambda c: F.regexp_extract(c, "-TSK-([0-9]{3})$", 1).try_cast("int")
    usual = lambda c: F.mode(c, True)
    rows = (
        tasks.select("*", number("Task_ID").alias("step"), number("FS_Task_ID").alias("after")).where("step IS NOT NULL")
        .groupBy("step").agg(
            usual("Task_Name"), usual("Task_Type"), usual("Skill_Requirement"),
            F.coalesce(F.percentile_approx("Standard_Duration", 0.5), F.lit(0)),
            F.when(F.count("after") * 2 > F.count("*"), usual("after")), F.coalesce(usual("Milestone"), F.lit(0)))
        .orderBy("step").limit(MAX_TEMPLATE_STEPS).collect()
    )
    return [TemplateStep(*row) for row in rows]


def template_offsets(template: list[TemplateStep]) -> dict[int, int]:
    """Start day of each step when it starts as soon as the one before it is
    done. A step that waits for an unknown step, or in a circle, starts at 0."""
    known = {s.step: s for s in template}
    offsets = {}
    for step in template:
        days, seen, at = 0, {step.step}, known.get(step.after)
        while at and at.step not in seen:
            days += at.days
            seen.add(at.step)
            at = known.get(at.after)
        offsets[step.step] = 0 if at else days
    return offsets


def expand_task_templates(projects: DataFrame, template: list[TemplateStep]) -> DataFrame:
    """One task per project and template step, with id
    ``<project>-TSK-<nnn>``, planned from the project's start by the
    template's earliest schedule. Steps are generated per project row from an
    array literal, so no join is involved."""
    offsets = template_offsets(template)
    steps = F.array(*[
        F.struct(F.lit(s.step).alias("step"), F.lit(s.name).alias("Task_Name"), F.lit(s.kind).alias("Task_Type"),
                 F.lit(s.skill).alias("Skill_Requirement"), F.lit(s.days).alias("Standard_Duration"),
                 F.lit(offsets[s.step]).alias("offset"), F.lit(s.after).cast("int").alias("stored_pred"),
                 F.lit(s.milestone).alias("Milestone"))
        for s in template])
    start = F.coalesce("Modified_Planned_Start", "Initial_Planned_Start")
    rows = projects.select("Project_ID", start.alias("_start"), F.inline(steps))

    def task_id(step: Column) -> Column:
        return F.concat(F.col("Project_ID"), F.lit("-TSK-"), F.lpad(step.cast("string"), 3, "0"))

    return rows.select(
        task_id(F.col("step")).alias("Task_ID"), "Task_Name", F.col("Project_ID").alias("Parent_Project_ID"),
        F.when(F.col("stored_pred").isNotNull(), task_id(F.col("stored_pred"))).alias("FS_Task_ID"), "Task_Type",
        "Milestone", "Skill_Requirement",
        F.date_add(F.col("_start"), F.col("offset")).alias("Initial_Planned_Start"), "Standard_Duration",
        F.date_add(F.col("_start"), F.col("offset") + F.col("Standard_Duration")).alias("planned_end"))
