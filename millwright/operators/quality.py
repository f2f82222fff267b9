"""Data-quality checks on the plant tables.

Every check is a distributed aggregate or anti-join and returns violation
rows; nothing is collected. Foreign-key checks aggregate the child values
first, so a huge child table (telemetry) ships one row per distinct value,
not per reading, to the anti-join against its parent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millwright import schemas
from millwright.operators.planning import with_effective_dates


def duplicate_keys(tables: dict[str, DataFrame], keys=schemas.KEYS) -> DataFrame:
    """Key values held by more than one row, composite keys included; rows
    with a null key part are skipped."""
    parts = []
    for table, cols in keys:
        df = tables[table]
        not_null = F.lit(True)
        for c in cols:
            not_null = not_null & F.col(c).isNotNull()
        parts.append(
            df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
                    F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("key_value"),
                    "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# (child table, child column, parent table, parent column, null is an orphan)
FOREIGN_KEYS = [
    ("tasks", "Parent_Project_ID", "projects", "Project_ID", False),
    ("tasks", "FS_Task_ID", "tasks", "Task_ID", False),
    ("tasks", "Machine_ID", "machines", "machine_id", False),
    ("tasks", "Resource_Login", "employees", "email", True),
    ("employee_skills", "employee_id", "employees", "employee_id", False),
    ("machine_jobs", "project_id", "projects", "Project_ID", False),
    ("machine_jobs", "machine_id", "machines", "machine_id", False),
    ("maintenance_log", "machine_id", "machines", "machine_id", False),
    ("telemetry", "sensor_id", "sensor_catalog", "sensor_id", False),
]


def orphan_keys(tables: dict[str, DataFrame], checks=FOREIGN_KEYS) -> DataFrame:
    """Foreign-key values with no parent row, with the number of child rows
    holding each. A null child value passes unless the check says a null is
    an orphan too (a task must have a known worker)."""
    parts = []
    for child, ccol, parent, pcol, null_orphan in checks:
        values = tables[child].groupBy(F.col(ccol).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        if not null_orphan:
            values = values.where(F.col("value").isNotNull())
        keys = tables[parent].select(F.col(pcol).alias("value")).where(F.col("value").isNotNull()).distinct()
        parts.append(values.join(keys, "value", "left_anti")
                     .select(F.lit(f"{child}.{ccol}").alias("check_name"), F.col("value").cast("string").alias("value"),
                             "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_violations(tables: dict[str, DataFrame], required=schemas.REQUIRED, max_length=schemas.MAX_LENGTH,
                      declared=schemas.SCHEMAS) -> DataFrame:
    """Nulls in required columns, text longer than its limit and text that
    does not cast to its declared type, one row per violating cell, from one
    scan per table. Each row names the table, the row's first column (its
    key), the column and the problem."""
    parts = []
    for table, df in tables.items():
        checks = []
        for c in required.get(table, []):
            if c in df.columns:
                checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                                  F.lit("null in required column").alias("problem"))))
        for c, limit in max_length.get(table, {}).items():
            if c in df.columns:
                checks.append(F.when(F.length(F.col(c)) > limit, F.struct(
                    F.lit(c).alias("column_name"),
                    F.format_string("longer than %d characters", F.lit(limit)).alias("problem"))))
        schema = declared.get(table)
        if schema is not None:
            have = dict((f.name, f.dataType) for f in df.schema.fields)
            for f in schema.fields:
                if f.name in have and isinstance(have[f.name], StringType) and not isinstance(f.dataType, StringType):
                    bad = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
                    checks.append(F.when(bad, F.struct(F.lit(f.name).alias("column_name"),
                                                       F.lit(f"not a {f.dataType.simpleString()}").alias("problem"))))
        if not checks:
            continue
        key = df.columns[0]
        parts.append(
            df.select(F.col(key).cast("string").alias("key"), F.filter(F.array(*checks), lambda x: x.isNotNull())
                      .alias("_v"))
            .where(F.size("_v") > 0)
            .select(F.lit("column").alias("check"), F.lit(table).alias("table_name"), "key", F.inline("_v")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def skill_mismatches(tasks: DataFrame, employees: DataFrame, skills: DataFrame) -> DataFrame:
    """Tasks whose known assignee holds no skill of the required category
    (expiry and the current flag are ignored)."""
    e = employees.select(F.col("email").alias("Resource_Login"), "employee_id")
    held = skills.select("employee_id", F.col("skill_category").alias("Skill_Requirement")).distinct()
    return (tasks.where(F.col("Skill_Requirement").isNotNull()).join(e, "Resource_Login")
            .join(held, ["employee_id", "Skill_Requirement"], "left_anti")
            .select("Task_ID", "Resource_Login", "employee_id", "Skill_Requirement"))


def _bookings(tasks: DataFrame) -> DataFrame:
    return (with_effective_dates(tasks)
            .where(F.col("Resource_Login").isNotNull() & F.col("calc_start").isNotNull()
                   & (F.col("Standard_Duration") > 0))
            .select("Resource_Login", "Task_ID", "calc_start", "calc_end"))


def double_bookings(tasks: DataFrame) -> DataFrame:
    """Per worker, in order of start, end and id, each task that ends after
    the next one starts (neighbours only).

    The neighbour is found in two levels so that a worker with a huge share
    of the bookings never sorts in one task: ``lead`` within each week of
    starts, and for a week's last booking the first booking of the worker's
    next week that has any, from a small per-week summary.
    """
    order = ["calc_start", "calc_end", "Task_ID"]
    b = _bookings(tasks).withColumn("_wk", F.floor(F.datediff("calc_start", F.lit("1970-01-01")) / BUCKET_DAYS))
    in_week = Window.partitionBy("Resource_Login", "_wk").orderBy(*order)
    firsts = (b.groupBy("Resource_Login", "_wk")
              .agg(F.min_by(F.struct("Task_ID", "calc_start"), F.struct(*order)).alias("_first"))
              .withColumn("_next_first", F.lead("_first").over(Window.partitionBy("Resource_Login").orderBy("_wk")))
              .select("Resource_Login", "_wk", "_next_first"))
    paired = (b.withColumn("_nid", F.lead("Task_ID").over(in_week))
              .withColumn("_nstart", F.lead("calc_start").over(in_week))
              .join(firsts, ["Resource_Login", "_wk"], "left")
              .withColumn("next_task_id", F.coalesce("_nid", F.col("_next_first.Task_ID")))
              .withColumn("next_start", F.when(F.col("_nid").isNotNull(), F.col("_nstart"))
                          .otherwise(F.col("_next_first.calc_start"))))
    return (paired.where(F.col("next_task_id").isNotNull() & (F.col("calc_end") > F.col("next_start")))
            .select("Resource_Login", F.col("Task_ID").alias("task_id"), "next_task_id",
                    F.datediff("calc_end", "next_start").alias("overlap_days")))


BUCKET_DAYS = 7


def _with_buckets(b: DataFrame, days: int = BUCKET_DAYS) -> DataFrame:
    """Each booking once per calendar bucket of ``days`` days it touches."""
    first = F.floor(F.datediff("calc_start", F.lit("1970-01-01")) / days)
    last = F.floor((F.datediff("calc_end", F.lit("1970-01-01")) - 1) / days)
    return b.withColumn("bucket", F.explode(F.sequence(first.cast("bigint"), F.greatest(first, last).cast("bigint"))))


def overlapping_bookings(tasks: DataFrame) -> DataFrame:
    """Every pair of one worker's tasks whose booked intervals
    ``[calc_start, calc_end)`` overlap.

    A sweep, so the work follows the pairs found rather than all pairs a
    busy worker could form. Each worker's bookings are numbered in order of
    start (then id) in two levels: within each week, plus the bookings of
    the worker's earlier weeks from a small per-week count. The same
    numbering gives, for each booking's end, how many of the worker's
    bookings start before it. A booking then meets exactly the bookings
    numbered after it up to that count (they start inside it), found by an
    equi-join on (worker, number); the full overlap test drops empty
    intervals.
    """
    b = _bookings(tasks)
    days = F.datediff(F.col("d"), F.lit("1970-01-01"))
    week = F.floor(days / BUCKET_DAYS).cast("bigint")
    worker = "Resource_Login"
    starts = b.select(worker, "Task_ID", F.col("calc_start").alias("d"), F.col("calc_end").alias("e"),
                      F.lit(1).alias("_kind"))
    ends = b.select(worker, F.col("Task_ID"), F.col("calc_end").alias("d"), F.col("calc_start").alias("e"),
                    F.lit(0).alias("_kind"))
    # At one date an end point sorts before the starts, so it counts only
    # the bookings that start strictly earlier.
    points = starts.unionByName(ends).withColumn("_wk", week)
    in_week = (Window.partitionBy(worker, "_wk").orderBy("d", "_kind", "Task_ID")
               .rowsBetween(Window.unboundedPreceding, 0))
    earlier = Window.partitionBy(worker).orderBy("_wk").rowsBetween(Window.unboundedPreceding, -1)
    weeks = (points.groupBy(worker, "_wk").agg(F.sum("_kind").alias("_n"))
             .select(worker, "_wk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    numbered = (points.withColumn("_local", F.sum("_kind").over(in_week)).join(weeks, [worker, "_wk"])
                .withColumn("_no", F.col("_before") + F.col("_local")))
    first = numbered.where(F.col("_kind") == 1).select(worker, F.col("Task_ID").alias("task_x"),
                                                       F.col("d").alias("sx"), F.col("e").alias("ex"), "_no")
    reach = numbered.where(F.col("_kind") == 0).select(worker, F.col("Task_ID").alias("task_x"),
                                                       F.col("e").alias("sx"), F.col("d").alias("ex"),
                                                       F.col("_no").alias("_upto"))
    # A task id may repeat; each start row meets its own end row by
    # (worker, id, start, end) and the row number keeps copies apart.
    spans = first.join(reach, [worker, "task_x", "sx", "ex"]).dropDuplicates([worker, "_no"])
    partners = spans.select(worker, "task_x", "sx", "ex",
                            F.explode(F.sequence(F.col("_no") + 1, F.greatest(F.col("_upto"), F.col("_no") + 1)))
                            .alias("_no"), F.col("_upto"))
    second = first.select(worker, F.col("_no"), F.col("task_x").alias("task_y"), F.col("sx").alias("sy"),
                          F.col("ex").alias("ey"))
    pairs = (partners.where(F.col("_no") <= F.col("_upto")).join(second, [worker, "_no"])
             .where((F.col("task_x") != F.col("task_y")) & (F.col("sx") < F.col("ey"))
                    & (F.col("sy") < F.col("ex"))))
    start = F.greatest("sx", "sy")
    return pairs.select(worker, F.least("task_x", "task_y").alias("task_a"),
                        F.greatest("task_x", "task_y").alias("task_b"),
                        F.datediff(F.least("ex", "ey"), start).alias("overlap_days"))


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per loaded table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BAND_ORDER = ["critical_min", "warning_min", "normal_min", "normal_max", "warning_max", "critical_max"]


def sensor_catalog_bands(catalog: DataFrame) -> DataFrame:
    """Catalogue rows whose bands are not nested
    (critical_min <= warning_min <= normal_min <= normal_max <= warning_max
    <= critical_max), naming the first broken comparison or a null bound."""
    any_null = F.lit(False)
    for c in BAND_ORDER:
        any_null = any_null | F.col(c).isNull()
    problem = F.when(any_null, F.lit("null bound"))
    for lo, hi in zip(BAND_ORDER, BAND_ORDER[1:]):
        problem = problem.when(F.col(lo) > F.col(hi), F.lit(f"{lo} > {hi}"))
    return (catalog.select("sensor_id", "machine_id", "sensor_name", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def expired_current_skills(skills: DataFrame, as_of) -> DataFrame:
    """Skills flagged current although their expiry date has passed."""
    return skills.where((F.col("is_current") == "Yes") & (F.col("expiry_date") < F.lit(as_of)))
