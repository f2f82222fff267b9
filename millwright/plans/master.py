"""Master-data jobs over a folder of plant tables: task and project views,
measures, data-quality checks, schedules, the entity graph and capacity
impact.

Date-based checks take the latest ``Last_Modified_On`` of the task table as
the as-of date; alert-based answers take the latest alert. Jobs that must
produce a table write it below the session's shared folder and return what
they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.operators import capacity as C
from millwright.operators import graph as G
from millwright.operators import measures as B
from millwright.operators import planning as P
from millwright.operators import quality as Q
from millwright.operators import schedule as S
from millwright.session import latest_timestamp, new_run_dir
from millwright.sources.files import write_snapshot
from millwright.sources.tables import read_table

TASK_AS_OF_SQL = "(SELECT max(Last_Modified_On) FROM tasks)"
LOG_AS_OF_SQL = '(SELECT max("timestamp") FROM anomaly_log)'

CALC_START_SQL = "coalesce(Actual_Start, Modified_Planned_Start, Initial_Planned_Start)"
CALC_END_SQL = (f"coalesce(Actual_End, CAST({CALC_START_SQL} + to_days(CAST(coalesce(Standard_Duration, 0) AS INTEGER))"
                " AS DATE))")
EFFECTIVE_SQL = f"""(SELECT *, {CALC_START_SQL} AS calc_start, {CALC_END_SQL} AS calc_end,
  coalesce(Milestone = 1, false) AS is_milestone FROM tasks)"""


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _tables(spark: SparkSession, base: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: _t(spark, base, n) for n in names}


# ---------------------------------------------------------------- task views

def effective_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each task's effective start and end and milestone flag."""
    return P.effective_dates(_t(spark, base, "tasks"))


EFFECTIVE_DATES_SQL = f"SELECT Task_ID, Parent_Project_ID, calc_start, calc_end, is_milestone FROM {EFFECTIVE_SQL}"


def active_tasks(spark: SparkSession, base: str) -> DataFrame:
    """Tasks not yet complete, in planned-start order."""
    return P.active_tasks(_t(spark, base, "tasks"))


ACTIVE_TASKS_SQL = """
SELECT Task_ID, Task_Name, Parent_Project_ID, Resource_Login, Complete_Percentage,
       coalesce(Modified_Planned_Start, Initial_Planned_Start) AS planned_start
FROM tasks WHERE Complete_Percentage < 100 ORDER BY planned_start, Task_ID
"""


def flag_milestones(spark: SparkSession, base: str) -> DataFrame:
    """Mark the fixed milestone steps and write a new task-table snapshot."""
    written = write_snapshot(spark, P.flag_milestones(_t(spark, base, "tasks")), new_run_dir(spark, "tasks"))
    return written.select("Task_ID", "Milestone")


FLAG_MILESTONES_SQL = """
SELECT Task_ID, CASE WHEN suffix(Task_ID, '-TSK-001') OR suffix(Task_ID, '-TSK-010') OR suffix(Task_ID, '-TSK-012')
                     THEN 1 ELSE Milestone END AS Milestone
FROM tasks
"""


def milestone_list(spark: SparkSession, base: str) -> DataFrame:
    """Milestone tasks in id order."""
    return P.milestone_list(_t(spark, base, "tasks"))


MILESTONE_LIST_SQL = f"""
SELECT Task_ID, Task_Name, Parent_Project_ID, calc_start, calc_end FROM {EFFECTIVE_SQL} WHERE Milestone = 1
ORDER BY Task_ID
"""


def milestone_counts(spark: SparkSession, base: str) -> DataFrame:
    """Milestones per task name plus the total."""
    return P.milestone_counts(_t(spark, base, "tasks"))


MILESTONE_COUNTS_SQL = """
SELECT Task_Name, count(*) AS milestones FROM tasks WHERE Milestone = 1 GROUP BY ROLLUP (Task_Name)
"""


def gantt_view(spark: SparkSession, base: str) -> DataFrame:
    """Timeline rows, materialised as a table."""
    view = P.gantt_view(_t(spark, base, "tasks"), _t(spark, base, "projects"))
    return write_snapshot(spark, view, new_run_dir(spark, "gantt_view"))


GANTT_VIEW_SQL = f"""
SELECT t.Task_ID, t.Task_Name, t.Parent_Project_ID, t.calc_start, t.calc_end, t.is_milestone, t.Resource_Login,
       t.Complete_Percentage, p.Project_Name, p.Customer, p.Simulator_ID
FROM {EFFECTIVE_SQL} t LEFT JOIN projects p ON p.Project_ID = t.Parent_Project_ID
"""


def project_task_tree(spark: SparkSession, base: str) -> DataFrame:
    """Each project with its tasks nested as a list."""
    return P.project_task_tree(_t(spark, base, "projects"), _t(spark, base, "tasks"))


def in_progress_assignments(spark: SparkSession, base: str) -> DataFrame:
    """Tasks under way with their worker and project."""
    return P.in_progress_assignments(_t(spark, base, "tasks"), _t(spark, base, "employees"),
                                     _t(spark, base, "projects"))


IN_PROGRESS_ASSIGNMENTS_SQL = """
SELECT t.Task_ID, t.Task_Name, t.Complete_Percentage, e.employee_id, e.first_name, e.last_name, p.Project_Name
FROM tasks t JOIN employees e ON e.email = t.Resource_Login JOIN projects p ON p.Project_ID = t.Parent_Project_ID
WHERE t.Complete_Percentage > 0 AND t.Complete_Percentage < 100
"""


def project_floor_status(spark: SparkSession, base: str) -> DataFrame:
    """Every project for the shop-floor view, nearest deadline first."""
    return P.project_floor_status(_t(spark, base, "projects"))


PROJECT_FLOOR_STATUS_SQL = """
SELECT Project_ID, Project_Name, Simulator_ID, Customer, Hard_Deadline, Contract_Value_USD, Penalty_Per_Day_USD,
       Complete_Percentage
FROM projects ORDER BY Hard_Deadline ASC NULLS LAST, Project_ID
"""


def available_employees(spark: SparkSession, base: str) -> DataFrame:
    """Active staff with their current skills."""
    return P.available_employees(_t(spark, base, "employees"), _t(spark, base, "employee_skills"))


AVAILABLE_EMPLOYEES_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.email, e.department, s.skill_category, s.skill_name,
       s.certification_level
FROM employees e LEFT JOIN employee_skills s ON s.employee_id = e.employee_id AND s.is_current = 'Yes'
WHERE e.employment_status = 'Active'
"""


def future_actuals(spark: SparkSession, base: str) -> DataFrame:
    """Actual dates recorded after the task table's as-of date."""
    tasks = _t(spark, base, "tasks")
    return P.future_actuals(tasks, P.latest_modification(tasks))


FUTURE_ACTUALS_SQL = f"""
SELECT Task_ID, 'Actual_Start' AS field, Actual_Start AS value FROM tasks WHERE Actual_Start > {TASK_AS_OF_SQL}
UNION ALL
SELECT Task_ID, 'Actual_End' AS field, Actual_End AS value FROM tasks WHERE Actual_End > {TASK_AS_OF_SQL}
"""


# ---------------------------------------------------------------- measures

def project_measures(spark: SparkSession, base: str) -> DataFrame:
    """Contract value, mean completion and count per customer type."""
    return B.project_measures(_t(spark, base, "projects"))


PROJECT_MEASURES_SQL = """
SELECT Customer_Type, CAST(sum(CAST(Contract_Value_USD AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_value,
       avg(Complete_Percentage) AS mean_completion, count(*) AS projects
FROM projects GROUP BY 1
"""


def task_measures(spark: SparkSession, base: str) -> DataFrame:
    """Task counts per project."""
    return B.task_measures(_t(spark, base, "tasks"))


TASK_MEASURES_SQL = """
SELECT Parent_Project_ID, count(*) AS tasks, count(*) FILTER (WHERE Complete_Percentage = 100) AS completed,
       count(*) FILTER (WHERE Complete_Percentage > 0 AND Complete_Percentage < 100) AS in_progress
FROM tasks GROUP BY 1
"""


def maintenance_measures(spark: SparkSession, base: str) -> DataFrame:
    """Maintenance cost and downtime per machine."""
    return B.maintenance_measures(_t(spark, base, "maintenance_log"))


MAINTENANCE_MEASURES_SQL = """
SELECT machine_id, CAST(sum(CAST(cost_usd AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_cost,
       sum(downtime_hours) AS downtime_hours, count(*) AS records
FROM maintenance_log GROUP BY 1
"""


def machine_reliability(spark: SparkSession, base: str) -> DataFrame:
    """Failures, mean time between failures and mean time to repair per machine."""
    return B.machine_reliability(_t(spark, base, "maintenance_log"), _t(spark, base, "machines"))


MACHINE_RELIABILITY_SQL = """
SELECT m.machine_id, coalesce(f.failures, 0) AS failures, f.first_failure, f.last_failure,
       CASE WHEN f.failures >= 2 THEN CAST(date_diff('day', f.first_failure, f.last_failure) AS DOUBLE)
            / (f.failures - 1) END AS mtbf_days,
       f.mttr_hours, coalesce(f.open_repairs, 0) AS open_repairs
FROM machines m LEFT JOIN (
  SELECT machine_id, count(*) FILTER (WHERE maintenance_type = 'Corrective') AS failures,
         min(reported_date) FILTER (WHERE maintenance_type = 'Corrective') AS first_failure,
         max(reported_date) FILTER (WHERE maintenance_type = 'Corrective') AS last_failure,
         avg(downtime_hours) FILTER (WHERE maintenance_type = 'Corrective') AS mttr_hours,
         count(*) FILTER (WHERE completed_date IS NULL) AS open_repairs
  FROM maintenance_log GROUP BY 1) f ON f.machine_id = m.machine_id
"""


def resource_counts(spark: SparkSession, base: str) -> DataFrame:
    """Machines, jobs and employees per production line, without fan-out."""
    return B.resource_counts(_t(spark, base, "machines"), _t(spark, base, "machine_jobs"),
                             _t(spark, base, "employees"))


RESOURCE_COUNTS_SQL = """
WITH lines AS (SELECT production_line_id FROM machines WHERE production_line_id IS NOT NULL
               UNION SELECT production_line_id FROM employees WHERE production_line_id IS NOT NULL)
SELECT l.production_line_id,
       (SELECT count(*) FROM machines m WHERE m.production_line_id = l.production_line_id) AS machines,
       (SELECT count(*) FROM machine_jobs j JOIN machines m ON m.machine_id = j.machine_id
         WHERE m.production_line_id = l.production_line_id) AS jobs,
       (SELECT count(*) FROM employees e WHERE e.production_line_id = l.production_line_id) AS employees
FROM lines l
"""


def selected_employee_name(spark: SparkSession, base: str) -> DataFrame:
    """Per department, the name when the selection holds a single value."""
    return B.selected_employee_name(_t(spark, base, "employees"))


SELECTED_EMPLOYEE_NAME_SQL = """
SELECT department,
       CASE WHEN count(DISTINCT first_name) = 1 THEN min(first_name) ELSE '' END AS first_name,
       CASE WHEN count(DISTINCT last_name) = 1 THEN min(last_name) ELSE '' END AS last_name
FROM employees GROUP BY 1
"""


def slice_measures(spark: SparkSession, base: str) -> DataFrame:
    """Work and upkeep per machine type: machines that are not down, projects
    that are not finished and active staff."""
    names = ["projects", "machines", "employees", "tasks", "machine_jobs", "maintenance_log"]
    return B.slice_measures(
        _tables(spark, base, names), ["machines", "jobs", "open_jobs", "tasks", "maintenance_cost", "downtime_hours"],
        "machines", "machine_type",
        {"machines": F.col("status") != "Down", "projects": F.col("Actual_End").isNull(),
         "employees": F.col("employment_status") == "Active"})


SLICE_MEASURES_SQL = """
WITH d AS (SELECT DISTINCT machine_id, machine_type FROM machines WHERE status <> 'Down' AND machine_id IS NOT NULL),
p AS (SELECT Project_ID FROM projects WHERE Actual_End IS NULL AND Project_ID IS NOT NULL),
e AS (SELECT email FROM employees WHERE employment_status = 'Active' AND email IS NOT NULL),
m AS (SELECT machine_type, count(*) AS machines FROM d GROUP BY 1),
j AS (SELECT machine_type, count(*) AS jobs, count(*) FILTER (WHERE status IN ('Queued', 'Running')) AS open_jobs
      FROM machine_jobs JOIN d USING (machine_id)
      WHERE project_id IN (FROM p) AND assigned_operator IN (FROM e) GROUP BY 1),
t AS (SELECT machine_type, count(*) AS tasks FROM tasks JOIN d ON d.machine_id = tasks.Machine_ID
      WHERE Parent_Project_ID IN (FROM p) AND Resource_Login IN (FROM e) GROUP BY 1),
h AS (SELECT machine_type, CAST(sum(CAST(cost_usd AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS cost,
             sum(downtime_hours) AS downtime
      FROM maintenance_log JOIN d USING (machine_id) WHERE technician_email IN (FROM e) GROUP BY 1)
SELECT m.machine_type, m.machines, coalesce(j.jobs, 0) AS jobs, coalesce(j.open_jobs, 0) AS open_jobs,
       coalesce(t.tasks, 0) AS tasks, h.cost AS maintenance_cost, h.downtime AS downtime_hours
FROM m LEFT JOIN j ON j.machine_type IS NOT DISTINCT FROM m.machine_type
LEFT JOIN t ON t.machine_type IS NOT DISTINCT FROM m.machine_type
LEFT JOIN h ON h.machine_type IS NOT DISTINCT FROM m.machine_type
"""


# ---------------------------------------------------------------- data quality

def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Key values held by more than one row."""
    names = ["employees", "projects", "tasks", "machine_jobs", "maintenance_log", "employee_skills"]
    return Q.duplicate_keys(_tables(spark, base, names))


DUPLICATE_KEYS_SQL = """
SELECT 'employees' AS table_name, 'employee_id' AS key_name, employee_id AS key_value, count(*) AS rows
  FROM employees WHERE employee_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'employees', 'email', email, count(*) FROM employees WHERE email IS NOT NULL GROUP BY 3
  HAVING count(*) > 1
UNION ALL SELECT 'projects', 'Project_ID', Project_ID, count(*) FROM projects WHERE Project_ID IS NOT NULL
  GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'tasks', 'Task_ID', Task_ID, count(*) FROM tasks WHERE Task_ID IS NOT NULL GROUP BY 3
  HAVING count(*) > 1
UNION ALL SELECT 'machine_jobs', 'job_id', job_id, count(*) FROM machine_jobs WHERE job_id IS NOT NULL GROUP BY 3
  HAVING count(*) > 1
UNION ALL SELECT 'maintenance_log', 'maintenance_id', maintenance_id, count(*) FROM maintenance_log
  WHERE maintenance_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'employee_skills', 'employee_id,skill_category,skill_name',
  employee_id || '|' || skill_category || '|' || skill_name, count(*) FROM employee_skills
  WHERE employee_id IS NOT NULL AND skill_category IS NOT NULL AND skill_name IS NOT NULL
  GROUP BY employee_id, skill_category, skill_name HAVING count(*) > 1
"""


def orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    """Foreign-key values with no parent row."""
    names = ["tasks", "projects", "employees", "employee_skills", "machine_jobs", "maintenance_log", "machines",
             "telemetry", "sensor_catalog"]
    return Q.orphan_keys(_tables(spark, base, names))


def _orphan_sql(child, ccol, parent, pcol, null_orphan):
    where = "" if null_orphan else f"WHERE c.{ccol} IS NOT NULL"
    return (f"SELECT '{child}.{ccol}' AS check_name, c.{ccol} AS value, count(*) AS rows FROM {child} c "
            f"{where} GROUP BY 2 HAVING c.{ccol} IS NULL OR c.{ccol} NOT IN "
            f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)")


ORPHAN_KEYS_SQL = " UNION ALL ".join(_orphan_sql(*fk) for fk in Q.FOREIGN_KEYS)


def column_violations(spark: SparkSession, base: str) -> DataFrame:
    """Null required columns, over-long text and uncastable values."""
    names = ["machines", "employees", "employee_skills", "projects", "tasks", "machine_jobs", "maintenance_log"]
    return Q.column_violations(_tables(spark, base, names))


def skill_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Tasks whose assignee lacks the required skill category."""
    return Q.skill_mismatches(_t(spark, base, "tasks"), _t(spark, base, "employees"),
                              _t(spark, base, "employee_skills"))


SKILL_MISMATCHES_SQL = """
SELECT t.Task_ID, t.Resource_Login, e.employee_id, t.Skill_Requirement
FROM tasks t JOIN employees e ON e.email = t.Resource_Login
WHERE t.Skill_Requirement IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM employee_skills s WHERE s.employee_id = e.employee_id AND s.skill_category = t.Skill_Requirement)
"""


def double_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Neighbouring tasks of one worker that overlap."""
    return Q.double_bookings(_t(spark, base, "tasks"))


_BOOKINGS_SQL = (f"(SELECT * FROM {EFFECTIVE_SQL} WHERE Resource_Login IS NOT NULL AND calc_start IS NOT NULL "
                 "AND Standard_Duration > 0)")

DOUBLE_BOOKINGS_SQL = f"""
SELECT Resource_Login, task_id, next_task_id, overlap_days FROM (
  SELECT Resource_Login, Task_ID AS task_id, calc_end,
         lead(Task_ID) OVER w AS next_task_id, lead(calc_start) OVER w AS next_start,
         CAST(calc_end - lead(calc_start) OVER w AS INTEGER) AS overlap_days
  FROM {_BOOKINGS_SQL} b
  WINDOW w AS (PARTITION BY Resource_Login ORDER BY calc_start, calc_end, Task_ID))
WHERE next_task_id IS NOT NULL AND calc_end > next_start
"""


def overlapping_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Every overlapping pair of one worker's tasks."""
    return Q.overlapping_bookings(_t(spark, base, "tasks"))


OVERLAPPING_BOOKINGS_SQL = f"""
SELECT a.Resource_Login, a.Task_ID AS task_a, b.Task_ID AS task_b,
       CAST(least(a.calc_end, b.calc_end) - greatest(a.calc_start, b.calc_start) AS INTEGER) AS overlap_days
FROM {_BOOKINGS_SQL} a JOIN {_BOOKINGS_SQL} b ON a.Resource_Login = b.Resource_Login AND a.Task_ID < b.Task_ID
WHERE a.calc_start < b.calc_end AND b.calc_start < a.calc_end
"""

AUDITED_TABLES = ["telemetry", "stream_messages", "clock_events", "anomaly_log", "sensor_catalog", "machines",
                  "employees", "employee_skills", "projects", "tasks", "machine_jobs", "maintenance_log"]


def row_count_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row count per loaded table."""
    return Q.row_count_audit(_tables(spark, base, AUDITED_TABLES))


ROW_COUNT_AUDIT_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
                                         for t in AUDITED_TABLES)


def sensor_catalog_bands(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows with inconsistent nested bands."""
    return Q.sensor_catalog_bands(_t(spark, base, "sensor_catalog"))


def _bands_sql() -> str:
    order = Q.BAND_ORDER
    nulls = " OR ".join(f"{c} IS NULL" for c in order)
    cases = " ".join(f"WHEN {lo} > {hi} THEN '{lo} > {hi}'" for lo, hi in zip(order, order[1:]))
    return (f"SELECT sensor_id, machine_id, sensor_name, problem FROM (SELECT *, CASE WHEN {nulls} THEN 'null bound' "
            f"{cases} END AS problem FROM sensor_catalog) WHERE problem IS NOT NULL")


SENSOR_CATALOG_BANDS_SQL = _bands_sql()


# ---------------------------------------------------------------- schedules

def earliest_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Earliest start and end of every task along its predecessor chain."""
    return S.earliest_schedule(spark, _t(spark, base, "tasks"), _t(spark, base, "projects"))


EARLIEST_SCHEDULE_SQL = """
WITH RECURSIVE edges AS (
  SELECT t.Task_ID, t.FS_Task_ID AS pred FROM tasks t WHERE t.FS_Task_ID IN (SELECT Task_ID FROM tasks)),
walk AS (
  SELECT t.Task_ID, t.Parent_Project_ID AS root_project,
         CAST(coalesce(p.Modified_Planned_Start, p.Initial_Planned_Start) AS DATE) AS early_start,
         coalesce(t.Standard_Duration, 0) AS dur, 0 AS depth
  FROM tasks t LEFT JOIN projects p ON p.Project_ID = t.Parent_Project_ID
  WHERE t.Task_ID NOT IN (SELECT Task_ID FROM edges)
  UNION ALL
  SELECT t.Task_ID, w.root_project, CAST(w.early_start + to_days(CAST(w.dur AS INTEGER)) AS DATE),
         coalesce(t.Standard_Duration, 0), w.depth + 1
  FROM walk w JOIN edges e ON e.pred = w.Task_ID JOIN tasks t ON t.Task_ID = e.Task_ID)
SELECT t.Task_ID, t.Parent_Project_ID, w.early_start,
       CAST(w.early_start + to_days(CAST(w.dur AS INTEGER)) AS DATE) AS early_end, w.depth
FROM tasks t LEFT JOIN walk w ON w.Task_ID = t.Task_ID
"""


def propagate_slip(spark: SparkSession, base: str) -> DataFrame:
    """Delays cascaded through the chains, with each task's slip in days."""
    return S.propagate_slip(spark, _t(spark, base, "tasks"))


PROPAGATE_SLIP_SQL = """
WITH RECURSIVE info AS (
  SELECT Task_ID, FS_Task_ID, coalesce(Actual_Start, Modified_Planned_Start, Initial_Planned_Start) AS nb,
         coalesce(Standard_Duration, 0) AS dur, Actual_End AS ae,
         coalesce(Modified_Planned_Start, Initial_Planned_Start) AS plan FROM tasks),
edges AS (SELECT Task_ID, FS_Task_ID AS pred FROM info WHERE FS_Task_ID IN (SELECT Task_ID FROM tasks)),
walk AS (
  SELECT i.Task_ID, i.nb AS new_start, coalesce(i.ae, CAST(i.nb + to_days(CAST(i.dur AS INTEGER)) AS DATE)) AS new_end
  FROM info i WHERE i.Task_ID NOT IN (SELECT Task_ID FROM edges)
  UNION ALL
  SELECT i.Task_ID, greatest(i.nb, w.new_end),
         coalesce(i.ae, CAST(greatest(i.nb, w.new_end) + to_days(CAST(i.dur AS INTEGER)) AS DATE))
  FROM walk w JOIN edges e ON e.pred = w.Task_ID JOIN info i ON i.Task_ID = e.Task_ID)
SELECT i.Task_ID, w.new_start, w.new_end, CAST(w.new_start - i.plan AS INTEGER) AS slip_days
FROM info i LEFT JOIN walk w ON w.Task_ID = i.Task_ID
"""


def task_progress(spark: SparkSession, base: str) -> DataFrame:
    """Percent complete and actual dates recomputed as of the task table's
    as-of date, written as a new task-table snapshot."""
    tasks = _t(spark, base, "tasks")
    updated = S.task_progress(tasks, P.latest_modification(tasks))
    written = write_snapshot(spark, updated, new_run_dir(spark, "tasks"))
    return written.select("Task_ID", F.col("Complete_Percentage").alias("pct"),
                          F.col("Actual_Start").alias("actual_start"), F.col("Actual_End").alias("actual_end"))


TASK_PROGRESS_SQL = f"""
SELECT Task_ID,
       CAST(CASE WHEN calc_end <= d THEN 100
                 WHEN calc_start <= d THEN least(greatest(
                      floor(CAST(d - calc_start AS DOUBLE) / CAST(nullif(Standard_Duration, 0) AS DOUBLE) * 100.0),
                      5), 95)
                 ELSE 0 END AS INTEGER) AS pct,
       CASE WHEN calc_start <= d THEN calc_start END AS actual_start,
       CASE WHEN calc_end <= d THEN calc_end END AS actual_end
FROM (SELECT *, {TASK_AS_OF_SQL} AS d FROM {EFFECTIVE_SQL})
"""


def driving_predecessor(spark: SparkSession, base: str) -> DataFrame:
    """The predecessor whose end drives each task's start."""
    return S.driving_predecessor(_t(spark, base, "tasks"))


DRIVING_PREDECESSOR_SQL = f"""
SELECT t.Task_ID, p.Task_ID AS driver, p.calc_end AS driver_end
FROM tasks t JOIN {EFFECTIVE_SQL} p ON p.Task_ID = t.FS_Task_ID
"""


def project_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Start, span, done share and finish per project."""
    return S.project_rollup(_t(spark, base, "tasks"))


PROJECT_ROLLUP_SQL = f"""
SELECT Parent_Project_ID, min(calc_start) AS start, CAST(max(calc_end) - min(calc_start) AS INTEGER) AS span_days,
       count(*) AS tasks, count(*) FILTER (WHERE Complete_Percentage = 100) AS done,
       CAST(floor(count(*) FILTER (WHERE Complete_Percentage = 100) * 100 / count(*)) AS INTEGER) AS pct,
       CASE WHEN count(*) FILTER (WHERE Complete_Percentage = 100) = count(*) THEN max(Actual_End) END AS actual_end
FROM {EFFECTIVE_SQL} GROUP BY 1
"""


def resource_utilisation(spark: SparkSession, base: str) -> DataFrame:
    """Booked days and task count per worker and skill."""
    return S.resource_utilisation(_t(spark, base, "tasks"))


RESOURCE_UTILISATION_SQL = """
SELECT Resource_Login, Skill_Requirement, CAST(sum(coalesce(Standard_Duration, 0)) AS BIGINT) AS booked_days,
       count(*) AS tasks
FROM tasks WHERE Resource_Login IS NOT NULL GROUP BY 1, 2
"""


def expand_task_templates(spark: SparkSession, base: str) -> DataFrame:
    """One planned task per project and step of the usual build."""
    return S.expand_task_templates(_t(spark, base, "projects"), S.task_template(_t(spark, base, "tasks")))


# ---------------------------------------------------------------- planner lookups

def machine_certifications(spark: SparkSession, base: str) -> DataFrame:
    """Machine certificates from the personnel files with their holders."""
    certificates = _t(spark, base, "staff_records").select("employee_id", F.inline("certificates"))
    return C.machine_certifications(certificates, _t(spark, base, "employees"))


def parts_availability(spark: SparkSession, base: str) -> DataFrame:
    """Stock and open purchase orders of the parts that unfinished projects need."""
    parts = _t(spark, base, "part_records")
    stock = parts.where("quantity_on_hand IS NOT NULL").drop("orders", "used_in")
    open_products = _t(spark, base, "projects").where("Actual_End IS NULL").select(F.col("Simulator_ID").alias("simulator_id"))
    wanted = parts.select("part_number", F.inline("used_in")).join(open_products, "simulator_id", "left_semi")
    return C.parts_availability(stock, parts.select("part_number", F.inline("orders")), wanted)


def scheduling_constraints(spark: SparkSession, base: str) -> DataFrame:
    """The agreement rules and contractor contracts in the personnel files."""
    staff = _t(spark, base, "staff_records")
    return C.scheduling_constraints(
        staff.select(F.inline("provisions")).distinct(), staff.select("employee_id", F.inline("contracts")))


# ---------------------------------------------------------------- entity graph

GRAPH_TABLES = ["employees", "machines", "projects", "tasks", "machine_jobs", "maintenance_log"]


def entity_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Typed vertices of the plant entity graph."""
    return G.entity_vertices(_tables(spark, base, GRAPH_TABLES))


def entity_edges(spark: SparkSession, base: str) -> DataFrame:
    """Typed edges of the plant entity graph."""
    return G.entity_edges(_tables(spark, base, GRAPH_TABLES))


ENTITY_EDGES_SQL = " UNION ALL ".join(
    f"SELECT '{etype}' AS edge_type, {src} AS src_id, {dst} AS dst_id FROM {table} WHERE {dst} IS NOT NULL"
    for etype, table, src, dst in G.EDGES)


def entity_timeseries(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry and alerts bound to machines, punches to employees."""
    vertices = G.entity_vertices(_tables(spark, base, GRAPH_TABLES))
    return G.entity_timeseries(vertices, _t(spark, base, "telemetry"), _t(spark, base, "anomaly_log"),
                               _t(spark, base, "clock_events"))


ENTITY_TIMESERIES_SQL = """
WITH s AS (
  SELECT 'machine' AS vertex_type, machine_id AS vertex_id, 'telemetry' AS series, count(*) AS points,
         min("timestamp") AS first_ts, max("timestamp") AS last_ts FROM telemetry GROUP BY 2
  UNION ALL SELECT 'machine', machine_id, 'alerts', count(*), min("timestamp"), max("timestamp")
    FROM anomaly_log GROUP BY 2
  UNION ALL SELECT 'employee', employee_id, 'clock_events', count(*), min("timestamp"), max("timestamp")
    FROM clock_events GROUP BY 2)
SELECT * FROM s WHERE (vertex_type = 'machine' AND vertex_id IN (SELECT machine_id FROM machines))
   OR (vertex_type = 'employee' AND vertex_id IN (SELECT employee_id FROM employees))
"""


# ---------------------------------------------------------------- capacity impact

def _log_as_of(spark: SparkSession, base: str):
    log = _t(spark, base, "anomaly_log")
    return log, latest_timestamp(log)


def jobs_at_risk(spark: SparkSession, base: str) -> DataFrame:
    """Open jobs on machines with a strong alert in the last day, per project."""
    log, as_of = _log_as_of(spark, base)
    return C.jobs_at_risk(log, _t(spark, base, "machine_jobs"), _t(spark, base, "projects"), as_of)


_ALERTING_SQL = (f"(SELECT DISTINCT machine_id FROM anomaly_log WHERE \"timestamp\" > {LOG_AS_OF_SQL} - INTERVAL 24 HOUR "
                 f"AND \"timestamp\" <= {LOG_AS_OF_SQL} AND anomaly_confidence_pct >= 70)")
_RISK_JOBS_SQL = (f"(SELECT * FROM machine_jobs WHERE status IN ('Queued', 'Running') "
                  f"AND machine_id IN (SELECT machine_id FROM {_ALERTING_SQL}))")

JOBS_AT_RISK_SQL = f"""
SELECT j.project_id, j.jobs, j.machines, p.Contract_Value_USD AS contract_value
FROM (SELECT project_id, count(*) AS jobs, count(DISTINCT machine_id) AS machines FROM {_RISK_JOBS_SQL} GROUP BY 1) j
LEFT JOIN projects p ON p.Project_ID = j.project_id
"""


def penalty_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Late-delivery penalty per project from its projected finish."""
    return C.penalty_exposure(_t(spark, base, "projects"), _t(spark, base, "tasks"))


PENALTY_EXPOSURE_SQL = f"""
SELECT p.Project_ID, e.projected_end, CAST(greatest(e.projected_end - p.Hard_Deadline, 0) AS INTEGER) AS days_late,
       greatest(CASE WHEN p.Penalty_Cap_USD IS NOT NULL
                     THEN least(greatest(e.projected_end - p.Hard_Deadline, 0) * coalesce(p.Penalty_Per_Day_USD, 0.0),
                                p.Penalty_Cap_USD)
                     ELSE greatest(e.projected_end - p.Hard_Deadline, 0) * coalesce(p.Penalty_Per_Day_USD, 0.0) END,
                0.0) AS exposure
FROM projects p JOIN (SELECT Parent_Project_ID, max(calc_end) AS projected_end FROM {EFFECTIVE_SQL} GROUP BY 1) e
  ON e.Parent_Project_ID = p.Project_ID
WHERE p.Hard_Deadline IS NOT NULL
"""


def alternate_machines(spark: SparkSession, base: str) -> DataFrame:
    """Other machines that could take each at-risk job."""
    log, as_of = _log_as_of(spark, base)
    return C.alternate_machines(log, _t(spark, base, "machine_jobs"), _t(spark, base, "machines"), as_of)


ALTERNATE_MACHINES_SQL = f"""
SELECT j.job_id, j.machine_id, c.machine_id AS candidate_id, c.tolerance_mm AS candidate_tolerance_mm
FROM {_RISK_JOBS_SQL} j JOIN machines m ON m.machine_id = j.machine_id
JOIN machines c ON c.machine_type = m.machine_type AND c.machine_id <> j.machine_id
WHERE c.status <> 'Down' AND c.machine_id NOT IN (SELECT machine_id FROM {_ALERTING_SQL})
  AND (j.tolerance_mm IS NULL OR c.tolerance_mm <= j.tolerance_mm)
"""


def maintenance_context(spark: SparkSession, base: str) -> DataFrame:
    """Each alert with the machine's last earlier corrective repair."""
    return C.maintenance_context(_t(spark, base, "anomaly_log"), _t(spark, base, "maintenance_log"),
                                 _t(spark, base, "machines"))


MAINTENANCE_CONTEXT_SQL = """
WITH a AS (SELECT DISTINCT "timestamp", machine_id, anomaly_type FROM anomaly_log),
r AS (
  SELECT a."timestamp", a.machine_id, a.anomaly_type, m.maintenance_id, m.completed_date, m.root_cause,
         m.parts_replaced,
         row_number() OVER (PARTITION BY a."timestamp", a.machine_id, a.anomaly_type
                            ORDER BY m.completed_date DESC, m.maintenance_id DESC) AS rn
  FROM a LEFT JOIN maintenance_log m ON m.machine_id = a.machine_id AND m.maintenance_type = 'Corrective'
    AND m.completed_date < CAST(timezone('UTC', a."timestamp") AS DATE))
SELECT r."timestamp", r.machine_id, r.anomaly_type, r.maintenance_id, r.completed_date, r.root_cause,
       r.parts_replaced, mc.next_pm_date
FROM r LEFT JOIN machines mc ON mc.machine_id = r.machine_id WHERE r.rn = 1
"""


def capacity_impact_report(spark: SparkSession, base: str) -> DataFrame:
    """At-risk projects with penalty exposure and alternates for their jobs."""
    log, as_of = _log_as_of(spark, base)
    jobs, projects, tasks = _t(spark, base, "machine_jobs"), _t(spark, base, "projects"), _t(spark, base, "tasks")
    risk = C.jobs_at_risk(log, jobs, projects, as_of)
    exposure = C.penalty_exposure(projects, tasks)
    alternates = C.alternate_machines(log, jobs, _t(spark, base, "machines"), as_of)
    return C.capacity_impact_report(risk, exposure, alternates, jobs)


CAPACITY_IMPACT_REPORT_SQL = f"""
SELECT r.project_id, r.jobs, r.contract_value, e.days_late, e.exposure, coalesce(a.alternates, 0) AS alternates
FROM ({JOBS_AT_RISK_SQL}) r
LEFT JOIN ({PENALTY_EXPOSURE_SQL}) e ON e.Project_ID = r.project_id
LEFT JOIN (SELECT j.project_id, count(*) AS alternates
           FROM (SELECT DISTINCT job_id, candidate_id FROM ({ALTERNATE_MACHINES_SQL})) x
           JOIN machine_jobs j ON j.job_id = x.job_id GROUP BY 1) a ON a.project_id = r.project_id
"""


def reassignment_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Free staff with the skill and machine certificate for each open task
    that needs a worker, by seniority."""
    tasks = _t(spark, base, "tasks")
    return C.reassignment_candidates(tasks, _t(spark, base, "employees"), _t(spark, base, "employee_skills"),
                                     _t(spark, base, "staff_records"), P.latest_modification(tasks))
