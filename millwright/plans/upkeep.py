"""Upkeep and staffing jobs over a folder of plant tables: the lasting alert
log, response to faults, service days, missing parts, supplier orders, staffing
gaps and hours worked.

Alert-based jobs take the latest alert as the time of asking, task-based ones
the latest change of a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright import schemas
from millwright.operators import staffing as W
from millwright.operators import upkeep as U
from millwright.operators.planning import latest_modification
from millwright.operators.zscore import history_alerts
from millwright.plans.master import EFFECTIVE_SQL, LOG_AS_OF_SQL, TASK_AS_OF_SQL
from millwright.plans.streams import BECOMES_CRITICAL_SQL, TRIGGERED_SCORING_SQL
from millwright.session import lasting_dir, latest_timestamp, new_run_dir
from millwright.sources.alert_log import AlertLog
from millwright.sources.orders import load_orders
from millwright.sources.tables import read_table
from millwright.streaming.critical import becomes_critical


def alert_log_build(spark: SparkSession, base: str) -> DataFrame:
    """The alert log, continued by the statistical detector's alerts for every
    five minutes of the telemetry history. Alerts that other jobs add to the
    same lasting log are not part of the result."""
    log = AlertLog(spark, lasting_dir(spark, "alert_log", base))
    log.take_over(read_table(spark, base, "anomaly_log"), "stored")
    log.add(history_alerts(read_table(spark, base, "telemetry"), read_table(spark, base, "sensor_catalog")), "history")
    return log.rows("stored", "history")


_MOMENTS_SQL = """
SELECT DISTINCT machine_id, make_timestamptz(CAST(ceil(epoch_us("timestamp") / 3e8) AS BIGINT) * 300000000) AS "timestamp"
FROM telemetry WHERE machine_id IS NOT NULL AND "timestamp" IS NOT NULL
"""

ALERT_LOG_BUILD_SQL = f"""
SELECT {', '.join(f'"{c}"' for c in schemas.ALERT_COLUMNS)} FROM anomaly_log
UNION ALL SELECT {', '.join(f'"{c}"' for c in schemas.ALERT_COLUMNS)}
FROM ({TRIGGERED_SCORING_SQL.replace(BECOMES_CRITICAL_SQL, _MOMENTS_SQL)})
"""


def alert_response_time(spark: SparkSession, base: str) -> DataFrame:
    """How long after the start of a fault episode the machine's next alert came."""
    return U.alert_response_time(becomes_critical(read_table(spark, base, "telemetry")), read_table(spark, base, "anomaly_log"))


ALERT_RESPONSE_TIME_SQL = f"""
WITH e AS (
  SELECT b.machine_id, b."timestamp", min(a."timestamp") AS answer
  FROM ({BECOMES_CRITICAL_SQL}) b LEFT JOIN anomaly_log a ON a.machine_id = b.machine_id AND a."timestamp" >= b."timestamp"
  GROUP BY 1, 2)
SELECT machine_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS episodes, count(answer) AS answered,
       avg((epoch_us(answer) - epoch_us("timestamp")) / 6e7) AS mean_minutes,
       max((epoch_us(answer) - epoch_us("timestamp")) / 6e7) AS max_minutes
FROM e GROUP BY 1, 2
"""


def repair_after_alert(spark: SparkSession, base: str) -> DataFrame:
    """The share of alerts that a corrective repair followed within a week."""
    repairs = read_table(spark, base, "maintenance_log").unionByName(read_table(spark, base, "recent_repairs"))
    return U.repair_after_alert(read_table(spark, base, "anomaly_log"), repairs)


REPAIR_AFTER_ALERT_SQL = """
WITH a AS (SELECT *, row_number() OVER () AS n, CAST(timezone('UTC', "timestamp") AS DATE) AS day
           FROM (SELECT DISTINCT * FROM anomaly_log)),
r AS (SELECT machine_id, maintenance_id, reported_date, root_cause FROM maintenance_log WHERE maintenance_type = 'Corrective'
      UNION ALL
      SELECT machine_id, maintenance_id, reported_date, root_cause FROM recent_repairs WHERE maintenance_type = 'Corrective'),
f AS (SELECT a.n, a.anomaly_type, r.reported_date IS NOT NULL AS repaired, r.root_cause,
             row_number() OVER (PARTITION BY a.n ORDER BY r.reported_date, r.maintenance_id NULLS LAST, r.root_cause NULLS FIRST) AS k
      FROM a LEFT JOIN r ON r.machine_id = a.machine_id AND r.reported_date BETWEEN a.day AND a.day + 7)
SELECT anomaly_type, repaired, root_cause, count(*) AS alerts,
       count(*) / sum(count(*)) OVER (PARTITION BY anomaly_type) AS share
FROM f WHERE k = 1 GROUP BY 1, 2, 3
"""


def maintenance_schedule(spark: SparkSession, base: str) -> DataFrame:
    """The least booked day for each machine's next service."""
    log = read_table(spark, base, "anomaly_log")
    return U.maintenance_schedule(read_table(spark, base, "machines"), log, read_table(spark, base, "tasks"), latest_timestamp(log))


MAINTENANCE_SCHEDULE_SQL = f"""
WITH now AS (SELECT {LOG_AS_OF_SQL} AS t, CAST(timezone('UTC', {LOG_AS_OF_SQL}) AS DATE) AS today),
f AS (SELECT machine_id, min(CAST(timezone('UTC', "timestamp" + to_hours(estimated_rul_hours)) AS DATE)) AS failure
      FROM anomaly_log, now WHERE "timestamp" > t - INTERVAL 24 HOUR AND "timestamp" <= t AND anomaly_confidence_pct >= 70
      GROUP BY 1),
m AS (SELECT machine_id, min(next_pm_date) AS pm FROM machines WHERE machine_id IS NOT NULL GROUP BY 1),
d AS (SELECT machine_id, greatest(least(pm, failure), today) AS due_date, coalesce(failure < pm, pm IS NULL) AS from_alert
      FROM m LEFT JOIN f USING (machine_id), now WHERE pm IS NOT NULL OR failure IS NOT NULL),
days AS (SELECT d.*, CAST(unnest(generate_series(today, due_date, INTERVAL 1 DAY)) AS DATE) AS day FROM d, now),
b AS (SELECT days.machine_id, due_date, from_alert, day, count(t.calc_start) AS booked_tasks
      FROM days LEFT JOIN {EFFECTIVE_SQL} t ON t.Machine_ID = days.machine_id AND coalesce(t.Complete_Percentage, 0) < 100
       AND t.calc_start <= day AND day < t.calc_end GROUP BY 1, 2, 3, 4)
SELECT machine_id, due_date, day AS service_date, booked_tasks, from_alert FROM b
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY booked_tasks, day) = 1
"""


def material_shortages(spark: SparkSession, base: str) -> DataFrame:
    """Which unfinished projects run short of which parts."""
    return U.material_shortages(read_table(spark, base, "projects"), read_table(spark, base, "part_records"))


MATERIAL_SHORTAGES_SQL = """
WITH o AS (SELECT part_number, unnest(orders, recursive := true) FROM part_records),
u AS (SELECT part_number, unnest(used_in, recursive := true) FROM part_records),
stock AS (SELECT part_number, sum(greatest(coalesce(quantity_available, 0), 0)) AS n FROM part_records GROUP BY 1),
coming AS (SELECT part_number, sum(greatest(coalesce(quantity_ordered, 0), 0)) AS n FROM o WHERE actual_delivery IS NULL GROUP BY 1),
got AS (SELECT part_number, destination_simulator AS sim, sum(greatest(coalesce(quantity_ordered, 0), 0)) AS n
        FROM o WHERE actual_delivery IS NOT NULL GROUP BY 1, 2),
req AS (SELECT part_number, simulator_id AS sim, sum(greatest(coalesce(quantity_required, 0), 0)) AS n FROM u GROUP BY 1, 2),
w AS (SELECT p.Project_ID, part_number, req.n - coalesce(got.n, 0) AS needed, stock.n + coalesce(coming.n, 0) AS supply,
             coalesce(p.Modified_Planned_Start, p.Initial_Planned_Start) AS start
      FROM projects p JOIN req ON req.sim = p.Simulator_ID LEFT JOIN got USING (part_number, sim)
      JOIN stock USING (part_number) LEFT JOIN coming USING (part_number)
      WHERE p.Actual_End IS NULL AND req.n > coalesce(got.n, 0)),
s AS (SELECT *, coalesce(sum(needed) OVER (PARTITION BY part_number ORDER BY start NULLS LAST, Project_ID
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS taken FROM w)
SELECT Project_ID, part_number, CAST(needed AS BIGINT) AS needed,
       CAST(least(needed, greatest(supply - taken, 0)) AS BIGINT) AS covered,
       CAST(needed - least(needed, greatest(supply - taken, 0)) AS BIGINT) AS short FROM s
"""


def purchase_order_load(spark: SparkSession, base: str) -> DataFrame:
    """The newest valid record of every purchase order in the suppliers' files."""
    return load_orders(spark, read_table(spark, base, "order_files"), new_run_dir(spark, "purchase_orders"))


def staffing_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Open tasks that their assigned worker can't do."""
    tasks = read_table(spark, base, "tasks")
    return W.staffing_gaps(tasks, read_table(spark, base, "employees"), read_table(spark, base, "staff_records"),
                           latest_modification(tasks))


STAFFING_GAPS_SQL = f"""
WITH w AS (SELECT * FROM employees WHERE email IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY email ORDER BY employee_id) = 1),
s AS (SELECT DISTINCT ON (employee_id) * FROM staff_records WHERE employee_id IS NOT NULL),
t AS (SELECT Task_ID, Machine_ID, w.*, s.* EXCLUDE (employee_id), w.email IS NOT NULL AS known, {TASK_AS_OF_SQL} AS today,
             coalesce(CAST(generate_series(calc_start, calc_end - 1, INTERVAL 1 DAY) AS DATE[]), []) AS days
      FROM {EFFECTIVE_SQL} k LEFT JOIN w ON w.email = k.Resource_Login LEFT JOIN s ON s.employee_id = w.employee_id
      WHERE k.Complete_Percentage < 100),
g AS (SELECT Task_ID, employee_id, known,
        CASE WHEN known THEN employment_status IS DISTINCT FROM 'Active' END AS inactive,
        CASE WHEN known THEN len(list_filter(days, lambda d: len(list_filter(coalesce(time_off, []), lambda r:
          coalesce(r.status = 'Approved' AND r.start_date <= d AND (r.end_date IS NULL OR d <= r.end_date), false))) > 0)) END AS leave_days,
        CASE WHEN known THEN CASE WHEN employee_type = 'Contractor' THEN len(list_filter(days, lambda d:
          len(list_filter(coalesce(contracts, []), lambda r:
          coalesce(r.contract_start <= d AND (r.contract_end IS NULL OR d <= r.contract_end), false))) = 0)) ELSE 0 END END AS uncontracted_days,
        CASE WHEN known THEN Machine_ID IS NOT NULL AND len(list_filter(coalesce(certificates, []), lambda r:
          coalesce(r.machine_id = Machine_ID AND r.is_current = 'Yes'
                   AND (r.expiry_date IS NULL OR r.expiry_date >= today), false))) = 0 END AS uncertified
      FROM t)
SELECT Task_ID, employee_id, inactive, CAST(leave_days AS INTEGER) AS leave_days,
       CAST(uncontracted_days AS INTEGER) AS uncontracted_days, uncertified
FROM g WHERE NOT known OR inactive OR uncertified OR leave_days > 0 OR uncontracted_days > 0
"""


def task_labour_hours(spark: SparkSession, base: str) -> DataFrame:
    """Hours worked on each task next to its planned duration."""
    return W.task_labour_hours(read_table(spark, base, "clock_events"), read_table(spark, base, "tasks"))


TASK_LABOUR_HOURS_SQL = """
WITH s AS (SELECT DISTINCT employee_id AS e, task_id AS k, "timestamp" AS t FROM clock_events WHERE event_type = 'task_start' AND task_id <> ''),
c AS (SELECT DISTINCT employee_id AS e, task_id AS k, "timestamp" AS t FROM clock_events WHERE event_type = 'task_complete' AND task_id <> ''),
bs AS (SELECT DISTINCT employee_id AS e, "timestamp" AS t FROM clock_events WHERE event_type = 'break_start'),
be AS (SELECT DISTINCT employee_id AS e, "timestamp" AS t FROM clock_events WHERE event_type = 'break_end'),
w0 AS (SELECT s.e, s.k, s.t, min(c.t) AS z FROM s JOIN c ON c.e = s.e AND c.k = s.k AND c.t > s.t GROUP BY 1, 2, 3),
w AS (SELECT * FROM w0 WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.e = w0.e AND s.t > w0.t AND s.t < w0.z)),
b0 AS (SELECT bs.e, bs.t, min(be.t) AS z FROM bs JOIN be ON be.e = bs.e AND be.t > bs.t GROUP BY 1, 2),
b AS (SELECT * FROM b0 WHERE NOT EXISTS (SELECT 1 FROM bs WHERE bs.e = b0.e AND bs.t > b0.t AND bs.t < b0.z)),
n AS (SELECT w.e, w.k, w.t, epoch_us(w.z) - epoch_us(w.t) - coalesce(sum(epoch_us(b.z) - epoch_us(b.t)), 0) AS us
      FROM w LEFT JOIN b ON b.e = w.e AND b.t >= w.t AND b.z <= w.z GROUP BY 1, 2, 3, w.z),
p AS (SELECT DISTINCT ON (Task_ID) Task_ID, Parent_Project_ID, Standard_Duration FROM tasks)
SELECT n.k AS task_id, p.Parent_Project_ID, p.Standard_Duration, count(DISTINCT n.e) AS workers, sum(us) / 3.6e9 AS hours
FROM n LEFT JOIN p ON p.Task_ID = n.k GROUP BY 1, 2, 3
"""
