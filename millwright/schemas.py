"""Declared schemas of the plant tables.

Schemas are fixed at rest; every reader and stream source uses them instead
of inferring types. ``REQUIRED`` lists the columns that must never be null and
``MAX_LENGTH`` the text limits checked by the data-quality report.
"""

from __future__ import annotations

from pyspark.sql.types import BooleanType, DataType, DateType, DoubleType, IntegerType, LongType, StringType, \
    StructField, StructType, TimestampType

_TYPES: dict[str, DataType] = {
    "STRING": StringType(), "TIMESTAMP": TimestampType(), "DOUBLE": DoubleType(), "INT": IntegerType(),
    "BIGINT": LongType(), "BOOLEAN": BooleanType(), "DATE": DateType(),
}


def _struct(columns: str) -> StructType:
    """A StructType from ``"name TYPE, ..."`` with the flat types above;
    built without a Spark session so the module imports anywhere."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)

TELEMETRY = _struct(
    "timestamp TIMESTAMP, machine_id STRING, sensor_id STRING, sensor_category STRING, sensor_name STRING, "
    "value DOUBLE, unit STRING, alert_level STRING, is_anomaly BOOLEAN, ingested_at TIMESTAMP"
)

# The nine event columns a telemetry producer sends (the table adds ingested_at).
TELEMETRY_EVENT_COLUMNS = [
    "timestamp", "machine_id", "sensor_id", "sensor_category", "sensor_name",
    "value", "unit", "alert_level", "is_anomaly",
]

STREAM_MESSAGES = _struct(
    "message_id BIGINT, topic STRING, shard INT, seq BIGINT, enqueued_at TIMESTAMP, body STRING"
)

CLOCK_EVENTS = _struct(
    "timestamp TIMESTAMP, event_type STRING, employee_email STRING, employee_name STRING, employee_id STRING, "
    "department STRING, project_id STRING, task_id STRING, simulator_id STRING, details STRING"
)

CLOCK_EVENT_COLUMNS = [f.name for f in CLOCK_EVENTS.fields]

ANOMALY_LOG = _struct(
    "timestamp TIMESTAMP, machine_id STRING, anomaly_type STRING, anomaly_confidence_pct DOUBLE, "
    "estimated_rul_hours INT, top_deviating_sensors STRING, composite_score DOUBLE, description STRING, "
    "severity STRING"
)

ALERT_COLUMNS = [f.name for f in ANOMALY_LOG.fields]

SENSOR_CATALOG = _struct(
    "sensor_id STRING, machine_id STRING, sensor_category STRING, sensor_name STRING, unit STRING, "
    "normal_min DOUBLE, normal_max DOUBLE, warning_min DOUBLE, warning_max DOUBLE, critical_min DOUBLE, "
    "critical_max DOUBLE, failure_mode STRING"
)

MACHINES = _struct(
    "machine_id STRING, machine_type STRING, machine_name STRING, manufacturer STRING, model STRING, "
    "serial_number STRING, production_line_id STRING, location STRING, zone STRING, install_date DATE, "
    "last_service_date DATE, status STRING, next_pm_date DATE, tolerance_mm DOUBLE"
)

EMPLOYEES = _struct(
    "employee_id STRING, first_name STRING, last_name STRING, email STRING, teams_email STRING, role STRING, "
    "department STRING, employee_type STRING, hire_date DATE, shift_preference STRING, employment_status STRING, "
    "manager_email STRING, phone STRING, location STRING, badge_number STRING, union_member STRING, "
    "production_line_id STRING"
)

EMPLOYEE_SKILLS = _struct(
    "employee_id STRING, skill_category STRING, skill_name STRING, certification_level STRING, "
    "certification_date DATE, expiry_date DATE, certifying_body STRING, is_current STRING"
)

PROJECTS = _struct(
    "Project_ID STRING, Project_Name STRING, Simulator_ID STRING, Initial_Planned_Start DATE, "
    "Modified_Planned_Start DATE, Standard_Duration INT, Actual_End DATE, Resource_Login STRING, "
    "Complete_Percentage INT, Last_Modified_By STRING, Last_Modified_On DATE, Customer STRING, "
    "Customer_Type STRING, Contract_Reference STRING, Contract_Value_USD DOUBLE, Penalty_Per_Day_USD DOUBLE, "
    "Penalty_Cap_USD DOUBLE, Hard_Deadline DATE, Is_Critical_Path STRING"
)

TASKS = _struct(
    "Task_ID STRING, Task_Name STRING, Parent_Project_ID STRING, FS_Task_ID STRING, Task_Type STRING, "
    "Milestone INT, Skill_Requirement STRING, Initial_Planned_Start DATE, Modified_Planned_Start DATE, "
    "Actual_Start DATE, Standard_Duration INT, Actual_End DATE, Resource_Login STRING, Complete_Percentage INT, "
    "Last_Modified_By STRING, Last_Modified_On DATE, Machine_ID STRING"
)

MACHINE_JOBS = _struct(
    "job_id STRING, machine_id STRING, part_spec_id STRING, part_name STRING, project_id STRING, quantity INT, "
    "tolerance_mm DOUBLE, priority STRING, due_date DATE, status STRING, assigned_operator STRING"
)

MAINTENANCE_LOG = _struct(
    "maintenance_id STRING, machine_id STRING, maintenance_type STRING, system_affected STRING, "
    "description STRING, reported_date DATE, started_date DATE, completed_date DATE, downtime_hours DOUBLE, "
    "cost_usd DOUBLE, root_cause STRING, technician_email STRING, parts_replaced STRING"
)

SCHEMAS: dict[str, StructType] = {
    "telemetry": TELEMETRY,
    "stream_messages": STREAM_MESSAGES,
    "clock_events": CLOCK_EVENTS,
    "anomaly_log": ANOMALY_LOG,
    "sensor_catalog": SENSOR_CATALOG,
    "machines": MACHINES,
    "employees": EMPLOYEES,
    "employee_skills": EMPLOYEE_SKILLS,
    "projects": PROJECTS,
    "tasks": TASKS,
    "machine_jobs": MACHINE_JOBS,
    "maintenance_log": MAINTENANCE_LOG,
}

# Primary and unique keys of the master tables; employee_skills has none, so
# its natural (employee, category, skill) triple is checked instead.
KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("employees", ("employee_id",)),
    ("employees", ("email",)),
    ("projects", ("Project_ID",)),
    ("tasks", ("Task_ID",)),
    ("machine_jobs", ("job_id",)),
    ("maintenance_log", ("maintenance_id",)),
    ("employee_skills", ("employee_id", "skill_category", "skill_name")),
]

# Columns that must never be null, per table.
REQUIRED: dict[str, list[str]] = {
    "machines": ["machine_id", "machine_type", "machine_name", "production_line_id", "status", "tolerance_mm"],
    "employees": ["employee_id", "email", "first_name", "department", "employee_type", "employment_status"],
    "employee_skills": ["employee_id", "skill_category", "skill_name"],
    "projects": ["Project_ID", "Project_Name", "Simulator_ID", "Initial_Planned_Start", "Standard_Duration"],
    "tasks": ["Task_ID", "Task_Name", "Parent_Project_ID", "Task_Type", "Initial_Planned_Start"],
    "machine_jobs": ["job_id", "machine_id", "part_spec_id", "project_id", "quantity", "status", "due_date"],
    "maintenance_log": ["maintenance_id", "machine_id", "maintenance_type", "reported_date"],
}

# Text limits of the relational store the master tables are loaded into.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "machines": {"machine_id": 20, "machine_type": 50, "machine_name": 100, "status": 20, "zone": 10},
    "employees": {"employee_id": 20, "first_name": 50, "last_name": 50, "email": 100, "phone": 20,
                  "badge_number": 20, "union_member": 5},
    "employee_skills": {"employee_id": 20, "skill_category": 50, "skill_name": 100, "is_current": 5},
    "projects": {"Project_ID": 20, "Project_Name": 200, "Simulator_ID": 20, "Is_Critical_Path": 5},
    "tasks": {"Task_ID": 30, "Task_Name": 200, "Parent_Project_ID": 20, "Task_Type": 50, "Machine_ID": 20},
    "machine_jobs": {"job_id": 20, "machine_id": 20, "part_spec_id": 20, "priority": 20, "status": 20},
    "maintenance_log": {"maintenance_id": 20, "machine_id": 20, "maintenance_type": 50, "description": 500,
                        "root_cause": 200, "parts_replaced": 500},
}
