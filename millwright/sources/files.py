"""File sources and sinks: CSV, JSON messages, table snapshots and schema
evolution.

Every writer is a plain DataFrame write, so the work is spread over the
executors; nothing is assembled on the driver. Writers only ever write into
folders given to them; readers declare schemas instead of inferring them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright import schemas
from millwright.functions.columns import utc_date
from millwright.operators.telemetry import apply_retention, remove_copies

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Positional lines keep every space: sensor names may end in one.
LINE_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "",
                "emptyValue": '""'}

#: A gzipped file is read by one task, so files stay small.
MESSAGES_PER_FILE = 1_000_000


def write_snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table snapshot at ``path`` and return it as read
    back, so later steps start from the written data, not the lineage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def alerts_to_csv(log: DataFrame, path: str) -> None:
    """Write the alert log as headed CSV: text with commas, quotes or line
    breaks is quoted with embedded quotes doubled, null is an empty field,
    and an empty string is written as ``""`` so it reads back as itself."""
    log.select(*schemas.ALERT_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_alerts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read alert-log CSV written by :func:`alerts_to_csv` with a strict
    reader (a malformed line fails the read): an unquoted empty field is
    null and a quoted empty field ``""`` the empty string."""
    # Null is told from empty text by the quotes alone: no field holds this mark.
    options = dict(CSV_OPTIONS, emptyValue="", nullValue="\u0000null")
    return spark.read.schema(schemas.ANOMALY_LOG).options(**options).option("mode", "FAILFAST").csv(path)


def utc_text(c: str) -> Column:
    """ISO-8601 text of a timestamp in UTC with microseconds, whatever the
    session time zone is."""
    wall = F.to_utc_timestamp(F.col(c), F.current_timezone())
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def events_to_json(tel: DataFrame) -> DataFrame:
    """One JSON message per reading with the nine event columns; the
    timestamp is ISO-8601 UTC text with microseconds."""
    body = F.struct(
        utc_text("timestamp").alias("timestamp"),
        *[F.col(c) for c in schemas.TELEMETRY_EVENT_COLUMNS if c != "timestamp"])
    return tel.select("machine_id", "timestamp", F.to_json(body).alias("message"))


def publish_json(messages: DataFrame, path: str) -> None:
    """Write message text as gzipped JSON lines into ``path`` (a folder a stream
    source or a message broker connector can pick up). Messages repeat their
    keys and most values, so plain text takes many times the space."""
    lines = messages.select(F.col("message").alias("value")).write.mode("overwrite")
    lines.option("compression", "gzip").option("maxRecordsPerFile", MESSAGES_PER_FILE).text(path)


def csv_lines_ingest(lines: DataFrame, column: str = "line") -> DataFrame:
    """Typed telemetry rows from headerless positional CSV lines in the
    nine-column event order; unparseable fields become null."""
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TELEMETRY.fields
                    if f.name in schemas.TELEMETRY_EVENT_COLUMNS)
    options = dict(LINE_OPTIONS, mode="PERMISSIVE", timestampFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    parsed = F.from_csv(F.col(column), ddl, options)
    return lines.select(parsed.alias("_r")).select("_r.*")


def telemetry_csv_lines(tel: DataFrame) -> DataFrame:
    """Positional CSV lines (no header) of readings, the input format of
    :func:`csv_lines_ingest`."""
    ts = utc_text("timestamp")
    cols = [ts.alias("timestamp")] + [F.col(c) for c in schemas.TELEMETRY_EVENT_COLUMNS if c != "timestamp"]
    return tel.select(F.to_csv(F.struct(*cols), LINE_OPTIONS).alias("line"))


def evolve_schema(df: DataFrame, target: StructType, drop: list[str] = ()) -> DataFrame:
    """Bring ``df`` to ``target``: add missing columns as typed nulls, drop
    the named ones and order columns as in the target. Running it on its own
    output changes nothing."""
    keep = [f for f in target.fields if f.name not in drop]
    have = set(df.columns)
    return df.select(*[F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in keep])


def reload_tables(spark: SparkSession, sources: dict[str, str], target: str,
                  reader=None) -> DataFrame:
    """Replace every listed table from its source and report one row per
    table: name, 'ok' or 'failed', and the rows written (null when failed).

    Each table is written in full with overwrite; a failure in one table is
    recorded and the others still load. The counts come from the written
    files, so they are what the targets hold.
    """
    reader = reader or (lambda name, path: spark.read.schema(schemas.SCHEMAS[name]).parquet(path))
    results = []
    for name, source in sources.items():
        dest = f"{target}/{name}"
        try:
            reader(name, source).write.mode("overwrite").parquet(dest)
            count = spark.read.parquet(dest).count()
            results.append((name, "ok", count))
        except Exception:
            results.append((name, "failed", None))
    return spark.createDataFrame(results, "table_name STRING, status STRING, row_count BIGINT")


def telemetry_history_load(spark: SparkSession, tel: DataFrame, target: str, as_of: datetime,
                           days: int = 30) -> DataFrame:
    """Load raw history into a clean table: rows of the retention window up to ``as_of``,
    exact copies kept once, partitioned by UTC event date. Returns readings
    and first/last time per date and machine of what was written."""
    kept = remove_copies(apply_retention(tel, as_of, days).where(F.col("timestamp") <= F.lit(as_of))).withColumn("date", utc_date("timestamp"))
    # Sorting within each task (no shuffle by date) keeps one open file per
    # date and task, and a busy day or machine never lands in a single task.
    kept.sortWithinPartitions("date").write.mode("overwrite").partitionBy("date").parquet(target)
    written = spark.read.parquet(target)
    return written.groupBy("date", "machine_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
