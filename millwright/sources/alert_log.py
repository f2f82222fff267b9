"""One lasting alert log that every detector adds to.

The log is a Parquet table at a fixed place, cut into buckets by alert id. A
detector hands over the alerts it finds; only those that the log doesn't hold
yet are added, and stored rows never change. Since the log already lies in
buckets, looking up the missing alerts shuffles the new ones alone, however long
the log has grown.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright import schemas

BUCKETS = 16
_COLUMNS = "detector STRING, alert_id STRING, " + ", ".join(
    f"`{field.name}` {field.dataType.simpleString()}" for field in schemas.ANOMALY_LOG.fields)


class AlertLog:
    """The alert log at ``path``, created there if it doesn't exist."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        # The session only names the table; its data stay at the path and outlive the session.
        self.spark, self.table = spark, f"alert_log_{hashlib.md5(path.encode()).hexdigest()}"
        self.buckets = buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({_COLUMNS}) USING parquet "
                  f"CLUSTERED BY (alert_id) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self, *detectors: str) -> DataFrame:
        """The alerts of some detectors, or of all, in the columns of an alert log."""
        log = self.spark.table(self.table)
        if detectors:
            log = log.where(F.col("detector").isin(*detectors))
        return log.select(*schemas.ALERT_COLUMNS)

    def missing(self, alerts: DataFrame) -> DataFrame:
        """Those of ``alerts``, with their ids, that the log doesn't hold."""
        return alerts.join(self.spark.table(self.table).select("alert_id"), "alert_id", "left_anti")

    def add(self, alerts: DataFrame, detector: str) -> DataFrame:
        """Add a detector's alerts and return them as the log holds them. A
        detector has one alert for a machine and moment: the first one stays,
        also when late readings would change its values."""
        moment = F.unix_micros("timestamp").cast("string")
        return self._append(alerts.withColumn("alert_id", F.concat_ws("/", F.lit(detector), moment, "machine_id")), detector)

    def take_over(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the rows of another alert log as they are, equal ones as often
        as they occur there. Taking it over again adds only rows new to it."""
        cells = F.to_json(F.struct(*(F.col(c).cast("string") for c in schemas.ALERT_COLUMNS)), {"ignoreNullFields": "false"})
        copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
        each = rows.withColumn("_row", F.sha2(cells, 256)).withColumn("_copy", copy.cast("string"))
        return self._append(each.withColumn("alert_id", F.concat_ws("/", F.lit(name), "_row", "_copy")), name)

    def _append(self, alerts: DataFrame, detector: str) -> DataFrame:
        # Found in full before the table that they are looked up in is written to.
        found = alerts.select(F.lit(detector).alias("detector"), "alert_id", *schemas.ALERT_COLUMNS).checkpoint()
        new = self.missing(found).select(*found.columns).checkpoint()
        if not new.isEmpty():
            new.repartition(self.buckets, "alert_id").write.insertInto(self.table)
        return self.spark.table(self.table).join(found.select("alert_id"), "alert_id", "left_semi").select(*schemas.ALERT_COLUMNS)
