"""Copy of the alert log as it grows, with ``timestamp`` renamed
``scored_at``: a stateless stream from the log's files to a second table,
appended through a checkpointed file sink (exactly once across restarts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import schemas
from millwright.streaming.runner import read_stream


def project_alerts(log: DataFrame) -> DataFrame:
    """The alert rows with ``timestamp`` as ``scored_at``."""
    return log.select(F.col("timestamp").alias("scored_at"), *[c for c in schemas.ALERT_COLUMNS if c != "timestamp"])


def stream_alert_projection(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> None:
    """Append every new alert-log row at ``source`` to the table at ``out``."""
    stream = project_alerts(read_stream(spark, source, schemas.ANOMALY_LOG, max_files))
    query = (stream.writeStream.format("parquet").option("path", f"{out}/table")
             .option("checkpointLocation", f"{out}/_checkpoint").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def projected(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/table")
