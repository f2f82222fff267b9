"""Reading the plant tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table stored as ``<base>/<name>.parquet``.

    Column pruning and filters on the result reach the Parquet scan, so a
    job reads only the columns and row groups it needs.
    """
    return spark.read.parquet(table_path(base, name))


def telemetry_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Telemetry history in any file format Spark reads (Parquet here; Delta
    or Iceberg where those connectors are installed)."""
    reader = spark.read.format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.schema(schemas.TELEMETRY)
        if fmt == "csv":
            reader = reader.option("header", "true")
    return reader.load(path)
