"""Relational database sinks and sources over Spark's JDBC data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Bulk-append ``df`` to ``table``; each partition writes over its own
    connection in batches."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
     .options(**(properties or {})).mode("append").save())


def jdbc_scan(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """A query result as a DataFrame; with a numeric ``partition_column``
    and bounds it is read by ``partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column is not None:
        reader = (reader.option("dbtable", f"({query}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    else:
        reader = reader.option("query", query)
    return reader.load()
