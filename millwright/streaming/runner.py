"""Running Structured Streaming jobs to completion.

Jobs read file sources with declared schemas and write through
``foreachBatch`` into folders keyed by batch id. A replayed batch (after a
failure, or a restart from the checkpoint) overwrites its own folder, so
output is exactly-once without any transactional table format, and readers
resolve the latest version of each row from the batch ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.session import exists, is_file


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of a folder, or over one
    named file of a folder (the file source watches folders, so a single
    table file is picked out of its folder by name)."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_file(path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append") -> None:
    """Process everything available now through ``handler(batch, batch_id)``
    and wait for the end; the checkpoint makes a rerun continue where the
    last run stopped."""
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


_STATE = "spark.sql.streaming.stateStore"
KEYED_STATE = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB: it may outgrow the
    executors' memory, and a checkpoint holds only what a batch changed. The
    session's own settings come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in KEYED_STATE}
    for name, value in KEYED_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every batch folder under ``root`` with its ``batch_id`` column (empty
    when nothing was written yet)."""
    names = schema.fieldNames()
    if not exists(root):
        return spark.createDataFrame([], StructType(list(schema.fields)).add("batch_id", "long"))
    return spark.read.parquet(root).select(*names, F.col("batch_id").cast("long").alias("batch_id"))


def latest_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return df.groupBy(*keys).agg(latest.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
