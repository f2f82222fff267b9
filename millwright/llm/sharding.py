"""Sharding by jump consistent hashing, with gapless row numbers per shard.

A row's shard follows from its key and the number of shards alone, without a
ring or a lookup table. Adding one shard moves only the rows that land in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps followed per key. Among a million shards a key makes about 14; the
#: chance of more than 64 is below 1e-20, and such a key stays where it is,
#: with any number of shards, so that the law holds for it too.
MAX_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of each key.

    A key starts on shard 0 and jumps ahead to the shard at whose addition it
    next moves, ``floor((shard + 1) / u)`` with ``u`` uniform on (0, 1] drawn
    from a hash of key and jump number, until that shard doesn't exist yet.
    A null key is a key like any other.
    """
    def jump(state: Column, i: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, i), 33) + 1) / F.lit(float(1 << 31))
        ahead = F.floor((state["next"] + 1) / uniform).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), ahead.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS))), start, jump, lambda s: s["shard"]).cast("int")


def assign_shards(df: DataFrame, key: str, shards: int, keep: list[str] | None = None) -> DataFrame:
    """Put every row into a shard and number the rows of each shard.

    Returns the columns ``keep`` (all by default) with ``shard``,
    ``grown_shard`` (the shard if there were one more) and ``slot`` (0, 1, 2
    ... without a gap in each shard). Columns of ``df`` with these names are
    replaced. Repeated rows and null keys keep a slot each; an empty table
    gives an empty table.

    Slots are dealt by input partition: rows are numbered within their
    partition and shard, and each partition starts where the one before it
    ended. So no shard is gathered in one task, however large it is. The rows
    kept are written once to the checkpoint folder, which fixes their order.
    """
    columns = [c for c in (keep or df.columns) if c not in ("shard", "grown_shard", "slot")]
    row = F.monotonically_increasing_id()
    placed = df.select(
        F.struct(*columns).alias("kept"), jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"), row.alias("row"),
    ).checkpoint()
    part = F.shiftright("row", 20)  # an input partition, or a million rows of it
    sizes = placed.groupBy("shard", part.alias("part")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    starts = sizes.select("shard", "part", before.alias("start"))
    slot = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1 + F.col("start")
    return (
        placed.withColumn("part", part).join(starts, ["shard", "part"])
        .select("kept.*", "shard", "grown_shard", slot.cast("long").alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as its own folder ``shard=<n>`` of Parquet files."""
    sharded.write.partitionBy("shard").parquet(path)
