"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides are broadcast explicitly only when both bounds hold.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def row_width(df: DataFrame) -> int:
    """Spark's default estimate of one row's size in bytes for the schema
    (strings count 20 bytes, numbers their width)."""
    return max(1, int(df._jdf.schema().defaultSize()))


def broadcast_if_small(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT,
                       limit_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast hash join only after checking that it holds
    at most ``limit_rows`` rows and, at the schema's estimated row width, at
    most ``limit_bytes``; a larger side is left to Spark's sort-merge or
    shuffled-hash join. The check reads at most one row past the bound."""
    bound = min(limit_rows, limit_bytes // row_width(df))
    if df.limit(bound + 1).count() <= bound:
        return F.broadcast(df)
    return df
