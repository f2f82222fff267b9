"""Column helpers shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time helpers work on epoch microseconds and therefore give
UTC bins and dates whatever the session time zone is.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c: str | Column) -> Column:
    """True for a value that is neither null nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def usable_value(c: str | Column) -> Column:
    """The value, or null when it is null or NaN (so aggregates skip it)."""
    c = col(c)
    return F.when(usable(c), c)


def bin_start(c: str | Column, seconds: int) -> Column:
    """Start of the tumbling bin of ``seconds`` holding the timestamp, aligned
    to the Unix epoch, which aligns minute, five-minute and hour bins in UTC."""
    micros = F.unix_micros(col(c))
    width = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def in_lookback(c: str | Column, as_of: datetime, span: timedelta | None) -> Column:
    """``as_of - span < c <= as_of``; a ``span`` of None keeps all history up
    to ``as_of``. Literal bounds reach the Parquet scan as pushed filters."""
    c = col(c)
    cond = c <= F.lit(as_of)
    if span is not None:
        cond = (c > F.lit(as_of - span)) & cond
    return cond


def window_filter(df, as_of: datetime, span: timedelta | None, column: str = "timestamp",
                  partition: str = "date") -> Column:
    """``in_lookback`` for a table, plus bounds on its UTC ``date`` partition
    column when it has one, so a date-partitioned history prunes whole
    partitions before any file is opened."""
    cond = in_lookback(column, as_of, span)
    if partition in df.columns:
        high = as_of.astimezone(timezone.utc).date()
        cond = cond & (F.col(partition) <= F.lit(high))
        if span is not None:
            cond = cond & (F.col(partition) >= F.lit((as_of - span).astimezone(timezone.utc).date()))
    return cond


def between_inclusive(c: str | Column, start: datetime | None, end: datetime | None) -> Column:
    c = col(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def blank_to_null(c: str | Column) -> Column:
    """Null for the empty string, the value otherwise."""
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def round_half_away(c: str | Column, digits: int) -> Column:
    """Decimal rounding, half away from zero (Spark ``round`` semantics)."""
    return F.round(col(c), digits)
