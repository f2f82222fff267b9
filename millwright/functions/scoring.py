"""Scalar scoring ladders shared by the detectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.columns import col


def severity_from_confidence(c: str | Column) -> Column:
    """Critical from 85, High from 70, Medium from 50, else Low."""
    c = col(c)
    return (F.when(c >= 85, "Critical").when(c >= 70, "High").when(c >= 50, "Medium").otherwise("Low"))


def rul_from_confidence(c: str | Column) -> Column:
    """Remaining-life hours: 4 from 90, 24 from 80, 72 from 70, 168 from 50,
    else 720."""
    c = col(c)
    return (F.when(c >= 90, 4).when(c >= 80, 24).when(c >= 70, 72).when(c >= 50, 168).otherwise(720)
            .cast("int"))


def vibration_confidence(v: str | Column, warn: str | Column, crit: str | Column) -> Column:
    """0 below ``warn``; 99.9 from ``crit`` up; in between
    ``round(60 + 40 * (v - warn) / (crit - warn), 1)``."""
    v, warn, crit = col(v), col(warn), col(crit)
    ramp = F.round(F.lit(60.0) + F.lit(40.0) * F.try_divide(v - warn, crit - warn), 1)
    return F.when(v < warn, F.lit(0.0)).when(v >= crit, F.lit(99.9)).otherwise(ramp)


def bearing_rul(v: str | Column, slope: str | Column, crit: str | Column, horizon: int = 720) -> Column:
    """Hours until ``v`` reaches ``crit`` at ``slope`` per hour; a null or
    non-positive slope counts as 0.001; clamped to 0..horizon, whole hours."""
    v, slope, crit = col(v), col(slope), col(crit)
    s = F.when(slope.isNull() | (slope <= 0), F.lit(0.001)).otherwise(slope)
    hours = F.floor((crit - v) / s)
    return F.least(F.greatest(hours, F.lit(0)), F.lit(horizon)).cast("int")
