"""Statistical anomaly detection and remaining-life estimates.

The detector compares each sensor's recent mean with its baseline over the
preceding day. Baseline and recent window share one ``as_of`` and one scan:
both are conditional aggregates of the same grouped pass, so no join of two
aggregates is needed. The baseline includes the recent window, which damps
z, as the plant's detector does.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import bin_start, usable, window_filter
from millwright.functions.joins import broadcast_if_small
from millwright.functions.scoring import bearing_rul, rul_from_confidence, severity_from_confidence, \
    vibration_confidence
from millwright.session import shared_dir

BASELINE_SPAN = timedelta(hours=24)
RECENT_SPAN = timedelta(minutes=5)
MIN_BASELINE_READINGS = 5
MIN_STD = 0.001
Z_CAP = 5.0
COMPOSITE_Z_CAP = 3.0
GROUP = ["machine_id", "sensor_name", "unit"]


def _std_floor(std):
    return F.when(std.isNull() | (std == 0), F.lit(MIN_STD)).otherwise(std)


def sensor_baselines(tel: DataFrame, as_of: datetime, span: timedelta = BASELINE_SPAN) -> DataFrame:
    """Mean, sample deviation and count per machine, sensor name and unit
    over ``span`` before ``as_of``; groups need 5 usable readings and a null
    or zero deviation becomes 0.001."""
    v = F.col("value")
    return (
        tel.where(window_filter(tel, as_of, span) & usable(v))
        .groupBy(*GROUP)
        .agg(F.avg(v).alias("baseline_mean"), F.stddev_samp(v).alias("_std"), F.count(v).alias("n"))
        .where(F.col("n") >= MIN_BASELINE_READINGS)
        .select(*GROUP, "baseline_mean", _std_floor(F.col("_std")).alias("baseline_std"), "n")
    )


def sensor_zscores(tel: DataFrame, as_of: datetime, span: timedelta = BASELINE_SPAN,
                   recent: timedelta = RECENT_SPAN) -> DataFrame:
    """``z = |recent mean - baseline mean| / baseline deviation`` per
    machine, sensor and unit; groups without a baseline drop out."""
    v = F.col("value")
    is_recent = F.col("timestamp") > F.lit(as_of - recent)
    return (
        tel.where(window_filter(tel, as_of, span) & usable(v))
        .groupBy(*GROUP)
        .agg(F.avg(F.when(is_recent, v)).alias("recent_mean"), F.avg(v).alias("baseline_mean"),
             F.stddev_samp(v).alias("_std"), F.count(v).alias("_n"))
        .where((F.col("_n") >= MIN_BASELINE_READINGS) & F.col("recent_mean").isNotNull())
        .select(*GROUP, "recent_mean", "baseline_mean", _std_floor(F.col("_std")).alias("baseline_std"))
        .withColumn("z", F.abs(F.col("recent_mean") - F.col("baseline_mean")) / F.col("baseline_std"))
    )


def machine_confidence(z: DataFrame, keys: tuple[str, ...] = ("machine_id",)) -> DataFrame:
    """Per machine (or per ``keys``): z capped at 5, ``confidence = 20 *
    (0.4 * avg + 0.6 * max)`` clamped to 0..99.9, with severity and
    remaining-life hours."""
    capped = F.least(F.col("z"), F.lit(Z_CAP))
    conf = F.least(F.greatest(F.lit(20.0) * (F.lit(0.4) * F.col("avg_z") + F.lit(0.6) * F.col("max_z")),
                              F.lit(0.0)), F.lit(99.9))
    return (
        z.groupBy(*keys).agg(F.avg(capped).alias("avg_z"), F.max(capped).alias("max_z"))
        .withColumn("confidence", conf)
        .withColumn("severity", severity_from_confidence("confidence"))
        .withColumn("rul_hours", rul_from_confidence("confidence"))
    )


def _sensor_text(name, value, unit, z):
    return F.format_string("%s: %.2f %s (Z=%.1f)", name, F.round(value, 2), F.coalesce(unit, F.lit("")),
                           F.round(z, 1))


def top_deviating_sensors(z: DataFrame, k: int = 3, keys: tuple[str, ...] = ("machine_id",)) -> DataFrame:
    """The ``k`` most deviating sensors per machine by uncapped z (ties by
    sensor name, then unit), with one summary text per machine:
    ``NAME: VALUE UNIT (Z=z)`` joined by ``; ``. A machine has only as many
    rows as it has sensors, so the per-machine window stays small."""
    by_z = Window.partitionBy(*keys).orderBy(F.col("z").desc(), "sensor_name", F.col("unit").asc_nulls_last())
    whole = Window.partitionBy(*keys)
    ranked = z.withColumn("rank", F.row_number().over(by_z)).where(F.col("rank") <= k)
    entry = F.struct(F.col("rank"), _sensor_text(F.col("sensor_name"), F.col("recent_mean"), F.col("unit"),
                                                 F.col("z")).alias("text"))
    summary = F.array_join(F.transform(F.array_sort(F.collect_list(entry).over(whole)), lambda e: e["text"]), "; ")
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "sensor_name", "unit",
                         "recent_mean", "z", summary.alias("summary"))


def zscore_alerts(tel: DataFrame, catalog: DataFrame, as_of: datetime, threshold: float = 50.0,
                  span: timedelta = BASELINE_SPAN, recent: timedelta = RECENT_SPAN) -> DataFrame:
    """One alert-log row per machine whose confidence reaches ``threshold``.

    The type is the failure mode of the machine's top sensor in the
    catalogue ('Unknown' if none); confidence is shown at 1 decimal while
    severity and remaining life use the unrounded value; ``composite_score``
    is the mean of z capped at 3, at 3 decimals.
    """
    z = sensor_zscores(tel, as_of, span, recent).withColumn("_as_of", F.lit(as_of))
    return alerts_from_zscores(z, catalog, threshold, keys=("machine_id", "_as_of"))


def alerts_from_zscores(z: DataFrame, catalog: DataFrame, threshold: float = 50.0,
                        keys: tuple[str, ...] = ("machine_id", "_as_of")) -> DataFrame:
    """Alert-log rows from z rows keyed by machine and scoring time
    ``_as_of``; several scoring times are handled in one pass."""
    conf = machine_confidence(z, keys).where(F.col("confidence") >= F.lit(float(threshold)))
    composite = z.groupBy(*keys).agg(
        F.round(F.avg(F.least(F.col("z"), F.lit(COMPOSITE_Z_CAP))), 3).alias("composite_score"))
    first = (top_deviating_sensors(z, keys=keys).where(F.col("rank") == 1)
             .select(*keys, F.col("sensor_name").alias("top_sensor"), F.col("z").alias("top_z"), "summary"))
    modes = broadcast_if_small(
        catalog.groupBy("machine_id", F.col("sensor_name").alias("top_sensor"))
        .agg(F.min("failure_mode").alias("failure_mode")))
    joined = (conf.join(composite, list(keys)).join(first, list(keys))
              .join(modes, ["machine_id", "top_sensor"], "left"))
    return joined.select(
        F.col("_as_of").alias("timestamp"),
        "machine_id",
        F.coalesce(F.col("failure_mode"), F.lit("Unknown")).alias("anomaly_type"),
        F.round("confidence", 1).alias("anomaly_confidence_pct"),
        F.col("rul_hours").alias("estimated_rul_hours"),
        F.col("summary").alias("top_deviating_sensors"),
        "composite_score",
        F.format_string("Statistical anomaly on %s: %s deviates most (Z=%.1f)", F.col("machine_id"),
                        F.col("top_sensor"), F.round("top_z", 1)).alias("description"),
        "severity",
    )


def zscores_at(tel: DataFrame, moments: DataFrame, span: timedelta = BASELINE_SPAN,
               recent: timedelta = RECENT_SPAN) -> DataFrame:
    """z rows for many (machine_id, _as_of) scoring moments at once.

    No reading is paired with moments and no task holds a sensor's whole
    history. Each moment needs one sensor's count, sum and sum of squares
    over ``(start, now]`` for two starts (baseline and recent span). Those
    come from UTC-day pieces: the part of ``now``'s day up to ``now`` and
    the part of the start's day up to the start, both from running sums
    over one (sensor, day) with the lookup points sorted in; the whole
    totals of the days involved from a per-day aggregate; and, for spans
    over a day, the totals of the days in between. All sums stay within
    a few days of readings and of values less the sensor's smallest, so a
    steady large value has a deviation of exactly zero.
    """
    v = F.col("value")
    key = ["machine_id", "sensor_name", "unit"]
    day = F.floor(F.unix_seconds(F.col("ts")) / 86400).cast("bigint")
    shared_dir(tel.sparkSession)
    scored = moments.select("machine_id", "_as_of").distinct()
    readings = (tel.where(usable(v)).join(scored.select("machine_id").distinct(), "machine_id", "left_semi")
                .select(*key, F.col("timestamp").alias("ts"), "value").withColumn("_day", day))
    lowest = readings.groupBy(*key).agg(F.min("value").alias("_low")).checkpoint()
    readings = _join_null_safe(readings, broadcast_if_small(lowest), key).withColumn("value", F.col("value") - F.col("_low")).drop("_low")
    per_day = readings.groupBy(*key, "_day").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("s1"),
                                                 F.sum(v * v).alias("s2"))
    sensors = per_day.select(*key).distinct()
    starts = [("_base", span), ("_recent", recent)]
    lookups = [F.struct(F.lit("_now").alias("tag"), F.col("_as_of").alias("ts"))] + [
        F.struct(F.lit(tag).alias("tag"), (F.col("_as_of") - F.expr(f"INTERVAL {int(d.total_seconds())} SECONDS"))
                 .alias("ts")) for tag, d in starts]
    points = (scored.join(sensors, "machine_id").select(*key, "_as_of", F.explode(F.array(*lookups)).alias("_p"))
              .select(*key, "_as_of", F.col("_p.tag").alias("tag"), F.col("_p.ts").alias("ts")).withColumn("_day", day))

    touched = readings.join(points.select("machine_id", "_day").distinct(), ["machine_id", "_day"], "left_semi")
    merged = (touched.select(*key, "ts", "_day", "value", F.lit(None).cast("timestamp").alias("_as_of"),
                             F.lit(None).cast("string").alias("tag"), F.lit(0).alias("_pt"))
              .unionByName(points.select(*key, "ts", "_day", F.lit(None).cast("double").alias("value"), "_as_of",
                                         "tag", F.lit(1).alias("_pt"))))
    upto = Window.partitionBy(*key, "_day").orderBy("ts", "_pt").rowsBetween(Window.unboundedPreceding, 0)
    prefix = (merged.select("*", F.count("value").over(upto).alias("pn"),
                            F.coalesce(F.sum("value").over(upto), F.lit(0.0)).alias("ps1"),
                            F.coalesce(F.sum(v * v).over(upto), F.lit(0.0)).alias("ps2"))
              .where(F.col("_pt") == 1))
    with_day = _join_null_safe(prefix, per_day, key + ["_day"], "left")

    def pick(tag, c):
        return F.max(F.when(F.col("tag") == tag, F.col(c)))

    cols = ("_day", "pn", "ps1", "ps2", "n", "s1", "s2")
    wide = with_day.groupBy(*key, "_as_of").agg(*[pick(t, c).alias(f"{t}{c}") for t in ("_now", "_base", "_recent")
                                                  for c in cols])

    def window_sum(tag, c):
        """Readings in (start, now] as day pieces: the start's day after
        the start, whole days in between, and now's day up to now."""
        now_part = F.col(f"_now{'p' + c}")
        same_day = F.col(f"{tag}_day") == F.col("_now_day")
        start_rest = F.coalesce(F.col(f"{tag}{c}"), F.lit(0)) - F.col(f"{tag}{'p' + c}")
        between = F.coalesce(F.col(f"{tag}_mid{c}"), F.lit(0))
        return F.when(same_day, now_part - F.col(f"{tag}{'p' + c}")).otherwise(start_rest + between + now_part)

    for tag, d in starts:
        if d > timedelta(days=1):
            mid = (wide.select(*key, "_as_of", F.explode(F.sequence(F.col(f"{tag}_day") + 1, F.col("_now_day") - 1))
                               .alias("_day")))
            mid = (_join_null_safe(mid, per_day, key + ["_day"]).groupBy(*key, "_as_of")
                   .agg(*[F.sum(c).alias(f"{tag}_mid{c}") for c in ("n", "s1", "s2")]))
            wide = _join_null_safe(wide, mid, key + ["_as_of"], "left")
        else:
            wide = wide.select("*", *[F.lit(None).alias(f"{tag}_mid{c}") for c in ("n", "s1", "s2")])

    nb, s1b, s2b = (window_sum("_base", c) for c in ("n", "s1", "s2"))
    nr, s1r = window_sum("_recent", "n"), window_sum("_recent", "s1")
    var = F.greatest((s2b - s1b * s1b / nb) / (nb - 1), F.lit(0.0))
    std = F.when(nb > 1, F.sqrt(var))
    return (
        _join_null_safe(wide, broadcast_if_small(lowest), key).where((nb >= MIN_BASELINE_READINGS) & (nr > 0))
        .select("machine_id", "_as_of", "sensor_name", "unit", (F.col("_low") + s1r / nr).alias("recent_mean"),
                (F.col("_low") + s1b / nb).alias("baseline_mean"), _std_floor(std).alias("baseline_std"))
        .withColumn("z", F.abs(F.col("recent_mean") - F.col("baseline_mean")) / F.col("baseline_std"))
    )


def history_alerts(tel: DataFrame, catalog: DataFrame, threshold: float = 50.0) -> DataFrame:
    """The detector's alerts at every full five minutes (UTC) of the history.
    Only times with a reading in the five minutes before them can give one."""
    step = int(RECENT_SPAN.total_seconds() * 1_000_000)
    moment = F.timestamp_micros(F.ceil(F.unix_micros("timestamp") / F.lit(step)).cast("bigint") * F.lit(step))
    moments = tel.select("machine_id", moment.alias("_as_of")).dropna().distinct()
    return alerts_from_zscores(zscores_at(tel, moments), catalog, threshold)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value (a sensor may have no unit)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def high_z_report(tel: DataFrame, as_of: datetime, span: timedelta = timedelta(days=30), min_z: float = 2.0,
                  top: int = 20) -> DataFrame:
    """Sensors with the most extreme single readings over ``span`` against
    their all-history baseline (any count; a null or zero deviation skips
    the group), top ``top`` by the largest z.

    The baseline is one row per machine and sensor name, a bounded side that
    is broadcast back to the readings after a size check.
    """
    shared_dir(tel.sparkSession)
    v = F.col("value")
    key = ["machine_id", "sensor_name"]
    base = (
        tel.where(usable(v)).groupBy(*key)
        .agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"))
        .where(F.col("std").isNotNull() & (F.col("std") != 0))
        .checkpoint()  # small, and used to check its size as well as to join
    )
    z = F.abs(v - F.col("mean")) / F.col("std")
    return (
        tel.where(window_filter(tel, as_of, span) & usable(v))
        .join(broadcast_if_small(base), key)
        .select(*key, z.alias("z"))
        .where(F.col("z") > F.lit(min_z))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("high_count"), F.avg("z").alias("mean_z"), F.max("z").alias("max_z"))
        .orderBy(F.col("max_z").desc(), "machine_id", "sensor_name")
        .limit(top)
    )


def vibration_trend_health(tel: DataFrame, catalog: DataFrame, as_of: datetime,
                           span: timedelta = timedelta(minutes=15), sensor: str = "Spindle Vibration",
                           min_confidence: float = 50.0) -> DataFrame:
    """Minute means of spindle vibration, a least-squares trend per machine
    in g per hour, the latest minute's mean ``v``, a confidence from the
    sensor's warning and critical limits and a bearing remaining-life
    estimate; machines below ``min_confidence`` drop out."""
    v = F.col("value")
    minutes = (
        tel.where((F.col("sensor_name") == sensor) & usable(v) & window_filter(tel, as_of, span))
        .groupBy("machine_id", bin_start("timestamp", 60).alias("bin"))
        .agg(F.avg(v).alias("mean"))
    )
    hours = (F.unix_micros("bin") - F.unix_micros(F.lit(as_of))) / F.lit(3.6e9)
    trend = (
        minutes.groupBy("machine_id")
        .agg(F.regr_slope(F.col("mean"), hours).alias("_slope"), F.count(F.lit(1)).alias("_bins"),
             F.max_by("mean", "bin").alias("v"))
        .withColumn("slope", F.when(F.col("_bins") >= 2, F.col("_slope")))
    )
    limits = broadcast_if_small(
        catalog.where(F.col("sensor_name") == sensor)
        .groupBy("machine_id").agg(F.min("warning_max").alias("warn"), F.min("critical_max").alias("crit")))
    return (
        trend.join(limits, "machine_id")
        .select("machine_id", "v", "slope", vibration_confidence("v", "warn", "crit").alias("confidence"),
                bearing_rul("v", "slope", "crit").alias("rul_hours"))
        .where(F.col("confidence") >= F.lit(min_confidence))
    )
