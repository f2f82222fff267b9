"""Multivariate anomaly detection on the spindle features.

Readings are pivoted into a wide matrix (one row per timestamp and machine,
one column per feature) with conditional averages, never a pivot that
discovers its values. The model learns normal joint behaviour as a
Mahalanobis distance: features are optionally smoothed by a trailing mean of
``w`` rows, standardised per machine, and their pooled correlation matrix R
is aggregated across the cluster. Only that small matrix and the per-machine
means and deviations reach the driver, where R (with a tiny ridge) is
whitened by its inverse square root W, so that ``d2 = |W z|^2 = z' R^-1 z``
and each whitened component's square is a non-negative share of d2. The
distance limit is the 99th percentile of training d2, from a distributed
approximate percentile.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.functions.columns import usable, window_filter
from millwright.functions.joins import broadcast_if_small
from millwright.operators.health import MILLS
from millwright.session import exists

FEATURES = ("Spindle Vibration", "Spindle Temperature", "Coolant Flow Rate", "Power Consumption")
SCORING_SPAN = timedelta(minutes=400)
LIMIT_QUANTILE = 0.99
PERCENTILE_ACCURACY = 100_000
RIDGE = 1e-9


#: Rows of one machine that are averaged in one task.
STRETCH_ROWS = 10_000


def feature_column(sensor: str) -> str:
    return sensor.replace(" ", "_")


def _wide(tel: DataFrame, machines, sensors, cond: Column) -> DataFrame:
    v = F.col("value")
    aggs = [F.avg(F.when(F.col("sensor_name") == s, v)).alias(feature_column(s)) for s in sensors]
    return (tel.where(F.col("machine_id").isin(list(machines)) & F.col("sensor_name").isin(list(sensors))
                      & usable(v) & cond)
            .groupBy("timestamp", "machine_id").agg(*aggs))


def training_matrix(tel: DataFrame, machines=MILLS, sensors=FEATURES) -> DataFrame:
    """Normal readings as a wide matrix; rows missing a feature are dropped."""
    wide = _wide(tel, machines, sensors, F.col("alert_level") == "Normal")
    return wide.dropna(subset=[feature_column(s) for s in sensors])


def scoring_matrix(tel: DataFrame, as_of: datetime, span: timedelta = SCORING_SPAN, machines=MILLS,
                   sensors=FEATURES) -> DataFrame:
    """Recent readings of any level as a wide matrix; absent sensors stay null."""
    return _wide(tel, machines, sensors, window_filter(tel, as_of, span))


def pooled_series(matrix: DataFrame, sensors=FEATURES) -> DataFrame:
    """Each feature averaged across machines per timestamp."""
    cols = [feature_column(s) for s in sensors]
    return matrix.groupBy("timestamp").agg(F.count(F.lit(1)).alias("machines"), *[F.avg(c).alias(c) for c in cols])


def training_sufficiency(matrix: DataFrame, window: int = 200) -> DataFrame:
    """Sample count, time range and whether there are twice ``window`` samples."""
    return (matrix.agg(F.count(F.lit(1)).alias("samples"), F.min("timestamp").alias("first_ts"),
                       F.max("timestamp").alias("last_ts"))
            .withColumn("sufficient", F.col("samples") >= F.lit(2 * window)))


def smooth(matrix: DataFrame, features: list[str], w: int) -> DataFrame:
    """Trailing means of ``w`` rows per machine in time order; rows without
    ``w - 1`` earlier rows (warm-up) are dropped. ``w = 1`` is the identity.

    No machine's whole series is sorted in one task: rows are numbered within
    (machine, UTC day), and each day's offset comes from a running sum over the
    small per-day counts. By their numbers the rows fall into stretches, each
    averaged by itself; only the last ``w - 1`` rows of a stretch are copied,
    to the one after it."""
    if w <= 1:
        return matrix
    day = F.to_date("timestamp")
    numbered = matrix.withColumn("_day", day).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("machine_id", "_day").orderBy("timestamp")))
    per_day = numbered.groupBy("machine_id", "_day").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_day.select("machine_id", "_day", F.coalesce(F.sum("_rows").over(
        Window.partitionBy("machine_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    indexed = (numbered.join(broadcast_if_small(offsets), ["machine_id", "_day"])
               .withColumn("_pos", F.col("_offset") + F.col("_rn")))
    size = max(STRETCH_ROWS, w)
    own = F.floor(F.col("_pos") / size)
    stretches = F.when(F.col("_pos") % size > size - w, F.array(own, own + 1)).otherwise(F.array(own))
    frame = Window.partitionBy("machine_id", "_stretch").orderBy("_pos").rowsBetween(1 - w, 0)
    framed = indexed.select("*", F.explode(stretches).alias("_stretch")).withColumns({c: F.avg(c).over(frame) for c in features})
    return framed.where((F.col("_stretch") == own) & (F.col("_pos") >= w)).select(*matrix.columns)


@dataclass
class Model:
    """Fitted parameters: features, window, per-machine means and
    deviations, the whitening matrix W and the distance limit."""

    version: str
    features: list[str]
    window: int
    stats: dict[str, tuple[list[float], list[float]]]
    whitening: list[list[float]]
    limit: float
    trained_rows: int
    first_ts: datetime | None
    last_ts: datetime | None
    flagged_share: float | None = None


def _stats_frame(spark: SparkSession, model: Model) -> DataFrame:
    rows = [(m, *means, *stds) for m, (means, stds) in model.stats.items()]
    cols = ["machine_id"] + [f"_mean_{c}" for c in model.features] + [f"_std_{c}" for c in model.features]
    schema = ", ".join([f"{c} {'STRING' if i == 0 else 'DOUBLE'}" for i, c in enumerate(cols)])
    return spark.createDataFrame(rows, schema)


def _standardise(spark: SparkSession, rows: DataFrame, model: Model) -> DataFrame:
    stats = broadcast_if_small(_stats_frame(spark, model))
    out = rows.join(stats, "machine_id")
    for c in model.features:
        out = out.withColumn(f"_z_{c}", (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_std_{c}"))
    return out


def _distance(model: Model) -> tuple[Column, list[Column]]:
    """d2 and the whitened components as column expressions."""
    comps = []
    for row in model.whitening:
        y = None
        for coef, c in zip(row, model.features):
            term = F.lit(float(coef)) * F.col(f"_z_{c}")
            y = term if y is None else y + term
        comps.append(y)
    d2 = None
    for y in comps:
        d2 = y * y if d2 is None else d2 + y * y
    return d2, comps


def fit(spark: SparkSession, matrix: DataFrame, window: int = 1, sensors=FEATURES, version: str | None = None) -> Model:
    """Fit the model on a (training) matrix; see the module text."""
    features = [feature_column(s) for s in sensors]
    data = smooth(matrix, features, window).persist()
    per_machine = data.groupBy("machine_id").agg(
        *[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_samp(c).alias(f"s_{c}") for c in features])
    stats = {}
    for r in per_machine.collect():
        means = [float(r[f"m_{c}"]) for c in features]
        stds = [float(r[f"s_{c}"]) if r[f"s_{c}"] not in (None, 0.0) else 1.0 for c in features]
        stats[r["machine_id"]] = (means, stds)
    model = Model(version or "", features, window, stats, np.eye(len(features)).tolist(), 0.0, 0, None, None)
    z = _standardise(spark, data, model)
    pairs = [(i, j) for i in range(len(features)) for j in range(i, len(features))]
    sums = z.agg(*[F.sum(F.col(f"_z_{features[i]}") * F.col(f"_z_{features[j]}")).alias(f"p{i}_{j}")
                   for i, j in pairs],
                 F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts")).first()
    n = int(sums["n"])
    dof = max(n - len(stats), 1)
    corr = np.zeros((len(features), len(features)))
    for i, j in pairs:
        corr[i, j] = corr[j, i] = (sums[f"p{i}_{j}"] or 0.0) / dof
    corr += np.eye(len(features)) * RIDGE * max(np.trace(corr), 1.0)
    vals, vecs = np.linalg.eigh(corr)
    whitening = vecs @ np.diag(1.0 / np.sqrt(np.maximum(vals, 1e-12))) @ vecs.T
    model.whitening = whitening.tolist()
    model.trained_rows, model.first_ts, model.last_ts = n, sums["first_ts"], sums["last_ts"]
    d2, _ = _distance(model)
    scored = _standardise(spark, data, model).select(d2.alias("d2"))
    limit = scored.agg(F.percentile_approx("d2", LIMIT_QUANTILE, PERCENTILE_ACCURACY)).first()[0]
    model.limit = float(limit) if limit is not None else float("inf")
    share = scored.agg(F.avg((F.col("d2") > F.lit(model.limit)).cast("double"))).first()[0]
    model.flagged_share = None if share is None else float(share)
    if not model.version:
        stamp = model.last_ts.strftime("%Y%m%dT%H%M%S") if model.last_ts else "empty"
        model.version = f"mahalanobis-w{window}-{stamp}-n{n}"
    data.unpersist()
    return model


def score(spark: SparkSession, matrix: DataFrame, model: Model, keep_features: bool = False) -> DataFrame:
    """Score wide rows: only rows with every feature, after the warm-up of
    the model's window, per machine known to the model.

    ``is_anomaly`` is ``d2 > limit``; ``score = d2 / (d2 + limit)``;
    ``severity = 1 - limit / d2`` when flagged, else 0; ``interpretation``
    maps each feature to its share of d2 (equal shares when d2 is 0).
    """
    rows = smooth(matrix.dropna(subset=model.features), model.features, model.window)
    z = _standardise(spark, rows, model)
    d2, comps = _distance(model)
    limit = F.lit(float(model.limit))
    k = len(model.features)
    shares = []
    for c, y in zip(model.features, comps):
        shares += [F.lit(c), F.when(F.col("_d2") > 0, (y * y) / F.col("_d2")).otherwise(F.lit(1.0 / k))]
    flagged = F.col("_d2") > limit
    out = (z.withColumn("_d2", d2)
           .withColumn("is_anomaly", flagged)
           .withColumn("score", F.col("_d2") / (F.col("_d2") + limit))
           .withColumn("severity", F.when(flagged, F.lit(1.0) - limit / F.col("_d2")).otherwise(F.lit(0.0)))
           .withColumn("interpretation", F.create_map(*shares)))
    cols = ["timestamp", "machine_id"] + (model.features if keep_features else []) + \
        ["is_anomaly", "score", "severity", "interpretation"]
    return out.select(*cols)


def anomaly_rate(scored: DataFrame) -> DataFrame:
    """Rows scored, rows flagged and their share."""
    return (scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_anomaly")).alias("flagged"))
            .withColumn("share", F.when(F.col("rows") > 0, F.col("flagged") / F.col("rows"))))


def multivariate_alerts(scored: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Flagged rows as alert-log rows of type MVAD. Confidence is
    ``min(100 * score, 99.9)`` at 1 decimal, composite is the score at 4;
    severity above 0.8, 0.6, 0.4 and 0.2 gives remaining life 4, 24, 72 and
    168 hours and Critical, High, Medium and Low, else 720 and Low."""
    features = features or [feature_column(s) for s in FEATURES]
    sev = F.col("severity")
    rul = F.when(sev > 0.8, 4).when(sev > 0.6, 24).when(sev > 0.4, 72).when(sev > 0.2, 168).otherwise(720)
    label = (F.when(sev > 0.8, "Critical").when(sev > 0.6, "High").when(sev > 0.4, "Medium")
             .otherwise("Low"))
    text = F.concat_ws("; ", *[F.format_string(f"{c.replace('_', ' ')}: %.3f", F.col(c)) for c in features])
    return scored.where(F.col("is_anomaly")).select(
        "timestamp", "machine_id", F.lit("MVAD").alias("anomaly_type"),
        F.round(F.least(F.lit(100.0) * F.col("score"), F.lit(99.9)), 1).alias("anomaly_confidence_pct"),
        rul.cast("int").alias("estimated_rul_hours"), text.alias("top_deviating_sensors"),
        F.round("score", 4).alias("composite_score"),
        F.format_string("Multivariate anomaly on %s: joint spindle behaviour outside the normal envelope",
                        F.col("machine_id")).alias("description"),
        label.alias("severity"))


def _field(name: str):
    return lambda e: e[name]


def anomaly_series_arrays(scored: DataFrame, machine: str, features: list[str] | None = None) -> DataFrame:
    """Time-ordered arrays of one machine's scored rows: timestamps, each
    feature and 0/1 flags. The rows come from a bounded scoring span."""
    features = features or [feature_column(s) for s in FEATURES]
    entry = F.struct("timestamp", *features, F.col("is_anomaly").cast("int").alias("flag"))
    rows = F.array_sort(F.collect_list(entry))
    return (scored.where(F.col("machine_id") == machine).groupBy("machine_id").agg(rows.alias("_r"))
            .select("machine_id", F.transform("_r", lambda e: e["timestamp"]).alias("ts"),
                    *[F.transform("_r", _field(c)).alias(c) for c in features],
                    F.transform("_r", lambda e: e["flag"]).alias("flags")))


MODEL_SCHEMA = ("model_version STRING, seq BIGINT, trained_rows BIGINT, first_ts TIMESTAMP, last_ts TIMESTAMP, "
                "limit DOUBLE, flagged_share DOUBLE, window INT, features ARRAY<STRING>, whitening ARRAY<DOUBLE>, "
                "stats ARRAY<STRUCT<machine_id:STRING,means:ARRAY<DOUBLE>,stds:ARRAY<DOUBLE>>>")


def store_model(spark: SparkSession, model: Model, path: str) -> None:
    """Append the model's parameters and training range to the model table
    at ``path`` with the next sequence number."""
    stored = spark.read.parquet(path).agg(F.max("seq")).first()[0] if exists(path) else None
    seq = (stored or 0) + 1
    row = (model.version, seq, model.trained_rows, model.first_ts, model.last_ts, model.limit, model.flagged_share,
           model.window, model.features, [x for r in model.whitening for x in r],
           [(m, means, stds) for m, (means, stds) in model.stats.items()])
    spark.createDataFrame([row], MODEL_SCHEMA).write.mode("append").parquet(path)


def latest_model(models: DataFrame) -> DataFrame:
    """The newest stored version with its training range."""
    newest = F.max_by(F.struct("model_version", "trained_rows", "first_ts", "last_ts", "limit", "flagged_share",
                               "window"), F.col("seq"))
    return models.agg(newest.alias("m"), F.count(F.lit(1)).alias("versions")).select("m.*", "versions")


def load_model(models: DataFrame, version: str | None = None) -> Model:
    """A stored model, the newest unless a version is named."""
    rows = models if version is None else models.where(F.col("model_version") == version)
    r = rows.orderBy(F.col("seq").desc()).first()
    k = len(r["features"])
    w = [list(r["whitening"][i * k:(i + 1) * k]) for i in range(k)]
    stats = {s["machine_id"]: (list(s["means"]), list(s["stds"])) for s in r["stats"]}
    return Model(r["model_version"], list(r["features"]), r["window"], stats, w, r["limit"], r["trained_rows"],
                 r["first_ts"], r["last_ts"], r["flagged_share"])
