"""Multivariate detector jobs over a folder of plant tables.

The model is fitted on the normal training matrix of the four spindle
features of the bearing-rule mills and stored, with its training range and
a version, in a model table below the session's shared folder. Scoring uses
the recent matrix of the 400 minutes before the latest reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import multivariate as M
from millwright.session import lasting_dir, latest_timestamp, new_run_dir
from millwright.sources.alert_log import AlertLog
from millwright.sources.tables import read_table

AS_OF_SQL = '(SELECT max("timestamp") FROM telemetry)'
FIT_COLUMNS = ["model_version", "trained_rows", "first_ts", "last_ts", "limit", "flagged_share"]
SCORE_COLUMNS = ["timestamp", "machine_id", "is_anomaly", "score", "severity", "interpretation"]


def _tel(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "telemetry")


def training_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Normal spindle readings of the mills as a wide matrix."""
    return M.training_matrix(_tel(spark, base))


def _wide_sql(where: str, drop_incomplete: bool) -> str:
    cols = ", ".join(f"avg(CASE WHEN sensor_name = '{s}' THEN value END) AS {M.feature_column(s)}" for s in M.FEATURES)
    sensors = ", ".join(f"'{s}'" for s in M.FEATURES)
    sql = (f"SELECT \"timestamp\", machine_id, {cols} FROM telemetry "
           f"WHERE machine_id IN ('CNC-001', 'CNC-002', 'CNC-003', 'CNC-005') AND sensor_name IN ({sensors}) "
           f"AND value IS NOT NULL AND NOT isnan(value) AND {where} GROUP BY 1, 2")
    if drop_incomplete:
        keep = " AND ".join(f"{M.feature_column(s)} IS NOT NULL" for s in M.FEATURES)
        sql = f"SELECT * FROM ({sql}) w WHERE {keep}"
    return sql


TRAINING_MATRIX_SQL = _wide_sql("alert_level = 'Normal'", True)


def pooled_series(spark: SparkSession, base: str) -> DataFrame:
    """Fleet-average training series per timestamp."""
    return M.pooled_series(M.training_matrix(_tel(spark, base)))


POOLED_SERIES_SQL = (
    "SELECT \"timestamp\", count(*) AS machines, "
    + ", ".join(f"avg({M.feature_column(s)}) AS {M.feature_column(s)}" for s in M.FEATURES)
    + f" FROM ({TRAINING_MATRIX_SQL}) t GROUP BY 1"
)


def training_sufficiency(spark: SparkSession, base: str) -> DataFrame:
    """Whether there are enough normal samples for a 200-sample window."""
    return M.training_sufficiency(M.training_matrix(_tel(spark, base)))


TRAINING_SUFFICIENCY_SQL = (
    "SELECT count(*) AS samples, min(\"timestamp\") AS first_ts, max(\"timestamp\") AS last_ts, "
    f"count(*) >= 400 AS sufficient FROM ({TRAINING_MATRIX_SQL}) t"
)


def scoring_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Recent spindle readings of any level as a wide matrix."""
    tel = _tel(spark, base)
    return M.scoring_matrix(tel, latest_timestamp(tel))


SCORING_MATRIX_SQL = _wide_sql(f"\"timestamp\" > {AS_OF_SQL} - INTERVAL 400 MINUTE AND \"timestamp\" <= {AS_OF_SQL}",
                               False)


def _fitted(spark: SparkSession, base: str, window: int = 1):
    tel = _tel(spark, base)
    store = new_run_dir(spark, "models")
    model = M.fit(spark, M.training_matrix(tel), window)
    M.store_model(spark, model, store)
    return tel, model, store


def multivariate_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fit and store the normal-behaviour model; report the stored version."""
    _, _, store = _fitted(spark, base)
    return spark.read.parquet(store).select(*FIT_COLUMNS)


def multivariate_score(spark: SparkSession, base: str) -> DataFrame:
    """Score the recent matrix against the model fitted on normal history."""
    tel, model, _ = _fitted(spark, base)
    return M.score(spark, M.scoring_matrix(tel, latest_timestamp(tel)), model).select(*SCORE_COLUMNS)


def training_anomaly_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of the training rows that the fitted model itself flags."""
    tel, model, _ = _fitted(spark, base)
    return M.anomaly_rate(M.score(spark, M.training_matrix(tel), model))


def multivariate_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Flagged recent rows, added to the lasting alert log as MVAD alerts."""
    tel, model, _ = _fitted(spark, base)
    scored = M.score(spark, M.scoring_matrix(tel, latest_timestamp(tel)), model, keep_features=True)
    return AlertLog(spark, lasting_dir(spark, "alert_log", base)).add(M.multivariate_alerts(scored), "multivariate")


def anomaly_series_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Chart arrays of the hot mill's recent scored rows."""
    tel, model, _ = _fitted(spark, base)
    scored = M.score(spark, M.scoring_matrix(tel, latest_timestamp(tel)), model, keep_features=True)
    return M.anomaly_series_arrays(scored, "CNC-001")


def latest_model(spark: SparkSession, base: str) -> DataFrame:
    """Store two model versions (no smoothing, then a 5-row trailing mean)
    and pick the newest."""
    tel = _tel(spark, base)
    store = new_run_dir(spark, "models")
    matrix = M.training_matrix(tel)
    for window in (1, 5):
        M.store_model(spark, M.fit(spark, matrix, window), store)
    return M.latest_model(spark.read.parquet(store))
