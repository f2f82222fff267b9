"""A telemetry table with a retention, and an hourly history that outlasts it.

A run takes in the readings that arrived since the run before, adds their
hourly summaries to the history, and then clears the raw table of readings past
their retention. Summaries are counts, sums and extremes, so those of late
readings are merged with what an hour already has, also when its raw readings
are gone.

Each run writes parts of its own, named after the arrival time that it starts
from. A run that was broken off is repeated from the same time and replaces its
own parts, so no reading counts twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import schemas
from millwright.functions.columns import utc_date
from millwright.session import exists

SENSOR_HOUR = ["machine_id", "sensor_id", "hour"]
_SUMMARIES = ("machine_id STRING, sensor_id STRING, hour TIMESTAMP, readings BIGINT, usable BIGINT, total DOUBLE, "
              "low DOUBLE, high DOUBLE, arrived TIMESTAMP")


class TelemetryArchive:
    """The raw table and the hourly history below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.raw, self.summaries = spark, f"{path}/raw", f"{path}/hourly"

    def _read(self, path: str, schema: str) -> DataFrame:
        if not exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def readings(self) -> DataFrame:
        """The raw readings that are still stored, with their ``part`` and ``date``."""
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TELEMETRY.fields)
        return self._read(self.raw, f"{fields}, part BIGINT, date DATE")

    def take_in(self, tel: DataFrame) -> None:
        """Store the readings of ``tel`` that arrived after those of the last
        run. Arrival times order the runs: a run holds all readings that
        arrived until its latest one."""
        last = self._read(self.summaries, _SUMMARIES).agg(F.max(F.unix_micros("arrived"))).first()[0]
        new = tel if last is None else tel.where(F.col("ingested_at") > F.timestamp_micros(F.lit(last)))
        part = f"part={last or 0}"
        dated = new.select(*(f.name for f in schemas.TELEMETRY.fields), utc_date("timestamp").alias("date"))
        dated.sortWithinPartitions("date").write.mode("overwrite").partitionBy("date").parquet(f"{self.raw}/{part}")
        value = F.when(~F.isnan("value"), F.col("value"))
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
        stored = self.readings().where(F.col("part") == (last or 0))
        stored.groupBy("machine_id", "sensor_id", hour.alias("hour")).agg(
            F.count(F.lit(1)).alias("readings"), F.count(value).alias("usable"), F.sum(value).alias("total"),
            F.min(value).alias("low"), F.max(value).alias("high"), F.max("ingested_at").alias("arrived"),
        ).write.mode("overwrite").parquet(f"{self.summaries}/{part}")

    def expire(self, as_of: datetime, days: int = 30) -> None:
        """Clear the raw table of readings from ``as_of`` less ``days`` and
        before. Whole days are replaced by nothing and the day of the limit by
        what stays of it; no other file is touched."""
        limit = as_of - timedelta(days=days)
        old = self.readings().where(F.col("date") <= utc_date(F.lit(limit)))
        fate = old.groupBy("part", "date").agg(
            F.sum((F.col("timestamp") > F.lit(limit)).cast("long")).alias("stay"), F.count(F.lit(1)).alias("all"))
        for part, date, stay, _ in fate.where("stay < all").collect():
            kept = self.spark.createDataFrame([], schemas.TELEMETRY)
            if stay:  # read in full before its files are replaced
                here = old.where((F.col("part") == part) & (F.col("date") == F.lit(date)) & (F.col("timestamp") > F.lit(limit)))
                kept = here.drop("part", "date").checkpoint()
            kept.write.mode("overwrite").parquet(f"{self.raw}/part={part}/date={date}")

    def history(self) -> DataFrame:
        """One row per machine, sensor and UTC hour with all readings that ever
        arrived, and how many of them the raw table still has."""
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
        raw = self.readings().groupBy("machine_id", "sensor_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("raw_kept"))
        merged = self._read(self.summaries, _SUMMARIES).groupBy(*SENSOR_HOUR).agg(
            F.sum("readings").alias("readings"), (F.sum("total") / F.sum("usable")).alias("mean_value"),
            F.min("low").alias("min_value"), F.max("high").alias("max_value"))
        return merged.join(raw, SENSOR_HOUR, "left").fillna(0, ["raw_kept"])
