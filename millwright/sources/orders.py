"""Purchase orders from suppliers' CSV files."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The fields of an order and their types.
FIELDS = {
    "po_id": "string", "part_number": "string", "supplier": "string", "quantity_ordered": "int",
    "unit_cost_usd": "double", "order_date": "date", "expected_delivery": "date", "notes": "string",
}
#: How values of a type are written.
FORMS = {"int": r"^[+-]?[0-9]+$", "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}


def split_records(content: str) -> Iterator[tuple[str, list[str | None], bool]]:
    """The records of one CSV file after its header: each one's text, its
    values in the order of ``FIELDS`` (empty: None) and whether it has as many
    fields as the header."""
    taken: list[str] = []

    def lines():
        for line in io.StringIO(content.removeprefix("﻿"), newline=""):
            taken.append(line)
            yield line

    csv.field_size_limit(sys.maxsize)
    header = None
    for record in csv.reader(lines()):
        text = "".join(taken).rstrip("\r\n")
        taken.clear()
        if not record:
            continue
        if header is None:
            header = record
            continue
        values = dict(zip(header, record, strict=False))
        yield text, [values.get(name) or None for name in FIELDS], len(record) == len(header)


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for file_id, received_at, content in frame.itertuples(index=False):
            rows = [(file_id, received_at, i, *r) for i, r in enumerate(split_records(content or ""))]
            yield pd.DataFrame(rows, columns=["file_id", "received_at", "line", "record", "fields", "complete"])


def order_records(files: DataFrame) -> DataFrame:
    """Every record of the files, typed, with its ``file_id``, ``record`` text
    and ``good``: false if the number of fields, the order's id or a value's
    form is wrong."""
    raw = files.select("file_id", "received_at", "content").mapInPandas(
        _parse, "file_id long, received_at timestamp, line int, record string, fields array<string>, complete boolean")
    text = {name: F.col("fields")[i] for i, name in enumerate(FIELDS)}
    typed = {n: text[n].try_cast(t) if t == "string" else F.when(text[n].rlike(FORMS[t]), text[n].try_cast(t))
             for n, t in FIELDS.items()}
    good = F.col("complete") & text["po_id"].isNotNull()
    for name in FIELDS:
        good = good & (text[name].isNull() | typed[name].isNotNull())
    return raw.select("file_id", "received_at", "line", "record", *(c.alias(n) for n, c in typed.items()), good.alias("good"))


def load_orders(spark: SparkSession, files: DataFrame, out: str) -> DataFrame:
    """Write the newest good record of every order to ``<out>/orders`` and the
    bad records to ``<out>/rejected``; returns the orders.

    The newest is the last one in the file received last (ties: the highest
    ``file_id``). The files are parsed once.
    """
    order_records(files).write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    records.where(~F.col("good")).select("file_id", "record").write.mode("overwrite").parquet(f"{out}/rejected")
    newest = F.max_by(F.struct(*FIELDS), F.struct("received_at", "file_id", "line")).alias("o")
    records.where("good").groupBy(F.col("po_id").alias("_id")).agg(newest).select("o.*").write.mode("overwrite").parquet(f"{out}/orders")
    return spark.read.parquet(f"{out}/orders")
