"""Headed CSV files as typed tables, each large file read by many tasks.

A quoted field may hold line breaks, so a line is not always a record, and a
task that starts in the middle of a file can't tell by itself. Spark's reader
therefore takes such a file whole. Here, a first pass counts the quotes in every
block of a file: after an even number of them, a line begins a record. With
that, each task puts the records of its own blocks together. Only the pieces of
records that run over the edge of a block, two a block at most, are joined
afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.sources.files import reload_tables

_FIELDS = {"header": "false", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_BLOCK = ["file", "start"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file and the start of the block it lies in."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")


def _blocks(lines: DataFrame) -> DataFrame:
    """For every block, whether it begins within quotes, and its file's header."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    first = F.min_by("value", "line")  # lines keep their order within a block
    sums = lines.withColumn("line", F.monotonically_increasing_id()).groupBy(*_BLOCK).agg(F.sum(quotes).alias("quotes"), first.alias("first"))
    by_file = Window.partitionBy("file").orderBy("start")
    before = F.coalesce(F.sum("quotes").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    header = F.regexp_replace(F.first("first").over(by_file), r"^\x{FEFF}|\r\z", "")
    return sums.select(*_BLOCK, (before % 2 == 1).alias("inside"), header.alias("header"))


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines, in order within their blocks, to records. ``piece`` is 0 for a
    whole record, 1 for the beginning of one and 2 for what goes on from the
    block before. The header is left out."""
    block, held, inside, piece, header = None, [], False, 0, None

    def row(text: list[str], kind: int) -> tuple:
        return (*block, header, kind, "\n".join(text))

    for batch in batches:
        out = []
        rows = batch.to_pydict() if batch.num_rows else {"file": []}
        quotes = pc.count_substring(batch.column("value"), '"').to_numpy(zero_copy_only=False)
        for i, file in enumerate(rows["file"]):
            if (file, rows["start"][i]) != block:
                if held:
                    out.append(row(held, piece or 1))
                block, held, inside, header = (file, rows["start"][i]), [], rows["inside"][i], rows["header"][i]
                piece = 2 if inside else 0
                if block[1] == 0:  # the header line
                    continue
            held.append(rows["value"][i])
            inside ^= bool(quotes[i] & 1)
            if not inside:
                out.append(row(held, piece))
                held, piece = [], 0
        yield _batch(out)
    if held:
        yield _batch([row(held, piece or 1)])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["file", "start", "header", "piece", "record"])


def _records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """The records of all files, as text, each with its file's ``header``."""
    # One small row for each block of a file, so the blocks always fit into a broadcast.
    found = lines.join(F.broadcast(blocks), _BLOCK).select(*_BLOCK, "inside", "header", "value").mapInArrow(
        _put_together, "file string, start long, header string, piece int, record string").checkpoint()
    by_file = Window.partitionBy("file").orderBy("start", F.desc("piece"))
    number = F.sum(F.when(F.col("piece") == 1, 1).otherwise(0)).over(by_file)
    parts = F.array_sort(F.collect_list(F.struct("start", "record")))
    pieces = found.where("piece > 0").withColumn("number", number).groupBy("file", "number", "header").agg(
        F.array_join(F.transform(parts, lambda part: part["record"]), "\n").alias("record"))
    records = found.where("piece = 0").select("header", "record").unionByName(pieces.select("header", "record"))
    return records.select("header", F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")


def _typed(value: Column, kind: str) -> Column:
    return F.nullif(value, F.lit("")).try_cast(kind)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The CSV files at ``path`` as a table of ``schema``.

    Columns are found by the names in each file's header line, in whatever
    order; absent ones are null, further ones are left out. Quotes in quoted
    fields are doubled. Records end in a line feed, with or without a carriage
    return. Null and empty text both come back as null, and so does text that
    doesn't fit its column's type; all other text comes back unchanged.
    """
    lines = _lines(spark, path)
    blocks = _blocks(lines).checkpoint()
    parsed = F.lit(None).cast(schema)
    for (header,) in blocks.select("header").distinct().collect():
        names = next(csv.reader([header]))
        fields = F.from_csv("record", ", ".join(f"c{i} STRING" for i in range(len(names))), _FIELDS)
        row = F.struct(*(
            (_typed(fields[f"c{names.index(f.name)}"], f.dataType.simpleString()) if f.name in names else F.lit(None).cast(f.dataType))
            .alias(f.name) for f in schema.fields))
        parsed = F.when(F.col("header") == header, row).otherwise(parsed)
    return _records(lines, blocks).select(parsed.alias("row")).select("row.*")


def column_report(df: DataFrame) -> DataFrame:
    """For every column, the table's rows, those with a value, and the number
    of different values."""
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns))
    values = df.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"))


def load_csv_tables(spark: SparkSession, sources: dict[str, str], schemas: dict[str, StructType], target: str) -> DataFrame:
    """Set up tables from CSV files: each table in ``sources`` is read with
    its schema and replaces the copy below ``target``. Returns
    :func:`column_report` of every table as written, with its ``table_name``. A
    table that can't be read keeps its old copy and is not in the report."""
    loaded = reload_tables(spark, sources, target, lambda name, path: read_csv_table(spark, path, schemas[name]))
    names = [row["table_name"] for row in loaded.where("status = 'ok'").collect()]
    columns = "table_name STRING, column_name STRING, row_count BIGINT, filled BIGINT, distinct_values BIGINT"
    report = spark.createDataFrame([], columns)
    for name in names:
        table = spark.read.schema(schemas[name]).parquet(f"{target}/{name}")
        report = report.unionByName(column_report(table).withColumn("table_name", F.lit(name)))
    return report
