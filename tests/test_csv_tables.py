"""CSV files read by many tasks give what a single reader gives. All values are
made up for the tests."""

from __future__ import annotations

import csv
import random
from collections import Counter
from datetime import date

import pytest

from millwright.sources.csv_tables import column_report, read_csv_table
from pyspark.sql.types import _parse_datatype_string

SCHEMA = "id INT, note STRING, day DATE, cost DOUBLE"


@pytest.fixture
def small_blocks(spark):
    """Files are cut every few hundred bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "300")
    spark.conf.set(names[1], "0")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _write(path, names, rows, end="\n", mark=""):
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(mark)
        writer = csv.writer(file, lineterminator=end)
        writer.writerow(names)
        writer.writerows([[row[name] for name in names] for row in rows])


def _row(i, note, day="2026-03-02", cost="1.5"):
    return {"id": i, "note": note, "day": day, "cost": cost, "more": "x"}


def test_many_tasks_read_quoted_line_breaks_like_one_reader(spark, tmp_path, small_blocks):
    pick = random.Random(3)
    parts = ["a", " ", ",", '"', "\n", "\r\n", "\r", "\\", "é", "\n\n", '""', "long " * 30]
    rows = [_row(i, "".join(pick.choices(parts, k=pick.randint(0, 9)))) for i in range(600)]
    rows[300] = _row(300, "over\n many\n blocks " * 200)
    folder = tmp_path / "csv"
    folder.mkdir()
    _write(folder / "one.csv", ["id", "note", "day", "cost"], rows[:400])
    _write(folder / "two.csv", ["more", "cost", "note", "id"], rows[400:], "\r\n", "\ufeff")
    df = read_csv_table(spark, str(folder), _parse_datatype_string(SCHEMA))
    assert spark.read.text(str(folder)).rdd.getNumPartitions() > 50
    want = Counter((r["id"], r["note"] or None, date(2026, 3, 2) if r["id"] < 400 else None, 1.5) for r in rows)
    assert Counter(tuple(r) for r in df.collect()) == want


def test_values_that_do_not_fit_and_files_without_records(spark, tmp_path):
    path = tmp_path / "t.csv"
    _write(path, ["id", "note", "day", "cost"], [_row("x", " a ", "2026-02-30", "1e3"), _row(2, "", "", ""), _row(" 3", "NULL")])
    got = read_csv_table(spark, str(path), _parse_datatype_string(SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(None, " a ", None, 1000.0), (2, None, None, None), (3, "NULL", date(2026, 3, 2), 1.5)]
    _write(path, ["id", "note"], [])
    assert read_csv_table(spark, str(path), _parse_datatype_string(SCHEMA)).count() == 0


def test_column_report(spark):
    df = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (2, None)], "n INT, t STRING")
    assert sorted(map(tuple, column_report(df).collect())) == [("n", 4, 3, 2), ("t", 4, 3, 2)]
