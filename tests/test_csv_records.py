"""CSV files are read by many tasks, and records keep their texts and positions."""

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dermaspark.sources.csv_records import read_records
from dermaspark.sources.exports import read_review_shards

# Made up for the test: texts with quotes, commas, blank lines and all kinds of line breaks.
TEXTS = ["plain", 'say "hi"', "a,b", "two\nlines", "\n\n", "\r\n,\r", '"', '""\n"', "ü€\n" * 12, " padded ", "x\ry", ""]
ROWS = [(str(i), TEXTS[i % len(TEXTS)], TEXTS[i * 5 % 7]) for i in range(200)]


def write(path, rows, line_end):
    with open(path, "w", encoding="utf-8", newline="") as out:
        csv.writer(out, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows([("id", "first\nname", "last"), *rows])


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("size", [23, 150, 1 << 20])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_wherever_the_file_is_split(spark, small_splits, size, line_end):
    small_splits(size)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part, rows in enumerate((ROWS[:90], [], ROWS[90:])):
        write(os.path.join(folder, f"part {part}.csv"), rows, line_end)
    found = read_records(spark, folder)
    assert found.columns == ["_record", "id", "first\nname", "last"]
    got = sorted((r[0], *(v or "" for v in r[1:])) for r in found.collect())
    assert got == [(i, *row) for i, row in enumerate(ROWS, start=1)]


def test_one_export_is_read_by_several_tasks(spark, small_splits):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "reviews.csv")
    write(path, [(str(i), "plain", "text") for i in range(200)], "\n")
    small_splits(os.path.getsize(path) // 4)
    found = read_review_shards(spark, [path])
    assert found.groupBy(F.spark_partition_id()).count().count() >= 4
    assert sorted(r.row_no for r in found.collect()) == list(range(1, 201))
