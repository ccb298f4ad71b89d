"""Records of CSV files that several tasks share.  File contents are made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest

from mercato.sources.csv_records import open_at_end
from mercato.sources.raw import read_csv


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_tasks_share_a_file_with_line_breaks_in_its_fields(spark, tmp_path, small_blocks, ending):
    draw = random.Random(5)
    pieces = ["\n", "\n\n", '"', '""', ",", '",', ',"', " ", "é", "word", "\r\n", "x" * 90]
    texts = ["".join(draw.choices(pieces, k=draw.choice([1, 5, 40]))) + "." for _ in range(400)]
    texts[200] = "line\n" * 600 + "."  # longer than several blocks
    for part in ("a", "b"):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as f:
            rows = csv.writer(f, lineterminator=ending)
            rows.writerow(["n", "the text", "last"])
            rows.writerows([f"{part}{i}", text, i] for i, text in enumerate(texts))
    df = read_csv(spark, str(tmp_path), position="place")
    got = df.orderBy("place").drop("place").collect()
    assert [tuple(row) for row in got] == [(f"{part}{i}", text, str(i)) for part in ("a", "b") for i, text in enumerate(texts)]
    tasks = df.selectExpr("spark_partition_id() as task").groupBy("task").count().collect()
    assert len(tasks) > 20 and max(task["count"] for task in tasks) < 400


def test_a_quote_within_plain_text_opens_no_field(spark, tmp_path):
    assert [open_at_end(x, False) for x in ('a,5" pipe', 'a,"5', '"a ""b""",c', '"a"" ', '"a" b,"', "")] == [False, True, False, True, True, False]
    assert [open_at_end(x, True) for x in ("", 'a""', 'a"', 'a","b', 'a"""')] == [True, True, False, True, False]
    (tmp_path / "t.csv").write_text('a,b\n5" pipe,1\n\n7,"x\ny"\n8,"open\n')
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "t.csv")).collect()] == [('5" pipe', "1"), ("7", "x\ny"), ("8", "open")]


def test_lines_may_end_in_a_carriage_return_alone(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b'a,b\r1,"x\ny"\r2,z\r')
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "t.csv")).collect()] == [("1", "x\ny"), ("2", "z")]
