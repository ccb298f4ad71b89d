"""The data-quality profile on hand-built tables and on cleaned tables.

The hand-built rows, dirty text included, are made up for the tests.
"""

from __future__ import annotations

from conftest import sample
from mercato import jobs
from mercato.operators.profile import profile_table


def _report(df, name="t"):
    return {(r.column_name, r.metric): (r.value, r.unwanted_chars) for r in profile_table(df, name).collect()}


def test_repeated_rows_count_nulls_as_equal(spark):
    df = spark.createDataFrame([("A", 0), ("A", 0), ("A", 0), ("B", 0), (None, 1), (None, 1)], "a string, b int")
    assert _report(df)[("*", "duplicate_rows")] == (3, None)


def test_nulls_and_unwanted_characters(spark):
    df = spark.createDataFrame([("são!", 1), ("maçã", None), ("a@b", 2), (None, 3)], "city string, n int")
    report = _report(df)
    assert report[("city", "nulls")] == (1, None)
    assert report[("n", "nulls")] == (1, None)
    assert report[("city", "unwanted_rows")] == (2, "!ãç")
    assert ("n", "unwanted_rows") not in report


def test_clean_columns_and_position_columns_are_left_out(spark):
    df = spark.createDataFrame([("ok", 1)], "name string, src_line long")
    report = _report(df)
    assert ("name", "unwanted_rows") not in report
    assert ("src_line", "nulls") not in report


def test_final_tables_hold_no_unwanted_characters(spark):
    rows = jobs.profile_cleaned_tables(spark, sample("odd")).collect()
    assert not [r for r in rows if r.metric == "unwanted_rows"]
    nulls = {(r.table_name, r.column_name): r.value for r in rows if r.metric == "nulls"}
    assert all(v == 0 for (t, _), v in nulls.items() if t in ("orders", "products"))


def test_a_table_is_read_once(spark, tmp_path):
    spark.createDataFrame([("são!", None), ("b", 1), ("b", 1)], "city string, n int").write.parquet(f"{tmp_path}/t")
    profile = profile_table(spark.read.parquet(f"{tmp_path}/t"), "t")
    assert profile._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert sorted(tuple(r)[1:] for r in profile.collect()) == [
        ("*", "duplicate_rows", 1, None), ("city", "nulls", 0, None), ("city", "unwanted_rows", 1, "!ã"), ("n", "nulls", 1, None),
    ]


def test_a_table_without_rows_has_zeros(spark):
    df = spark.createDataFrame([], "city string, `*` string, n int")
    assert _report(df) == {("city", "nulls"): (0, None), ("*", "nulls"): (0, None), ("n", "nulls"): (0, None), ("*", "duplicate_rows"): (0, None)}


def test_empty_texts_and_blank_rows_are_clean(spark):
    df = spark.createDataFrame([("", None), ("", None), (None, None), (None, None), (None, None)], "a string, b string")
    assert _report(df) == {("a", "nulls"): (3, None), ("b", "nulls"): (5, None), ("*", "duplicate_rows"): (3, None)}
