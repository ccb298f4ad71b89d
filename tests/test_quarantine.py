"""Rejected rows: each with the first rule that drops it, and none that cleaning keeps.  Rows are made up for the tests."""

from __future__ import annotations

import pytest

from conftest import sample
from mercato import jobs
from mercato.operators.quarantine import rejected_rows
from mercato.schema import RAW_NAME, RAW_SCHEMAS


def reasons(spark, name, *raw):
    df = spark.createDataFrame([tuple(r) for r in raw], RAW_SCHEMAS[RAW_NAME[name]])
    return {(r[0], r.reason) for r in rejected_rows(name, df).collect()}


def test_the_first_failing_rule_of_an_order_names_the_reason(spark):
    day = [f"2022-01-0{i} 10:00:00" for i in range(1, 7)]

    def order(name, *times, status="delivered"):
        return (name, "c", status, *times)

    got = reasons(
        spark,
        "orders",
        order("fine", *day[:5]),
        order("late", day[0], day[1], day[2], day[4], day[3]),
        order("late and more", day[1], day[0], day[2], day[4], day[3]),
        order("disorder", day[1], day[0], day[2], day[3], day[4]),
        order("unparsed", day[0], "n/a", day[2], day[4], day[3]),
        order("no status", *day[:5], status=None),
    )
    assert got == {("disorder", "time_order"), ("late", "late"), ("late and more", "time_order"), ("no status", "incomplete"), ("unparsed", "time_missing")}


def test_repeats_are_told_from_first_records(spark):
    got = reasons(
        spark,
        "customers",
        ("a", "u", "123456", "x", "sp", 1),  # first, though its zip is bad
        ("a!", "u", "123", "x", "sp", 2),
        ("a", "u", "123", "x", "sp", 3),
        ("b", "u", "123", "x", "sp", 4),
    )
    assert got == {("a", "duplicate"), ("a", "zip"), ("a!", "duplicate")}
    place = (1.0, 1.0, "x", "sp")
    readings = [("1", *place), ("01", 1.0, 1.0, "x", "SP"), ("00001", 1.0, 1.0, "x!", "spx"), (None, *place), ("1", 91.0, *place[1:]), ("1", None, *place[1:])]
    rejected = rejected_rows("geolocation", spark.createDataFrame(readings, RAW_SCHEMAS["geolocation"])).collect()
    assert sorted(r.reason for r in rejected) == ["coordinates", "coordinates", "duplicate", "duplicate", "zip"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_counts_add_up_to_what_cleaning_drops(spark, folder):
    rejected = {}
    for row in jobs.quarantine_rejected_rows(spark, sample(folder)).collect():
        rejected[row.table_name] = rejected.get(row.table_name, 0) + row.rejected_rows
    for row in jobs.clean_all_tables(spark, sample(folder)).collect():
        assert rejected.get(row.table_name, 0) == row.raw_rows - row.cleaned_rows, row.table_name
