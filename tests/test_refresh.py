"""Saved tables after several deliveries equal one pass over all of them.  Changed rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import sample, same_rows
from mercato.operators.cleaners import CLEANERS
from mercato.operators.reconcile import reconcile
from mercato.plans import refresh
from mercato.plans.tables import Marketplace


@pytest.fixture(scope="module")
def raw(spark):
    return dict(Marketplace(spark, sample("odd")).raw)


def one_pass(raw):
    return reconcile({name: CLEANERS[name](df) for name, df in raw.items()})


def assert_same(got, expected):
    assert set(got) == set(expected)
    for name, df in expected.items():
        assert got[name].columns == df.columns
        assert same_rows(got[name].collect(), df.collect()), name


def test_any_split_gives_the_tables_of_one_pass(spark, raw, tmp_path):
    # Rows are dealt by a hash, so later deliveries hold earlier records, partners of waiting rows and copies of saved rows.
    part = {name: F.pmod(F.xxhash64(*df.columns), F.lit(3)) for name, df in raw.items()}
    for i in range(3):
        saved = refresh.take_delivery(spark, {name: df.where(part[name] == i) for name, df in raw.items()}, f"part {i}", str(tmp_path))
        so_far = {name: df.where(part[name] <= i) for name, df in raw.items()}
        assert_same(saved, one_pass(so_far))


def test_a_delivery_counts_once_and_a_stopped_one_not_at_all(spark, raw, tmp_path, monkeypatch):
    root, few = str(tmp_path), {name: df for name, df in raw.items() if name != "sellers"}
    expected = {name: df.count() for name, df in refresh.take_delivery(spark, few, "a", root).items()}
    assert {name: df.count() for name, df in refresh.take_delivery(spark, few, "a", root).items()} == expected
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "STATE", "no schema")  # stops the run just before its last write
        with pytest.raises(Exception):
            refresh.take_delivery(spark, {"sellers": raw["sellers"]}, "b", root)
    assert {name: df.count() for name, df in refresh.SavedTables(spark, root).final().items()} == expected
    # Sellers come last, so lines and coordinates that were saved without a partner table are trimmed now.
    assert_same(refresh.take_delivery(spark, {"sellers": raw["sellers"]}, "b", root), one_pass(raw))


def test_a_delivery_writes_only_what_it_can_change(spark, raw, tmp_path):
    late = {"orders", "items", "payments", "reviews"}
    half = {name: F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0 for name in late}
    first = {name: df.where(~half[name]) if name in late else df for name, df in raw.items()}
    refresh.take_delivery(spark, first, "a", str(tmp_path))
    before = refresh.SavedTables(spark, str(tmp_path)).folders
    assert_same(refresh.take_delivery(spark, {name: raw[name].where(half[name]) for name in late}, "b", str(tmp_path)), one_pass(raw))
    after = refresh.SavedTables(spark, str(tmp_path)).folders
    # Sellers, products and their partners are as before; lines that wait for a seller wait on.
    assert {k for k in before if before[k] == after[k]} >= {("geolocation", "final"), ("geolocation", "waiting"), ("product_categories", "final"), ("customers", "first")}
    # What was saved of customers stays, and those with a new order are added.
    assert all(after[k][:-1] == before[k] for k in (("customers", "final"), ("items", "final"), ("items", "waiting"), ("sellers", "final")))


def test_tables_without_a_partner_table_stay(spark, raw, tmp_path):
    refresh.take_delivery(spark, {"payments": raw["payments"]}, "a", str(tmp_path))
    few = {name: raw[name] for name in ("payments", "products")}
    assert_same(refresh.take_delivery(spark, {"products": raw["products"]}, "b", str(tmp_path)), one_pass(few))


def test_an_earlier_record_gives_way_to_the_first(spark, tmp_path):
    schema = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string, src_line long"
    late, first = ("c", "u", "1", "town", "sp", 9), ("c", "u", "123456", "town", "sp", 2)
    assert refresh.take_delivery(spark, {"customers": spark.createDataFrame([late], schema)}, "a", str(tmp_path))["customers"].count() == 1
    # The first record has a bad zip, so none is left.
    assert refresh.take_delivery(spark, {"customers": spark.createDataFrame([first], schema)}, "b", str(tmp_path))["customers"].count() == 0
