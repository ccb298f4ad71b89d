"""Reports on sold lines, on small hand-built tables.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import sample
from mercato import jobs
from mercato.plans import sales

D = dt.datetime


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("slice_size", [1000, 1])
def test_pairs_count_orders_once(spark, monkeypatch, slice_size):
    monkeypatch.setattr(sales, "BASKET_SLICE", slice_size)  # a slice of 1 cuts every order
    lines = [("o1", "a"), ("o1", "b"), ("o1", "b"), ("o1", "c"), ("o2", "b"), ("o2", "a"), ("o3", "a"), ("o4", "d"), ("o5", None), (None, "a")]
    got = rows(sales.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string")))
    # Four orders hold a product: a is in three, b in two, c in one.
    assert got == [("a", "b", 2, 3, 2, 2 * 4 / 6), ("a", "c", 1, 3, 1, 4 / 3), ("b", "c", 1, 2, 1, 2.0)]


def test_bands_start_at_their_lower_end_and_keep_unknown_places(spark):
    step = 180 / 3.141592653589793 / sales.EARTH_RADIUS_KM  # degrees of latitude in a kilometre
    places = spark.createDataFrame(
        [("s", 0.0, 0.0), ("near", 99.9 * step, 0.0), ("far", 100.1 * step, 0.0), ("far", 100.1 * step, 0.0)],
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double",
    )
    customers = spark.createDataFrame([("c1", "s"), ("c2", "near"), ("c3", "far"), ("c4", "lost")], "customer_id string, customer_zip_code_prefix string")
    orders = spark.createDataFrame(
        [(f"o{i}", f"c{i}", D(2022, 1, 1, 23), D(2022, 1, 1 + i, 1) if i < 3 else None) for i in range(1, 5)],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz",
    )
    items = spark.createDataFrame(
        [("o1", "x", Decimal(1)), ("o1", "x", Decimal(1)), ("o2", "x", Decimal(4)), ("o3", "x", Decimal(5)), ("o4", "x", Decimal(6)), ("o1", "unknown", Decimal(9))],
        "order_id string, seller_id string, freight_value decimal(12,2)",
    )
    sellers = spark.createDataFrame([("x", "s"), ("x", "s")], "seller_id string, seller_zip_code_prefix string")
    got = rows(sales.freight_by_distance(items, orders, customers, sellers, places))
    assert got == [(0, 3, 2.0, 4 / 3), (100, 1, 5.0, None), (None, 1, 6.0, None)]


def test_an_order_counts_once_per_pair_of_states(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", D(2022, 1, 5), D(2022, 1, 3)), ("o2", "c1", D(2022, 1, 1), D(2022, 1, 5)), ("o3", "c1", None, D(2022, 1, 5))],
        "order_id string, customer_id string, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    items = spark.createDataFrame([("o1", "s1"), ("o1", "s1"), ("o1", "s2"), ("o1", "s3"), ("o2", "s1"), ("o3", "s1")], "order_id string, seller_id string")
    sellers = spark.createDataFrame([("s1", "SP"), ("s1", "SP"), ("s2", "SP"), ("s3", None)], "seller_id string, seller_state string")
    customers = spark.createDataFrame([("c1", "RJ"), ("c1", "RJ")], "customer_id string, customer_state string")
    assert rows(sales.seller_state_delays(orders, items, sellers, customers)) == [("SP", "RJ", 2, 1, -1.0), (None, "RJ", 1, 1, 2.0)]


def test_lookups_keep_every_line_once(spark):
    lines = spark.createDataFrame([("a", i) for i in range(50)] + [("a", 0), ("b", 1), (None, 2)], "k string, n int")
    table = spark.createDataFrame([("a", "y", None), ("a", "x", 3), ("c", "z", 1), (None, "w", 1)], "k string, v string, w int")
    got = rows(sales.look_up(lines, table, "k", "v", "w"))
    assert got == sorted([("a", i, "x", 3) for i in range(50)] + [("a", 0, "x", 3), ("b", 1, None, None), (None, 2, None, None)], key=str)


def test_sales_table_sums_to_monthly_sales(spark, tmp_path):
    folder = sample("odd")
    jobs.sales_table(spark, folder, str(tmp_path / "sales"))
    again = jobs.sales_table(spark, folder, str(tmp_path / "sales"))
    per_month = {r[0]: (r[1], r[2]) for r in again.groupBy("month").agg({"*": "count", "price": "sum"}).select("month", "count(1)", "sum(price)").collect()}
    assert {m: (n, float(s)) for m, (n, s) in per_month.items()} == {r.month: (r.total_orders, r.total_revenue) for r in jobs.monthly_sales(spark, folder).collect()}
    assert again.where("order_payment is not null and avg_review_score is not null").count() > 0
