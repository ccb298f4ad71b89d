"""Semantics of the analytical queries on small hand-built final tables, and their ordering.

The hand-built rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import sample
from mercato import jobs
from mercato.plans import analytics as A

D = dt.datetime


@pytest.fixture(scope="module")
def tiny(spark):
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", D(2022, 1, 5), D(2022, 1, 5), D(2022, 1, 6), D(2022, 1, 9, 23, 59), D(2022, 1, 20)),
            ("o2", "c1", "delivered", D(2022, 2, 1), D(2022, 2, 1), D(2022, 2, 2), None, D(2022, 2, 20)),
        ],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    items = spark.createDataFrame(
        [
            ("o1", 1, "p1", "s1", None, Decimal("10.00"), Decimal("1.00")),
            ("o1", 2, "p1", "s1", None, Decimal("10.00"), Decimal("1.00")),
            ("o1", 3, "p2", "s1", None, Decimal("5.00"), Decimal("0.00")),
        ],
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2)",
    )
    payments = spark.createDataFrame(
        [("o1", 1, "credit_card", 1, Decimal("20")), ("o1", 2, "voucher", 1, Decimal("3")), ("o1", 3, "voucher", 1, Decimal("2"))],
        "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, payment_value decimal(12,2)",
    )
    customers = spark.createDataFrame(
        [("c1", "u1", "01000", "city", "SP"), ("c2", "u2", "02000", "town", "RJ")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    )
    reviews = spark.createDataFrame(
        [("r1", "o1", 4, D(2022, 1, 10, 0, 1), D(2022, 1, 11))],
        "review_id string, order_id string, review_score bigint, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz",
    )
    products = spark.createDataFrame(
        [("p1", "toys", 10.0, 100.0, 1.0, 500.0, 10.0, 10.0, 10.0)],
        "product_id string, product_category_name string, product_name_length double, product_description_length double, "
        "product_photos_qty double, product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double",
    )
    return dict(orders=orders, items=items, payments=payments, customers=customers, reviews=reviews, products=products)


def test_order_details_fans_out_lines_times_payments(tiny):
    rows = A.order_details(tiny["orders"], tiny["items"], tiny["payments"]).collect()
    assert sum(r.order_id == "o1" for r in rows) == 9
    assert [r for r in rows if r.order_id == "o2"][0].price is None


def test_customer_orders_revenue_counts_joined_rows(tiny):
    got = {r.customer_id: (r.total_orders, r.total_revenue)
           for r in A.customer_orders_revenue(tiny["customers"], tiny["orders"], tiny["items"]).collect()}
    assert got == {"c1": (4, 25.0), "c2": (0, None)}


def test_customers_pair_with_every_coordinate_of_their_zip(spark, tiny):
    readings = spark.createDataFrame(
        [("01000", 1.0, 2.0), ("01000", 1.0, 2.0), ("01000", 3.0, 4.0), (None, 5.0, 6.0)],
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double",
    )
    got = sorted(A.customer_locations(tiny["customers"], readings).collect())
    assert [tuple(r) for r in got[:3]] == [("c1", "city", 1.0, 2.0), ("c1", "city", 1.0, 2.0), ("c1", "city", 3.0, 4.0)]
    assert [tuple(r) for r in got[3:]] == [("c2", "town", None, None)]


def test_customer_reviews_count_orders_without_review_as_none(tiny):
    assert [tuple(r) for r in A.customer_reviews(tiny["orders"], tiny["reviews"]).collect()] == [("c1", 4.0, 1)]
    unreviewed = A.customer_reviews(tiny["orders"], tiny["reviews"].limit(0)).collect()
    assert [tuple(r) for r in unreviewed] == [("c1", None, 0)]


def test_purchases_count_lines_of_known_products(tiny):
    got = A.customer_category_purchases(tiny["customers"], tiny["orders"], tiny["items"], tiny["products"]).collect()
    assert [tuple(r) for r in got] == [("c1", "toys", 2)]


def test_top_customers_sum_prices_without_freight(tiny):
    got = A.top_customers(tiny["customers"], tiny["orders"], tiny["items"]).collect()
    assert [tuple(r) for r in got] == [("c1", 25.0)]


def test_revenue_contribution_multiplies_by_line_number(tiny):
    got = A.product_revenue_contribution(tiny["items"], tiny["products"]).collect()
    assert [(r.product_id, r.revenue_contribution) for r in got] == [("p1", 30.0)]


def test_review_timing_counts_calendar_days(tiny):
    got = A.review_timing(tiny["reviews"], tiny["orders"]).collect()
    assert [(r.review_id, r.days_to_review) for r in got] == [("r1", 1)]


def test_delay_is_calendar_days_from_estimate(tiny):
    got = {r.order_id: r.delay_days for r in A.order_delays(tiny["orders"]).collect()}
    assert got == {"o1": -11}


def test_recency_and_rfm_with_a_pinned_date(tiny):
    rec = A.customer_recency(tiny["orders"], "2024-01-01").collect()
    assert [(r.customer_id, r.days_since_last_order) for r in rec] == [("c1", 699)]
    rfm = A.customer_rfm(tiny["orders"], tiny["items"], "2024-01-01").collect()
    assert [(r.customer_id, r.recency_days, r.frequency, r.monetary) for r in rfm] == [("c1", 699, 2, 25.0)]


def test_size_freight_averages_over_sold_lines(tiny):
    got = A.product_size_freight(tiny["products"], tiny["items"]).collect()
    assert [(r.product_id, r.avg_weight, r.avg_freight_value) for r in got] == [("p1", 500.0, 1.0)]


def test_states_count_orders_lines_and_delays(tiny):
    customers, orders, items = tiny["customers"], tiny["orders"], tiny["items"]
    # Both orders are of one customer in SP; three lines cost 10, 10 and 5; one order came 11 days early, one not at all.
    assert [tuple(r) for r in A.state_orders(customers, orders).collect()] == [("SP", 2, 1)]
    assert [tuple(r) for r in A.state_order_value(customers, orders, items).collect()] == [("SP", 25 / 3)]
    assert [tuple(r) for r in A.state_delays(orders, customers).collect()] == [("SP", -11.0)]
    assert [tuple(r) for r in A.delay_by_review_score(tiny["reviews"], orders).collect()] == [(4, -11.0)]


def test_retention_counts_people_not_customer_ids(spark):
    customers = spark.createDataFrame(
        [("c1", "u1", "SP"), ("c2", "u1", "SP"), ("c3", "u2", "SP"), ("c4", "u3", "RJ")],
        "customer_id string, customer_unique_id string, customer_state string",
    )
    orders = spark.createDataFrame(
        [("o1", "c1"), ("o2", "c2"), ("o3", "c3"), ("o4", "c4"), ("o5", "c4")], "order_id string, customer_id string"
    )
    got = {r.customer_state: (r.buyers, r.repeat_buyers, r.repeat_share) for r in A.customer_retention(customers, orders).collect()}
    assert got == {"SP": (2, 1, 0.5), "RJ": (1, 1, 1.0)}


def _is_sorted(values, descending=False):
    return values == sorted(values, reverse=descending)


ORDERED = [
    ("products_per_category", "product_count", True),
    ("customer_frequency", "order_count", True),
    ("customer_recency", "days_since_last_order", False),
    ("product_revenue_contribution", "revenue_contribution", True),
    ("state_orders", "total_orders", True),
    ("state_order_value", "avg_order_value", True),
    ("state_delays", "avg_delay_days", True),
    ("payment_types", "payment_count", True),
    ("payment_installments", "count", True),
    ("review_score_distribution", "review_score", True),
    ("delay_by_review_score", "review_score", True),
    ("customer_category_purchases", "total_purchases", True),
    ("product_size_freight", "avg_freight_value", True),
    ("monthly_sales", "month", False),
    ("review_score_by_price", "price", False),
    ("multi_item_orders", "items_in_order", True),
    ("category_sales_english", "total_revenue", True),
    ("customer_retention", "buyers", True),
]


@pytest.mark.parametrize("name,column,descending", ORDERED)
def test_results_come_sorted(spark, name, column, descending):
    rows = getattr(jobs, name)(spark, sample("sf0.001")).collect()
    values = [r[column] for r in rows if r[column] is not None]
    assert _is_sorted(values, descending)


def test_top_lists_break_ties_by_id(spark):
    folder = sample("sf0.01")
    top = jobs.top_products(spark, folder).collect()
    assert len(top) == 10
    assert [(-r.total_sold, r.product_id) for r in top] == sorted((-r.total_sold, r.product_id) for r in top)
    spend = jobs.top_customers(spark, folder).collect()
    assert [(-r.total_spent, r.customer_id) for r in spend] == sorted((-r.total_spent, r.customer_id) for r in spend)


def test_results_do_not_depend_on_partitioning(spark):
    folder = sample("odd")
    before = sorted(map(tuple, jobs.seller_performance(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, jobs.seller_performance(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
