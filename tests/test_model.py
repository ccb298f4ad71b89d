"""The review-score model learns a planted signal and holds up on the real tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import sample
from mercato import jobs
from mercato.plans.model import held_out_rmse, review_score_model


def test_model_learns_delay_effect_on_held_out_orders(spark):
    # Made-up orders for the test: late deliveries get low scores.
    orders, items, payments, reviews = [], [], [], []
    for i in range(600):
        late = (i * 7) % 10 < 3
        purchase = dt.datetime(2022, 1, 1) + dt.timedelta(days=i % 300)
        estimated = purchase + dt.timedelta(days=20)
        delivered = estimated + dt.timedelta(days=(5 + i % 10) if late else -(i % 10))
        oid = f"o{i}"
        orders.append((oid, f"c{i}", "delivered", purchase, purchase, purchase, delivered, estimated))
        items.append((oid, 1, "p1", "s1", None, Decimal(10 + i % 50), Decimal(5)))
        payments.append((oid, 1, "credit_card", 1 + i % 5, Decimal(15 + i % 50)))
        reviews.append((f"r{i}", oid, 1 + (i % 2) if late else 4 + (i % 2), purchase, purchase))
    o = spark.createDataFrame(orders, "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    it = spark.createDataFrame(items, "order_id string, order_item_id bigint, product_id string, seller_id string, shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2)")
    p = spark.createDataFrame(payments, "order_id string, payment_sequential bigint, payment_type string, payment_installments bigint, payment_value decimal(12,2)")
    r = spark.createDataFrame(reviews, "review_id string, order_id string, review_score bigint, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")
    m = held_out_rmse(review_score_model(o, it, p, r)).first()
    assert m.test_orders > 50
    assert m.model_rmse < 0.6 * m.mean_rmse


def test_model_on_real_tables_is_no_worse_than_the_mean(spark):
    predictions = jobs.review_score_model(spark, sample("sf0.01"))
    assert set(predictions.columns) == {"order_id", "review_score", "predicted_score", "is_test"}
    m = held_out_rmse(predictions).first()
    assert m.model_rmse <= 1.02 * m.mean_rmse
