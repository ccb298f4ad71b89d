"""Approximate summaries stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import sample
from mercato import jobs
from mercato.plans.approx import approx_top_sellers


def test_distinct_customers_within_five_percent(spark):
    folder = sample("sf0.01")
    exact = {r.customer_state: r for r in jobs.state_orders(spark, folder).collect()}
    for r in jobs.approx_state_customers(spark, folder).collect():
        e = exact[r.customer_state]
        assert r.total_orders == e.total_orders
        assert abs(r.unique_customers_approx - e.unique_customers) <= 0.05 * e.unique_customers


def test_delay_quantiles_within_one_percent_of_rank(spark):
    folder = sample("sf0.01")
    parsed = jobs.parsed_orders(spark, folder)
    customers = jobs.final_customers(spark, folder)
    delays = (
        parsed.where(F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .select("customer_state", F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")).alias("d"))
    )
    by_state = {}
    for r in delays.collect():
        by_state.setdefault(r.customer_state, []).append(r.d)
    for r in jobs.approx_delay_quantiles(spark, folder).collect():
        values = sorted(by_state[r.customer_state])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_heavy_sellers_include_every_seller_above_one_percent(spark):
    rows = [("hot",)] * 300 + [("warm",)] * 12 + [(f"s{i}",) for i in range(700)]
    items = spark.createDataFrame(rows, "seller_id string")
    got = {r.seller_id: r.line_count_approx for r in approx_top_sellers(items).collect()}
    n = len(rows)
    assert got["hot"] == 300 and got["warm"] == 12
    assert all(c >= 0.005 * n for c in got.values())
