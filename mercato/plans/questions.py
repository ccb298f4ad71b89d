"""All business questions answered from one saved set of final tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from mercato.functions.columns import pack_ids, unpack_ids
from mercato.plans import analytics as A
from mercato.plans.batch import each_table, read_final_tables
from mercato.sources.sinks import write_parquet

# Question -> its function and the final tables that it takes, in order.
QUESTIONS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "purchase_date_range": (A.purchase_date_range, ("orders",)),
    "price_range": (A.price_range, ("items",)),
    "products_per_category": (A.products_per_category, ("products",)),
    "orders_per_status": (A.orders_per_status, ("orders",)),
    "customer_locations": (A.customer_locations, ("customers", "geolocation")),
    "order_details": (A.order_details, ("orders", "items", "payments")),
    "delay_and_review": (A.delay_and_review, ("orders", "reviews")),
    "product_price_freight": (A.product_price_freight, ("items",)),
    "customer_orders_revenue": (A.customer_orders_revenue, ("customers", "orders", "items")),
    "category_dimensions": (A.category_dimensions, ("products",)),
    "review_score_counts": (A.review_score_counts, ("reviews",)),
    "customer_reviews": (A.customer_reviews, ("orders", "reviews")),
    "customer_frequency": (A.customer_frequency, ("orders",)),
    "customer_recency": (A.customer_recency, ("orders",)),
    "top_products": (A.top_products, ("items",)),
    "product_revenue_contribution": (A.product_revenue_contribution, ("items", "products")),
    "state_orders": (A.state_orders, ("customers", "orders")),
    "state_order_value": (A.state_order_value, ("customers", "orders", "items")),
    "order_delays": (A.order_delays, ("orders",)),
    "state_delays": (A.state_delays, ("orders", "customers")),
    "payment_types": (A.payment_types, ("payments",)),
    "payment_installments": (A.payment_installments, ("payments",)),
    "review_score_distribution": (A.review_score_distribution, ("reviews",)),
    "delay_by_review_score": (A.delay_by_review_score, ("reviews", "orders")),
    "customer_category_purchases": (A.customer_category_purchases, ("customers", "orders", "items", "products")),
    "top_customers": (A.top_customers, ("customers", "orders", "items")),
    "product_size_freight": (A.product_size_freight, ("products", "items")),
    "monthly_sales": (A.monthly_sales, ("orders", "items")),
    "review_score_by_price": (A.review_score_by_price, ("items", "reviews")),
    "multi_item_orders": (A.multi_item_orders, ("items",)),
    "review_timing": (A.review_timing, ("reviews", "orders")),
}

# Questions that order by an id, which its packed form doesn't keep.
BY_ID = ("top_products",)


def _totals(answer: DataFrame) -> tuple[Column, Column]:
    """Row count of an answer and the sum of all its numbers (null without any)."""
    numbers = [f.name for f in answer.schema.fields if isinstance(f.dataType, NumericType)]
    total, some = F.lit(None).cast("double"), F.lit(0)
    if numbers:
        total = reduce(lambda a, b: a + b, [F.coalesce(F.sum(c).cast("double"), F.lit(0.0)) for c in numbers])
        some = reduce(lambda a, b: a + b, [F.count(c) for c in numbers])
    return F.count(F.lit(1)).alias("row_count"), F.when(some > 0, total).alias("control_total")


def answer_questions(spark: SparkSession, output: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Answer every question from the final tables saved under ``output``, and no raw file.

    Each answer is written as the table ``output/answers/<question>``, replacing
    an earlier one, and its totals are taken while it is written.  Returns one
    row per question whose tables are saved.
    """
    final: Mapping[str, DataFrame] = read_final_tables(spark, output)
    packed = {name: pack_ids(table) for name, table in final.items()}
    folder = f"{output.rstrip('/')}/answers"
    asked = [name for name, (_, tables) in QUESTIONS.items() if all(t in final for t in tables)]
    totals = {name: Observation() for name in asked}

    def answer(name: str) -> None:
        function, tables = QUESTIONS[name]
        options = {"as_of": as_of} if name == "customer_recency" else {}
        source = final if name in BY_ID else packed
        found = unpack_ids(function(*(source[t] for t in tables), **options))
        write_parquet(found.observe(totals[name], *_totals(found)), f"{folder}/{name}")

    lines = None
    if {"customers", "orders", "items"} <= set(final):
        # Spark finds this join again in each question that holds it.  It is kept on disk, where it takes no memory from them.
        lines = A.customer_lines(packed["customers"], packed["orders"], packed["items"]).persist(StorageLevel.DISK_ONLY)
        lines.count()
    try:
        each_table(asked, answer)
    finally:
        if lines is not None:
            lines.unpersist()
    if not asked:
        raise ValueError(f"no final tables are saved under {output}")
    rows = [(name, totals[name].get["row_count"], totals[name].get["control_total"]) for name in asked]
    return spark.createDataFrame(rows, "question string, row_count bigint, control_total double")
