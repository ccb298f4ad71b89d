"""Approximate summaries that stay cheap however large the data grows.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are merged from partial aggregates, so a state holding a
third of all orders never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.reconcile import semi_join
from mercato.functions.columns import delivery_delay

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_state_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact joined orders and approximate distinct customers per customer state."""
    return (
        customers.select("customer_id", "customer_state")
        .join(orders.select("customer_id"), "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("unique_customers_approx"),
        )
    )


def approx_delay_quantiles(parsed_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery delay per customer state.

    Works on orders that were only scrubbed and parsed, so late deliveries,
    which cleaning removes, are included.
    """
    delays = parsed_orders.where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select("customer_id", delivery_delay().alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        delays.join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "customer_state",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )


def approx_top_sellers(items: DataFrame, share: float = 0.01, sellers: DataFrame | None = None) -> DataFrame:
    """Heavy hitters among sellers: every seller with at least ``share`` of all lines.

    With ``sellers``, only lines of these count.  Lines are counted per seller
    before the sellers are looked up, so a hot seller is one row by then.
    """
    counts = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("line_count_approx"))
    if sellers is not None:
        counts = semi_join(counts, "seller_id", sellers, "seller_id")
    total = counts.agg(F.sum("line_count_approx")).first()[0] or 0
    return counts.where(F.col("line_count_approx") >= F.lit(share * total))
