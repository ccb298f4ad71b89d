"""Business questions over the final tables.

Every function takes DataFrames and returns a lazy DataFrame; none collects.
Money is summed exactly as decimal and only then turned into a double; means
are that exact sum divided by the count.

Plans are written for skewed data.  Grouping always runs a partial aggregate
before its shuffle, so a seller or product holding a third of all lines is
reduced in every map task.  Where a fact table meets a dimension on a hot key
(product, seller, zip), the lines are aggregated per key *before* the join,
so the join sees one row per key; the dimension's own repeats are carried as
a multiplicity so the result equals the row-level join exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import day_diff, delivery_delay, money_mean, money_sum, purchase_month, unpack_ids


def _as_of(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_delivered_customer_date").isNotNull())


def exact_mean(c: str) -> Column:
    """Mean of an integer or decimal column from its exact sum."""
    return F.sum(c).cast("double") / F.count(c)


# --- one table -------------------------------------------------------------


def purchase_date_range(orders: DataFrame) -> DataFrame:
    """First and last purchase time."""
    return orders.agg(
        F.min("order_purchase_timestamp").alias("earliest_purchase"),
        F.max("order_purchase_timestamp").alias("latest_purchase"),
    )


def price_range(items: DataFrame) -> DataFrame:
    """Lowest, highest and mean line price; every line counts."""
    return items.agg(
        F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"),
        money_mean("price").alias("avg_price"),
    )


def products_per_category(products: DataFrame) -> DataFrame:
    """Products per category (exact text), most first."""
    return (
        products.groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy(F.desc("product_count"))
    )


def orders_per_status(orders: DataFrame) -> DataFrame:
    """Orders per status (exact text)."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))


def product_price_freight(items: DataFrame) -> DataFrame:
    """Mean price and mean freight per product."""
    return items.groupBy("product_id").agg(
        money_mean("price").alias("avg_price"),
        money_mean("freight_value").alias("avg_freight"),
    )


def category_dimensions(products: DataFrame) -> DataFrame:
    """Mean weight, length, height and width per category."""
    return products.groupBy("product_category_name").agg(
        F.avg("product_weight_g").alias("avg_weight"),
        F.avg("product_length_cm").alias("avg_length"),
        F.avg("product_height_cm").alias("avg_height"),
        F.avg("product_width_cm").alias("avg_width"),
    )


def review_score_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per score."""
    return reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("review_count"))


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per score, highest score first."""
    return review_score_counts(reviews).orderBy(F.desc("review_score"))


def customer_frequency(orders: DataFrame) -> DataFrame:
    """Orders per customer, most first."""
    return (
        orders.groupBy("customer_id")
        .agg(F.count("order_id").alias("order_count"))
        .orderBy(F.desc("order_count"))
    )


def customer_recency(orders: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Calendar days from each customer's last purchase to ``as_of`` (default today), fewest first."""
    return (
        orders.groupBy("customer_id")
        .agg(F.max("order_purchase_timestamp").alias("_last"))
        .select("customer_id", day_diff(_as_of(as_of), F.col("_last")).alias("days_since_last_order"))
        .orderBy("days_since_last_order")
    )


def top_products(items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most lines, ties by product id."""
    return (
        items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("total_sold"), money_sum("price").alias("total_revenue"))
        .orderBy(F.desc("total_sold"), F.asc("product_id"))
        .limit(n)
    )


def order_delays(orders: DataFrame) -> DataFrame:
    """Delay in days of each delivered order (positive when late)."""
    return _delivered(orders).select("order_id", delivery_delay().alias("delay_days"))


def payment_types(payments: DataFrame) -> DataFrame:
    """Count and mean value per payment type, most used first."""
    return (
        payments.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            (F.sum("payment_value").cast("double") / F.count(F.lit(1))).alias("avg_payment_value"),
        )
        .orderBy(F.desc("payment_count"))
    )


def payment_installments(payments: DataFrame) -> DataFrame:
    """Payments per type and installment count, most first."""
    return (
        payments.groupBy("payment_type", "payment_installments")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"))
    )


def multi_item_orders(items: DataFrame) -> DataFrame:
    """Orders with more than one line, most lines first, with summed price."""
    return (
        items.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("items_in_order"), money_sum("price").alias("order_total"))
        .where(F.col("items_in_order") > 1)
        .orderBy(F.desc("items_in_order"))
    )


def raw_order_delays(parsed_orders: DataFrame) -> DataFrame:
    """Delay of every order whose delivery and estimate parse, before any filter.

    Cleaning removes every late order, so delays are studied here on orders
    that were only scrubbed and parsed.
    """
    return parsed_orders.where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select("order_id", "order_status", delivery_delay().alias("delay_days"))


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One mean coordinate per zip prefix, so locations can join one row per zip."""
    return geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        F.count(F.lit(1)).alias("readings"),
    )


# --- joins -----------------------------------------------------------------


def customer_locations(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each customer paired with every coordinate row of its zip; null coordinates if none.

    The fan-out is the point of this query and nothing is de-duplicated.
    The coordinate table is a fixed-size reference; it is broadcast when
    Spark's size check allows, so the customers never shuffle on the hot zip.
    """
    geo = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("_zip"), "geolocation_lat", "geolocation_lng"
    )
    return customers.join(geo, customers["customer_zip_code_prefix"] == geo["_zip"], "left").select(
        "customer_id", "customer_city", "geolocation_lat", "geolocation_lng"
    )


def order_details(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Every (order, line, payment) combination; nulls where lines or payments are missing."""
    return (
        orders.select("order_id", "order_status")
        .join(items.select("order_id", "price"), "order_id", "left")
        .join(payments.select("order_id", "payment_type", "payment_value"), "order_id", "left")
        .select("order_id", "order_status", "price", "payment_type", "payment_value")
    )


def delay_and_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delay of each delivered order with each of its review scores (null if unreviewed)."""
    return (
        _delivered(orders)
        .select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
        .join(reviews.select("order_id", "review_score"), "order_id", "left")
        .select(
            "order_id",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            delivery_delay().alias("delivery_delay"),
            "review_score",
        )
    )


def customer_orders_revenue(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer id: joined order-line rows and summed price; 0 and null without orders."""
    joined = (
        customers.select("customer_id")
        .join(orders.select("customer_id", "order_id"), "customer_id", "left")
        .join(items.select("order_id", "price"), "order_id", "left")
    )
    return joined.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"), money_sum("price").alias("total_revenue")
    )


def customer_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean score and number of reviews per customer of the orders."""
    return (
        orders.select("customer_id", "order_id")
        .join(reviews.select("order_id", "review_id", "review_score"), "order_id", "left")
        .groupBy("customer_id")
        .agg(exact_mean("review_score").alias("avg_review_score"), F.count("review_id").alias("total_reviews"))
    )


def product_revenue_contribution(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and category, the sum of price times line number, highest first.

    Lines are summed per product before meeting the products table, so a hot
    product reaches the join as a single row.
    """
    per_product = items.groupBy("product_id").agg(
        F.sum(F.col("price") * F.col("order_item_id")).alias("_contribution")
    )
    product_rows = products.groupBy("product_id", "product_category_name").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return (
        per_product.join(product_rows, "product_id")
        .select(
            "product_id",
            "product_category_name",
            (F.col("_contribution") * F.col("_copies")).cast("double").alias("revenue_contribution"),
        )
        .orderBy(F.desc("revenue_contribution"))
    )


def _customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_state").join(
        orders.select("customer_id", "order_id", "order_purchase_timestamp"), "customer_id"
    )


def state_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and distinct customers per state, most orders first."""
    return (
        _customer_orders(customers, orders)
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.count_distinct("customer_id").alias("unique_customers"))
        .orderBy(F.desc("total_orders"))
    )


def customer_lines(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every sold line with its order and customer, which several questions group."""
    return _customer_orders(customers, orders).join(
        items.select("order_id", "product_id", "price"), "order_id"
    )


def state_order_value(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Mean line price per customer state, highest first."""
    return (
        customer_lines(customers, orders, items)
        .groupBy("customer_state")
        .agg(money_mean("price").alias("avg_order_value"))
        .orderBy(F.desc("avg_order_value"))
    )


def state_delays(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean delivery delay per customer state, highest first."""
    return (
        _delivered(orders)
        .select("customer_id", delivery_delay().alias("_delay"))
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(exact_mean("_delay").alias("avg_delay_days"))
        .orderBy(F.desc("avg_delay_days"))
    )


def delay_by_review_score(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean delivery delay of delivered orders per review score, highest score first."""
    return (
        reviews.select("order_id", "review_score")
        .join(_delivered(orders).select("order_id", delivery_delay().alias("_delay")), "order_id")
        .groupBy("review_score")
        .agg(exact_mean("_delay").alias("avg_delivery_delay"))
        .orderBy(F.desc("review_score"))
    )


def customer_category_purchases(
    customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Lines per customer and product category, most first."""
    return (
        customer_lines(customers, orders, items)
        .join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("customer_id", "product_category_name")
        .agg(F.count(F.lit(1)).alias("total_purchases"))
        .orderBy(F.desc("total_purchases"))
    )


def top_customers(customers: DataFrame, orders: DataFrame, items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest summed line price, ties by customer id."""
    return (
        customer_lines(customers, orders, items)
        .groupBy("customer_id")
        .agg(money_sum("price").alias("total_spent"))
        .transform(unpack_ids)  # packed ids sort otherwise
        .orderBy(F.desc("total_spent"), F.asc("customer_id"))
        .limit(n)
    )


def product_size_freight(products: DataFrame, items: DataFrame) -> DataFrame:
    """Mean sizes and mean freight per sold product, highest freight first.

    Freight is summed per product before the join.  A product row repeated
    k times multiplies every line k times, which leaves both means unchanged,
    so the sizes are averaged over the product rows themselves.
    """
    freight = items.groupBy("product_id").agg(
        F.sum("freight_value").alias("_freight"), F.count("freight_value").alias("_lines")
    )
    sizes = products.groupBy("product_id").agg(
        F.avg("product_weight_g").alias("avg_weight"),
        F.avg("product_length_cm").alias("avg_length"),
        F.avg("product_height_cm").alias("avg_height"),
        F.avg("product_width_cm").alias("avg_width"),
    )
    return (
        sizes.join(freight, "product_id")
        .select(
            "product_id",
            "avg_weight",
            "avg_length",
            "avg_height",
            "avg_width",
            (F.col("_freight").cast("double") / F.col("_lines")).alias("avg_freight_value"),
        )
        .orderBy(F.desc("avg_freight_value"))
    )


def monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines and summed price per purchase month, oldest first."""
    return (
        orders.select("order_id", purchase_month().alias("month"))
        .join(items.select("order_id", "price"), "order_id")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("total_orders"), money_sum("price").alias("total_revenue"))
        .orderBy("month")
    )


def monthly_sales_by_state(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lines and summed price per customer state and purchase month."""
    return (
        customer_lines(customers, orders, items)
        .groupBy("customer_state", purchase_month().alias("month"))
        .agg(F.count(F.lit(1)).alias("total_orders"), money_sum("price").alias("total_revenue"))
        .orderBy("month", "customer_state")
    )


def review_score_by_price(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score per exact line price, cheapest first."""
    return (
        items.select("order_id", "price")
        .join(reviews.select("order_id", "review_score"), "order_id")
        .groupBy("price")
        .agg(exact_mean("review_score").alias("avg_review_score"))
        .orderBy("price")
    )


def review_timing(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Calendar days from delivery to review creation for delivered orders."""
    return (
        reviews.select("review_id", "order_id", "review_creation_date")
        .join(_delivered(orders).select("order_id", "order_delivered_customer_date"), "order_id")
        .select(
            "review_id",
            "order_id",
            day_diff("review_creation_date", "order_delivered_customer_date").alias("days_to_review"),
        )
    )


def seller_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: lines, revenue, distinct orders and mean delay of its delivered lines."""
    delays = _delivered(orders).select("order_id", delivery_delay().alias("_delay"))
    return (
        items.select("seller_id", "order_id", "price")
        .join(delays, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            money_sum("price").alias("total_revenue"),
            F.count_distinct("order_id").alias("order_count"),
            exact_mean("_delay").alias("avg_delay_days"),
        )
    )


def category_sales_english(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines and revenue per English category name (null when untranslated), highest revenue first.

    Lines are aggregated per product first, so the hot product meets the
    product and category tables as one row.
    """
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("price").alias("_revenue")
    )
    return (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .join(
            categories.select("product_category_name", "product_category_name_english"),
            "product_category_name",
            "left",
        )
        .groupBy("product_category_name_english")
        .agg(F.sum("_lines").alias("line_count"), F.sum("_revenue").cast("double").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"))
    )


def customer_rfm(orders: DataFrame, items: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency (days since last purchase), frequency (distinct orders) and monetary value per customer."""
    per_order = items.groupBy("order_id").agg(F.sum("price").alias("_revenue"))
    return (
        orders.select("customer_id", "order_id", "order_purchase_timestamp")
        .join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("order_purchase_timestamp").alias("_last"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("_revenue").cast("double").alias("monetary"),
        )
        .select(
            "customer_id",
            day_diff(_as_of(as_of), F.col("_last")).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def customer_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyers and repeat buyers per customer state, most buyers first.

    A buyer is a person (``customer_unique_id``) with at least one order; a
    repeat buyer has two or more distinct orders.  ``customer_id`` changes with
    every order, so only the person id shows whether a customer came back.
    Counting distinct orders per (state, person) is partially aggregated, so
    a state holding most buyers is reduced before its shuffle.
    """
    per_person = (
        customers.select("customer_id", "customer_unique_id", "customer_state")
        .join(orders.select("customer_id", "order_id"), "customer_id")
        .groupBy("customer_state", "customer_unique_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    return (
        per_person.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))
        .orderBy(F.desc("buyers"))
    )
