"""Reports on sold lines: products bought together, freight by distance, delays by state, and one wide sales table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import day_diff, delivery_delay, purchase_month
from mercato.plans.analytics import exact_mean, zip_centroids

EARTH_RADIUS_KM = 6371.0
# Products of one order that one task pairs with all others of the order.
BASKET_SLICE = 1000
# A lookup spreads the rows of this many of the most frequent keys over several tasks.
FREQUENT_KEYS = 200
SPREAD = 32


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order: orders with both and with each, and their lift.

    A lift of 1 is what chance gives.  An order with very many products is cut
    into slices, so that its pairs are made in several tasks.
    """
    baskets = items.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    large = baskets.groupBy("order_id").count().where(F.col("count") > BASKET_SLICE)
    slices = large.select("order_id", F.ceil(F.col("count") / BASKET_SLICE).cast("int").alias("slices"))
    sliced = baskets.join(slices, "order_id", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    left = sliced.select("order_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), F.col("slices")).cast("int").alias("slice"))
    right = sliced.select("order_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    together = (
        left.join(right, ["order_id", "slice"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        together.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance between two points on a sphere, by the haversine formula; 0 for equal points."""
    half_lat, half_lng = (F.sin(F.radians(b - a) / 2) for a, b in ((lat_a, lat_b), (lng_a, lng_b)))
    h = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lng * half_lng
    # Rounding may lift h just above 1 for opposite points; least() would turn an unknown place into one.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def freight_by_distance(
    items: DataFrame, parsed_orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, band_km: int = 100
) -> DataFrame:
    """Lines, mean freight and mean days from purchase to delivery per band of distance between seller and buyer.

    ``distance_from_km`` is the lower end of a band and belongs to it; null where
    a zip has no coordinates.  Lines are summed per pair of zips before
    distances are computed.
    """
    days = day_diff("order_delivered_customer_date", "order_purchase_timestamp")
    buyers = parsed_orders.select("order_id", "customer_id", days.alias("days")).join(
        customers.select("customer_id", F.col("customer_zip_code_prefix").alias("buyer_zip")), "customer_id"
    )
    places = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip")).distinct()
    routes = (
        items.select("order_id", "seller_id", "freight_value")
        .join(places, "seller_id")
        .join(buyers, "order_id")
        .groupBy("seller_zip", "buyer_zip")
        .agg(
            F.count("*").alias("lines"),
            F.sum("freight_value").alias("freight"),
            F.count("freight_value").alias("freights"),
            F.sum("days").alias("days"),
            F.count("days").alias("deliveries"),
        )
    )
    for side in ("seller", "buyer"):
        centre = zip_centroids(geolocation).select(
            F.col("geolocation_zip_code_prefix").alias(f"{side}_zip"), F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng")
        )
        routes = routes.join(centre, f"{side}_zip", "left")
    km = great_circle_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "buyer_lat", "buyer_lng")))
    return (
        routes.groupBy((F.floor(km / band_km) * band_km).cast("bigint").alias("distance_from_km"))
        .agg(
            F.sum("lines").alias("line_count"),
            (F.sum("freight").cast("double") / F.sum("freights")).alias("avg_freight"),
            (F.sum("days").cast("double") / F.nullif(F.sum("deliveries"), F.lit(0))).alias("avg_delivery_days"),
        )
        .orderBy("distance_from_km")
    )


def seller_state_delays(parsed_orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, late ones and mean delay per state of the seller and state of the buyer.

    An order counts once per pair of states, however many lines or sellers lead
    there.  Late orders count, so ``parsed_orders`` are not the cleaned ones.
    """
    delivered = parsed_orders.select("order_id", "customer_id", delivery_delay().alias("delay")).where("delay is not null")
    from_state = items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id")
    to_state = delivered.join(customers.select("customer_id", "customer_state"), "customer_id")
    each_once = (
        to_state.join(from_state.select("order_id", "seller_state").distinct(), "order_id")
        .groupBy("order_id", "seller_state", "customer_state")
        .agg(F.min("delay").alias("delay"))
    )
    return each_once.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("delivered_orders"), F.count_if(F.col("delay") > 0).alias("late_orders"), exact_mean("delay").alias("avg_delay_days")
    )


def look_up(rows: DataFrame, table: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add columns of the records of ``table`` with the same ``key``; never drops or repeats a row.

    Where several records match, each column takes its smallest value that is
    not null.  Rows of frequent keys are spread over several tasks, where the
    record is repeated, so one key may hold a third of all rows.
    """
    frequent = rows.where(F.col(key).isNotNull()).groupBy(key).count().orderBy(F.desc("count")).limit(FREQUENT_KEYS)
    frequent = F.broadcast(frequent.select(key, F.lit(SPREAD).alias("__tasks")))  # at most FREQUENT_KEYS rows
    tasks = F.coalesce("__tasks", F.lit(1))
    records = table.groupBy(key).agg(*[F.min(c).alias(c) for c in columns]).join(frequent, key, "left")
    records = records.select(key, *columns, F.explode(F.sequence(F.lit(0), tasks - 1)).alias("__task"))
    spread = rows.join(frequent, key, "left").withColumn("__task", F.pmod(F.xxhash64(*rows.columns), tasks).cast("int"))
    return spread.join(records, [key, "__task"], "left").select(*rows.columns, *columns)


def sales_table(final: Mapping[str, DataFrame]) -> DataFrame:
    """Every sold line of a final order with its month, buyer, category, seller's state, payment and review score.

    The order's payment and mean score stand on each of its lines.  ``final``
    should be saved tables, because lines are read once per lookup.
    """
    orders = final["orders"].groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.min(purchase_month()).alias("month"))
    buyers = final["customers"].groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"), F.min("customer_state").alias("customer_state"))
    payments = final["payments"].groupBy("order_id").agg(F.sum("payment_value").cast("double").alias("order_payment"))
    scores = final["reviews"].groupBy("order_id").agg(exact_mean("review_score").alias("avg_review_score"))
    orders = orders.join(buyers, "customer_id", "left").join(payments, "order_id", "left").join(scores, "order_id", "left")

    lines = final["items"].select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value").join(orders, "order_id")
    names = final["product_categories"].groupBy("product_category_name").agg(F.min("product_category_name_english").alias("product_category_name_english"))
    products = final["products"].groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))
    lines = look_up(lines, products.join(names, "product_category_name", "left"), "product_id", "product_category_name", "product_category_name_english")
    return look_up(lines, final["sellers"], "seller_id", "seller_state").select(
        "order_id", "order_item_id", "product_id", "seller_id", "month", "customer_unique_id", "customer_state", "product_category_name",
        "product_category_name_english", "seller_state", "price", "freight_value", "order_payment", "avg_review_score",
    )
