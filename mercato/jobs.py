"""Runnable jobs: each takes a session and a folder of raw exports.

Every function here reads the raw tables in ``folder``, builds the cleaned
and final tables lazily, and returns the job's result as a DataFrame.  They
are the entry points a scheduler or notebook calls; the work itself lives in
``mercato.operators`` and ``mercato.plans``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.cleaners import ORDER_TIMES
from mercato.operators.rules import parse_timestamps, scrub_strings
from mercato.operators.profile import profile_tables
from mercato.operators.quarantine import rejected_rows
from mercato.operators.reconcile import reconcile_audit as audit
from mercato.plans import analytics as A
from mercato.plans import approx, batch, model, sales
from mercato.plans.questions import answer_questions
from mercato.plans.tables import Marketplace
from mercato.schema import TABLES
from mercato.session import scratch_folder
from mercato.sources.raw import csv_files, read_csv
from mercato.sources.sinks import write_parquet
from mercato.streaming import jobs as streams


def _m(spark: SparkSession, folder: str) -> Marketplace:
    return Marketplace(spark, folder)


def _cleaned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    m = _m(spark, folder)
    m.require(name)
    return m.cleaned[name]


def _final(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _m(spark, folder).final[name]


def parsed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders, only scrubbed and with their five times parsed."""
    raw = _m(spark, folder).raw["orders"]
    return raw.transform(scrub_strings).transform(parse_timestamps(*ORDER_TIMES))


# --- cleaned tables ----------------------------------------------------------


def cleaned_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Zip coordinates scrubbed, normalized, range-checked and de-duplicated."""
    return _cleaned(spark, folder, "geolocation")


def cleaned_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers: first record per id pair, normalized zip and state."""
    return _cleaned(spark, folder, "customers")


def cleaned_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with five parsed, non-decreasing times and no nulls."""
    return _cleaned(spark, folder, "orders")


def cleaned_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reviews, first per review id, comments dropped."""
    return _cleaned(spark, folder, "reviews")


def cleaned_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with positive installments and value."""
    return _cleaned(spark, folder, "payments")


def cleaned_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with fixed headers, positive sizes and no nulls."""
    return _cleaned(spark, folder, "products")


def cleaned_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers with normalized zip and state; repeats stay."""
    return _cleaned(spark, folder, "sellers")


def cleaned_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category translations, stripped, first row per English name."""
    return _cleaned(spark, folder, "product_categories")


def cleaned_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with positive price, non-negative freight, parsed shipping limit."""
    return _cleaned(spark, folder, "items")


# --- final tables ------------------------------------------------------------


def final_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers that placed a cleaned order."""
    return _final(spark, folder, "customers")


def final_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders with at least one cleaned line."""
    return _final(spark, folder, "orders")


def final_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reviews of cleaned orders."""
    return _final(spark, folder, "reviews")


def final_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned payments of cleaned orders."""
    return _final(spark, folder, "payments")


def final_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned products sold in a cleaned line."""
    return _final(spark, folder, "products")


def final_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned translations of categories that a cleaned product uses."""
    return _final(spark, folder, "product_categories")


def final_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned coordinates of zips where a cleaned seller sits."""
    return _final(spark, folder, "geolocation")


def final_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines of cleaned sellers."""
    return _final(spark, folder, "items")


def final_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sellers with at least one cleaned line."""
    return _final(spark, folder, "sellers")


# --- analytical queries over the final tables -------------------------------


def purchase_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return A.purchase_date_range(_final(spark, folder, "orders"))


def price_range(spark: SparkSession, folder: str) -> DataFrame:
    return A.price_range(_final(spark, folder, "items"))


def products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return A.products_per_category(_final(spark, folder, "products"))


def orders_per_status(spark: SparkSession, folder: str) -> DataFrame:
    return A.orders_per_status(_final(spark, folder, "orders"))


def customer_locations(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.customer_locations(f["customers"], f["geolocation"])


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.order_details(f["orders"], f["items"], f["payments"])


def delay_and_review(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.delay_and_review(f["orders"], f["reviews"])


def product_price_freight(spark: SparkSession, folder: str) -> DataFrame:
    return A.product_price_freight(_final(spark, folder, "items"))


def customer_orders_revenue(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.customer_orders_revenue(f["customers"], f["orders"], f["items"])


def category_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_dimensions(_final(spark, folder, "products"))


def review_score_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.review_score_counts(_final(spark, folder, "reviews"))


def customer_reviews(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.customer_reviews(f["orders"], f["reviews"])


def customer_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_frequency(_final(spark, folder, "orders"))


def customer_recency(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    return A.customer_recency(_final(spark, folder, "orders"), as_of)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_products(_final(spark, folder, "items"))


def product_revenue_contribution(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.product_revenue_contribution(f["items"], f["products"])


def state_orders(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.state_orders(f["customers"], f["orders"])


def state_order_value(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.state_order_value(f["customers"], f["orders"], f["items"])


def order_delays(spark: SparkSession, folder: str) -> DataFrame:
    return A.order_delays(_final(spark, folder, "orders"))


def state_delays(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.state_delays(f["orders"], f["customers"])


def payment_types(spark: SparkSession, folder: str) -> DataFrame:
    return A.payment_types(_final(spark, folder, "payments"))


def payment_installments(spark: SparkSession, folder: str) -> DataFrame:
    return A.payment_installments(_final(spark, folder, "payments"))


def review_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return A.review_score_distribution(_final(spark, folder, "reviews"))


def delay_by_review_score(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.delay_by_review_score(f["reviews"], f["orders"])


def customer_category_purchases(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    # The inner joins do what the trims of the other three tables would.
    return A.customer_category_purchases(m.cleaned["customers"], m.cleaned["orders"], m.final["items"], m.cleaned["products"])


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return A.top_customers(m.cleaned["customers"], m.cleaned["orders"], m.final["items"])


def product_size_freight(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.product_size_freight(f["products"], f["items"])


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return A.monthly_sales(m.cleaned["orders"], m.final["items"])


def monthly_sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return A.monthly_sales_by_state(m.cleaned["customers"], m.cleaned["orders"], m.final["items"])


def review_score_by_price(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.review_score_by_price(f["items"], f["reviews"])


def multi_item_orders(spark: SparkSession, folder: str) -> DataFrame:
    return A.multi_item_orders(_final(spark, folder, "items"))


def review_timing(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.review_timing(f["reviews"], f["orders"])


def raw_order_delays(spark: SparkSession, folder: str) -> DataFrame:
    return A.raw_order_delays(parsed_orders(spark, folder))


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return A.zip_centroids(_cleaned(spark, folder, "geolocation"))


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return A.seller_performance(f["items"], f["orders"])


def category_sales_english(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return A.category_sales_english(m.final["items"], m.final["products"], m.cleaned["product_categories"])


def customer_rfm(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    f = _m(spark, folder).final
    return A.customer_rfm(f["orders"], f["items"], as_of)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products found in the same orders, with their lift."""
    return sales.products_bought_together(_final(spark, folder, "items"))


def freight_by_distance(spark: SparkSession, folder: str, band_km: int = 100) -> DataFrame:
    """Mean freight and delivery time per band of distance between seller and buyer."""
    m = _m(spark, folder)
    return sales.freight_by_distance(
        m.final["items"], parsed_orders(spark, folder), m.cleaned["customers"], m.cleaned["sellers"], m.cleaned["geolocation"], band_km
    )


def seller_state_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delay per seller state and customer state, late orders included."""
    c = _m(spark, folder).cleaned
    return sales.seller_state_delays(parsed_orders(spark, folder), c["items"], c["sellers"], c["customers"])


# --- whole-export jobs -------------------------------------------------------


def saved_final_tables(spark: SparkSession, folder: str, output: str | None = None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Clean and reconcile all tables once, save them, and return the saved final tables."""
    output = output or scratch_folder(spark, "marketplace")
    batch.clean_all_tables(spark, folder, output, fmt, csv=False)
    return batch.read_final_tables(spark, output)


def sales_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the wide sales table to ``output``, replacing an earlier one, and return it."""
    output = output or scratch_folder(spark, "sales")
    write_parquet(sales.sales_table(saved_final_tables(spark, folder)), output)
    return spark.read.parquet(output)


def answer_all_questions(
    spark: SparkSession, folder: str, output: str | None = None, as_of: dt.date | str | None = None
) -> DataFrame:
    """Save the final tables once, answer every question from them; row count and sum of numbers per answer."""
    output = output or scratch_folder(spark, "questions")
    saved_final_tables(spark, folder, output)
    return answer_questions(spark, output, as_of)


def quarantine_rejected_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write every raw row that cleaning drops to ``output/<table>`` with its reason; count them per table and reason."""
    output = output or scratch_folder(spark, "rejected")
    raw = _m(spark, folder).raw
    names = list(raw)
    batch.each_table(names, lambda name: write_parquet(rejected_rows(name, raw[name]), f"{output}/{name}"))
    reasons = [spark.read.parquet(f"{output}/{name}").select(F.lit(name).alias("table_name"), "reason") for name in names]
    return reduce(DataFrame.unionByName, reasons).groupBy("table_name", "reason").agg(F.count("*").alias("rejected_rows"))


def first_records(spark: SparkSession, folder: str, fmt: str = "csv", output: str | None = None) -> DataFrame:
    """Clean all exports of a folder; the records that stayed in the tables that keep the first per key."""
    final = saved_final_tables(spark, folder, output, fmt)
    kept = {
        "customers": ("customer_id", "customer_unique_id", "customer_zip_code_prefix"),
        "reviews": ("review_id", None, "order_id"),
        "product_categories": ("product_category_name_english", None, "product_category_name"),
    }
    parts = [
        final[name].select(F.lit(name).alias("table_name"), *[F.col(c).alias(a) if c else F.lit(None).cast("string").alias(a) for c, a in zip(columns, ("record_id", "person_id", "kept_value"))])
        for name, columns in kept.items()
        if name in final
    ]
    return reduce(DataFrame.unionByName, parts)


def clean_all_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Main job: clean and reconcile all tables, write them, return row counts per stage.

    Output goes to ``output``, or to a new folder under the session's
    checkpoint folder when none is given.
    """
    return batch.clean_all_tables(spark, folder, output or scratch_folder(spark, "marketplace"))


def reconcile_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after each of the nine key-pair trims, both sides."""
    return audit(_m(spark, folder).cleaned)


def cascading_reconcile(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Repeat the key-pair trims until consistent; write the tables, return kept rows."""
    return batch.cascading_reconcile(
        spark, _m(spark, folder).cleaned, output or scratch_folder(spark, "consistent")
    )


def publish_tables(
    spark: SparkSession, folder: str, database: str | None = None, location: str | None = None
) -> DataFrame:
    """Publish the final tables as catalog tables, one status row per table.

    Tables are external, under ``location`` or else the folder ``published`` of
    the warehouse, and each run replaces the one before.
    """
    location = location or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/published/{database or 'default'}"
    return batch.publish_final_tables(
        spark, _m(spark, folder).final, "catalog", database, location
    )


def describe_tables(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Columns and types of the published tables; publishes the tables first where one is absent."""
    present = [name for name in TABLES if name in _m(spark, folder).raw]
    if not all(spark.catalog.tableExists(f"{database}.{name}" if database else name) for name in present):
        failed = [r.table_name for r in publish_tables(spark, folder, database).collect() if r.status != "loaded"]
        if failed:
            raise RuntimeError(f"tables failed to publish: {', '.join(failed)}")
    return batch.describe_final_tables(spark, database)


def profile_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, repeated rows and unwanted characters of every raw table present."""
    return profile_tables(batch.raw_table_names(_m(spark, folder).raw))


def profile_cleaned_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The same profile over the final tables, saved once, under their published names."""
    return profile_tables(saved_final_tables(spark, folder))


def profile_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The same profile of every CSV file in a folder, whatever its name and columns."""
    profiles = profile_tables({name: read_csv(spark, path) for name, path in csv_files(spark, folder).items()}, exclude=())
    return profiles.withColumnRenamed("table_name", "file_name")


# --- approximate summaries ---------------------------------------------------


def approx_state_customers(spark: SparkSession, folder: str) -> DataFrame:
    f = _m(spark, folder).final
    return approx.approx_state_customers(f["customers"], f["orders"])


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_delay_quantiles(parsed_orders(spark, folder), _final(spark, folder, "customers"))


def approx_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = _m(spark, folder).cleaned
    return approx.approx_top_sellers(cleaned["items"], sellers=cleaned["sellers"])


# --- model -------------------------------------------------------------------


def review_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted review score of every reviewed order, 20% held out from training."""
    m = _m(spark, folder)
    return model.review_score_model(
        parsed_orders(spark, folder), m.cleaned["items"], m.cleaned["payments"], m.cleaned["reviews"]
    )


# --- streams -----------------------------------------------------------------


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_folder(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def streaming_order_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw orders through cleaning into a table; return the table."""
    sink, checkpoint = _stream_folders(spark, "stream-orders")
    streams.run_to_end(streams.start_order_cleaning(spark, folder, sink, checkpoint))
    return streams.cleaned_orders_table(spark, sink)


def streaming_review_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw reviews through validation and first-row de-duplication."""
    sink, checkpoint = _stream_folders(spark, "stream-reviews")
    streams.run_to_end(streams.start_review_dedupe(spark, folder, sink, checkpoint))
    return streams.deduplicated_reviews_table(spark, sink)


def streaming_orders_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw orders into running counts of cleaned orders per month."""
    sink, checkpoint = _stream_folders(spark, "stream-months")
    streams.run_to_end(streams.start_orders_per_month(spark, folder, sink, checkpoint))
    return streams.orders_per_month_table(spark, sink)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, repeat buyers and repeat share per customer state."""
    f = _m(spark, folder).final
    return A.customer_retention(f["customers"], f["orders"])
