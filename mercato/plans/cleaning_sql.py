"""Reference SQL (DuckDB dialect) for the cleaned and final tables.

These statements restate the cleaning and reconciliation rules in plain SQL
over the raw tables, registered as views under their raw names.  Tests run
them in DuckDB and compare the results with the Spark jobs.  ``FINAL_TABLES_CTE``
is a WITH clause that every analytical SQL restatement builds on.
"""

from __future__ import annotations

from mercato.functions.columns import EDGE_WHITESPACE, ISO_LOCAL_DATETIME, UNWANTED_CHAR


def _scrub(x: str) -> str:
    return f"regexp_replace({x}, '{UNWANTED_CHAR}', '', 'g')"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '{EDGE_WHITESPACE}', '', 'g')"


def _parse(x: str) -> str:
    s = _scrub(x)
    return f"CASE WHEN regexp_matches({s}, '{ISO_LOCAL_DATETIME}') THEN try_cast({s} AS TIMESTAMP) END"


def _num_ok(x: str) -> str:
    return f"{x} IS NOT NULL AND NOT isnan({x})"


CLEANED_TABLES_CTE = f"""
WITH
geolocation_scrubbed AS (
  SELECT {_scrub('geolocation_zip_code_prefix')} AS zip, geolocation_lat, geolocation_lng,
         {_scrub('geolocation_city')} AS geolocation_city, {_scrub('geolocation_state')} AS state
  FROM geolocation
),
cleaned_geolocation AS (
  SELECT DISTINCT lpad(zip, 5, '0') AS geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
         geolocation_city, upper(substring(state, 1, 2)) AS geolocation_state
  FROM geolocation_scrubbed
  WHERE zip IS NOT NULL AND length(zip) <= 5
    AND geolocation_lat BETWEEN -90 AND 90 AND NOT isnan(geolocation_lat)
    AND geolocation_lng BETWEEN -180 AND 180 AND NOT isnan(geolocation_lng)
),
customers_scrubbed AS (
  SELECT {_scrub('customer_id')} AS customer_id, {_scrub('customer_unique_id')} AS customer_unique_id,
         {_scrub('customer_zip_code_prefix')} AS zip, {_scrub('customer_city')} AS customer_city,
         {_scrub('customer_state')} AS state, src_line
  FROM customers
),
customers_first AS (
  SELECT * FROM customers_scrubbed
  QUALIFY row_number() OVER (PARTITION BY customer_id, customer_unique_id ORDER BY src_line) = 1
),
cleaned_customers AS (
  SELECT customer_id, customer_unique_id, lpad(zip, 5, '0') AS customer_zip_code_prefix, customer_city,
         upper(substring(state, 1, 2)) AS customer_state
  FROM customers_first
  WHERE zip IS NOT NULL AND length(zip) <= 5
),
parsed_orders AS (
  SELECT {_scrub('order_id')} AS order_id, {_scrub('customer_id')} AS customer_id,
         {_scrub('order_status')} AS order_status,
         {_parse('order_purchase_timestamp')} AS order_purchase_timestamp,
         {_parse('order_approved_at')} AS order_approved_at,
         {_parse('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {_parse('order_delivered_customer_date')} AS order_delivered_customer_date,
         {_parse('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM order_headers
),
cleaned_orders AS (
  SELECT * FROM parsed_orders
  WHERE order_purchase_timestamp <= order_approved_at
    AND order_approved_at <= order_delivered_carrier_date
    AND order_delivered_carrier_date <= order_delivered_customer_date
    AND order_delivered_customer_date <= order_estimated_delivery_date
    AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
),
valid_reviews AS (
  SELECT {_scrub('review_id')} AS review_id, {_scrub('order_id')} AS order_id, review_score,
         {_parse('review_creation_date')} AS review_creation_date,
         {_parse('review_answer_timestamp')} AS review_answer_timestamp, src_line
  FROM reviews
  WHERE review_score BETWEEN 1 AND 5
),
cleaned_reviews AS (
  SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp
  FROM valid_reviews
  WHERE review_creation_date <= review_answer_timestamp
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY src_line) = 1
),
cleaned_payments AS (
  SELECT {_scrub('order_id')} AS order_id, payment_sequential, {_scrub('payment_type')} AS payment_type,
         payment_installments, payment_value
  FROM payments
  WHERE payment_installments > 0 AND payment_value > 0
),
cleaned_products AS (
  SELECT {_scrub('product_id')} AS product_id, {_scrub('product_category_name')} AS product_category_name,
         product_name_lenght AS product_name_length, product_description_lenght AS product_description_length,
         product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM products
  WHERE product_weight_g > 0 AND product_length_cm > 0 AND product_height_cm > 0 AND product_width_cm > 0
    AND product_id IS NOT NULL AND product_category_name IS NOT NULL
    AND {_num_ok('product_name_lenght')} AND {_num_ok('product_description_lenght')}
    AND {_num_ok('product_photos_qty')} AND {_num_ok('product_weight_g')} AND {_num_ok('product_length_cm')}
    AND {_num_ok('product_height_cm')} AND {_num_ok('product_width_cm')}
),
sellers_scrubbed AS (
  SELECT {_scrub('seller_id')} AS seller_id, {_scrub('seller_zip_code_prefix')} AS zip,
         {_scrub('seller_city')} AS seller_city, {_scrub('seller_state')} AS state
  FROM sellers
),
cleaned_sellers AS (
  SELECT seller_id, lpad(zip, 5, '0') AS seller_zip_code_prefix, seller_city,
         upper(substring(state, 1, 2)) AS seller_state
  FROM sellers_scrubbed
  WHERE zip IS NOT NULL AND length(zip) <= 5
),
categories_stripped AS (
  SELECT {_strip(_scrub('product_category_name'))} AS product_category_name,
         {_strip(_scrub('product_category_name_english'))} AS product_category_name_english, src_line
  FROM product_categories
),
cleaned_categories AS (
  SELECT product_category_name, product_category_name_english FROM categories_stripped
  QUALIFY row_number() OVER (PARTITION BY product_category_name_english ORDER BY src_line) = 1
),
cleaned_items AS (
  SELECT {_scrub('order_id')} AS order_id, order_item_id, {_scrub('product_id')} AS product_id,
         {_scrub('seller_id')} AS seller_id, {_parse('shipping_limit_date')} AS shipping_limit_date,
         price, freight_value
  FROM order_lines
  WHERE price > 0 AND freight_value >= 0
)"""

FINAL_TABLES_CTE = (
    CLEANED_TABLES_CTE
    + """,
final_customers AS (
  SELECT * FROM cleaned_customers WHERE customer_id IN (SELECT customer_id FROM cleaned_orders)
),
final_orders AS (
  SELECT * FROM cleaned_orders WHERE order_id IN (SELECT order_id FROM cleaned_items)
),
final_reviews AS (
  SELECT * FROM cleaned_reviews WHERE order_id IN (SELECT order_id FROM cleaned_orders)
),
final_payments AS (
  SELECT * FROM cleaned_payments WHERE order_id IN (SELECT order_id FROM cleaned_orders)
),
final_products AS (
  SELECT * FROM cleaned_products WHERE product_id IN (SELECT product_id FROM cleaned_items)
),
final_categories AS (
  SELECT * FROM cleaned_categories
  WHERE product_category_name IN (SELECT product_category_name FROM cleaned_products)
),
final_geolocation AS (
  SELECT * FROM cleaned_geolocation
  WHERE geolocation_zip_code_prefix IN (SELECT seller_zip_code_prefix FROM cleaned_sellers)
),
final_items AS (
  SELECT * FROM cleaned_items WHERE seller_id IN (SELECT seller_id FROM cleaned_sellers)
),
final_sellers AS (
  SELECT * FROM cleaned_sellers WHERE seller_id IN (SELECT seller_id FROM cleaned_items)
)
"""
)

CLEANED_GEOLOCATION_SQL = FINAL_TABLES_CTE + "SELECT * FROM cleaned_geolocation"
CLEANED_CUSTOMERS_SQL = FINAL_TABLES_CTE + "SELECT * FROM cleaned_customers"
CLEANED_ORDERS_SQL = FINAL_TABLES_CTE + "SELECT * FROM cleaned_orders"
CLEANED_REVIEWS_SQL = FINAL_TABLES_CTE + "SELECT * FROM cleaned_reviews"
CLEANED_PAYMENTS_SQL = FINAL_TABLES_CTE + "SELECT * FROM cleaned_payments"
CLEANED_PRODUCTS_SQL = FINAL_TABLES_CTE + "SELECT * FROM cleaned_products"
CLEANED_SELLERS_SQL = FINAL_TABLES_CTE + "SELECT * FROM cleaned_sellers"
CLEANED_CATEGORIES_SQL = FINAL_TABLES_CTE + "SELECT * FROM cleaned_categories"
CLEANED_ITEMS_SQL = FINAL_TABLES_CTE + "SELECT * FROM cleaned_items"

FINAL_CUSTOMERS_SQL = FINAL_TABLES_CTE + "SELECT * FROM final_customers"
FINAL_ORDERS_SQL = FINAL_TABLES_CTE + "SELECT * FROM final_orders"
FINAL_REVIEWS_SQL = FINAL_TABLES_CTE + "SELECT * FROM final_reviews"
FINAL_PAYMENTS_SQL = FINAL_TABLES_CTE + "SELECT * FROM final_payments"
FINAL_PRODUCTS_SQL = FINAL_TABLES_CTE + "SELECT * FROM final_products"
FINAL_CATEGORIES_SQL = FINAL_TABLES_CTE + "SELECT * FROM final_categories"
FINAL_GEOLOCATION_SQL = FINAL_TABLES_CTE + "SELECT * FROM final_geolocation"
FINAL_ITEMS_SQL = FINAL_TABLES_CTE + "SELECT * FROM final_items"
FINAL_SELLERS_SQL = FINAL_TABLES_CTE + "SELECT * FROM final_sellers"

# Row counts of every side of the nine key pairs, each pair starting from the cleaned tables.
RECONCILE_AUDIT_SQL = (
    FINAL_TABLES_CTE
    + """,
sides(pair_no, side, table_name, rows_before, columns_before, rows_remaining) AS (
  SELECT 1, 'left', 'customers', (SELECT count(*) FROM cleaned_customers), 5,
         (SELECT count(*) FROM cleaned_customers WHERE customer_zip_code_prefix IN
            (SELECT geolocation_zip_code_prefix FROM cleaned_geolocation))
  UNION ALL SELECT 1, 'right', 'geolocation', (SELECT count(*) FROM cleaned_geolocation), 5,
         (SELECT count(*) FROM cleaned_geolocation WHERE geolocation_zip_code_prefix IN
            (SELECT customer_zip_code_prefix FROM cleaned_customers))
  UNION ALL SELECT 2, 'left', 'customers', (SELECT count(*) FROM cleaned_customers), 5,
         (SELECT count(*) FROM cleaned_customers WHERE customer_id IN (SELECT customer_id FROM cleaned_orders))
  UNION ALL SELECT 2, 'right', 'orders', (SELECT count(*) FROM cleaned_orders), 8,
         (SELECT count(*) FROM cleaned_orders WHERE customer_id IN (SELECT customer_id FROM cleaned_customers))
  UNION ALL SELECT 3, 'left', 'orders', (SELECT count(*) FROM cleaned_orders), 8,
         (SELECT count(*) FROM cleaned_orders WHERE order_id IN (SELECT order_id FROM cleaned_reviews))
  UNION ALL SELECT 3, 'right', 'reviews', (SELECT count(*) FROM cleaned_reviews), 5,
         (SELECT count(*) FROM cleaned_reviews WHERE order_id IN (SELECT order_id FROM cleaned_orders))
  UNION ALL SELECT 4, 'left', 'orders', (SELECT count(*) FROM cleaned_orders), 8,
         (SELECT count(*) FROM cleaned_orders WHERE order_id IN (SELECT order_id FROM cleaned_payments))
  UNION ALL SELECT 4, 'right', 'payments', (SELECT count(*) FROM cleaned_payments), 5,
         (SELECT count(*) FROM cleaned_payments WHERE order_id IN (SELECT order_id FROM cleaned_orders))
  UNION ALL SELECT 5, 'left', 'products', (SELECT count(*) FROM cleaned_products), 9,
         (SELECT count(*) FROM cleaned_products WHERE product_category_name IN
            (SELECT product_category_name FROM cleaned_categories))
  UNION ALL SELECT 5, 'right', 'product_categories', (SELECT count(*) FROM cleaned_categories), 2,
         (SELECT count(*) FROM cleaned_categories WHERE product_category_name IN
            (SELECT product_category_name FROM cleaned_products))
  UNION ALL SELECT 6, 'left', 'sellers', (SELECT count(*) FROM cleaned_sellers), 4,
         (SELECT count(*) FROM cleaned_sellers WHERE seller_zip_code_prefix IN
            (SELECT geolocation_zip_code_prefix FROM cleaned_geolocation))
  UNION ALL SELECT 6, 'right', 'geolocation', (SELECT count(*) FROM cleaned_geolocation), 5,
         (SELECT count(*) FROM cleaned_geolocation WHERE geolocation_zip_code_prefix IN
            (SELECT seller_zip_code_prefix FROM cleaned_sellers))
  UNION ALL SELECT 7, 'left', 'items', (SELECT count(*) FROM cleaned_items), 7,
         (SELECT count(*) FROM cleaned_items WHERE order_id IN (SELECT order_id FROM cleaned_orders))
  UNION ALL SELECT 7, 'right', 'orders', (SELECT count(*) FROM cleaned_orders), 8,
         (SELECT count(*) FROM cleaned_orders WHERE order_id IN (SELECT order_id FROM cleaned_items))
  UNION ALL SELECT 8, 'left', 'items', (SELECT count(*) FROM cleaned_items), 7,
         (SELECT count(*) FROM cleaned_items WHERE product_id IN (SELECT product_id FROM cleaned_products))
  UNION ALL SELECT 8, 'right', 'products', (SELECT count(*) FROM cleaned_products), 9,
         (SELECT count(*) FROM cleaned_products WHERE product_id IN (SELECT product_id FROM cleaned_items))
  UNION ALL SELECT 9, 'left', 'items', (SELECT count(*) FROM cleaned_items), 7,
         (SELECT count(*) FROM cleaned_items WHERE seller_id IN (SELECT seller_id FROM cleaned_sellers))
  UNION ALL SELECT 9, 'right', 'sellers', (SELECT count(*) FROM cleaned_sellers), 4,
         (SELECT count(*) FROM cleaned_sellers WHERE seller_id IN (SELECT seller_id FROM cleaned_items))
)
SELECT CAST(pair_no AS BIGINT) AS pair_no, side, table_name, CAST(rows_before AS BIGINT) AS rows_before,
       CAST(columns_before AS BIGINT) AS columns_before,
       CAST(rows_before - rows_remaining AS BIGINT) AS rows_removed, CAST(rows_remaining AS BIGINT) AS rows_remaining
FROM sides"""
)

_STAGES = (
    ("geolocation", "geolocation"),
    ("customers", "customers"),
    ("orders", "order_headers"),
    ("reviews", "reviews"),
    ("payments", "payments"),
    ("product_categories", "product_categories"),
    ("products", "products"),
    ("sellers", "sellers"),
    ("items", "order_lines"),
)
_CLEANED_CTE_NAME = {"product_categories": "categories"}

# Raw, cleaned and final row counts of every table, as the main job reports them.
CLEAN_ALL_TABLES_SQL = FINAL_TABLES_CTE + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {raw}) AS raw_rows,
       (SELECT count(*) FROM cleaned_{_CLEANED_CTE_NAME.get(name, name)}) AS cleaned_rows,
       (SELECT count(*) FROM final_{_CLEANED_CTE_NAME.get(name, name)}) AS final_rows"""
    for name, raw in _STAGES
)

# Each final table published and counted.
PUBLISH_TABLES_SQL = FINAL_TABLES_CTE + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, 'loaded' AS status, "
    f"(SELECT count(*) FROM final_{_CLEANED_CTE_NAME.get(name, name)}) AS row_count"
    for name, _ in _STAGES
)
