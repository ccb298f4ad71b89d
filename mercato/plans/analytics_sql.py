"""Reference SQL (DuckDB dialect) for the analytical queries.

Each constant restates one query of ``mercato.plans.analytics`` over the
final tables defined by ``FINAL_TABLES_CTE``.  Tests compare the Spark
results with these.  Money sums are exact decimals turned into doubles, as in
the Spark queries.
"""

from __future__ import annotations

from mercato.plans.cleaning_sql import FINAL_TABLES_CTE

_DELAY = "datediff('day', order_estimated_delivery_date, order_delivered_customer_date)"

PURCHASE_DATE_RANGE_SQL = FINAL_TABLES_CTE + """
SELECT min(order_purchase_timestamp) AS earliest_purchase, max(order_purchase_timestamp) AS latest_purchase
FROM final_orders"""

PRICE_RANGE_SQL = FINAL_TABLES_CTE + """
SELECT CAST(min(price) AS DOUBLE) AS min_price, CAST(max(price) AS DOUBLE) AS max_price,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM final_items"""

PRODUCTS_PER_CATEGORY_SQL = FINAL_TABLES_CTE + """
SELECT product_category_name, count(*) AS product_count
FROM final_products GROUP BY product_category_name ORDER BY product_count DESC"""

ORDERS_PER_STATUS_SQL = FINAL_TABLES_CTE + """
SELECT order_status, count(*) AS order_count FROM final_orders GROUP BY order_status"""

DELAY_AND_REVIEW_SQL = FINAL_TABLES_CTE + f"""
SELECT o.order_id, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       CAST({_DELAY} AS BIGINT) AS delivery_delay, r.review_score
FROM final_orders o LEFT JOIN final_reviews r ON o.order_id = r.order_id
WHERE o.order_delivered_customer_date IS NOT NULL"""

PRODUCT_PRICE_FREIGHT_SQL = FINAL_TABLES_CTE + """
SELECT product_id, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
       CAST(sum(freight_value) AS DOUBLE) / count(freight_value) AS avg_freight
FROM final_items GROUP BY product_id"""

CATEGORY_DIMENSIONS_SQL = FINAL_TABLES_CTE + """
SELECT product_category_name, avg(product_weight_g) AS avg_weight, avg(product_length_cm) AS avg_length,
       avg(product_height_cm) AS avg_height, avg(product_width_cm) AS avg_width
FROM final_products GROUP BY product_category_name"""

REVIEW_SCORE_COUNTS_SQL = FINAL_TABLES_CTE + """
SELECT review_score, count(*) AS review_count FROM final_reviews GROUP BY review_score"""

CUSTOMER_FREQUENCY_SQL = FINAL_TABLES_CTE + """
SELECT customer_id, count(order_id) AS order_count
FROM final_orders GROUP BY customer_id ORDER BY order_count DESC"""

CUSTOMER_RECENCY_SQL = FINAL_TABLES_CTE + """
SELECT customer_id,
       CAST(datediff('day', CAST(max(order_purchase_timestamp) AS DATE), current_date) AS BIGINT)
         AS days_since_last_order
FROM final_orders GROUP BY customer_id ORDER BY days_since_last_order"""

TOP_PRODUCTS_SQL = FINAL_TABLES_CTE + """
SELECT product_id, count(*) AS total_sold, CAST(sum(price) AS DOUBLE) AS total_revenue
FROM final_items GROUP BY product_id
ORDER BY total_sold DESC, product_id ASC LIMIT 10"""

PRODUCT_REVENUE_CONTRIBUTION_SQL = FINAL_TABLES_CTE + """
SELECT i.product_id, p.product_category_name,
       CAST(sum(i.price * i.order_item_id) AS DOUBLE) AS revenue_contribution
FROM final_items i JOIN final_products p ON i.product_id = p.product_id
GROUP BY i.product_id, p.product_category_name
ORDER BY revenue_contribution DESC"""

ORDER_DELAYS_SQL = FINAL_TABLES_CTE + f"""
SELECT order_id, CAST({_DELAY} AS BIGINT) AS delay_days
FROM final_orders WHERE order_delivered_customer_date IS NOT NULL"""

PAYMENT_TYPES_SQL = FINAL_TABLES_CTE + """
SELECT payment_type, count(*) AS payment_count, CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_payment_value
FROM final_payments GROUP BY payment_type ORDER BY payment_count DESC"""

PAYMENT_INSTALLMENTS_SQL = FINAL_TABLES_CTE + """
SELECT payment_type, payment_installments, count(*) AS count
FROM final_payments GROUP BY payment_type, payment_installments ORDER BY count DESC"""

REVIEW_SCORE_DISTRIBUTION_SQL = FINAL_TABLES_CTE + """
SELECT review_score, count(*) AS review_count FROM final_reviews
GROUP BY review_score ORDER BY review_score DESC"""

MONTHLY_SALES_SQL = FINAL_TABLES_CTE + """
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, count(*) AS total_orders,
       CAST(sum(i.price) AS DOUBLE) AS total_revenue
FROM final_orders o JOIN final_items i ON o.order_id = i.order_id
GROUP BY month ORDER BY month"""

MONTHLY_SALES_BY_STATE_SQL = FINAL_TABLES_CTE + """
SELECT c.customer_state, strftime(o.order_purchase_timestamp, '%Y-%m') AS month, count(*) AS total_orders,
       CAST(sum(i.price) AS DOUBLE) AS total_revenue
FROM final_customers c
JOIN final_orders o ON c.customer_id = o.customer_id
JOIN final_items i ON o.order_id = i.order_id
GROUP BY c.customer_state, month ORDER BY month, c.customer_state"""

REVIEW_SCORE_BY_PRICE_SQL = FINAL_TABLES_CTE + """
SELECT i.price, CAST(sum(r.review_score) AS DOUBLE) / count(r.review_score) AS avg_review_score
FROM final_items i JOIN final_reviews r ON i.order_id = r.order_id
GROUP BY i.price ORDER BY i.price"""

MULTI_ITEM_ORDERS_SQL = FINAL_TABLES_CTE + """
SELECT order_id, count(*) AS items_in_order, CAST(sum(price) AS DOUBLE) AS order_total
FROM final_items GROUP BY order_id HAVING count(*) > 1 ORDER BY items_in_order DESC"""

RAW_ORDER_DELAYS_SQL = FINAL_TABLES_CTE + f"""
SELECT order_id, order_status, CAST({_DELAY} AS BIGINT) AS delay_days
FROM parsed_orders
WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL"""

ZIP_CENTROIDS_SQL = FINAL_TABLES_CTE + """
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng, count(*) AS readings
FROM cleaned_geolocation GROUP BY geolocation_zip_code_prefix"""

SELLER_PERFORMANCE_SQL = FINAL_TABLES_CTE + f"""
SELECT i.seller_id, count(*) AS line_count, CAST(sum(i.price) AS DOUBLE) AS total_revenue,
       count(DISTINCT i.order_id) AS order_count,
       CAST(sum(CASE WHEN o.order_delivered_customer_date IS NOT NULL THEN {_DELAY} END) AS DOUBLE)
         / count(CASE WHEN o.order_delivered_customer_date IS NOT NULL THEN {_DELAY} END) AS avg_delay_days
FROM final_items i LEFT JOIN final_orders o ON i.order_id = o.order_id
GROUP BY i.seller_id"""

CATEGORY_SALES_ENGLISH_SQL = FINAL_TABLES_CTE + """
SELECT t.product_category_name_english, count(*) AS line_count, CAST(sum(i.price) AS DOUBLE) AS total_revenue
FROM final_items i
JOIN final_products p ON i.product_id = p.product_id
LEFT JOIN cleaned_categories t ON p.product_category_name = t.product_category_name
GROUP BY t.product_category_name_english ORDER BY total_revenue DESC"""

CUSTOMER_RFM_SQL = FINAL_TABLES_CTE + """
SELECT o.customer_id,
       CAST(datediff('day', CAST(max(o.order_purchase_timestamp) AS DATE), current_date) AS BIGINT) AS recency_days,
       count(DISTINCT o.order_id) AS frequency, CAST(sum(i.price) AS DOUBLE) AS monetary
FROM final_orders o LEFT JOIN final_items i ON o.order_id = i.order_id
GROUP BY o.customer_id"""

CUSTOMER_RETENTION_SQL = FINAL_TABLES_CTE + """,
per_person AS (
  SELECT c.customer_state, c.customer_unique_id, count(DISTINCT o.order_id) AS n
  FROM final_customers c JOIN final_orders o ON c.customer_id = o.customer_id
  GROUP BY c.customer_state, c.customer_unique_id
)
SELECT customer_state, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM per_person GROUP BY customer_state ORDER BY buyers DESC"""
