"""Reference SQL (DuckDB dialect) for the streams' final results."""

from __future__ import annotations

from mercato.plans.cleaning_sql import FINAL_TABLES_CTE

# Cleaned orders per purchase month, as the running counts end after the whole stream.
CLEANED_ORDERS_PER_MONTH_SQL = FINAL_TABLES_CTE + """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS order_count
FROM cleaned_orders GROUP BY month"""
