"""Reference SQL (DuckDB dialect) for the profile of the raw tables.

Built from the declared raw schemas: per column a null count, per table the
repeated rows, per string column the rows holding unwanted characters and
those characters sorted by code point.
"""

from __future__ import annotations

from pyspark.sql.types import StringType

from mercato.functions.columns import UNWANTED_CHAR
from mercato.schema import RAW_SCHEMAS
from mercato.operators.profile import POSITION_COLUMNS
from mercato.plans.cleaning_sql import FINAL_TABLES_CTE


def _table_sql(table: str) -> list[str]:
    fields = [f for f in RAW_SCHEMAS[table].fields if f.name not in POSITION_COLUMNS]
    cols = ", ".join(f.name for f in fields)
    parts = [
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, 'nulls' AS metric, "
        f"count(*) FILTER (WHERE {f.name} IS NULL) AS value, CAST(NULL AS VARCHAR) AS unwanted_chars FROM {table}"
        for f in fields
    ]
    parts.append(
        f"SELECT '{table}', '*', 'duplicate_rows', "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})), NULL"
    )
    for f in fields:
        if isinstance(f.dataType, StringType):
            parts.append(
                f"SELECT '{table}', '{f.name}', 'unwanted_rows', "
                f"(SELECT count(*) FROM {table} WHERE regexp_matches({f.name}, '{UNWANTED_CHAR}')) AS v, "
                f"(SELECT string_agg(ch, '' ORDER BY ch) FROM (SELECT DISTINCT unnest("
                f"regexp_extract_all({f.name}, '({UNWANTED_CHAR})', 1)) AS ch FROM {table})) "
                f"WHERE v > 0"
            )
    return parts


# The profile of all nine raw tables.
PROFILE_RAW_TABLES_SQL = "\nUNION ALL\n".join(p for t in RAW_SCHEMAS for p in _table_sql(t))


# Final tables under their published names: (defining CTE, columns, string columns).
_FINAL_TABLES = (
    ("geolocation", "final_geolocation",
     ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"),
     ("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state")),
    ("customers", "final_customers",
     ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
     ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")),
    ("orders", "final_orders",
     ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
      "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"),
     ("order_id", "customer_id", "order_status")),
    ("reviews", "final_reviews",
     ("review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"),
     ("review_id", "order_id")),
    ("payments", "final_payments",
     ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
     ("order_id", "payment_type")),
    ("product_categories", "final_categories",
     ("product_category_name", "product_category_name_english"),
     ("product_category_name", "product_category_name_english")),
    ("products", "final_products",
     ("product_id", "product_category_name", "product_name_length", "product_description_length",
      "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
     ("product_id", "product_category_name")),
    ("sellers", "final_sellers",
     ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
     ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
    ("items", "final_items",
     ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
     ("order_id", "product_id", "seller_id")),
)


def _final_table_sql(name: str, cte: str, cols: tuple, strings: tuple) -> list[str]:
    parts = [
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, 'nulls' AS metric, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS value, CAST(NULL AS VARCHAR) AS unwanted_chars FROM {cte}"
        for c in cols
    ]
    parts.append(
        f"SELECT '{name}', '*', 'duplicate_rows', "
        f"(SELECT count(*) FROM {cte}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {cte})), NULL"
    )
    for c in strings:
        parts.append(
            f"SELECT '{name}', '{c}', 'unwanted_rows', "
            f"(SELECT count(*) FROM {cte} WHERE regexp_matches({c}, '{UNWANTED_CHAR}')) AS v, "
            f"(SELECT string_agg(ch, '' ORDER BY ch) FROM (SELECT DISTINCT unnest("
            f"regexp_extract_all({c}, '({UNWANTED_CHAR})', 1)) AS ch FROM {cte})) "
            f"WHERE v > 0"
        )
    return parts


# The same profile over the nine final tables, under their published names.
PROFILE_CLEANED_TABLES_SQL = FINAL_TABLES_CTE + "\nUNION ALL\n".join(
    p for entry in _FINAL_TABLES for p in _final_table_sql(*entry)
)
