"""Names, declared schemas and key pairs of the nine marketplace tables.

A raw table is read from ``<folder>/<raw name>.parquet`` (or ``.csv``).  After
cleaning, every table is known by its published name: ``order_headers``
becomes ``orders`` and ``order_lines`` becomes ``items``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
TIMESTAMP = TimestampNTZType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# Raw layouts as the exports deliver them: times are still text.
RAW_SCHEMAS: dict[str, StructType] = {
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", STRING),
        ("geolocation_lat", DOUBLE),
        ("geolocation_lng", DOUBLE),
        ("geolocation_city", STRING),
        ("geolocation_state", STRING),
    ),
    "customers": _struct(
        ("customer_id", STRING),
        ("customer_unique_id", STRING),
        ("customer_zip_code_prefix", STRING),
        ("customer_city", STRING),
        ("customer_state", STRING),
        ("src_line", BIGINT),
    ),
    "order_headers": _struct(
        ("order_id", STRING),
        ("customer_id", STRING),
        ("order_status", STRING),
        ("order_purchase_timestamp", STRING),
        ("order_approved_at", STRING),
        ("order_delivered_carrier_date", STRING),
        ("order_delivered_customer_date", STRING),
        ("order_estimated_delivery_date", STRING),
    ),
    "order_lines": _struct(
        ("order_id", STRING),
        ("order_item_id", BIGINT),
        ("product_id", STRING),
        ("seller_id", STRING),
        ("shipping_limit_date", STRING),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "payments": _struct(
        ("order_id", STRING),
        ("payment_sequential", BIGINT),
        ("payment_type", STRING),
        ("payment_installments", BIGINT),
        ("payment_value", MONEY),
    ),
    "reviews": _struct(
        ("review_id", STRING),
        ("order_id", STRING),
        ("review_score", BIGINT),
        ("review_comment_title", STRING),
        ("review_comment_message", STRING),
        ("review_creation_date", STRING),
        ("review_answer_timestamp", STRING),
        ("src_line", BIGINT),
    ),
    "products": _struct(
        ("product_id", STRING),
        ("product_category_name", STRING),
        ("product_name_lenght", DOUBLE),
        ("product_description_lenght", DOUBLE),
        ("product_photos_qty", DOUBLE),
        ("product_weight_g", DOUBLE),
        ("product_length_cm", DOUBLE),
        ("product_height_cm", DOUBLE),
        ("product_width_cm", DOUBLE),
    ),
    "sellers": _struct(
        ("seller_id", STRING),
        ("seller_zip_code_prefix", STRING),
        ("seller_city", STRING),
        ("seller_state", STRING),
    ),
    "product_categories": _struct(
        ("product_category_name", STRING),
        ("product_category_name_english", STRING),
        ("src_line", BIGINT),
    ),
}

# Raw file name -> name of the cleaned and published table.
PUBLISHED_NAME: dict[str, str] = {
    "geolocation": "geolocation",
    "customers": "customers",
    "order_headers": "orders",
    "order_lines": "items",
    "payments": "payments",
    "reviews": "reviews",
    "products": "products",
    "sellers": "sellers",
    "product_categories": "product_categories",
}
RAW_NAME: dict[str, str] = {v: k for k, v in PUBLISHED_NAME.items()}

# Published tables in the order the main job processes them.
TABLES: tuple[str, ...] = (
    "geolocation",
    "customers",
    "orders",
    "reviews",
    "payments",
    "product_categories",
    "products",
    "sellers",
    "items",
)


@dataclass(frozen=True)
class KeyPair:
    """Two tables that must agree on a key; left and right may name it differently."""

    number: int
    left: str
    right: str
    left_key: str
    right_key: str


# The nine key pairs, in the order reconciliation applies them.
KEY_PAIRS: tuple[KeyPair, ...] = (
    KeyPair(1, "customers", "geolocation", "customer_zip_code_prefix", "geolocation_zip_code_prefix"),
    KeyPair(2, "customers", "orders", "customer_id", "customer_id"),
    KeyPair(3, "orders", "reviews", "order_id", "order_id"),
    KeyPair(4, "orders", "payments", "order_id", "order_id"),
    KeyPair(5, "products", "product_categories", "product_category_name", "product_category_name"),
    KeyPair(6, "sellers", "geolocation", "seller_zip_code_prefix", "geolocation_zip_code_prefix"),
    KeyPair(7, "items", "orders", "order_id", "order_id"),
    KeyPair(8, "items", "products", "product_id", "product_id"),
    KeyPair(9, "items", "sellers", "seller_id", "seller_id"),
)
