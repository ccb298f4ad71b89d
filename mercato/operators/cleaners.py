"""One cleaner per table.

Every cleaner first scrubs unwanted characters from all string columns, then
applies its table's rules in a fixed order.  The order matters: customers
keep the first record per id pair *before* bad zips are dropped, while reviews
drop invalid rows *before* keeping the first row per review id.

All cleaners are row-by-row apart from the de-duplication steps, so the same
functions also clean a stream.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mercato.operators.rules import (
    compute_once,
    drop_columns,
    drop_incomplete,
    drop_repeated_rows,
    keep_chronological,
    keep_first,
    keep_in_range,
    keep_positive,
    normalize_states,
    normalize_zip,
    parse_timestamps,
    rename_columns,
    scrub_strings,
    strip_whitespace,
)

# The five order times, in the sequence that must never decrease.
ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_TIMES = ("review_creation_date", "review_answer_timestamp")
PRODUCT_SIZES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
# Two headers of the product export are misspelled at the source.
PRODUCT_HEADER_FIXES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}


def clean_geolocation(df: DataFrame) -> DataFrame:
    """Normalize zip and state, keep valid coordinates, then drop repeated rows."""
    return (
        df.transform(scrub_strings)
        .transform(normalize_zip("geolocation_zip_code_prefix"))
        .transform(normalize_states("geolocation_state"))
        .transform(keep_in_range("geolocation_lat", -90, 90))
        .transform(keep_in_range("geolocation_lng", -180, 180))
        .transform(drop_repeated_rows)
    )


def first_customers(df: DataFrame) -> DataFrame:
    """The first record per (customer_id, customer_unique_id), scrubbed, with its file position."""
    return df.transform(scrub_strings).transform(keep_first(["customer_id", "customer_unique_id"], "src_line"))


def finish_customers(first: DataFrame) -> DataFrame:
    """Normalize zip and state of first records; one whose zip is rejected leaves no other in its place."""
    return (
        first.transform(normalize_zip("customer_zip_code_prefix"))
        .transform(normalize_states("customer_state"))
        .drop("src_line")
    )


def clean_customers(df: DataFrame) -> DataFrame:
    """Keep the first record per (customer_id, customer_unique_id), then normalize zip and state.

    The first record wins even if its zip is later rejected.
    """
    return finish_customers(first_customers(df))


def clean_order_row(df: DataFrame, times: tuple[str, ...] = ORDER_TIMES) -> DataFrame:
    """Parse the order times and keep complete rows whose times never decrease.

    Because the estimated delivery date ends the sequence, every late or
    undelivered order is removed.  Pass another ``times`` sequence to relax it.
    """
    return (
        df.transform(scrub_strings)
        .transform(parse_timestamps(*ORDER_TIMES))
        .transform(compute_once)
        .transform(keep_chronological(*times))
        .transform(drop_incomplete)
    )


def clean_orders(df: DataFrame) -> DataFrame:
    """Cleaned orders: see ``clean_order_row``."""
    return clean_order_row(df)


def valid_review_rows(df: DataFrame) -> DataFrame:
    """The row-by-row part of review cleaning: scores 1..5, parsed and ordered dates."""
    return (
        df.transform(scrub_strings)
        .transform(keep_in_range("review_score", 1, 5))
        .transform(drop_columns("review_comment_title", "review_comment_message"))
        .transform(parse_timestamps(*REVIEW_TIMES))
        .transform(compute_once)
        .transform(keep_chronological(*REVIEW_TIMES))
    )


def first_reviews(df: DataFrame) -> DataFrame:
    """The first valid row per review id, with its file position."""
    return valid_review_rows(df).transform(keep_first(["review_id"], "src_line"))


def clean_reviews(df: DataFrame) -> DataFrame:
    """Valid reviews, first row per review id in file order, comments dropped."""
    return first_reviews(df).drop("src_line")


def clean_payments(df: DataFrame) -> DataFrame:
    """Payments with positive installments and positive value."""
    return df.transform(scrub_strings).transform(keep_positive("payment_installments", "payment_value"))


def clean_products(df: DataFrame) -> DataFrame:
    """Fix the two misspelled headers, require positive sizes, drop incomplete rows."""
    return (
        df.transform(scrub_strings)
        .transform(rename_columns(PRODUCT_HEADER_FIXES))
        .transform(keep_positive(*PRODUCT_SIZES))
        .transform(drop_incomplete)
    )


def clean_sellers(df: DataFrame) -> DataFrame:
    """Normalize zip and state; repeated rows stay."""
    return (
        df.transform(scrub_strings)
        .transform(normalize_zip("seller_zip_code_prefix"))
        .transform(normalize_states("seller_state"))
    )


def first_product_categories(df: DataFrame) -> DataFrame:
    """The first row per English name, both names stripped, with its file position."""
    return (
        df.transform(scrub_strings)
        .transform(strip_whitespace("product_category_name", "product_category_name_english"))
        .transform(keep_first(["product_category_name_english"], "src_line"))
    )


def clean_product_categories(df: DataFrame) -> DataFrame:
    """Strip both names and keep the first row per English name."""
    return first_product_categories(df).drop("src_line")


def clean_items(df: DataFrame) -> DataFrame:
    """Lines with positive price and non-negative freight; bad shipping dates become null."""
    return (
        df.transform(scrub_strings)
        .transform(keep_positive("price"))
        .transform(keep_positive("freight_value", allow_zero=True))
        .transform(parse_timestamps("shipping_limit_date"))
    )


# Published table name -> its cleaner.
CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "geolocation": clean_geolocation,
    "customers": clean_customers,
    "orders": clean_orders,
    "reviews": clean_reviews,
    "payments": clean_payments,
    "product_categories": clean_product_categories,
    "products": clean_products,
    "sellers": clean_sellers,
    "items": clean_items,
}


@dataclass(frozen=True)
class FirstRecords:
    """Cleaning of a table that keeps the first record per key, in two steps.

    ``pick`` gives the first records with their file position.  Those of several
    deliveries are put together by keeping the first per key once more; only
    then does ``finish`` reject records and drop the position.
    """

    keys: tuple[str, ...]
    pick: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def _without_position(df: DataFrame) -> DataFrame:
    return df.drop("src_line")


FIRST_RECORDS: dict[str, FirstRecords] = {
    "customers": FirstRecords(("customer_id", "customer_unique_id"), first_customers, finish_customers),
    "reviews": FirstRecords(("review_id",), first_reviews, _without_position),
    "product_categories": FirstRecords(("product_category_name_english",), first_product_categories, _without_position),
}
