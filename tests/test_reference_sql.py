"""Every job with a SQL restatement matches DuckDB running that SQL on the raw tables."""

from __future__ import annotations

import pytest

from conftest import duck, same_rows, sample
from mercato import jobs
from mercato.operators.profile_sql import PROFILE_CLEANED_TABLES_SQL, PROFILE_RAW_TABLES_SQL
from mercato.plans import analytics_sql as Q
from mercato.plans import cleaning_sql as C
from mercato.streaming.streaming_sql import CLEANED_ORDERS_PER_MONTH_SQL

CASES = {
    "cleaned_geolocation": C.CLEANED_GEOLOCATION_SQL,
    "cleaned_customers": C.CLEANED_CUSTOMERS_SQL,
    "cleaned_orders": C.CLEANED_ORDERS_SQL,
    "cleaned_reviews": C.CLEANED_REVIEWS_SQL,
    "cleaned_payments": C.CLEANED_PAYMENTS_SQL,
    "cleaned_products": C.CLEANED_PRODUCTS_SQL,
    "cleaned_sellers": C.CLEANED_SELLERS_SQL,
    "cleaned_categories": C.CLEANED_CATEGORIES_SQL,
    "cleaned_items": C.CLEANED_ITEMS_SQL,
    "final_customers": C.FINAL_CUSTOMERS_SQL,
    "final_orders": C.FINAL_ORDERS_SQL,
    "final_reviews": C.FINAL_REVIEWS_SQL,
    "final_payments": C.FINAL_PAYMENTS_SQL,
    "final_products": C.FINAL_PRODUCTS_SQL,
    "final_categories": C.FINAL_CATEGORIES_SQL,
    "final_geolocation": C.FINAL_GEOLOCATION_SQL,
    "final_items": C.FINAL_ITEMS_SQL,
    "final_sellers": C.FINAL_SELLERS_SQL,
    "reconcile_audit": C.RECONCILE_AUDIT_SQL,
    "clean_all_tables": C.CLEAN_ALL_TABLES_SQL,
    "publish_tables": C.PUBLISH_TABLES_SQL,
    "profile_raw_tables": PROFILE_RAW_TABLES_SQL,
    "profile_cleaned_tables": PROFILE_CLEANED_TABLES_SQL,
    "streaming_order_cleaning": C.CLEANED_ORDERS_SQL,
    "streaming_review_dedupe": C.CLEANED_REVIEWS_SQL,
    "streaming_orders_per_month": CLEANED_ORDERS_PER_MONTH_SQL,
    "purchase_date_range": Q.PURCHASE_DATE_RANGE_SQL,
    "price_range": Q.PRICE_RANGE_SQL,
    "products_per_category": Q.PRODUCTS_PER_CATEGORY_SQL,
    "orders_per_status": Q.ORDERS_PER_STATUS_SQL,
    "delay_and_review": Q.DELAY_AND_REVIEW_SQL,
    "product_price_freight": Q.PRODUCT_PRICE_FREIGHT_SQL,
    "category_dimensions": Q.CATEGORY_DIMENSIONS_SQL,
    "review_score_counts": Q.REVIEW_SCORE_COUNTS_SQL,
    "customer_frequency": Q.CUSTOMER_FREQUENCY_SQL,
    "customer_recency": Q.CUSTOMER_RECENCY_SQL,
    "top_products": Q.TOP_PRODUCTS_SQL,
    "product_revenue_contribution": Q.PRODUCT_REVENUE_CONTRIBUTION_SQL,
    "order_delays": Q.ORDER_DELAYS_SQL,
    "payment_types": Q.PAYMENT_TYPES_SQL,
    "payment_installments": Q.PAYMENT_INSTALLMENTS_SQL,
    "review_score_distribution": Q.REVIEW_SCORE_DISTRIBUTION_SQL,
    "monthly_sales": Q.MONTHLY_SALES_SQL,
    "monthly_sales_by_state": Q.MONTHLY_SALES_BY_STATE_SQL,
    "review_score_by_price": Q.REVIEW_SCORE_BY_PRICE_SQL,
    "multi_item_orders": Q.MULTI_ITEM_ORDERS_SQL,
    "raw_order_delays": Q.RAW_ORDER_DELAYS_SQL,
    "zip_centroids": Q.ZIP_CENTROIDS_SQL,
    "seller_performance": Q.SELLER_PERFORMANCE_SQL,
    "category_sales_english": Q.CATEGORY_SALES_ENGLISH_SQL,
    "customer_rfm": Q.CUSTOMER_RFM_SQL,
    "customer_retention": Q.CUSTOMER_RETENTION_SQL,
}

_duck = {}


def _con(folder):
    if folder not in _duck:
        _duck[folder] = duck(folder)
    return _duck[folder]


@pytest.mark.parametrize("folder_name", ["odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder_name):
    folder = sample(folder_name)
    df = getattr(jobs, name)(spark, folder)
    rel = _con(folder).sql(CASES[name])
    assert df.columns == rel.columns
    got = df.collect()
    expected = rel.fetchall()
    assert same_rows(got, expected), f"{name}: {len(got)} rows from Spark, {len(expected)} from SQL"
