"""Edge cases of the cleaning rules and table cleaners, on small hand-built rows.

Every row here, including the deliberately dirty text, is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.functions.columns import normalize_state, parse_timestamp, scrub, strip
from mercato.operators import cleaners as T
from mercato.operators.rules import keep_first, normalize_zip
from mercato.schema import RAW_SCHEMAS
from mercato.sources.raw import conform


def _values(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def _raw(spark, name, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def test_scrub_deletes_only_unwanted_characters(spark):
    got = _values(spark, ["são paulo", "a!b{c}~", "d'oeste (x)-#1?", "ã", None, "a|b`c", "x😀y"], scrub)
    assert got == ["so paulo", "abc", "d'oeste (x)-#1?", "", None, "abc", "xy"]


def test_scrub_keeps_unicode_whitespace_and_is_idempotent(spark):
    text = "a b\tc　d"
    assert _values(spark, [text], scrub) == [text]
    df = spark.createDataFrame([("são!{x}",)], "v string")
    once = df.select(scrub("v").alias("v"))
    assert once.select(scrub("v")).first()[0] == once.first()[0]


def test_strip_removes_wide_whitespace_at_both_ends_only(spark):
    assert _values(spark, ["\ttoys\n", " a b ", "x"], strip) == ["toys", "a b", "x"]


def test_zip_is_padded_after_long_and_null_values_are_dropped(spark):
    df = spark.createDataFrame([("1037",), ("12345",), ("123456",), (None,), ("4502",)], "z string")
    got = sorted(r[0] for r in df.transform(normalize_zip("z")).collect())
    assert got == ["01037", "04502", "12345"]


def test_state_keeps_two_upper_case_characters(spark):
    assert _values(spark, ["sp", "rjx", "s", None], normalize_state) == ["SP", "RJ", "S", None]


def test_timestamps_parse_iso_forms_only(spark):
    got = _values(
        spark,
        ["2022-01-31 10:00:00", "2022-01-31", "2022-01-31T10:00:00.5", "2022-02-30 10:00:00",
         "0000-00-00 00:00:00", "n/a", "", "31/12/2022 10:00", "2022", " 2022-01-31 10:00:00", None],
        parse_timestamp,
    )
    assert got == [
        dt.datetime(2022, 1, 31, 10), dt.datetime(2022, 1, 31), dt.datetime(2022, 1, 31, 10, 0, 0, 500000),
        None, None, None, None, None, None, None, None,
    ]


def test_keep_first_uses_file_order_and_survives_one_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(500, 0, -1)] + [("cold", 7, "c7"), ("cold", 3, "c3")]
    df = spark.createDataFrame(rows, "k string, src_line long, v string").repartition(7)
    got = {r.k: r.v for r in df.transform(keep_first(["k"], "src_line")).collect()}
    assert got == {"hot": "v1", "cold": "c3"}


def test_geolocation_range_and_duplicates(spark):
    rows = [
        ("4502", 90.0, -46.0, "sp city", "sp"),
        ("4502", 90.0, -46.0, "sp city", "SP"),
        ("4503", 90.01, -46.0, "x", "sp"),
        ("4504", None, -46.0, "x", "sp"),
        ("4505", -10.0, -180.5, "x", "sp"),
    ]
    got = T.clean_geolocation(_raw(spark, "geolocation", rows)).collect()
    assert [tuple(r) for r in got] == [("04502", 90.0, -46.0, "sp city", "SP")]


def test_customers_keep_first_record_before_rejecting_its_zip(spark):
    rows = [
        ("c1", "u1", "123456", "city", "sp", 1),
        ("c1", "u1", "01000", "city", "sp", 2),
        ("c2", "u2", "2000", "são", "rjx", 3),
    ]
    got = [tuple(r) for r in T.clean_customers(_raw(spark, "customers", rows)).collect()]
    assert got == [("c2", "u2", "02000", "so", "RJ")]


def _order(oid, purchase, approved, carrier, delivered, estimated, status="delivered"):
    return (oid, "c1", status, purchase, approved, carrier, delivered, estimated)


def test_orders_keep_ordered_complete_rows(spark):
    t = "2022-01-01 10:00:00"
    rows = [
        _order("equal", t, t, t, t, t),
        _order("late", t, t, t, "2022-01-05 10:00:00", "2022-01-05 00:00:00"),
        _order("junk", t, "2022-02-30 10:00:00", t, t, t),
        _order("nostatus", t, t, t, t, t, status=None),
        _order("bang", t, t, t, t, t, status="delivered!"),
        _order("undelivered", t, t, t, None, t),
    ]
    got = {r.order_id: r.order_status for r in T.clean_orders(_raw(spark, "order_headers", rows)).collect()}
    assert got == {"equal": "delivered", "bang": "delivered"}


def test_reviews_filter_before_keeping_first(spark):
    created, answered = "2022-01-01 00:00:00", "2022-01-02 00:00:00"
    rows = [
        ("r1", "o1", 0, None, None, created, answered, 1),
        ("r1", "o1", 4, "t", "m", created, answered, 2),
        ("r1", "o1", 5, None, None, created, answered, 3),
        ("r2", "o2", 3, None, None, answered, created, 4),
    ]
    got = [tuple(r) for r in T.clean_reviews(_raw(spark, "reviews", rows)).collect()]
    assert got == [("r1", "o1", 4, dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2))]


def test_payments_need_positive_installments_and_value(spark):
    rows = [("o1", 1, "credit_card", 0, Decimal("10")), ("o2", 1, "boleto", 1, Decimal("0")),
            ("o3", 1, None, 2, Decimal("5.5"))]
    got = [tuple(r) for r in T.clean_payments(_raw(spark, "payments", rows)).collect()]
    assert got == [("o3", 1, None, 2, Decimal("5.50"))]


def test_products_rename_and_drop_incomplete(spark):
    rows = [
        ("p1", "cat", 10.0, 100.0, 1.0, 0.0, 1.0, 1.0, 1.0),
        ("p2", None, 10.0, 100.0, 1.0, 5.0, 1.0, 1.0, 1.0),
        ("p3", "cat ", 10.0, 100.0, None, 5.0, 1.0, 1.0, 1.0),
        ("p4", "cat ", 10.0, 100.0, 2.0, 5.0, 1.0, 1.0, float("nan")),
        ("p5", "cat ", 10.0, 100.0, 2.0, 5.0, 1.0, 1.0, 1.0),
    ]
    df = T.clean_products(_raw(spark, "products", rows))
    assert "product_name_length" in df.columns and "product_description_length" in df.columns
    assert [(r.product_id, r.product_category_name) for r in df.collect()] == [("p5", "cat ")]


def test_sellers_keep_repeated_rows(spark):
    rows = [("s1", "1000", "city", "sp"), ("s1", "1000", "city", "sp")]
    assert T.clean_sellers(_raw(spark, "sellers", rows)).count() == 2


def test_categories_strip_and_keep_first_english_name(spark):
    rows = [("brinquedos", "\ttoys", 1), ("brinquedos2", "toys", 2), ("casa", "home ", 3)]
    got = sorted(tuple(r) for r in T.clean_product_categories(_raw(spark, "product_categories", rows)).collect())
    assert got == [("brinquedos", "toys"), ("casa", "home")]


def test_items_price_freight_and_bad_dates(spark):
    rows = [
        ("o1", 1, "p1", "s1", "2022-01-01 00:00:00", Decimal("10"), Decimal("0")),
        ("o1", 2, "p1", "s1", "soon", Decimal("10"), Decimal("1")),
        ("o2", 1, "p1", "s1", None, Decimal("0"), Decimal("1")),
        ("o3", 1, "p1", "s1", None, Decimal("5"), Decimal("-1")),
    ]
    got = sorted((r.order_item_id, r.shipping_limit_date) for r in T.clean_items(_raw(spark, "order_lines", rows)).collect())
    assert got == [(1, dt.datetime(2022, 1, 1)), (2, None)]


def test_conform_binds_by_name_and_keeps_extra_columns(spark):
    df = spark.createDataFrame([("x", "s1", "40.0", "4.5")], "extra string, seller_id string, a string, b string")
    out = conform(df, RAW_SCHEMAS["sellers"])
    assert out.columns == ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "extra", "a", "b"]
    assert out.first().seller_id == "s1" and out.first().seller_city is None
