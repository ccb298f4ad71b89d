"""Rows that cleaning drops, set aside as received with the first rule that drops them.

A table's rules are tried in the order in which its cleaner applies them.  So
the rejected rows and the cleaned rows of a table together are its raw rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from mercato.functions.columns import normalize_state, pad_zip, parse_timestamp, scrub, strip, zip_is_valid
from mercato.operators.cleaners import ORDER_TIMES, PRODUCT_SIZES, REVIEW_TIMES
from mercato.operators.rules import compute_once

RAW, ID, REASON = "__raw", "__id", "reason"


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def _is(condition: Column) -> Column:
    """True or false; an unknown value fails the rule."""
    return F.coalesce(condition, F.lit(False))


def _in_order(*times: str) -> Column:
    return _is(_all([F.col(a) <= F.col(b) for a, b in zip(times, times[1:])]))


def _positive(*columns: str) -> Column:
    """NaN fails like null, though Spark sorts it above all numbers."""
    return _is(_all([(F.col(c) > 0) & ~F.isnan(F.col(c).cast("double")) for c in columns]))


def _filled(df: DataFrame) -> Column:
    fields = [f for f in df.schema.fields if f.name not in (RAW, ID, REASON)]
    return _all([F.col(f.name).isNotNull() & (~F.isnan(f.name) if isinstance(f.dataType, DoubleType) else F.lit(True)) for f in fields])


def _reject(df: DataFrame, *rules: tuple[str, Column]) -> DataFrame:
    """Give every row without a reason that of the first rule whose condition fails."""
    reasons = F.coalesce(*[F.when(~condition, F.lit(name)) for name, condition in rules])
    return df.withColumn(REASON, F.coalesce(F.col(REASON), reasons))


def _reject_repeats(df: DataFrame, keys: list[str], order: str | None = None) -> DataFrame:
    """Of the rows without a reason that share their keys, reject all but the first.

    The first row per key is found by a partial aggregate, so a key that is
    repeated in a third of all rows is reduced in every task.
    """
    place = F.struct(*([F.col(order).isNull(), F.col(order)] if order else []), F.col(ID))
    named = [F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]
    first = df.where(F.col(REASON).isNull()).groupBy(*named).agg(F.min(place).getField(ID).alias("__first"))
    # Every key that is asked for has its first row, so joining on the row's own id is enough.
    kept = first.select(F.col("__first").alias(ID), F.lit(True).alias("__kept"))
    marked = df.join(kept, ID, "left")
    return marked.withColumn(REASON, F.when(F.col(REASON).isNull() & F.col("__kept").isNull(), "duplicate").otherwise(F.col(REASON))).drop("__kept")


def _geolocation(df: DataFrame) -> DataFrame:
    zip_code, state = "geolocation_zip_code_prefix", "geolocation_state"
    inside = _is(F.col("geolocation_lat").between(-90, 90) & F.col("geolocation_lng").between(-180, 180))
    df = _reject(df, ("zip", zip_is_valid(zip_code)), ("coordinates", inside))
    df = df.withColumns({zip_code: pad_zip(zip_code), state: normalize_state(state)})
    return _reject_repeats(df, [c for c in df.columns if c not in (RAW, ID, REASON)])


def _customers(df: DataFrame) -> DataFrame:
    df = _reject_repeats(df, ["customer_id", "customer_unique_id"], "src_line")
    return _reject(df, ("zip", zip_is_valid("customer_zip_code_prefix")))


def _orders(df: DataFrame) -> DataFrame:
    df = compute_once(df.withColumns({c: parse_timestamp(c) for c in ORDER_TIMES}))
    parsed = _all([F.col(c).isNotNull() for c in ORDER_TIMES])
    on_time = ~_in_order(*ORDER_TIMES[:-1]) | _in_order(*ORDER_TIMES[-2:])
    return _reject(df, ("time_missing", parsed), ("late", on_time), ("time_order", _in_order(*ORDER_TIMES)), ("incomplete", _filled(df)))


def _reviews(df: DataFrame) -> DataFrame:
    df = compute_once(df.withColumns({c: parse_timestamp(c) for c in REVIEW_TIMES}))
    df = _reject(df, ("score", _is(F.col("review_score").between(1, 5))), ("time_order", _in_order(*REVIEW_TIMES)))
    return _reject_repeats(df, ["review_id"], "src_line")


def _payments(df: DataFrame) -> DataFrame:
    return _reject(df, ("amount", _positive("payment_installments", "payment_value")))


def _products(df: DataFrame) -> DataFrame:
    return _reject(df, ("size", _positive(*PRODUCT_SIZES)), ("incomplete", _filled(df)))


def _sellers(df: DataFrame) -> DataFrame:
    return _reject(df, ("zip", zip_is_valid("seller_zip_code_prefix")))


def _product_categories(df: DataFrame) -> DataFrame:
    return _reject_repeats(df.withColumn("__name", strip("product_category_name_english")), ["__name"], "src_line").drop("__name")


def _items(df: DataFrame) -> DataFrame:
    return _reject(df, ("amount", _positive("price") & _is(F.col("freight_value") >= 0)))


# Published table name -> the rules of its cleaner, as reasons.
RULES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "geolocation": _geolocation,
    "customers": _customers,
    "orders": _orders,
    "reviews": _reviews,
    "payments": _payments,
    "products": _products,
    "sellers": _sellers,
    "product_categories": _product_categories,
    "items": _items,
}


def rejected_rows(name: str, raw: DataFrame) -> DataFrame:
    """The raw rows of table ``name`` that its cleaner drops, unchanged, with the ``reason``.

    Of equal coordinate readings any one may stay.
    """
    texts = {f.name: scrub(f.name) for f in raw.schema.fields if isinstance(f.dataType, StringType)}
    received = raw.select(F.struct(*raw.columns).alias(RAW), *raw.columns).withColumns(texts)
    numbered = received.withColumn(ID, F.monotonically_increasing_id()).withColumn(REASON, F.lit(None).cast("string"))
    return RULES[name](numbered).where(F.col(REASON).isNotNull()).select(f"{RAW}.*", REASON)
