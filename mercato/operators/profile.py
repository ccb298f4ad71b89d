"""Data-quality profile of any table: nulls, repeated rows, unwanted characters.

A table is read once, for everything that the profile counts.  Each row gives a
digest of 24 bytes, and a sign for each null and for each value with unwanted
characters.  Equal ones are counted: copies collapse in each map task, and so do
the signs, which are few per value and few overall.  Nothing is collected to the
driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from mercato.functions.columns import has_unwanted, unwanted_chars

PROFILE_COLUMNS = ("table_name", "column_name", "metric", "value", "unwanted_chars")

# Columns that record a file position rather than data; never profiled.
POSITION_COLUMNS = ("src_line",)


def row_digest(df: DataFrame) -> Column:
    """The first 24 bytes of the SHA-256 of a row's values; equal rows have equal digests, and nulls compare equal."""
    parts = []
    for field in df.schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # -0.0 equals 0.0
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 48))


def _signs(column: str, text: bool) -> Column:
    """What is wrong with a value: [null] for a null, an empty sign and one per character for unwanted characters."""
    signs = F.when(F.col(column).isNull(), F.array(F.lit(None).cast("binary")))
    if text:
        signs = signs.when(has_unwanted(column), F.concat(F.array(F.lit("")), unwanted_chars(column)).cast("array<binary>"))
    return F.struct(F.lit(column).alias("column"), signs.alias("signs"))


def profile_table(df: DataFrame, table_name: str, exclude: Iterable[str] = POSITION_COLUMNS) -> DataFrame:
    """Profile one table, whatever its columns are named.

    Rows: (column, 'nulls') for every column, zeros included;
    ('*', 'duplicate_rows') = rows minus distinct rows, nulls comparing equal;
    (column, 'unwanted_rows') for string columns with at least one value
    holding an unwanted character, with those characters sorted by code point
    and concatenated in ``unwanted_chars``.
    """
    names = [(f"c{i}", c) for i, c in enumerate(df.columns) if c not in set(exclude)]
    data = df.toDF(*[f"c{i}" for i in range(len(df.columns))]).select(*[c for c, _ in names])
    strings = {c for c, _ in names if isinstance(data.schema[c].dataType, StringType)}

    # The digest of a whole row stands under no column.
    whole = F.struct(F.lit(None).cast("string").alias("column"), F.array(row_digest(data)).alias("signs"))
    signs = data.select(F.inline(F.array(whole, *[_signs(c, c in strings) for c, _ in names])))
    counts = signs.select("column", F.explode("signs").alias("sign")).groupBy("column", "sign").count()
    character = F.when(F.col("column").isNotNull() & (F.length("sign") > 0), F.col("sign").cast("string"))
    found = counts.groupBy(F.coalesce("column", F.lit("*")).alias("column")).agg(
        F.sum(F.when(F.col("sign").isNull(), F.col("count"))).alias("nulls"),
        F.sum(F.when(F.length("sign") == 0, F.col("count"))).alias("unwanted_rows"),
        F.sum(F.col("count") - 1).alias("duplicate_rows"),
        F.array_join(F.array_sort(F.collect_list(character)), "").alias("unwanted_chars"),
    )
    # One row holds all findings, so that columns without any get their zeros.
    found = found.agg(F.map_from_entries(F.collect_list(F.struct("column", F.struct(*found.columns[1:])))).alias("found"))

    def entry(column: str, name: str, metric: str) -> Column:
        of = F.try_element_at("found", F.lit(column))
        chars = of["unwanted_chars"] if metric == "unwanted_rows" else F.lit(None).cast("string")
        return F.struct(
            F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), F.lit(metric).alias("metric"),
            F.coalesce(of[metric], F.lit(0)).cast("bigint").alias("value"), chars.alias("unwanted_chars"),
        )

    entries = [entry(c, name, "nulls") for c, name in names] + [entry("*", "*", "duplicate_rows")]
    entries += [entry(c, name, "unwanted_rows") for c, name in names if c in strings]
    return found.select(F.inline(F.array(*entries))).where("metric != 'unwanted_rows' or value > 0").select(*PROFILE_COLUMNS)


def profile_tables(tables: Mapping[str, DataFrame], exclude: Iterable[str] = POSITION_COLUMNS) -> DataFrame:
    """Profile every table of a mapping and stack the reports."""
    parts = [profile_table(df, name, exclude) for name, df in tables.items()]
    if not parts:
        raise ValueError("no table to profile")
    return reduce(DataFrame.unionByName, parts)
