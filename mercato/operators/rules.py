"""Table-level cleaning rules.

Each rule takes a DataFrame and returns one, so cleaners are chains of
``df.transform(rule)``.  All rules are narrow (filters and projections)
except ``drop_repeated_rows`` and ``keep_first``, which shuffle on their keys
after a map-side reduction (a partial aggregate, or a partial per-key limit),
so a key repeated in a third of all rows is reduced before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from mercato.functions.columns import normalize_state, pad_zip, parse_timestamp, scrub, strip, zip_is_valid

Rule = Callable[[DataFrame], DataFrame]


def scrub_strings(df: DataFrame) -> DataFrame:
    """Delete unwanted characters from every string column, ids and raw dates included."""
    return df.select(
        *[
            scrub(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def normalize_zip(column: str) -> Rule:
    """Drop rows whose zip is null or longer than five characters, then zero-pad it."""

    def rule(df: DataFrame) -> DataFrame:
        return df.where(zip_is_valid(column)).withColumn(column, pad_zip(column))

    return rule


def normalize_states(column: str) -> Rule:
    """Reduce a state to its first two characters, upper-cased."""
    return lambda df: df.withColumn(column, normalize_state(column))


def strip_whitespace(*columns: str) -> Rule:
    """Strip leading and trailing whitespace; inner whitespace stays."""
    return lambda df: df.withColumns({c: strip(c) for c in columns})


def keep_in_range(column: str, low: float, high: float) -> Rule:
    """Keep rows whose value lies in [low, high]; null and NaN fail."""

    def rule(df: DataFrame) -> DataFrame:
        cond = F.col(column).between(low, high)
        if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
            cond = cond & ~F.isnan(column)
        return df.where(cond)

    return rule


def keep_positive(*columns: str, allow_zero: bool = False) -> Rule:
    """Keep rows whose values are all above zero (or at least zero); null and NaN fail."""

    def rule(df: DataFrame) -> DataFrame:
        cond = F.lit(True)
        for c in columns:
            cond = cond & ((F.col(c) >= 0) if allow_zero else (F.col(c) > 0))
            if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
                cond = cond & ~F.isnan(c)
        return df.where(cond)

    return rule


def parse_timestamps(*columns: str) -> Rule:
    """Parse text columns to timestamps; unparseable values become null."""
    return lambda df: df.withColumns({c: parse_timestamp(c) for c in columns})


def compute_once(df: DataFrame) -> DataFrame:
    """Compute the current columns once per row before later filters read them.

    Catalyst pushes a filter below the projection that defines its columns by
    substituting their expressions, so a filter over parsed times would run
    the scrub and parse regular expressions again for every reference.  A
    one-row ``inline`` is a generator, which filters cannot pass, so each
    expression runs once per row; it stays inside whole-stage code generation.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def keep_chronological(*columns: str) -> Rule:
    """Keep rows whose listed times never decrease; ties pass, a null fails."""

    def rule(df: DataFrame) -> DataFrame:
        cond = F.lit(True)
        for earlier, later in zip(columns, columns[1:]):
            cond = cond & (F.col(earlier) <= F.col(later))
        return df.where(cond)

    return rule


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null (or NaN) in any column."""
    return df.na.drop(how="any")


def drop_repeated_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column."""
    return df.distinct()


def keep_first(keys: Iterable[str], order_by: str = "src_line") -> Rule:
    """Keep, per key, the row with the lowest ``order_by`` value (file order).

    ``row_number() == 1`` is planned with a partial per-key limit before the
    shuffle, so copies of one hot key are cut down in every map task.
    """
    keys = list(keys)

    def rule(df: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc_nulls_last())
        return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")

    return rule


def rename_columns(mapping: Mapping[str, str]) -> Rule:
    """Rename the columns that are present; absent ones are ignored."""
    return lambda df: df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop_columns(*columns: str) -> Rule:
    """Drop the named columns; absent ones are ignored."""
    return lambda df: df.drop(*columns)
