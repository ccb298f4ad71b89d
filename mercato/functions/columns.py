"""Column expressions shared by the cleaners, the profiler and the queries.

Everything here is a plain ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Whitespace as Python's str.isspace() sees it: tab to carriage return,
# the four information separators, space, NEL, no-break space, ogham space,
# en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# A character is unwanted unless it lies in U+0022..U+005F (double quote to
# underscore: digits, upper-case letters and most punctuation), is a lower-case
# ASCII letter, or is whitespace.  So !, `, {, |, }, ~ and every accented
# letter or emoji are unwanted.
UNWANTED_CHAR = r"[^\x{22}-\x{5F}a-z" + WHITESPACE_CLASS + r"]"

# Leading or trailing whitespace, for strip().
EDGE_WHITESPACE = r"^[" + WHITESPACE_CLASS + r"]+|[" + WHITESPACE_CLASS + r"]+\z"

# ISO local date-time accepted by the timestamp parser: a date, optionally
# followed by a space or T and a time with a fraction of any length (kept to microseconds).
ISO_LOCAL_DATETIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"

ZIP_WIDTH = 5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scrub(c: str | Column) -> Column:
    """Delete every unwanted character; null stays null."""
    return F.regexp_replace(_col(c), UNWANTED_CHAR, "")


def has_unwanted(c: str | Column) -> Column:
    """True when the value holds at least one unwanted character (null for null)."""
    return _col(c).rlike(UNWANTED_CHAR)


def unwanted_chars(c: str | Column) -> Column:
    """Distinct unwanted characters of one value, as an array."""
    return F.array_distinct(F.regexp_extract_all(_col(c), F.lit("(" + UNWANTED_CHAR + ")"), 1))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing whitespace in the wide Unicode sense.

    Spark's ``trim`` removes only spaces, so tabs, newlines and no-break
    spaces would survive it.
    """
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def zip_is_valid(c: str | Column) -> Column:
    """A zip prefix is kept when it is present and at most five characters."""
    c = _col(c)
    return c.isNotNull() & (F.length(c) <= ZIP_WIDTH)


def pad_zip(c: str | Column) -> Column:
    """Left-pad a zip prefix with zeros to five characters (4502 -> 04502).

    Apply only after ``zip_is_valid``: ``lpad`` would cut a longer value.
    """
    return F.lpad(_col(c), ZIP_WIDTH, "0")


def normalize_state(c: str | Column) -> Column:
    """First two characters, upper-cased; no trimming and no lookup."""
    return F.upper(F.substring(_col(c), 1, 2))


def parse_timestamp(c: str | Column) -> Column:
    """Parse ISO local date-time text to ``timestamp_ntz``; anything else is null.

    The shape is checked first so that the result never depends on the
    leniency of the cast (it also accepts bare years or surrounding spaces);
    ``try_cast`` then rejects impossible dates such as 2022-02-30.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_LOCAL_DATETIME), c.try_cast("timestamp_ntz"))


def day_diff(end: str | Column, start: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``, as bigint."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def delivery_delay(
    delivered: str | Column = "order_delivered_customer_date",
    estimated: str | Column = "order_estimated_delivery_date",
) -> Column:
    """Days from the estimated to the actual delivery date; positive when late."""
    return day_diff(delivered, estimated)


def purchase_month(c: str | Column = "order_purchase_timestamp") -> Column:
    """The 'yyyy-MM' month of a timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum returned as double."""
    return F.sum(_col(c)).cast("double")


def money_mean(c: str | Column) -> Column:
    """Exact decimal sum divided by the count of non-null values, as double.

    ``avg`` of a decimal rounds to six places; dividing the exact sum keeps
    the full double precision.
    """
    c = _col(c)
    return F.sum(c).cast("double") / F.count(c)


def pack_id(c: str) -> Column:
    """An id as bytes, different for different ids; one of hexadecimal digits takes half its length."""
    digits = F.unhex(c)
    return F.when(F.lower(F.hex(digits)) == F.col(c), F.concat(F.lit(b"\x01"), digits)).otherwise(
        F.concat(F.lit(b"\x00"), F.col(c).cast("binary"))
    )


def unpack_id(c: str) -> Column:
    """The id that ``pack_id`` made into bytes."""
    rest = F.substr(F.col(c), F.lit(2))
    return F.when(F.substr(F.col(c), F.lit(1), F.lit(1)) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def pack_ids(df: DataFrame) -> DataFrame:
    """The table with its ids packed: most of what joins and groups move between machines is ids."""
    return df.withColumns({f.name: pack_id(f.name) for f in df.schema.fields if f.name.endswith("_id") and isinstance(f.dataType, StringType)})


def unpack_ids(df: DataFrame) -> DataFrame:
    """The table with the ids that ``pack_ids`` packed as text again."""
    return df.withColumns({f.name: unpack_id(f.name) for f in df.schema.fields if f.name.endswith("_id") and isinstance(f.dataType, BinaryType)})
