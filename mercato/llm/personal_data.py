"""Finding and masking personal data with built-in Spark functions only.

Regular expressions propose spans; checksums (Luhn for payment cards, mod 97
for bank accounts) and range checks confirm or refute them; words just before a
span raise its score.  Spans that reach ``MIN_SCORE`` are returned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.translate(digits, "0123456789", "0246813579")
    size = F.length(digits)
    total = F.aggregate(
        F.sequence(F.lit(1), size),
        F.lit(0),
        lambda acc, i: acc + F.substring(F.when((size - i) % 2 == 1, doubled).otherwise(digits), i, F.lit(1)).cast("int"),
    )
    return total % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number without spaces (IBAN) leaves 1 modulo 97."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(acc: Column, char: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), char) - 1
        return (acc * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.array_remove(F.split(moved, ""), ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` must match at most as far left as plain scanning would; starts
    inside a run of matching characters are skipped (or follow the previous
    match, ``\\G``), so that scanning stays linear.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    must_hold: str = ""


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
        0.9,
        "mail|contact",
        "@",
    ),
    Kind(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
        lambda found: found.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"),
        0.6,
        r"\bip\b|address|host|server",
        ".",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda found: F.length(_digits(found)).between(16, 19) & passes_luhn(_digits(found)),
        0.7,
        "card|visa|credit|debit|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: F.length(_digits(found)).between(8, 15),
        0.6,
        "phone|tel|call|mobile|fax",
        "+",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
        lambda found: passes_mod97(F.replace(found, F.lit(" "), F.lit(""))),
        0.7,
        "iban|account|bank",
    ),
    # A long hexadecimal string is personal only where the words before it call it a secret.
    Kind("secret", r"(?<![A-Za-z0-9])[0-9a-f]{24,64}(?![A-Za-z0-9])", lambda found: F.lit(True), 0.3, "token|secret|password|api.?key"),
)


def _locate(kind: Kind, found: Column, gaps: Column) -> Column:
    """Spans of the matches ``found``, from the texts between them."""
    span = "struct<start:int,end:int,text:string,context:string>"

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("text"), F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("context"))
        return F.when(pair["found"].isNull(), acc).otherwise(F.struct(end.alias("at"), F.concat(acc["spans"], F.array(one)).alias("spans")))

    pairs = F.arrays_zip(found.alias("found"), gaps.alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    confirmed = F.filter(F.aggregate(pairs, start, add)["spans"], lambda s: kind.confirmed(s["text"]))
    scored = F.transform(
        confirmed,
        lambda s: F.struct(
            F.lit(kind.name).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["text"].alias("text"),
            (F.lit(kind.score) + F.when(s["context"].rlike(f"(?i){kind.context}"), CONTEXT_SCORE).otherwise(0.0)).alias("score"),
        ),
    )
    return F.filter(scored, lambda s: s["score"] >= MIN_SCORE)


def find_personal_data(df: DataFrame, text: str = "text", out: str = "personal_data") -> DataFrame:
    """Add column ``out``: all spans by kind in the order of ``KINDS``, then start.

    A span has kind, start and end (code points, end exclusive), text and
    score.  Spans of one kind never overlap; spans of different kinds may.
    Null and empty texts have none.  A column already named ``out`` is replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    names = {k.name: (f"__{k.name}_found", f"__{k.name}_gaps") for k in KINDS}
    searched = df.withColumns(
        {
            names[k.name][0]: F.when(value.contains(k.must_hold), F.regexp_extract_all(value, F.lit(k.pattern), F.lit(0)))
            for k in KINDS
        }
    )
    cut = searched.withColumns(
        {names[k.name][1]: F.when(F.size(names[k.name][0]) > 0, F.split(value, k.pattern, -1)) for k in KINDS}
    )
    located = [
        F.when(F.col(names[k.name][1]).isNotNull(), _locate(k, F.col(names[k.name][0]), F.col(names[k.name][1]))) for k in KINDS
    ]
    found = F.flatten(F.array_compact(F.array(*located)))
    return cut.withColumn(out, found).drop(*(c for pair in names.values() for c in pair))


def mask_personal_data(df: DataFrame, text: str = "text", spans: str = "personal_data") -> DataFrame:
    """Replace every span in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Of overlapping spans the first names the kind, and all their characters go.
    """

    def add(acc: Column, span: Column) -> Column:
        fresh = F.concat(F.substring(F.col(text), acc["at"] + 1, span["start"] - acc["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        parts = F.when(span["start"] >= acc["at"], F.concat(acc["parts"], F.array(fresh))).otherwise(acc["parts"])
        return F.struct(F.greatest(acc["at"], span["end"]).alias("at"), parts.alias("parts"))

    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    masked = F.aggregate(
        in_order,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        add,
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(F.col(text), acc["at"] + 1, F.length(text))),
    )
    return df.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(F.col(text)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
