"""Helpers that several text operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\v\f\r"
# An odd multiplier of a polynomial hash modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for null or blank texts."""
    trimmed = F.btrim(text, F.lit(GAP_CHARS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, WORD_GAP)).otherwise(F.array().cast("array<string>"))


def labelled_sample(labels: DataFrame, label: str, bound: int) -> DataFrame:
    """About ``bound`` labelled rows (doc_id, label) at most, chosen by a hash of doc_id.

    One label per doc_id (the largest, where they differ), without nulls.  The
    result holds a fixed number of small rows at any size of ``labels``, so it
    may be broadcast.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    share = min(1.0, bound / max(1, rows.count()))
    kept = rows.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    return kept.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """64-bit hashes of any substrings of a byte string, from prefix sums."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(n + 1, 2 * len(self.up), 1 << 16)
            self.up, self.down = (
                np.concatenate((np.ones(1, np.uint64), np.full(size - 1, base, np.uint64).cumprod(dtype=np.uint64)))
                for base in (BASE, BASE_INVERSE)
            )

    def prefix(self, data: bytes) -> np.ndarray:
        """Sums over the first 0, 1, ... bytes; pass them to ``of``."""
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        return sums

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the substrings [start, end); equal substrings have equal hashes."""
        return mix((sums[end] - sums[start]) * self.down[start])


def shingle_hashes(text: str | None, size: int, rolling: RollingHash) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``size`` words.

    A-Z count as a-z.  A text with fewer words has its whole sequence as one
    shingle; a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    runs = max(1, len(words) - size + 1)
    sums = rolling.prefix(b" ".join(words))
    return np.unique(rolling.of(sums, starts[:runs], ends[-runs:]))
