"""The marketplace as lazy DataFrames: raw, cleaned and final tables.

``Marketplace`` reads a folder of raw exports and exposes, per published
table name, the cleaned table and the final (reconciled) table.  A table is
read, cleaned or reconciled only when a query asks for it, and nothing runs
until an action; every query composes these plans, so Catalyst prunes the
columns and rows it does not need all the way down to the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from mercato.operators.cleaners import CLEANERS
from mercato.operators.reconcile import REPEATING, semi_join
from mercato.schema import KEY_PAIRS, RAW_NAME, TABLES
from mercato.sources.raw import read_raw_table


class _LazyTables(Mapping):
    """A read-only mapping that builds each table on first access."""

    def __init__(self, build: Callable[[str], DataFrame | None]):
        self._build = build
        self._built: dict[str, DataFrame | None] = {}

    def _get(self, name: str) -> DataFrame | None:
        if name not in TABLES:
            return None
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __getitem__(self, name: str) -> DataFrame:
        df = self._get(name)
        if df is None:
            raise KeyError(name)
        return df

    def __contains__(self, name: object) -> bool:
        return isinstance(name, str) and self._get(name) is not None

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if self._get(name) is not None)

    def __len__(self) -> int:
        return sum(1 for _ in self)


class Marketplace:
    """Raw, cleaned and final tables of one export folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.raw: Mapping[str, DataFrame] = _LazyTables(self._read)
        self.cleaned: Mapping[str, DataFrame] = _LazyTables(self._clean)
        self.final: Mapping[str, DataFrame] = _LazyTables(self._reconcile)

    def _read(self, name: str) -> DataFrame | None:
        return read_raw_table(self.spark, self.folder, RAW_NAME[name], self.fmt)

    def _clean(self, name: str) -> DataFrame | None:
        raw = self.raw.get(name)
        return None if raw is None else CLEANERS[name](raw)

    def _reconcile(self, name: str) -> DataFrame | None:
        """Semi-join by the last key pair that names the table and whose partner is present."""
        cleaned = self.cleaned.get(name)
        if cleaned is None:
            return None
        for pair in reversed(KEY_PAIRS):
            if pair.left == name:
                key, other, other_key = pair.left_key, pair.right, pair.right_key
            elif pair.right == name:
                key, other, other_key = pair.right_key, pair.left, pair.left_key
            else:
                continue
            if other in self.cleaned:
                return semi_join(cleaned, key, self.cleaned[other], other_key, other == REPEATING)
        return cleaned

    def require(self, *names: str) -> None:
        missing = [n for n in names if n not in self.raw]
        if missing:
            raise ValueError(f"tables missing from {self.folder}: {', '.join(missing)}")
