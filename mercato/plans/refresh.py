"""Saved final tables that further deliveries bring up to date.

The saved tables always equal what one pass over all deliveries together would
give.  A delivery costs the cleaning of its own rows, a look at the keys of the
saved tables, and the rows that it changes:

* Most cleaned rows never change.  They are saved where their key has a partner,
  and wait beside the saved table where it has none yet; a later delivery may
  bring the partner (a product sold for the first time), never take it away.
* Three tables keep the first record per key, and a later delivery may hold an
  earlier record.  Their first records are kept with their file position and
  written anew when a delivery holds the table.
* A table stays as it is where a delivery holds neither it nor its partner table.

Every delivery writes to a folder of its own; one last small write makes its
folders part of the saved tables.  A run that stops before that leaves the saved
tables as they were, and a delivery that is taken in again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.cleaners import CLEANERS, FIRST_RECORDS
from mercato.operators.reconcile import REPEATING, deciding_pairs, distinct_keys, semi_join
from mercato.operators.rules import keep_first
from mercato.plans.batch import each_table
from mercato.schema import TABLES
from mercato.session import scratch_folder
from mercato.sources.sinks import write_parquet

STATE = "version long, delivery string, table_name string, kind string, folder string, whole boolean"
FINAL, WAITING, FIRST = "final", "waiting", "first"


class SavedTables:
    """The tables saved under ``root``, as of the last delivery that was taken in whole."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        try:
            rows = spark.read.schema(STATE).parquet(f"{self.root}/state").collect()  # a few small rows a delivery
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            rows = []
        self.version = max((r.version for r in rows), default=0)
        self.deliveries = {r.delivery for r in rows}
        self.folders: dict[tuple[str, str], list[str]] = {}
        for row in sorted(rows, key=lambda r: r.version):
            earlier = [] if row.whole else self.folders.get((row.table_name, row.kind), [])
            self.folders[row.table_name, row.kind] = [*earlier, row.folder]

    def names(self) -> list[str]:
        return [name for name in TABLES if (name, FINAL) in self.folders]

    def read(self, table: str, *kinds: str) -> DataFrame | None:
        folders = [folder for kind in kinds for folder in self.folders.get((table, kind), ())]
        return self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in folders]) if folders else None

    def final(self) -> dict[str, DataFrame]:
        """The saved final tables by name."""
        return {name: self.read(name, FINAL) for name in self.names()}


def _both(*tables: DataFrame | None) -> DataFrame | None:
    present = [t for t in tables if t is not None]
    return reduce(DataFrame.unionByName, present) if present else None


def take_delivery(spark: SparkSession, raw: Mapping[str, DataFrame], delivery: str, root: str) -> dict[str, DataFrame]:
    """Bring the tables saved under ``root`` up to date with a delivery of raw tables; returns the final tables.

    ``delivery`` names it; a name that was taken in before counts once.  ``raw``
    may lack tables.  Repeated rows within a delivery stay, as in a single pass.
    """
    saved = SavedTables(spark, root)
    if delivery in saved.deliveries:
        return saved.final()
    # A stopped run of the same delivery may have left a folder, so each run has its own.
    folder, stage = f"{saved.version + 1}-{uuid.uuid4().hex[:12]}", scratch_folder(spark, "delivery")
    state: list[tuple] = []

    def write(df: DataFrame, name: str, kind: str, whole: bool = True) -> DataFrame:
        path = f"{folder}/{name}/{kind}"
        write_parquet(df, f"{saved.root}/{path}")
        state.append((saved.version + 1, delivery, name, kind, path, whole))
        return spark.read.parquet(f"{saved.root}/{path}")

    new: dict[str, DataFrame] = {}

    def clean(name: str) -> None:
        if name in FIRST_RECORDS:
            rule = FIRST_RECORDS[name]
            first = _both(saved.read(name, FIRST), rule.pick(raw[name])).transform(keep_first(rule.keys))
            new[name] = rule.finish(write(first, name, FIRST))
            return
        rows, known = CLEANERS[name](raw[name]), saved.read(name, FINAL, WAITING)
        if name == "geolocation" and known is not None:
            rows = rows.subtract(known)  # equal readings count once, whenever they come
        write_parquet(rows, f"{stage}/{name}")
        new[name] = spark.read.parquet(f"{stage}/{name}")

    each_table(raw, clean)
    present = [name for name in TABLES if name in raw or name in saved.names()]
    before, decided = deciding_pairs(saved.names()), deciding_pairs(present)

    def cleaned(name: str) -> DataFrame:
        """All cleaned rows of a table, with those of this delivery."""
        if name in FIRST_RECORDS:
            return new[name] if name in new else FIRST_RECORDS[name].finish(saved.read(name, FIRST))
        return _both(saved.read(name, FINAL, WAITING), new.get(name))

    def unmatched(name: str, key: str) -> DataFrame:
        """Saved rows that have had no partner so far."""
        if name not in FIRST_RECORDS:
            return saved.read(name, WAITING)
        matched = saved.read(name, FINAL).select(F.col(key).alias("_matched"))
        rows = cleaned(name)
        return rows.join(matched, rows[key] == matched["_matched"], "left_anti")

    def place(name: str) -> None:
        key, other, other_key = decided.get(name, (None, None, None))
        same_pair = before.get(name) == decided.get(name)
        if same_pair and name not in raw and other not in raw:
            return  # neither its rows nor their partners are other than before
        # Saved rows stay saved, unless an earlier record has come or the table has got its partner table only now.
        whole = not same_pair or (name in FIRST_RECORDS and name in raw)
        if whole:
            undecided = cleaned(name)
        else:  # only a new partner can end the wait of a saved row
            undecided = _both(unmatched(name, key) if other in raw else None, new.get(name))
        if name not in decided:
            write(undecided, name, FINAL, whole)
            return
        # Without new rows of its own, all that is undecided has been compared with the saved partners before.
        partners = cleaned(other) if whole or name in raw else new[other]
        write(semi_join(undecided, key, partners, other_key, other == REPEATING), name, FINAL, whole)
        if name not in FIRST_RECORDS:
            keys = distinct_keys(partners, other_key)
            write(undecided.join(keys, undecided[key] == keys[keys.columns[0]], "left_anti"), name, WAITING, whole or other in raw)

    each_table(present, place)
    spark.createDataFrame(state, STATE).coalesce(1).write.mode("append").parquet(f"{saved.root}/state")
    return SavedTables(spark, root).final()
