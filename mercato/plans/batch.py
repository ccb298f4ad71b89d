"""Whole-export batch jobs: clean and reconcile all tables, audit, publish, profile.

``clean_all_tables`` is the main job.  It cleans every raw table once and
stages the cleaned tables as parquet, so that each is computed once even
though the reconciliation reads some of them three times; then it writes
each final table once as parquet and as a headed CSV folder.  Every write
replaces its target, and the output depends only on the input, so a rerun
after a stop leaves complete, identical output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.cleaners import CLEANERS
from mercato.operators.reconcile import cascade, reconcile
from mercato.schema import RAW_NAME, TABLES
from mercato.sources.raw import read_raw_tables
from mercato.sources.sinks import describe_tables, publish_tables, stage_counts, write_csv, write_parquet


def _ordered(tables: Mapping[str, DataFrame]) -> list[str]:
    return [t for t in TABLES if t in tables]


def each_table(names: Iterable[str], work: Callable[[str], None]) -> None:
    """Run independent per-table Spark jobs concurrently; the scheduler shares the cluster."""
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        for done in [pool.submit(work, name) for name in names]:
            done.result()


def clean_all_tables(
    spark: SparkSession, folder: str, output: str, fmt: str = "parquet", csv: bool = True
) -> DataFrame:
    """Read, clean, reconcile and write all raw tables present in ``folder``.

    Writes ``output/cleaned/<table>`` and ``output/final/<table>`` as parquet
    and, with ``csv``, ``output/final_csv/<table>`` as headed CSV.  Returns one
    row per table present: table_name, raw_rows, cleaned_rows, final_rows.
    """
    out = output.rstrip("/")
    raw = read_raw_tables(spark, folder, fmt)
    names = _ordered(raw)
    each_table(names, lambda name: write_parquet(CLEANERS[name](raw[name]), f"{out}/cleaned/{name}"))
    cleaned = {name: spark.read.parquet(f"{out}/cleaned/{name}") for name in names}
    final = reconcile(cleaned)

    def write_final(name: str) -> None:
        write_parquet(final[name], f"{out}/final/{name}")
        if csv:
            write_csv(spark.read.parquet(f"{out}/final/{name}"), f"{out}/final_csv/{name}")

    each_table(names, write_final)
    # Written last: tables of earlier runs that this one lacks don't count.
    write_parquet(spark.createDataFrame([(name,) for name in names], "table_name string"), f"{out}/tables")
    counts = stage_counts(
        {
            name: {
                "raw": raw[name],
                "cleaned": cleaned[name],
                "final": spark.read.parquet(f"{out}/final/{name}"),
            }
            for name in names
        }
    )
    return counts.select("table_name", "raw_rows", "cleaned_rows", "final_rows")


def read_final_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """The final tables that the last run of ``clean_all_tables`` wrote under ``output``."""
    out = output.rstrip("/")
    written = {row.table_name for row in spark.read.parquet(f"{out}/tables").collect()}
    return {name: spark.read.parquet(f"{out}/final/{name}") for name in TABLES if name in written}


def cascading_reconcile(
    spark: SparkSession, cleaned: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Referentially consistent tables: trim all pairs until a round removes nothing.

    Writes the consistent tables to ``output/<table>`` and returns one row
    per table with its kept rows.
    """
    out = output.rstrip("/")
    consistent, _ = cascade(spark, cleaned)
    names = _ordered(consistent)
    each_table(names, lambda name: write_parquet(consistent[name], f"{out}/{name}"))
    counts = stage_counts({name: {"kept": spark.read.parquet(f"{out}/{name}")} for name in names})
    return counts.select("table_name", F.col("kept_rows").alias("rows"))


def publish_final_tables(
    spark: SparkSession,
    final: Mapping[str, DataFrame],
    target: str = "catalog",
    database: str | None = None,
    location: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the final tables under their table names, one status row per table."""
    ordered = {name: final[name] for name in _ordered(final)}
    return publish_tables(spark, ordered, target, database, location, url, properties)


def describe_final_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Columns and types of the published tables that exist in the catalog."""
    names = [n for n in TABLES if spark.catalog.tableExists(f"{database}.{n}" if database else n)]
    return describe_tables(spark, names, database)


def raw_table_names(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Re-key tables from published names to the raw export names."""
    return {RAW_NAME[name]: tables[name] for name in _ordered(tables)}
