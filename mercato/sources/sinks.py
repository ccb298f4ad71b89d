"""Writing and publishing tables: parquet and CSV folders, catalog and JDBC tables.

Every write replaces its target whole (``overwrite``), so rerunning a job
after a stop leaves complete, identical output.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace ``path`` with the table as parquet; Zstandard halves ids of hexadecimal digits."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with a folder of headed CSV part files.

    Quotes are escaped by doubling, values keep their spaces, an empty string
    stays distinguishable from null, and times use ``yyyy-MM-dd HH:mm:ss``,
    followed by the fraction where there is one.
    """
    times = {name: F.col(name).cast("string") for name, kind in df.dtypes if kind.startswith("timestamp")}
    (
        df.withColumns(times)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


log = logging.getLogger(__name__)

PUBLISH_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("status", StringType(), False),
        StructField("row_count", LongType(), True),
    ]
)
DESCRIBE_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("ordinal", LongType(), False),
        StructField("data_type", StringType(), False),
    ]
)


def _qualified(name: str, database: str | None) -> str:
    return f"{database}.{name}" if database else name


def publish_to_catalog(
    df: DataFrame, name: str, database: str | None = None, location: str | None = None
) -> int:
    """Replace catalog table ``name`` with ``df``; returns the rows now in it.

    With ``location`` the table is external, stored at ``location/name``;
    otherwise it is a managed table in the warehouse.
    """
    spark = df.sparkSession
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", f"{location.rstrip('/')}/{name}")
    qualified = _qualified(name, database)
    writer.saveAsTable(qualified)
    return spark.table(qualified).count()


def publish_to_jdbc(df: DataFrame, name: str, url: str, properties: Mapping[str, str] | None = None) -> int:
    """Drop, recreate and fill database table ``name``; returns the rows now in it."""
    props = dict(properties or {})
    df.write.mode("overwrite").jdbc(url, name, properties=props)
    counted = (
        df.sparkSession.read.format("jdbc")
        .option("url", url)
        .options(**props)
        .option("query", f"SELECT COUNT(*) AS row_count FROM {name}")
        .load()
    )
    return int(counted.first()[0])


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: str = "catalog",
    database: str | None = None,
    location: str | None = None,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish each table under its name; a failure is reported and the rest still load.

    ``target`` is ``"catalog"`` (Spark's catalog, optionally in ``database``
    and at an external ``location``) or ``"jdbc"`` (a database at ``url``).
    Returns one row per table: name, 'loaded' or 'failed', and the rows now in
    the published table (null when failed).
    """
    if target == "catalog" and database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def publish(name: str) -> tuple:
        df = tables[name]
        try:
            if target == "catalog":
                count = publish_to_catalog(df, name, database, location)
            elif target == "jdbc":
                if not url:
                    raise ValueError("a JDBC target needs a url")
                count = publish_to_jdbc(df, name, url, properties)
            else:
                raise ValueError(f"unknown target {target!r}")
            return (name, "loaded", count)
        except Exception:
            log.exception("table %s was not published", name)
            return (name, "failed", None)

    # Tables load as concurrent jobs; one failure does not stop the others.
    names = list(tables)
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        rows = list(pool.map(publish, names))
    return spark.createDataFrame(rows, PUBLISH_SCHEMA)


def describe_tables(spark: SparkSession, names: Sequence[str], database: str | None = None) -> DataFrame:
    """Columns of the named catalog tables: position and Spark SQL type name."""
    rows = []
    for name in names:
        for i, col in enumerate(spark.catalog.listColumns(_qualified(name, database))):
            rows.append((name, col.name, i + 1, col.dataType.lower()))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def stage_counts(frames: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Row counts per table and stage: ``{table: {stage: df}}`` -> one row per table.

    Columns are ``table_name`` and ``<stage>_rows`` in the order the stages
    are first given.  All counts run as one job; only the counts leave the
    scans, and over parquet files no column is read.
    """
    parts = []
    stages: list[str] = []
    for table, by_stage in frames.items():
        for stage, df in by_stage.items():
            if stage not in stages:
                stages.append(stage)
            parts.append(df.select(F.lit(table).alias("table_name"), F.lit(stage).alias("stage")))
    if not parts:
        raise ValueError("nothing to count")
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("table_name").agg(
        *[F.count_if(F.col("stage") == s).cast("bigint").alias(f"{s}_rows") for s in stages]
    )
