"""Reading the raw marketplace exports.

Tables are read by name from a folder, one file (or folder of part files)
per table.  Columns are bound by name, never by position: each declared
column is cast to its declared type, a missing declared column becomes null,
and any extra column passes through after the declared ones.  A table whose
file is absent is skipped, so a caller can work on a partial export.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType
from pyspark.errors import AnalysisException

from mercato.schema import PUBLISHED_NAME, RAW_SCHEMAS
from mercato.sources.csv_records import csv_records

# Text that the CSV exports use for a missing value (the common defaults of
# CSV tooling): the empty field and the usual NA / null / NaN spellings.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _cast_by_name(c: Column, source: DataType, target: DataType) -> Column:
    if source == target:
        return c
    if isinstance(source, StringType):
        if isinstance(target, LongType):
            # '40.0' is a valid integer in an export; a fractional value is not.
            as_decimal = c.try_cast("decimal(38,6)")
            return F.when(as_decimal == F.floor(as_decimal), as_decimal.cast("bigint"))
        return c.try_cast(target)
    return c.cast(target)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name, keeping extra columns last."""
    present = {f.name: f.dataType for f in df.schema.fields}
    declared = []
    for field in schema.fields:
        if field.name in present:
            c = _cast_by_name(F.col(field.name), present[field.name], field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        declared.append(c.alias(field.name))
    extra = [F.col(n) for n in df.columns if n not in schema.fieldNames()]
    return df.select(*declared, *extra)


def _is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


POSITION = "src_line"


def read_csv(spark: SparkSession, path: str, multiline: bool = True, position: str | None = None) -> DataFrame:
    """Read headed CSV files as text columns, mapping the null tokens to null.

    Doubled quotes escape a quote and quoted fields may hold commas and line
    breaks; a byte-order mark before the header is dropped by the reader.

    ``position`` adds a column that sorts records as the files hold them: by
    file name, then by their place in the file.  It holds however Spark deals
    the files over tasks, and needs no line numbers in them.  Several tasks
    share a large file, whether or not its fields hold line breaks,
    unless its lines end in a carriage return alone.
    """
    reader = spark.read.option("header", True).option("multiLine", multiline).option("escape", '"').option("inferSchema", False)
    df = reader.option("mode", "PERMISSIVE").csv(path)
    names = df.columns
    records = csv_records(spark, path) if multiline and names else None
    if records is not None:
        fields = ", ".join(f"c{i} string" for i in range(len(names)))
        # A generator, so that later filters don't parse the record again for each of their columns.
        df = records.select(F.inline(F.array(F.from_csv("record", fields, {"escape": '"'}))), "place")
        place = F.col("place")
    else:
        df = df.toDF(*[f"c{i}" for i in range(len(names))])
        place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("record"))
    columns = [F.when(~F.col(f"c{i}").isin(*CSV_NULL_TOKENS), F.col(f"c{i}")).alias(name) for i, name in enumerate(names)]
    return df.select(*columns, *([place.alias(position)] if position else []))


def _path_parts(path: str) -> list[str]:
    return re.sub("^[a-z0-9]+:/*", "", path).strip("/").split("/")


def csv_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and path of every file in ``folder`` whose name ends in .csv; subfolders are left aside."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True).load(folder)
    paths = [row.path for row in listed.select("path").collect()]  # names only, no contents
    depth = len(_path_parts(folder)) + 1
    inside = [p for p in paths if len(_path_parts(p)) == depth]
    return {p.rsplit("/", 1)[1]: p for p in sorted(inside)}


def read_raw_table(
    spark: SparkSession, folder: str, raw_name: str, fmt: str = "parquet", multiline: bool = True
) -> DataFrame | None:
    """Read one raw table with its declared schema, or None if it is absent.

    A CSV file whose quoted fields hold no line breaks may be read with
    ``multiline=False``, which lets several tasks share it.
    """
    path = f"{folder.rstrip('/')}/{raw_name}.{fmt}"
    try:
        if fmt == "parquet":
            df = spark.read.parquet(path)
        elif fmt == "csv":
            df = read_csv(spark, path, multiline=multiline, position="__position")
        else:
            raise ValueError(f"unsupported format {fmt!r}")
    except AnalysisException as err:
        if _is_missing_path(err):
            return None
        raise
    schema = RAW_SCHEMAS[raw_name]
    if fmt == "csv":
        # Exports without line numbers get the order of their records instead.
        ordered = POSITION in schema.fieldNames() and POSITION not in df.columns
        df = conform(df, schema)
        return (df.withColumn(POSITION, F.col("__position")) if ordered else df).drop("__position")
    return conform(df, schema)


def read_raw_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All raw tables present in ``folder``, keyed by published name."""
    tables = {}
    for raw_name, name in PUBLISHED_NAME.items():
        df = read_raw_table(spark, folder, raw_name, fmt)
        if df is not None:
            tables[name] = df
    return tables


def read_raw_stream(spark: SparkSession, folder: str, raw_name: str, **options: str) -> DataFrame:
    """A raw table read as a stream of the parquet files landing in ``folder``.

    The first export, such as ``orders.parquet``, and its later numbered parts,
    such as ``orders-0001.parquet``, form the stream; each is read once.  Other
    files, such as ``orders_backup.parquet``, are not part of it.  The declared
    schema is required for streams; ``options`` such as
    ``maxFilesPerTrigger`` pass through to the file source.
    """
    root = folder.rstrip("/")
    reader = spark.readStream.schema(RAW_SCHEMAS[raw_name]).option("basePath", root)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(f"{root}/{raw_name}{{,-[0-9]*}}.parquet")
