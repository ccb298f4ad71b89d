"""Cleaning and counting raw exports as they arrive, with Structured Streaming.

All three streams read raw parquet files with the declared schema and reuse
the batch cleaners, so a stream's final result equals the batch job's
whatever the split into micro-batches, late rows included.

* ``start_order_cleaning`` is row by row: cleaned orders are appended to a
  parquet sink whose commit log makes every batch land exactly once, also
  across a stop and restart from the checkpoint.
* ``start_review_dedupe`` keeps, per review id, the lowest-``src_line`` valid
  row in the state store.  Each micro-batch writes the rows whose best
  version changed; the current table is the best version per review id.
* ``start_orders_per_month`` keeps a running count per purchase month in the
  state store and writes the changed counts of every micro-batch.

Neither stateful stream uses a watermark: a review's earlier row or a late
order may arrive at any time, so no state may be dropped.  The state grows
with distinct review ids and with months; on a cluster run it on the RocksDB
state store provider.  Per-batch output goes to ``<sink>/batch_id=<n>`` and is
replaced whole when a batch is replayed after a failure, so replays never
duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.columns import purchase_month
from mercato.operators.cleaners import clean_orders, valid_review_rows
from mercato.sources.raw import read_raw_stream

REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp")


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _source_options(max_files_per_trigger: int | None) -> dict[str, str]:
    return {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}


def _batch_writer(sink: str):
    root = sink.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def start_order_cleaning(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean raw orders from ``source``/order_headers.parquet into a parquet table at ``sink``."""
    raw = read_raw_stream(spark, source, "order_headers", **_source_options(max_files_per_trigger))
    writer = (
        clean_orders(raw)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    return _start(writer, available_now)


def cleaned_orders_table(spark: SparkSession, sink: str) -> DataFrame:
    """The orders cleaned so far by ``start_order_cleaning``."""
    return spark.read.parquet(sink)


def start_review_dedupe(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the first valid row per review id over a stream of raw reviews."""
    raw = read_raw_stream(spark, source, "reviews", **_source_options(max_files_per_trigger))
    best = (
        valid_review_rows(raw)
        .groupBy("review_id")
        .agg(F.min(F.struct("src_line", *REVIEW_COLUMNS[1:])).alias("best"))
        .select("review_id", "best.*")
    )
    writer = (
        best.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
    )
    return _start(writer, available_now)


def deduplicated_reviews_table(spark: SparkSession, sink: str) -> DataFrame:
    """The current review table: per review id, its best version written so far."""
    versions = spark.read.parquet(sink)
    return (
        versions.groupBy("review_id")
        .agg(F.min(F.struct("src_line", *REVIEW_COLUMNS[1:])).alias("best"))
        .select("review_id", *[F.col(f"best.{c}").alias(c) for c in REVIEW_COLUMNS[1:]])
    )


def start_orders_per_month(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running count of cleaned orders per purchase month over a stream of raw orders."""
    raw = read_raw_stream(spark, source, "order_headers", **_source_options(max_files_per_trigger))
    counts = (
        clean_orders(raw)
        .select(purchase_month().alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
    )
    return _start(writer, available_now)


def orders_per_month_table(spark: SparkSession, sink: str) -> DataFrame:
    """The latest running count per month written by ``start_orders_per_month``."""
    updates = spark.read.parquet(sink)
    return updates.groupBy("month").agg(F.max_by("order_count", "batch_id").alias("order_count"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now stream has processed all input, then raise its error if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
