"""Streams end with the batch result whatever the batch split, across a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import same_rows, sample
from mercato import jobs
from mercato.streaming import jobs as streams


def _land(spark, folder, raw_name, landing, parts):
    """Write a raw table into ``landing`` as several files, one slice per file.

    Slices follow a hash of the row, so each file mixes early and late rows.
    """
    df = spark.read.parquet(f"{folder}/{raw_name}.parquet").withColumn(
        "_slice", F.abs(F.xxhash64(*[F.col(c) for c in spark.read.parquet(f"{folder}/{raw_name}.parquet").columns])) % parts
    )
    paths = []
    for i in range(parts):
        path = f"{landing}/{raw_name}-{i:04d}.parquet"
        df.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run_in_two_stops(spark, start, folder, raw_name, parts=6):
    base = tempfile.mkdtemp(prefix="stream-test-")
    staged, landing = f"{base}/staged", f"{base}/landing"
    _land(spark, folder, raw_name, staged, parts)
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    # First half of the files arrives, the stream runs and stops.
    for i in range(parts // 2):
        spark.read.parquet(f"{staged}/{raw_name}-{i:04d}.parquet").write.parquet(f"{landing}/{raw_name}-{i:04d}.parquet")
    streams.run_to_end(start(spark, landing, sink, checkpoint, max_files_per_trigger=1))
    # The rest arrives later; the stream restarts from its checkpoint.
    for i in range(parts // 2, parts):
        spark.read.parquet(f"{staged}/{raw_name}-{i:04d}.parquet").write.parquet(f"{landing}/{raw_name}-{i:04d}.parquet")
    streams.run_to_end(start(spark, landing, sink, checkpoint, max_files_per_trigger=2))
    # A rerun with nothing new changes nothing.
    streams.run_to_end(start(spark, landing, sink, checkpoint))
    return sink


def test_order_cleaning_stream_equals_batch(spark):
    folder = sample("odd")
    sink = _run_in_two_stops(spark, streams.start_order_cleaning, folder, "order_headers")
    got = streams.cleaned_orders_table(spark, sink)
    want = jobs.cleaned_orders(spark, folder)
    assert got.columns == want.columns
    assert got.schema == want.schema
    assert same_rows(got.collect(), want.collect())


def test_review_dedupe_stream_keeps_lowest_line_even_when_it_arrives_late(spark):
    folder = sample("odd")
    sink = _run_in_two_stops(spark, streams.start_review_dedupe, folder, "reviews")
    got = streams.deduplicated_reviews_table(spark, sink)
    want = jobs.cleaned_reviews(spark, folder)
    assert got.columns == want.columns
    assert same_rows(got.collect(), want.collect())


def test_orders_per_month_stream_counts_late_rows_once(spark):
    folder = sample("odd")
    sink = _run_in_two_stops(spark, streams.start_orders_per_month, folder, "order_headers")
    got = streams.orders_per_month_table(spark, sink).collect()
    want = (
        jobs.cleaned_orders(spark, folder)
        .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"))
        .count()
        .collect()
    )
    assert same_rows(got, want)
