"""A training corpus from raw documents: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import byte_pairs, decontamination, jobs, near_duplicates, personal_data, quality_classifier
from mercato.llm.common import read_table
from mercato.session import scratch_folder


# Documents count as near duplicates from this similarity on.
DUPLICATE_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality_classifier.score_quality(docs, jobs.quality_model(spark, sf_dir), out="__score")
    return scored.where(F.col("__score") >= jobs.MIN_LABEL_SCORE).drop("__score")


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    dropped = near_duplicates.group_near_duplicates(docs, percent=DUPLICATE_PERCENT).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"), out="__passages")
    return found.where(F.size("__passages") == 0).drop("__passages")


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    found = personal_data.find_personal_data(docs, out="__spans")
    return personal_data.mask_personal_data(found, spans="__spans").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number."""
    encoded = byte_pairs.encode(docs, jobs.default_ranks(spark), keep_text=False)
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", mask_personal),
    ("byte pairs", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is kept under the session's checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
