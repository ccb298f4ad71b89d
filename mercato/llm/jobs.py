"""One ``(spark, folder)`` entry point per text operator, over the tables of a folder."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import byte_pairs, chat_format, decontamination, near_duplicates, page_text, personal_data, quality_classifier, quality_rules, toxicity
from mercato.llm import url_rules, word_pieces
from mercato.llm.common import labelled_sample, read_table
from mercato.session import ensure_checkpoint_dir


def default_ranks(spark: SparkSession) -> dict[bytes, int]:
    """The multilingual rank table of the tokenizer folder that TOKENIZER_DIR names."""
    return byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of its token ids and of the text decoded from them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_pairs.encode(documents, default_ranks(spark), decoded="decoded", keep_text=False).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        byte_pairs.ids_digest(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _token_digests(ids: np.ndarray, decoded: str) -> tuple[int, str, str]:
    """Number of tokens, digest of their ids as little-endian unsigned 32-bit integers, and digest of the decoded text."""
    return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def document_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of word-based tokens, and digests of their ids and of the text decoded from them."""
    vocabulary = word_pieces.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return word_pieces.encode(documents, vocabulary, keep_text=False, make=_token_digests, made=columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts, positions and a digest of the personal data in its text."""
    kinds = ("email", "ip", "card", "phone")
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    spans = F.col("personal_data")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in kinds),
        F.sha2(personal_data.spans_text(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        personal_data.spans_text(spans).alias("spans"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: what its formatted text gives back, as counts and digests."""
    formatted = chat_format.format_conversations(turns)
    read = formatted.select(
        "conv_id",
        "formatted",
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


# Labelled documents that a model learns from at most, whatever the number of labels.
MAX_LABELLED = 20_000
MAX_TOXICITY_LABELLED = 8_000
# Rules for the urls of crawled pages: host, path prefix, verdict.
PAGE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word and repetition counts, and whether the quality rules keep it."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    judged = quality_rules.apply_quality_rules(read_table(spark, folder, "documents").select("doc_id", "text"), good)
    return judged.drop("text")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the url rule that decides, and its verdict."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


# Scores from here on count as the label 1.
MIN_LABEL_SCORE = 0.3


def _with_labels(documents: DataFrame, labels: DataFrame, label: str, bound: int = MAX_LABELLED) -> DataFrame:
    """A bounded number of documents (text, label)."""
    sample = labelled_sample(labels, label, bound)
    return documents.join(F.broadcast(sample), "doc_id").select("text", "label")


def _fold(folds: int) -> Column:
    """A document's fold, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scored(documents: DataFrame, held_out: Column) -> DataFrame:
    return documents.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_LABEL_SCORE).cast("int").alias("predicted")
    )


def quality_model(spark: SparkSession, folder: str) -> quality_classifier.QualityModel:
    """The quality model of a folder's labels; those of every fifth document are held out."""
    labels = read_table(spark, folder, "labels").where(_fold(5) != 0)
    return quality_classifier.fit(_with_labels(read_table(spark, folder, "documents").select("doc_id", "text"), labels, "quality"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score, learned from the labels outside the held-out fold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return _scored(quality_classifier.score_quality(documents, quality_model(spark, folder)), _fold(5) == 0)


def document_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score, learned from the labels outside the held-out fold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(_fold(4) != 2)
    model = toxicity.fit(_with_labels(documents, labels, "toxic", MAX_TOXICITY_LABELLED))
    return _scored(toxicity.score_toxicity(documents, model), _fold(4) == 2)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of shingles, its group of near duplicates, and whether it stands for the group."""
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item of which it holds a passage; clean documents have none."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.*")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text and the number of code points in it."""
    ensure_checkpoint_dir(spark)
    pages = page_text.extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
