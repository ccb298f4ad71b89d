"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled texts: one of ordinary
passages, and one that also holds the word beginnings that are common in toxic
texts and rare in ordinary ones.  A window of words that compresses shorter with
the toxic dictionary resembles toxic text.  Isotonic regression on labelled
texts that the dictionaries did not see turns a text's largest differences into
a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import words_of

WINDOW_WORDS = 10
DICTIONARY_BYTES = 8192
# Windows of ordinary text that the dictionary is trained on, and their length in bytes at most.
TRAINING_WINDOWS, TRAINING_WINDOW_BYTES = 20_000, 400
SHORTEST, LONGEST = 4, 12
# A telling word beginning occurs in this share of toxic texts, and this many times as often as in ordinary ones.
TOXIC_SHARE, TIMES_ORDINARY = 0.02, 15
# Bytes that chance saves in the best windows, per natural logarithm of their number.
CHANCE = 0.8
_SETTINGS = {
    "window_log": 14, "chain_log": 12, "hash_log": 13, "search_log": 3, "min_match": 5,
    "strategy": zstandard.STRATEGY_GREEDY, "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False, "write_checksum": False, "write_dict_id": False,
}


def windows(text: str | None) -> list[bytes]:
    """The text's words in lower case, ten at a time."""
    words = text.lower().encode("utf-8", "surrogatepass").split() if text else []
    return [b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and the steps of the isotonic calibration."""

    ordinary: bytes
    toxic: bytes
    bounds: np.ndarray
    shares: np.ndarray

    def margins(self, texts: pd.Series) -> np.ndarray:
        """Per text: bytes that the toxic dictionary saves in the three best windows, less what chance saves in so many."""
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        sizes = []
        for content in (self.ordinary, self.toxic):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            sizes.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)
        plain, toxic = sizes
        out = np.zeros(len(texts))
        for row, text in enumerate(texts):
            saved = [len(plain(w)) - len(toxic(w)) for w in windows(text)]
            out[row] = sum(sorted(saved)[-3:]) - CHANCE * math.log1p(len(saved))
        return out

    def score(self, texts: pd.Series) -> np.ndarray:
        return np.clip(np.interp(self.margins(texts), self.bounds, self.shares), 0, 1)


def telling_beginnings(texts: DataFrame) -> list[str]:
    """Word beginnings that tell toxic texts (label 1) from ordinary ones, those that save most bytes first."""
    totals = texts.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, ordinary = (max(1, n or 0) for n in totals)
    words = F.array_distinct(words_of(F.lower("text")))
    cut = lambda w: F.transform(F.sequence(F.lit(SHORTEST), F.least(F.length(w), F.lit(LONGEST))), lambda n: F.substring(w, F.lit(1), n))
    long_enough = F.filter(words, lambda w: F.length(w) >= SHORTEST)
    counts = (
        texts.select("label", F.explode(F.array_distinct(F.flatten(F.transform(long_enough, cut)))).alias("piece"))
        .groupBy("piece")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
        .where((F.col("toxic") >= max(2, TOXIC_SHARE * toxic)) & (F.col("ordinary") / ordinary * TIMES_ORDINARY < F.col("toxic") / toxic))
        .orderBy(F.desc(F.col("toxic") * (F.length("piece") - 2)), "piece")
    )
    chosen: list[str] = []
    for row in counts.collect():
        if not any(row.piece.startswith(c) or c.startswith(row.piece) for c in chosen):
            chosen.append(row.piece)
    return chosen


def _ordinary_dictionary(texts: DataFrame) -> bytes:
    cut = F.pandas_udf(lambda batch: pd.Series([windows(t) for t in batch], dtype=object), "array<binary>")
    rows = (
        texts.where("label = 0")
        .select(F.explode(cut("text")).alias("window"))
        .where(F.length("window") <= TRAINING_WINDOW_BYTES)
        .orderBy(F.xxhash64("window"), "window")
        .limit(TRAINING_WINDOWS)
        .collect()
    )
    samples = [bytes(row.window) for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()[-DICTIONARY_BYTES:]
    except zstandard.ZstdError:  # too few samples to train on: they fit in as they are
        return b"".join(samples)[-DICTIONARY_BYTES:]


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from a bounded number of rows (text, label 0 or 1).

    Every third text, by its hash, is kept for the calibration.  Where either
    part lacks toxic texts, every text scores 0.
    """
    rows = labelled.where("label is not null").withColumn("calibrates", F.pmod(F.xxhash64("text"), F.lit(3)) == 0)
    learned, held = rows.where("not calibrates"), rows.where("calibrates")
    pieces = " ".join(telling_beginnings(learned)).encode()[: DICTIONARY_BYTES // 2]
    ordinary = _ordinary_dictionary(learned)
    # Both dictionaries have the same layout, so that only the beginnings make a difference.
    model = ToxicityModel(
        ordinary[: len(pieces) + 1] + b" " + ordinary, b" " + pieces + b" " + ordinary, np.array([0.0]), np.array([0.0])
    )
    if not pieces or held.where("label = 1").isEmpty():
        return model
    margins = F.pandas_udf(lambda texts: pd.Series(model.margins(texts)), "double")
    steps = IsotonicRegression().fit(held.select(margins("text").alias("features"), F.col("label").cast("double").alias("label")))
    return ToxicityModel(model.ordinary, model.toxic, steps.boundaries.toArray(), steps.predictions.toArray())


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add column ``out``: 0 to 1, higher for texts more like toxic ones.

    Null and empty texts score like ordinary ones.  A column already named
    ``out`` is replaced.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(batch))

    return df.withColumn(out, scored(F.col(text)))
