"""A learned quality score from statistics of the whole text.

Random Fourier features approximate a Gaussian kernel over the statistics.
Each partition sums its share of the normal equations of a ridge regression,
and only these sums meet.  Isotonic regression on rows that the ridge did not
see turns its output into the share of good texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from mercato.llm.common import RollingHash

FEATURES = 192
KERNEL_WIDTH = 0.5
RIDGE = 1e-3
SEED = 5
# The labelled sample is bounded, so a few partitions hold it at any size of the corpus.
FIT_PARTITIONS = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]\\^~=_/"))
_MARKS = np.isin(np.arange(256), list(b"!?;:\"'"))


def text_statistics(text: str | None, rolling: RollingHash) -> np.ndarray:
    """Numbers of about 0 to 1 on length, characters, and repetition of a text; all 0 without words."""
    data = text.encode("utf-8", "surrogatepass") if text else b""
    words = data.split()
    if not words:
        return np.zeros(12)
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, size = len(words), len(data)
    letters = chars[65:91].sum() + chars[97:123].sum()
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, n) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    sums = rolling.prefix(b" ".join(words))
    triples = max(1, n - 2)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return np.array(
        [
            min(1.0, np.log(n) / 10),
            min(1.0, n / 100),
            min(1.0, (size / n) / 20),
            chars[65:91].sum() / max(1, letters),
            min(1.0, 5 * chars[_SYMBOLS].sum() / size),
            min(1.0, 5 * chars[_MARKS].sum() / size),
            min(1.0, 5 * chars[48:58].sum() / size),
            chars[128:].sum() / size,
            len(set(words)) / n,
            len(np.unique(rolling.of(sums, starts[:triples], ends[-triples:]))) / triples,
            1 - len(set(lines)) / len(lines),
            min(1.0, 10 * len(lines) / n),
        ]
    )


def _fourier(statistics: np.ndarray) -> np.ndarray:
    """Random Fourier features of rows of statistics, the same on every machine."""
    random = np.random.RandomState(SEED)
    directions = random.normal(scale=1 / KERNEL_WIDTH, size=(statistics.shape[1], FEATURES))
    shift = random.uniform(0, 2 * np.pi, FEATURES)
    waves = np.sqrt(2 / FEATURES) * np.cos(statistics @ directions + shift)
    return np.hstack([waves, np.ones((len(statistics), 1))])


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    rolling = RollingHash()
    for batch in batches:
        yield pd.Series([text_statistics(text, rolling) for text in batch], dtype=object)


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights, and the steps of the isotonic calibration."""

    weights: np.ndarray
    bounds: np.ndarray
    shares: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return _fourier(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.bounds, self.shares), 0, 1)


def fit(labelled: DataFrame, text: str = "text", label: str = "label") -> QualityModel:
    """Learn from a bounded number of texts with labels 0 and 1.

    Every fourth row, by the hash of its text, is kept for the calibration.
    Without labelled rows, every text scores 0.5.
    """
    rows = (
        labelled.select(
            _statistics_of(F.col(text)).alias("x"),
            F.col(label).cast("double").alias("y"),
            F.xxhash64(text).alias("hash"),
        )
        .repartition(FIT_PARTITIONS)
        .withColumn("calibrates", F.pmod(F.xxhash64("hash"), F.lit(4)) == 0)
    )

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = _fourier(np.stack(batch.x))
                total += np.hstack([z.T @ z, z.T @ batch.y.to_numpy()[:, None]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = rows.where("not calibrates").select("x", "y").mapInPandas(summed, "sums binary").collect()
    total = sum((np.frombuffer(p.sums).reshape(FEATURES + 1, FEATURES + 2) for p in parts), np.zeros((FEATURES + 1, FEATURES + 2)))
    count = total[-1, -2]  # the last feature is always 1
    unfitted = QualityModel(np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if not count:
        return unfitted
    weights = np.linalg.solve(total[:, :-1] + RIDGE * count / FEATURES * np.eye(FEATURES + 1), total[:, -1])
    ridge = QualityModel(weights, unfitted.bounds, unfitted.shares)
    raw = F.pandas_udf(lambda x: pd.Series(ridge.raw(np.stack(x)) if len(x) else np.zeros(0)), "double")
    held = rows.where("calibrates").select(raw("x").alias("features"), F.col("y").alias("label"))
    if held.isEmpty():
        return QualityModel(weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    steps = IsotonicRegression().fit(held)
    return QualityModel(weights, steps.boundaries.toArray(), steps.predictions.toArray())


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add column ``out``: 0 to 1, higher for better texts.

    Null and empty texts are scored like texts without words.  A column already
    named ``out`` is replaced.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rolling = RollingHash()
        for batch in batches:
            rows = [text_statistics(value, rolling) for value in batch]
            yield pd.Series(model.score(np.stack(rows)) if rows else np.zeros(0))

    return df.withColumn(out, scored(F.col(text)))
