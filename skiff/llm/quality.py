"""Document grades by ordinal regression on hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
STEM_LETTERS = (4, 5, 6)
# Words of fewer rated texts, or whose texts' mean grade lies within so many
# standard errors of the overall mean, carry no weight.
MIN_TEXTS = 3
MIN_DEVIATION = 4.5


def features(text: str | None) -> np.ndarray:
    """Hash buckets of a text's distinct words, of their first letters (words of
    one stem share those), and of how often a word repeats the one before it,
    in tenths."""
    words = (text or "").lower().split()
    repeats = sum(map(str.__eq__, words, words[1:]))
    found = {word.strip(".,;:!?\"'()") for word in set(words)}
    stems = {word[:n] + "*" for n in STEM_LETTERS for word in found if len(word) > n}
    found = found | stems | {f"repeated {10 * repeats // len(words)}" if words else "empty"}
    return np.unique(np.fromiter(map(crc32, map(str.encode, found)), np.int64, len(found)) % BUCKETS)


class OrdinalModel:
    """Cumulative-link regression: all grades share one weight per word; ordered
    thresholds cut the sum of weights into grades, P(grade > k) = s(sum - t_k)."""

    def __init__(self, grades: int):
        self.weights = np.zeros(BUCKETS, np.float32)
        self.thresholds = np.linspace(-1, 1, max(0, grades - 1))

    def tails(self, sums: np.ndarray) -> np.ndarray:
        """P(grade > k) of each text for every k but the last."""
        return 1 / (1 + np.exp(-np.clip(sums[:, None] - self.thresholds, -30, 30)))

    def fit(self, texts: list[np.ndarray], grades: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> OrdinalModel:
        """Adam on the likelihood of the grades, for words that go with them.
        Grades weigh the same in total, however rare they are."""
        if not len(self.thresholds):
            return self
        sizes = np.array([len(t) for t in texts])
        row, bucket = np.repeat(np.arange(len(texts)), sizes), np.concatenate(texts)
        count = np.bincount(bucket, minlength=BUCKETS)
        expected, error = count * grades.mean(), grades.std() * np.sqrt(count)
        telling = np.abs(np.bincount(bucket, grades[row], BUCKETS) - expected) > MIN_DEVIATION * error
        telling &= count >= MIN_TEXTS
        row, bucket = row[telling[bucket]], bucket[telling[bucket]]
        used, column = np.unique(bucket, return_inverse=True)
        share = np.bincount(grades, minlength=len(self.thresholds) + 1).astype(float)
        weight = (1 / np.maximum(share, 1))[grades] / (share > 0).sum()
        values = np.concatenate([np.zeros(len(used)), self.thresholds])
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            self.thresholds = values[len(used):]
            tails = np.column_stack([np.ones(len(texts)), self.tails(np.bincount(row, values[column], len(texts))), np.zeros(len(texts))])
            upper, lower = tails[np.arange(len(texts)), grades], tails[np.arange(len(texts)), grades + 1]
            likelihood = np.maximum(upper - lower, 1e-9)
            by_upper, by_lower = weight * upper * (1 - upper) / likelihood, weight * lower * (1 - lower) / likelihood
            slope = np.bincount(column, (by_upper - by_lower)[row], len(used)) - decay * values[:len(used)]
            cuts = np.bincount(grades, by_lower, len(share))[:-1] - np.bincount(grades, by_upper, len(share))[1:]
            gradient = np.concatenate([slope, cuts])
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            values += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
            values[len(used):] = np.maximum.accumulate(values[len(used):] + np.arange(len(share) - 1) * 1e-6)
        self.weights[used], self.thresholds = values[:len(used)], values[len(used):]
        return self

    def score(self, texts: pd.Series, at_least: int) -> pd.DataFrame:
        """Expected grade, and the probability of ``at_least`` that grade."""
        tails = self.tails(np.array([self.weights[features(text)].sum() for text in texts], np.float64))
        return pd.DataFrame({"grade": tails.sum(axis=1), "tail": tails[:, at_least - 1] if tails.shape[1] >= at_least > 0 else 1.0})


def train(rated: DataFrame, max_rows: int = 5000) -> OrdinalModel:
    """A model fitted to ``rated`` (text, grade), grades counted from 0.

    Learns from at most about ``max_rows`` rows, chosen by a hash of the text;
    copies of a text count once for each grade.
    Rows with a null grade are ignored; without any, all texts have grade 0."""
    rated = rated.where("grade is not null").select(F.coalesce("text", F.lit("")).alias("text"), F.col("grade").cast("int"))
    rows = rated.count()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "words": [features(text).astype(np.int32) for text in batch["text"]]})

    chosen = rated.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= 1_000_003 * min(1, max_rows / max(1, rows)))
    chosen = chosen.distinct().orderBy(F.xxhash64("text"), "grade").limit(2 * max_rows)
    sample = chosen.mapInPandas(hashed, "grade int, words array<int>").toPandas()
    if sample.empty:
        return OrdinalModel(1)
    return OrdinalModel(int(sample["grade"].max()) + 1).fit(sample["words"].tolist(), sample["grade"].to_numpy())


def graded(model: OrdinalModel, at_least: int, text: str | Column = "text") -> Column:
    """A struct (grade, tail) for a text column: the expected grade and the
    probability that it is ``at_least`` the one asked for. A null text is empty."""
    @F.pandas_udf("grade double, tail double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield model.score(batch, at_least)

    return apply(text)
