"""Language identification with a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiff.llm.common import slices

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"
_WINDOWS_AT_ONCE = 64


class ByteNetwork:
    """Filters of several widths slide over a window of bytes; the maximum of
    each filter over the window feeds a softmax over the languages."""

    def __init__(self, languages: list[str], seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.params = [random.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.params.append(random.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32))
        self.params.append(np.zeros(len(languages), np.float32))

    def _responses(self, windows: np.ndarray, width: int, table: np.ndarray) -> np.ndarray:
        places = windows.shape[1] - width + 1
        out = table[0].take(windows[:, :places], axis=0)
        for j in range(1, width):
            out += table[j].take(windows[:, j:j + places], axis=0)
        return out

    def _pair_tables(self) -> list[list[np.ndarray]]:
        """Responses of each filter to two neighbouring bytes at once, which
        halves the lookups of a prediction; an odd last byte has its own."""
        return [[(table[j][:, None] + table[j + 1][None]).reshape(-1, FILTERS) if j + 1 < len(table) else table[j]
                 for j in range(0, len(table), 2)] for table in self.params[:len(WIDTHS)]]

    def logits(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        tables = self._pair_tables()
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            block = windows[start:start + _WINDOWS_AT_ONCE].T.astype(np.int32)
            pairs = block[:-1] * 256 + block[1:]
            pooled = []
            for width, parts in zip(WIDTHS, tables):
                places = WINDOW_BYTES - width + 1
                responses = parts[0].take(pairs[:places], axis=0)
                for i, part in enumerate(parts[1:], 1):
                    responses += part.take((pairs if 2 * i + 1 < width else block)[2 * i:2 * i + places], axis=0)
                pooled.append(responses.max(axis=0))
            out[start:start + _WINDOWS_AT_ONCE] = np.concatenate(pooled, axis=1) @ self.params[-2] + self.params[-1]
        return out

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        rows = np.arange(len(windows))
        peaks, pooled = [], []
        for width, table in zip(WIDTHS, self.params):
            responses = self._responses(windows, width, table)
            peaks.append(responses.argmax(axis=1))
            pooled.append(np.take_along_axis(responses, peaks[-1][:, None], axis=1)[:, 0])
        features = np.concatenate(pooled, axis=1)
        error = softmax(features @ self.params[-2] + self.params[-1])
        error[rows, labels] -= 1
        error /= len(windows)
        back = error @ self.params[-2].T
        out = []
        for i, width in enumerate(WIDTHS):
            grad = np.zeros_like(self.params[i])
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            for j in range(width):
                seen = windows[rows[:, None], peaks[i] + j]
                np.add.at(grad[j], (seen, np.arange(FILTERS)[None, :]), part)
            out.append(grad)
        return [*out, features.T @ error, error.sum(axis=0)]

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.02,
            seed: int = 7) -> ByteNetwork:
        """Adam on shuffled mini-batches; half of the windows are cut short at
        random each time, so that short texts are learned as well."""
        random = np.random.default_rng(seed)
        mean = [np.zeros_like(p) for p in self.params]
        square = [np.zeros_like(p) for p in self.params]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for start in range(0, len(order), batch):
                chosen = order[start:start + batch]
                ends = np.where(random.random(len(chosen)) < 0.5, WINDOW_BYTES, random.integers(12, WINDOW_BYTES, len(chosen)))
                windows = to_windows([texts[i][:end] for i, end in zip(chosen, ends)])[0]
                step += 1
                for p, m, s, g in zip(self.params, mean, square, self._gradients(windows, labels[chosen])):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-7)
        return self

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """lang and score of each text, over all windows of the whole text."""
        known = np.array([text is not None and any(map(str.isalpha, text)) for text in texts], bool)
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if known.any() and self.languages:
            windows, counts, weights = to_windows([text.encode() for text in texts[known]])
            firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
            summed = np.add.reduceat(self.logits(windows) * weights[:, None], firsts, axis=0)
            odds = softmax(summed / np.add.reduceat(weights, firsts)[:, None])
            langs[known] = np.array(self.languages, object)[odds.argmax(axis=1)]
            scores[known] = odds.max(axis=1)
        return pd.DataFrame({"lang": langs, "score": scores})


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def to_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts, the number of each text's windows, and how many
    bytes of text each window holds; the last one is filled up with spaces."""
    counts = np.array([max(1, -(-len(text) // WINDOW_BYTES)) for text in texts])
    joined = b"".join(text.lower().ljust(n * WINDOW_BYTES) for text, n in zip(texts, counts))
    weights = np.full(counts.sum(), WINDOW_BYTES, np.float32)
    weights[np.cumsum(counts) - 1] = [len(t) - (n - 1) * WINDOW_BYTES or 1 for t, n in zip(texts, counts)]
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW_BYTES), counts, weights


def train(labelled: DataFrame, max_rows: int = 6000) -> ByteNetwork:
    """A network fitted to ``labelled`` (text, lang).

    Learns from one window each of at most about ``max_rows`` rows, spread
    evenly over the languages and chosen by a hash of the text, copies of a text
    once. Rows with a null text or language are ignored; without any row, every text is
    undetermined."""
    rows = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return ByteNetwork([])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, max_rows / len(sizes) / n)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    start = 1 + F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1)))
    sample = (rows.where(draw < share[F.col("lang")] * 1_000_003)
              .select("lang", F.expr("text").substr(start.cast("int"), F.lit(WINDOW_BYTES)).alias("text"))
              .distinct().orderBy(F.xxhash64("text"), "lang").limit(2 * max_rows).toPandas().sort_values(["lang", "text"]))
    languages = sorted(sizes)
    labels = sample["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    return ByteNetwork(languages).fit([text.encode() for text in sample["text"]], labels)


def predicted(network: ByteNetwork, text: str | Column = "text") -> Column:
    """A struct (lang, score) for a text column. lang is ``und`` and score 0
    where the text is null or has no letter."""
    shared = network

    @F.pandas_udf("lang string, score double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([shared.predict(part) for part in slices(batch)], ignore_index=True)

    return apply(text)


def keep_identified(docs: DataFrame, network: ByteNetwork, min_score: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose language the network tells with at least
    ``min_score``; texts without letters go."""
    found = predicted(network)
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= min_score))
