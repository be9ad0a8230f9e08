"""A part-of-speech tagger learned from hand-tagged texts.

A hidden Markov model: how often each tag follows another, and how often a tag
is written as a word. A text takes the most likely sequence of tags, so a word
with two tags is decided by its neighbours, and an unknown word by them alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skiff.session import lookup_side

SMOOTHING = 0.05
START = ""


@dataclass
class TagModel:
    """``steps`` holds the log probability of each tag after each other one, and in
    its last row at the start of a text; ``words`` (word, scores) that of a word
    for each tag."""

    tags: list[str]
    steps: np.ndarray
    words: DataFrame


def train(tagged: DataFrame) -> TagModel:
    """Learn from ``tagged`` (doc_id, position, word, tag). Rows with nulls are
    ignored and repeated places count once."""
    tagged = tagged.dropna(subset=["doc_id", "position", "word", "tag"]).dropDuplicates(["doc_id", "position"])
    in_text = Window.partitionBy("doc_id").orderBy("position")
    pairs = tagged.select(F.lag("tag", 1, START).over(in_text).alias("before"), "tag").groupBy("before", "tag").count().collect()
    tags = sorted({row["tag"] for row in pairs})
    place = {tag: i for i, tag in enumerate([*tags, START])}
    counts = np.full((len(tags) + 1, len(tags)), SMOOTHING)
    for before, tag, n in pairs:
        counts[place[before], place[tag]] += n
    totals = counts.sum(axis=0)
    scores = [F.log((F.count(F.when(F.col("tag") == tag, 1)) + SMOOTHING) / float(total)) for tag, total in zip(tags, totals)]
    words = tagged.groupBy("word").agg(F.array(*scores).alias("scores"))
    return TagModel(tags, np.log(counts / counts.sum(axis=1, keepdims=True)), words)


def best_path(scores: np.ndarray, steps: np.ndarray) -> list[int]:
    """The most likely sequence of tags for the word scores of one text."""
    best, back = steps[-1] + scores[0], []
    for own in scores[1:]:
        options = best[:, None] + steps[:-1]
        back.append(options.argmax(axis=0))
        best = options.max(axis=0) + own
    path = [int(best.argmax())]
    for previous in reversed(back):
        path.append(int(previous[path[-1]]))
    return path[::-1]


def tag_in_context(words: DataFrame, model: TagModel, default_tag: str = "NN") -> DataFrame:
    """Tag every row of ``words`` (doc_id, position, word), text by text; a model
    that learned from nothing gives ``default_tag``."""
    if not model.tags:
        return words.select("doc_id", "position", "word", F.lit(default_tag).alias("tag"))
    tags, steps = model.tags, model.steps
    unknown = np.zeros(len(tags))

    @F.pandas_udf("array<string>")
    def decode(texts: pd.Series) -> pd.Series:
        return pd.Series([[tags[i] for i in best_path(np.array([unknown if s is None else s for s in scores]), steps)]
                          for scores in texts])

    scored = words.join(lookup_side(model.words), "word", "left")
    texts = scored.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("position", "word", "scores"))).alias("w"))
    tagged = texts.select("doc_id", F.col("w.position").alias("position"), F.col("w.word").alias("word"),
                          decode("w.scores").alias("tag"))
    return tagged.select("doc_id", F.inline(F.arrays_zip("position", "word", "tag")))


def holdout_accuracy(tagged: DataFrame, test_percent: int = 20) -> DataFrame:
    """One row (words, correct, accuracy): train on most texts and tag the words of
    the others, which a hash of their doc_id picks."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(100))
    test = tagged.where(bucket < test_percent)
    found = tag_in_context(test.select("doc_id", "position", "word"), train(tagged.where(bucket >= test_percent)))
    truth = test.select("doc_id", "position", F.col("tag").alias("truth"))
    scored = found.join(truth, ["doc_id", "position"]).agg(
        F.count("*").alias("words"), F.count_if(F.col("tag") == F.col("truth")).alias("correct"))
    return scored.withColumn("accuracy", F.try_divide("correct", "words"))
