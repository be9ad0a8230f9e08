"""Sentence splitting learned from texts that were split by hand.

A full stop may end a sentence, an abbreviation, or both. How often each word's
mark ended a sentence, and what follows where one ends, decides."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiff.session import is_small

MAX_MODEL_ROWS = 500_000
_WORD = re.compile(r"[^\W_]+(?:['’.-][^\W_]+)*")
_CLOSING = "\"'”’»)]}"
_MARKS = ".!?…"
# Weight of the overall share, in words, when a word's own share is taken.
_PRIOR = 2.0


def _context(word: str, following: str | None) -> tuple[str, str, str] | None:
    """The marked word in lower case, how the next word begins, and the next word; None
    for a word without a closing mark."""
    bare = word.rstrip(_CLOSING)
    if not bare or bare[-1] not in _MARKS:
        return None
    following = (following or "").lstrip("\"'“‘«([{")
    first = following[:1]
    kind = "none" if not first else "upper" if first.isupper() else "lower" if first.islower() else "other"
    return bare.lower(), kind, following.rstrip(_CLOSING + _MARKS + ",;:").lower()


class SentenceSplitter:
    """Splits texts by what ``counts`` (part, value, n, ends) say about marks: for each
    marked word, beginning of the next word, and next word, how often it was seen and how
    often a sentence ended there. A marked word that was never seen is taken for the mean
    of the different words seen, as a few abbreviations make many of the marks."""

    def __init__(self, counts: list[tuple[str, str, int, int]]):
        total = next(((n, ends) for part, _, n, ends in counts if part == "all"), (0, 0))
        self.share = (total[1] + 1) / (total[0] + 2)
        shares = [ends / n for part, _, n, ends in counts if part == "word"]
        unseen = (sum(shares) + 1) / (len(shares) + 2)
        self.unseen = {"word": math.log(unseen / (1 - unseen)) - math.log(self.share / (1 - self.share))}
        self.seen = defaultdict(dict)
        for part, value, n, ends in counts:
            share = (ends + _PRIOR * self.share) / (n + _PRIOR)
            self.seen[part][value] = math.log(share / (1 - share)) - math.log(self.share / (1 - self.share))

    def ends(self, word: str, following: str | None) -> bool:
        """Whether a sentence ends with ``word``, a word as printed."""
        context = _context(word, following)
        if context is None:
            return following is None
        weights = (self.seen[part].get(value, self.unseen.get(part, 0.0)) for part, value in zip(("word", "kind", "next"), context))
        return following is None or math.log(self.share / (1 - self.share)) + sum(weights) >= 0

    def split(self, text: str | None) -> list[list[str]]:
        """The sentences of a text, each as its words without outer punctuation. A blank
        line ends a sentence too."""
        found = []
        for paragraph in re.split(r"\n\s*\n", text or ""):
            sentence, words = [], paragraph.split()
            for word, following in zip(words, [*words[1:], None]):
                sentence += _WORD.findall(word)
                if self.ends(word, following) and sentence:
                    found.append(sentence)
                    sentence = []
        return found


def train(words: DataFrame) -> SentenceSplitter:
    """Learn from ``words`` (doc_id, position, word, ends_sentence), the words of hand-split
    texts as printed. Counts are taken in Spark; a table of more than
    ``MAX_MODEL_ROWS`` different words is refused."""
    @F.pandas_udf("word string, kind string, next string")
    def contexts(word: pd.Series, following: pd.Series) -> pd.DataFrame:
        found = [_context(w or "", None if pd.isna(f) else f) or (None, None, None) for w, f in zip(word, following)]
        return pd.DataFrame(found, columns=["word", "kind", "next"], dtype=object)

    order = Window.partitionBy("doc_id").orderBy("position")
    marked = words.select(contexts("word", F.lead("word").over(order)).alias("c"), F.coalesce("ends_sentence", F.lit(False)).cast("int").alias("end"))
    values = F.array(F.struct(F.lit("all").alias("part"), F.lit("").alias("value")),
                     *[F.struct(F.lit(part).alias("part"), F.col(f"c.{part}").alias("value")) for part in ("word", "kind", "next")])
    # The end of a text says nothing about the words before it.
    counts = (marked.where("c.word is not null and c.kind <> 'none'").select(F.inline(values), "end").groupBy("part", "value")
              .agg(F.count("*").alias("n"), F.sum("end").alias("ends")))
    if not is_small(counts, MAX_MODEL_ROWS):
        raise ValueError(f"the hand-split texts have more than {MAX_MODEL_ROWS} different words")
    return SentenceSplitter([tuple(r) for r in counts.collect()])


def split_sentences(stories: DataFrame, splitter: SentenceSplitter) -> DataFrame:
    """Sentences of every story (doc_id, text), each as its list of words, numbered from 0.

    The words of a text take many times its size in Python. A plain function gets a hundred
    texts at a time, where an Arrow batch would hold the words of ten thousand at once."""
    sentences = F.udf(splitter.split, "array<array<string>>", useArrow=False)
    return stories.select("doc_id", F.posexplode(sentences("text")).alias("sentence_no", "words"))


def holdout_errors(words: DataFrame) -> DataFrame:
    """One row on the marks in a fifth of the hand-split texts, chosen by a hash of
    doc_id, after learning from the others: marks, errors (ends missed or wrongly found)
    and rule_errors, those of ending a sentence at each mark before a capital letter."""
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    splitter = train(words.where(~held))

    @F.pandas_udf("marked boolean, found boolean, rule boolean")
    def judged(word: pd.Series, following: pd.Series) -> pd.DataFrame:
        rows = []
        for w, f in zip(word, following):
            context = _context(w or "", None if pd.isna(f) else f)
            rows.append((context is not None, bool(context) and splitter.ends(w, None if pd.isna(f) else f),
                         bool(context) and context[1] in ("upper", "none")))
        return pd.DataFrame(rows, columns=["marked", "found", "rule"])

    order = Window.partitionBy("doc_id").orderBy("position")
    rows = words.where(held).select(judged("word", F.lead("word").over(order)).alias("j"), F.coalesce("ends_sentence", F.lit(False)).alias("end"))
    return rows.where("j.marked").agg(F.count("*").alias("marks"), F.count_if(F.expr("j.found <> end")).alias("errors"),
                                      F.count_if(F.expr("j.rule <> end")).alias("rule_errors"))
