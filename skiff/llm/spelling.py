"""Groups of words that differ by one character, as misspellings and variants do.

Two words within one edit share at least one of any two disjoint bigrams of either.
So each word is looked up by two bigrams only, chosen to be rare, among the rarest
bigrams of the others; every pair found is then verified."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.llm.common import slices, stored

MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10
GRAM_CODES = 1 << 16
_WORD = re.compile("[a-zÀ-ÿ]+")


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word, n): the runs of Latin letters in each text of ``docs``, with A-Z in
    lower case, and how often they occur there. Null texts have no words."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (part for whole in batches for part in slices(whole, 200)):
            # Of bytes, lower() changes A-Z only.
            rows = [(doc_id, word, n) for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for word, n in Counter(_WORD.findall(text.encode().lower().decode())).items()]
            yield pd.DataFrame(rows, columns=["doc_id", "word", "n"], dtype=object)

    texts = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string").alias("text")).where("text is not null")
    return texts.mapInPandas(found, "doc_id string, word string, n long")


def gram_codes(words: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Each bigram of ``words`` as a number below ``GRAM_CODES``, one word after another,
    and where each word begins. Bigrams that share a number only make more candidates."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    inside = np.ones(max(len(points) - 1, 0), bool)
    inside[np.cumsum(lengths)[:-1] - 1] = False
    codes = (points[:-1] * 31 + points[1:]) % GRAM_CODES
    return codes[inside], np.cumsum(lengths - 1) - lengths + 1


def cheapest_pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """Two bigrams that share no character, of least total cost, by dynamic
    programming over their ``places`` in rising order."""
    best, first, ready = None, None, 0
    for place, cost in zip(places, costs):
        while places[ready] <= place - 2:  # the cheapest bigram that ends before this one begins
            if first is None or costs[ready] < first[0]:
                first = costs[ready], places[ready]
            ready += 1
        if first and (best is None or first[0] + cost < best[0]):
            best = first[0] + cost, first[1], place
    return best[1:]


def prefix(codes: list[int], costs: list[int]) -> list[int]:
    """Places of the three rarest bigrams of a word, and of those equal to the third."""
    ranked = sorted(zip(costs, codes, range(len(codes))))
    return sorted(place for cost, code, place in ranked if (cost, code) <= ranked[2][:2])


def untouched(word: str, place: str, left: str, right: str) -> str:
    """Hashes of what one edit leaves alone of ``word`` if the bigram at ``place`` survives.

    ``left`` and ``right`` are the lengths that the parts beside the bigram have in the
    other word. Halving both, the edit lies in one of four quarters; each hash takes the
    other three and the bigram, which so has to agree in its place as well."""
    return f"""array(
        xxhash64(1, substr({word}, {place} - {left} + {left} div 2 + 1)),
        xxhash64(2, left({word}, {left} div 2), substr({word}, {place} + 1)),
        xxhash64(3, left({word}, {place} + 2), right({word}, {right} - {right} div 2)),
        xxhash64(4, left({word}, {place} + 2 + {right} div 2)))"""


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, b), each pair once: the words of ``words`` (word, distinct, of four
    characters at least) that differ by one inserted, deleted or replaced character."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(GRAM_CODES, np.int64)
        for batch in batches:
            total += np.bincount(gram_codes(batch["word"])[0], minlength=GRAM_CODES)
        codes = np.flatnonzero(total)
        yield pd.DataFrame({"gram": codes, "n": total[codes]})

    # A word gives some forty keys, so small partitions of words make full ones of keys.
    words = words.select("word").repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")
    counts = words.mapInPandas(counted, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(GRAM_CODES, np.int64)
    frequency[counts["gram"].astype(int)] = counts["n"]

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (part for whole in batches for part in slices(whole)):
            codes, starts = gram_codes(batch["word"])
            costs, codes, ends = frequency[codes].tolist(), codes.tolist(), [*starts[1:].tolist(), len(codes)]
            rare = [prefix(codes[start:end], costs[start:end]) for start, end in zip(starts.tolist(), ends)]
            pivots = [cheapest_pivots(places, [costs[start + i] for i in places]) for start, places in zip(starts.tolist(), rare)]
            yield pd.DataFrame({"word": batch["word"], "rare": rare, "pivots": pivots})

    grams = stored(words.mapInPandas(chosen, "word string, rare array<int>, pivots array<int>"))
    own = untouched("word", "p", "p", "(length(word) - p - 2)")
    shifted = [untouched("word", "p", f"(p + {e})", f"(length(word) - p - 2 + {e})") for e in (-1, 0, 1)]
    index = lambda name, places, keys: grams.select(F.col("word").alias(name), F.explode(F.array_distinct(F.expr(
        f"flatten(transform({places}, p -> concat({', '.join(keys)})))"))).alias("key"))
    found = index("a", "pivots", shifted).join(index("b", "rare", [own]), "key").where("a <> b")
    close = found.where(F.levenshtein("a", "b", 1) == 1)
    return close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps of ``forms`` (word, form) end. Every round doubles
    the steps taken, so their number follows the logarithm of the longest chain."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: float = RATIO) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every distinct word of ``words`` (word,
    n occurrences) with ``min_length`` (4 or more) characters and ``min_count``
    occurrences (n).

    n_near counts the words one edit away. form is the most frequent of them (the
    first in code-point order if several are), provided that it occurs ``ratio``
    times as often as the word; root is where following forms ends."""
    if min_length < 4:
        raise ValueError("words need four characters at least, so that they have two disjoint bigrams")
    counts = stored(words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    pairs = near_pairs(counts)
    both = pairs.select(F.inline(F.expr("array(struct(a as word, b as other), struct(b as word, a as other))")))
    other = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = both.join(other, "other").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("top"))
    near = stored(near.select("word", "n_near", F.col("top.other").alias("top"), (-F.col("top.col1")).alias("top_n")))
    known = counts.join(near, "word", "left").withColumn("frequent", F.coalesce(F.col("top_n") >= ratio * F.col("n"), F.lit(False)))
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("frequent"), F.col("top")).alias("form"),
                         F.when(F.col("frequent"), F.col("top_n")).alias("form_n"))
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
