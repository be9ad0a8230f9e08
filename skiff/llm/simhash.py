"""Near-duplicate texts by SimHash fingerprints and ball hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skiff.llm.common import connected_components, stored
from skiff.session import lookup_side

HASH_SEED = 42
BITS = 64
_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words are what stands between ASCII white space.
    A text with fewer words than a shingle is one shingle; a text without
    words has fingerprint 0. A bit is set if it is set in more than half of
    the shingle hashes, repeated shingles counting each time."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, _BLOCK):
        block = hashes[start:start + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs`` (doc_id, text)."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [
                text_fingerprint(text, shingle_words) for text in batch["text"]]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInPandas(compute, "doc_id long, fingerprint long")


def near_links(reps: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits.

    ``reps`` holds distinct fingerprints with one id each. Two fingerprints
    that close share a variant within half the distance of both, so each one
    emits its variants (65 for two bits) and the shuffle is on those. Around a
    variant, neighbours in id order are linked and checked, which connects the
    same sets as all pairs would; pairs further apart than the limit, possible
    only for odd limits, are checked against every other row of the variant."""
    radius = (max_distance + 1) // 2
    masks = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    balls = (reps.select("id", "fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
             .select("id", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance
    if max_distance % 2 == 0:
        around = Window.partitionBy("variant").orderBy("id")
        pairs = (balls.withColumn("before", F.lag("id").over(around))
                 .withColumn("other", F.lag("fingerprint").over(around)))
    else:
        pairs = balls.join(balls.select("variant", F.col("id").alias("before"),
                                        F.col("fingerprint").alias("other")), "variant").where("before < id")
    return pairs.where(F.col("before").isNotNull() & near).select(
        F.col("id").alias("a"), F.col("before").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest doc_id among the texts that can be reached
    over links of at most ``max_distance`` differing bits. Texts that are null
    or have no words share fingerprint 0. Repeated rows stay repeated; rows
    without a doc_id take the component of their fingerprint, if it has one.
    Other columns of ``docs`` are ignored. Exact copies meet in one row per
    fingerprint before anything is compared."""
    prints = stored(fingerprints(docs, shingle_words))
    reps = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    components = connected_components(near_links(reps.where("id is not null"), max_distance))
    groups = reps.join(components, reps["id"] == components["node"], "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "id").alias("component_id"))
    return (prints.join(groups, prints["fingerprint"] == groups["print"], "left")
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest
    doc_id. Of rows that repeat a doc_id one stays; rows without one all stay."""
    found = near_duplicates(docs, shingle_words, max_distance).where("doc_id is not null")
    found = stored(found.groupBy("doc_id").agg(F.count("*").alias("copies"), F.min("component_id").alias("keep")))
    gone = found.where("doc_id <> keep").select("doc_id")
    repeated = found.where("doc_id = keep and copies > 1").select("doc_id")
    kept = docs.join(lookup_side(gone), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    repeated = lookup_side(repeated)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
