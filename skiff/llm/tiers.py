"""Packing documents into sequences of several lengths, so that none needs padding."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skiff.llm.common import slices, stored
from skiff.llm.packing import best_filling
from skiff.llm.tokens import TEXTS_AT_ONCE, WordEncoder, per_worker
from skiff.session import run_folder
from skiff.sources.stores import locate

TIERS = (256, 512, 1024, 2048)
SEPARATOR_ID = 1
STEP_TOKENS = 65_536
MAX_CACHED_WORDS = 1_500_000  # some 300 MB in each Python worker
_RANK_GROUPS = 64
_SPAN = 1 << 48


@dataclass
class TierPlan:
    """Where the pieces of each length go.

    The n-th piece of a length, counted from 0, belongs to the last of ``keys`` (length
    and rank) up to its own, if n is below ``planned``. The others follow one another in
    a row, those of a length from ``row_start`` on; the row is cut where its sequences
    end. Sequences are numbered tier by tier, the costliest to train on first."""

    keys: np.ndarray
    sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray
    planned: np.ndarray
    row_start: np.ndarray
    full: int  # sequences of the longest tier cut from the row
    tail: list[int]  # where the shorter sequences at the row's end begin, and the row's length
    row_sequence: int
    tier_start: np.ndarray
    tiers: tuple[int, ...]

    def parts(self, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, sequence, offset) of each part of a piece."""
        if rank < self.planned[length]:
            i = int(np.searchsorted(self.keys, length * _SPAN + rank, "right")) - 1
            nth, per = rank - int(self.keys[i]) % _SPAN, int(self.per_sequence[i])
            yield 0, length, int(self.sequence[i]) + nth // per, int(self.offset[i]) + nth % per * length
            return
        longest, start = self.tiers[-1], int(self.row_start[length]) + (rank - int(self.planned[length])) * length
        at, end = start, start + length
        while at < end:
            if at < self.full * longest:
                number, first, limit = at // longest, at - at % longest, at - at % longest + longest
            else:
                i = bisect_right(self.tail, at) - 1
                number, first, limit = self.full + i, self.tail[i], self.tail[i + 1]
            yield at - start, min(end, limit) - at, self.row_sequence + number, at - first
            at = min(end, limit)

    def contexts(self, sequence: np.ndarray) -> np.ndarray:
        """The length of each sequence."""
        lengths = np.array([*self.tiers, *np.diff(self.tail)], np.int64)
        after = sequence - self.tier_start[-1]
        return lengths[np.where(after < 0, np.searchsorted(self.tier_start, sequence, "right") - 1, len(self.tiers) + after)]

    def steps(self, sequence: np.ndarray, step_tokens: int) -> np.ndarray:
        """The training step of each sequence. A step has ``step_tokens`` tokens at most, all of
        one tier; its sequences are dealt out to and fro, so that steps cost alike. Steps of
        all tiers alternate evenly; the few sequences at the row's end share the last step."""
        sizes = np.diff(self.tier_start)
        counts = [-(-int(size) // max(1, step_tokens // tier)) for size, tier in zip(sizes, self.tiers)]
        tier = np.searchsorted(self.tier_start, sequence, "right") - 1
        steps = np.full(len(sequence), sum(counts), np.int64)
        for t, n in enumerate(counts):
            mine = tier == t
            turn, i = np.divmod(sequence[mine] - self.tier_start[t], max(n, 1))
            i = np.where(turn % 2, n - 1 - i, i)
            steps[mine] = i + sum(np.maximum(0, ((2 * i + 1) * m - n + (2 * n if u < t else 2 * n - 1)) // (2 * n))
                                  for u, m in enumerate(counts) if u != t and n)
        return steps


def plan_tiers(counts: dict[int, int], tiers: tuple[int, ...] = TIERS) -> TierPlan:
    """Plan the sequences for so many pieces of each length (1 to the longest tier).

    Each piece is routed to the shortest tier that holds it. From the longest to the
    shortest, a piece opens a sequence of its tier, and shorter pieces fill the gap
    exactly; if they can't, longer tiers are tried. What no filling completes is laid in a
    row and cut at the ends of full sequences, the last ones being powers of two. Works on
    the number of pieces of each length, whatever the corpus size."""
    longest = tiers[-1]
    left, used = np.zeros(longest + 1, np.int64), np.zeros(longest + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    patterns, rest = [], np.zeros(longest + 1, np.int64)
    for first in range(longest, 0, -1):
        while left[first]:
            left[first] -= 1
            fillings = ((t, best_filling(left, tier - first)) for t, tier in enumerate(tiers) if tier >= first)
            t, filling = next(((t, f) for t, f in fillings if sum(n * copies for n, copies in f.items()) == tiers[t] - first), (None, None))
            left[first] += 1
            if filling is None:
                rest[first], left[first] = left[first], 0
                break
            filling[first] = filling.get(first, 0) + 1
            times = min(int(left[n]) // copies for n, copies in filling.items())
            patterns.append((t, sum(n * n * copies for n, copies in filling.items()), times, filling))
            for n, copies in filling.items():
                left[n] -= copies * times
    rows, sequence, tier_start = [], 0, [0] * (len(tiers) + 1)
    for t, _, times, filling in sorted(patterns, key=lambda p: (p[0], -p[1])):
        offset = 0
        for n, copies in sorted(filling.items(), reverse=True):
            rows.append((n * _SPAN + int(used[n]), sequence, copies, offset))
            offset += n * copies
            used[n] += copies * times
        sequence += times
        tier_start[t + 1] = sequence
    total = int((rest * np.arange(longest + 1)).sum())
    lengths = rest[::-1] * np.arange(longest, -1, -1)
    tail = [total - total % longest]
    while tail[-1] < total:
        tail.append(tail[-1] + (1 << (total - tail[-1]).bit_length() - 1))
    tier_start[-1] = sequence + total // longest
    table = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return TierPlan(*table, planned=used, row_start=(np.cumsum(lengths) - lengths)[::-1], full=total // longest, tail=tail,
                    row_sequence=sequence, tier_start=np.maximum.accumulate(tier_start), tiers=tiers)


def _write_earlier(counts: DataFrame) -> str:
    """For each part of the pieces, how many of each length and group are in earlier
    parts, written to a new folder. ``counts`` is (length, group, part, count)."""
    folder = run_folder(counts.sparkSession, "tier_ranks")
    before = Window.partitionBy("length", "group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("part", "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    earlier.repartition("part").write.partitionBy("part").parquet(folder)
    return folder


def _read_earlier(folder: str, part: int, shape: tuple[int, int]) -> np.ndarray:
    """What ``_write_earlier`` has for one part, by length and group."""
    store, place = locate(f"{folder}/part={part}")
    rows = pq.read_table(place, columns=["length", "group", "earlier"], filesystem=store, partitioning=None)
    found = np.zeros(shape, np.int64)
    found[rows["length"].to_numpy(), rows["group"].to_numpy()] = rows["earlier"].to_numpy()
    return found


def pack_tiers(docs: DataFrame, tokenizer_path: str, tiers: tuple[int, ...] = TIERS, separator: int = SEPARATOR_ID,
               step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as pieces in sequences: (doc_id, start, length,
    ids, doc_tokens, sequence_id, offset, context, step).

    A document is its token ids followed by ``separator``; a null text is empty. ids
    holds little-endian unsigned 32-bit numbers. A sequence has exactly ``context``
    tokens, one of ``tiers`` but for a few powers of two at the end. Only the number of
    pieces of each length reaches the driver; a frequent length is numbered in groups.

    Token ids are never shuffled: each task counts on from the number of pieces in
    earlier parts, which it reads for its own part from the shared checkpoint folder."""
    longest = tiers[-1]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = per_worker(WordEncoder, tokenizer_path, MAX_CACHED_WORDS), np.uint32(separator).tobytes()
        for batch in (part for whole in batches for part in slices(whole, TEXTS_AT_ONCE)):
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_all(batch["text"])):
                ids += end
                rows += [(doc_id, at // 4, min(longest, (len(ids) - at) // 4), len(ids) // 4,
                          pa.compress(ids[at:at + 4 * longest], "zstd", asbytes=True))
                         for at in range(0, len(ids), 4 * longest)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = texts.mapInPandas(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")
    pieces = stored(pieces.withColumn("group", (F.monotonically_increasing_id() % _RANK_GROUPS).cast("int")).withColumn("part", F.spark_partition_id()))
    counts = stored(pieces.groupBy("length", "group", "part").count())
    folder = _write_earlier(counts)
    sizes = counts.groupBy("length", "group").agg(F.sum("count").alias("count")).toPandas().sort_values(["length", "group"])
    plan = plan_tiers(sizes.groupby("length")["count"].sum().to_dict(), tiers)
    before = np.zeros((longest + 1, _RANK_GROUPS), np.int64)
    before[sizes["length"].astype(int), sizes["group"].astype(int)] = sizes.groupby("length")["count"].cumsum() - sizes["count"]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, following = None, before  # rank of the next piece of each length and group
        for batch in (rows for whole in batches for _, own in whole.groupby("part", sort=False) for rows in slices(own)):
            if batch["part"].iloc[0] != part:
                part = batch["part"].iloc[0]
                following = before + _read_earlier(folder, part, before.shape)
            rows, kind = [], (batch["length"].to_numpy(), batch["group"].to_numpy())
            ranks = following[kind] + batch.groupby(["length", "group"]).cumcount().to_numpy()
            np.add.at(following, kind, 1)
            for doc_id, start, length, doc_tokens, ids, rank in zip(*(batch[c] for c in ("doc_id", "start", "length", "doc_tokens", "ids")), ranks):
                ids = pa.decompress(ids, 4 * length, "zstd", asbytes=True)
                rows += [(doc_id, start + at, n, ids[4 * at:4 * (at + n)], doc_tokens, sequence, offset)
                         for at, n, sequence, offset in plan.parts(length, rank)]
            found = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequences = found["sequence_id"].to_numpy(np.int64)
            yield found.assign(context=plan.contexts(sequences), step=plan.steps(sequences, step_tokens))

    return pieces.mapInPandas(place, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
                                     "offset long, context int, step long")
