"""Packing documents into few fixed-length token sequences."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiff.llm.common import slices, stored
from skiff.llm.tokens import MAX_CACHED, WordEncoder, per_worker

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
_RANK_GROUPS = 64


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 separator: int = SEPARATOR_ID, deflated: bool = False, max_cached: int = MAX_CACHED,
                 texts_at_once: int = 250) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every row of ``docs`` (doc_id, text).

    A document is its token ids followed by ``separator``; a null text is
    empty. Only documents longer than ``capacity`` are cut, into pieces of that
    length. ids holds little-endian unsigned 32-bit numbers, if ``deflated`` in
    the compressed form that ``inflate`` reads. Each worker keeps the ids of
    ``max_cached`` words; more of them, and more ``texts_at_once``, take more
    memory and less time."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = per_worker(WordEncoder, tokenizer_path, max_cached), np.uint32(separator).tobytes()
        for batch in (part for whole in batches for part in slices(whole, texts_at_once)):
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_all(batch["text"])):
                ids += end
                rows += [(doc_id, i, at // 4, min(capacity, (len(ids) - at) // 4), ids[at:at + 4 * capacity])
                         for i, at in enumerate(range(0, len(ids), 4 * capacity))]
            found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
            yield found.assign(ids=[pa.compress(ids, "zstd", asbytes=True) for ids in found["ids"]]) if deflated else found

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def inflate(ids: str, length: str = "length") -> Column:
    """The token ids, ``length`` of them, of a column that ``token_pieces`` has deflated."""
    @F.pandas_udf("binary")
    def inflated(values: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([pa.decompress(value, 4 * n, "zstd", asbytes=True) for value, n in zip(values, lengths)], dtype=object)

    return inflated(ids, length)


def reachable_sums(lengths: list[int], counts: Mapping[int, int] | np.ndarray, room: int) -> list[int]:
    """For the first 0, 1, 2 ... of ``lengths``, the sums up to ``room`` that their pieces can
    reach: bit n is set if they can sum to n."""
    reached, within = [1], (1 << room + 1) - 1
    for length in lengths:
        sums, copies, step = reached[-1], min(room // length, int(counts[length])), 1
        while copies:
            step = min(step, copies)
            sums |= sums << step * length & within
            copies -= step
            step *= 2
        reached.append(sums)
    return reached


def best_filling(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, from those still to be placed.

    Takes the lengths in falling order, each as often as it fits. If that
    best-fit descent leaves waste, the sums that the shorter lengths can reach
    bound the waste of every branch, and only branches that still reach the
    least waste are entered. The result is exact, and no other filling dominates
    it: none of as little waste has a longer piece in place of shorter ones."""
    lengths = np.flatnonzero(counts[:room + 1]).tolist()
    filling, left, i = {}, room, len(lengths)
    while i:
        length = lengths[i - 1]
        filling[length] = min(left // length, int(counts[length]))
        left -= filling[length] * length
        i = min(i - 1, bisect_right(lengths, left))
    if not left:
        return filling
    reached = reachable_sums(lengths, counts, room)
    filling, total = {}, reached[-1].bit_length() - 1
    for length, shorter in zip(lengths[::-1], reached[-2::-1]):
        copies = min(total // length, int(counts[length]))
        while not shorter >> total - copies * length & 1:
            copies -= 1
        if copies:
            filling[length] = copies
            total -= copies * length
    return filling


Packing = list[tuple[dict[int, int], int]]  # fillings (pieces of each length), and how many sequences have each


def sequences_in(packing: Packing) -> int:
    return sum(times for _, times in packing)


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> Packing:
    """Every piece, from the longest on, goes where it leaves least room; else it opens a
    sequence. Sequences with equal contents are handled together."""
    groups: dict[int, list[tuple[dict[int, int], int]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in groups if r >= length), default=None)
            filling, times = groups[room].pop() if room is not None else ({}, left)
            if room is not None and not groups[room]:
                del groups[room]
            room = capacity if room is None else room
            copies = min(room // length, left)
            taken = min(times, left // copies)
            if taken < times and filling:
                groups.setdefault(room, []).append((filling, times - taken))
            groups.setdefault(room - copies * length, []).append((filling | {length: copies}, taken))
            left -= copies * taken
    return [group for same in groups.values() for group in same]


def bin_completion(counts: dict[int, int], capacity: int) -> Packing:
    """The longest piece left opens a sequence, the best filling around it is found, and
    that pattern is repeated as often as its lengths last."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    packing = []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        filling = best_filling(left, capacity - longest)
        left[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(int(left[length]) // copies for length, copies in filling.items())
        for length, copies in filling.items():
            left[length] -= copies * times
        packing.append((filling, times))
    return packing


def fillings(left: Counter, room: int, spare: int) -> Iterator[tuple[int, tuple[int, ...]]]:
    """(waste, lengths) of the ways to fill ``room`` that waste ``spare`` at most: those that
    waste least first, then those with longer pieces. Only sums that the shorter lengths
    can still reach are entered, so every step leads to a filling."""
    lengths = sorted(n for n in left if left[n] and n <= room)
    reached = reachable_sums(lengths, left, room)

    def fill(i: int, total: int, chosen: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        if not total:
            yield chosen
        while total and reached[i] >> total & 1:
            i -= 1
            for copies in range(min(left[lengths[i]], total // lengths[i]), 0, -1):
                if reached[i] >> total - copies * lengths[i] & 1:
                    yield from fill(i, total - copies * lengths[i], chosen + (lengths[i],) * copies)

    for waste in range(min(spare, room) + 1):
        for chosen in fill(len(lengths), room - waste, ()):
            yield waste, chosen


def dominated(filling: tuple[int, ...], waste: int, left: Counter) -> bool:
    """Whether a piece left over could take the place of one or several of a filling's pieces
    that are not longer together, or just be added."""
    some, several = 0, 0  # bit n: one or more, or two or more, of the pieces sum to n
    for piece in filling:
        some, several = some | some << piece | 1 << piece, several | some << piece
    longer, width = (some | 1) << 1 if waste else 0, 1  # bit n: n is 1 to ``waste`` above such a sum or 0
    while width < waste:
        longer |= longer << min(width, waste - width)
        width *= 2
    used = Counter(filling)
    return any((several | longer) >> n & 1 for n, copies in left.items() if copies > used[n])


def branch_and_bound(counts: dict[int, int], capacity: int, sequences: int, max_steps: int) -> Packing | None:
    """Pack the pieces into so many ``sequences`` at most, or None if that can't be done
    or isn't found in ``max_steps`` fillings.

    Each step branches on the fillings around the longest piece left that no other one
    dominates, those that waste least first. A branch ends once more is wasted than so few
    sequences allow. Every filling looked at counts, dominated or not."""
    left, steps = Counter(counts), 0

    def complete(spare: int) -> Packing | None:
        nonlocal steps
        longest = max((n for n in left if left[n]), default=0)
        if not longest:
            return []
        left[longest] -= 1
        for waste, filling in fillings(left, capacity - longest, spare):
            steps += 1
            if steps > max_steps:
                break
            if dominated(filling, waste, left):
                continue
            left.subtract(filling)
            rest = complete(spare - waste)
            left.update(filling)
            if rest is not None:
                left[longest] += 1
                return [(dict(Counter((longest, *filling))), 1), *rest]
        left[longest] += 1
        return None

    spare = sequences * capacity - sum(n * count for n, count in counts.items())
    return complete(spare) if spare >= 0 else None


def fewest_sequences(counts: dict[int, int], capacity: int, max_steps: int = 20_000, max_pieces: int = 400) -> Packing:
    """The best packing found. The better one of best-fit decreasing and greedy bin
    completion is the first incumbent. While it has more sequences than the tokens need,
    branch-and-bound looks for one sequence less: for all pieces if they are
    ``max_pieces`` at most, else for those in sequences that waste most, with some full ones."""
    best = min((best_fit_decreasing(counts, capacity), bin_completion(counts, capacity)), key=sequences_in)
    needed = -(-sum(n * count for n, count in counts.items()) // capacity)
    while sequences_in(best) > needed:
        kept, opened, pieces = [], Counter(), 0
        for filling, times in sorted(best, key=lambda p: sum(n * copies for n, copies in p[0].items())):
            size = sum(filling.values())
            taken = min(times, (max_pieces - pieces) // size)
            pieces += taken * size
            opened.update({n: copies * taken for n, copies in filling.items() if taken})
            kept += [(filling, times - taken)] if times > taken else []
        better = branch_and_bound(opened, capacity, sequences_in(best) - sequences_in(kept) - 1, max_steps)
        if better is None:
            break
        best = kept + better
    return best


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where the pieces of each length go: (length, rank, sequence, per_sequence, offset).

    The n-th piece of a length, counted from 0, belongs to the last row with
    rank <= n. Works on the number of pieces of each length, so its input has
    at most ``capacity`` rows whatever the corpus size."""
    used = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    for filling, times in fewest_sequences(counts, capacity):
        offset = 0
        for length, copies in sorted(filling.items(), reverse=True):
            rows.append((length, int(used[length]), sequence, copies, offset))
            offset += length * copies
            used[length] += copies * times
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "per_sequence", "offset"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset, packed into few sequences of at
    most ``capacity`` tokens, gapless from offset 0.

    ``pieces`` needs a column length (1 to ``capacity``); its other columns stay
    as they are, but for earlier columns named sequence_id and offset. Only the
    number of pieces of each length reaches the driver. Pieces are numbered
    within their length in groups, so that a frequent length is no hot key."""
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn("_id", F.monotonically_increasing_id()).withColumn(
        "_group", (F.col("_id") % _RANK_GROUPS).cast("int")))
    sizes = pieces.groupBy("length", "_group").count().toPandas().sort_values(["length", "_group"])
    plan = plan_sequences(sizes.groupby("length")["count"].sum().to_dict(), capacity).sort_values(["length", "rank"])
    sizes["before"] = sizes.groupby("length")["count"].cumsum() - sizes["count"]
    before = np.zeros((capacity + 1, _RANK_GROUPS), np.int64)
    before[sizes["length"].astype(int), sizes["_group"].astype(int)] = sizes["before"]
    span = 1 << 48
    keys = (plan["length"] * span + plan["rank"]).to_numpy()
    plan = {name: plan[name].to_numpy() for name in plan}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, group: pd.Series, number: pd.Series) -> pd.DataFrame:
        rank = before[length, group] + number - 1
        row = np.searchsorted(keys, length * span + rank, "right") - 1
        nth = rank - plan["rank"][row]
        return pd.DataFrame({"sequence_id": plan["sequence"][row] + nth // plan["per_sequence"][row],
                             "offset": plan["offset"][row] + nth % plan["per_sequence"][row] * length})

    numbered = pieces.withColumn("_number", F.row_number().over(Window.partitionBy("length", "_group").orderBy("_id")))
    placed = numbered.withColumn("_place", place("length", "_group", "_number"))
    return placed.select(*[c for c in pieces.columns if c not in ("_id", "_group")], "_place.sequence_id", "_place.offset")
