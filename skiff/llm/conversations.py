"""Repair of conversations whose turns are lost, empty, repeated, cut off or
given to the wrong speaker.

A sound conversation is empty, or has one system turn at most, at its start, and
then user and assistant turns in alternation, the assistant's last. Turns are
aligned with such strings of roles at the least cost of edits (``COSTS``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.llm.common import stored

COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
CUT_OFF_COST = 1
BLOCK_TURNS = 32
_TEXT_START = 32
_SPACES = " \t\n\x0b\x0c\r"
_NEVER = 1 << 62

# What stands before a block of turns: nothing, the system's, a user's or an assistant's turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
# The strings of roles that may follow, by their first role and whether their length is 0, odd or
# even (1, odd or even for those that begin with the system's turn), and what they end with.
_ENDS = {("u", 1): _USER, ("u", 2): _ASSISTANT, ("a", 1): _ASSISTANT, ("a", 2): _USER,
         ("s", 0): _SYSTEM, ("s", 1): _ASSISTANT, ("s", 2): _USER}
_STARTS = {_NOTHING: "us", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_CLOSING = {_NOTHING: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}


def least_cost(surplus: int) -> int:
    """What it costs at least to make a conversation longer by ``surplus`` turns."""
    return COSTS["I"] * surplus if surplus > 0 else -COSTS["D"] * surplus


def align(turns: str, roles: str, bound: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits that turn ``turns`` into ``roles``;
    of several, those whose audit comes first. None if they cost more than ``bound``.

    ``turns`` has two characters a turn: the role's initial, and b (blank), d
    (duplicate), t (truncated) or a full stop. Edits insert before a turn, never
    after the last one. Only cells that a path within the bound can cross are computed."""
    n, m = len(turns) // 2, len(roles)
    band = [d for d in range(-n, m + 1) if least_cost(d) + least_cost(m - n - d) <= bound]
    if not band:
        return None
    rest = [[_NEVER] * (m + 2) for _ in range(n + 1)]  # cost of the turns and roles that are left
    rest[n][m] = 0

    def edits(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        initial, fault = turns[2 * i], turns[2 * i + 1]
        yield "D", COSTS["D"] + rest[i + 1][j], i + 1, j
        if j < m:
            if roles[j] != "s":
                yield "I", COSTS["I"] + rest[i][j + 1], i, j + 1
            if fault not in "bd" and (initial == roles[j] or roles[j] != "s"):
                kind = "K" if initial == roles[j] else "R"
                yield kind, COSTS[kind] + CUT_OFF_COST * (fault == "t") + rest[i + 1][j + 1], i + 1, j + 1

    delete, insert = COSTS["D"], COSTS["I"]
    for i in range(n - 1, -1, -1):
        row, after, initial, fault = rest[i], rest[i + 1], turns[2 * i], turns[2 * i + 1]
        # What it costs to leave the turn in each role, as in edits.
        left = {role: _NEVER if fault in "bd" or initial != role == "s" else COSTS["K" if initial == role else "R"] + CUT_OFF_COST * (fault == "t")
                for role in "sua"}
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            least = delete + after[j]
            if j < m:
                role = roles[j]
                least = min(least, left[role] + after[j + 1], _NEVER if role == "s" else insert + row[j + 1])
            row[j] = least
    if rest[0][0] > bound:
        return None
    audit, i, j = "", 0, 0
    while i < n:
        kind, _, i, j = next(e for e in edits(i, j) if e[1] == rest[i][j])
        audit += kind
    return rest[0][0], audit


@lru_cache(maxsize=100_000)
def block_audits(turns: str) -> dict[tuple[str, int], tuple[int, str]]:
    """The best alignment of a block of turns with each kind of string in ``_ENDS``.

    Lengths are tried from the nearest to the number of turns; the best cost so far
    bounds the band of the next one, and the lengths that can still compete. Only a
    system's turn that is neither blank nor a duplicate can become one, and other roles
    follow it only if other turns do."""
    n, found = len(turns) // 2, {}
    system = min((i for i in range(n) if turns[2 * i] == "s" and turns[2 * i + 1] not in "bd"), default=n)
    for first, parity in _ENDS:
        if first == "s" and system >= n - (parity > 0):
            continue
        lengths = [1] if (first, parity) == ("s", 0) else range(2 + parity % 2 if first == "s" else parity, 3 * n + 4, 2)
        best = None
        for m in sorted(lengths, key=lambda m: least_cost(m - n)):
            if best and least_cost(m - n) > best[0]:
                break
            roles = ("s" + "ua" * m if first == "s" else "ua" * m if first == "u" else "au" * m)[:m]
            aligned = align(turns, roles, best[0] if best else COSTS["D"] * n + COSTS["I"] * m)
            best = min(filter(None, (best, aligned)), default=None)
        if best:
            found[first, parity] = best
    return found


def conversation_audit(blocks: list[str]) -> tuple[int, list[tuple[int, str]]]:
    """The cheapest edits of a whole conversation: their cost, and for each of its
    ``blocks`` what stands before it and its audit.

    Blocks are joined from the first to the last, keeping the best way to each
    ending. As every block's audit ends with a turn's own edit, none is the
    beginning of another, so audits compare block by block."""
    ways = {_NOTHING: (0, 0)}  # ending: cost, place of its audit among the others
    steps = []
    for turns in blocks:
        n, audits, found = len(turns) // 2, block_audits(turns), {}
        for before, (cost, place) in ways.items():
            options = [(before, COSTS["D"] * n, "D" * n)]
            options += [(_ENDS[key], *audit) for key, audit in audits.items() if key[0] in _STARTS[before]]
            for end, more, audit in options:
                way = (cost + more, place, audit, before)
                if end not in found or way < found[end]:
                    found[end] = way
        order = sorted({way[1:3] for way in found.values()})
        ways = {end: (way[0], order.index(way[1:3])) for end, way in found.items()}
        steps.append(found)
    total = min(cost + COSTS["I"] * len(_CLOSING[end]) for end, (cost, _) in ways.items())

    def trace(end: int) -> list[tuple[int, str]]:
        parts, closing = [], _CLOSING[end]
        for found in reversed(steps):
            _, _, audit, before = found[end]
            parts.append((before, audit + closing))
            end, closing = before, ""
        return parts[::-1]

    ends = [end for end, (cost, _) in ways.items() if cost + COSTS["I"] * len(_CLOSING[end]) == total]
    return total, min(map(trace, ends), key=lambda parts: "".join(audit for _, audit in parts))


def repaired_turns(turns: str, before: int, audit: str) -> list[dict]:
    """What the edits of ``audit`` leave of a block: each turn's place in the block
    (null if inserted) and its new role (null if kept)."""
    left, place, last = [], 0, before
    for edit in audit:
        if edit == "K":
            left.append({"place": place, "role": None})
            last = "_sua".index(turns[2 * place])
        elif edit != "D":
            last = _ASSISTANT if last == _USER else _USER
            left.append({"place": None if edit == "I" else place, "role": ("user", "assistant")[last - _USER]})
        place += edit != "I"
    return left


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns as (conv_id, block, turn), with all that their order and faults need.

    Blocks take ``BLOCK_TURNS`` turn numbers each, so that a long conversation is
    spread out. Turns of one number follow by role and text, null numbers first."""
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    end = F.right(F.rtrim(text, F.lit(_SPACES)), F.lit(1))
    fault = F.when(end == "", "b").when(end.isin(".", "!", "?"), ".").otherwise("t")
    return conversations.select(
        "conv_id", F.coalesce(F.expr(f"turn div {BLOCK_TURNS}"), F.lit(-_NEVER)).alias("block"), text.alias("text"),
        F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(_TEXT_START)).alias("start"),
                 F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("key"), fault.alias("fault")).alias("turn"))


def _blocks(conversations: DataFrame) -> DataFrame:
    """(conv_id, block, faults, low, high, numbers): the turns of each block in order as
    ``align`` reads them, and its least, largest and distinct turn numbers.

    A turn is a duplicate if an earlier one, of any block, has its role and text."""
    rows = _turns(conversations).select("conv_id", "block", "turn")
    keys = rows.select("conv_id", "block", F.col("turn.key").alias("key"))
    spread = keys.groupBy("conv_id", "key").agg(F.min("block").alias("first"), F.max("block").alias("last")).where("first < last")
    again = keys.alias("k").join(spread.alias("s"), F.expr("k.conv_id <=> s.conv_id and k.key = s.key and k.block > s.first"))
    earlier = again.groupBy("k.conv_id", "k.block").agg(F.collect_set("k.key").alias("earlier"))
    blocks = rows.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    blocks = blocks.alias("b").join(earlier.alias("e"), F.expr("b.conv_id <=> e.conv_id and b.block = e.block"), "left")
    faults = F.expr("""array_join(transform(turns, (t, i) -> concat(
        if(substr(t.role, 1, 1) in ('s', 'u', 'a'), substr(t.role, 1, 1), '?'),
        if(t.fault <> 'b' and (array_position(turns.key, t.key) <= i or coalesce(array_contains(earlier, t.key), false)),
           'd', t.fault))), '')""")
    return blocks.select("b.conv_id", "b.block", faults.alias("faults"), F.array_min("turns.turn").alias("low"), F.array_max("turns.turn").alias("high"),
                         F.size(F.array_compact(F.array_distinct("turns.turn"))).alias("numbers"))


_AUDIT = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<array<struct<place: int, role: string>>>")


def _audited(conversations: pd.Series) -> pd.DataFrame:
    rows = []
    for blocks in conversations:
        turns = "".join(blocks)
        roles = turns[::2]
        cost, parts = conversation_audit(list(blocks))
        illegal = sum(roles[i:i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
        rows.append((*(turns[1::2].count(fault) for fault in "bdt"), illegal, cost, "".join(audit for _, audit in parts),
                     [repaired_turns(block, *part) for block, part in zip(blocks, parts)]))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])


def audit(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text):
    conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate and truncated turns, illegal neighbours, cost and audit of the cheapest
    edits, and blocks and repaired, which say what is left of each block.

    Null texts are blank, null roles are none of the three. The result is stored.
    Only two characters a turn come together for a conversation; its audit, a
    single value of the result, has one."""
    # The rows are small, but each takes a search, so they are spread over all tasks.
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = _blocks(conversations).repartition(tasks, "conv_id").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("block", "faults"))).alias("parts"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"))
    found = whole.withColumn("found", F.pandas_udf(_audited, _AUDIT)("parts.faults"))
    return stored(found.select("conv_id", "gaps", F.col("parts.block").alias("blocks"), "found.*"))


def repair(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, block, turns, n_blocks): the repaired turns (role, text) of every
    block, by the ``audits`` of the same rows. Inserted turns have an empty text."""
    plans = audits.select("conv_id", F.size("blocks").alias("n_blocks"), F.explode(F.arrays_zip("blocks", "repaired")).alias("plan")).select(
        "conv_id", F.col("plan.blocks").alias("block"), "n_blocks", F.col("plan.repaired").alias("plan"))
    rows = _turns(conversations).select("conv_id", "block", F.struct("turn", "text").alias("turn"))
    # A block's turns and its plan meet in one aggregate: a join would shuffle and sort the texts once more.
    blocks = rows.unionByName(plans, allowMissingColumns=True).groupBy("conv_id", "block").agg(
        F.array_sort(F.collect_list("turn")).alias("turns"), F.first("plan", ignorenulls=True).alias("plan"),
        F.first("n_blocks", ignorenulls=True).alias("n_blocks")).where("plan is not null and size(turns) > 0")
    turns = F.expr("""transform(plan, p -> struct(
        coalesce(p.role, turns[p.place].turn.role) as role, if(p.place is null, '', turns[p.place].text) as text))""")
    return blocks.select("conv_id", "block", turns.alias("turns"), "n_blocks")


def digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of every repaired conversation, written as lines of role:text.

    Where a conversation has several blocks, they pass through the hash one by one.
    Only their texts are stored; of the others, the digest is."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    rows = stored(repaired.select("conv_id", "block", "n_blocks", F.size("turns").alias("n"),
                                  F.when(F.col("n_blocks") > 1, lines).alias("lines"), F.when(F.col("n_blocks") == 1, F.sha2(lines, 256)).alias("sha256")))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, state, empty = None, None, True
        for batch in batches:
            done = []
            for conv, n, text in zip(batch["conv_id"], batch["n"], batch["lines"]):
                if state is None or not (conv == conv_id or pd.isna(conv) and pd.isna(conv_id)):
                    done += [(conv_id, state.hexdigest())] if state else []
                    conv_id, state, empty = conv, sha256(), True
                if n:
                    state.update((b"" if empty else b"\n") + text.encode())
                    empty = False
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if state:
            yield pd.DataFrame([(conv_id, state.hexdigest())], columns=["conv_id", "sha256"])

    short = rows.where("n_blocks = 1").select("conv_id", "sha256")
    long = rows.where("n_blocks > 1").repartition("conv_id").sortWithinPartitions("conv_id", "block")
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return short.union(long.select("conv_id", "n", "lines").mapInPandas(hashed, f"conv_id {kind}, sha256 string"))
