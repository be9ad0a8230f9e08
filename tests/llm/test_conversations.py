"""Repair of conversations against a plain search over all edits. All turns are made up."""

from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256

import pytest

from skiff.llm import conversations

SPACE = " \t\n\x0b\x0c\r"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    """Kind of fault of each (turn, role, text), in order."""
    seen, found = set(), []
    for _, role, text in turns:
        bare = (text or "").rstrip(SPACE)
        found.append("b" if not bare else "d" if (role, text) in seen else "" if bare[-1] in ".!?" else "t")
        seen.add((role, text))
    return found


def restated(turns):
    """Cost, audit and repaired lines of the cheapest edits, by trying all of them."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    bad = faults(turns)

    @lru_cache(None)
    def best(i, last, inserted=0):
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        def add(kind, cost, line, *state):
            more = best(*state)
            if more:
                options.append((cost + more[0], kind + more[1], line + more[2]))
        for role in ("user", "assistant"):
            if inserted < 3 and role[0] in NEXT[last]:
                add("I", 2, (f"{role}:",), i, role[0], inserted + 1)
        if i < len(turns):
            _, role, text = turns[i]
            add("D", 3, (), i + 1, last)
            if bad[i] not in ("b", "d"):
                late = bad[i] == "t"
                if role[:1] and role[0] in NEXT[last]:
                    add("K", late, (f"{role}:{text}",), i + 1, role[0])
                for new in ("user", "assistant"):
                    if new[0] in NEXT[last]:
                        add("R", 2 + late, (f"{new}:{text}",), i + 1, new[0])
        return min(options, key=lambda o: o[:2], default=None)

    roles = [role[:1] for _, role, _ in turns]
    numbers = {t for t, _, _ in turns if t is not None}
    cost, audit, lines = best(0, "")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, bad.count("b"), bad.count("d"), bad.count("t"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng, n, first=0):
    roles = ["system"] * (rng.random() < 0.4) + ["user", "assistant"] * n
    rows = [(first + i, roles[i], f"Text {i}.") for i in range(min(n, len(roles)))]
    for _ in range(rng.randrange(4 + n // 6)):
        i = rng.randrange(len(rows))
        turn, role, text = rows[i]
        rows[i:i + 1] = rng.choice([[], [(turn, role, " \n")], [(turn, role, text[:-1])], [(turn, role, text)] * 2, [(turn, "user", text)],
                                    [(turn, "tool", text)], [(None, role, text)], [(turn, "", text + "é")], [(turn, "system", text)]])
        if not rows:
            break
    return rows


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(7)
    talks = {i: made_up(rng, rng.randrange(1, 9), rng.choice([0, 28, -3])) for i in range(300)}
    talks |= {1000 + i: made_up(rng, 100) for i in range(5)}  # several blocks
    talks[2000] = [(None, "user", "a"), (None, "user", ""), (5, "user", "a")]
    rows = [(conv, *turn, "extra") for conv, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    audits = conversations.audit(table)
    digests = dict(map(tuple, conversations.digests(conversations.repair(table, audits)).collect()))
    return talks, {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests[r.conv_id]) for r in audits.collect()}


def test_repairs_equal_those_of_a_full_search(found):
    talks, rows = found
    assert rows == {conv: restated(turns) for conv, turns in talks.items() if turns}


def test_empty_tables_and_nulls(spark):
    kind = "conv_id long, turn long, role string, text string"
    table = spark.createDataFrame([(None, None, None, None), (None, 1, "user", None), (1, 2, None, "x.")], kind)
    audits = conversations.audit(table)
    assert {(r.conv_id, r.blank, r.audit) for r in audits.collect()} == {(None, 2, "DD"), (1, 0, "D")}
    assert conversations.digests(conversations.repair(table, audits)).count() == 2
    none = spark.createDataFrame([], kind)
    assert conversations.digests(conversations.repair(none, conversations.audit(none))).count() == 0


def test_texts_are_shuffled_once(spark):
    table = spark.createDataFrame([(1, 1, "user", "Made up."), (None, 2, "user", "x")], "conv_id long, turn long, role string, text string")
    plan = conversations.repair(table, conversations.audit(table))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_roles_that_no_edits_can_give_are_not_searched(monkeypatch):
    align, tried = conversations.align, []
    monkeypatch.setattr(conversations, "align", lambda turns, roles, bound: tried.append(roles) or align(turns, roles, bound))
    for turns, kinds in (("u.a." * 8, 0), ("sbsdu.a.", 0), ("u.a.s.", 1), ("s.u.a.", 3), ("u.sta.", 3)):
        tried.clear()
        found = conversations.block_audits.__wrapped__(turns)
        assert len([key for key in found if key[0] == "s"]) == kinds
        assert len({(len(roles) % 2, len(roles) == 1) for roles in tried if roles[0] == "s"}) == kinds
