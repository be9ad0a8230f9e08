"""Packing into several lengths: an exact round trip, without padding."""

from __future__ import annotations

import os
import re
from itertools import product

import numpy as np
import pytest

from skiff.llm import tiers, tokens


def check_plan(counts, sizes=tiers.TIERS):
    plan = tiers.plan_tiers(counts, sizes)
    filled, sequences = {}, {}
    for length, count in counts.items():
        for rank in range(count):
            parts = list(plan.parts(length, rank))
            assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts)])[:-1].tolist() and sum(p[1] for p in parts) == length
            for _, n, sequence, offset in parts:
                filled.setdefault(sequence, []).append((offset, n))
    for sequence, parts in filled.items():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        sequences[sequence] = end
    numbers = np.array(sorted(sequences), np.int64)
    assert numbers.tolist() == list(range(len(numbers)))
    contexts = plan.contexts(numbers)
    assert contexts.tolist() == [sequences[n] for n in numbers] and all(c & (c - 1) == 0 for c in contexts.tolist())
    assert sum(c not in sizes for c in contexts) <= 8
    return plan, contexts


@pytest.mark.parametrize("seed", range(25))
def test_plans_fill_every_sequence(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(rng.uniform(1, 7), 1, rng.integers(1, 800)).astype(int) + 1, 2048)
    plan, contexts = check_plan(dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True)))))
    steps = plan.steps(np.arange(len(contexts)), step_tokens=8192)
    assert set(steps[:plan.tier_start[-1]]) == set(range(len(set(steps[:plan.tier_start[-1]]))))
    for step in set(steps[:plan.tier_start[-1]]):
        mine = contexts[steps == step]
        assert len(set(mine)) == 1 and mine.sum() <= 8192


def test_odd_counts():
    check_plan({1: 5000})
    check_plan({2048: 3})
    check_plan({1500: 7})
    assert tiers.plan_tiers({}).full == 0


def test_documents_come_back_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["A few words.", None, "", "", "long text " * 3000, "é <|endoftext|>\n\n x", "same", "same"] + [f"row {i} " * i for i in range(60)]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    found = tiers.pack_tiers(docs, path)
    rows = found.toPandas()
    assert rows.equals(found.toPandas())
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(path)
    want = sorted((i // 2, tuple([*library.encode(t or "", add_special_tokens=False).ids, 1])) for i, t in enumerate(texts))
    assert rows["length"].sum() == sum(len(ids) for _, ids in want)
    assert (rows.groupby("sequence_id")["length"].sum() == rows.groupby("sequence_id")["context"].first()).all()
    pieces = {}
    for r in rows.itertuples():
        pieces.setdefault((r.doc_id, r.start, r.doc_tokens), []).append(tuple(np.frombuffer(r.ids, "<u4").tolist()))
    for doc_id, ids in want:
        at = 0
        while at < len(ids):
            part = next(p for p in pieces[doc_id, at, len(ids)] if ids[at:at + len(p)] == p)
            pieces[doc_id, at, len(ids)].remove(part)
            at += len(part)
    assert not any(pieces.values())
    assert tiers.pack_tiers(docs.limit(0), path).count() == 0


def test_token_ids_are_not_shuffled(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up texts; many have the same length, over several partitions.
    docs = spark.createDataFrame([(i, "word " * (i % 7)) for i in range(900)] + [(None, None), (3, "twice"), (3, "twice")], "doc_id long, text string").repartition(5)
    found = tiers.pack_tiers(docs, path)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    rows = sorted(map(str, found.collect()))
    assert sorted(map(str, found.coalesce(2).collect())) == rows
    places = found.select("sequence_id", "offset").distinct().count()
    assert places == len(rows) >= 903


def test_white_space_is_found_wherever_it_meets():
    for text in map("".join, product("a \n\t\xa0", repeat=5)):
        assert bool(tokens._SPACE_IN_SPACE.search(text)) == bool(re.search(r"\s (?!\S)", text))
        assert bool(tokens._BREAK_IN_SPACE.search(text)) == bool(re.search(r"\s\n|\n\s", text))


def test_words_that_keep_coming_are_merged_once(monkeypatch):
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), max_cached=100)
    merge, merged = encoder.tokenizer.merge, []
    monkeypatch.setattr(encoder.tokenizer, "merge", lambda word: merged.append(word) or merge(word))
    for rare in map("".join, product("abcdefgh", repeat=3)):
        text = f"so the {rare} été"
        assert encoder.encode(text) == encoder.tokenizer.encode(text).tobytes()
    assert merged.count(" the") == merged.count(" été") == 1 and len(merged) == 514
