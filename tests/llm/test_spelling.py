"""Spelling variants against a comparison of all words. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from skiff.llm import spelling


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in letters)


def restated(occurrences, ratio=10):
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= 7 and n >= 2}
    letters = {c for w in counts for c in w}
    near = {w: {o for o in edits(w, letters) if o in counts and o != w} for w in counts}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = top if top and counts[top] >= ratio * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, n, len(near[w]), form[w], counts.get(form[w]), root))
    return rows


def made_up(rng):
    """Words over few letters, so that bigrams repeat, and chains of rarer and rarer variants."""
    words = ["".join(rng.choices("abé\U0001F600"[:rng.choice([1, 2, 3, 4])], k=rng.randrange(5, 10))) for _ in range(900)]
    words += ["lanterns"] * 3000 + ["lanternsx"] * 150 + ["lanternsxy"] * 7
    return words + [w for w in words for _ in range(rng.choice([0, 1, 15]))]


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_those_of_all_comparisons(spark, seed):
    words = made_up(random.Random(seed))
    found = spelling.group_variants(spark.createDataFrame([(w, 1, "x") for w in words], "word string, n long, root string"))
    rows = [(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == restated(words)
    assert any(r[3] and r[5] != r[3] for r in rows)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été À-la LA CARTE×2 o'clock"), (2, None), (3, ""), (None, "x")], "doc_id long, text string")
    assert Counter({r.word: r.n for r in spelling.words_of(docs).collect()}) == Counter(["Été", "À", "la", "la", "carte×", "o", "clock", "x"])
    assert spelling.group_variants(spelling.words_of(docs.limit(0))).count() == 0
