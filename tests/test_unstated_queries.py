"""Queries whose result SQL cannot state exactly: approximate counts against
exact counts, the tagger on held-out texts, sentence splitting on hand-made
text."""

from __future__ import annotations

import pytest

from skiff.operators import sentences, tagger
from skiff.plans import clicks
from skiff.sources.tables import read_table
from tests.compare import duck


def _within(estimate, exact, share=0.1):
    return abs(estimate - exact) <= share * exact


def test_approx_distinct_senders(spark, sf001):
    exact = duck(sf001).execute(clicks.EXACT_DISTINCT_SENDERS_SQL).fetchall()[0][0]
    assert _within(clicks.approx_distinct_senders(spark, sf001).first().estimate, exact)


@pytest.mark.parametrize("job,sql", [
    (clicks.distinct_senders_per_query, clicks.EXACT_SENDERS_PER_QUERY_SQL),
    (clicks.distinct_senders_per_day, clicks.EXACT_SENDERS_PER_DAY_SQL),
    (clicks.running_distinct_senders, clicks.EXACT_RUNNING_SENDERS_SQL),
], ids=["per_query", "per_day", "running"])
def test_keyed_estimates_within_bound(spark, sf001, job, sql):
    exact = {k: v for k, v in duck(sf001).execute(sql).fetchall()}
    got = {r[0]: r[1] for r in job(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_split_sentences_on_made_up_text(spark):
    stories = spark.createDataFrame([("D", "Hello there. How are you? Fine!"), ("E", "")],
                                    "doc_id string, text string")
    rows = sentences.split_sentences(stories, sentences.SentenceSplitter([])).collect()
    assert [(r.doc_id, r.sentence_no, r.words) for r in rows] == [
        ("D", 0, ["Hello", "there"]), ("D", 1, ["How", "are", "you"]), ("D", 2, ["Fine"])]


def test_tagger_uses_the_words_around(spark):
    # Made-up texts: "run" is a noun after "a" and a verb after "we"; "zzz" is in none of them.
    texts = ["a/DT run/NN", "we/PRP run/VB", "a/DT walk/NN", "we/PRP see/VB", "a/DT run/NN"]
    rows = [(str(i), j, *pair.split("/")) for i, text in enumerate(texts) for j, pair in enumerate(text.split())]
    columns = "doc_id string, position int, word string"
    model = tagger.train(spark.createDataFrame([*rows, rows[0], ("9", 0, None, "NN")], columns + ", tag string"))
    words = spark.createDataFrame([(doc, i, word) for doc in ("we run", "a run", "a zzz", "we zzz")
                                   for i, word in enumerate(doc.split())], columns)
    found = {(r.doc_id, r.position): r.tag for r in tagger.tag_in_context(words, model).collect()}
    assert [found[doc, 1] for doc in ("we run", "a run", "a zzz", "we zzz")] == ["VB", "NN", "NN", "VB"]
    untrained = tagger.train(spark.createDataFrame([], columns + ", tag string"))
    assert {r.tag for r in tagger.tag_in_context(words, untrained).collect()} == {"NN"}
