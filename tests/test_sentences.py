"""The learned sentence splitter."""

from __future__ import annotations

import gc

from pyspark.sql import functions as F

from skiff.operators import sentences
from skiff.sources.tables import read_table

# Made-up texts; a bar ends a sentence.
TEXTS = ["Dr. Gray met Mr. Hall.| They spoke.| Then Dr. Gray left.|", "Mr. Hall came.| \"Who is Dr. Moss?\"| Nobody knew.|",
         "He saw Dr. Moss at noon.| Mr. Gray saw them.|"]


def printed_words(texts):
    return [(f"T{i}", n, word.rstrip("|"), word.endswith("|")) for i, text in enumerate(texts) for n, word in enumerate(text.split())]


def test_abbreviations_stay_in_their_sentence(spark):
    splitter = sentences.train(spark.createDataFrame(printed_words(TEXTS), "doc_id string, position long, word string, ends_sentence boolean"))
    stories = spark.createDataFrame([("A", "We like Dr. Gray. He's kind!\n\nTitle\n \nMr. Moss isn't"), ("B", None), ("C", " . \n")], "doc_id string, text string")
    rows = sentences.split_sentences(stories, splitter).orderBy("doc_id", "sentence_no").collect()
    assert [(r.doc_id, r.sentence_no, " ".join(r.words)) for r in rows] == [
        ("A", 0, "We like Dr Gray"), ("A", 1, "He's kind"), ("A", 2, "Title"), ("A", 3, "Mr Moss isn't")]


def test_nothing_learned_still_splits(spark):
    none = spark.createDataFrame([], "doc_id string, position long, word string, ends_sentence boolean")
    assert sentences.train(none).split("One. Two") == [["One"], ["Two"]]
    assert sentences.holdout_errors(none).first().marks == 0


def test_fewer_errors_than_sparks_splitter(spark, sf0001):
    words = read_table(spark, sf0001, "split_words")
    found = sentences.holdout_errors(words).first()
    texts = words.where(F.crc32("doc_id") % 5 == 0).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "word", "ends_sentence"))).alias("w"))
    row = texts.select(F.size(F.sentences(F.array_join("w.word", " "))).alias("spark"),
                       F.size(F.filter("w", lambda w: w["ends_sentence"])).alias("true")).agg(
        F.sum(F.abs(F.col("spark") - F.col("true"))).alias("errors")).first()
    assert found.errors < min(row.errors, found.rule_errors) and found.errors < 0.05 * found.marks


def test_the_words_of_few_texts_are_held_at_once(spark):
    class Counting(sentences.SentenceSplitter):
        def split(self, text):
            if text == "last":
                return [[str(sum(type(o) is list and o == [["One"]] for o in gc.get_objects()))]]
            return [[text]]

    stories = spark.range(2000).selectExpr("cast(id as string) as doc_id", "if(id = 1999, 'last', 'One') as text").coalesce(1)
    rows = sentences.split_sentences(stories, Counting([])).collect()
    held = [int(r.words[0]) for r in rows if r.doc_id == "1999"]
    assert len(rows) == 2000 and held[0] < 500
