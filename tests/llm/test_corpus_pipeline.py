"""The stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skiff.llm import queries
from skiff.llm.tokens import TokenEncoder

LEAK = "amber river lantern meadow copper north quiet stone field cloud over the hill"
STORY = " ".join(f"word{i} walks home" for i in range(60))
# Made-up documents, one of them with an invented credential.
ROWS = [(1, STORY), (2, STORY), (3, f"They asked: {LEAK}. Nobody knew."), (4, 'my password = "Zx81Zx81Zx81Zx81" is new'),
        (5, None), (6, ""), (7, "12 345 !"), (8, "a plain line about nothing much"), (8, "a plain line about nothing much")]


@pytest.fixture()
def tables(spark, scratch_dir):
    def write(rows):
        docs = spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, n_chars long")
        for name in ("_key", "_spans", "_row", "fingerprint", "row", "length"):  # names that the stages use themselves
            docs = docs.withColumn(name, F.lit("own"))
        folder = f"{scratch_dir}/{len(rows)}"
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        return folder, docs
    return write


def test_each_stage_takes_effect(spark, tables):
    folder, docs = tables(ROWS)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns
        left[name] = sorted(r.doc_id for r in docs.collect())
    assert left == {"language_id": [1, 2, 3, 4, 8, 8], "near_duplicates": [1, 3, 4, 8], "decontamination": [1, 4, 8], "secrets": [1, 4, 8]}
    masked = docs.where("doc_id = 4").first()
    assert masked.text == 'my [secret]" is new' and masked.n_chars == len(masked.text) and masked._key == "own"


def test_whole_run_packs_what_is_left(spark, tables):
    pieces = corpus_pipeline.run(spark, tables(ROWS)[0]).collect()
    assert sorted(p.doc_id for p in pieces) == [1, 4, 8] and {p.sequence_id for p in pieces} == {pieces[0].sequence_id}
    assert corpus_pipeline.run(spark, tables([])[0]).count() == 0


def test_packed_pieces_hold_their_tokens(spark, tables):
    docs = tables(ROWS)[1].where("doc_id in (1, 8)")
    encoder = TokenEncoder(queries.tokenizer_file("word_bpe_49k.json"))
    expected = sorted((r.doc_id, encoder.encode(r.text) + bytes(4)) for r in docs.collect())
    found = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted((p.doc_id, bytes(p.ids)) for p in found) == expected
    assert all(len(p.ids) == 4 * p.length for p in found)
