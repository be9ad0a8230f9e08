"""The corpus operators applied to the tables of a data folder.

Each function takes a session and the folder, and returns one row per row of
its table (packing: per piece), with the operator's findings as plain columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm import archives, credentials, decontamination, embeddings, language, packing, pages, quality, simhash, tiers, tokens
from skiff.session import run_folder
from skiff.sources.tables import read_table

LONG_DOCUMENT_TOKENS = 512


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 low quality, 2 good. Those
    more likely than not to be above toxic are kept."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    model = quality.train(docs.select("doc_id", "text").join(labels.select("doc_id", grade.alias("grade")), "doc_id"))
    found = docs.select("doc_id", quality.graded(model, at_least=1).alias("found"))
    return found.select("doc_id", F.col("found.grade").alias("expected_grade"), F.col("found.tail").alias("tail_probability"),
                        (F.col("found.tail") >= 0.5).alias("kept"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = read_table(spark, data_dir, "pages").select("page_id", "url", pages.main_text().alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicates(read_table(spark, data_dir, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = tokens.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    places = F.flatten(F.transform("passages", lambda p: F.sequence(p["start"], p["end"] - 1)))
    items = F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string")))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it is read back from the WARC files written for them."""
    folder = run_folder(spark, "archives")
    archives.write_archive(read_table(spark, data_dir, "pages"), folder)
    return archives.read_archive(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's pieces in sequences of 2048 tokens."""
    return packed(read_table(spark, data_dir, "documents"), max_cached=1_000_000, texts_at_once=tokens.TEXTS_AT_ONCE).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def packed(docs: DataFrame, **memory: int) -> DataFrame:
    """The pieces of ``docs`` with their token ids and their places in packed
    sequences. The ids are stored and shuffled in compressed form. ``memory``
    may hold max_cached and texts_at_once of ``packing.token_pieces``."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), deflated=True, **memory)
    return packing.pack(pieces).withColumn("ids", packing.inflate("ids"))


def tiered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's pieces in sequences of 256 to 2048 tokens."""
    found = tiers.pack_tiers(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and places."""
    found = credentials.credential_spans(read_table(spark, data_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*credentials.STRONG))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[_count_kind(kind).alias(f"n_{kind}") for kind in credentials.STRONG],
        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that has not seen the
    third of the documents marked held_out."""
    docs = read_table(spark, data_dir, "documents")
    network = language.train(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.predicted(network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
