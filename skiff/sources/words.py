"""Word lists and lexicons read from line tables."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.functions.numbers import parse_int, strip_ws


def stop_words(lines: DataFrame) -> DataFrame:
    """Distinct stop words, lines taken exactly (no trimming); the empty line
    is not a word."""
    return lines.where(F.col("line") != "").select(F.col("line").alias("word")).distinct()


def _lexicon_fields(lines: DataFrame) -> DataFrame:
    s = strip_ws(F.col("line"))
    parts = F.split(s, "\t", -1)
    term = F.get(parts, 0)
    score = parse_int(F.get(parts, 1))
    valid = (F.size(parts) == 2) & (term != "") & score.isNotNull()
    return lines.select("line", term.alias("term"), score.alias("score"), valid.alias("valid"))


def read_lexicon(lines: DataFrame) -> DataFrame:
    """Distinct valid ``term<TAB>score`` lines as (term, score). A valid line,
    once stripped of surrounding white space, has exactly one tab, a non-empty
    term and an optionally signed integer score."""
    return (_lexicon_fields(lines).where("valid").select("term", "score").distinct())


def rejected_lexicon_lines(lines: DataFrame) -> DataFrame:
    """Lines of the term list that are set aside as invalid."""
    return _lexicon_fields(lines).where(~F.col("valid")).select("line")


def read_corpus_files(spark, folder: str) -> DataFrame:
    """One row per regular file directly in ``folder``: doc_id is the file
    name, text the whole file decoded as UTF-8 (malformed bytes become U+FFFD). Spark's file scan skips
    zero-length files, so the file listing (which Spark already holds on the
    driver) is joined back to give empty files an empty text."""
    files = spark.read.format("binaryFile").load(folder)
    base = re.sub("^[a-z0-9]+:/+", "/", folder.rstrip("/"))
    listed = spark.createDataFrame([(unquote(p),) for p in files.inputFiles()], "path string")

    def direct(df: DataFrame) -> DataFrame:
        return df.where(F.regexp_replace(F.col("path"), "/[^/]*$", "").endswith(base))

    def name(df: DataFrame) -> DataFrame:
        return direct(df).withColumn("doc_id", F.element_at(F.split("path", "/"), -1))

    contents = name(files).select("doc_id", F.make_valid_utf8(F.col("content").cast("string")).alias("text"))
    return (name(listed).select("doc_id").join(contents, "doc_id", "left")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
