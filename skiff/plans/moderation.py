"""Moderation jobs over ``lexicon_lines`` and ``message_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skiff.operators import bloom as bl
from skiff.operators import moderation as mod
from skiff.session import ensure_utc
from skiff.sources.tables import read_table
from skiff.sources.words import read_lexicon as parse_lexicon
from skiff.sources.words import rejected_lexicon_lines

FILTER_BITS = 1000
FILTER_HASHES = 1


def _lexicon(spark, data_dir):
    return parse_lexicon(read_table(spark, data_dir, "lexicon_lines"))


def _messages(spark, data_dir):
    ensure_utc(spark)
    return read_table(spark, data_dir, "message_lines").select("received_at", "value")


def _blocked(spark, data_dir):
    return mod.blocked_terms(_lexicon(spark, data_dir))


def _bloom_row(spark, data_dir):
    return bl.bloom_build(_blocked(spark, data_dir), FILTER_BITS, FILTER_HASHES)


def blocked_filter(spark: SparkSession, data_dir: str) -> bl.BloomFilter:
    """The blocked-term filter, built once by a Spark aggregate."""
    return bl.BloomFilter.load(_bloom_row(spark, data_dir))


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid (term, score) rows of the scored term list."""
    return _lexicon(spark, data_dir)


def rejected_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the term list set aside as invalid."""
    return rejected_lexicon_lines(read_table(spark, data_dir, "lexicon_lines"))


def blocked_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms scored -5 or -4."""
    return _blocked(spark, data_dir)


def bloom_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000-bit filter of the blocked terms, as set bit positions."""
    return _bloom_row(spark, data_dir)


def bloom_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter as one packed row: bytes and base64."""
    return bl.bloom_export(_bloom_row(spark, data_dir))


def write_bloom_export(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Publish the packed filter row as a parquet table for other jobs."""
    bloom_export(spark, data_dir).write.mode("errorifexists").parquet(out_path)


def clean_message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat lines with no token hitting the filter."""
    return mod.clean_lines(_messages(spark, data_dir), blocked_filter(spark, data_dir))


def bloom_probe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct chat token, flagged when the filter may hold it."""
    return mod.probe_tokens(_messages(spark, data_dir), blocked_filter(spark, data_dir))


def explode_message_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-space-separated piece of every chat line."""
    return mod.explode_words(_messages(spark, data_dir))


def moderation_filter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped by the filter and how many drops are false alarms."""
    return mod.filter_quality(_messages(spark, data_dir), _blocked(spark, data_dir),
                              blocked_filter(spark, data_dir))


def clean_messages_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a chat line only when a token is exactly a blocked term."""
    return mod.clean_lines_confirmed(_messages(spark, data_dir), _blocked(spark, data_dir))


def clean_messages_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a chat line when a case- and punctuation-normalized token is a
    blocked term."""
    return mod.clean_lines_confirmed(_messages(spark, data_dir), _blocked(spark, data_dir),
                                     normalize=True)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# moderation jobs return; tests compare each job with it.

# Unicode white space, as the token rule defines it.
WHITE_SPACE_CLASS = (r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
TOKEN_PATTERN_SQL = f"'[^{WHITE_SPACE_CLASS}]+'"

LEXICON_SQL = r"""
lex_parts AS (
  SELECT string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), chr(9)) AS p FROM lexicon_lines
),
lexicon AS (
  SELECT DISTINCT p[1] AS term, TRY_CAST(p[2] AS INTEGER) AS score FROM lex_parts
  WHERE len(p) = 2 AND p[1] <> '' AND regexp_full_match(p[2], '[+-]?[0-9]+')
    AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
),
blocked AS (SELECT DISTINCT term FROM lexicon WHERE score IN (-5, -4)),
bits AS (SELECT DISTINCT (('0x' || md5(term))::UHUGEINT % 1000)::INTEGER AS h FROM blocked)
"""

READ_LEXICON_SQL = f"WITH {LEXICON_SQL} SELECT term, score FROM lexicon"

BLOCKED_TERMS_SQL = f"WITH {LEXICON_SQL} SELECT term FROM blocked"

BLOOM_BUILD_SQL = f"""
WITH {LEXICON_SQL}
SELECT 1000 AS m, 1 AS k, coalesce((SELECT list(h ORDER BY h) FROM bits), []) AS set_bits
"""

NUMBERED_LINES_SQL = "numbered AS (SELECT row_number() OVER () AS line_id, received_at, value FROM message_lines)"

LINE_FLAGS_SQL = f"""
{NUMBERED_LINES_SQL},
tokens AS (
  SELECT line_id, unnest(regexp_extract_all(value, {TOKEN_PATTERN_SQL})) AS token
  FROM numbered
),
flags AS (
  SELECT line_id,
         bool_or((('0x' || md5(token))::UHUGEINT % 1000)::INTEGER IN (SELECT h FROM bits)) AS hit,
         bool_or(token IN (SELECT term FROM blocked)) AS exact
  FROM tokens GROUP BY line_id
),
lines AS (
  SELECT m.received_at, m.value, coalesce(f.hit, false) AS hit, coalesce(f.exact, false) AS exact
  FROM numbered m LEFT JOIN flags f ON f.line_id = m.line_id
)
"""

CLEAN_MESSAGE_LINES_SQL = f"""
WITH {LEXICON_SQL}, {LINE_FLAGS_SQL}
SELECT received_at, value FROM lines WHERE NOT hit
"""

CLEAN_MESSAGES_CONFIRMED_SQL = f"""
WITH {LEXICON_SQL}, {LINE_FLAGS_SQL}
SELECT received_at, value FROM lines WHERE NOT exact
"""

CLEAN_MESSAGES_NORMALIZED_SQL = f"""
WITH {LEXICON_SQL}, {NUMBERED_LINES_SQL},
tokens AS (
  SELECT line_id,
         regexp_replace(lower(unnest(regexp_extract_all(value, {TOKEN_PATTERN_SQL}))),
                        '^[^\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+$', '', 'g') AS token
  FROM numbered
),
dirty AS (SELECT DISTINCT line_id FROM tokens WHERE token IN (SELECT lower(term) FROM blocked))
SELECT received_at, value FROM numbered WHERE line_id NOT IN (SELECT line_id FROM dirty)
"""

EXPLODE_MESSAGE_WORDS_SQL = "SELECT unnest(string_split(value, ' ')) AS word FROM message_lines"

BLOOM_PROBE_TOKENS_SQL = f"""
WITH {LEXICON_SQL}
SELECT token, (('0x' || md5(token))::UHUGEINT % 1000)::INTEGER IN (SELECT h FROM bits) AS flagged
FROM (SELECT DISTINCT unnest(regexp_extract_all(value, {TOKEN_PATTERN_SQL})) AS token FROM message_lines)
"""

MODERATION_FILTER_QUALITY_SQL = f"""
WITH {LEXICON_SQL}, {LINE_FLAGS_SQL},
toks AS (
  SELECT DISTINCT unnest(regexp_extract_all(value, {TOKEN_PATTERN_SQL})) AS token FROM message_lines
)
SELECT count(*) AS lines, count(*) FILTER (WHERE NOT hit) AS kept, count(*) FILTER (WHERE hit) AS dropped,
       count(*) FILTER (WHERE hit AND exact) AS exact_hits,
       count(*) FILTER (WHERE hit AND NOT exact) AS false_drops,
       (SELECT count(*) FROM toks) AS distinct_tokens,
       (SELECT count(*) FROM toks
         WHERE (('0x' || md5(token))::UHUGEINT % 1000)::INTEGER IN (SELECT h FROM bits)) AS flagged_tokens,
       (SELECT count(*) FROM toks WHERE token IN (SELECT term FROM blocked)) AS blocked_tokens
FROM lines
"""

REJECTED_LEXICON_LINES_SQL = r"""
WITH parts AS (
  SELECT line, string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), chr(9)) AS p FROM lexicon_lines
)
SELECT line FROM parts
WHERE NOT (len(p) = 2 AND p[1] <> '' AND regexp_full_match(p[2], '[+-]?[0-9]+')
           AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL)
"""


def blocked_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many chat lines contain each blocked term as an exact token."""
    return mod.term_hits(_messages(spark, data_dir), _blocked(spark, data_dir))


BLOCKED_TERM_HITS_SQL = f"""
WITH {LEXICON_SQL}, {NUMBERED_LINES_SQL},
tokens AS (
  SELECT DISTINCT line_id, unnest(regexp_extract_all(value, {TOKEN_PATTERN_SQL})) AS token FROM numbered
)
SELECT token AS term, count(*) AS lines FROM tokens WHERE token IN (SELECT term FROM blocked) GROUP BY 1
"""
