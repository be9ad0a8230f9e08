"""Chat-line moderation: drop lines with a blocked token.

The filter answers "maybe blocked" or "surely clean" per token, inside the
scan. Exact matching tests tokens against a hashed IN-list when a count
proves the term list small, again inside the scan; larger term lists are
joined with the tokens of distinct line values, so repeats of a line share
one check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.functions.text import line_tokens, normalize_token, space_pieces
from skiff.operators.bloom import BloomFilter
from skiff.session import lookup_side

BLOCKED_SCORES = (-5, -4)


def blocked_terms(lexicon: DataFrame, scores=BLOCKED_SCORES) -> DataFrame:
    """Distinct terms whose score is one of ``scores``."""
    return lexicon.where(F.col("score").isin(list(scores))).select("term").distinct()


def clean_lines(lines: DataFrame, bloom: BloomFilter, col: str = "value") -> DataFrame:
    """Lines none of whose white-space tokens hits the filter, unchanged.
    Empty lines have no token and pass."""
    return lines.where(~bloom.any_hit(line_tokens(F.col(col))))


def explode_words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per single-space-separated piece of every line."""
    return lines.select(F.explode(space_pieces(F.col(col))).alias("word"))


def probe_tokens(lines: DataFrame, bloom: BloomFilter, col: str = "value") -> DataFrame:
    """Every distinct token with whether the filter flags it."""
    tokens = lines.select(F.explode(line_tokens(F.col(col))).alias("token")).distinct()
    return tokens.withColumn("flagged", bloom.might_contain(F.col("token")))


def _exact_dirty_values(candidates: DataFrame, terms: DataFrame, normalize: bool,
                        col: str = "value") -> DataFrame:
    """Distinct line values having a token equal to a term."""
    tok = F.explode(line_tokens(F.col(col)))
    exploded = candidates.select(col).distinct().select(col, tok.alias("token"))
    if normalize:
        exploded = exploded.withColumn("token", normalize_token(F.col("token")))
    t = lookup_side(terms.select(F.col("term").alias("token")).distinct())
    return exploded.join(t, "token", "left_semi").select(col).distinct()


# Term lists up to this size are matched as a hashed IN-list inside the
# scan (one pass, no join); larger lists are joined with the lines' tokens.
INLINE_TERM_LIMIT = 50_000


def _inline_terms(terms: DataFrame):
    """The distinct terms as a Python list when a count proves the list
    small, else None."""
    distinct = terms.select("term").distinct()
    if distinct.limit(INLINE_TERM_LIMIT + 1).count() > INLINE_TERM_LIMIT:
        return None
    return [r["term"] for r in distinct.collect()]


def _tokens(col: str, normalize: bool):
    toks = line_tokens(F.col(col))
    return F.transform(toks, normalize_token) if normalize else toks


def clean_lines_confirmed(lines: DataFrame, terms: DataFrame, normalize: bool = False,
                          col: str = "value") -> DataFrame:
    """Drop a line only if a token equals a term exactly (``normalize``:
    lower-cased and stripped of surrounding non-letters/digits, against
    lower-cased terms)."""
    match_terms = terms.select(F.lower("term").alias("term")) if normalize else terms
    inline = _inline_terms(match_terms)
    if inline is not None:
        if not inline:
            return lines
        return lines.where(~F.exists(_tokens(col, normalize), lambda t: t.isin(inline)))
    dirty = _exact_dirty_values(lines, match_terms, normalize, col)
    return lines.join(dirty, col, "left_anti").select(*lines.columns)


def filter_quality(lines: DataFrame, terms: DataFrame, bloom: BloomFilter,
                   col: str = "value") -> DataFrame:
    """Lines kept and dropped by the filter, drops confirmed by an exact
    term, and distinct, flagged and blocked token counts.

    With a small term list this is one scan: each line emits one line entry
    (dropped, confirmed) and one entry per token; a grouped count on
    (kind, token) yields the distinct tokens, and the line entries collapse
    map-side into one row per task."""
    inline = _inline_terms(terms)
    if inline is None:
        return _filter_quality_joined(lines, terms, bloom, col)
    toks = lines.select(line_tokens(F.col(col)).alias("_toks"))
    exact = F.exists(F.col("_toks"), lambda t: t.isin(inline)) if inline else F.lit(False)
    flags = toks.select("_toks", bloom.any_hit(F.col("_toks")).alias("_dropped")).withColumn(
        "_exact", F.col("_dropped") & exact)
    no_int = F.lit(None).cast("int")
    entries = F.concat(
        F.array(F.struct(F.lit("line").alias("kind"), F.lit(None).cast("string").alias("token"),
                         F.col("_dropped").cast("int").alias("dropped"),
                         F.col("_exact").cast("int").alias("exact"))),
        F.transform(F.col("_toks"), lambda t: F.struct(F.lit("token").alias("kind"), t.alias("token"),
                                                        no_int.alias("dropped"), no_int.alias("exact"))))
    groups = (flags.select(F.inline(entries)).groupBy("kind", "token")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("dropped").alias("d"), F.sum("exact").alias("e")))
    is_line = F.col("kind") == "line"
    is_token = F.col("kind") == "token"
    blocked = F.col("token").isin(inline) if inline else F.lit(False)
    counts = groups.agg(
        F.coalesce(F.sum(F.when(is_line, F.col("n"))), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(is_line, F.col("d"))), F.lit(0)).cast("long").alias("dropped"),
        F.coalesce(F.sum(F.when(is_line, F.col("e"))), F.lit(0)).cast("long").alias("exact_hits"),
        F.count(F.when(is_token, 1)).alias("distinct_tokens"),
        F.count(F.when(is_token & bloom.might_contain(F.col("token")), 1)).alias("flagged_tokens"),
        F.count(F.when(is_token & blocked, 1)).alias("blocked_tokens"))
    return counts.select("lines", (F.col("lines") - F.col("dropped")).alias("kept"), "dropped", "exact_hits",
                         (F.col("dropped") - F.col("exact_hits")).alias("false_drops"),
                         "distinct_tokens", "flagged_tokens", "blocked_tokens")


def _filter_quality_joined(lines: DataFrame, terms: DataFrame, bloom: BloomFilter,
                   col: str = "value") -> DataFrame:
    """filter_quality for term lists too large to inline: dropped lines
    are confirmed by a join, and line and token flags are stacked and
    counted in one aggregate."""
    flagged_lines = lines.withColumn("dropped", bloom.any_hit(line_tokens(F.col(col))))
    # only dropped lines meet the join; kept lines pass through unshuffled
    dirty = _exact_dirty_values(flagged_lines.where("dropped"), terms, normalize=False, col=col)
    confirmed = (flagged_lines.where("dropped")
                 .join(dirty.withColumn("exact", F.lit(True)), col, "left")
                 .unionByName(flagged_lines.where(~F.col("dropped")).withColumn("exact", F.lit(None))))
    line_flags = (confirmed
                  .select(F.lit("line").alias("kind"), "dropped",
                          (F.col("dropped") & F.coalesce("exact", F.lit(False))).alias("exact"),
                          F.lit(None).cast("boolean").alias("flagged"),
                          F.lit(None).cast("boolean").alias("blocked")))
    t = lookup_side(terms.select(F.col("term").alias("token"), F.lit(True).alias("blocked")).distinct())
    token_flags = (probe_tokens(lines, bloom, col).join(t, "token", "left")
                   .select(F.lit("token").alias("kind"),
                           F.lit(None).cast("boolean").alias("dropped"),
                           F.lit(None).cast("boolean").alias("exact"),
                           "flagged", F.coalesce("blocked", F.lit(False)).alias("blocked")))
    is_line = F.col("kind") == "line"
    is_token = F.col("kind") == "token"
    counts = line_flags.unionByName(token_flags).agg(
        F.count(F.when(is_line, 1)).alias("lines"),
        F.count(F.when(is_line & ~F.col("dropped"), 1)).alias("kept"),
        F.count(F.when(is_line & F.col("dropped"), 1)).alias("dropped"),
        F.count(F.when(is_line & F.col("exact"), 1)).alias("exact_hits"),
        F.count(F.when(is_token, 1)).alias("distinct_tokens"),
        F.count(F.when(is_token & F.col("flagged"), 1)).alias("flagged_tokens"),
        F.count(F.when(is_token & F.col("blocked"), 1)).alias("blocked_tokens"))
    return counts.select("lines", "kept", "dropped", "exact_hits",
                         (F.col("dropped") - F.col("exact_hits")).alias("false_drops"),
                         "distinct_tokens", "flagged_tokens", "blocked_tokens")


def term_hits(lines: DataFrame, terms: DataFrame, col: str = "value") -> DataFrame:
    """Per blocked term: chat lines (repeats counted) having a token exactly
    equal to it. Lines are first reduced to distinct values with their copy
    counts, so a line repeated many times is tokenized once."""
    inline = _inline_terms(terms)
    if inline is not None:
        if not inline:
            return terms.select("term").limit(0).withColumn("lines", F.lit(0).cast("long"))
        lines = lines.where(F.exists(line_tokens(F.col(col)), lambda t: t.isin(inline)))
    per_value = lines.groupBy(col).agg(F.count(F.lit(1)).alias("copies"))
    tokens = per_value.select("copies", F.explode(F.array_distinct(line_tokens(F.col(col)))).alias("term"))
    if inline is not None:
        hits = tokens.where(F.col("term").isin(inline))
    else:
        hits = tokens.join(lookup_side(terms.select("term").distinct()), "term", "left_semi")
    return hits.groupBy("term").agg(F.sum("copies").cast("long").alias("lines"))


def daily_filter_quality(lines: DataFrame, terms: DataFrame, bloom: BloomFilter,
                         col: str = "value") -> DataFrame:
    """Per UTC date of arrival: lines, those that pass the filter, those it drops,
    and how many drops an exact term confirms."""
    inline = _inline_terms(terms)
    flagged = lines.select(F.to_date("received_at").alias("day"), col, bloom.any_hit(line_tokens(F.col(col))).alias("_hit"))
    if inline is not None:
        exact = F.exists(line_tokens(F.col(col)), lambda t: t.isin(inline)) if inline else F.lit(False)
        counted = flagged.select("day", "_hit", (F.col("_hit") & exact).alias("_exact"), F.lit(1).alias("_n"))
    else:
        dirty = _exact_dirty_values(flagged.where("_hit"), terms, normalize=False, col=col)
        copies = flagged.groupBy("day", col, "_hit").agg(F.count(F.lit(1)).alias("_n"))
        counted = copies.join(dirty.withColumn("_exact", F.lit(True)), col, "left")
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")
    sums = counted.groupBy("day").agg(total(F.lit(True)).alias("lines"), total(~F.col("_hit")).alias("passed"),
                                      total(F.col("_exact")).alias("confirmed"))
    return sums.select("day", "lines", "passed", (F.col("lines") - F.col("passed")).alias("dropped"), "confirmed")
