"""Credentials in texts: single tokens, and parts that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiff.llm.common import stored
from skiff.session import lookup_side

SCOPE_CHARS = 200
MASK = "[secret]"

# Java patterns. An assignment counts if its value has 12 characters or more.
ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MIN_VALUE = 12
ACCESS_ID = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# Weak on their own: reported only beside a part that completes them.
SECRET = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+"""

# In the order in which spans with equal starts are listed.
PATTERNS = {"assign": ASSIGNMENT, "access": ACCESS_ID, "hex": HEX, "secret": SECRET, "endpoint": ENDPOINT}
STRONG = ("assign", "access", "hex")
COMPLETED_BY = {"secret": ("access",), "endpoint": ("access", "assign")}


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    """For each match: the characters before it since the last one, its own
    length, and whether it counts."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    counts = (lambda m: F.length(F.regexp_extract(m, pattern, 2)) >= MIN_VALUE) if pattern == ASSIGNMENT else (lambda m: F.lit(True))
    pairs = F.zip_with(before, found, lambda b, m: F.struct(
        F.length(b).alias("gap"), F.length(m).alias("size"), counts(m).alias("counts")))
    return F.when(possible & text.rlike(pattern), pairs)


def credential_spans(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """(doc_id, text_key, spans) for every row of ``docs`` (doc_id, text).

    spans holds (kind, start, end) in characters, sorted by start and then kind;
    it is empty for null, empty and clean texts. Assignments, access identifiers
    and long hexadecimal tokens always count. A bare 40-character secret counts
    only within ``scope`` characters of an access identifier, an endpoint only
    so near to an identifier or an assigned secret. text_key identifies the text."""
    text = F.col("text")
    strong = {k: _matches(text, PATTERNS[k], F.contains(text, F.lit("AKIA")) if k == "access" else F.lit(True)) for k in STRONG}
    rows = docs.select(F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row"), *[c.alias(k) for k, c in strong.items()])
    for kind, partners in COMPLETED_BY.items():
        beside = F.lit(False)
        for partner in partners:
            beside = beside | F.col(partner).isNotNull()
        rows = rows.withColumn(kind, _matches(text, PATTERNS[kind], beside))
    rows = stored(rows.select("row", "doc_id", F.array(F.xxhash64("text"), F.xxhash64("text", F.lit(1))).alias("text_key"),
                              *PATTERNS))
    spans = None
    for order, kind in enumerate(PATTERNS):
        part = rows.where(F.col(kind).isNotNull()).select("row", F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                                                          F.posexplode(kind).alias("nth", "match"))
        spans = part if spans is None else spans.unionByName(part)
    so_far = Window.partitionBy("row", "order").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(so_far)
    spans = stored(spans.withColumn("end", end).where("match.counts").select(
        "row", "order", "kind", (F.col("end") - F.col("match.size")).alias("start"), "end"))
    kept = spans.where(F.col("kind").isin(*STRONG)).unionByName(_completed(spans, scope))
    lists = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "order", "kind", "end"))).alias("spans"))
    lists = lists.select(F.col("row").alias("of"), F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))
    none = F.from_json(F.lit("[]"), "array<struct<kind:string,start:bigint,end:bigint>>")
    return rows.join(lists, rows["row"] == lists["of"], "left").select("doc_id", "text_key", F.coalesce("spans", none).alias("spans"))


def _completed(spans: DataFrame, scope: int) -> DataFrame:
    """Weak spans with a completing part at most ``scope`` characters away: an
    interval join on the text and on stretches of that length."""
    fits = F.lit(False)
    for kind, partners in COMPLETED_BY.items():
        fits = fits | ((F.col("kind") == kind) & F.col("partner").isin(*partners))
    near = (F.col("start") <= F.col("partner_end") + scope) & (F.col("partner_start") <= F.col("end") + scope)
    stretch = lambda c: F.floor(F.col(c) / scope)
    partners = spans.where(F.col("kind").isin(*STRONG)).select(
        "row", F.col("kind").alias("partner"), F.col("start").alias("partner_start"), F.col("end").alias("partner_end"),
        F.explode(F.sequence(stretch("start") - 1, stretch("end") + 1)).alias("stretch"))
    weak = spans.where(~F.col("kind").isin(*STRONG)).withColumn(
        "stretch", F.explode(F.sequence(stretch("start"), stretch("end"))))
    return weak.join(partners, ["row", "stretch"]).where(fits & near).select(spans.columns).distinct()


def redact(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """``docs`` with every credential span of text replaced by ``[secret]`` and
    n_chars, where there is one, brought up to date. All rows stay."""
    found = credential_spans(docs, scope).where("size(spans) > 0").select("text_key", "spans").dropDuplicates(["text_key"])
    found = lookup_side(stored(found.select(F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))))
    text, own = F.coalesce(F.col("text").cast("string"), F.lit("")), F.col("_row.text")
    rows = docs.select(F.struct("*").alias("_row"), F.array(F.xxhash64(text), F.xxhash64(text, F.lit(1))).alias("_of"))
    joined = rows.join(found, F.col("_of") == F.col("_key"), "left")

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(own, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"], F.struct(span["end"].alias("at"), F.concat(done["out"], gap, F.lit(MASK)).alias("out"))
                      ).otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out")))

    masked = F.aggregate("_spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), step,
                         lambda done: F.concat(done["out"], F.substring(own, done["at"] + 1, F.length(own))))
    out = joined.withColumn("_text", F.when(F.col("_spans").isNotNull(), masked).otherwise(own))
    new = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("_spans").isNotNull(), F.length("_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("_row.n_chars"))
    return out.select(*[new.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns])
