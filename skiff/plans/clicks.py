"""Unique-sender jobs over the click log (``click_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiff.operators import blocked_filter
from skiff.operators import sketches as sk
from skiff.session import ensure_utc, run_folder
from skiff.sources.feeds import parse_click_lines as parse_lines
from skiff.sources.tables import read_table


def _clicks(spark, data_dir):
    ensure_utc(spark)
    return parse_lines(read_table(spark, data_dir, "click_lines"))


def parse_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click lines as event time, sender and query."""
    return _clicks(spark, data_dir)


def hll_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog registers of the distinct senders."""
    return sk.hll_registers(_clicks(spark, data_dir), "sender")


def hll_registers_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog registers of the distinct senders of each query."""
    clicks = _clicks(spark, data_dir).where(F.col("query").isNotNull())
    return sk.hll_registers(clicks, "sender", keys=("query",))


def distinct_senders_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders estimated from the HyperLogLog registers."""
    return sk.hll_estimate(hll_registers(spark, data_dir))


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct senders, in bounded memory."""
    return sk.approx_distinct(_clicks(spark, data_dir), "sender")


def distinct_senders_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct senders of each query."""
    return sk.approx_distinct(_clicks(spark, data_dir), "sender", keys=("query",))


def distinct_senders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct senders per UTC day of event time."""
    # a null time gives a null day, which the key filter drops
    clicks = _clicks(spark, data_dir).withColumn("day", F.to_date("ts"))
    return sk.approx_distinct(clicks, "sender", keys=("day",))


def running_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative distinct senders, reported per hour of event time."""
    return sk.running_distinct(_clicks(spark, data_dir), "sender", "ts", "hour")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# click jobs return; tests compare each job with it.

PARSED_CLICKS_SQL = r"""
f AS (
  SELECT received_at,
         string_split(regexp_replace(value, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), ' ') AS p
  FROM click_lines
),
clicks AS (
  SELECT received_at,
    CASE WHEN regexp_full_match(p[2] || ' ' || regexp_replace(p[3], ',$', ''),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
         THEN TRY_CAST(p[2] || ' ' || regexp_replace(p[3], ',$', '') AS TIMESTAMP) END AS ts,
    nullif(p[5], '') AS sender, nullif(p[8], '') AS query
  FROM f
),
hashed AS (
  SELECT query, ('0x' || substr(sha1(sender), 1, 15))::BIGINT AS x FROM clicks WHERE sender IS NOT NULL
),
ranked AS (
  SELECT query, (x >> 50)::INTEGER AS register,
         CASE WHEN (x & 1125899906842623) = 0 THEN 51
              ELSE 51 - length(bin(x & 1125899906842623)) END AS rank
  FROM hashed
)
"""

PARSE_CLICK_LINES_SQL = f"WITH {PARSED_CLICKS_SQL} SELECT received_at, ts, sender, query FROM clicks"

HLL_REGISTERS_SQL = f"""
WITH {PARSED_CLICKS_SQL}
SELECT register, max(rank)::INTEGER AS rank FROM ranked GROUP BY register
"""

HLL_REGISTERS_BY_QUERY_SQL = f"""
WITH {PARSED_CLICKS_SQL}
SELECT query, register, max(rank)::INTEGER AS rank FROM ranked WHERE query IS NOT NULL
GROUP BY query, register
"""

DISTINCT_SENDERS_ESTIMATE_SQL = f"""
WITH {PARSED_CLICKS_SQL},
regs AS (SELECT register, max(rank) AS rank FROM ranked GROUP BY register),
agg AS (SELECT coalesce(sum(pow(2.0, -rank)), 0) + (1024 - count(*)) AS z, 1024 - count(*) AS v FROM regs),
raw AS (SELECT z, v, (0.7213 / (1 + 1.079 / 1024)) * 1024 * 1024 / z AS e FROM agg)
SELECT round(CASE WHEN e <= 2.5 * 1024 AND v > 0 THEN 1024 * ln(1024 / v) ELSE e END)::BIGINT AS estimate
FROM raw
"""

# Exact distinct counts the approximate reports must come within 10% of.
EXACT_DISTINCT_SENDERS_SQL = f"WITH {PARSED_CLICKS_SQL} SELECT count(DISTINCT sender) FROM clicks"
EXACT_SENDERS_PER_QUERY_SQL = f"""
WITH {PARSED_CLICKS_SQL}
SELECT query, count(DISTINCT sender) FROM clicks WHERE query IS NOT NULL AND sender IS NOT NULL GROUP BY 1
"""
EXACT_SENDERS_PER_DAY_SQL = f"""
WITH {PARSED_CLICKS_SQL}
SELECT CAST(ts AS DATE), count(DISTINCT sender) FROM clicks
WHERE ts IS NOT NULL AND sender IS NOT NULL GROUP BY 1
"""
EXACT_RUNNING_SENDERS_SQL = f"""
WITH {PARSED_CLICKS_SQL},
c AS (SELECT date_trunc('hour', ts) AS b, sender FROM clicks WHERE ts IS NOT NULL AND sender IS NOT NULL),
firsts AS (SELECT sender, min(b) AS b FROM c GROUP BY sender),
buckets AS (SELECT DISTINCT b FROM c)
SELECT k.b, (SELECT count(*) FROM firsts f WHERE f.b <= k.b) FROM buckets k
"""


def publish_seen_senders(days: DataFrame, path: str, blocks: int) -> None:
    """Write the filters of the senders of ``days`` (day, sender) seen so far as a table:
    (block, day, until, bits). A row holds for the days after ``day`` up to ``until``,
    the next day on which the block changes (null: all later ones)."""
    by_day = Window.partitionBy("block").orderBy("day")
    daily = blocked_filter.build_filter(days, "sender", blocks, "day")
    seen = daily.select("block", "day", F.lead("day").over(by_day).alias("until"), F.bit_or("bits").over(by_day).alias("bits"))
    seen.write.parquet(path)


def judge_senders(days: DataFrame, seen: DataFrame, blocks: int) -> DataFrame:
    """(day, senders, returning, new_senders) of ``days`` (day, sender; each pair once), by
    the published filters ``seen``. A sender who returns is never taken for a new one."""
    now, before = days.withColumn("_block", blocked_filter.block_of(F.col("sender"), blocks)).alias("n"), seen.alias("s")
    joined = now.join(before, F.expr("n._block = s.block and s.day < n.day and (s.until is null or n.day <= s.until)"), "left")
    returning = F.count_if(blocked_filter.holds(F.col("s.bits"), F.col("n.sender")))
    return joined.groupBy("n.day").agg(F.count("*").alias("senders"), returning.alias("returning")).withColumn(
        "new_senders", F.col("senders") - F.col("returning"))


def returning_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning senders per day, judged by compact filters of the senders seen on
    earlier days, which are published as a table that other jobs can read."""
    folder = run_folder(spark, "returning_senders")
    clicks = parse_click_lines(spark, data_dir).where("ts is not null and sender is not null")
    clicks.select(F.to_date("ts").alias("day"), "sender").distinct().write.parquet(f"{folder}/days")
    days = spark.read.parquet(f"{folder}/days")
    # A tenth more than estimated, as the estimate may be a few percent too low.
    blocks = blocked_filter.block_count(int(1.1 * days.agg(F.approx_count_distinct("sender", 0.02)).first()[0]) + 1)
    publish_seen_senders(days, f"{folder}/seen", blocks)
    return judge_senders(days, spark.read.parquet(f"{folder}/seen"), blocks)
