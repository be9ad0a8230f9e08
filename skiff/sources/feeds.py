"""Parsers for the line feeds: click log lines and price bar lines.

Both keep one output row per input line (repeats included) and turn any
malformed part into null rather than failing, so one bad line never stops a
job or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.functions.numbers import blank_to_null, parse_double
from skiff.functions.text import split_once
from skiff.functions.times import parse_utc_datetime

TICK_PRICE_FIELDS = ("open", "high", "low", "close", "volume")


def parse_click_lines(lines: DataFrame, col: str = "value", keep: str = "received_at") -> DataFrame:
    """``At <time>, sender <sender>  said: <query>`` lines as
    (received_at, ts, sender, query), or with another column of ``lines`` to
    ``keep``. Trailing white space is dropped, then the line is split at single spaces: the time is fields 1-2 (one trailing
    comma removed), the sender field 4, the query field 7."""
    split = lines.select(
        keep, split_once(F.split(F.regexp_replace(F.col(col), r"(?U)\s+$", ""), " ", -1)).alias("_f"))
    f = F.col("_f")
    stamp = F.concat(F.get(f, 1), F.lit(" "), F.regexp_replace(F.get(f, 2), ",$", ""))
    return split.select(
        keep,
        parse_utc_datetime(stamp, fraction=True).alias("ts"),
        blank_to_null(F.get(f, 4)).alias("sender"),
        blank_to_null(F.get(f, 7)).alias("query"))


def parse_tick_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """``symbol<TAB>time<TAB>open<TAB>high<TAB>low<TAB>close<TAB>volume`` lines
    as typed ticks; missing, non-finite or malformed fields are null."""
    split = lines.select("received_at", split_once(F.split(F.col(col), "\t", -1)).alias("_f"))
    f = F.col("_f")
    prices = [parse_double(F.get(f, i + 2)).alias(name)
              for i, name in enumerate(TICK_PRICE_FIELDS)]
    return split.select(
        "received_at",
        blank_to_null(F.get(f, 0)).alias("symbol"),
        parse_utc_datetime(F.get(f, 1)).alias("datetime"),
        *prices)
