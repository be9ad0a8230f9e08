"""Time parsing and bucketing. Zone-less text times are read as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_utc_datetime(c: Column, fraction: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (plus ``.f`` to ``.ffffff`` when ``fraction``)
    as a timestamp; text of any other shape, or an impossible date, is null.
    The text is read in the session zone, which the jobs set to UTC."""
    pattern = _DATETIME + (r"([.][0-9]{1,6})?\z" if fraction else r"\z")
    return F.when(c.rlike(pattern), c.try_cast("timestamp"))


def hhmm_hour(c: Column) -> Column:
    """Hour of a scheduled ``HHmm`` time written with 1 to 4 digits and no
    leading zeros; ``2400`` is midnight (hour 0). Invalid text gives null."""
    padded = F.lpad(c, 4, "0")
    hh = F.substring(padded, 1, 2).cast("int")
    mm = F.substring(padded, 3, 2).cast("int")
    valid = c.rlike(r"^[0-9]{1,4}\z")
    return (F.when(valid & (padded == "2400"), F.lit(0))
            .when(valid & (hh <= 23) & (mm <= 59), hh))


def hhmm_minute(c: Column) -> Column:
    """Minute of the day of a scheduled ``HHmm`` time, read as in ``hhmm_hour``."""
    return hhmm_hour(c) * 60 + F.right(c, F.lit(2)).try_cast("int")


def compact_date(c: Column) -> Column:
    """A date written ``yyyyMMdd``; null for other text and impossible dates."""
    parts = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(c.rlike(r"^[0-9]{8}\z"), parts.try_cast("date"))


def time_block(hour: Column) -> Column:
    """Time-of-day block of an hour: night 22-5, then four-hour daytime blocks."""
    return (F.when(hour.isNull(), F.lit(None).cast("string"))
            .when((hour >= 22) | (hour <= 5), "10pm-6am")
            .when(hour <= 9, "6am-10am")
            .when(hour <= 13, "10am-2pm")
            .when(hour <= 17, "2pm-6pm")
            .otherwise("6pm-10pm"))
