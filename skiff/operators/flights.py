"""Flight transforms and reports over typed flight rows.

Dimensions (airports, carriers) are ``(code, name)`` tables; they are
broadcast only after a row count proves them small. Aggregates group on codes
first and decode afterwards, so the shuffle carries one row per code per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiff.functions.times import compact_date, hhmm_hour, hhmm_minute, time_block
from skiff.session import lookup_side

DAY_MINUTES = 1440
ZONE_MINUTES = 120


def count_routes(flights: DataFrame) -> DataFrame:
    """Flights per pair of departure and arrival codes. However many flights
    there are, the pairs stay few; the operators that only count flights by
    airport take them in place of the flights."""
    return flights.groupBy("depart_airport", "arrival_airport").agg(F.count(F.lit(1)).alias("flights"))


def _count(flights: DataFrame, column: str) -> Column:
    """Count of the flights with a value in ``column``, also if ``flights`` are
    rows of ``count_routes``."""
    if "flights" not in flights.columns:
        return F.count(column)
    return F.coalesce(F.sum(F.when(F.col(column).isNotNull(), F.col("flights"))), F.lit(0))


def filter_origins(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights whose departure airport is a listed code (exact match);
    arrivals are not filtered."""
    codes = lookup_side(airports.select(F.col("code").alias("depart_airport")))
    return flights.join(codes, "depart_airport", "left_semi").select(*flights.columns)


def with_total_delay(flights: DataFrame) -> DataFrame:
    """Departure plus arrival delay; null if either is null, or if the sum is
    no integer of 32 bits."""
    return flights.withColumn("total_delay", F.try_add("depart_delay", "arrival_delay"))


def decode_codes(df: DataFrame, columns, dim: DataFrame) -> DataFrame:
    """Replace each code column by its name in ``dim``; unknown codes and
    nulls pass through unchanged."""
    names = lookup_side(dim.select("code", "name"))
    out = df
    for c in columns:
        d = names.select(F.col("code").alias(f"__code_{c}"), F.col("name").alias(f"__name_{c}"))
        out = (out.join(d, out[c] == d[f"__code_{c}"], "left")
               .withColumn(c, F.coalesce(F.col(f"__name_{c}"), F.col(c)))
               .drop(f"__code_{c}", f"__name_{c}"))
    return out


def airport_delays(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Mean total delay per listed departure airport, named, worst first
    (nulls last), ties by code."""
    per_code = (with_total_delay(filter_origins(flights, airports))
                .groupBy("depart_airport")
                .agg(F.avg("total_delay").alias("delay")))
    names = lookup_side(airports.select(F.col("code").alias("airport_code"), "name"))
    return (per_code.withColumnRenamed("depart_airport", "airport_code")
            .join(names, "airport_code", "left")
            .select("airport_code", F.col("name").alias("depart_airport"), "delay")
            .orderBy(F.desc_nulls_last("delay"), F.asc("airport_code")))


def carrier_delays(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Mean departure delay per decoded carrier, best first (nulls last).
    Sums and counts are taken per code, then merged per name."""
    per_code = flights.groupBy("carrier").agg(
        F.sum("depart_delay").alias("s"), F.count("depart_delay").alias("n"))
    decoded = decode_codes(per_code, ["carrier"], carriers)
    return (decoded.groupBy("carrier")
            .agg(F.try_divide(F.sum("s"), F.sum("n")).alias("mean_delay"))
            .orderBy(F.asc_nulls_last("mean_delay"), F.asc_nulls_last("carrier")))


def departure_blocks(flights: DataFrame) -> DataFrame:
    """Scheduled departure hour and its time-of-day block."""
    hour = hhmm_hour(F.col("CRS_depart_time"))
    return (flights.withColumn("departure_hour", hour)
            .withColumn("time_block", time_block(F.col("departure_hour"))))


def time_block_delays(flights: DataFrame) -> DataFrame:
    """Mean departure delay per time-of-day block (null block its own row)."""
    return (departure_blocks(flights).groupBy("time_block")
            .agg(F.avg("depart_delay").alias("mean_delay")))


def endpoint_counts(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Non-null departure and arrival airports among listed-origin flights."""
    return filter_origins(flights, airports).agg(
        _count(flights, "depart_airport").alias("depart_count"),
        _count(flights, "arrival_airport").alias("arrival_count"))


def route_counts(flights: DataFrame, airports: DataFrame, extra_keys=()) -> DataFrame:
    """Per decoded directed route out of listed airports (and ``extra_keys``,
    e.g. the file): non-null departure and arrival counts and their sum (twice
    the flights when both are set). Counted per code pair first, then decoded
    and merged per name pair."""
    per_codes = (filter_origins(flights, airports)
                 .groupBy(*extra_keys, "depart_airport", "arrival_airport")
                 .agg(_count(flights, "depart_airport").alias("d"), _count(flights, "arrival_airport").alias("a")))
    decoded = decode_codes(per_codes, ["depart_airport", "arrival_airport"], airports)
    return (decoded.groupBy(*extra_keys, "depart_airport", "arrival_airport")
            .agg(F.sum("d").cast("long").alias("depart_count"),
                 F.sum("a").cast("long").alias("arrival_count"))
            .withColumn("total", F.col("depart_count") + F.col("arrival_count")))


def top_routes(flights: DataFrame, airports: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` routes with the largest total; ties by names, nulls last."""
    return (route_counts(flights, airports)
            .orderBy(F.desc("total"), F.asc_nulls_last("depart_airport"),
                     F.asc_nulls_last("arrival_airport"))
            .limit(k))


def connection_counts(flights: DataFrame, airports: DataFrame, extra_keys=()) -> DataFrame:
    """Connections per airport (and ``extra_keys``, e.g. the date): ordered
    pairs (a, b) of listed-origin flights with a.arrival_airport =
    b.depart_airport. The pairs are counted, never built: each flight
    contributes an arrival at one airport and a departure from another, both
    counted in one aggregate, and an airport's pairs are arrivals times
    departures, so a hub costs one row, not n^2."""
    kept = filter_origins(flights, airports)
    keys = list(extra_keys)
    n, none = (F.col("flights") if "flights" in flights.columns else F.lit(1)).cast("long"), F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col("arrival_airport").alias("airport"), n.alias("arr"), none.alias("dep")),
        F.struct(F.col("depart_airport").alias("airport"), none.alias("arr"), n.alias("dep")))
    rows = kept.select(F.inline(ends), *keys).where(F.col("airport").isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    counts = rows.groupBy("airport", *keys).agg(
        F.sum("arr").cast("long").alias("arrivals"), F.sum("dep").cast("long").alias("departures"))
    return (counts.where((F.col("arrivals") > 0) & (F.col("departures") > 0))
            .select("airport", *keys, (F.col("arrivals") * F.col("departures")).alias("pairs")))


def _events(flights: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Arrivals and departures per airport and day, those of the same minute and delay
    counted together: (airport, day, arrives, minute, delay, n, own_planned, own_intact).

    An arrival is listed on every day on which a connection from it may depart. The
    last two count flights back to where they start that would connect to themselves."""
    departs, arrives = hhmm_minute(F.col("CRS_depart_time")), hhmm_minute(F.col("CRS_arrival_time"))
    midnight = F.unix_date(compact_date(F.col("date_flight"))) * DAY_MINUTES
    late_night = F.when(arrives < departs - ZONE_MINUTES, DAY_MINUTES).otherwise(0)
    times = flights.select("depart_airport", "arrival_airport", "depart_delay", "arrival_delay",
                           (midnight + departs).alias("departs"), (midnight + arrives + late_night).alias("arrives")).dropna(subset=["departs", "arrives"])
    own = (F.col("depart_airport") == F.col("arrival_airport")) & (F.col("departs") - F.col("arrives")).between(shortest, longest)
    kept = own & (F.col("departs") + F.col("depart_delay") - F.col("arrives") - F.col("arrival_delay") >= shortest)
    day = lambda minute: F.floor(minute / DAY_MINUTES).cast("int")
    days = F.array_distinct(F.array(day(F.col("arrives") + shortest), day(F.col("arrives") + longest)))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("int")
    event = lambda airport, day, arrives, minute, delay, *flags: F.struct(
        airport.alias("airport"), day.alias("day"), F.lit(arrives).alias("arrives"), minute.alias("minute"), delay.cast("long").alias("delay"),
        *[f.alias(name) for f, name in zip(flags, ("own_planned", "own_intact"))])
    departure = event(F.col("depart_airport"), day(F.col("departs")), False, F.col("departs"), F.col("depart_delay"), flag(own), flag(kept))
    arrivals = F.transform(days, lambda d: event(F.col("arrival_airport"), d, True, F.col("arrives"), F.col("arrival_delay"), F.lit(0), F.lit(0)))
    events = times.select(F.inline(F.concat(F.array(departure), arrivals))).where("airport is not null")
    return events.groupBy("airport", "day", "arrives", "minute", "delay").agg(
        F.count("*").alias("n"), F.sum("own_planned").alias("own_planned"), F.sum("own_intact").alias("own_intact"))


def catchable_connections(flights: DataFrame, airports: DataFrame, shortest: int = 45, longest: int = 240) -> DataFrame:
    """Connections per airport and day of departure that a passenger could plan:
    (airport, day, planned, intact).

    A flight out of a listed airport connects to every other one that departs from
    where it arrives, ``shortest`` to ``longest`` minutes later. intact counts those
    that still leave ``shortest`` minutes after both delays. An arrival more than two
    hours earlier on the clock than the departure is on the next day.

    No pair is built: the departures of an airport and day are swept in time order
    against the arrivals in reach. Each day of a hub is a group of its own, and flights of
    one minute and delay are one row, so a group's size is bounded by the day."""
    def sweep(events: pd.DataFrame) -> pd.DataFrame:
        arrivals = events[events["arrives"]].sort_values("minute")
        departures = events[~events["arrives"]]
        minutes, counts = arrivals["minute"].to_numpy(), arrivals["n"].to_numpy()
        actual = minutes + arrivals["delay"].to_numpy(float)  # NaN if the delay is unknown
        planned, intact = -int(departures["own_planned"].sum()), -int(departures["own_intact"].sum())
        for minute, group in departures.groupby("minute"):
            first, last = np.searchsorted(minutes, [minute - longest, minute - shortest + 1])
            reach = counts[first:last]
            planned += int(group["n"].sum()) * int(reach.sum())
            order = np.argsort(actual[first:last])  # unknown ones last
            before = np.concatenate([[0], np.cumsum(reach[order])])
            known = group[group["delay"].notna()]
            latest = minute + known["delay"].to_numpy(float) - shortest
            intact += int((known["n"].to_numpy() * before[np.searchsorted(actual[first:last][order], latest, "right")]).sum())
        first = events.iloc[0]
        return pd.DataFrame({"airport": [first["airport"]], "day": [first["day"]], "planned": [planned], "intact": [intact]})

    events = _events(filter_origins(flights, airports), shortest, longest)
    found = events.groupBy("airport", "day").applyInPandas(sweep, "airport string, day int, planned long, intact long")
    return found.where("planned > 0").withColumn("day", F.date_from_unix_date("day"))


def delay_total(flights: DataFrame) -> DataFrame:
    """Sum of non-null departure delays (0 when none) and the flight count."""
    return flights.agg(
        F.coalesce(F.sum(F.col("depart_delay").cast("long")), F.lit(0).cast("long")).alias("total"),
        F.count(F.lit(1)).alias("flights"))


def file_validation(split_lines: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per file: lines, headers, accepted, rejected, repeated accepted lines,
    unknown carrier and departure codes, and missing departure delays.

    ``split_lines`` is the output of ``split_fields``. One scan: what the
    counts need is taken from each line first, then equal lines are grouped by
    a 256-bit hash, so their text is never shuffled. Repeats are copies beyond
    the first.
    """
    from skiff.sources.flights import typed_columns

    typed = split_lines.select("file_name", "status", F.unhex(F.sha2("line", 256)).alias("line_hash"), *typed_columns())
    groups = (typed.withColumn("no_delay", F.col("depart_delay").isNull())
              .groupBy("file_name", "line_hash", "status", "carrier", "depart_airport", "no_delay")
              .agg(F.count(F.lit(1)).alias("c")))
    car = lookup_side(carriers.select(F.col("code").alias("carrier"), F.lit(True).alias("known_carrier")))
    air = lookup_side(airports.select(F.col("code").alias("depart_airport"), F.lit(True).alias("known_airport")))
    flagged = groups.join(car, "carrier", "left").join(air, "depart_airport", "left")
    ok = F.col("status") == "accepted"

    def copies(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("c"))), F.lit(0)).cast("long")

    return flagged.groupBy("file_name").agg(
        copies(F.lit(True)).alias("lines"),
        copies(F.col("status") == "header").alias("header_lines"),
        copies(ok).alias("accepted"),
        copies(F.col("status") == "rejected").alias("rejected"),
        F.coalesce(F.sum(F.when(ok, F.col("c") - 1)), F.lit(0)).cast("long").alias("repeated"),
        copies(ok & F.col("carrier").isNotNull() & F.col("known_carrier").isNull()).alias("unknown_carrier"),
        copies(ok & F.col("depart_airport").isNotNull() & F.col("known_airport").isNull())
        .alias("unknown_depart_airport"),
        copies(ok & F.col("no_delay")).alias("null_depart_delay"))


def airport_delay_percentiles(flights: DataFrame, airports: DataFrame,
                              percentages=(0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Per listed departure airport: flights with a total delay, and
    approximate percentiles of the total delay (rank error at most
    flights / accuracy), from a mergeable sketch per airport."""
    kept = with_total_delay(filter_origins(flights, airports)).where(F.col("total_delay").isNotNull())
    q = F.percentile_approx("total_delay", list(percentages), accuracy)
    out = kept.groupBy("depart_airport").agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
    cols = [F.col("q")[i].alias(f"p{int(round(p * 100))}_delay") for i, p in enumerate(percentages)]
    return out.select(F.col("depart_airport").alias("airport_code"), "flights", *cols)


def route_delays(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per directed route (codes) out of listed airports: flights and the
    mean total delay of those with both delays known."""
    return (with_total_delay(filter_origins(flights, airports))
            .groupBy("depart_airport", "arrival_airport")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("total_delay").alias("mean_delay")))


FLIGHT_KEY = ("carrier", "flightnum", "depart_airport", "date_flight")


def latest_reports(reports: DataFrame) -> DataFrame:
    """One row per flight (``FLIGHT_KEY``): its report from the largest
    file_name, then the largest line_no, taken as a whole."""
    rest = [c for c in reports.columns if c not in FLIGHT_KEY]
    latest = F.max_by(F.struct(*rest), F.struct("file_name", "line_no")).alias("r")
    return reports.groupBy(*FLIGHT_KEY).agg(latest).select(*FLIGHT_KEY, "r.*").select(reports.columns)
