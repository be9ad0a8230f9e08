"""Flight jobs over the raw monthly files (``ontime_lines``) and the code
tables (``airports``, ``carriers``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators import flights as ops
from skiff.session import cut_lineage, ensure_utc, run_folder
from skiff.sources.archives import read_zipped_lines
from skiff.sources.flights import parse_flight_lines as parse_lines
from skiff.sources.flights import rejected_flight_lines as rejected_flight_lines_of
from skiff.sources.flights import read_flight_files, split_fields, typed_columns
from skiff.sources.tables import read_table


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return parse_lines(read_table(spark, data_dir, "ontime_lines"))


def parse_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight rows, one per accepted line of every monthly file."""
    return _flights(spark, data_dir)


def write_flights(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the typed flights, the rejected lines and the per-file validation
    counts as three parquet tables under ``out_dir``."""
    lines = read_table(spark, data_dir, "ontime_lines")
    parse_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/flights")
    rejected_flight_lines_of(lines).write.mode("errorifexists").parquet(f"{out_dir}/rejected_lines")
    flight_file_validation(spark, data_dir).write.mode("errorifexists").parquet(f"{out_dir}/validation")


def flight_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total delay per listed departure airport, worst first."""
    return ops.airport_delays(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


def flight_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file: lines read, accepted, rejected, repeated, unknown codes,
    missing delays."""
    ensure_utc(spark)
    split = split_fields(read_table(spark, data_dir, "ontime_lines"))
    return ops.file_validation(split, read_table(spark, data_dir, "airports"),
                               read_table(spark, data_dir, "carriers"))


def decode_flight_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with carrier and airport codes replaced by names."""
    flights = _flights(spark, data_dir).select(
        "file_name", "line_no", "carrier", "depart_airport", "arrival_airport")
    out = ops.decode_codes(flights, ["carrier"], read_table(spark, data_dir, "carriers"))
    return ops.decode_codes(out, ["depart_airport", "arrival_airport"],
                            read_table(spark, data_dir, "airports"))


def listed_origin_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights leaving a listed airport, with their total delay."""
    kept = ops.filter_origins(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))
    return ops.with_total_delay(kept).select(
        "file_name", "line_no", "depart_airport", "arrival_airport",
        "depart_delay", "arrival_delay", "total_delay")


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest directed routes out of listed airports."""
    return ops.top_routes(_flights(spark, data_dir), read_table(spark, data_dir, "airports"), 5)


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight counts for every directed route out of listed airports."""
    return ops.route_counts(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


def carrier_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per carrier name, best first."""
    return ops.carrier_delays(_flights(spark, data_dir), read_table(spark, data_dir, "carriers"))


def departure_time_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled departure hour and time-of-day block of every flight."""
    return ops.departure_blocks(_flights(spark, data_dir)).select(
        "file_name", "line_no", "departure_hour", "time_block")


def time_block_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per time-of-day block."""
    return ops.time_block_delays(_flights(spark, data_dir))


def endpoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null departure and arrival airports among listed-origin flights."""
    return ops.endpoint_counts(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


def connecting_flights_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day connections per airport and date."""
    return ops.connection_counts(_flights(spark, data_dir), read_table(spark, data_dir, "airports"),
                                 extra_keys=("date_flight",))


def connecting_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections per airport, with no time condition."""
    return ops.connection_counts(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


def flight_delay_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total departure delay minutes and flight count over all files."""
    return ops.delay_total(_flights(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# flight jobs return; tests compare each job with it.

TYPED_FLIGHTS_SQL = r"""
flights AS (
  SELECT file_name, line_no,
    nullif(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '') AS carrier,
    nullif(regexp_replace(p[7], '^\s+|\s+$', '', 'g'), '') AS depart_airport,
    nullif(regexp_replace(p[8], '^\s+|\s+$', '', 'g'), '') AS arrival_airport,
    nullif(regexp_replace(p[9], '^\s+|\s+$', '', 'g'), '') AS date_flight,
    nullif(regexp_replace(p[12], '^\s+|\s+$', '', 'g'), '') AS CRS_depart_time,
    CASE WHEN regexp_full_match(regexp_replace(p[21], '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(p[21], '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER)
    END AS depart_delay,
    CASE WHEN regexp_full_match(regexp_replace(p[22], '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(p[22], '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER)
    END AS arrival_delay
  FROM (SELECT file_name, line_no, string_split(line, '|') AS p FROM ontime_lines WHERE line_no <> 1)
  WHERE len(p) = 32
),
listed AS (SELECT * FROM flights WHERE depart_airport IN (SELECT code FROM airports))
"""

FLIGHT_DELAY_REPORT_SQL = f"""
WITH {TYPED_FLIGHTS_SQL}
SELECT l.depart_airport AS airport_code, a.name AS depart_airport,
       avg(l.depart_delay + l.arrival_delay) AS delay
FROM listed l JOIN airports a ON a.code = l.depart_airport
GROUP BY l.depart_airport, a.name
ORDER BY delay DESC NULLS LAST, airport_code
"""

LISTED_ORIGIN_FLIGHTS_SQL = f"""
WITH {TYPED_FLIGHTS_SQL}
SELECT file_name, line_no, depart_airport, arrival_airport, depart_delay, arrival_delay,
       depart_delay + arrival_delay AS total_delay
FROM listed
"""

ROUTE_COUNTS_SQL = f"""
WITH {TYPED_FLIGHTS_SQL},
named AS (
  SELECT coalesce(d.name, l.depart_airport) AS depart_airport,
         coalesce(r.name, l.arrival_airport) AS arrival_airport
  FROM listed l LEFT JOIN airports d ON d.code = l.depart_airport
                LEFT JOIN airports r ON r.code = l.arrival_airport
)
SELECT depart_airport, arrival_airport, count(depart_airport) AS depart_count,
       count(arrival_airport) AS arrival_count,
       count(depart_airport) + count(arrival_airport) AS total
FROM named GROUP BY depart_airport, arrival_airport
"""

BUSIEST_ROUTES_SQL = f"""
SELECT * FROM ({ROUTE_COUNTS_SQL})
ORDER BY total DESC, depart_airport ASC NULLS LAST, arrival_airport ASC NULLS LAST
LIMIT 5
"""

CARRIER_DELAY_REPORT_SQL = f"""
WITH {TYPED_FLIGHTS_SQL}
SELECT coalesce(c.name, f.carrier) AS carrier, avg(f.depart_delay) AS mean_delay
FROM flights f LEFT JOIN carriers c ON c.code = f.carrier
GROUP BY 1 ORDER BY mean_delay ASC NULLS LAST, carrier ASC NULLS LAST
"""

DEPARTURE_TIME_BLOCKS_SQL = f"""
WITH {TYPED_FLIGHTS_SQL},
hours AS (
  SELECT file_name, line_no, depart_delay,
    CASE WHEN NOT regexp_full_match(coalesce(CRS_depart_time, 'x'), '[0-9]{{1,4}}') THEN NULL
         WHEN lpad(CRS_depart_time, 4, '0') = '2400' THEN 0
         WHEN CAST(substr(lpad(CRS_depart_time, 4, '0'), 1, 2) AS INT) <= 23
          AND CAST(substr(lpad(CRS_depart_time, 4, '0'), 3, 2) AS INT) <= 59
         THEN CAST(substr(lpad(CRS_depart_time, 4, '0'), 1, 2) AS INT) END AS departure_hour
  FROM flights
),
blocks AS (
  SELECT *, CASE WHEN departure_hour IS NULL THEN NULL
                 WHEN departure_hour >= 22 OR departure_hour <= 5 THEN '10pm-6am'
                 WHEN departure_hour <= 9 THEN '6am-10am'
                 WHEN departure_hour <= 13 THEN '10am-2pm'
                 WHEN departure_hour <= 17 THEN '2pm-6pm'
                 ELSE '6pm-10pm' END AS time_block
  FROM hours
)
SELECT file_name, line_no, departure_hour, time_block FROM blocks
"""

TIME_BLOCK_DELAY_REPORT_SQL = f"""
WITH {TYPED_FLIGHTS_SQL}
SELECT b.time_block, avg(f.depart_delay) AS mean_delay
FROM flights f JOIN ({DEPARTURE_TIME_BLOCKS_SQL}) b USING (file_name, line_no)
GROUP BY b.time_block
"""

ENDPOINT_COUNTS_SQL = f"""
WITH {TYPED_FLIGHTS_SQL}
SELECT count(depart_airport) AS depart_count, count(arrival_airport) AS arrival_count FROM listed
"""

CONNECTING_FLIGHTS_SQL = f"""
WITH {TYPED_FLIGHTS_SQL}
SELECT a.arrival_airport AS airport, count(*) AS pairs
FROM listed a JOIN listed b ON a.arrival_airport = b.depart_airport
GROUP BY 1
"""

CONNECTING_FLIGHTS_BY_DAY_SQL = f"""
WITH {TYPED_FLIGHTS_SQL}
SELECT a.arrival_airport AS airport, a.date_flight, count(*) AS pairs
FROM listed a JOIN listed b
  ON a.arrival_airport = b.depart_airport AND a.date_flight = b.date_flight
GROUP BY 1, 2
"""

FLIGHT_DELAY_TOTAL_SQL = f"""
WITH {TYPED_FLIGHTS_SQL}
SELECT coalesce(sum(depart_delay), 0)::BIGINT AS total, count(*) AS flights FROM flights
"""

DECODE_FLIGHT_CODES_SQL = f"""
WITH {TYPED_FLIGHTS_SQL}
SELECT f.file_name, f.line_no, coalesce(c.name, f.carrier) AS carrier,
       coalesce(d.name, f.depart_airport) AS depart_airport,
       coalesce(r.name, f.arrival_airport) AS arrival_airport
FROM flights f LEFT JOIN carriers c ON c.code = f.carrier
               LEFT JOIN airports d ON d.code = f.depart_airport
               LEFT JOIN airports r ON r.code = f.arrival_airport
"""

FLIGHT_FILE_VALIDATION_SQL = f"""
WITH {TYPED_FLIGHTS_SQL},
raw AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN 'header'
              WHEN len(string_split(line, '|')) = 32 THEN 'accepted' ELSE 'rejected' END AS status
  FROM ontime_lines
),
per_file AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE line_no = 1) AS header_lines,
         count(*) FILTER (WHERE status = 'accepted') AS accepted,
         count(*) FILTER (WHERE status = 'rejected') AS rejected
  FROM raw GROUP BY 1
),
repeats AS (
  SELECT file_name, sum(c - 1)::BIGINT AS repeated
  FROM (SELECT file_name, line, count(*) AS c FROM raw WHERE status = 'accepted' GROUP BY 1, 2)
  GROUP BY 1
),
codes AS (
  SELECT file_name,
    count(*) FILTER (WHERE carrier IS NOT NULL AND carrier NOT IN (SELECT code FROM carriers)) AS unknown_carrier,
    count(*) FILTER (WHERE depart_airport IS NOT NULL AND depart_airport NOT IN (SELECT code FROM airports))
      AS unknown_depart_airport,
    count(*) FILTER (WHERE depart_delay IS NULL) AS null_depart_delay
  FROM flights GROUP BY 1
)
SELECT p.file_name, p.lines, p.header_lines, p.accepted, p.rejected, coalesce(r.repeated, 0) AS repeated,
       coalesce(c.unknown_carrier, 0) AS unknown_carrier,
       coalesce(c.unknown_depart_airport, 0) AS unknown_depart_airport,
       coalesce(c.null_depart_delay, 0) AS null_depart_delay
FROM per_file p LEFT JOIN repeats r USING (file_name) LEFT JOIN codes c USING (file_name)
"""


def rejected_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the flight parser sets aside, with file name and line number."""
    return rejected_flight_lines_of(read_table(spark, data_dir, "ontime_lines"))


def _typed_field_sql(name: str, pos: int) -> str:
    """DuckDB text for one typed flight field (list index is 1-based)."""
    trimmed = rf"regexp_replace(p[{pos + 1}], '^\s+|\s+$', '', 'g')"
    if name in ("depart_delay", "arrival_delay"):
        return (f"CASE WHEN regexp_full_match({trimmed}, "
                "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST(trunc(TRY_CAST({trimmed} AS DOUBLE)) AS INTEGER) END AS {name}")
    return f"nullif({trimmed}, '') AS {name}"


def _flight_field_sql() -> str:
    from skiff.sources.flights import FLIGHT_FIELDS, KEPT_POSITIONS

    return ",\n  ".join(_typed_field_sql(n, p) for n, p in zip(FLIGHT_FIELDS, KEPT_POSITIONS))


PARSE_FLIGHT_LINES_SQL = f"""
SELECT file_name, line_no,
  {_flight_field_sql()}
FROM (SELECT file_name, line_no, string_split(line, '|') AS p FROM ontime_lines WHERE line_no <> 1)
WHERE len(p) = 32
"""

REJECTED_FLIGHT_LINES_SQL = """
SELECT file_name, line_no, line FROM ontime_lines
WHERE line_no <> 1 AND len(string_split(line, '|')) <> 32
"""


def airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile total delay per listed departure airport."""
    return ops.airport_delay_percentiles(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


# Each report from the typed flights, the flights per route, the airports and the carriers.
REPORTS = {
    "flight_delay_report": lambda f, r, a, c: ops.airport_delays(f, a),
    "carrier_delay_report": lambda f, r, a, c: ops.carrier_delays(f, c),
    "time_block_delay_report": lambda f, r, a, c: ops.time_block_delays(f),
    "route_counts": lambda f, r, a, c: ops.route_counts(r, a),
    "busiest_routes": lambda f, r, a, c: ops.top_routes(r, a, 5),
    "endpoint_counts": lambda f, r, a, c: ops.endpoint_counts(r, a),
    "connecting_flights": lambda f, r, a, c: ops.connection_counts(r, a),
    "connecting_flights_by_day": lambda f, r, a, c: ops.connection_counts(f, a, ("date_flight",)),
    "flight_delay_total": lambda f, r, a, c: ops.delay_total(f),
    "airport_delay_percentiles": lambda f, r, a, c: ops.airport_delay_percentiles(f, a),
}


def build_flight_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         lines: DataFrame | None = None) -> dict:
    """Parse the raw lines once into a typed flights table, then build every
    flight report from that table; those that only count flights by airport share
    one count of the flights per route. The table is written (partitioned by file)
    under ``out_dir``, by default a fresh folder under the shared checkpoint
    root, which also cuts the lineage back to the raw text. Each report is
    written as a table of its name under ``reports``. Returns report name ->
    DataFrame over the typed table. ``lines``, as ``read_flight_files`` returns
    them, take the place of the folder's stored ones."""
    ensure_utc(spark)
    root = out_dir.rstrip("/") if out_dir else run_folder(spark, "flight_reports")
    lines = read_table(spark, data_dir, "ontime_lines") if lines is None else lines
    parse_lines(lines).write.partitionBy("file_name").parquet(f"{root}/flights")
    rejected_flight_lines_of(lines).write.parquet(f"{root}/rejected_lines")
    typed = spark.read.parquet(f"{root}/flights")
    airports = read_table(spark, data_dir, "airports")
    carriers = read_table(spark, data_dir, "carriers")
    routes = cut_lineage(ops.count_routes(typed))
    reports = {name: build(typed, routes, airports, carriers) for name, build in REPORTS.items()}
    for name, report in reports.items():
        report.write.parquet(f"{root}/reports/{name}")
    return reports


def route_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean total delay per route out of listed airports."""
    return ops.route_delays(_flights(spark, data_dir), read_table(spark, data_dir, "airports"))


ROUTE_DELAY_REPORT_SQL = f"""
WITH {TYPED_FLIGHTS_SQL}
SELECT depart_airport, arrival_airport, count(*) AS flights,
       avg(depart_delay + arrival_delay) AS mean_delay
FROM listed GROUP BY 1, 2
"""


# Subject, target and value of the rows of each report in the summary.
SUMMARY = {
    "flight_delay_report": ("airport_code", None, "delay"),
    "carrier_delay_report": ("carrier", None, "mean_delay"),
    "time_block_delay_report": ("time_block", None, "mean_delay"),
    "route_counts": ("depart_airport", "arrival_airport", "total"),
    "busiest_routes": ("depart_airport", "arrival_airport", "total"),
}


def monthly_flight_reports(spark: SparkSession, data_dir: str, files: str) -> DataFrame:
    """The monthly job from a folder of raw ``files``: writes the typed flights,
    the rejected lines and every report as tables of a new folder, and returns
    the delay and route reports as read back, (report, subject, target, value)."""
    root = run_folder(spark, "monthly_flight_reports")
    build_flight_reports(spark, data_dir, root, read_flight_files(spark, files))
    out = None
    for name, (subject, target, value) in SUMMARY.items():
        rows = spark.read.parquet(f"{root}/reports/{name}").select(
            F.lit(name).alias("report"), F.col(subject).alias("subject"),
            (F.col(target) if target else F.lit(None).cast("string")).alias("target"), F.col(value).cast("double").alias("value"))
        out = rows if out is None else out.unionByName(rows)
    return out


def load_flight_archives(spark: SparkSession, archives: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Load the monthly files from the zip archives of the folder ``archives``.

    Every archive is unpacked and parsed once, into one table under ``out_dir`` (by default
    a new folder) with a part for each outcome. Returns them as read back: ``flights``, typed;
    ``rejected_lines`` (file_name, line_no, line); ``unreadable_files`` (archive, fault),
    which are no archives or damaged ones."""
    root = out_dir.rstrip("/") if out_dir else run_folder(spark, "flight_archives")
    lines = split_fields(read_zipped_lines(spark, archives)).where("fault is not null or status != 'header'")
    status = F.when(F.col("fault").isNotNull(), "unreadable").otherwise(F.col("status"))
    rejected = F.when(F.col("status") == "rejected", F.col("line"))
    parsed = lines.select(status.alias("status"), "archive", "fault", "file_name", "line_no", rejected.alias("line"), *typed_columns())
    parsed.write.partitionBy("status").parquet(f"{root}/parsed")
    table = spark.read.schema(parsed.schema).parquet(f"{root}/parsed")
    return {"flights": table.where("status = 'accepted'").drop("status", "archive", "fault", "line"),
            "rejected_lines": table.where("status = 'rejected'").select("file_name", "line_no", "line"),
            "unreadable_files": table.where("status = 'unreadable'").select("archive", "fault")}


LOADED_FIELDS = ("carrier", "flightnum", "depart_airport", "date_flight", "arrival_airport", "CRS_depart_time",
                 "depart_delay", "arrival_delay", "cancel_code", "file_name", "line_no")


def load_flight_files(lines: DataFrame, store: str) -> None:
    """Add the reports of newly arrived files to ``store``; earlier files are not
    read again. Reports that identify no flight are set aside in their own table.
    Loading a file again, or an old one late, leaves ``current_flights`` right."""
    reports = parse_lines(lines).select(*LOADED_FIELDS)
    known = F.lit(True)
    for name in ops.FLIGHT_KEY:
        known = known & F.col(name).isNotNull()
    ops.latest_reports(reports.where(known)).write.mode("append").parquet(f"{store}/reports")
    reports.where(~known).write.mode("append").parquet(f"{store}/unidentified")


def current_flights(spark: SparkSession, store: str) -> DataFrame:
    """Each flight of ``store`` once, as its latest report has it."""
    return ops.latest_reports(spark.read.parquet(f"{store}/reports"))


def monthly_flight_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight table after all monthly files are loaded, written and read back."""
    ensure_utc(spark)
    store = run_folder(spark, "monthly_flight_load")
    load_flight_files(read_table(spark, data_dir, "ontime_lines"), store)
    current_flights(spark, store).write.parquet(f"{store}/flights")
    return spark.read.parquet(f"{store}/flights")


MONTHLY_FLIGHT_LOAD_SQL = f"""
WITH parsed AS ({PARSE_FLIGHT_LINES_SQL})
SELECT {", ".join(LOADED_FIELDS)} FROM parsed
WHERE carrier IS NOT NULL AND flightnum IS NOT NULL AND depart_airport IS NOT NULL AND date_flight IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY carrier, flightnum, depart_airport, date_flight
                           ORDER BY file_name DESC, line_no DESC) = 1
"""


def catchable_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections a passenger could plan at each airport and day, and how many of them
    the delays left intact. Each flight counts once, as last reported."""
    flights = _flights(spark, data_dir).dropna(subset=list(ops.FLIGHT_KEY))
    fields = ["carrier", "flightnum", "depart_airport", "date_flight", "arrival_airport", "CRS_depart_time", "CRS_arrival_time",
              "depart_delay", "arrival_delay", "file_name", "line_no"]
    return ops.catchable_connections(ops.latest_reports(flights.select(*fields)), read_table(spark, data_dir, "airports"))


_MINUTE_SQL = """CASE WHEN {0} = '2400' THEN 0 WHEN regexp_full_match({0}, '[0-9]{{1,4}}') AND CAST({0} AS INTEGER) // 100 < 24
  AND CAST({0} AS INTEGER) % 100 < 60 THEN CAST({0} AS INTEGER) // 100 * 60 + CAST({0} AS INTEGER) % 100 END"""

CATCHABLE_CONNECTIONS_SQL = f"""
WITH parsed AS ({PARSE_FLIGHT_LINES_SQL}),
latest AS (
  SELECT * FROM parsed WHERE carrier IS NOT NULL AND flightnum IS NOT NULL AND depart_airport IS NOT NULL AND date_flight IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY carrier, flightnum, depart_airport, date_flight ORDER BY file_name DESC, line_no DESC) = 1
),
clock AS (
  SELECT *, {_MINUTE_SQL.format("CRS_depart_time")} AS d, {_MINUTE_SQL.format("CRS_arrival_time")} AS a,
         CASE WHEN regexp_full_match(date_flight, '[0-9]{{8}}') THEN try_strptime(date_flight, '%Y%m%d') END AS midnight
  FROM latest WHERE depart_airport IN (SELECT code FROM airports)
),
timed AS (
  SELECT *, row_number() OVER () AS id, midnight + to_minutes(d) AS departs,
         midnight + to_minutes(a + CASE WHEN a < d - 120 THEN 1440 ELSE 0 END) AS arrives
  FROM clock WHERE d IS NOT NULL AND a IS NOT NULL AND midnight IS NOT NULL
)
SELECT y.depart_airport, CAST(y.departs AS DATE), count(*),
       count(*) FILTER (y.departs + to_minutes(y.depart_delay) >= x.arrives + to_minutes(x.arrival_delay) + INTERVAL 45 MINUTE)
FROM timed x JOIN timed y ON x.arrival_airport = y.depart_airport AND x.id <> y.id
  AND y.departs BETWEEN x.arrives + INTERVAL 45 MINUTE AND x.arrives + INTERVAL 240 MINUTE
GROUP BY 1, 2
"""

STREAM_ROUTE_COUNTS_SQL = f"""
WITH {TYPED_FLIGHTS_SQL},
named AS (
  SELECT l.file_name, coalesce(d.name, l.depart_airport) AS depart_airport,
         coalesce(r.name, l.arrival_airport) AS arrival_airport
  FROM listed l LEFT JOIN airports d ON d.code = l.depart_airport
                LEFT JOIN airports r ON r.code = l.arrival_airport
)
SELECT file_name, depart_airport, arrival_airport, count(depart_airport), count(arrival_airport),
       count(depart_airport) + count(arrival_airport)
FROM named GROUP BY 1, 2, 3
"""
