"""Flight jobs: reference SQL at sf0.01, hand-made edge cases, plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from skiff.operators import flights as ops
from skiff.plans import flights as jobs
from skiff.sources.flights import parse_flight_lines
from tests.compare import assert_same_rows, duck

ORACLES = [
    ("parse_flight_lines", jobs.PARSE_FLIGHT_LINES_SQL),
    ("rejected_flight_lines", jobs.REJECTED_FLIGHT_LINES_SQL),
    ("flight_delay_report", jobs.FLIGHT_DELAY_REPORT_SQL),
    ("listed_origin_flights", jobs.LISTED_ORIGIN_FLIGHTS_SQL),
    ("route_counts", jobs.ROUTE_COUNTS_SQL),
    ("busiest_routes", jobs.BUSIEST_ROUTES_SQL),
    ("carrier_delay_report", jobs.CARRIER_DELAY_REPORT_SQL),
    ("departure_time_blocks", jobs.DEPARTURE_TIME_BLOCKS_SQL),
    ("time_block_delay_report", jobs.TIME_BLOCK_DELAY_REPORT_SQL),
    ("endpoint_counts", jobs.ENDPOINT_COUNTS_SQL),
    ("connecting_flights", jobs.CONNECTING_FLIGHTS_SQL),
    ("connecting_flights_by_day", jobs.CONNECTING_FLIGHTS_BY_DAY_SQL),
    ("flight_delay_total", jobs.FLIGHT_DELAY_TOTAL_SQL),
    ("decode_flight_codes", jobs.DECODE_FLIGHT_CODES_SQL),
    ("flight_file_validation", jobs.FLIGHT_FILE_VALIDATION_SQL),
    ("route_delay_report", jobs.ROUTE_DELAY_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_reference_sql(spark, sf001, name, sql):
    got = getattr(jobs, name)(spark, sf001).collect()
    assert_same_rows(got, duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
def test_odd_tables(spark, odd, name, sql):
    got = getattr(jobs, name)(spark, odd).collect()
    assert_same_rows(got, duck(odd).execute(sql).fetchall())


def _line(fields):
    return "|".join(fields)


def _fields(carrier="AA", dep="BOS", arr="JFK", crs="930", dd="10", ad="20"):
    # a made-up flight line for the tests, fields placed by position
    f = [""] * 32
    f[0], f[6], f[7], f[8], f[11], f[20], f[21] = carrier, dep, arr, "20240601", crs, dd, ad
    return f


def test_parse_binds_by_position_and_rejects_bad_lines(spark):
    rows = [
        ("m.asc", 1, "header|line"),
        ("m.asc", 2, _line(_fields(dd=" 15.0 ", ad="NaN"))),
        ("m.asc", 3, _line(_fields(dd="-3", ad=""))),
        ("m.asc", 4, _line(_fields()[:31])),            # truncated: 31 fields
        ("m.asc", 5, _line(_fields() + ["extra"])),     # stray 33rd field
        ("m.asc", 6, _line(_fields(dd="5", carrier="  "))),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    out = {r.line_no: r for r in parse_flight_lines(df).collect()}
    assert sorted(out) == [2, 3, 6]
    assert (out[2].depart_delay, out[2].arrival_delay) == (15, None)
    assert (out[3].depart_delay, out[3].arrival_delay) == (-3, None)
    assert out[6].carrier is None and out[6].depart_airport == "BOS"


def test_airport_mean_total_delay_ignores_nulls(spark):
    # made-up flights and airport names
    flights = spark.createDataFrame(
        [Row(depart_airport="BOS", arrival_airport="JFK", depart_delay=10, arrival_delay=20),
         Row(depart_airport="BOS", arrival_airport="JFK", depart_delay=-5, arrival_delay=5),
         Row(depart_airport="BOS", arrival_airport="JFK", depart_delay=7, arrival_delay=None),
         Row(depart_airport="XXA", arrival_airport="BOS", depart_delay=1, arrival_delay=1)],
        "depart_airport string, arrival_airport string, depart_delay int, arrival_delay int")
    airports = spark.createDataFrame([("BOS", "Boston"), ("JFK", "Kennedy")], "code string, name string")
    rows = ops.airport_delays(flights, airports).collect()
    assert [(r.airport_code, r.depart_airport, r.delay) for r in rows] == [("BOS", "Boston", 15.0)]


def test_route_total_counts_both_ends(spark):
    # made-up flights
    flights = spark.createDataFrame([("BOS", "JFK")] * 3 + [("BOS", None)],
                                    "depart_airport string, arrival_airport string")
    airports = spark.createDataFrame([("BOS", "Boston")], "code string, name string")
    rows = {(r.depart_airport, r.arrival_airport): r for r in ops.route_counts(flights, airports).collect()}
    assert (rows[("Boston", "JFK")].depart_count, rows[("Boston", "JFK")].total) == (3, 6)
    assert (rows[("Boston", None)].arrival_count, rows[("Boston", None)].total) == (0, 1)


def test_time_blocks(spark):
    df = spark.createDataFrame([(t,) for t in ["559", "600", "1759", "1800", "2400", None, "2460", "12345"]],
                               "CRS_depart_time string")
    got = [(r.departure_hour, r.time_block) for r in ops.departure_blocks(df).collect()]
    assert got == [(5, "10pm-6am"), (6, "6am-10am"), (17, "2pm-6pm"), (18, "6pm-10pm"),
                   (0, "10pm-6am"), (None, None), (None, None), (None, None)]


def test_connections_count_without_building_pairs(spark, sf001):
    plan = jobs.connecting_flights(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_flagship_reads_only_needed_columns(spark, sf001):
    plan = jobs.flight_delay_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line_no:bigint,line:string>" in plan


def test_delay_percentiles_are_close_to_exact(spark, sf001):
    import numpy as np

    got = {r.airport_code: r for r in jobs.airport_delay_percentiles(spark, sf001).collect()}
    exact = jobs.listed_origin_flights(spark, sf001).where("total_delay is not null").toPandas()
    for code, grp in exact.groupby("depart_airport"):
        values = np.sort(grp["total_delay"].to_numpy())
        row = got[code]
        assert row.flights == len(values)
        for p, v in [(0.5, row.p50_delay), (0.9, row.p90_delay)]:
            lo = values[max(0, int(np.floor(p * len(values))) - 2)]
            hi = values[min(len(values) - 1, int(np.ceil(p * len(values))) + 1)]
            assert lo <= v <= hi


def test_read_flight_files_numbers_lines_across_splits(spark, scratch_dir):
    import os

    from skiff.sources.flights import read_flight_files

    expected = []
    for month in ("202406", "202407"):
        name = f"on time+{month}%20.asc"
        lines = ["carrier|flightnum"] + [_line(_fields(dd=str(i))) for i in range(40)]
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected += [(name, i + 1, text) for i, text in enumerate(lines)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = sorted(tuple(r) for r in read_flight_files(spark, scratch_dir).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == sorted(expected)
    flights = parse_flight_lines(spark.createDataFrame(got, "file_name string, line_no long, line string"))
    assert flights.count() == 80


def test_numbering_lines_shuffles_no_text(spark, scratch_dir):
    import os

    from skiff.sources.flights import read_flight_files

    with open(os.path.join(scratch_dir, "june.asc"), "w") as fh:
        fh.write("head\n\n\nlast")
    lines = read_flight_files(spark, scratch_dir)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "FileScan text" not in plan
    assert sorted(map(tuple, lines.collect())) == [("june.asc", i + 1, text) for i, text in enumerate(["head", "", "", "last"])]


def test_counts_per_route_stand_for_the_flights(spark):
    airports = spark.createDataFrame([("AAA", "Alpha"), ("BBB", "Beta"), ("CCC", "Beta"), (None, "None")], "code string, name string")
    flights = spark.createDataFrame([("AAA", "BBB"), ("AAA", "BBB"), ("AAA", None), ("BBB", "AAA"), ("CCC", "AAA"), ("AAA", "CCC"), ("AAA", "AAA"),
                                     ("ZZZ", "AAA"), ("BBB", "ZZZ"), (None, "AAA"), (None, None)], "depart_airport string, arrival_airport string")
    for report in (ops.route_counts, ops.top_routes, ops.endpoint_counts, ops.connection_counts):
        for rows in (flights, flights.limit(0)):
            found, want = report(ops.count_routes(rows), airports), report(rows, airports)
            assert found.dtypes == want.dtypes
            assert_same_rows(found.collect(), want.collect())


def test_reports_from_the_written_flights_table_match(spark, sf001, scratch_dir):
    reports = jobs.build_flight_reports(spark, sf001, f"{scratch_dir}/reports")
    for name, df in reports.items():
        direct = getattr(jobs, name)(spark, sf001)
        assert_same_rows(df.collect(), direct.collect())
