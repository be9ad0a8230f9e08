"""Hand-worked small cases and properties for the column rules and sketches."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skiff.operators import bloom as bl
from skiff.operators import prices, sketches
from skiff.operators import moderation as mod
from skiff.sources.feeds import parse_click_lines, parse_tick_lines
from skiff.sources.words import read_lexicon

STOP = ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for"]


def _stories(spark, texts):
    return spark.createDataFrame([(f"D{i}", t) for i, t in enumerate(texts)], "doc_id string, text string")


def _stops(spark, words=STOP):
    return spark.createDataFrame([(w,) for w in words], "word string")


def test_single_space_pieces(spark):
    lines = spark.createDataFrame([("a  b",), ("",), (" x\ty",)], "value string")
    assert [r.word for r in mod.explode_words(lines).collect()] == ["a", "", "b", "", "", "x\ty"]


def test_lexicon_lines(spark):
    # made-up term list lines, valid and invalid
    lines = spark.createDataFrame([(x,) for x in [
        "scum\t-5", "scum\t-5", " two words\t-4 \r", "# comment", "", "noscore\t", "bad\tx",
        "\t-4", "tab\t1\t2", "plus\t+3"]], "line string")
    got = sorted((r.term, r.score) for r in read_lexicon(lines).collect())
    assert got == [("plus", 3), ("scum", -5), ("two words", -4)]


def test_confirmed_moderation_is_case_and_punctuation_sensitive(spark):
    # made-up chat lines
    lines = spark.createDataFrame([(x,) for x in ["you scum", "you Scum", "scum!", ""]], "value string")
    terms = spark.createDataFrame([("scum",)], "term string")
    kept = sorted(r.value for r in mod.clean_lines_confirmed(lines, terms).collect())
    assert kept == ["", "scum!", "you Scum"]
    norm = sorted(r.value for r in mod.clean_lines_confirmed(
        spark.createDataFrame([(x,) for x in ["Scum!", "scum", "scummy", "s.cum", "…scum…"]], "value string"),
        terms, normalize=True).collect())
    assert norm == ["s.cum", "scummy"]


def test_no_break_space_separates_tokens(spark):
    bloom = bl.BloomFilter.load(bl.bloom_build(spark.createDataFrame([("scum",)], "term string")))
    lines = spark.createDataFrame([("you\u00a0scum",), ("youscum",)], "value string")
    assert [r.value for r in mod.clean_lines(lines, bloom).collect()] == ["youscum"]


def test_bloom_positions_match_md5(spark):
    terms = ["scum", "idiot", "Ünï", "two words", ""]
    row = bl.bloom_build(spark.createDataFrame([(t,) for t in terms], "term string")).first()
    expected = sorted({int(hashlib.md5(t.encode()).hexdigest(), 16) % 1000 for t in terms})
    assert (row.m, row.k, row.set_bits) == (1000, 1, expected)


def test_bloom_export_bit_order(spark):
    for m, packed in [(16, bytes([0x80, 0x00])), (10, bytes([0x02, 0x00]))]:
        df = spark.createDataFrame([(m, 1, [0])], "m int, k int, set_bits array<int>")
        row = bl.bloom_export(df).first()
        assert bytes(row.packed) == packed


def test_bloom_export_base64_has_no_line_breaks(spark):
    df = spark.createDataFrame([(1000, 1, list(range(0, 1000, 7)))], "m int, k int, set_bits array<int>")
    row = bl.bloom_export(df).first()
    assert len(row.packed) == 125 and len(row.b64) == 168


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=30))
def test_bloom_has_no_false_negatives(spark, terms):
    tdf = spark.createDataFrame([(t,) for t in terms], "term string")
    bloom = bl.BloomFilter.load(bl.bloom_build(tdf, m=64, k=3))
    assert all(r.hit for r in tdf.select(bloom.might_contain(F.col("term")).alias("hit")).collect())


def test_empty_input_estimates_zero(spark):
    empty = spark.createDataFrame([], "sender string")
    assert sketches.hll_estimate(sketches.hll_registers(empty, "sender")).first().estimate == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=8), min_size=1, max_size=200))
def test_registers_ignore_order_repeats_and_partitions(spark, values):
    a = spark.createDataFrame([(v,) for v in values], "sender string")
    b = spark.createDataFrame([(v,) for v in reversed(values * 2)], "sender string").repartition(5)
    ra = sorted(tuple(r) for r in sketches.hll_registers(a, "sender").collect())
    rb = sorted(tuple(r) for r in sketches.hll_registers(b, "sender").collect())
    assert ra == rb


def test_click_line(spark):
    # made-up click-log lines, one truncated and one empty
    lines = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2), "At 2024-01-02 09:30:00.250000, sender sndr0042  said: qry0007\r"),
         (dt.datetime(2024, 1, 2), "At 2024-01-02 09:30:00, sender"),
         (dt.datetime(2024, 1, 2), "")], "received_at timestamp, value string")
    rows = parse_click_lines(lines).collect()
    assert (rows[0].ts, rows[0].sender, rows[0].query) == (dt.datetime(2024, 1, 2, 9, 30, 0, 250000), "sndr0042", "qry0007")
    assert (rows[1].ts, rows[1].sender, rows[1].query) == (dt.datetime(2024, 1, 2, 9, 30), None, None)
    assert (rows[2].ts, rows[2].sender) == (None, None)


def test_tick_line_sum_indicator_and_format(spark):
    # made-up price bars, one with a malformed time and one with nan
    lines = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2), "QRTZ\t2024-01-02 09:30:00\t100.0\t126.0\t99.5\t125.0\t12000"),
         (dt.datetime(2024, 1, 2), "QRTZ\t2024-01-02T09:31:00\t1\t1\t1\t1\t1"),
         (dt.datetime(2024, 1, 2), "MELD\t2024-01-02 09:30:00\t1\t1\t1\tnan")],
        "received_at timestamp, value string")
    ticks = parse_tick_lines(lines)
    assert ticks.collect()[1].datetime is None and ticks.collect()[2].close is None
    sums = {r.symbol: r.close_sum for r in prices.window_close_sum(ticks).collect()}
    assert sums == {"QRTZ": 125.0, "MELD": None}
    ind = {r.symbol: r.indicator for r in prices.reciprocal_indicator(prices.window_close_sum(ticks)).collect()}
    assert ind == {"QRTZ": 8.0, "MELD": None}
    sig = prices.reciprocal_signals(prices.reciprocal_indicator(prices.window_close_sum(ticks)))
    line = sig.where("symbol = 'QRTZ'").select(
        prices.format_signal(F.col("window_start"), F.col("signal"), F.col("symbol"))).first()[0]
    assert line == "(2024-01-02 09:30:00 hold QRTZ)"


def test_signal_labels(spark):
    df = spark.createDataFrame([(2.0, 1.0), (1.0, 2.0), (1.0, 1.0), (None, 1.0)], "fast double, slow double")
    comp = prices.compare(F.col("fast"), F.col("slow"))
    got = [r[0] for r in df.select(prices.trade_signal(comp, above="buy")).collect()]
    assert got == ["buy", "sell", "hold", "hold"]


def test_read_corpus_files_keys_by_file_name(spark, scratch_dir):
    import os

    from skiff.sources.words import read_corpus_files

    folder = os.path.join(scratch_dir, "stories")
    os.makedirs(os.path.join(folder, "nested"))
    for name, body in [("A_TALE", "First line.\nSecond line.\n"), ("EMPTY", "")]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(body)
    with open(os.path.join(folder, "nested", "SKIPPED"), "w") as fh:
        fh.write("not read")
    got = {r.doc_id: r.text for r in read_corpus_files(spark, folder).collect()}
    assert got == {"A_TALE": "First line.\nSecond line.\n", "EMPTY": ""}


def test_scale_settings_size_shuffle_partitions():
    from skiff.session import scale_settings

    big = scale_settings(100 * 2 ** 40, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = scale_settings(10 * 2 ** 20, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_written_tables_round_trip(spark, sf0001, scratch_dir):
    from skiff.plans import flights, moderation

    moderation.write_bloom_export(spark, sf0001, f"{scratch_dir}/bloom")
    back = spark.read.parquet(f"{scratch_dir}/bloom").first()
    direct = moderation.bloom_export(spark, sf0001).first()
    assert (back.m, back.k, bytes(back.packed), back.b64) == (direct.m, direct.k, bytes(direct.packed), direct.b64)
    flights.write_flights(spark, sf0001, f"{scratch_dir}/flights")
    typed = spark.read.parquet(f"{scratch_dir}/flights/flights")
    assert sorted(typed.collect()) == sorted(flights.parse_flight_lines(spark, sf0001).collect())
    rejected = spark.read.parquet(f"{scratch_dir}/flights/rejected_lines").count()
    validation = spark.read.parquet(f"{scratch_dir}/flights/validation").collect()
    assert rejected == sum(r.rejected for r in validation)


def test_writers_never_replace_existing_tables(spark, sf0001, scratch_dir):
    from skiff.plans import moderation

    moderation.write_bloom_export(spark, sf0001, f"{scratch_dir}/bloom")
    with pytest.raises(Exception):
        moderation.write_bloom_export(spark, sf0001, f"{scratch_dir}/bloom")


def test_header_switch_keeps_line_one(spark):
    from skiff.sources.flights import parse_flight_lines

    line = "|".join(["AA"] + [""] * 31)
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string")
    assert parse_flight_lines(df).count() == 0
    assert parse_flight_lines(df, header=False).count() == 1


def test_confirmed_moderation_with_the_join_path(spark, monkeypatch):
    # made-up chat lines; a zero limit forces the join path for large term lists
    monkeypatch.setattr(mod, "INLINE_TERM_LIMIT", 0)
    lines = spark.createDataFrame([(x,) for x in ["you scum", "you Scum", "scum!", "", "you scum"]], "value string")
    terms = spark.createDataFrame([("scum",)], "term string")
    kept = sorted(r.value for r in mod.clean_lines_confirmed(lines, terms).collect())
    assert kept == ["", "scum!", "you Scum"]
    hits = {r.term: r.lines for r in mod.term_hits(lines, terms).collect()}
    assert hits == {"scum": 2}


def test_decoding_uses_the_given_code_table(spark):
    # made-up flights and code table
    from skiff.operators import flights as ops

    flights = spark.createDataFrame([("MCO", "OAK"), ("ZZZ", None)], "depart_airport string, arrival_airport string")
    names = spark.createDataFrame([("MCO", "Orlando"), ("OAK", "Oakland")], "code string, name string")
    decoded = ops.decode_codes(flights, ["depart_airport", "arrival_airport"], names).collect()
    got = sorted((tuple(r) for r in decoded), key=str)
    assert got == [("Orlando", "Oakland"), ("ZZZ", None)]


def test_filter_quality_paths_agree(spark, sf001, monkeypatch):
    from skiff.plans import moderation as jobs

    one_scan = jobs.moderation_filter_quality(spark, sf001).collect()
    monkeypatch.setattr(mod, "INLINE_TERM_LIMIT", 0)
    joined = jobs.moderation_filter_quality(spark, sf001).collect()
    assert one_scan == joined


def test_results_do_not_depend_on_the_callers_time_zone(spark, sf0001):
    from skiff.plans import clicks as click_jobs
    from skiff.plans import prices as price_jobs

    def run():
        return (sorted(click_jobs.distinct_senders_per_day(spark, sf0001).collect()),
                sorted(price_jobs.window_close_sum(spark, sf0001).collect()))

    in_utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lookup_tables_too_big_to_broadcast_take_a_shuffle_join(spark, sf001, monkeypatch):
    from skiff import session
    from skiff.plans import flights as flight_jobs

    broadcast = sorted(flight_jobs.route_counts(spark, sf001).collect())
    monkeypatch.setattr(session, "BROADCAST_ROW_LIMIT", 0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = flight_jobs.route_counts(spark, sf001)
        assert "BroadcastExchange" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert sorted(shuffled.collect()) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("name", ["clean_messages_confirmed", "clean_messages_normalized", "blocked_term_hits"])
def test_exact_moderation_paths_agree(spark, sf001, monkeypatch, name):
    from skiff.plans import moderation as jobs

    inline = sorted(getattr(jobs, name)(spark, sf001).collect())
    monkeypatch.setattr(mod, "INLINE_TERM_LIMIT", 0)
    joined = sorted(getattr(jobs, name)(spark, sf001).collect())
    assert joined == inline


def test_lookups_are_small_by_rows_and_bytes(spark, monkeypatch):
    from skiff import session

    rows = spark.createDataFrame([(1, "a" * 100), (2, None)], "a int, b string")
    assert session.is_small(rows) and session.is_small(rows.limit(0)) and not session.is_small(rows, 1)
    monkeypatch.setattr(session, "BROADCAST_BYTE_LIMIT", 50)
    assert not session.is_small(rows)
