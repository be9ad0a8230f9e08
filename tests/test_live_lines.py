"""The stream jobs on live lines, here text files that arrive in a folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from skiff.operators.moderation import clean_lines
from skiff.plans import flights
from skiff.plans.moderation import blocked_filter, blocked_terms
from skiff.sources.flights import read_flight_files
from skiff.sources.tables import read_live_lines, read_table
from skiff.streaming.moderation import message_moderation_stream
from skiff.streaming.prices import price_signal_stream
from skiff.streaming.unique_senders import unique_sender_stream


def test_moderation_passes_live_lines_unchanged_and_resumes(spark, sf0001, tmp_path):
    term = blocked_terms(spark, sf0001).where("term rlike '^[a-z]+$'").first().term
    # The filter flags some other words as well, so the test takes two that it doesn't.
    words = spark.createDataFrame([(f"qq{i}",) for i in range(50)], "value string")
    one, two = sorted(r.value for r in clean_lines(words, blocked_filter(spark, sf0001)).collect())[:2]
    folder = tmp_path / "lines"
    folder.mkdir()
    # Made-up chat lines.
    (folder / "a.txt").write_bytes(f" {one} {two} \r\n\n{one} {term}\n".encode())
    for expected in (["", f" {one} {two} \r"], ["", f" {one} {two} \r", one]):
        rows = message_moderation_stream(spark, sf0001, str(tmp_path / "run"),
                                         lines=read_live_lines(spark, "text", path=str(folder))).collect()
        assert sorted(r.value for r in rows) == expected and all(r.received_at for r in rows)
        (folder / "b.txt").write_text(f"{one}\n")


def test_live_senders_are_counted(spark, sf0001, tmp_path):
    # Made-up click lines.
    line = "At 2024-01-02 03:04:05.000000, sender {}  said: shoes\n"
    (tmp_path / "clicks.txt").write_text("".join(line.format(s) for s in ("s1", "s2", "s1")))
    lines = read_live_lines(spark, "text", path=str(tmp_path))
    assert unique_sender_stream(spark, sf0001, lines=lines).first().estimate == 2


def test_price_signals_take_the_arrival_time_from_file_names(spark, tmp_path):
    # Made-up bars: the second file closes the first window, and the third comes too late for it.
    for minute, times in [("01", ["09:00:00", "09:09:00"]), ("02", ["09:25:00"]), ("03", ["09:05:00"])]:
        (tmp_path / f"minute{minute}").write_text("".join(f"QRTZ\t2024-01-02 {t}\t1\t1\t1\t10.5\t100\n" for t in times))
    arrival = F.timestamp_seconds(F.regexp_extract("_metadata.file_path", "minute([0-9]+)", 1).cast("long"))
    lines = read_live_lines(spark, "text", arrival=arrival, path=str(tmp_path))
    assert [r[0] for r in price_signal_stream(spark, None, lines=lines).collect()] == ["(2024-01-02 09:00:00 hold QRTZ)"]


def test_flight_reports_from_raw_files(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "ontime_lines").orderBy("file_name", "line_no").toPandas()
    (tmp_path / "raw").mkdir()
    for name, own in lines.groupby("file_name"):
        (tmp_path / "raw" / name).write_text("".join(line + "\n" for line in own["line"]))
    reports = flights.build_flight_reports(spark, sf0001, str(tmp_path / "out"), read_flight_files(spark, str(tmp_path / "raw")))
    assert reports["flight_delay_report"].collect() == flights.flight_delay_report(spark, sf0001).collect()
