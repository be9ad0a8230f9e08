"""Zipped flight files, and a click log that grows while it is read."""

from __future__ import annotations

import zipfile

import pytest

from skiff.plans import flights
from skiff.sources.archives import read_zipped_lines
from skiff.streaming.clicks import ingest_click_log


def test_zipped_lines_end_at_line_feeds_only(spark, tmp_path):
    texts = {"a +%20.asc": b"head\n\n\rx\x0b|\xff", "b": b"", "c": b"one\n"}
    for name, text in texts.items():
        with zipfile.ZipFile(tmp_path / f"{name} 1.zip", "w", zipfile.ZIP_DEFLATED) as out:
            out.writestr(name, text)
    found = {(r.archive, r.file_name, r.line_no, r.line) for r in read_zipped_lines(spark, str(tmp_path)).collect()}
    first = ("a +%20.asc 1.zip", "a +%20.asc")
    assert found == {(*first, 1, "head"), (*first, 2, ""), (*first, 3, "\rx\x0b|\ufffd"), ("c 1.zip", "c", 1, "one")}


def test_archives_give_flights_rejects_and_unreadable_files(spark, tmp_path):
    # Made-up flight lines of 32 fields.
    good = "|".join(["ZZ", "7", *["x"] * 4, "AAA", "BBB", *["1"] * 24])
    with zipfile.ZipFile(tmp_path / "june.zip", "w", zipfile.ZIP_DEFLATED) as out:
        out.writestr("june.asc", f"header\n{good}\nshort|line\n{good}\n")
    whole = (tmp_path / "june.zip").read_bytes()
    (tmp_path / "cut.zip").write_bytes(whole[:60])
    (tmp_path / "changed.zip").write_bytes(whole[:45] + b"????" + whole[49:])
    (tmp_path / "pointer.zip").write_text("no archive\n")
    loaded = flights.load_flight_archives(spark, str(tmp_path), str(tmp_path / "out"))
    assert [(r.file_name, r.line_no, r.carrier, r.arrival_airport, r.depart_delay) for r in loaded["flights"].orderBy("line_no").collect()] == [
        ("june.asc", 2, "ZZ", "BBB", 1), ("june.asc", 4, "ZZ", "BBB", 1)]
    assert [tuple(r) for r in loaded["rejected_lines"].collect()] == [("june.asc", 3, "short|line")]
    assert {r.archive for r in loaded["unreadable_files"].collect()} == {"changed.zip", "cut.zip", "pointer.zip"}


def test_a_folder_without_archives_gives_empty_tables(spark, tmp_path):
    (tmp_path / "in").mkdir()
    loaded = flights.load_flight_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [table.count() for table in loaded.values()] == [0, 0, 0]


@pytest.mark.parametrize("split_bytes", [7, 64 << 20])
def test_every_line_of_a_growing_log_counts_once(spark, tmp_path, split_bytes):
    # Made-up click lines; the steps end within a line, within a character and after a line feed.
    lines = ["At 2024-03-02 03:04:05, sender s1  said: q1", "", "no click ü\r", "", "At 2024-03-02 03:04:06, sender s2  said: q2", "é", "open"]
    text = "\n".join(lines).encode()
    cuts = [0, 20, text.index("ü".encode()) + 1, text.index(b"At", 9), len(text) - 5, len(text)]
    log = tmp_path / "clicks.log"
    log.touch()
    for start, end in zip(cuts, cuts[1:]):
        with log.open("ab") as out:
            out.write(text[start:end])
        found = ingest_click_log(spark, str(log), str(tmp_path / "run"), split_bytes)
        assert found.count() == text[:end].count(b"\n")
    place, want = 0, []
    for line in lines[:-1]:
        want.append((place, *(("s1", "q1") if "s1" in line else ("s2", "q2") if "s2" in line else (None, None))))
        place += len(line.encode()) + 1
    assert [(r.byte_offset, r.sender, r.query) for r in found.orderBy("byte_offset").collect()] == want
