"""Filters in blocks, and the senders judged by them."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skiff.operators import blocked_filter as bf
from skiff.plans import clicks
from tests.conftest import data_root


def test_all_added_values_are_found_and_few_others(spark):
    values, blocks = spark.range(400_000).selectExpr("concat('term', id) term", "id"), bf.block_count(200_000)
    halves = [bf.build_filter(values.where(f"id < 200000 and id % 2 = {i}"), "term", blocks) for i in (0, 1)]
    found = bf.probe_filter(values, "term", bf.merge_filters(*halves), blocks)
    added, others = found.groupBy((F.col("id") < 200_000).alias("added")).agg(F.avg(F.col("may_hold").cast("int")).alias("share")).orderBy(F.desc("added")).collect()
    assert added.share == 1 and 0.5 * bf.false_alarm_rate() < others.share < 2 * bf.false_alarm_rate() < 0.01


def test_empty_filters_and_nulls(spark):
    values = spark.createDataFrame([("a", True), (None, True)], "term string, may_hold boolean")
    none = bf.build_filter(values.limit(0), "term", 1)
    assert [tuple(r) for r in bf.probe_filter(values, "term", none, 1).collect()] == [("a", False), (None, False)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_returning_senders_stay_within_the_error(spark, folder):
    data = f"{data_root()}/{folder}"
    days, seen = defaultdict(set), set()
    for r in clicks.parse_click_lines(spark, data).where("ts is not null and sender is not null").collect():
        days[r.ts.date()].add(r.sender)
    found = {r.day: r for r in clicks.returning_senders(spark, data).collect()}
    assert found.keys() == days.keys()
    for day in sorted(days):
        known, row = len(days[day] & seen), found[day]
        assert row.senders == len(days[day]) == row.returning + row.new_senders
        assert known <= row.returning <= known + 10 + 0.02 * (len(days[day]) - known)
        assert seen or row.returning == 0
        seen |= days[day]
