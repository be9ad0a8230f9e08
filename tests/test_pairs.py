"""The join of two price streams, in one run and over several."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skiff.sources.tables import read_table
from skiff.streaming import pairs
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_equal_a_join_of_the_tables(spark, folder):
    data = f"{data_root()}/{folder}"
    assert_same_rows(pairs.symbol_pair_stream(spark, data).collect(), duck(data).execute(pairs.SYMBOL_PAIR_STREAM_SQL).fetchall())


def test_restarted_streams_lose_and_repeat_no_pair(spark, sf0001, scratch_dir):
    ticks = read_table(spark, sf0001, "tick_lines")
    cuts = [None, "2024-01-12 15:07", "2024-02-01 16:31", None]
    folder = os.path.join(scratch_dir, "tick_lines.parquet")
    for start, end in zip(cuts, cuts[1:]):
        part = ticks.where((F.lit(start is None) | (F.col("received_at") >= F.lit(start))) & (F.lit(end is None) | (F.col("received_at") < F.lit(end))))
        part.coalesce(1).write.mode("append").parquet(folder)
        found = pairs.symbol_pair_stream(spark, scratch_dir, run_dir=f"{scratch_dir}/run").collect()
    assert_same_rows(found, duck(sf0001).execute(pairs.SYMBOL_PAIR_STREAM_SQL).fetchall())
