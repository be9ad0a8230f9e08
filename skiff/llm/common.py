"""Helpers shared by the corpus operators: stored intermediates, complete
groups from sorted partitions, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.session import BROADCAST_ROW_LIMIT, checkpoint_root

_LEAST_PARTITIONS = 12
_LINKS_IN_PARTITION = 20_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, so that
    later steps read it there, also after an executor is lost."""
    context = df.sparkSession.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def slices(batch: pd.DataFrame | pd.Series, rows: int = 1000) -> Iterator[pd.DataFrame | pd.Series]:
    """A batch in smaller parts, so that a worker's intermediates stay small."""
    for start in range(0, len(batch), rows):
        yield batch.iloc[start:start + rows]


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches of a partition sorted by ``keys``, cut anew so that no group of
    equal keys is spread over two of them."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(batch) if not last.any() else int(last.argmax())
        if start or (waiting and (waiting[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()):
            if start or waiting:
                yield pd.concat([*waiting, batch.iloc[:start]], ignore_index=True)
            waiting = []
        waiting.append(batch.iloc[start:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): component is the
    smallest node that can be reached.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of steps follows the logarithm of the longest chain. Null ends and
    self links are ignored. Each step is stored, so lineage stays short. Links
    are kept in as many partitions as their number asks for, and the smallest
    neighbours are broadcast while they are few: else most of the time of a step
    would go into empty tasks."""
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("a is not null and b is not null and a <> b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select("v", "v")).distinct())
        state = now
        partitions = _LEAST_PARTITIONS + now[0] // _LINKS_IN_PARTITION
        # No more nodes have links than there are ends of links.
        side = F.broadcast if 2 * now[0] <= BROADCAST_ROW_LIMIT else lambda df: df
        edges = edges.coalesce(partitions)
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(partitions)
        larger = both.where("v > u").join(side(lowest), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = stored(larger.distinct().coalesce(partitions))
        lowest = larger.groupBy("u").agg(F.min("v").alias("m")).coalesce(partitions)
        smaller = larger.join(side(lowest), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.union(lowest).distinct().coalesce(partitions))
