"""Near-duplicate vectors by lattice hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.llm.common import connected_components, stored, whole_groups

MIN_COSINE = 0.9
TABLES = 8
BLOCKS = 2
PROBES = 2
# Edge of a lattice cell for vectors of length 1. With these settings 99 of 100
# pairs with cosine 0.9 meet in 64 dimensions, and nearly all closer ones.
CELL = 0.7
GROUP_ROWS = 1000
_SMALL = 12


def lattice_steps() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice: from a cell to its neighbours."""
    whole = [[s if k == i else t if k == j else 0 for k in range(8)]
             for i, j in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    half = [signs for signs in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in signs) % 2 == 0]
    return np.array(whole + half)


def nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest whole-number points with an even sum."""
    near = np.rint(points)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = points[odd] - near[odd]
    worst = np.abs(off).argmax(axis=1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The E8 lattice is the even points together with those moved by a half."""
    whole, half = nearest_even(points), nearest_even(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def lattice_keys(unit: np.ndarray, seed: int = 3) -> np.ndarray:
    """Keys of each vector's own cell and of neighbouring cells, in all tables.

    A table joins ``BLOCKS`` random projections to 8 dimensions. A neighbour
    differs from the own cell in one of them, where the vector is closest."""
    random, steps = np.random.default_rng([seed, unit.shape[1]]), lattice_steps()
    mix = random.integers(1, 1 << 62, (TABLES, BLOCKS, 8)) | 1
    keys = []
    for table in range(TABLES):
        own, moved = np.full(len(unit), table, np.int64), []
        for block in range(BLOCKS):
            projection = np.linalg.qr(random.normal(size=(max(8, unit.shape[1]), 8)))[0][:unit.shape[1]]
            points = unit @ projection * (np.sqrt(max(8, unit.shape[1]) / 8) / CELL)
            cell = nearest_lattice_point(points)
            toward = np.argpartition(-((points - cell) @ steps.T), PROBES, axis=1)[:, :PROBES]
            own += ((2 * cell).astype(np.int64) * mix[table, block]).sum(axis=1)
            moved += [((2 * steps[toward[:, k]]).astype(np.int64) * mix[table, block]).sum(axis=1) for k in range(PROBES)]
        keys += [own, *(own + m for m in moved)]
    return np.stack(keys, axis=1)


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _compare(members: DataFrame, vectors: DataFrame, count: bool) -> DataFrame:
    """Compare the members (grp, id) of each group by cosine.

    Large groups are cut into blocks, and each pair of blocks is one piece of
    work, so that no task holds a whole group. Returns links (a, b) that
    connect what is linked within a piece, or with ``count`` for each id how
    many other vectors it is linked to (id, links)."""
    sizes = members.groupBy("grp").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("blocks"), F.count("*").alias("size")).where("size > 1")
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    rows = (members.join(sizes, "grp").withColumn("side", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("grp", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "id"))
    keys = ["grp", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (same for whole in whole_groups(batches, keys) for _, same in whole.groupby(whole["embedding"].map(len))):
            unit, ids = unit_vectors(batch["embedding"]), batch["id"].to_numpy()
            copies, side = batch["copies"].to_numpy(), batch["side"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (batch[keys].to_numpy()[1:] != batch[keys].to_numpy()[:-1]).any(axis=1)])
            ends = np.r_[starts[1:], len(batch)]
            small = ends - starts <= _SMALL
            group = np.repeat(np.arange(len(starts)), ends - starts)
            links, totals = [], np.zeros(len(batch), np.int64)
            for step in range(1, _SMALL):
                first = np.flatnonzero((group[step:] == group[:-step]) & small[group[step:]])
                first = first[np.einsum("ij,ij->i", unit[first], unit[first + step]) >= MIN_COSINE]
                links.append(np.stack([ids[first], ids[first + step]], axis=1))
                np.add.at(totals, first, copies[first + step])
                np.add.at(totals, first + step, copies[first])
            for start, end in zip(starts[~small], ends[~small]):
                own = slice(start, end)
                linked = unit[own] @ unit[own].T >= MIN_COSINE
                np.fill_diagonal(linked, False)
                if count:
                    if batch["low"].iat[start] != batch["high"].iat[start]:
                        linked &= side[own][:, None] != side[own][None]
                    totals[own] = linked @ copies[own]
                    continue
                lowest, before = np.arange(end - start), None
                while before is None or (lowest != before).any():
                    before = lowest
                    lowest = np.minimum(lowest, np.where(linked, lowest[None], end).min(axis=1))
                moved = np.flatnonzero(lowest != np.arange(end - start))
                links.append(np.stack([ids[own][moved], ids[own][lowest[moved]]], axis=1))
            if count:
                yield pd.DataFrame({"id": ids, "links": totals})
            else:
                yield pd.DataFrame(np.unique(np.concatenate(links), axis=0), columns=["a", "b"])

    full = rows.join(vectors, "id").select(*keys, "side", "id", "copies", "embedding")
    return full.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "id long, links long" if count else "a long, b long")


def near_duplicates(table: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``table``
    (vec_id, embedding).

    n_links counts the other vectors with cosine 0.9 or more, component_id is
    the smallest vec_id that links reach, kept marks the row that has it.
    Vectors that are null, empty, zero, or hold null or non-finite components
    link with nothing; neither do vectors of different lengths. Equal vectors
    are one until the end. Vectors that meet in a lattice cell are compared,
    which finds the components; links are then counted within each of them."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    table = table.select(F.col("vec_id").cast("long"), F.when(usable, F.col("embedding")).alias("embedding"))
    vectors = stored(table.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "embedding"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].map(len)):
                keys = lattice_keys(unit_vectors(same["embedding"]))
                yield pd.DataFrame({"grp": keys.ravel(), "id": np.repeat(same["id"].to_numpy(), keys.shape[1])})

    cells = stored(vectors.select("id", "embedding").mapInPandas(hashed, "grp long, id long").distinct())
    components = stored(connected_components(_compare(cells, vectors, count=False)))
    links = _compare(components.select(F.col("component").alias("grp"), F.col("node").alias("id")), vectors, count=True)
    links = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (vectors.join(components, vectors["id"] == components["node"], "left").join(links, "id", "left")
             .select(F.col("embedding").alias("_same"), F.coalesce("component", "id").alias("_component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links")))
    out = table.join(found, table["embedding"] == found["_same"], "left")
    component = F.coalesce("_component", "vec_id")
    return out.select("vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
