"""Benchmark passages in documents, found with a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.llm.common import stored
from skiff.session import lookup_side

WINDOW_WORDS = 10
ITEM_BYTES_AT_ONCE = 4 << 20  # their windows take about 100 times that in memory
_PAIRS_AT_ONCE = 2_000_000
_TERM = 1 << 40  # a posting is term * _TERM + position

# Words are runs of digits, lower-cased letters and all characters beyond ASCII.
_AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

INDEX = ("row array<long>, doc_id array<long>, n_words array<long>, first array<long>, postings binary")
FOUND = "row long, doc_id long, n_words long, passages array<struct<item_id:long,start:int,end:int>>"


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_AS_WORDS).split()


class Phrases:
    """Windows of all benchmark items as term numbers, grouped by length.

    Every window of ``window`` consecutive words counts; a shorter item is one
    window. Items without words have none."""

    def __init__(self, items: pd.DataFrame, window: int):
        self.terms: dict[bytes, int] = {}
        owners: dict[tuple, set] = {}
        for item_id, text in zip(items["item_id"], items["text"]):
            terms = [self.terms.setdefault(word, len(self.terms)) for word in text_words(text)]
            size = min(window, len(terms))
            for start in range(len(terms) - size + 1 if size else 0):
                owners.setdefault(tuple(terms[start:start + size]), set()).add(None if pd.isna(item_id) else int(item_id))
        self.by_length = {}
        for size in {len(w) for w in owners}:
            windows = [w for w in owners if len(w) == size]
            self.by_length[size] = (np.array(windows, np.int64), [sorted(owners[w], key=str) for w in windows])
        self.rarest_first = {size: np.tile(np.arange(size), (len(w), 1)) for size, (w, _) in self.by_length.items()}

    def order_by(self, counts: np.ndarray) -> None:
        self.rarest_first = {size: np.argsort(counts[w], axis=1, kind="stable") for size, (w, _) in self.by_length.items()}


def index_documents(docs: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """The positional index, one row for each batch of documents.

    Holds the place of every benchmark term that may be part of a match: those
    in a stretch with enough benchmark terms for a whole window. Other places
    can't match and aren't stored. Documents keep a gap between each other."""
    gap = WINDOW_WORDS + 2 * slop + max(phrases.by_length, default=0)
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phrases = shared.value
        for batch in batches:
            parts, n_words = [np.full(gap, -1, np.int32)], []
            for text in batch["text"]:
                words = text_words(text)
                n_words.append(len(words))
                parts += [np.fromiter(map(phrases.terms.get, words, repeat(-1)), np.int32, len(words)), parts[0]]
            terms = np.concatenate(parts)
            keep = np.zeros(len(terms), bool)
            for size, (windows, _) in phrases.by_length.items():
                own = np.zeros(len(phrases.terms) + 1, bool)
                own[windows] = True
                known = np.concatenate([[0], np.cumsum(own[terms])])
                span = size + 2 * slop
                starts = np.flatnonzero(known[span:] - known[:-span] >= size)
                edges = np.zeros(len(terms) + 1, np.int64)
                edges[starts] += 1
                edges[starts + span] -= 1
                keep |= (np.cumsum(edges[:-1]) > 0) & own[terms]
            places = np.flatnonzero(keep)
            first = gap + np.cumsum([0, *n_words[:-1]]) + gap * np.arange(len(n_words))
            yield pd.DataFrame({"row": [batch["row"].to_numpy()], "doc_id": [batch["doc_id"].astype("Int64").tolist()],
                                "n_words": [n_words], "first": [first],
                                "postings": [np.sort(terms[places].astype(np.int64) * _TERM + places).tobytes()]}
                               ).map(lambda x: None if x is pd.NA else x)

    rows = docs.select("row", F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInPandas(index, INDEX)


def term_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """How often each benchmark term stands in the index."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for postings in batch["postings"]:
                total += np.bincount(np.frombuffer(postings, np.int64) // _TERM, minlength=n_terms)
        yield pd.DataFrame({"term": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(n_terms, np.int64)
    for row in index.select("postings").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def intersect(postings: np.ndarray, windows: np.ndarray, order: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, start) of all matches: the places of each window's rarest term,
    moved back by its offset, and narrowed down by the lists of its other terms
    from rare to common."""
    terms = np.arange(windows.max() + 2)
    lists = np.searchsorted(postings, terms * _TERM)
    sizes = np.diff(lists)
    possible = np.flatnonzero((sizes[windows] > 0).all(axis=1))
    anchors = windows[possible, order[possible, 0]]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    cuts = np.searchsorted(np.cumsum(sizes[anchors]), np.arange(0, sizes[anchors].sum(), _PAIRS_AT_ONCE))
    for chosen in np.split(np.arange(len(possible)), np.unique(cuts)[1:]) if len(possible) else []:
        n = sizes[anchors[chosen]]
        which = np.repeat(possible[chosen], n)
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = postings[np.repeat(lists[anchors[chosen]], n) + nth] % _TERM - order[which, 0]
        for k in range(1, windows.shape[1]):
            offset = order[which, k]
            wanted = windows[which, offset] * _TERM + start + offset
            at = np.searchsorted(postings, wanted - slop)
            there = postings[np.minimum(at, len(postings) - 1)]
            near = (at < len(postings)) & (there <= wanted + slop)
            which, start = which[near], start[near]
        found.append((which, start))
    return np.concatenate([w for w, _ in found]), np.concatenate([s for _, s in found])


def search(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Passages of each indexed document; overlapping windows of an item are one."""
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phrases = shared.value
        for batch in batches:
            for shard in batch.itertuples(index=False):
                postings, first = np.frombuffer(shard.postings, np.int64), np.asarray(shard.first)
                passages: list[list] = [[] for _ in first]
                hits = []
                for size, (windows, owners) in phrases.by_length.items():
                    which, start = intersect(postings, windows, phrases.rarest_first[size], slop)
                    doc = np.maximum(np.searchsorted(first, start, "right") - 1, 0)
                    hits += [(d, item, s, s + size) for d, w, s in zip(doc.tolist(), which.tolist(), (start - first[doc]).tolist())
                             for item in owners[w]]
                for doc, item, start, end in sorted(hits, key=lambda h: (h[0], str(h[1]), h[2])):
                    own, start, end = passages[doc], max(start, 0), min(end, int(shard.n_words[doc]))
                    if own and own[-1][0] == item and start <= own[-1][2]:
                        own[-1] = (item, own[-1][1], max(end, own[-1][2]))
                    else:
                        own.append((item, start, end))
                yield pd.DataFrame({"row": shard.row, "doc_id": pd.array([None if pd.isna(x) else int(x) for x in shard.doc_id], "Int64"),
                                    "n_words": shard.n_words, "passages": passages})

    return index.mapInPandas(look_up, FOUND)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """(doc_id, n_words, passages) for every row of ``docs`` (doc_id, text).

    passages lists, for each item of ``items`` (item_id, text) with a window of
    ``window`` consecutive words in the document, the word ranges [start, end)
    covered. With ``slop`` 0 these are exact phrases; otherwise proximity
    matches, where each word may stand up to ``slop`` words from its place.

    Null and empty texts have no words and match nothing. Repeated rows each
    get their row. The items go to the executors in blocks of a fixed size;
    a larger set takes several passes, whose passages are put together."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES_AT_ONCE) or 1
    docs = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    docs = stored(docs) if blocks > 1 else docs
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        phrases = Phrases(own.select(F.col("item_id").cast("long"), "text").toPandas(), window)
        index = stored(index_documents(docs, phrases, slop))
        phrases.order_by(term_counts(index, len(phrases.terms)))
        part = search(index, phrases, slop)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                         F.flatten(F.collect_list("passages")).alias("passages"))
    return found.drop("row")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item.
    Rows without a doc_id stay."""
    hit = find_passages(docs, items, window).where("size(passages) > 0 and doc_id is not null").select("doc_id").distinct()
    return docs.join(lookup_side(stored(hit)), "doc_id", "left_anti").select(docs.columns)
