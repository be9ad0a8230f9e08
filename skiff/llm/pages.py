"""Main text of web pages by a tree-structured graphical model."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from skiff.llm.labelled_pages import labelled_pages, plain_pages

# A quote opens a value only directly after "="; elsewhere it is a character like others.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|textarea|iframe)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"(?P<attributes>(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?+)*+)>"
    r"|<[!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SENTENCE_END = re.compile(r"[.!?…](?=[\s\"'”’»)]|\Z)")
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
# A new element of these kinds ends an open one of the same row.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
SCOPES = frozenset("ul ol dl table".split())
# Elements whose content is no text of the page, and those of them that can't stand in one of their own kind.
HIDDEN = frozenset("template select button svg object".split())
SINGLE = frozenset(("select", "button"))


def hidden_parts(markup: list[re.Match]) -> dict[int, int]:
    """Where each hidden element ends, by the number of its start tag.

    One that is still open when an element around it, or the page, ends has lost
    its end tag: only the tag itself is hidden then, not the text after it."""
    ends, stack, count = {}, [], Counter()
    for i, part in enumerate(markup):
        tag = (part["tag"] or "").lower()
        if tag in HIDDEN and not part["end"]:
            ends[i] = part.end()
            if tag == "svg" and part["attributes"].endswith("/"):
                continue
        elif not tag or tag in INLINE or tag in VOID or tag == "p":
            continue
        if count[tag] and (part["end"] or tag in SINGLE):
            while True:
                last, start = stack.pop()
                count[last] -= 1
                if last == tag:
                    break
            if part["end"] and tag in HIDDEN:
                ends[start] = part.end()
        if not part["end"]:
            stack.append((tag, i))
            count[tag] += 1
    return ends


class Tree:
    """Block elements of a page, each with its parent, depth and names, and the
    stretches of text between their borders in page order."""

    def __init__(self):
        self.parents, self.depths, self.names, self.linked, self.sizes, self.marks = [-1], [0], [["root"]], [0], [0], [0]
        self.blocks: list[tuple[int, list[str]]] = [(0, [])]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.in_link = False

    def feed(self, page: str) -> Tree:
        at, markup = 0, list(_MARKUP.finditer(page))
        hidden = hidden_parts(markup)
        for i, found in enumerate(markup):
            if found.start() < at:
                continue
            self._text(page[at:found.start()])
            at = hidden.get(i, found.end())
            if found["tag"] and i not in hidden:
                self._element(found["tag"].lower(), bool(found["end"]), found["attributes"])
        self._text(page[at:])
        return self

    def _text(self, text: str) -> None:
        if text:
            self.blocks[-1][1].append(text)
            node, size = self.open[-1][1], len(text)
            self.sizes[node] += size
            self.linked[node] += size * self.in_link
            self.marks[node] += 0 if self.in_link else len(_SENTENCE_END.findall(text))

    def _element(self, tag: str, end: bool, attributes: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.in_link = not end
            elif tag in ("br", "wbr", "img"):
                self.blocks[-1][1].append(" " if tag == "br" else "")
            return
        if end:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break
        elif tag not in VOID:
            if self.open[-1][0] == "p":
                self.open.pop()
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in SCOPES:
                    break
                if self.open[i][0] in ENDS.get(tag, ()):
                    del self.open[i:]
                    break
            self.parents.append(self.open[-1][1])
            self.depths.append(self.depths[self.open[-1][1]] + 1)
            words = re.findall(r"[a-z]+", " ".join("".join(n) for n in _NAMES.findall(attributes)).lower()) if "=" in attributes else []
            self.names.append([f"<{tag}>", *words])
            self.linked.append(0)
            self.sizes.append(0)
            self.marks.append(0)
            self.open.append((tag, len(self.parents) - 1))
        self.blocks.append((self.open[-1][1], []))

    def features(self) -> list[list[str]]:
        """Names of each node, and whether its own text is mostly links."""
        return [[*names, "links"] if size and 2 * link > size else names
                for names, size, link in zip(self.names, self.sizes, self.linked)]

    def text_features(self) -> list[list[str]]:
        """``features``, and how many sentences a node and its descendants have, and how
        much of its parent's and of the page's sentences that is."""
        sentences = self.marks.copy()
        for node in range(len(sentences) - 1, 0, -1):
            sentences[self.parents[node]] += sentences[node]
        found = []
        for names, own, n, parent in zip(self.features(), self.marks, sentences, self.parents):
            found.append([*names, f"sentences {min(n.bit_length(), 5)}", f"of parent {_share(n, sentences[max(parent, 0)])}",
                          f"of page {_share(n, sentences[0])}", f"own {min(own.bit_length(), 2)}"])
        return found

    def text(self, content: np.ndarray) -> str:
        lines = (" ".join(html.unescape("".join(parts)).split()) for node, parts in self.blocks if parts and content[node])
        return "\n".join(filter(None, lines))


def _share(part: int, whole: int) -> int:
    """0 for none, then 1 to 4 for up to a tenth, a third, two thirds and all."""
    return 0 if not part else 1 + (10 * part > whole) + (3 * part > whole) + (3 * part > 2 * whole)


def log_sum(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(x[..., 0], x[..., 1])


class ContentModel:
    """Every node is content or not. Names of a node favour one of them, and a
    potential between parent and child favours equal ones."""

    def __init__(self, features: Callable[[Tree], list[list[str]]] = Tree.features):
        self.features = features
        self.index: dict[str, int] = {}
        self.weights = np.zeros(0)
        self.pair = np.zeros((2, 2))  # parent, child

    def _unary(self, features: list[list[str]]) -> np.ndarray:
        out = np.zeros((len(features), 2))
        out[:, 1] = [sum(self.weights[self.index[f]] for f in own if f in self.index) for own in features]
        return out

    def beliefs(self, unary: np.ndarray, parents: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum-product on trees: messages run up from the deepest level and back
        down. Returns each node's log marginals, and those of parent and child."""
        below, to_parent = unary.copy(), np.zeros_like(unary)
        levels = [np.flatnonzero(depths == d) for d in range(depths.max() + 1)]
        for level in levels[:0:-1]:
            to_parent[level] = log_sum(self.pair[None] + below[level][:, None, :])
            np.add.at(below, parents[level], to_parent[level])
        full, pairs = below.copy(), np.zeros((len(unary), 2, 2))
        for level in levels[1:]:
            rest = full[parents[level]] - to_parent[level]
            pairs[level] = rest[:, :, None] + self.pair[None] + below[level][:, None, :]
            full[level] = below[level] + log_sum((rest[:, :, None] + self.pair[None]).transpose(0, 2, 1))
        return full - log_sum(full)[:, None], pairs - log_sum(log_sum(pairs))[:, None, None]

    def fit(self, trees: list[tuple[Tree, np.ndarray]], steps: int = 1000, rate: float = 0.3, decay: float = 3e-4) -> ContentModel:
        """Gradient ascent on the likelihood of labelled nodes."""
        features = [own for tree, _ in trees for own in self.features(tree)]
        for own in features:
            for name in own:
                self.index.setdefault(name, len(self.index))
        self.weights = np.zeros(len(self.index))
        parents, depths, labels = *joined([tree for tree, _ in trees])[:2], np.concatenate([own for _, own in trees]).astype(int)
        child = np.flatnonzero(parents >= 0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[parents[child]], labels[child]), 1)
        node = np.repeat(np.arange(len(features)), [len(own) for own in features])
        name = np.array([self.index[n] for own in features for n in own])
        for _ in range(steps):
            single, pairs = self.beliefs(self._unary(features), parents, depths)
            missing = labels - np.exp(single[:, 1])
            self.weights += rate * (np.bincount(name, missing[node], len(self.index)) / np.sqrt(np.bincount(name)) - decay * self.weights)
            self.pair += rate * ((seen - np.exp(pairs[child]).sum(axis=0)) / np.sqrt(len(child)) - decay * self.pair)
        return self

    def extract(self, pages: list[str]) -> list[str]:
        """The text of the nodes that are more likely content than not."""
        return self.extract_from([Tree().feed(page) for page in pages])

    def extract_from(self, trees: list[Tree]) -> list[str]:
        if not trees:
            return []
        parents, depths, starts = joined(trees)
        single, _ = self.beliefs(self._unary([own for tree in trees for own in self.features(tree)]), parents, depths)
        content = single[:, 1] > single[:, 0]
        return [tree.text(content[start:start + len(tree.parents)]) for tree, start in zip(trees, starts)]


class Extractor:
    """Reads main texts by the names of a page's elements and, where no name tells of
    one, by what their texts are like."""

    def __init__(self):
        self.by_name, self.by_text = trained_model(), trained_model(by_text=True)

    def extract(self, pages: list[str]) -> list[str]:
        trees = [Tree().feed(page) for page in pages]
        texts = self.by_name.extract_from(trees)
        left = [i for i, text in enumerate(texts) if not text and any(trees[i].marks)]
        for i, text in zip(left, self.by_text.extract_from([trees[i] for i in left])):
            texts[i] = text
        return texts


def joined(trees: list[Tree]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parents and depths of many trees as one forest, and each tree's start."""
    starts = np.cumsum([0, *(len(tree.parents) for tree in trees)])[:-1]
    parents = np.concatenate([np.where(np.array(t.parents) < 0, -1, np.array(t.parents) + s) for t, s in zip(trees, starts)])
    return parents, np.concatenate([t.depths for t in trees]), starts


@cache
def trained_model(by_text: bool = False) -> ContentModel:
    """The model fitted to the library's labelled pages: those with telling names or,
    ``by_text``, those without, whose texts are described as well."""
    trees = []
    for parts in plain_pages() if by_text else labelled_pages():
        tree, labels = Tree(), [0]
        for markup, content in parts:
            tree.feed(markup)
            labels += [content] * (len(tree.parents) - len(labels))
        trees.append((tree, np.array(labels)))
    return ContentModel(Tree.text_features if by_text else Tree.features).fit(trees)


def main_text(page: str | Column = "html", at_once: int = 200) -> Column:
    """The main text of a page: its article without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and comments.

    Character references are decoded, white space within a block becomes one
    space, and blocks stand on lines of their own. Null, empty and text-free
    pages give an empty text."""
    model = Extractor()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([text for start in range(0, len(batch), at_once)
                             for text in model.extract([page or "" for page in batch.iloc[start:start + at_once]])], dtype=object)

    return extract(page)
