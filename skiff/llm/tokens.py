"""Token ids and counts of whole texts, looked up piece by piece."""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CACHED = 500_000
TEXTS_AT_ONCE = 2000  # for WordEncoder.encode_all
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
_WORD = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# These begin with a plain character, which a search finds much faster than a class.
_SPACE_IN_SPACE = re.compile(r" (?<=\s )(?!\S)")
_BREAK_IN_SPACE = re.compile(r"\n(?:(?<=\s\n)|(?=\s))")
_CUT = re.compile(r"(?<=\S)(?= \S)")


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceTokenizer:
    """Encodes texts as one tokenizer file's library does, by looking up the
    pieces between spaces.

    A space between other characters always begins a new pre-token, so the ids
    of a text are those of its pieces in order. Frequent pieces may be given
    from outside; others are encoded once and kept until ``max_cached`` are
    held. Words of Latin letters go straight to the vocabulary's merges; all
    else, and texts with special strings, go through the whole library."""

    def __init__(self, path: str, max_cached: int = MAX_CACHED):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.model = self.library.model
        letters = byte_letters()
        self.spelling = {i: "".join(letters[b] for b in chr(i).encode()) for i in range(256)}
        self.keeps_space = bool(self.library.encode(" ", add_special_tokens=False).ids)
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.max_cached = max_cached
        self.known: dict[str, array] = {}

    def encode(self, text: str) -> array:
        return array("I", self.library.encode(text, add_special_tokens=False).ids)

    def merge(self, word: str) -> array:
        """Ids of one pre-token made of letters, with its space if it has one."""
        if not word.isascii():
            word = word.translate(self.spelling)
        elif word[:1] == " ":
            word = self.spelling[32] + word[1:]
        return array("I", [t.id for t in self.model.tokenize(word)])

    def short(self, text: str) -> array:
        """Ids of a line break or of punctuation, encoded once."""
        if text not in self.known:
            if len(self.known) > 10_000:
                self.known.clear()
            self.known[text] = self.encode(text)
        return self.known[text]

    def piece_ids(self, piece: str) -> array:
        """Ids of a piece as it stands in a text, its space included."""
        word = _WORD.fullmatch(piece)
        if not word:
            return self.encode(piece)
        before, letters, after = word.groups()
        if not self.keeps_space:
            ids = self.merge(letters.lower())
        elif before == "\n":
            ids = self.short(before) + self.merge(letters)
        else:
            ids = self.merge(before + letters)
        return ids + self.short(after) if after else ids

    def spaced(self, text: str) -> str | None:
        """The text with a space before each of its pieces but the first; a piece may begin
        with a line break. None if the text needs the library as a whole."""
        if any(s in text for s in self.specials):
            return None
        if not self.keeps_space:
            # These vocabularies hold lower case only; a final sigma depends on its word.
            return (text if "Σ" in text else text.lower()).replace("\n", " ")
        if _BREAK_IN_SPACE.search(text) or _SPACE_IN_SPACE.search(text):
            return None
        return text.replace("\n", " \n")

    def pieces(self, text: str) -> tuple[str, list[str]] | None:
        """The first piece and the others; None if the text needs the library as a whole."""
        spaced = self.spaced(text)
        if spaced is None:
            return None
        first, *rest = spaced.split(" ")
        return first, rest


class _Lookup(dict):
    """Value of each piece that follows a space, made when first asked for."""

    def __init__(self, tokenizer: PieceTokenizer, value, known: dict):
        super().__init__(known)
        self.tokenizer, self.value, self.known = tokenizer, value, known

    def __missing__(self, piece: str):
        if len(self) >= self.tokenizer.max_cached:
            self.clear()
            self.update(self.known)
        found = self.value(self.tokenizer.piece_ids(piece if piece[:1] == "\n" else " " + piece))
        self[piece] = found
        return found


class TokenCounter:
    """Number of tokens of texts; ``frequent`` maps pieces to known lengths."""

    def __init__(self, path: str, frequent: dict[str, int] | None = None):
        self.tokenizer = PieceTokenizer(path)
        self.lengths = _Lookup(self.tokenizer, len, frequent or {})

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        pieces = self.tokenizer.pieces(text)
        if pieces is None:
            return self._count_irregular(text)
        first, rest = pieces
        return len(self.tokenizer.encode(first)) + sum(map(self.lengths.__getitem__, rest))

    def _count_irregular(self, text: str) -> int:
        """Texts with special strings are encoded whole; others are cut only
        at spaces that stand between other characters."""
        if any(s in text for s in self.tokenizer.specials):
            return len(self.tokenizer.encode(text))
        first, *rest = _CUT.split(text)
        return len(self.tokenizer.encode(first)) + sum(self.lengths[piece[1:]] for piece in rest)


class TokenEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str, max_cached: int = MAX_CACHED):
        self.tokenizer = PieceTokenizer(path, max_cached)
        self.ids = _Lookup(self.tokenizer, array.tobytes, {})

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        pieces = self.tokenizer.pieces(text)
        if pieces is None:
            return self.tokenizer.encode(text).tobytes()
        first, rest = pieces
        return self.tokenizer.encode(first).tobytes() + b"".join(map(self.ids.__getitem__, rest))


class _WordLookup(_Lookup):
    """Looks up a word and the punctuation after it apart, and takes words of Latin
    letters straight to the merges. When half of the places are taken, what they hold is
    set aside until they are taken again, so words that keep coming are not forgotten."""

    def __init__(self, tokenizer: PieceTokenizer, value, known: dict):
        super().__init__(tokenizer, value, known)
        self.aside: dict = {}

    def __missing__(self, piece: str):
        found = self.aside.get(piece)
        if found is None:
            word = piece.rstrip(".,;:!?")
            if not (word.isascii() and word.isalpha() or _LETTERS.fullmatch(word)):
                found = self.value(self.tokenizer.piece_ids(piece if piece[:1] == "\n" else " " + piece))
            elif word != piece:
                found = self[word] + self.value(self.tokenizer.short(piece[len(word):]))
            else:
                found = self.value(self.tokenizer.merge(" " + word if self.tokenizer.keeps_space else word.lower()))
        if len(self) >= self.tokenizer.max_cached // 2:
            self.aside = dict(self)
            self.clear()
        self[piece] = found
        return found


class WordEncoder(TokenEncoder):
    """A ``TokenEncoder`` for texts with many different words."""

    def __init__(self, path: str, max_cached: int = MAX_CACHED):
        super().__init__(path, max_cached)
        self.ids = _WordLookup(self.tokenizer, array.tobytes, {})

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """What ``encode`` gives for each text. Arrow splits and joins them, so that a piece
        is looked up once, however often the texts have it."""
        firsts, others = [], []
        for text in texts:
            text = text or ""
            spaced = self.tokenizer.spaced(text)
            first, space, rest = (text, "", "") if spaced is None else spaced.partition(" ")
            firsts.append(self.tokenizer.encode(first).tobytes())
            others.append(rest if space else None)
        split = pc.split_pattern(pa.array(others, pa.large_string()), " ")
        pieces = split.flatten().dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array([self.ids[piece] for piece in different], pa.large_binary()).take(pieces.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary()))
        return [first + rest for first, rest in zip(firsts, joined.to_pylist())]


_per_worker: dict = {}


def per_worker(kind, *args):
    """One object of ``kind`` for each Python worker, kept between tasks."""
    key = (kind, repr(args)[:200], len(repr(args)))
    if key not in _per_worker:
        _per_worker.clear()
        _per_worker[key] = kind(*args)
    return _per_worker[key]


def frequent_pieces(docs: DataFrame, tokenizer_path: str, max_docs: int = 1000, size: int = 50_000) -> dict[str, int]:
    """Lengths of the ``size`` most frequent pieces of ``max_docs`` texts at most.

    Only speeds counting up; what is not in the table is encoded when met."""
    counter, seen = TokenCounter(tokenizer_path), Counter()
    for row in docs.select("text").where("text is not null").take(max_docs):
        seen.update((counter.tokenizer.pieces(row["text"]) or ("", []))[1])
    return {piece: counter.lengths[piece] for piece, _ in seen.most_common(size)}


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text).

    Tokens are those of the library for ``tokenizer_path`` without special
    tokens at the ends. A null text counts as empty. The table of frequent
    pieces is broadcast (its size is fixed); other pieces are encoded in the
    worker that meets them, so nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs, tokenizer_path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = per_worker(TokenCounter, tokenizer_path)
        if not counter.lengths.known:
            counter.lengths.known = shared.value
            counter.lengths.update(shared.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [counter.count(text) for text in batch["text"]]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
