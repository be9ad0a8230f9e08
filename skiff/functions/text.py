"""Tokenizing and cleaning expressions for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII letters and digits: the story token rule.
ALNUM_TOKEN = "[a-z0-9]+"
# Runs of ASCII letters only: the cleaned-word rule (digits separate words).
ALPHA_TOKEN = "[a-z]+"
# Maximal runs of characters that are not Unicode white space (U+00A0 counts
# as white space, as in Python's str.split).
NON_SPACE_TOKEN = r"(?U)\S+"
# A bracketed note: the shortest span from "[" to "]" without a line break.
BRACKET_NOTE = r"\[[^\]\n]*\]"


def tokens(c: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in ``c``, in order, as an array."""
    return F.regexp_extract_all(c, F.lit(pattern), 0)


def word_tokens(text: Column) -> Column:
    """Lower-case ASCII letter-and-digit tokens of a text."""
    return tokens(F.lower(text), ALNUM_TOKEN)


def clean_words(text: Column) -> Column:
    """Words of a text after lower-casing and deleting bracketed notes:
    runs of ASCII letters, with punctuation, digits and other letters as
    separators. Stop words are removed separately."""
    return tokens(F.regexp_replace(F.lower(text), BRACKET_NOTE, ""), ALPHA_TOKEN)


def line_tokens(value: Column) -> Column:
    """White-space separated tokens of a chat line."""
    return tokens(value, NON_SPACE_TOKEN)


def space_pieces(value: Column) -> Column:
    """A line split at every single space, empty pieces kept; an empty line
    is one empty piece."""
    return F.when(value == "", F.array(F.lit(""))).otherwise(F.split(value, " ", -1))


def split_once(parts: Column) -> Column:
    """An array as a generated column, so that filters on what is parsed from it
    aren't pushed below the split and never repeat it. Rows stay as they are."""
    return F.explode(F.array(parts))


def normalize_token(t: Column) -> Column:
    """Lower-case, then strip leading and trailing characters that are not
    Unicode letters or digits."""
    return F.regexp_replace(F.lower(t), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
