"""Operators for preparing text corpora: quality, language, duplicates,
benchmark leaks, secrets, token counts, packing, pages and web archives.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
each of them to the tables of a data folder."""
