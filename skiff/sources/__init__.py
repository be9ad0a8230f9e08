"""Readers for the raw tables: batch scans, file streams and line parsers."""
