"""Readers: columnar and text formats, checked parsing, per-file delimiters, HTTP JSON."""
