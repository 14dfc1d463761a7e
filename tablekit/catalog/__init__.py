"""Catalog tables, typed DDL, inserts and schema reports."""
