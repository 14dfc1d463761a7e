"""Relational building blocks: projections, filters, sorts, sets, joins, aggregates, windows."""
