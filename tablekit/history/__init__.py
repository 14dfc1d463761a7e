"""Row changes and table history without a table-format engine.

A *history* is a DataFrame of business columns plus ``valid_from`` and ``valid_to``
version numbers: a row is live at version v when ``valid_from <= v`` and ``valid_to``
is NULL or greater than v.  An *audit* DataFrame holds one row per version:
``version, timestamp, operation, rows_added, rows_removed``.  Operators take
DataFrames and return DataFrames; callers save results with ordinary writers.
"""
