"""Joins.  Spark chooses the strategy; AQE turns a side into a broadcast at run time
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and splits
skewed partitions of sort-merge joins.  Only lookups written in the code are broadcast
outright."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join; NULL keys never match and repeated keys multiply rows."""
    return left.join(right, on, how)


def with_lookup_literal(
    df: DataFrame,
    rows: Sequence[tuple],
    columns: Sequence[str],
    left_on: str,
    how: str = "left",
) -> DataFrame:
    """Join a small literal lookup (first column is the key) by broadcast."""
    spark = df.sparkSession
    lookup = spark.createDataFrame(list(rows), list(columns))
    cond = df[left_on] == lookup[columns[0]]
    return df.join(F.broadcast(lookup), cond, how)
