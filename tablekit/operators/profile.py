"""Profile the columns of a table before it is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.operators.relational import col


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per top-level column: its name, the table's rows, nulls, blanks (empty text or only
    spaces; NULL for other types), the exact number of distinct_values, and the lowest and highest
    value as text (NULL for nested columns).

    NULL is no value; NaN equals NaN, 0.0 equals -0.0, and nested values are equal if all their
    fields are.  Text is ordered by code point.  An empty table gives counts of 0.  Every column is
    counted by value on its own, so rows are never copied; columnar files are read once in all.
    """
    return reduce(DataFrame.unionByName, [_profile(df, field) for field in df.schema.fields])


def _profile(df: DataFrame, field: T.StructField) -> DataFrame:
    """The profile row of one column, from the number of rows that each value has."""
    counts = df.select(col(field.name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")

    def rows(of):
        return F.coalesce(F.sum(F.when(of, F.col("n"))), F.lit(0)).cast("long")

    nothing = F.lit(None)
    text, ordered = isinstance(field.dataType, T.StringType), isinstance(field.dataType, T.AtomicType)
    return counts.agg(
        rows(F.lit(True)).alias("rows"), rows(value.isNull()).alias("nulls"),
        (rows(F.trim(value) == "") if text else nothing.cast("long")).alias("blanks"),
        F.count(value).alias("distinct_values"),
        (F.min(value) if ordered else nothing).cast("string").alias("lowest"),
        (F.max(value) if ordered else nothing).cast("string").alias("highest"),
    ).select(F.lit(field.name).alias("column_name"), "*")
