"""NULL filling, imputation, casts and code-to-label mapping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.operators.relational import col

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def fill_by_type(df: DataFrame, value) -> DataFrame:
    """Fill NULLs in every top-level column whose type suits the value: a string fills
    string columns, a number fills numeric ones.  Nested fields are left alone."""
    return df.fillna(value)


def fill_subset(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULLs in the named columns only, each with its own value."""
    return df.fillna(dict(values))


def fill_strings(df: DataFrame, text: str) -> DataFrame:
    """Replace NULL in every top-level string column; empty text is not NULL and stays."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.fillna(text, subset=cols) if cols else df


def impute_mean(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill NULLs with the column mean (truncated toward zero for integer columns).

    The means come from one scalar aggregate that Spark evaluates once and inlines; an
    all-NULL column has a NULL mean and stays NULL.
    """
    columns = list(columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    means = df.agg(*[F.avg(col(c)).alias(c) for c in columns])
    updates = {}
    for c in columns:
        mean = means.select(col(c)).scalar()
        fill = mean.cast(types[c]) if isinstance(types[c], _INTEGRAL) else mean
        updates[c] = F.coalesce(col(c), fill)
    return df.withColumns(updates)


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient: bool = False) -> DataFrame:
    """Cast columns to DDL types.  Strict casts raise on bad text (ANSI); lenient casts
    give NULL instead."""
    updates = {
        c: ((col(c)).try_cast(t) if lenient else col(c).cast(t)) for c, t in types.items()
    }
    return df.withColumns(updates)


def label(column: Column, cases: Sequence[tuple[object, object]], default) -> Column:
    """CASE WHEN column = code THEN label ... ELSE default; the first match wins and NULL
    gets the default."""
    expr = None
    for code, text in cases:
        expr = F.when(column == F.lit(code), F.lit(text)) if expr is None else expr.when(
            column == F.lit(code), F.lit(text)
        )
    return expr.otherwise(F.lit(default))


def normalized_flag(column: Column, allowed: Sequence[str] = ("Y", "N")) -> Column:
    """Trim and upper-case a flag when that yields an allowed value, else keep it."""
    cleaned = F.upper(F.trim(column))
    return F.when(cleaned.isin(*allowed), cleaned).otherwise(column)


def integer_text(column: Column) -> Column:
    """True when text is a whole number (surrounding blanks allowed) that fits in int."""
    return column.rlike(r"^\s*[+-]?[0-9]+\s*$") & (F.trim(column)).try_cast("int").isNotNull()
