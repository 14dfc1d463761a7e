"""Grouped aggregates, pivots, counts and sketches.

All measures are built-in aggregate expressions, so Spark plans a partial aggregate
on every task before the shuffle and a final one after it: a hot group key costs one
partial row per task, not one task holding the whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.relational import col


def aggregate(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """``GROUP BY keys`` with named measures; NULL keys form their own group."""
    return df.groupBy(*[col(k) for k in keys]).agg(*[m.alias(n) for n, m in measures.items()])


def pivot_sum(
    df: DataFrame,
    key: str,
    pivot: str,
    values: Sequence,
    measures: Mapping[str, str],
) -> DataFrame:
    """One row per key and one column per (pivot value, measure), named
    ``<value>_<measure>``.  Values are passed in, so Spark runs no discovery job and
    the output schema is fixed; cells with no rows (or only NULLs) are NULL."""
    aggs = [F.sum(col(src)).alias(name) for name, src in measures.items()]
    out = df.groupBy(col(key)).pivot(pivot, list(values)).agg(*aggs)
    if len(measures) == 1:
        (name,) = measures
        out = out.toDF(key, *[f"{v}_{name}" for v in values])
    return out


def distinct_values(df: DataFrame, column: str) -> list:
    """The sorted non-NULL distinct values of a low-cardinality column (for pivots)."""
    rows = df.select(col(column)).where(col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row holding the row count, as a DataFrame (no action)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def with_row_count_constants(df: DataFrame, minus_one: str, half: str) -> DataFrame:
    """Add n - 1 and (n - 1) div 2 for the row count n, as 64-bit constants.

    The count is a scalar subquery: Spark runs it once and inlines the value, so no
    row is joined or gathered, and empty input gives empty output.
    """
    n = df.agg(F.count(F.lit(1))).scalar()
    return df.withColumns(
        {minus_one: (n - 1).cast("bigint"), half: F.floor((n - 1) / 2).cast("bigint")}
    )


def size_report(df: DataFrame) -> DataFrame:
    """``is_empty, n_rows`` in one aggregate, instead of counting twice."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        (F.col("n_rows") == 0).alias("is_empty"), "n_rows"
    )


def counts_over_range(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    first: int,
    last: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Per-key measures for every integer key in ``first..last``, zero where absent.

    The key range is generated by ``spark.range`` and left-joined to the grouped
    counts, so empty keys appear without scanning anything twice.
    """
    grouped = df.groupBy(col(key).alias("_tk_key")).agg(*[m.alias(n) for n, m in measures.items()])
    keys = spark.range(first, last + 1).select(F.col("id").cast("int").alias(key))
    out = keys.join(grouped, keys[key] == grouped["_tk_key"], "left").drop("_tk_key")
    return out.select(
        col(key), *[F.coalesce(col(n), F.lit(0)).cast("bigint").alias(n) for n in measures]
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    accuracy: int = 10000,
) -> DataFrame:
    """Per-group quantile estimates (Greenwald-Khanna sketches merged across tasks).

    Each estimate is an actual value whose rank is within ``n / accuracy`` of the exact
    rank; the sketch size is bounded by ``accuracy``, not by the group size.
    """
    qs = list(quantiles.values())
    grouped = df.groupBy(*[col(k) for k in keys]).agg(
        F.count(col(value)).alias("_tk_n"),
        F.percentile_approx(col(value), qs, accuracy).alias("_tk_q"),
    )
    return grouped.select(
        *[col(k) for k in keys],
        F.col("_tk_n"),
        *[F.col("_tk_q")[i].alias(name) for i, name in enumerate(quantiles)],
    )


def approx_distinct(df: DataFrame, keys: Sequence[str], value: Column, rsd: float = 0.01) -> DataFrame:
    """Per-group distinct-count estimate (HyperLogLog++), mergeable across tasks."""
    return df.groupBy(*[col(k) for k in keys]).agg(F.approx_count_distinct(value, rsd))
