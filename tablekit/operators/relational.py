"""Projections, filters, sorts, limits and set operations.

These wrap one or two DataFrame calls each.  They exist so that jobs state intent
(``keep_equal``, ``sort_by``) and get the NULL and naming rules right once: identifiers
are always quoted, NULL comparisons follow SQL, and orderings are total when a
position is derived from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.reuse import pinned


def quote(name: str) -> str:
    """Backquote an identifier so names with spaces or dots resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column by name, quoted."""
    return F.col(quote(name))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns (possibly none); the row count is unchanged."""
    return df.select(*[col(c) for c in columns])


def select_renamed(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Project ``{output name: source column name or Column}`` in one step."""
    out = []
    for alias, source in mapping.items():
        expr = col(source) if isinstance(source, str) else source
        out.append(expr.alias(alias))
    return df.select(*out)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns and keep the rest; unknown source names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add constant columns."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals value exactly; NULL never matches."""
    return df.filter(col(column) == F.lit(value))


def keep_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column differs from value; NULL is dropped, as in SQL."""
    return df.filter(col(column) != F.lit(value))


def keep_any(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Rows matching at least one ``column == value``; a NULL in one column does not block another."""
    preds = [col(c) == F.lit(v) for c, v in conditions.items()]
    pred = preds[0]
    for p in preds[1:]:
        pred = pred | p
    return df.filter(pred)


def keep_all(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Rows matching every ``column == value``."""
    preds = [col(c) == F.lit(v) for c, v in conditions.items()]
    pred = preds[0]
    for p in preds[1:]:
        pred = pred & p
    return df.filter(pred)


def sort_by(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort; Spark range-partitions the data, so it scales past one task."""
    return df.orderBy(*order)


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str | None = None) -> DataFrame:
    """The first k rows of a sort.  ``orderBy().limit()`` plans as a per-task top-k
    followed by one merge of at most k rows per task (TakeOrderedAndProject)."""
    out = df.orderBy(*order).limit(k)
    if position:
        # k rows at most reach this window, so a single partition is bounded by k.
        out = out.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return out


def head(df: DataFrame, n: int) -> DataFrame:
    """Any n rows, chosen by Spark; use for inspection, not for results."""
    return df.limit(n)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows 1..n in a total order without moving all rows into one task.

    The data is range-partitioned and sorted; each task's rows get a per-partition
    index, and a tiny table of per-partition counts (one row per partition, so its
    size is bounded by the partition count, not the data) turns those into global
    offsets.  The numbered rows are computed once, since the partitions of a second sort
    could begin elsewhere.  ``order`` must be total (end it with a unique key).
    """
    ordered = pinned(
        df.orderBy(*order)
        .withColumn("_tk_pid", F.spark_partition_id())
        .withColumn("_tk_mid", F.monotonically_increasing_id())
    )
    counts = ordered.groupBy("_tk_pid").agg(
        F.count(F.lit(1)).alias("_tk_n"), F.min("_tk_mid").alias("_tk_first")
    )
    offsets = counts.withColumn(
        "_tk_offset",
        F.coalesce(
            F.sum("_tk_n").over(
                Window.orderBy("_tk_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_tk_pid", "_tk_first", "_tk_offset")
    out = ordered.join(F.broadcast(offsets), "_tk_pid")
    out = out.withColumn(
        name, (F.col("_tk_offset") + F.col("_tk_mid") - F.col("_tk_first") + 1).cast("bigint")
    )
    return out.drop("_tk_pid", "_tk_mid", "_tk_first", "_tk_offset")


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Stack by column position, keeping duplicates and the left side's names."""
    return left.union(right)


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Stack by position and drop rows equal in every column (NULL equals NULL)."""
    return left.union(right).distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column.  Partial aggregation dedups map-side first."""
    return df.distinct()


def dedup(df: DataFrame, keys: Iterable[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per key.  Without an order the survivor is arbitrary (use it only when
    rows sharing the key are copies); with an order the first row in it survives."""
    keys = list(keys)
    if not order_by:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*order_by)
    return df.withColumn("_tk_rn", F.row_number().over(w)).filter("_tk_rn = 1").drop("_tk_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as an aggregation.

    ``max(struct(order..., row))`` is computed partially on each task before the
    shuffle, so a key holding a large share of the rows costs one small partial row
    per task instead of a sort of all its rows in one task.  ``order`` must be unique
    within a key, or rows tied on it must be copies.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[col(c) for c in order], *[col(c) for c in others]).alias("_tk_best")
    best = df.groupBy(*[col(k) for k in keys]).agg(F.max(packed).alias("_tk_best"))
    return best.select(*[col(k) for k in keys], "_tk_best.*").select(*[col(c) for c in df.columns])


def null_safe_equal(left: DataFrame, right: DataFrame, columns: Iterable[str]) -> Column:
    """Join condition where NULL equals NULL on every column."""
    cond = None
    for c in columns:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def map_rows(df: DataFrame, mapping: dict, schema: str | None = None, fn=None) -> DataFrame:
    """Map each row to one new row.  ``mapping`` gives ``{output: Column}`` and runs as
    JVM expressions; ``fn`` (pandas DataFrame -> pandas DataFrame, with ``schema``) is
    the Arrow-batched path for logic no expression can state."""
    if fn is not None:
        return df.mapInPandas(lambda batches: (fn(b) for b in batches), schema)
    return df.select(*[c.alias(n) for n, c in mapping.items()])
