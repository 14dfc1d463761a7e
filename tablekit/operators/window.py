"""Rankings within groups, designed to survive a skewed group key.

A plain ``rank().over(partitionBy(g).orderBy(v))`` sorts each group inside one task,
so a group holding a third of the data becomes a third of the job in a single task.
The functions here rank by counting instead: ranks come from the distinct
``(group, value)`` pairs, which Spark aggregates partially before shuffling, and only
the tie-break among rows that share a value needs a row-level window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.relational import col
from tablekit.operators.reuse import pinned


def _group_cols(keys: Sequence[str]):
    return [col(k) for k in keys]


def nth_highest(df: DataFrame, keys: Sequence[str], value: str, n: int) -> DataFrame:
    """Every row holding its group's n-th highest distinct non-NULL value.

    Distinct values per group are found by aggregation, ranked with ``dense_rank``
    (Spark pushes the ``rank = n`` limit below the shuffle), and joined back to the
    rows on the group key and value with NULL-safe equality, so NULL groups count.
    """
    pairs = df.where(col(value).isNotNull()).select(*_group_cols(keys), col(value)).distinct()
    w = Window.partitionBy(*_group_cols(keys)).orderBy(col(value).desc())
    wanted = (
        pairs.withColumn("_tk_rank", F.dense_rank().over(w))
        .where(F.col("_tk_rank") == n)
        .drop("_tk_rank")
    )
    names = list(keys) + [value]
    renamed = wanted.select(*[col(c).alias(f"_tk_{i}") for i, c in enumerate(names)])
    cond = None
    for i, c in enumerate(names):
        part = df[c].eqNullSafe(renamed[f"_tk_{i}"])
        cond = part if cond is None else cond & part
    return df.join(renamed, cond, "inner").select(*[df[c] for c in df.columns])


def rank_by_value(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    descending: bool = True,
    rank_name: str = "rank",
    dense_name: str = "dense_rank",
    row_number_name: str = "row_number",
) -> DataFrame:
    """Add rank, dense rank and row number within each group, ordered by ``value``
    (descending by default, NULLs last) with ``tiebreak`` ordering rows that tie.

    rank = 1 + rows ordered strictly before; dense rank = 1 + distinct values before;
    row number = rank + position among the rows sharing the value.  The first two are
    computed on the distinct ``(group, value)`` counts; the position among tied rows
    comes from ``grouped_positions``, so even one hot (group, value) pair is spread
    over many tasks.
    """
    g = _group_cols(keys)
    v = col(value)
    counts = df.groupBy(*g, v).agg(F.count(F.lit(1)).alias("_tk_cnt"))
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(order)
    before = Window.partitionBy(*[col(k) for k in keys]).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = counts.select(
        *[col(k).alias(f"_tk_g{i}") for i, k in enumerate(keys)],
        v.alias("_tk_v"),
        (F.coalesce(F.sum("_tk_cnt").over(before), F.lit(0)) + 1).alias("_tk_rank"),
        F.dense_rank().over(w).alias("_tk_dense"),
    )
    positioned = grouped_positions(df, list(keys) + [value], list(tiebreak), "_tk_within")
    cond = positioned[value].eqNullSafe(ranked["_tk_v"])
    for i, k in enumerate(keys):
        cond = cond & positioned[k].eqNullSafe(ranked[f"_tk_g{i}"])
    joined = positioned.join(ranked, cond, "inner")
    return joined.select(
        *[positioned[c] for c in df.columns],
        F.col("_tk_rank").cast("int").alias(rank_name),
        F.col("_tk_dense").cast("int").alias(dense_name),
        (F.col("_tk_rank") + F.col("_tk_within") - 1).cast("int").alias(row_number_name),
    )


def rank_by_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str], name: str = "rank") -> DataFrame:
    """Rank rows within each group by several numeric measures, the greatest first: 1 plus the
    number of rows that are ahead in the first measure in which two rows differ.  Ties share a
    rank; NULL measures come last.

    Rows are first counted per group and combination of measures, which combines equal rows on each
    task.  The combinations are sorted by range, so a group of any size spans many tasks, and what
    the tasks before counted for a group is added to each task's own running count.
    """
    df = pinned(df)
    by = list(keys) + list(measures)
    order = [col(k) for k in keys] + [col(m).desc_nulls_last() for m in measures]
    counts = df.groupBy(*[col(c) for c in by]).agg(F.count(F.lit(1)).alias("_tk_n"))
    sliced = pinned(counts.repartitionByRange(*order).withColumn("_tk_pid", F.spark_partition_id()))
    groups = [col(k) for k in keys]
    totals = sliced.groupBy("_tk_pid", *groups).agg(F.sum("_tk_n").alias("_tk_total"))
    earlier = Window.partitionBy(*groups).orderBy("_tk_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_tk_pid", *[col(k).alias(f"_tk_g{i}") for i, k in enumerate(keys)],
                            F.coalesce(F.sum("_tk_total").over(earlier), F.lit(0)).alias("_tk_offset"))
    ahead = Window.partitionBy("_tk_pid", *groups).orderBy(*order[len(keys):]).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_tk_ahead", F.coalesce(F.sum("_tk_n").over(ahead), F.lit(0)))
    same_task = local["_tk_pid"] == offsets["_tk_pid"]
    for i, k in enumerate(keys):
        same_task = same_task & local[k].eqNullSafe(offsets[f"_tk_g{i}"])
    ranks = local.join(offsets, same_task).select(
        *[local[c].alias(f"_tk_r{i}") for i, c in enumerate(by)], (1 + F.col("_tk_ahead") + F.col("_tk_offset")).cast("int").alias(name))
    same = F.lit(True)
    for i, c in enumerate(by):
        same = same & df[c].eqNullSafe(ranks[f"_tk_r{i}"])
    return df.join(ranks, same).select(*[df[c] for c in df.columns], name)


def grouped_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows 1..n within each group in ``order`` (ascending, NULLs first; end it
    with a unique column) without gathering a group in one task.

    Rows are range-partitioned on ``keys + order``, so a large group spans many tasks.
    Each task numbers its rows in order; a table with one row per (task, group) - at
    most the number of groups plus the number of tasks - gives each task's offset
    within the group, and a join on (task, group) turns local numbers into positions.
    The locally numbered rows are computed once, so both sides of that join agree.
    """
    ordering = [col(k) for k in keys] + [col(o) for o in order]
    ordered = pinned(
        df.repartitionByRange(*ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_tk_pid", F.spark_partition_id())
        .withColumn("_tk_mid", F.monotonically_increasing_id())
    )
    group_cols = [col(k) for k in keys]
    spans = ordered.groupBy("_tk_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_tk_n"), F.min("_tk_mid").alias("_tk_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_tk_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_tk_offset", F.coalesce(F.sum("_tk_n").over(before), F.lit(0))).drop("_tk_n")
    tagged = spans.select("_tk_pid", *[col(k).alias(f"_tk_g{i}") for i, k in enumerate(keys)], "_tk_first", "_tk_offset")
    cond = ordered["_tk_pid"] == tagged["_tk_pid"]
    for i, k in enumerate(keys):
        cond = cond & ordered[k].eqNullSafe(tagged[f"_tk_g{i}"])
    joined = ordered.join(tagged, cond)
    return joined.select(
        *[ordered[c] for c in df.columns],
        (F.col("_tk_offset") + F.col("_tk_mid") - F.col("_tk_first") + 1).cast("bigint").alias(name),
    )


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence, name: str = "row_number") -> DataFrame:
    """Plain ``row_number`` within groups; ties follow ``order``, so end it with a unique key."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*_group_cols(keys)).orderBy(*order)))
