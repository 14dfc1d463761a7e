"""Type-2 history operators and plain-table row changes (delete, update, merge)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.relational import col

FROM, TO = "valid_from", "valid_to"
AUDIT_SCHEMA = "version bigint, timestamp timestamp_ntz, operation string, rows_added bigint, rows_removed bigint"


# ---------------------------------------------------------------- plain-table changes


def delete(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; a NULL predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def update(df: DataFrame, predicate: Column, sets: Mapping[str, Column]) -> DataFrame:
    """Assign columns in matching rows; expressions read the old values."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(
        *[
            (F.when(hit, sets[c]).otherwise(col(c)).cast(df.schema[c].dataType) if c in sets else col(c)).alias(c)
            for c in df.columns
        ]
    )


def _checked_source(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; a key given twice fails the job (a merge must be unambiguous).
    The check is the same aggregation the join needs, so Spark reuses its partitioning,
    and it is a filter condition, so column pruning cannot drop it."""
    others = [c for c in source.columns if c not in keys]
    agg = source.groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("_tk_n"), *[F.first(col(c)).alias(c) for c in others]
    )
    guard = F.when(F.col("_tk_n") > 1, F.raise_error(F.lit("merge source holds a key more than once"))) \
        .otherwise(F.lit(True))
    return agg.where(guard).select(*[col(k) for k in keys], *[col(c) for c in others])


def _tagged(df: DataFrame, columns: Sequence[str], tag: str) -> DataFrame:
    """Rename columns to private positional names, so joins of DataFrames that share
    lineage (a table merged with itself) never hit ambiguous references."""
    return df.select(*[col(c).alias(f"_tk_{tag}{i}") for i, c in enumerate(columns)])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows with the source row, insert unmatched source rows and keep
    the rest.  Sides are chosen by a presence flag, so an update to NULL is kept.
    NULL keys never match."""
    cols = target.columns
    src = _tagged(_checked_source(source.select(*cols), keys), cols, "s").withColumn("_tk_hit", F.lit(True))
    tgt = _tagged(target, cols, "t")
    cond = None
    for k in keys:
        i = cols.index(k)
        part = F.col(f"_tk_t{i}") == F.col(f"_tk_s{i}")
        cond = part if cond is None else cond & part
    joined = tgt.join(src, cond, "full_outer")
    from_src = F.col("_tk_hit").isNotNull()
    return joined.select(
        *[F.when(from_src, F.col(f"_tk_s{i}")).otherwise(F.col(f"_tk_t{i}")).alias(c) for i, c in enumerate(cols)]
    )


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` of matched target rows from the source; insert nothing."""
    cols = target.columns
    src_cols = list(keys) + [c for c in columns if c not in keys]
    src = _tagged(_checked_source(source.select(*src_cols), keys), src_cols, "s").withColumn("_tk_hit", F.lit(True))
    tgt = _tagged(target, cols, "t")
    cond = None
    for k in keys:
        part = F.col(f"_tk_t{cols.index(k)}") == F.col(f"_tk_s{src_cols.index(k)}")
        cond = part if cond is None else cond & part
    joined = tgt.join(src, cond, "left")
    hit = F.col("_tk_hit").isNotNull()
    out = []
    for i, c in enumerate(cols):
        if c in columns and c not in keys:
            out.append(F.when(hit, F.col(f"_tk_s{src_cols.index(c)}")).otherwise(F.col(f"_tk_t{i}")).alias(c))
        else:
            out.append(F.col(f"_tk_t{i}").alias(c))
    return joined.select(*out)


# ---------------------------------------------------------------- history tables


def adopt(df: DataFrame, version: int = 0) -> DataFrame:
    """Start a history: every row live from ``version``."""
    return df.withColumns({FROM: F.lit(version).cast("bigint"), TO: F.lit(None).cast("bigint")})


def is_history(df: DataFrame) -> bool:
    """True when df has integral ``valid_from`` and ``valid_to`` columns."""
    types = dict(df.dtypes)
    return types.get(FROM) == "bigint" and types.get(TO) == "bigint"


def audit_rows(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Audit rows ``(version, timestamp, operation, rows_added, rows_removed)``."""
    return spark.createDataFrame(list(rows), AUDIT_SCHEMA)


def live_at(h: DataFrame, version: int | Column) -> Column:
    """Condition for rows live at a version."""
    v = version if isinstance(version, Column) else F.lit(version)
    return (F.col(FROM) <= v) & (F.col(TO).isNull() | (F.col(TO) > v))


def business_columns(h: DataFrame) -> list[str]:
    """The history's columns other than the validity range."""
    return [c for c in h.columns if c not in (FROM, TO)]


def current(h: DataFrame) -> DataFrame:
    """The latest state."""
    return h.where(F.col(TO).isNull()).select(*business_columns(h))


def as_of(h: DataFrame, audit: DataFrame, version: int | None = None,
          timestamp: dt.datetime | None = None) -> DataFrame:
    """The state at a version, or at the last version committed at or before a time.
    An unknown version, or a time before the first version, raises ``ValueError``."""
    if version is None:
        if timestamp is None:
            raise ValueError("give a version or a timestamp")
        found = audit.where(F.col("timestamp") <= F.lit(timestamp)).agg(F.max("version")).first()[0]
        if found is None:
            raise ValueError(f"no version at or before {timestamp}")
        version = found
    known = audit.where(F.col("version") == version).limit(1).count()
    if not known:
        raise ValueError(f"unknown version {version}")
    return h.where(live_at(h, version)).select(*business_columns(h))


def load(h: DataFrame, df: DataFrame, mode: str, version: int) -> DataFrame:
    """Append rows as a new version, or replace all live rows (``overwrite``).
    A schema that does not match the history's business columns is rejected."""
    cols = business_columns(h)
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        raise ValueError(f"schema mismatch: {df.columns} vs {cols}")
    new = adopt(df.select(*[col(c) for c in df.columns]).toDF(*cols), version)
    if mode == "append":
        return h.unionByName(new)
    if mode == "overwrite":
        closed = h.withColumn(TO, F.when(F.col(TO).isNull(), F.lit(version).cast("bigint")).otherwise(F.col(TO)))
        return closed.unionByName(new)
    raise ValueError(f"unknown mode {mode}")


def apply_state(h: DataFrame, new_state: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """Make ``new_state`` the live state at ``version``: live rows that changed or
    disappeared are closed, and new or changed rows are opened.  Rows equal in every
    column (NULL equal to NULL) stay open and untouched.

    One full outer join of the history with the new state, on the keys (so it
    partitions by key) plus equality of every column, restricted to open rows; the
    history is referenced once, so repeated changes grow the plan linearly.  Save or
    checkpoint the history between long runs of changes.
    """
    cols = business_columns(h)
    n = len(cols)
    hist = _tagged(h.select(*cols, FROM, TO), cols + [FROM, TO], "h")
    new = _tagged(new_state.select(*cols), cols, "n").withColumn("_tk_new", F.lit(True))
    cond = F.col(f"_tk_h{n + 1}").isNull()
    for k in keys:
        i = cols.index(k)
        cond = cond & F.col(f"_tk_h{i}").eqNullSafe(F.col(f"_tk_n{i}"))
    for i in range(n):
        cond = cond & F.col(f"_tk_h{i}").eqNullSafe(F.col(f"_tk_n{i}"))
    j = hist.join(new, cond, "full_outer")
    from_hist = F.col(f"_tk_h{n}").isNotNull()
    matched = from_hist & F.col("_tk_new").isNotNull()
    return j.select(
        *[F.when(from_hist, F.col(f"_tk_h{i}")).otherwise(F.col(f"_tk_n{i}")).alias(c) for i, c in enumerate(cols)],
        F.when(from_hist, F.col(f"_tk_h{n}")).otherwise(F.lit(version).cast("bigint")).alias(FROM),
        F.when(from_hist & F.col(f"_tk_h{n + 1}").isNull() & ~matched, F.lit(version).cast("bigint"))
        .otherwise(F.col(f"_tk_h{n + 1}")).alias(TO),
    )


def restore(h: DataFrame, audit: DataFrame, target_version: int, new_version: int, keys: Sequence[str]) -> DataFrame:
    """Make the state at ``target_version`` current as ``new_version``; all versions in
    between stay readable."""
    state = as_of(h, audit, version=target_version)
    return apply_state(h, state, keys, new_version)


def change_log(h: DataFrame, audit: DataFrame) -> DataFrame:
    """Per version, newest first: its audit facts and the rows it opened and closed."""
    opened = h.groupBy(F.col(FROM).alias("version")).agg(F.count(F.lit(1)).alias("rows_opened"))
    closed = h.where(F.col(TO).isNotNull()).groupBy(F.col(TO).alias("version")).agg(
        F.count(F.lit(1)).alias("rows_closed"))
    out = audit.join(opened, "version", "left").join(closed, "version", "left")
    return out.select(
        "version", "timestamp", "operation",
        F.coalesce("rows_opened", F.lit(0)).alias("rows_opened"),
        F.coalesce("rows_closed", F.lit(0)).alias("rows_closed"),
    ).orderBy(F.col("version").desc())


def live_counts(h: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows live at each version of ``versions`` (column ``version``), counted from h by
    +1 at ``valid_from`` and -1 at ``valid_to`` and a running sum over versions (one
    row per version, so the window is bounded by the version count)."""
    events = h.select(F.col(FROM).alias("version"), F.lit(1).alias("d")).unionByName(
        h.where(F.col(TO).isNotNull()).select(F.col(TO).alias("version"), F.lit(-1).alias("d"))
    )
    deltas = events.groupBy("version").agg(F.sum("d").alias("d"))
    allv = versions.select("version").unionByName(deltas.select("version")).distinct()
    run = allv.join(deltas, "version", "left").withColumn(
        "live_rows",
        F.sum(F.coalesce("d", F.lit(0))).over(Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)),
    )
    return versions.select("version").join(run.select("version", F.col("live_rows").cast("bigint")), "version")


def validate_writes(h: DataFrame, audit: DataFrame, recorded: str = "rows_added") -> DataFrame:
    """Per version, newest first: the rows each write recorded beside a recount of the
    rows that version opened in the stored history."""
    opened = h.groupBy(F.col(FROM).alias("version")).agg(F.count(F.lit(1)).alias("actual_rows"))
    return (
        audit.join(opened, "version", "left")
        .select("version", "operation", F.col(recorded).alias("recorded_rows"),
                F.coalesce("actual_rows", F.lit(0)).alias("actual_rows"))
        .orderBy(F.col("version").desc())
    )
