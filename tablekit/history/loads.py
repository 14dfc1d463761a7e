"""Versioned tables without a key: every load is a version, and every version stays readable.

A table lives under one folder:

* ``rows/`` - the rows of all loads as given, equal rows included, in directories by the table's
  partition column (if it has one), version and token of the run that wrote them;
* ``log/`` - one row per version: when and how it was loaded, its number of rows, the partitions
  that it replaced and the token of its run.  Version 0 holds the table's columns.

A load first writes its rows and then its log entry.  Readers take only rows that the log names,
so a load that stops halfway leaves nothing visible.  Replacing rows never touches their files:
the version that removed a row follows from the log.  A table has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.operators.relational import col

FROM, TO = "valid_from", "valid_to"
VERSION, TOKEN = "load_version", "load_token"
LOG_SCHEMA = (
    "version long, committed_at timestamp_ntz, operation string, rows long, replaced array<string>, token string, "
    "columns string, partition_by string"
)


def create(spark: SparkSession, root: str, schema: StructType, partition_by: str | None = None) -> None:
    """Start an empty table (version 0).  ``partition_by`` names an integer or date column whose
    values can be replaced one by one."""
    taken = {FROM, TO, VERSION, TOKEN} & {c.lower() for c in schema.names}
    if taken:
        raise ValueError(f"reserved column names: {sorted(taken)}")
    if partition_by and schema[partition_by].dataType.simpleString() not in ("int", "bigint", "date"):
        raise ValueError(f"{partition_by} must hold integers or dates")
    entry = (0, _now(), "create", 0, None, None, schema.json(), partition_by)
    spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("error").parquet(f"{root}/log")


def log(spark: SparkSession, root: str) -> DataFrame:
    """One row per version."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")


def append(spark: SparkSession, root: str, df: DataFrame, each: Column | None = None) -> int:
    """Add rows as the next version and return its number.

    ``each`` splits them: every value of this expression becomes a version of its own, in
    ascending order with NULL last.  All are written in one pass and become visible together.
    """
    return _load(spark, root, df, "append", each)


def replace(spark: SparkSession, root: str, df: DataFrame) -> int:
    """Replace all rows as the next version and return its number."""
    return _load(spark, root, df, "replace", None)


def replace_partitions(spark: SparkSession, root: str, df: DataFrame, values: list) -> int:
    """Replace the partitions with these values and return the new version.  Rows for other
    partitions are refused; a value without rows ends up empty."""
    _, partition_by = _definition(spark, root)
    if partition_by is None:
        raise ValueError("the table has no partitions")
    listed = F.lit(False)
    for value in values:
        listed = listed | col(partition_by).eqNullSafe(F.lit(value))
    message = F.concat(F.lit("row for another partition: "), F.coalesce(col(partition_by).cast("string"), F.lit("NULL")))
    checked = df.where(F.when(listed, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return _load(spark, root, checked, "replace", None, [None if v is None else str(v) for v in values])


def history(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every load with the version that loaded it (valid_from) and the one that
    removed it (valid_to, NULL while it is live)."""
    schema, partition_by = _definition(spark, root)
    known = log(spark, root)
    later = Window.orderBy("version").rowsBetween(1, Window.unboundedFollowing)  # one row per version
    whole = F.when((F.col("operation") == "replace") & F.col("replaced").isNull(), F.col("version"))
    versions = known.select(F.col("version").alias("_v"), F.col("token").alias("_t"), F.min(whole).over(later).alias("_all"))
    rows = _stored(spark, root, schema, partition_by)
    rows = rows.join(F.broadcast(versions), (rows[VERSION] == F.col("_v")) & (rows[TOKEN] == F.col("_t")))
    removed = F.col("_all")
    if partition_by:
        parts = known.select("version", F.explode("replaced").alias("_part")).groupBy("_part").agg(F.collect_list("version").alias("_replaced"))
        rows = rows.join(parts, rows[partition_by].cast("string").eqNullSafe(F.col("_part")), "left")
        removed = F.least(removed, F.array_min(F.filter("_replaced", lambda v: v > F.col(VERSION))))
    return rows.select(*(col(c) for c in schema.names), F.col(VERSION).alias(FROM), removed.alias(TO))


def as_of(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The table at a version, by default the last; an unknown version raises ``ValueError``."""
    last = _last(spark, root)
    version = last if version is None else version
    if not 0 <= version <= last:
        raise ValueError(f"unknown version {version} (last is {last})")
    live = (F.col(FROM) <= version) & (F.col(TO).isNull() | (F.col(TO) > version))
    return history(spark, root).where(live).drop(FROM, TO)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _last(spark: SparkSession, root: str) -> int:
    return log(spark, root).agg(F.max("version")).first()[0]


def _definition(spark: SparkSession, root: str) -> tuple[StructType, str | None]:
    import json

    first = log(spark, root).where("version = 0").first()
    return StructType.fromJson(json.loads(first.columns)), first.partition_by


def _stored(spark: SparkSession, root: str, schema: StructType, partition_by: str | None) -> DataFrame:
    stored = StructType([f for f in schema.fields if f.name != partition_by])
    if partition_by:
        stored = stored.add(schema[partition_by])
    stored = stored.add(VERSION, "long").add(TOKEN, "string")
    try:
        return spark.read.schema(stored).parquet(f"{root}/rows")
    except Exception as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], stored)


def _load(spark: SparkSession, root: str, df: DataFrame, operation: str, each: Column | None,
          replaced: list[str | None] | None = None) -> int:
    schema, partition_by = _definition(spark, root)
    shape = lambda s: [(f.name.lower(), f.dataType.simpleString()) for f in s.fields]
    if shape(df.schema) != shape(schema):
        raise ValueError(f"the load has other columns or types: {df.schema.simpleString()} instead of {schema.simpleString()}")
    last, token = _last(spark, root), uuid.uuid4().hex
    rows = df.toDF(*schema.names)
    versions = [last + 1]
    if each is None:
        rows = rows.withColumn(VERSION, F.lit(last + 1).cast("long"))
    else:
        values = df.select(each.alias("_each")).distinct()
        numbers = values.select("_each", (F.row_number().over(Window.orderBy(F.col("_each").asc_nulls_last())) + last).cast("long").alias(VERSION))
        found = numbers.collect()  # one row per new version
        versions = sorted(r[VERSION] for r in found)
        known = spark.createDataFrame(found, numbers.schema)
        rows = rows.withColumn("_value", each).join(F.broadcast(known), F.col("_value").eqNullSafe(F.col("_each"))).drop("_value", "_each")
    folders = [*([partition_by] if partition_by else []), VERSION, TOKEN]
    rows.withColumn(TOKEN, F.lit(token)).hint("rebalance", *folders).write.mode("append").partitionBy(*folders).parquet(f"{root}/rows")
    written = _stored(spark, root, schema, partition_by).where(F.col(TOKEN) == token).groupBy(VERSION).count().collect()
    counts = {r[VERSION]: r["count"] for r in written}
    entries = [(v, _now(), operation, counts.get(v, 0), replaced, token, None, None) for v in versions]
    if entries:
        spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")
    return max(versions, default=last)
