"""Catalog tables: create, save, insert, describe.

Tables are created in a database the caller names; tests and one-off jobs use
``tablekit.session.scratch_database`` so nothing lands in the default warehouse and
the caller's current database is never changed.  Identifiers are always quoted.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAME_RULE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def qualified(database: str, table: str) -> str:
    """Quoted ``database.table`` name."""
    return f"`{database}`.`{table}`"


def save_as_table(df: DataFrame, database: str, table: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Save df as a managed Parquet table and return a scan of it by name."""
    writer = df.write.format("parquet").mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified(database, table))
    return df.sparkSession.table(qualified(database, table))


def create_table(spark: SparkSession, database: str, table: str, columns: str) -> DataFrame:
    """``CREATE TABLE db.t (columns) USING parquet``; columns are DDL text, parsed first
    so that no unchecked text reaches the statement."""
    schema = T.DataType.fromDDL(columns)
    if not isinstance(schema, T.StructType) or not schema.fields:
        raise ValueError(f"not a column list: {columns!r}")
    spark.catalog.createTable(qualified(database, table), source="parquet", schema=schema)
    return spark.table(qualified(database, table))


def insert_by_position(df: DataFrame, database: str, table: str) -> DataFrame:
    """Append df to a table by column position, casting each column to the target type
    first.  char/varchar length rules are enforced by the table on write."""
    spark = df.sparkSession
    target = spark.table(qualified(database, table)).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns for a table of {len(target.fields)}")
    cast = df.select(
        *[F.col(f"`{c}`").cast(_storage_type(f.dataType)).alias(f.name) for c, f in zip(df.columns, target.fields)]
    )
    cast.write.insertInto(qualified(database, table))
    return spark.table(qualified(database, table))


def _storage_type(t: T.DataType) -> T.DataType:
    if isinstance(t, (T.CharType, T.VarcharType)):
        return T.StringType()
    return t


def insert_values(spark: SparkSession, database: str, table: str, rows: Iterable[Sequence[str]]) -> DataFrame:
    """``INSERT INTO db.t VALUES (...)``; each row is a sequence of SQL literal texts."""
    rendered = ", ".join("(" + ", ".join(r) + ")" for r in rows)
    spark.sql(f"INSERT INTO {qualified(database, table)} VALUES {rendered}")
    return spark.table(qualified(database, table))


def sql_literal(value) -> str:
    """Render a Python value as a SQL literal (strings quoted, None as NULL)."""
    import datetime as dt

    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def describe(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Column names and types of a table, with 1-based positions, from ``DESCRIBE``.
    The result is bounded by the column count."""
    rows = spark.sql(f"DESCRIBE TABLE {qualified(database, table)}").collect()
    out = []
    for r in rows:
        if not r.col_name or r.col_name.startswith("#"):
            break
        out.append((len(out) + 1, r.col_name, r.data_type))
    return spark.createDataFrame(out, "position int, col_name string, data_type string")


def schema_report(df: DataFrame) -> DataFrame:
    """One row per top-level column: position, name, simple type name, nullability."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields, 1)]
    return df.sparkSession.createDataFrame(rows, "position int, name string, data_type string, nullable boolean")


def derive_schema(
    schema: T.StructType, drop: Iterable[str] = (), retype: dict[str, T.DataType] | None = None
) -> T.StructType:
    """A copy of schema without the dropped fields, retyped where asked, all nullable."""
    drop = set(drop)
    retype = retype or {}
    return T.StructType(
        [
            T.StructField(f.name, retype.get(f.name, f.dataType), True, f.metadata)
            for f in schema.fields
            if f.name not in drop
        ]
    )


def create_tables_from_specs(spark: SparkSession, specs: DataFrame, database: str) -> DataFrame:
    """Create one empty table per spec row ``(tablename, schema)`` in file order.

    A spec is ``invalid`` when its trimmed name is not letters, digits and underscores
    (not starting with a digit) or its schema is not a non-empty column list; a name
    an earlier spec created (case ignored) is reported ``exists`` and never replaced;
    otherwise the table is ``created``.  Specs are catalog metadata, so they are
    brought to the driver, which issues the DDL.
    """
    ordered = specs.withColumn("_order", F.monotonically_increasing_id()).orderBy("_order")
    existing = {t.name.lower() for t in spark.catalog.listTables(database)}
    results = []
    for row in ordered.select("tablename", "schema").collect():
        name = (row.tablename or "").strip()
        status, n_columns = "invalid", None
        if NAME_RULE.match(name):
            if name.lower() in existing:
                status = "exists"
            else:
                try:
                    created = create_table(spark, database, name, row.schema or "")
                    status, n_columns = "created", len(created.schema.fields)
                    existing.add(name.lower())
                except (ParseException, AnalysisException, ValueError):
                    status = "invalid"
        results.append((row.tablename, row.schema, status, n_columns))
    return spark.createDataFrame(results, "tablename string, schema string, status string, n_columns int")
