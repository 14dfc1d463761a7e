"""Writers, and inventories of what a write produced.

Writes default to mode ``error`` (refuse an existing path), as Spark does.  File
layout is steered only through documented knobs: ``repartition(n)`` for a file count,
``partitionBy`` for directories, ``maxRecordsPerFile`` for a per-file row cap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.lineage import file_name
from tablekit.sources.files import CSV_FIDELITY


def write(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "error",
    partition_by: Sequence[str] | None = None,
    files: int | None = None,
    max_records_per_file: int | None = None,
    options: Mapping[str, str] | None = None,
    cluster: bool = False,
) -> str:
    """Write df and return the path.  ``files`` spreads rows evenly over exactly that
    many tasks (hence at most that many files per partition directory).

    ``cluster`` (with ``partition_by``) gathers each directory's rows into few tasks
    with Spark's ``rebalance`` hint: adaptive execution splits a directory that is
    larger than the advisory partition size over several tasks and merges small ones,
    so files are neither tiny nor one per huge directory.
    """
    if files is not None:
        df = df.repartition(files)
    elif cluster and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_FIDELITY)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file is not None:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.save(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "error") -> str:
    """CSV that reads back exactly: blanks kept, empty text quoted, NULL as an empty field."""
    return write(df, path, "csv", mode, options={"header": str(header).lower()})


def file_inventory(
    spark: SparkSession, path: str, fmt: str = "parquet", schema=None
) -> DataFrame:
    """One row per data file: ``file_name, rows, bytes`` (marker files are not data).

    Rows are counted by grouping on each row's ``_metadata.file_path``; Parquet answers
    the count from footers, so no data pages are decoded.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return (
        df.select(F.col("_metadata.file_path").alias("_p"), F.col("_metadata.file_size").alias("_s"))
        .groupBy("_p")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("_s").alias("bytes"))
        .select(file_name(F.col("_p")).alias("file_name"), "rows", F.col("bytes").cast("bigint"))
    )


def partition_inventory(
    spark: SparkSession, path: str, partition_cols: Sequence[str], schema=None, fmt: str = "parquet"
) -> DataFrame:
    """One row per partition directory: its key values, ``files, rows, bytes``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    per_file = df.groupBy(*partition_cols, F.col("_metadata.file_path").alias("_p")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_metadata.file_size").alias("_bytes")
    )
    return per_file.groupBy(*partition_cols).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_rows").alias("rows"),
        F.sum("_bytes").cast("bigint").alias("bytes"),
    )


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """(row count, sum of 64-bit row hashes) of a DataFrame: one aggregation that
    combines on each task before the shuffle, so two copies of a large table can be
    compared as a multiset without shuffling their rows."""
    h = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)), F.sum(h)).first()
    return int(row[0]), int(row[1] or 0)
