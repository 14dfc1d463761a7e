"""File readers with the options that keep values intact.

Defaults are chosen for fidelity: CSV keeps surrounding blanks, tells empty text from
NULL and writes timestamps to the microsecond; XML keeps surrounding blanks; schemas
are declared wherever the caller knows them, because inference costs a full pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.session import scratch_path

# Timestamp text forms that round-trip microseconds exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# A nullValue no real field equals, so that only unquoted empty fields read as NULL.
NO_NULL_MARKER = "\u0000<null>\u0000"

CSV_FIDELITY = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "escape": '"',
}


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Parquet with its stored schema, or a declared one."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    header: bool = False,
    sep: str = ",",
    multiline: bool = False,
    options: Mapping[str, str] | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """CSV with header handling and fidelity options.  Spark reads any field equal to
    ``nullValue`` (by default the empty string) as NULL; with ``keep_empty`` a quoted
    empty field stays empty text and only an unquoted empty field is NULL, which is how
    ``write_csv`` writes them.  Without a schema every column
    is text, named from the header or ``_c0, _c1, ...``.  ``multiline`` is needed when
    values hold line breaks; such files cannot be split, so they scale by file count."""
    reader = spark.read.options(**CSV_FIDELITY).option("header", str(header).lower()).option("sep", sep)
    reader = reader.option("multiLine", str(multiline).lower())
    if keep_empty:
        reader = reader.option("nullValue", NO_NULL_MARKER)
    if options:
        reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_checked(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    mode: str = "permissive",
    corrupt_column: str = "corrupt_record",
    options: Mapping[str, str] | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Parse CSV against a schema and handle malformed records by mode.

    With ``quarantine``, the malformed records are first written there (raw record and
    source file) and the good ones are returned, as in ``drop`` mode.

    ``permissive`` keeps every record, with unparsable fields NULL and the raw record
    in ``corrupt_column``; ``drop`` keeps only good records; ``fail`` raises on the
    first bad record.  Spark prunes unread columns before parsing, so what counts as
    malformed would otherwise depend on which columns a later step reads (a ``count()``
    would parse nothing).  Every mode therefore parses permissively and decides in a
    filter that references all columns, which keeps the whole record parsed.
    """
    full = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
    reader = (
        spark.read.options(**CSV_FIDELITY)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_column)
    )
    if options:
        reader = reader.options(**options)
    parsed = reader.schema(full).csv(path)
    if quarantine is not None:
        bad_rows = parsed.where(
            F.xxhash64(*[F.col(f"`{f.name}`") for f in full.fields]) >= F.lit(-(2**63))
        ).where(F.col(f"`{corrupt_column}`").isNotNull())
        bad_rows.select(F.col(f"`{corrupt_column}`").alias("record"),
                        F.col("_metadata.file_path").alias("source")).write.mode("error").parquet(quarantine)
        mode = "drop"
    if mode == "permissive":
        return parsed
    # Always true, but it reads every column and the optimizer cannot fold it away.
    every = F.xxhash64(*[F.col(f"`{f.name}`") for f in full.fields]) >= F.lit(-(2**63))
    bad = F.col(f"`{corrupt_column}`").isNotNull()
    if mode == "drop":
        kept = parsed.where(every & ~bad)
    elif mode == "fail":
        message = F.concat(F.lit("malformed record: "), F.col(f"`{corrupt_column}`"))
        kept = parsed.where(every & F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    else:
        raise ValueError(f"unknown mode {mode}")
    return kept.drop(corrupt_column)


def read_text(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One ``value`` row per line.  Recursive lookup treats ``key=value`` folders as
    plain folders, so no partition columns are invented."""
    return spark.read.text(path, recursiveFileLookup=recursive)


@contextmanager
def many_folders(spark: SparkSession) -> Iterator[None]:
    """While the block runs, a task lists many folders.  Spark would start a task for each of up to
    10,000 folders, which takes far longer than to list them."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_lines(spark: SparkSession, path: str, line_break: str | None = None) -> DataFrame:
    """All lines under path, read once and numbered.

    Columns: line, _source (file URI), _size (of the file), _block (where the part of the file
    that held the line begins) and _seq, which follows line order within a part; a file's first
    line is the one with the least _seq in the part that begins at 0.  Files of any size are split
    over tasks.  The lines are written to the shared scratch folder, so that all steps see the same
    numbers however often they read them, and many small files are opened only once.  Lines end
    at ``line_break``, by default at any of the usual ones.
    """
    with many_folders(spark):
        text = spark.read.text(path, recursiveFileLookup=True, lineSep=line_break)
    lines = text.select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_source"), F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_seq"))
    folder = scratch_path(spark, "lines")
    lines.write.parquet(folder)
    return spark.read.schema(lines.schema).parquet(folder)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line, with each line exactly as stored, including a leading
    byte-order mark.  A line break ending a file does not add an empty last line.

    The line reader drops the mark, but not from the file's size: a file with one is three bytes
    longer than its lines and their breaks.  (A file that holds nothing else has no line.)"""
    lines = read_lines(spark, path, line_break="\n")
    files = lines.groupBy(F.col("_source").alias("_file")).agg(
        (F.max("_size") - F.sum(F.octet_length("line") + 1) >= 2).alias("_marked"),
        F.min(F.when(F.col("_block") == 0, F.col("_seq"))).alias("_first"))
    marked = files.where("_marked").select("_file", "_first")
    first = (F.col("_source") == F.col("_file")) & (F.col("_seq") == F.col("_first"))
    joined = lines.join(marked, first, "left")
    return joined.select(F.when(F.col("_file").isNotNull(), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("value"))


def read_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multiline: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """JSON lines, or whole JSON documents with ``multiline`` (a top-level array gives
    one row per element).  Without a schema Spark infers one in an extra pass."""
    reader = spark.read.option("multiLine", str(multiline).lower()).option("timestampNTZFormat", TIMESTAMP_FORMAT)
    if options:
        reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_xml(
    spark: SparkSession,
    path: str,
    row_tag: str,
    schema: T.StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """XML records, one row per ``row_tag`` element; surrounding blanks are kept."""
    reader = spark.read.option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")
    if options:
        reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.xml(path)


def read_xml_records(spark: SparkSession, path: str, row_tag: str, schema: T.StructType) -> DataFrame:
    """``read_xml`` with a declared schema for UTF-8 files of any size: they are split over tasks
    at the ends of records, where ``read_xml`` reads every file in one task.  The end tag of a record
    must not stand in a comment or CDATA section, nor a record in another one."""
    end, tag = f"</{row_tag}>", re.escape(row_tag)
    parts = spark.read.text(path, lineSep=end).select(F.concat("value", F.lit(end)).alias("part"))
    record = rf"(?s)<{tag}(?:\s[^>]*)?/>|<{tag}(?:\s[^>]*)?>.*"
    records = parts.select(F.explode(F.regexp_extract_all("part", F.lit(record), F.lit(0))).alias("record"))
    return records.select(F.from_xml("record", schema, {"ignoreSurroundingSpaces": "false"}).alias("r")).select("r.*")


def view_over_files(
    spark: SparkSession,
    view: str,
    path: str,
    fmt: str,
    schema: T.StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """``CREATE OR REPLACE TEMP VIEW view (schema) USING fmt OPTIONS (...)`` and return it."""
    opts = dict(options or {})
    opts["path"] = path
    rendered = ", ".join(f"`{k}` '{_sql_text(v)}'" for k, v in opts.items())
    columns = ""
    if schema is not None:
        columns = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}` {columns} USING {fmt} OPTIONS ({rendered})")
    return spark.table(f"`{view}`")


def sql_on_files(spark: SparkSession, fmt: str, path: str, query: str) -> DataFrame:
    """Run SQL against files by path; ``{files}`` in ``query`` names the file relation."""
    relation = f"{fmt}.`{path}`"
    return spark.sql(query.replace("{files}", relation))


def _sql_text(value) -> str:
    return str(value).replace("\\", "\\\\").replace("'", "\\'")
