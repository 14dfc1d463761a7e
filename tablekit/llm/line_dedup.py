"""Incremental removal of lines that many documents share.

The index keeps exact records and a small guide to them:

* ``references``: which document holds which line, as hashes;
* ``counts``: for every line the number of documents and the largest id among them;
* ``filters``: one cuckoo filter per shard of lines, holding the lines that repeat often
  enough to be removed.

Inserting documents adds references, deleting documents takes them away, and only lines of
those documents are counted anew; lines that start or cease to repeat enter or leave their
shard's filter.  So deleting a document brings back the lines that other documents lost.

References lie clustered by shard.  To find the lines to remove, a task loads the filters of
its own shards and passes on only references that may repeat; those few are joined with the
exact counts, so a wrong answer of a filter changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.batches import parts, use_small_batches
from tablekit.llm.cuckoo import CuckooFilter, contains
from tablekit.llm.stored import stored
from tablekit.session import read_table, scratch_path

BLANKS = b" \t\n\x0b\x0c\r"
MIN_SHARDS = 256
DOCS_PER_SHARD = 100_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without outer ASCII blanks and with A-Z lower-cased; None if what is
    left has fewer than ``min_chars`` code points."""
    line = line.strip(BLANKS).lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.md5(line).digest()


def _references(batches: Iterator[pa.RecordBatch], min_chars: int, shards: int) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        rows, keys = [], []
        for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            own = {line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
            keys += own
            rows += [row] * len(own)
        ids = batch.column("id").take(pa.array(rows, pa.int64()))
        shard = np.array([int.from_bytes(k[-4:], "little") % shards for k in keys], dtype=np.int32)
        yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary()), pa.array(shard)], ["id", "key", "shard"])


def _hashes(keys: list[bytes]) -> list[int]:
    return np.frombuffer(b"".join(k[:8] for k in keys), dtype="<u8").tolist()


def _updated_filter(key: tuple, old: pa.Table, exact: pa.Table) -> pa.Table:
    """The filter of one shard after lines came to repeat or ceased to.  ``exact`` holds the
    shard's repeating lines before or after the change; without an old filter, or when the
    old one is full, the filter is built from those."""
    keys = exact["key"].to_pylist()
    after, before = exact["after"].to_pylist(), exact["before"].to_pylist()
    made = None
    if old.num_rows:
        made = CuckooFilter.from_bytes(old["filter"][0].as_py())
        for h in _hashes([k for k, a, b in zip(keys, after, before) if b and not a]):
            made.remove(h)
        if not all(map(made.add, _hashes([k for k, a, b in zip(keys, after, before) if a and not b]))):
            made = None
    made = made or CuckooFilter.of(_hashes([k for k, a in zip(keys, after) if a]))
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([made.to_bytes()], pa.binary())})


def _may_repeat(batches: Iterator[pa.RecordBatch], filters: str) -> Iterator[pa.RecordBatch]:
    """References that their shard's filter holds.  Filters are read when first needed."""
    store, path = fs.FileSystem.from_uri(filters)
    table = ds.dataset(path, filesystem=store, format="parquet")
    loaded: dict[int, bytes | None] = {}
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        new = [int(s) for s in np.unique(shard) if int(s) not in loaded]
        if new:
            loaded |= dict.fromkeys(new)
            got = table.to_table(filter=ds.field("shard").isin(new))
            loaded |= dict(zip(got["shard"].to_pylist(), got["filter"].to_pylist()))
        hashes = np.array(_hashes(batch.column("key").to_pylist()), dtype=np.uint64)
        keep = np.zeros(len(shard), dtype=bool)
        for s in np.unique(shard):
            if data := loaded[int(s)]:
                here = np.flatnonzero(shard == s)
                keep[here] = contains(data, hashes[here])
        yield batch.filter(pa.array(keep))


def _without(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        texts, n_lines, n_dropped = [], [], []
        for text, drop in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("drop").to_pylist()):
            lines = (text or b"").split(b"\n")
            kept = lines
            if drop:
                drop = set(drop)
                kept = [line for line in lines if line_key(line, min_chars) not in drop]
            texts.append(text if kept is lines else b"\n".join(kept))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
             batch.column("row")], ["text", "n_lines", "n_dropped", "row"])


@dataclass(frozen=True)
class LineIndex:
    """Lines of a set of documents; every change gives a new index and leaves the old one.

    A line counts once per document.  It is removed if at least ``min_docs`` documents hold
    it, from all but the one with the largest id.  Lines shorter than ``min_chars`` code
    points never count.  Rows with equal ids count as several documents and share one fate;
    rows with a NULL id count too but keep all their lines.  NULL and empty texts have one
    empty line.
    """

    references: DataFrame
    counts: DataFrame
    filters: str
    min_docs: int
    min_chars: int
    shards: int

    @classmethod
    def build(cls, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              min_docs: int = 3, min_chars: int = 20, shards: int | None = None) -> LineIndex:
        """Index the lines of all docs.  One task holds the repeating lines of a shard, so unless
        given, the number of shards grows with the docs.  An index that is to grow far beyond its
        first docs should be given the number for its later size."""
        spark = docs.sparkSession
        shards = shards or max(MIN_SHARDS, docs.count() // DOCS_PER_SHARD)
        use_small_batches(spark)
        id_type = docs.schema[id_column].dataType.simpleString()
        none = spark.createDataFrame([], f"id {id_type}, key binary, shard int")
        counts = spark.createDataFrame([], f"shard int, key binary, n_docs long, keeper {id_type}")
        return cls(none, counts, "", min_docs, min_chars, shards)._with(docs, id_column, text_column)

    def _of(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        found = source.mapInArrow(partial(_references, min_chars=self.min_chars, shards=self.shards), self.references.schema)
        return stored(found.hint("rebalance", "shard"), "line-references")

    def _with(self, docs: DataFrame, id_column: str, text_column: str) -> LineIndex:
        new = self._of(docs, id_column, text_column)
        if not self.filters:
            return self._recounted(new, _count(new))
        added = _count(new)
        old = self.counts.join(added.select("key"), "key", "left_semi").select(added.columns)
        merged = old.union(added).groupBy("shard", "key").agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))
        return self._recounted(self.references.union(new), merged)

    def insert(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LineIndex:
        """Add documents whose ids are not in the index yet."""
        return self._with(docs, id_column, text_column)

    def delete(self, ids: DataFrame) -> LineIndex:
        """Take away all documents whose id is in the one column of ``ids``."""
        gone = ids.select(F.col(ids.columns[0]).alias("id")).distinct()
        lost = self.references.join(gone, "id", "left_semi").select("key").distinct()
        left = self.references.join(gone, "id", "left_anti").select(self.references.columns)
        recount = _count(left.join(lost, "key", "left_semi"))
        none_left = lost.join(recount, "key", "left_anti").join(self.counts, "key")
        gone_lines = none_left.select("shard", "key", F.lit(0).cast("long").alias("n_docs"), F.lit(None).alias("keeper"))
        return self._recounted(left, recount.union(gone_lines))

    def _recounted(self, references: DataFrame, changed: DataFrame) -> LineIndex:
        """The index with other references, given the new counts of all lines that changed."""
        spark = references.sparkSession
        changed = stored(changed.select("shard", "key", "n_docs", "keeper"), "line-changes")
        repeats = F.col("n_docs") >= self.min_docs
        path = scratch_path(spark, "line-filters")
        if self.filters:
            counts = stored(
                self.counts.join(changed, "key", "left_anti").select(changed.columns).union(changed.where("n_docs > 0")), "line-counts")
            old = spark.read.parquet(self.filters)
            before = self.counts.where(repeats).select("shard", "key", F.lit(True).alias("before"))
        else:
            counts = changed
            old = spark.createDataFrame([], "shard int, filter binary")
            before = spark.createDataFrame([], "shard int, key binary, before boolean")
        after = counts.where(repeats).select("shard", "key", F.lit(True).alias("after"))
        exact = before.join(after, ["shard", "key"], "full")
        (old.groupBy("shard").cogroup(exact.groupBy("shard"))
         .applyInArrow(_updated_filter, "shard int, filter binary").write.parquet(path))
        return replace(self, references=references, counts=counts, filters=path)

    def lines_to_drop(self) -> DataFrame:
        """(id, drop): for every document that loses lines, the hashes of those lines."""
        likely = self.references.mapInArrow(partial(_may_repeat, filters=self.filters), self.references.schema)
        repeated = self.counts.where(F.col("n_docs") >= self.min_docs).select("key", "keeper")
        return likely.join(repeated, "key").where("id < keeper").groupBy("id").agg(F.collect_set("key").alias("drop"))

    def apply(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """docs without their repeated lines, plus ``n_lines`` (before) and ``n_dropped``.
        All other columns stay; columns of those two names are replaced."""
        rest = [c for c in docs.columns if c not in (text_column, "n_lines", "n_dropped")]
        rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.struct(*rest).alias("row"))
        marked = rows.join(self.lines_to_drop(), "id", "left").select("text", "drop", "row")
        row_type = rows.schema["row"].dataType.simpleString()
        done = marked.mapInArrow(partial(_without, min_chars=self.min_chars), f"text string, n_lines long, n_dropped long, row {row_type}")
        columns = [F.col("text").alias(c) if c == text_column else F.col("row").getField(c).alias(c)
                   for c in docs.columns if c not in ("n_lines", "n_dropped")]
        return done.select(*columns, "n_lines", "n_dropped")


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("shard", "key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keeper"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """docs without the lines that at least three of them share, except in the one with the
    largest id; see ``LineIndex`` for the settings and for odd rows."""
    return LineIndex.build(docs, id_column, text_column, **settings).apply(docs, id_column, text_column)


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's line counts and the SHA-256 of what is left of its text."""
    done = drop_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
