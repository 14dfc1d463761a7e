"""Join of near-duplicate texts by the Jaccard similarity of their word n-grams.

Every text gets MinHash values grouped into bands; texts that agree on a whole band meet,
and each such pair is verified on the full n-gram sets.  The number of bands and rows
follows from the wanted recall at the threshold.

Large groups stay bounded.  Texts with the same words are one node with a row count, so
thousands of copies cost as much as one text.  Bands whose buckets have the same members
are compared once.  A bucket of many different texts is cut into blocks, and every pair
of blocks is compared in its own task as a matrix product; tasks return link counts and a
spanning forest, never the pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import words
from tablekit.llm.batches import parts, use_small_batches
from tablekit.llm.components import connected_components
from tablekit.llm.stored import stored
from tablekit.session import read_table

BLOCK_TEXTS = 512
BLOCK_NGRAMS = 2_000_000
COLUMNS_AT_ONCE = 4096


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the longest bands with which a pair at the threshold meets with
    probability ``recall``, using at most ``max_hashes`` MinHash values."""
    for rows in range(max_hashes, 0, -1):
        agree = threshold**rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-agree))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("max_hashes is too small for this recall")


def _band_keys(grams: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for every text and band; texts without n-grams must be left out."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2**31, bands * rows).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, bands * rows).astype(np.uint32)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum(counts) - counts
    keys = np.empty((len(counts), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(counts), band + 1, dtype=np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            key = words.mix(key + np.minimum.reduceat(values * factors[k] + shifts[k], first))
        keys[:, band] = key
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], n: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        for at, texts in words.slices(batch.column("text").to_pylist()):
            hashes, lengths = words.word_hashes(texts)
            grams, counts = words.ngram_hashes(hashes, lengths, n)
            some = counts > 0
            keys = iter(_band_keys(grams, counts[some], bands, rows).tolist() if some.any() else [])
            ends = np.cumsum(lengths)
            copies = [hashlib.md5(hashes[e - k : e].tobytes()).digest() for e, k in zip(ends, lengths)]
            rest = batch.slice(at, len(texts))
            yield pa.RecordBatch.from_arrays(
                [rest.column("id"), rest.column("text_key"), pa.array(copies, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array([next(keys) if has else [] for has in some], pa.list_(pa.int64()))],
                ["id", "text_key", "copy", "n_grams", "bands"],
            )


def _gram_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        for at, texts in words.slices(batch.column("text").to_pylist()):
            grams, counts = words.ngram_hashes(*words.word_hashes(texts), n)
            sets = [np.unique(x).tobytes() for x in np.split(grams, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("copy").slice(at, len(texts)), pa.array(sets, pa.binary())], ["copy", "grams"])


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    keep = times[code] > 1
    owner, code = owner[keep], column[code[keep]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(code, [start, start + COLUMNS_AT_ONCE])
        some = np.zeros((len(sets), int(code[b - 1]) - start + 1), dtype=np.float32)
        some[owner[a:b], code[a:b] - start] = 1
        out += some @ some.T
    return out


def _least_linked(linked: np.ndarray) -> np.ndarray:
    """For every node the least node that it reaches."""
    label = np.arange(len(linked))
    while True:
        near = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        near = near[near]
        if (near == label).all():
            return label
        label = near


def _verify(key: tuple, table: pa.Table, threshold: float) -> pa.Table:
    """Compare two blocks of a bucket (or one with itself): for every text that has links,
    the rows that it links to here and a text that it is connected with."""
    bucket, low, high = (k.as_py() for k in key)
    table = table.combine_chunks()
    sets = [np.frombuffer(g, dtype=np.uint64) for g in table["grams"].to_pylist()]
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    both = _shared(sets)
    linked = both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-3
    np.fill_diagonal(linked, False)
    if low != high:
        block = table["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    if linked.any():
        # A pair that also meets in a bucket with a smaller key is counted there.
        earlier = [np.array([b for b in held if b < bucket], dtype=np.int64) for held in table["buckets"].to_pylist()]
        if any(map(len, earlier)):
            linked &= _shared(earlier) == 0
    has = linked.any(axis=1)
    copies = table["copy"]
    return pa.table({
        "copy": copies.filter(pa.array(has)),
        "other": copies.take(pa.array(_least_linked(linked)[has])),
        "links": pa.array((linked @ table["n_rows"].to_numpy())[has], pa.int64()),
    })


def _buckets(classes: DataFrame) -> DataFrame:
    """(copy, bucket, n_blocks) for every bucket of several texts; of buckets with equal
    members one is kept."""
    keys = classes.select("copy", "n_grams", F.explode("bands").alias("bucket"))
    member = F.xxhash64("copy")
    full = (
        keys.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_grams").alias("size"), F.bit_xor(member).alias("xor"),
             F.sum(member.cast("decimal(20,0)")).alias("sum"))
        .where("n > 1")
        .groupBy("n", "size", "xor", "sum").agg(F.min("bucket").alias("bucket"))
    )
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("size") / BLOCK_NGRAMS)).cast("int")
    return keys.select("copy", "bucket").join(full.select("bucket", blocks.alias("n_blocks")), "bucket")


def similar_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    n: int = 5, threshold: float = 0.8, recall: float = 0.9999,
) -> DataFrame:
    """Link all texts whose sets of n-word n-grams have a Jaccard similarity of at least
    ``threshold``.

    Returns one row per input row: the id; ``class_id``, the least id of all texts that are
    connected through links; ``copy_id``, the least id with the same words; ``n_links``, the
    number of other rows that are similar to this one, copies included.  A pair at the
    threshold is found with probability ``recall``, a closer one with a higher one.

    A text of fewer than n words has one n-gram, all its words.  NULL texts and texts
    without words are similar to nothing and are classes of their own.  Rows with a NULL or
    repeated id take part like others.  Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    bands, rows = choose_bands(threshold, recall)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    id_type = source.schema["id"].dataType.simpleString()
    signed = stored(
        source.mapInArrow(partial(_sign, n=n, bands=bands, rows=rows),
                          f"id {id_type}, text_key long, copy binary, n_grams long, bands array<long>"),
        "signatures",
    )
    classes = stored(
        signed.where("n_grams > 0").groupBy("copy", "n_grams", "bands")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("copy_id"), F.min(F.struct("id", "text_key")).alias("sample")),
        "copies",
    )
    members = stored(_buckets(classes).groupBy("copy").agg(F.collect_list(F.struct("bucket", "n_blocks")).alias("met")), "buckets")
    links = stored(_links(source, classes, members, n, threshold), "links")
    roots = connected_components(links.select("copy", "other"))
    return _label(signed, classes, links, roots, id_column)


def _links(source: DataFrame, classes: DataFrame, members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Verified links of texts that share a bucket: (copy, other, links)."""
    wanted = members.join(classes.select("copy", "n_rows", "sample"), "copy")
    key = wanted.select("copy", F.col("sample.id").alias("sample_id"), F.col("sample.text_key").alias("sample_key"))
    texts = source.join(key, (F.col("text_key") == F.col("sample_key")) & F.col("id").eqNullSafe(F.col("sample_id")))
    grams = texts.select("copy", "text").mapInArrow(partial(_gram_sets, n=n), "copy binary, grams binary").dropDuplicates(["copy"])
    block = F.pmod(F.xxhash64("copy", F.lit(1)), F.col("met.n_blocks")).cast("int")
    pairs = (
        grams.join(wanted.drop("sample"), "copy")
        .select("copy", "grams", "n_rows", F.col("met.bucket").alias("buckets"), F.explode("met").alias("met"))
        .withColumn("block", block)
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("met.n_blocks") - 1)))
        .select("copy", "grams", "n_rows", "buckets", "block", F.col("met.bucket").alias("bucket"),
                F.least("block", "facing").alias("low"), F.greatest("block", "facing").alias("high"))
    )

    def verify(group_key: tuple, table: pa.Table) -> pa.Table:
        return _verify(group_key, table, threshold)

    return pairs.groupBy("bucket", "low", "high").applyInArrow(verify, "copy binary, other binary, links long")


def _label(signed: DataFrame, classes: DataFrame, links: DataFrame, roots: DataFrame, id_column: str) -> DataFrame:
    """Bring class ids and link counts back to every row."""
    linked = links.groupBy("copy").agg(F.sum("links").alias("links")).join(roots.withColumnRenamed("node", "copy"), "copy", "left")
    whole = classes.select("copy", "n_rows", "copy_id").join(linked, "copy", "left").withColumn("root", F.coalesce("root", "copy"))
    least = whole.groupBy("root").agg(F.min("copy_id").alias("class_id"))
    labels = whole.join(least, "root").select(
        "copy", "class_id", "copy_id", (F.col("n_rows") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    own = F.col("n_grams") == 0

    def or_id(column: str) -> Column:
        return F.when(own, F.col("id")).otherwise(F.col(column)).alias(column)

    return signed.join(labels, "copy", "left").select(
        F.col("id").alias(id_column), or_id("class_id"), or_id("copy_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def one_per_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop every document that is similar to one with a smaller id of its class; all columns
    stay.  Rows with a NULL id stay."""
    labels = similar_texts(docs, id_column, text_column)
    later = labels.where(F.col(id_column) > F.col("class_id")).select(id_column).distinct()
    return docs.join(later, id_column, "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes and link counts of all documents: five-word n-grams, similarity 0.8 or more."""
    return similar_texts(read_table(spark, sf_dir, "documents"))
