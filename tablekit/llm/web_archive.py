"""Web archives (WARC) whose records can be read one by one.

An archive compressed as one gzip stream must be inflated from its start to reach any record.
``normalize_archives`` inflates such files once, writes every record as a gzip member of its own
and puts an index beside the archive: a line of offset, length, type and record id per record.
``read_records`` then opens single records by their place.

Tasks write files under names of their own and report them in a manifest; files of lost tasks
are in no manifest.  Archives are processed as streams, so a task holds one record at a time.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.stored import stored
from tablekit.session import read_table, scratch_path

MANIFEST = "folder string, name string, n_records long"
NORMALIZED = pa.schema([("folder", pa.string()), ("name", pa.string()), ("n_records", pa.int64()), ("source", pa.string()), ("n_lost", pa.int64())])
ROWS_AT_ONCE = 200
LONGEST_LINE = 1 << 20


def record_bytes(fields: dict[str, str], block: bytes) -> bytes:
    """One record.  Line breaks inside field values become blanks."""
    lines = ["WARC/1.1", *(f"{k}: {' '.join(v.splitlines())}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """The next record as (fields in lower case, block); None at the end and where the rest of
    the archive can't be inflated.  Lines that belong to no record are skipped, and so are records
    whose length can't be read."""
    try:
        while line := stream.readline(LONGEST_LINE):
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := stream.readline(LONGEST_LINE).rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            size = fields.get("content-length", "0")
            if size.isascii() and size.isdigit():
                block = stream.read(int(size))
                return (fields, block) if len(block) == int(size) else None
    except (EOFError, OverflowError, gzip.BadGzipFile, zlib.error):
        pass
    return None


def _page_record(page: dict) -> bytes:
    """A response with the page as its payload, or a revisit that refers to the page with the same payload."""
    payload = page["payload"] or b""
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['id']}>",
        "WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Payload-Length": str(page["size"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["url"] is not None:
        fields["WARC-Target-URI"] = page["url"]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if page["refers_to"] is None:
        return record_bytes(fields, head + payload)
    fields["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    return record_bytes(fields, head)


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    name, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0
    with store.open_output_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1) as out:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                for page in batch.slice(at, ROWS_AT_ONCE).to_pylist():
                    out.write(_page_record(page))
                    n += 1
    yield pa.RecordBatch.from_pylist([{"folder": folder, "name": name, "n_records": n}])


def _normalize(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    target, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for archive in batch.to_pylist():
            source, source_path = fs.FileSystem.from_uri(archive["folder"])
            name, offset, index = f"records-{uuid.uuid4().hex}.warc.gz", 0, []
            with (source.open_input_stream(f"{source_path}/{archive['name']}", compression=None) as raw,
                  gzip.GzipFile(fileobj=raw) as stream, target.open_output_stream(f"{path}/{name}", compression=None) as out):
                while (record := read_record(stream)) is not None:
                    fields, block = record
                    size = fields.pop("content-length", None) and len(block)
                    member = gzip.compress(record_bytes(fields, block), 6, mtime=0)
                    out.write(member)
                    index.append(f"{offset}\t{len(member)}\t{fields.get('warc-type', '')}\t{fields.get('warc-record-id', '')}\t{size}\n")
                    offset += len(member)
            with target.open_output_stream(f"{path}/{name}.index", compression=None) as out:
                out.write("".join(index).encode())
            known = archive["n_records"]
            lost = None if known is None else max(0, known - len(index))
            done = {"folder": folder, "name": name, "n_records": len(index), "source": archive["name"], "n_lost": lost}
            yield pa.RecordBatch.from_pylist([done], schema=NORMALIZED)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([("type", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
    for batch in batches:
        for archive in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(archive["folder"])
            path = f"{path}/{archive['name']}"
            with store.open_input_stream(f"{path}.index") as f:
                index = [line.split("\t") for line in f.read().decode().splitlines()]
            with store.open_input_file(path) as f:
                for at in range(0, len(index), ROWS_AT_ONCE):
                    rows = []
                    for offset, length, *_ in index[at : at + ROWS_AT_ONCE]:
                        fields, block = read_record(io.BytesIO(gzip.decompress(f.read_at(int(length), int(offset)))))
                        rows.append({"type": fields["warc-type"], "fields": list(fields.items()), "block": block})
                    yield pa.RecordBatch.from_pylist(rows, schema=kind)


def _new_folder(spark: SparkSession, purpose: str) -> str:
    folder = scratch_path(spark, purpose)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    return folder


def _one_by_one(archives: DataFrame) -> DataFrame:
    """The list of archives dealt to as many tasks.  The list is small but its archives are not: a
    given number keeps Spark from joining the tasks."""
    return archives.repartition(max(1, archives.count()), "name")


def normalize_archives(archives: DataFrame) -> DataFrame:
    """Rewrite archives so that each record is a gzip member, with an index file beside them.

    ``archives`` and the result have the columns folder, name and n_records (in ``archives`` NULL if
    not known).  Archives that already have a member per record are rewritten alike.  From damaged
    archives all records are kept that can be read: those before the place where the compressed data
    break off or are wrong, and those behind stray lines.  The result also tells the name of each
    archive's ``source`` and ``n_lost``, how many of its records are missing.
    """
    folder = _new_folder(archives.sparkSession, "archive-records")
    return stored(_one_by_one(archives).mapInArrow(partial(_normalize, folder=folder), f"{MANIFEST}, source string, n_lost long"), "archives")


def read_records(archives: DataFrame) -> DataFrame:
    """type, fields (a map with lower-case names) and block of every record of normalized archives."""
    return _one_by_one(archives).mapInArrow(_read, "type string, fields map<string,string>, block binary")


def write_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Write a record for every page to archives of one gzip stream each, and list the archives.

    Of pages with the same payload of at least ``least_bytes`` bytes, the one with the largest
    id is written in full and the others refer to it.  NULL html is an empty payload.  Rows with
    a NULL id are written in full, as are all rows that share the largest id.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("long"))
    long = rows.select("id", "digest").where(F.col("size") >= least_bytes)
    largest = long.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # An id may have several payloads, so rows are matched by both.
    revisits = stored(long.join(largest, "digest").where("id < refers_to").distinct(), "revisits")
    folder = _new_folder(pages.sparkSession, "archives")
    return stored(rows.join(revisits, ["id", "digest"], "left").mapInArrow(partial(_write, folder=folder), MANIFEST), "archives")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, normalize the archives and describe every record that they hold."""
    records = read_records(normalize_archives(write_pages(read_table(spark, sf_dir, "pages"))))

    def page(field: str):
        return F.regexp_extract(F.col("fields")[field], r"^<urn:page:(.*)>$", 1).cast("long")

    return records.select(
        page("warc-record-id").alias("page_id"),
        F.col("fields")["warc-payload-length"].cast("long").alias("payload_bytes"),
        F.substring_index(F.col("fields")["warc-payload-digest"], ":", -1).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )
