"""Archives: exact round trips of payloads, revisits, and archives with a missing end."""

import gzip
import hashlib
import io
import random

from pyarrow import fs
from pyspark.sql import functions as F

from tablekit.llm.web_archive import normalize_archives, read_record, read_records, record_bytes, write_pages

HTML = "<p>é日" * 400


def payload(row):
    return row.block.partition(b"\r\n\r\n")[2]


def test_round_trip_with_copies_and_odd_rows(spark):
    # Made-up pages: a line break in a URL, a payload that looks like a record.
    rows = [(1, "http://a/\r\nx: y", HTML, 1), (2, None, HTML, 2), (3, "http://c/", HTML, 3), (4, "u", None, 4), (5, "u", "", 5),
            (6, "u", "short", 6), (7, "u", "short", 7), (8, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", 8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(3)
    got = {r.fields["warc-record-id"]: r for r in read_records(normalize_archives(write_pages(pages))).collect()}
    assert len(got) == len(rows)
    for i, _, html, _ in rows:
        r, data = got[f"<urn:page:{i}>"], (html or "").encode()
        assert r.fields["warc-payload-digest"] == "sha1:" + hashlib.sha1(data).hexdigest()
        assert r.type == ("revisit" if i in (1, 2) else "response")
        assert payload(r) == (b"" if i in (1, 2) else data)
        assert r.fields.get("warc-refers-to") == ("<urn:page:3>" if i in (1, 2) else None)


def test_archives_are_dealt_to_several_tasks(spark):
    pages = spark.range(80).selectExpr("id page_id", "'u' url", "string(id) html").repartition(8)
    archives = normalize_archives(write_pages(pages))
    assert len(archives.inputFiles()) > 1
    assert read_records(archives).select(F.spark_partition_id()).distinct().count() > 1


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(normalize_archives(write_pages(pages))).count() == 0


def test_cut_archive_keeps_whole_records(spark, tmp_path):
    # Deliberately damaged input: the gzip stream ends inside the last record.
    records = [record_bytes({"WARC-Type": "response", "WARC-Record-ID": f"<r{i}>"}, random.Random(i).randbytes(50_000)) for i in range(4)]
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"".join(records))[:-600])
    archives = spark.createDataFrame([(f"file://{tmp_path}", "cut.warc.gz", 4)], "folder string, name string, n_records long")
    done = normalize_archives(archives)
    got = [r.fields["warc-record-id"] for r in read_records(done).collect()]
    assert 0 < len(got) < 4 and got == [f"<r{i}>" for i in range(len(got))]
    folder, name, n_records, _, n_lost = done.first()
    assert n_records == len(got) and n_records + n_lost == 4
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    with store.open_input_stream(path, compression=None) as f:
        assert read_record(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(f.read()))))[0]["warc-record-id"] == "<r0>"


def test_damaged_archives_keep_what_can_be_read(spark, tmp_path):
    # Deliberately damaged input, four records each.
    records = [record_bytes({"WARC-Type": "response", "WARC-Record-ID": f"<r{i}>"}, b"text\r\n" * 50) for i in range(4)]
    whole = gzip.compress(b"".join(records))
    no_length = records[1].replace(b"Content-Length: 300", b"Content-Length: many")
    files = {
        "checksum": whole[:-8] + b"\0\0\0\0" + whole[-4:],
        "trailing": whole + b"something else",
        "stray": gzip.compress(records[0] + b"a stray line\r\n" + b"".join(records[1:])),
        "length": gzip.compress(records[0] + no_length + records[2] + records[3]),
        "other": b"no archive at all",
        "empty": b"",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    archives = spark.createDataFrame([(f"file://{tmp_path}", name, 4 if name != "empty" else None) for name in files],
                                     "folder string, name string, n_records long")
    done = normalize_archives(archives)
    assert {r.source: (r.n_records, r.n_lost) for r in done.collect()} == {
        "checksum": (4, 0), "trailing": (4, 0), "stray": (4, 0), "length": (3, 1), "other": (0, 4), "empty": (0, None)}
    assert read_records(done).count() == 15
