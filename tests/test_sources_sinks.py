import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablekit.sinks.files import file_inventory, partition_inventory, write, write_csv
from tablekit.sources.files import (read_checked, read_csv, read_json, read_text, read_text_files, read_xml, read_xml_records,
                                    sql_on_files, view_over_files)
from tests.conftest import rows_of

ODD = "id bigint, name string, note string, ts timestamp_ntz"
# Made-up rows with blanks, empty text, a literal \N, a line break, a quote and non-ASCII letters.
ODD_ROWS = [
    (1, "  padded  ", "", dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
    (2, None, "\\N", dt.datetime(2024, 1, 2)),
    (3, "line\nbreak", 'say "hi", twice', None),
    (4, "Ωmega ß", None, dt.datetime(1999, 12, 31, 23, 59, 59, 1)),
]


def test_csv_round_trip_is_exact(spark, tmp_dir):
    df = spark.createDataFrame(ODD_ROWS, ODD)
    path = write_csv(df, os.path.join(tmp_dir, "csv"))
    back = read_csv(spark, path, schema=df.schema, header=True, multiline=True, keep_empty=True)
    assert rows_of(back) == rows_of(df)


def test_csv_headerless_is_positional_text(spark, tmp_dir):
    p = os.path.join(tmp_dir, "h.csv")
    with open(p, "w") as fh:
        fh.write('a,b,c\n1,"x, y",\n\n2\n3,4,5,6\n')
    out = read_csv(spark, p, schema="_c0 string, _c1 string, _c2 string")
    assert rows_of(out) == sorted([("a", "b", "c"), ("1", "x, y", None), ("2", None, None), ("3", "4", "5")],
                                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_read_checked_modes(spark, tmp_dir):
    p = os.path.join(tmp_dir, "c.csv")
    with open(p, "w") as fh:
        fh.write("1,10\n2,oops\n3,30\n")
    schema = spark.createDataFrame([], "k int, v int").schema
    perm = read_checked(spark, p, schema, "permissive").collect()
    assert [(r.k, r.v, r.corrupt_record) for r in perm] == [(1, 10, None), (2, None, "2,oops"), (3, 30, None)]
    assert read_checked(spark, p, schema, "drop").count() == 2
    assert read_checked(spark, p, schema, "drop").select("k").count() == 2
    with pytest.raises(Exception):
        read_checked(spark, p, schema, "fail").count()


def test_text_readers_and_bom(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "t", "k=1"))
    with open(os.path.join(tmp_dir, "t", "k=1", "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("﻿first\n\nlast\n")
    lines = read_text(spark, os.path.join(tmp_dir, "t"))
    assert lines.columns == ["value"] and lines.count() == 3
    exact = [r.value for r in read_text_files(spark, os.path.join(tmp_dir, "t")).collect()]
    assert exact == ["﻿first", "", "last"]


def _write_files(base, files):
    for rel, text in files.items():
        path = os.path.join(base, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)


def test_json_and_xml_round_trips(spark, tmp_dir):
    df = spark.createDataFrame(
        [(1, " a ", None, (1.5, "x")), (2, None, 3, None)], "id bigint, s string, n int, st struct<d:double,t:string>")
    path = write(df, os.path.join(tmp_dir, "j"), fmt="json")
    assert rows_of(read_json(spark, path, schema=df.schema)) == rows_of(df)
    xpath = os.path.join(tmp_dir, "x")
    df.write.option("rowTag", "r").xml(xpath)
    assert rows_of(read_xml(spark, xpath, "r", schema=df.schema)) == rows_of(df)


def test_a_large_xml_file_is_split_over_tasks(spark, tmp_dir):
    # Made-up records; texts hold escaped tags, one record has an attribute and one no content.
    df = spark.range(5000).selectExpr("id", "concat(' </r> <r> ', id, ' ') AS s", "named_struct('d', id / 2, 't', IF(id % 2 = 0, 'x', NULL)) AS st")
    schema = spark.createDataFrame([], "id bigint, s string, st struct<d:double,t:string>").schema
    path = os.path.join(tmp_dir, "large")
    df.coalesce(1).write.option("rowTag", "r").xml(path)
    with open(os.path.join(path, "more.xml"), "w", encoding="utf-8") as fh:
        fh.write('<ROWS><r/><r kind="odd">\n<id>-1</id></r></ROWS>\n')
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        got = read_xml_records(spark, path, "r", schema)
        assert got.rdd.getNumPartitions() > 5
        more = spark.createDataFrame([(None, None, None), (-1, None, None)], schema)
        assert rows_of(got) == rows_of(df.union(more))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_views_and_sql_on_files(spark, tmp_dir):
    df = spark.createDataFrame([(1, "Y"), (2, "N"), (3, "Y")], "id bigint, f string")
    jpath = write(df, os.path.join(tmp_dir, "v"), fmt="json")
    view = view_over_files(spark, "flags_view_test", jpath, "json", df.schema)
    assert rows_of(view) == rows_of(df)
    ppath = write(df, os.path.join(tmp_dir, "p"))
    counts = sql_on_files(spark, "parquet", ppath, "SELECT f, count(*) AS n FROM {files} GROUP BY f")
    assert rows_of(counts) == [("N", 1), ("Y", 2)]


def test_file_layouts_and_inventories(spark, tmp_dir):
    df = spark.range(500).select("id", (F.col("id") % 3).alias("g"), (F.col("id") % 2).alias("h"))
    three = write(df, os.path.join(tmp_dir, "three"), files=3)
    inv = file_inventory(spark, three).collect()
    assert len(inv) == 3 and sum(r.rows for r in inv) == 500
    assert all(os.path.getsize(os.path.join(three, r.file_name)) == r.bytes for r in inv)
    capped = write(df.repartition(4), os.path.join(tmp_dir, "capped"), max_records_per_file=50)
    inv = file_inventory(spark, capped).collect()
    assert max(r.rows for r in inv) <= 50 and sum(r.rows for r in inv) == 500
    nested = write(df, os.path.join(tmp_dir, "nested"), partition_by=["g", "h"])
    parts = {(r.g, r.h): (r.files, r.rows) for r in partition_inventory(spark, nested, ["g", "h"]).collect()}
    assert sum(v[1] for v in parts.values()) == 500 and len(parts) == 6
    write(df.limit(10), nested, mode="overwrite")
    assert spark.read.parquet(nested).count() == 10
    with pytest.raises(Exception):
        write(df, nested)


def test_read_checked_quarantine(spark, tmp_dir):
    p = os.path.join(tmp_dir, "q.csv")
    with open(p, "w") as fh:
        fh.write("1,10\n2,oops\n3,30\nx,1\n")
    schema = spark.createDataFrame([], "k int, v int").schema
    good = read_checked(spark, p, schema, quarantine=os.path.join(tmp_dir, "bad"))
    assert rows_of(good) == [(1, 10), (3, 30)]
    bad = spark.read.parquet(os.path.join(tmp_dir, "bad")).collect()
    assert sorted(r.record for r in bad) == ["2,oops", "x,1"]


def test_fingerprint_is_a_multiset_check(spark):
    from tablekit.sinks.files import fingerprint

    a = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k int, v string")
    b = spark.createDataFrame([(2, None), (1, "x"), (2, None)], "k int, v string")
    c = spark.createDataFrame([(1, "x"), (2, None)], "k int, v string")
    assert fingerprint(a) == fingerprint(b) != fingerprint(c)
