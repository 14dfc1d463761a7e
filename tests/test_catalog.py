import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.catalog import tables
from tablekit.session import scratch_database
from tests.conftest import rows_of


def test_typed_table_insert_by_position(spark):
    db = scratch_database(spark, "t")
    tables.create_table(spark, db, "staff", "id bigint, name varchar(5), st char(2), pay int")
    src = spark.createDataFrame([(1, "Ann", "N", "10"), (2, None, None, "20")], "a bigint, b string, c string, d string")
    out = tables.insert_by_position(src, db, "staff")
    assert rows_of(out) == [(1, "Ann", "N ", 10), (2, None, None, 20)]
    too_long = spark.createDataFrame([(3, "Annabelle", "CA", "1")], "a bigint, b string, c string, d string")
    with pytest.raises(Exception):
        tables.insert_by_position(too_long, db, "staff")


def test_insert_values_and_describe(spark):
    db = scratch_database(spark, "t")
    df = spark.createDataFrame([(1, "x")], "id bigint, name string")
    tables.save_as_table(df, db, "t1")
    out = tables.insert_values(spark, db, "t1", [[tables.sql_literal(2), tables.sql_literal("it's")],
                                                 [tables.sql_literal(3), tables.sql_literal(None)]])
    assert rows_of(out) == [(1, "x"), (2, "it's"), (3, None)]
    desc = tables.describe(spark, db, "t1").collect()
    assert [tuple(r) for r in desc] == [(1, "id", "bigint"), (2, "name", "string")]


def test_schema_report_and_derive_schema(spark):
    df = spark.createDataFrame([], "a int, b struct<x:string>, c timestamp_ntz")
    rep = [tuple(r) for r in tables.schema_report(df).collect()]
    assert rep == [(1, "a", "int", True), (2, "b", "struct<x:string>", True), (3, "c", "timestamp_ntz", True)]
    strict = T.StructType([T.StructField("a", T.IntegerType(), False), T.StructField("b", T.StringType(), False)])
    derived = tables.derive_schema(strict, drop=["b"])
    assert derived.fields == [T.StructField("a", T.IntegerType(), True)]


def test_create_tables_from_specs(spark):
    db = scratch_database(spark, "t")
    # Made-up specs: valid, repeated, reserved word, bad name, bad type, empty schema, padded name.
    specs = spark.createDataFrame([
        ("staff", "ID int, Name string"), ("STAFF", "ID int"), ("select", "`from` int, `to` int"),
        ("bad name", "ID int"), ("broken", "ID int, Name strin"), ("empty", ""), ("  padded ", "ID int"),
        ("9lives", "x int"),
    ], "tablename string, schema string")
    out = [(r.tablename, r.status, r.n_columns) for r in tables.create_tables_from_specs(spark, specs, db).collect()]
    assert out == [("staff", "created", 2), ("STAFF", "exists", None), ("select", "created", 2),
                   ("bad name", "invalid", None), ("broken", "invalid", None), ("empty", "invalid", None),
                   ("  padded ", "created", 1), ("9lives", "invalid", None)]
    assert spark.table(f"`{db}`.`select`").count() == 0
