"""Versioned tables without a key: repeats stay, wrong loads are refused, other years stay untouched."""

import os

import pytest
from pyspark.sql import functions as F

from tablekit.history import loads
from tablekit.operators.window import rank_by_measures
from tests.conftest import rows_of

SCHEMA = "id long, place struct<x: int, y: string>, year int"


@pytest.fixture
def table(spark, tmp_dir):
    root = f"{tmp_dir}/table"
    rows = spark.createDataFrame([(1, (1, "a"), 2020), (1, (1, "a"), 2020), (2, None, 2021), (3, None, None)], SCHEMA)
    loads.create(spark, root, rows.schema, partition_by="year")
    return root, rows


def files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_each_value_becomes_a_version(spark, table):
    root, rows = table
    assert loads.as_of(spark, root).count() == 0
    assert loads.append(spark, root, rows, each=F.col("year")) == 3
    assert [r.rows for r in loads.log(spark, root).orderBy("version").collect()] == [0, 2, 1, 1]
    assert rows_of(loads.as_of(spark, root, 1)) == rows_of(rows.where("year = 2020"))
    assert loads.replace(spark, root, rows.distinct()) == 4
    assert rows_of(loads.as_of(spark, root)) == rows_of(rows.distinct())
    assert rows_of(loads.as_of(spark, root, 3)) == rows_of(rows)
    ends = {(r.valid_from, r.valid_to) for r in loads.history(spark, root).collect()}
    assert ends == {(1, 4), (2, 4), (3, 4), (4, None)}
    with pytest.raises(ValueError, match="unknown version 5"):
        loads.as_of(spark, root, 5)


@pytest.mark.parametrize("change", [lambda d: d.drop("id"), lambda d: d.withColumn("id", F.col("id").cast("int")),
                                    lambda d: d.withColumn("more", F.lit(1)),
                                    lambda d: d.withColumn("place", F.struct(F.lit("1").alias("x"), F.lit("a").alias("y")))])
def test_other_columns_or_types_add_no_version(spark, table, change):
    root, rows = table
    for load in (loads.append, loads.replace):
        with pytest.raises(ValueError, match="other columns or types"):
            load(spark, root, change(rows))
    assert loads.log(spark, root).count() == 1 and not files(f"{root}/rows")


def test_one_partition_is_replaced(spark, table):
    root, rows = table
    loads.append(spark, root, rows)
    before = {f: os.stat(f).st_mtime_ns for f in files(f"{root}/rows")}
    fixed = rows.where("year = 2020").distinct()
    expected = rows_of(rows.where("year IS DISTINCT FROM 2020").union(fixed))
    for _ in range(2):
        loads.replace_partitions(spark, root, fixed, [2020])
        assert rows_of(loads.as_of(spark, root)) == expected
    assert all(os.stat(f).st_mtime_ns == t for f, t in before.items())
    assert all("year=2020" in f for f in files(f"{root}/rows") - set(before))
    with pytest.raises(Exception, match="row for another partition"):
        loads.replace_partitions(spark, root, rows, [2020])
    loads.replace_partitions(spark, root, rows.limit(0), [None])
    assert loads.as_of(spark, root).where("year IS NULL").count() == 0
    assert rows_of(loads.as_of(spark, root, 1)) == rows_of(rows)


def test_unfinished_load_is_invisible(spark, table):
    root, rows = table
    loads.append(spark, root, rows)
    # What a run leaves that stops before its log entry.
    rows.withColumns({"load_version": F.lit(2), "load_token": F.lit("stopped")}).write.mode("append") \
        .partitionBy("year", "load_version", "load_token").parquet(f"{root}/rows")
    assert rows_of(loads.as_of(spark, root)) == rows_of(rows)
    assert loads.append(spark, root, rows) == 2
    assert loads.as_of(spark, root).count() == 8


def test_ranks_of_several_measures(spark):
    rows = [(g, i * 7 % 5, i % 3 or None, i) for g in ("a", None) for i in range(200)] + [("b", 1, 1, 0)]
    df = spark.createDataFrame(rows, "g string, m long, n long, id long").repartition(6)
    ahead = lambda r: (-r[1], r[2] is None, -(r[2] or 0))
    expected = sorted(((*r, 1 + sum(ahead(o) < ahead(r) for o in rows if o[0] == r[0])) for r in rows), key=str)
    assert sorted((tuple(r) for r in rank_by_measures(df, ["g"], ["m", "n"]).collect()), key=str) == expected
