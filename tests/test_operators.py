from pyspark.sql import Window
from pyspark.sql import functions as F

from tablekit.operators import aggregate, relational as rel
from tablekit.operators.joins import with_lookup_literal
from tablekit.operators.window import nth_highest, rank_by_value
from tests.conftest import rows_of

EMP = "name string, dept string, state string, salary bigint, id bigint"
EMP_ROWS = [
    ("Ann", "Sales", "NY", 90, 1), ("Bob", "Sales", "NY", 90, 2), ("Cy", "Fin", "NY", 80, 3),
    ("Di", "Fin", "NY", None, 4), ("Ed", "Fin", "CA", 70, 5), ("Flo", "Sales", None, 60, 6),
    ("Gus", "Sales", None, 50, 7), ("Hal", "Fin", "TX", 40, 8), ("Ida", "Fin", "TX", 40, 9),
]


def emp(spark):
    return spark.createDataFrame(EMP_ROWS, EMP)


def test_filters_follow_sql_null_rules(spark):
    df = emp(spark)
    assert rows_of(rel.keep_not_equal(df, "state", "NY"), ["id"]) == [(5,), (8,), (9,)]
    assert {r.id for r in rel.keep_any(df, {"state": "CA", "salary": 60}).collect()} == {5, 6}
    assert sorted(r.id for r in rel.keep_all(df, {"state": "NY", "salary": 90}).collect()) == [1, 2]
    assert rel.keep_equal(df, "state", "NY").count() == 4


def test_quoted_names_with_spaces(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, c int")
    out = rel.select_renamed(df, {"x y": "a b", "c": "c"})
    assert out.columns == ["x y", "c"] and out.first()[0] == 1


def test_with_position_is_total_and_distributed(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("g"), F.col("id")).repartition(5)
    out = rel.with_position(df, [F.col("g").desc(), F.col("id")], "pos").collect()
    expected = sorted(((r.g, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    got = sorted(out, key=lambda r: r.pos)
    assert [r.pos for r in got] == list(range(1, 1001))
    assert [(r.g, r.id) for r in got] == expected


def test_top_k_positions(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 10)
    out = rel.top_k(df, [F.col("v").desc(), F.col("id")], 5, position="p").orderBy("p").collect()
    assert [(r.p, r.id) for r in out] == [(1, 9), (2, 19), (3, 29), (4, 39), (5, 49)]


def test_union_and_dedup(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    b = spark.createDataFrame([(2, None), (3, "z")], "key int, val string")
    u = rel.union_all(a, b)
    assert u.columns == ["k", "v"] and u.count() == 5
    assert rel.union_distinct(a, b).count() == 3
    first = rel.dedup(a.union(b), ["k"], [F.col("v").asc_nulls_last()])
    assert rows_of(first) == [(1, "x"), (2, None), (3, "z")]


def test_latest_per_key_skewed(spark):
    rows = [(1, t, t * 10) for t in range(200)] + [(2, 5, 1), (2, 5, 0)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    out = rel.latest_per_key(df, ["k"], ["t", "v"])
    assert rows_of(out) == [(1, 199, 1990), (2, 5, 1)]


def test_nth_highest_ties_null_groups_and_single_values(spark):
    out = nth_highest(emp(spark), ["state"], "salary", 2)
    # NY: 90, 90, 80 -> 80; NULL state: 60, 50 -> 50; CA has one value; TX tie 40 only.
    assert sorted(r.id for r in out.collect()) == [3, 7]


def test_rank_by_value_matches_window_functions(spark):
    df = emp(spark)
    out = rank_by_value(df.select("id", "state", "salary"), ["state"], "salary", ["id"])
    w = Window.partitionBy("state").orderBy(F.col("salary").desc_nulls_last())
    exp = df.select(
        "id", "state", "salary",
        F.rank().over(w).alias("rank"), F.dense_rank().over(w).alias("dense_rank"),
        F.row_number().over(w.orderBy(F.col("salary").desc_nulls_last(), "id")).alias("row_number"),
    )
    assert rows_of(out) == rows_of(exp)


def test_pivot_missing_cells_are_null(spark):
    df = emp(spark)
    out = aggregate.pivot_sum(df, "dept", "state", ["CA", "NY"], {"salary": "salary"})
    got = {r.dept: (r.CA_salary, r.NY_salary) for r in out.collect()}
    assert got == {"Sales": (None, 180), "Fin": (70, 80)}


def test_row_count_constants_and_empty_input(spark):
    df = spark.range(7)
    out = aggregate.with_row_count_constants(df, "m", "h").collect()
    assert {(r.m, r.h) for r in out} == {(6, 3)}
    empty = aggregate.with_row_count_constants(spark.range(0), "m", "h")
    assert empty.count() == 0 and dict(empty.dtypes)["m"] == "bigint"


def test_size_report_and_counts_over_range(spark):
    df = spark.createDataFrame([(1, 10), (1, 10), (3, 11)], "b int, id int")
    assert aggregate.size_report(df.where("b > 5")).first() == (True, 0)
    out = aggregate.counts_over_range(spark, df, "b", 0, 4, {"rows": F.count(F.lit(1)), "ids": F.count_distinct("id")})
    assert rows_of(out) == [(0, 0, 0), (1, 2, 1), (2, 0, 0), (3, 1, 1), (4, 0, 0)]


def test_approx_quantiles_are_actual_values(spark):
    df = spark.range(1, 1001).select((F.col("id") % 2).alias("g"), (F.col("id") * 3).alias("v"))
    out = aggregate.approx_quantiles(df, ["g"], "v", {"p50": 0.5})
    for r in out.collect():
        assert r.p50 % 3 == 0 and abs(r.p50 / 3 - 500) <= 2


def test_literal_lookup_is_broadcast(spark):
    df = spark.range(100).withColumn("code", (F.col("id") % 3).cast("string"))
    out = with_lookup_literal(df, [("0", "zero"), ("1", "one")], ["code_key", "label"], "code")
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()
    assert out.where("label IS NULL").count() == 33


def test_persisted_and_counters(spark, tmp_dir):
    from tablekit.operators.reuse import persisted, with_counters

    df = spark.range(100)
    with persisted(df) as shared:
        assert shared.is_cached and shared.count() == 100
    assert not df.is_cached
    observed, obs = with_counters(df, {"even": F.col("id") % 2 == 0, "big": F.col("id") > 89})
    observed.write.parquet(tmp_dir + "/counted")
    assert obs.get == {"rows": 100, "even": 50, "big": 10}


def test_grouped_positions_on_a_hot_group(spark):
    from tablekit.operators.window import grouped_positions

    hot = spark.range(3000).select(F.lit("hot").alias("g"), (F.col("id") * 7 % 3001).alias("o"))
    cold = spark.range(10).select(F.lit(None).cast("string").alias("g"), F.col("id").alias("o"))
    df = hot.unionByName(cold).repartition(6)
    out = grouped_positions(df, ["g"], ["o"], "p").collect()
    for group in ("hot", None):
        rows = sorted((r.o, r.p) for r in out if r.g == group)
        assert [p for _, p in rows] == list(range(1, len(rows) + 1))


def test_positions_of_millions_of_rows(spark):
    from tablekit.operators.window import grouped_positions

    n = 3_000_000
    df = spark.range(n).select("id", (F.col("id") % 3).alias("g"), F.hash("id").alias("o"), F.uuid().alias("extra"))
    reuse = "spark.sql.exchange.reuse"
    before = spark.conf.get(reuse)
    spark.conf.set(reuse, "false")
    try:
        whole = rel.with_position(df, [F.col("o"), F.col("id")], "p").agg(
            F.count("extra"), F.count_distinct("p"), F.min("p"), F.max("p")).first()
        assert tuple(whole) == (n, n, 1, n)
        groups = grouped_positions(df, ["g"], ["o", "id"], "p").groupBy("g").agg(
            F.count("extra"), F.count_distinct("p"), F.min("p"), F.max("p")).collect()
        assert sorted(tuple(r) for r in groups) == [(g, n // 3, n // 3, 1, n // 3) for g in range(3)]
    finally:
        spark.conf.set(reuse, before)
