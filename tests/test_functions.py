import datetime as dt

from pyspark.sql import functions as F

from tablekit.functions import generate as gen
from tablekit.functions.cleaning import (fill_strings, impute_mean, integer_text, label, normalized_flag,
                                         cast_columns)
from tablekit.functions.dates import hour_of, parse_day
from tablekit.functions.lineage import file_name, path_key, relative_to
from tablekit.functions.text import register_swap_case, swap_case, swap_case_text


def test_swap_case_unicode_rules(spark):
    samples = ["Straße", "ΣΊΣΥΦΟΣ", "ǅemal", "", None, "aBc 12"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(swap_case("t")).collect()]
    assert got == ["sTRASSE", "σίσυφοσ", "ǆEMAL", "", None, "AbC 12"]
    assert got == [swap_case_text(s) for s in samples]


def test_swap_case_in_sql(spark):
    spark.createDataFrame([("yN",)], "f string").createOrReplaceTempView("flags_for_swap")
    name = register_swap_case(spark, "swap_case_test")
    assert spark.sql(f"SELECT {name}(f) FROM flags_for_swap").first()[0] == "Yn"


def test_impute_mean_truncates_and_keeps_all_null(spark):
    df = spark.createDataFrame([(1, 10, None), (2, 11, None), (3, None, None), (4, -5, None)],
                               "id int, v bigint, w bigint")
    out = {r.id: (r.v, r.w) for r in impute_mean(df, ["v", "w"]).collect()}
    assert out[3] == (5, None)  # mean 16/3 truncated toward zero
    assert dict(impute_mean(df, ["v"]).dtypes)["v"] == "bigint"


def test_fill_strings_leaves_empty_text_and_numbers(spark):
    df = spark.createDataFrame([(None, "", None, None)], "a string, b string, n int, s struct<x:string>")
    assert fill_strings(df, "Unknown").first() == ("Unknown", "", None, None)


def test_label_and_flags(spark):
    df = spark.createDataFrame([("NY",), ("ny",), (None,), (" y",)], "s string")
    got = [r[0] for r in df.select(label(F.col("s"), [("NY", "New York")], "Unknown")).collect()]
    assert got == ["New York", "Unknown", "Unknown", "Unknown"]
    flags = [r[0] for r in df.select(normalized_flag(F.col("s"))).collect()]
    assert flags == ["NY", "ny", None, "Y"]


def test_integer_text_and_lenient_casts(spark):
    df = spark.createDataFrame([(" 12 ",), ("8_203",), ("n/a",), ("",), ("99999999999",), ("-3",)], "t string")
    assert [r[0] for r in df.select(integer_text(F.col("t"))).collect()] == [True, False, False, False, False, True]
    out = cast_columns(df, {"t": "int"}, lenient=True).collect()
    assert out[2][0] is None


def test_dates_and_hours(spark):
    df = spark.createDataFrame(
        [("2019-03-04T00:00:00.000", "7:05"), ("03/04/2019", "23:59"), ("2019-02-30T00:00:00.000", "24:00"),
         ("junk", "x:1")], "d string, t string")
    got = [(r[0], r[1]) for r in df.select(parse_day(F.col("d")), hour_of(F.col("t"))).collect()]
    assert got == [(dt.date(2019, 3, 4), 7), (dt.date(2019, 3, 4), 23), (None, None), (None, None)]


def test_lineage_helpers(spark):
    df = spark.createDataFrame([("file:/x/root/landing/airline=42/f_1.csv",)], "p string")
    r = df.select(file_name(F.col("p")), path_key(F.col("p"), "airline"), relative_to(F.col("p"), "/x/root")).first()
    assert tuple(r) == ("f_1.csv", 42, "landing/airline=42/f_1.csv")


def test_seeded_generators_are_stable(spark):
    ids = spark.range(50).repartition(3)
    one = {r.id: r.n for r in ids.select("id", gen.pick(F.col("id"), 1, "a", gen.FIRST_NAMES).alias("n")).collect()}
    two = {r.id: r.n for r in spark.range(50).select("id", gen.pick(F.col("id"), 1, "a", gen.FIRST_NAMES).alias("n")).collect()}
    other = {r.id: r.n for r in spark.range(50).select("id", gen.pick(F.col("id"), 2, "a", gen.FIRST_NAMES).alias("n")).collect()}
    assert one == two and one != other and set(one.values()) <= set(gen.FIRST_NAMES)
    cents = spark.range(1000).select(gen.cents_between(F.col("id"), 3, "p", F.lit(100), F.lit(250)).alias("c"))
    lo, hi = cents.agg(F.min("c"), F.max("c")).first()
    assert 100 <= lo and hi <= 250


def test_fake_rows(spark):
    rows = gen.fake_rows(spark, 100, 5, {
        "first_name": lambda k: gen.pick(k, 5, "first", gen.FIRST_NAMES),
        "last_name": lambda k: gen.pick(k, 5, "last", gen.LAST_NAMES),
        "price_cents": lambda k: gen.cents_between(k, 5, "price", F.lit(100), F.lit(9999)),
    })
    got = rows.collect()
    assert len(got) == 100 and all(r.first_name in gen.FIRST_NAMES and 100 <= r.price_cents <= 9999 for r in got)
    assert got == gen.fake_rows(spark, 100, 5, {
        "first_name": lambda k: gen.pick(k, 5, "first", gen.FIRST_NAMES),
        "last_name": lambda k: gen.pick(k, 5, "last", gen.LAST_NAMES),
        "price_cents": lambda k: gen.cents_between(k, 5, "price", F.lit(100), F.lit(9999)),
    }).collect()


def test_map_rows_both_paths(spark):
    from tablekit.operators.relational import map_rows

    df = spark.createDataFrame([(1, 30), (2, None)], "id bigint, age bigint")
    expr = map_rows(df, {"id": F.col("id"), "age": F.col("age") + 5})
    assert [tuple(r) for r in expr.orderBy("id").collect()] == [(1, 35), (2, None)]

    def plus_five(pdf):
        pdf = pdf.copy()
        pdf["age"] = pdf["age"] + 5
        return pdf

    batch = map_rows(df, {}, "id bigint, age bigint", fn=plus_five)
    assert [tuple(r) for r in batch.orderBy("id").collect()] == [(1, 35), (2, None)]


def test_split_part(spark):
    from tablekit.functions.lineage import split_part

    df = spark.createDataFrame([("https://host.example/a/b",), ("x",), (None,)], "u string")
    got = [tuple(r) for r in df.select(split_part(F.col("u"), "/", 2), split_part(F.col("u"), "/", -1),
                                       split_part(F.col("u"), "/", -5)).collect()]
    assert got == [("host.example", "b", "https:"), (None, "x", None), (None, None, None)]
