"""Column profiles against DuckDB over the raw tables, and on odd values."""

import duckdb

from tablekit.operators.profile import profile_columns
from tablekit.plans.specs import RAW_TABLES, raw_tables_profile


def test_profiles_equal_plain_counts(spark, sf001):
    got = {(r.table_name, r.column_name): r for r in raw_tables_profile(spark, sf001).collect()}
    con = duckdb.connect()
    columns = 0
    for table in RAW_TABLES:
        source = f"'{sf001}/{table}.parquet'"
        for name, kind, *_ in con.execute(f"DESCRIBE SELECT * FROM {source}").fetchall():
            nested, text = kind.startswith("STRUCT"), kind == "VARCHAR"
            rows, known, distinct, blanks, low, high = con.execute(f"""
                SELECT count(*), count({name}), count(DISTINCT {name}), {f"count(*) FILTER (WHERE trim({name}, ' ') = '')" if text else "NULL"},
                       {"NULL, NULL" if nested else f"min({name}), max({name})"} FROM {source}""").fetchone()
            r = got[table, name]
            assert (r.rows, r.nulls, r.distinct_values, r.blanks) == (rows, rows - known, distinct, blanks), (table, name)
            if text or nested:
                assert (r.lowest, r.highest) == (low, high), (table, name)
            columns += 1
    assert len(got) == columns


def test_odd_values(spark):
    nan = float("nan")
    df = spark.createDataFrame([(0.0, (None,), ""), (-0.0, None, "  "), (nan, (None,), "é"), (nan, (1,), None), (None, (1,), "z")],
                               "`a.b` double, s struct<x: int>, t string")
    rows = {r.column_name: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert rows["a.b"][:4] == (5, 1, None, 2) and rows["a.b"][5] == "NaN"
    assert rows["s"] == (5, 1, None, 2, None, None)
    assert rows["t"] == (5, 1, 2, 4, "", "é")
    assert {tuple(r)[1:] for r in profile_columns(df.limit(0)).collect()} == {(0, 0, None, 0, None, None), (0, 0, 0, 0, None, None)}


def test_rows_are_not_copied_per_column(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "a int, b string, c double")
    assert "Expand" not in profile_columns(df)._jdf.queryExecution().executedPlan().toString()
