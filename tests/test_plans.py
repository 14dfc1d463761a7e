"""Jobs over the shared tables compared with their equivalent DuckDB SQL at sf0.01,
and jobs without an exact SQL form checked against brute-force Python."""

import json
import math
import os
import re

import duckdb
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from tablekit.plans import airlines, api_status, collisions, employees, registry, specs
from tests.conftest import duck_rows, rows_of

TABLES = ["airlines", "airline_feed", "collisions", "employees", "api_calls", "table_specs"]

PAIRS = [
    (airlines.airlines_filter_country_eq, airlines.COUNTRY_EQ_SQL),
    (airlines.airlines_filter_country_ne, airlines.COUNTRY_NE_SQL),
    (airlines.airlines_filter_name_or_country, airlines.NAME_OR_COUNTRY_SQL),
    (airlines.airlines_filter_name_and_country, airlines.NAME_AND_COUNTRY_SQL),
    (airlines.airlines_renamed_projection, airlines.RENAMED_PROJECTION_SQL),
    (airlines.airlines_sorted_by_country_name, airlines.SORTED_BY_COUNTRY_NAME_SQL),
    (airlines.airlines_count_columns, airlines.COUNT_COLUMNS_SQL),
    (airlines.airlines_union_feed, airlines.UNION_FEED_SQL),
    (airlines.airlines_union_distinct, airlines.UNION_DISTINCT_SQL),
    (airlines.feed_join_registry_inner, airlines.JOIN_INNER_SQL),
    (airlines.feed_join_registry_left, airlines.JOIN_LEFT_SQL),
    (airlines.registry_join_first_batch_right, airlines.JOIN_FIRST_BATCH_RIGHT_SQL),
    (airlines.feed_status_labels, airlines.STATUS_LABELS_SQL),
    (airlines.feed_batch_sizes, airlines.BATCH_SIZES_SQL),
    (airlines.airline_feed_latest_per_airline, airlines.LATEST_PER_AIRLINE_SQL),
    (airlines.airlines_temp_view_sql, airlines.TEMP_VIEW_SQL),
    (airlines.airlines_sql_on_files, airlines.SQL_ON_FILES_SQL),
    (airlines.airlines_csv_header_roundtrip, airlines.AIRLINES_SQL),
    (airlines.airlines_partition_dir_read, airlines.PARTITION_DIR_SQL),
    (airlines.airlines_append_twice, airlines.APPEND_TWICE_SQL),
    (airlines.airlines_overwrite, airlines.AIRLINES_SQL),
    (airlines.airlines_insert_values, airlines.INSERT_VALUES_SQL),
    (airlines.airline_registry_publish, airlines.AIRLINES_SQL),
    (airlines.registry_delete_inactive, airlines.DELETE_INACTIVE_SQL),
    (airlines.registry_update_flags, airlines.UPDATE_FLAGS_SQL),
    (airlines.registry_merge_names, airlines.MERGE_NAMES_SQL),
    (airlines.registry_upsert_latest, airlines.UPSERT_LATEST_SQL),
    (airlines.registry_adopt_history, airlines.ADOPT_HISTORY_SQL),
    (employees.employee_salary_totals, employees.SALARY_TOTALS_SQL),
    (employees.employee_salary_stats, employees.SALARY_STATS_SQL),
    (employees.employee_second_highest_salary, employees.SECOND_HIGHEST_SALARY_SQL),
    (employees.employee_salary_ranks, employees.SALARY_RANKS_SQL),
    (employees.employee_state_names, employees.STATE_NAMES_SQL),
    (employees.employee_fill_mean_salary, employees.FILL_MEAN_SALARY_SQL),
    (employees.employee_fill_missing, employees.FILL_MISSING_SQL),
    (employees.employee_age_plus_five, employees.AGE_PLUS_FIVE_SQL),
    (employees.employee_duplicate_pairs, employees.DUPLICATE_PAIRS_SQL),
    (employees.employee_distinct_rows, employees.DISTINCT_ROWS_SQL),
    (employees.employee_coerced_filter, employees.COERCED_FILTER_SQL),
    (employees.employee_typed_insert, employees.TYPED_INSERT_SQL),
    (collisions.collisions_clean_publish, collisions.CLEANED_SQL),
    (collisions.collisions_read_without_location, collisions.WITHOUT_LOCATION_SQL),
    (collisions.collisions_json_lines_load, collisions.COLLISIONS_SQL),
    (collisions.collisions_by_district_year, collisions.BY_DISTRICT_YEAR_SQL),
    (collisions.collision_factor_counts, collisions.FACTOR_COUNTS_SQL),
    (collisions.collisions_top_injuries, collisions.TOP_INJURIES_SQL),
    (collisions.collisions_write_with_counters, collisions.WRITE_COUNTERS_SQL),
    (collisions.collisions_distinct_reports, collisions.DISTINCT_REPORTS_SQL),
    (collisions.collision_location_fields, collisions.LOCATION_FIELDS_SQL),
    (collisions.collisions_crash_hour, collisions.CRASH_HOUR_SQL),
    (collisions.collisions_shared_summary, collisions.SHARED_SUMMARY_SQL),
    (registry.airline_registry_merge, registry.REGISTRY_AFTER_ALL_BATCHES_SQL),
    (registry.airline_registry_change_log, registry.CHANGE_LOG_SQL),
    (registry.airline_registry_as_of_version, registry.REGISTRY_AT_VERSION_91_SQL),
    (registry.airline_registry_as_of_time, registry.REGISTRY_AT_MARCH_15_NOON_SQL),
    (registry.airline_registry_restore, registry.REGISTRY_AT_VERSION_30_SQL),
    (registry.airline_registry_write_audit, registry.WRITE_AUDIT_SQL),
    (registry.registry_daily_refresh, registry.REGISTRY_AFTER_ALL_BATCHES_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf001, t + '.parquet')}'")
    return c


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_equivalent_sql(spark, sf001, con, job, sql):
    df = job(spark, sf001)
    expected, names = duck_rows(con, sql, None)
    assert sorted(df.columns) == sorted(names)
    expected, _ = duck_rows(con, sql, df.columns)
    assert rows_of(df) == expected


def test_salary_pivot_matches_grouped_sums(spark, sf001):
    out = employees.employee_salary_pivot(spark, sf001).collect()
    e = pd.read_parquet(os.path.join(sf001, "employees.parquet")).drop_duplicates("employee_id")
    e = e[e.state.notna()]
    departments = {d if isinstance(d, str) else None for d in e.department}
    assert {r.department for r in out} == departments and len(out) == len(departments)
    states = sorted(e.state.unique())
    earlier = {s: sum(x.lower() == s.lower() for x in states[: i + 1]) for i, s in enumerate(states)}
    suffix = {s: "" if n == 1 else f"_{n}" for s, n in earlier.items()}
    for row in out:
        d = row.asDict()
        in_dept = e.department.isna() if row.department is None else e.department == row.department
        for state in states:
            sel = e[in_dept & (e.state == state)]
            exp = (None if sel.salary.isna().all() else int(sel.salary.sum()),
                   None if sel.bonus.isna().all() else int(sel.bonus.sum()))
            assert (d[f"{state}{suffix[state]}_salary"], d[f"{state}{suffix[state]}_bonus"]) == exp, (row.department, state)


def test_salary_pivot_numbers_states_that_differ_in_case(spark, tmp_dir):
    rows = [(1, "Ann", "Sales", "ny", 10, 30, 1), (2, "Bo", "Sales", "NY", 20, 30, None), (3, "Cy", None, "Ny", 30, 30, 3), (4, "Di", "IT", None, 1, 1, 1)]
    spark.createDataFrame(rows, "employee_id long, employee_name string, department string, state string, salary long, age long, bonus long") \
        .write.parquet(f"{tmp_dir}/employees.parquet")
    out = employees.employee_salary_pivot(spark, tmp_dir)
    assert out.columns == ["department", "NY_salary", "NY_bonus", "Ny_2_salary", "Ny_2_bonus", "ny_3_salary", "ny_3_bonus"]
    assert rows_of(out) == rows_of(spark.createDataFrame(
        [("Sales", 20, None, None, None, 10, 1), (None, None, None, 30, 3, None, None)], out.schema))


def test_quantiles_are_within_rank_tolerance(spark, sf001):
    e = pd.read_parquet(os.path.join(sf001, "employees.parquet"))
    for r in employees.employee_salary_quantiles(spark, sf001).collect():
        vals = sorted(e[(e.state.isna()) if r.state is None else (e.state == r.state)].salary.dropna().astype(int))
        assert r.employees == len(vals)
        for q, est in ((0.5, r.p50_salary), (0.9, r.p90_salary)):
            exact = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert min(abs(x - exact) for x in ranks) <= max(1, 0.01 * len(vals))


def test_api_calls_parse_matches_python(spark, sf001):
    calls = pd.read_parquet(os.path.join(sf001, "api_calls.parquet"))
    got = {r.call_id: r for r in api_status.api_calls_parse(spark, sf001).collect()}
    for c in calls.itertuples():
        g = got[c.call_id]
        if pd.isna(c.status_code):
            assert g.error == "timeout"
            continue
        if c.status_code != 200:
            assert g.error == f"http_{int(c.status_code)}"
            continue
        try:
            obj = json.loads(c.body)
        except ValueError:
            try:
                obj = json.loads(c.body.replace("'", '"'))
            except ValueError:
                obj = None
        if not isinstance(obj, dict) or obj.get("airline_id") is None:
            assert g.error == "parse" and g.iata is None
            continue
        active = {True: True, "Y": True, False: False, "N": False}.get(obj.get("active"))
        routes = obj.get("routes")
        assert (g.error, g.iata, g.active, g.fleet_size, g.n_routes) == (
            None, obj.get("iata"), active, (obj.get("fleet") or {}).get("size"),
            len(routes) if isinstance(routes, list) else 0)


def test_fake_data_is_stable_and_bounded(spark, sf001):
    a = employees.generate_fake_people(spark, sf001, seed=3)
    b = employees.generate_fake_people(spark, sf001, seed=3)
    c = employees.generate_fake_people(spark, sf001, seed=4)
    assert rows_of(a) == rows_of(b) and rows_of(a) != rows_of(c)
    ids = pd.read_parquet(os.path.join(sf001, "employees.parquet")).employee_id.nunique()
    assert a.count() == ids and a.where("first_name IS NULL OR last_name IS NULL").count() == 0
    prices = airlines.generate_fake_prices(spark, sf001, seed=3).collect()
    assert all(1.0 <= p.sale_price <= p.list_price <= 10000.0 for p in prices)
    assert all(round(p.list_price, 2) == p.list_price for p in prices)


def test_table_specs_outcomes(spark, sf001):
    out = specs.table_specs_create(spark, sf001).collect()
    assert len(out) == 40
    created = set()
    for r in out:
        name = r.tablename.strip().lower()
        if re.fullmatch(r"[a-z_][a-z0-9_]*", name) is None:
            expected = "invalid"
        elif name in created:
            expected = "exists"
        else:
            try:
                n = len(StructType.fromDDL(r.schema))
            except Exception:
                n = 0
            expected = "created" if n else "invalid"
            assert r.n_columns == (n or None)
        created |= {name} if expected == "created" else set()
        assert r.status == expected, r
    assert {r.status for r in out} == {"created", "exists", "invalid"}


def test_file_layout_jobs(spark, sf001):
    files = airlines.airlines_repartitioned_files(spark, sf001).collect()
    assert len(files) == 3 and sum(r.rows for r in files) == 500
    capped = employees.employees_capped_files(spark, sf001, cap=400).collect()
    assert max(r.rows for r in capped) <= 400 and sum(r.rows for r in capped) == 1800
    inv = airlines.feed_partition_inventory(spark, sf001)
    feed = pd.read_parquet(os.path.join(sf001, "airline_feed.parquet"))
    exp = feed.groupby(["batch_no", "op"]).size()
    got = {(r.batch_no, r.op): r.rows for r in inv.collect()}
    assert got == {k: int(v) for k, v in exp.items()}


def test_schema_reports(spark, sf001):
    rep = [tuple(r) for r in airlines.airline_feed_schema_report(spark, sf001).collect()]
    assert rep[0] == (1, "change_id", "bigint", True) and rep[-1] == (13, "delivered_at", "timestamp_ntz", True)
    desc = [tuple(r) for r in airlines.airlines_describe_table(spark, sf001).collect()]
    assert desc[0] == (1, "airline_id", "bigint") and desc[-1] == (9, "updated_at", "timestamp_ntz")


def test_swap_case_sql_and_names(spark, sf001):
    out = airlines.airlines_swap_case_sql(spark, sf001).collect()
    for r in out:
        if r.active is not None:
            assert r.active_swapped == "".join(c.upper() if c.islower() else c.lower() for c in r.active)
    assert employees.employee_name_swap_case(spark, sf001).count() == 1800


def test_fetch_json_keeps_each_call_result(spark):
    from tablekit.sources.api import fetch_json, parse_status
    from pyspark.sql import functions as F

    def fake(url):
        # Made-up service answers for the test: one timeout, one error page, one body.
        if url.endswith("/1"):
            return None, None, "timeout"
        if url.endswith("/2"):
            return 503, "<html>busy</html>", None
        return 200, '{"airline_id": 3, "iata": "ZZ", "active": "Y", "fleet": {"size": 4}, "routes": ["a"]}', None

    urls = spark.createDataFrame([(f"https://status.invalid/{i}",) for i in (1, 2, 3)], "url string")
    out = fetch_json(urls, "url", fake, concurrency=2).select(
        "url", "error", parse_status(F.col("status_code"), F.col("body")).alias("p")).collect()
    got = {r.url[-1]: (r.error, r.p.error, r.p.iata, r.p.active, r.p.fleet_size, r.p.n_routes) for r in out}
    assert got == {"1": ("timeout", "timeout", None, None, None, None),
                   "2": (None, "http_503", None, None, None, None),
                   "3": (None, None, "ZZ", True, 4, 1)}


def test_status_answers_are_read_strictly(spark):
    from tablekit.sources.api import parse_status
    from pyspark.sql import functions as F

    # Made-up answers with the error and active flag that they give.
    answers = [
        ('{"airline_id": 1} trailing', "parse", None),
        ('{"airline_id": 1}{"airline_id": 2}', "parse", None),
        ('{"airline_id": 1, "active": "true"}', None, None),
        ('{"airline_id": 1, "active": true}', None, True),
        ("{'airline_id': 1, 'active': 'N'}", None, False),
        ('{"airline_id": 1, "active": False}', "parse", None),
        ('{"airline_id": 1, "fleet": {"size": 2, "avg_age_years": "new"}}', None, None),
        ("[1]", "parse", None),
        ("", "parse", None),
        (None, "parse", None),
    ]
    df = spark.createDataFrame([(i, a[0]) for i, a in enumerate(answers)], "i int, body string")
    out = df.select("i", parse_status(F.lit(200), F.col("body")).alias("p")).orderBy("i").collect()
    assert [(r.p.error, r.p.active) for r in out] == [a[1:] for a in answers]


def test_registry_changes_between_versions(spark, sf001, con):
    df = registry.registry_changes_between_versions(spark, sf001)
    expected, _ = duck_rows(con, registry.CHANGES_BETWEEN_90_AND_91_SQL, df.columns)
    assert rows_of(df) == expected
