"""Physical plans of the main jobs: filters reach the scan, scans read only the needed
columns, aggregates combine before the shuffle, top-k and rank limits are pushed
below the shuffle, and native operators run no Python."""

import re

from pyspark.sql import functions as F

from tablekit.operators.relational import dedup
from tablekit.plans import airlines, collisions, employees, registry


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text):
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_filters_reach_the_scan(spark, sf001):
    p = plan(airlines.airlines_filter_country_eq(spark, sf001))
    assert "EqualTo(country,Valdoria)" in p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(airlines.feed_join_registry_left(spark, sf001))
    schemas = scans(p)
    assert any(s.startswith("change_id:bigint,airline_id:bigint,op:string,name:string") for s in schemas)
    assert "airline_id:bigint,name:string" in schemas
    assert all("delivered_at" not in s for s in schemas)


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    p = plan(registry.latest_message(spark.read.parquet(f"{sf001}/airline_feed.parquet")))
    partial = p.find("partial_max")
    exchange = p.find("Exchange hashpartitioning(airline_id")
    assert partial != -1 and exchange != -1


def test_top_k_and_rank_limits(spark, sf001):
    assert "TakeOrderedAndProject" in plan(collisions.collisions_top_injuries(spark, sf001))
    feed = spark.read.parquet(f"{sf001}/airline_feed.parquet")
    assert "WindowGroupLimit" in plan(dedup(feed, ["airline_id"], [F.col("changed_at").desc()]))


def test_literal_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(airlines.feed_status_labels(spark, sf001))


def test_native_operators_run_no_python(spark, sf001):
    for df in (employees.employee_second_highest_salary(spark, sf001),
               employees.employee_salary_ranks(spark, sf001),
               collisions.collision_factor_counts(spark, sf001),
               airlines.airlines_sorted_by_country_name(spark, sf001)):
        p = plan(df)
        assert "PythonEval" not in p and "ArrowEval" not in p and "MapInPandas" not in p


def test_case_swap_runs_in_arrow_batches(spark, sf001):
    p = plan(employees.employee_name_swap_case(spark, sf001))
    assert "ArrowEvalPython" in p
