import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tablekit.history import scd
from tests.conftest import rows_of

SCHEMA = "id int, name string"


def test_delete_keeps_rows_with_null_predicate(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], SCHEMA)
    assert rows_of(scd.delete(df, F.col("name") == "a")) == [(2, None), (3, "c")]


def test_update_reads_old_values(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    out = scd.update(df, F.col("id") == 2, {"name": F.concat(F.col("name"), F.lit("!")), "id": F.col("id") * 10})
    assert rows_of(out) == [(1, "a"), (20, "b!")]


def test_upsert_updates_to_null_and_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], SCHEMA)
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], SCHEMA)
    out = rows_of(scd.upsert(target, source, ["id"]))
    assert out == rows_of(spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "n"), (None, "m")], SCHEMA))
    keyed = source.where("id IS NOT NULL")
    once = scd.upsert(target, keyed, ["id"])
    assert rows_of(scd.upsert(once, keyed, ["id"])) == rows_of(once)


def test_merge_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], SCHEMA)
    source = spark.createDataFrame([(1, "x"), (1, "y")], SCHEMA)
    with pytest.raises(Exception):
        scd.upsert(target, source, ["id"]).count()
    with pytest.raises(Exception):
        scd.update_from(target, source, ["id"], ["name"]).collect()


def test_update_from_inserts_nothing(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    source = spark.createDataFrame([(2, None), (9, "z")], SCHEMA)
    assert rows_of(scd.update_from(target, source, ["id"], ["name"])) == [(1, "a"), (2, None)]


def _audit(spark, versions):
    base = dt.datetime(2024, 1, 1)
    return scd.audit_rows(spark, [(v, base + dt.timedelta(days=v), "WRITE", 0, 0) for v in versions])


def test_renames_and_withdrawals_keep_every_version_readable(spark):
    """A carrier is renamed twice and withdrawn while another returns under its old id."""
    states = [
        {10: "Aurora", 20: "Borealis", 30: None},
        {10: "Aurora Air", 20: "Borealis", 30: None},
        {10: "Aurora Air", 30: "Cirrus"},
        {30: "Cirrus", 40: "Dune"},
        {10: "Aurora Jet", 20: "Borealis", 30: "Cirrus", 40: "Dune"},
    ]
    h = scd.adopt(spark.createDataFrame(list(states[0].items()), SCHEMA), 0)
    for version, state in enumerate(states[1:], start=1):
        h = scd.apply_state(h, spark.createDataFrame(list(state.items()), SCHEMA), ["id"], version).checkpoint()
    audit = _audit(spark, range(5))
    for version, state in enumerate(states):
        assert {r.id: r.name for r in scd.as_of(h, audit, version=version).collect()} == state
    assert {r.version: r.live_rows for r in scd.live_counts(h, audit).collect()} == {v: len(s) for v, s in enumerate(states)}
    assert {r.version: (r.rows_opened, r.rows_closed) for r in scd.change_log(h, audit).collect()}[3] == (1, 1)
    back = scd.restore(h, audit, 2, 5, ["id"])
    assert {r.id: r.name for r in scd.current(back).collect()} == states[2]
    assert {r.id: r.name for r in scd.as_of(back, _audit(spark, range(6)), version=4).collect()} == states[4]


def test_unknown_versions_and_times_are_errors(spark):
    h, audit = scd.adopt(spark.createDataFrame([(1, "a")], SCHEMA), 0), _audit(spark, [0])
    with pytest.raises(ValueError):
        scd.as_of(h, audit, version=1)
    with pytest.raises(ValueError):
        scd.as_of(h, audit, timestamp=dt.datetime(2023, 12, 31))


def test_overwrite_load_rejects_mismatched_schema(spark):
    h = scd.adopt(spark.createDataFrame([(1, "a")], SCHEMA))
    h2 = scd.load(h, spark.createDataFrame([(2, "b")], SCHEMA), "overwrite", 1)
    assert rows_of(scd.current(h2)) == [(2, "b")]
    with pytest.raises(ValueError):
        scd.load(h, spark.createDataFrame([(2,)], "id int"), "append", 1)
    assert scd.is_history(h2) and not scd.is_history(scd.current(h2))


ops = st.lists(
    st.tuples(st.sampled_from(["upsert", "delete"]), st.integers(0, 5), st.sampled_from(["a", "b", None])),
    min_size=1, max_size=6,
)


@settings(max_examples=8, deadline=None)
@given(ops)
def test_random_change_scripts_match_a_list_model(spark, script):
    """Each step is one version; the model is a plain dict of id -> name."""
    model, states = {}, [{}]
    h = scd.adopt(spark.createDataFrame([], SCHEMA), 0)
    for v, (op, key, name) in enumerate(script, start=1):
        cur = scd.current(h)
        if op == "upsert":
            model[key] = name
            new = scd.upsert(cur, spark.createDataFrame([(key, name)], SCHEMA), ["id"])
        else:
            model.pop(key, None)
            new = scd.delete(cur, F.col("id") == key)
        h = scd.apply_state(h, new, ["id"], v).checkpoint()
        states.append(dict(model))
    audit = _audit(spark, range(len(states)))
    for v, state in enumerate(states):
        assert {r.id: r.name for r in scd.as_of(h, audit, version=v).collect()} == state


def test_validate_writes_recounts_opened_rows(spark):
    h = scd.adopt(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), 0)
    h = scd.load(h, spark.createDataFrame([(3, "c")], SCHEMA), "append", 1)
    base = dt.datetime(2024, 1, 1)
    audit = scd.audit_rows(spark, [(0, base, "CONVERT", 2, 0), (1, base, "WRITE", 1, 0)])
    out = [tuple(r) for r in scd.validate_writes(h, audit).collect()]
    assert out == [(1, "WRITE", 1, 1), (0, "CONVERT", 2, 2)]
