"""The versioned airline registry on small made-up snapshots and feeds, checked
against a plain Python model of the merge rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablekit.plans import registry as R

AIRLINES = ("airline_id bigint, name string, alias string, iata string, icao string, callsign string, "
            "country string, active string, updated_at timestamp_ntz")
FEED = ("change_id bigint, batch_no int, airline_id bigint, op string, name string, alias string, iata string, "
        "icao string, callsign string, country string, active string, changed_at timestamp_ntz, "
        "delivered_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 1)


def t(day, minute=0):
    return T0 + dt.timedelta(days=day - 1, minutes=minute)


def airline(aid, name, when=dt.datetime(2023, 5, 1)):
    return (aid, name, None, "AA", "AAA", None, "Land", "Y", when)


def msg(cid, batch, aid, op, name, changed):
    vals = (None,) * 7 if op.strip().lower() == "delete" else (name, None, "BB", "BBB", None, "Land", "N")
    return (cid, batch, aid, op, *vals, changed, t(batch, 600 + cid))


# Made-up snapshot and feed: an update, a delete, a re-insert, a late message older
# than the current change, a redelivered copy, a tie on changed_at, a new airline,
# case and blank variants in op, and a batch that changes nothing.
SNAPSHOT = [airline(1, "One"), airline(2, "Two"), airline(3, "Three")]
MESSAGES = [
    msg(1, 1, 1, "upsert", "One v1", t(1, 10)),
    msg(2, 1, 2, "Delete ", None, t(1, 20)),
    msg(3, 1, 4, "UPSERT", "Four", t(1, 30)),
    msg(3, 1, 4, "UPSERT", "Four", t(1, 30)),
    msg(4, 2, 1, "upsert", "One late", t(1, 5)),
    msg(5, 2, 2, "upsert", "Two again", t(2, 10)),
    msg(6, 2, 3, "upsert", "Three a", t(2, 40)),
    msg(7, 2, 3, "upsert", "Three b", t(2, 40)),
    msg(8, 3, 9, "noop", "ignored", t(3, 1)),
    msg(9, 4, 4, "delete", None, t(4, 1)),
    msg(10, 5, 4, "upsert", "Four old", t(3, 59)),
]


def model(version):
    """Registry at a version by the stated rules, computed directly."""
    state = {a[0]: a for a in SNAPSHOT}
    msgs = {m[0]: m for m in MESSAGES if m[1] <= version and m[3].strip().lower() in ("upsert", "delete")}
    latest = {}
    for m in msgs.values():
        if m[2] not in latest or (m[11], m[0]) > (latest[m[2]][11], latest[m[2]][0]):
            latest[m[2]] = m
    for aid, m in latest.items():
        if m[3].strip().lower() == "delete":
            state.pop(aid, None)
        else:
            state[aid] = (aid, *m[4:11], m[11])
    return sorted(state.values())


@pytest.fixture()
def tables(spark):
    return spark.createDataFrame(SNAPSHOT, AIRLINES), spark.createDataFrame(MESSAGES, FEED)


def registry_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_every_version_matches_the_model(spark, tables, tmp_dir):
    airlines, feed = tables
    store = os.path.join(tmp_dir, "reg")
    assert R.commit_batches(spark, store, airlines, feed) == 5
    for v in range(6):
        assert registry_rows(R.registry_at(spark, store, v)) == model(v), v
    log = {r.version: (r.inserted, r.updated, r.deleted, r.live_rows) for r in R.change_log(spark, store).collect()}
    assert log == {1: (1, 1, 1, 3), 2: (1, 1, 0, 4), 3: (0, 0, 0, 4), 4: (0, 0, 1, 3), 5: (0, 0, 0, 3)}
    audit = [tuple(r) for r in R.write_audit(spark, store).collect()]
    assert audit == [(5, 3, 0), (4, 3, 0), (3, 4, 0), (2, 4, 2), (1, 3, 2), (0, 3, 3)]
    with pytest.raises(ValueError):
        R.registry_at(spark, store, 6)
    assert registry_rows(R.registry_at_time(spark, store, t(2, 0))) == model(1)
    assert registry_rows(R.registry_at_time(spark, store, dt.datetime(2023, 1, 1))) == model(0)


def test_resumed_runs_equal_one_run(spark, tables, tmp_dir):
    airlines, feed = tables
    one, steps = os.path.join(tmp_dir, "one"), os.path.join(tmp_dir, "steps")
    R.commit_batches(spark, one, airlines, feed)
    for upto in (1, 1, 3, 5, 5):
        R.commit_batches(spark, steps, airlines, feed, upto)
    audit = lambda s: sorted(tuple(r) for r in R.read_audit(spark, s).drop("committed_at", "commit_token", "snapshot").collect())
    assert audit(one) == audit(steps)
    assert registry_rows(R.registry_at(spark, steps, 5)) == model(5)


def test_uncommitted_rows_are_invisible(spark, tables, tmp_dir):
    airlines, feed = tables
    store = os.path.join(tmp_dir, "reg")
    R.commit_batches(spark, store, airlines, feed, 2)
    # A run that stopped after writing states but before its audit rows.
    stray = R.build_states(R.state_at(spark, store, 2, include_deleted=True), R.messages(feed.where("batch_no > 2")), 2)
    R._write_versions(stray, store, "unfinished-run")
    assert R.committed_version(spark, store) == 2
    R.commit_batches(spark, store, airlines, feed)
    for v in range(6):
        assert registry_rows(R.registry_at(spark, store, v)) == model(v)


def test_restore_is_a_new_version(spark, tables, tmp_dir):
    airlines, feed = tables
    store = os.path.join(tmp_dir, "reg")
    R.commit_batches(spark, store, airlines, feed)
    assert R.restore(spark, store, 1) == 6
    assert registry_rows(R.registry_at(spark, store, 6)) == model(1)
    assert registry_rows(R.registry_at(spark, store, 4)) == model(4)


def test_batches_after_a_restore_are_merged(spark, tables, tmp_dir):
    airlines, feed = tables
    store = os.path.join(tmp_dir, "reg")
    R.commit_batches(spark, store, airlines, feed)
    R.restore(spark, store, 0)
    new = msg(50, 6, 1, "upsert", "One anew", t(6, 10))
    redelivered = [(m[0], 6, *m[2:]) for m in MESSAGES]
    later = spark.createDataFrame([*MESSAGES, *redelivered, new], FEED)
    assert R.commit_batches(spark, store, airlines, later) == 7
    assert registry_rows(R.registry_at(spark, store, 7)) == [(1, *new[4:11], new[11]), *model(0)[1:]]


def test_late_rows_of_a_landed_batch_arrive(spark, tables, tmp_dir):
    _, feed = tables
    target = os.path.join(tmp_dir, "landed")
    R.land_batches(spark, feed.where("change_id % 2 = 0"), target, 0, 5)
    R.land_batches(spark, feed, target, 0, 5)
    assert sorted(r.change_id for r in spark.read.parquet(target).collect()) == list(range(1, 11))


def test_daily_refresh_resumes_and_republishes(spark, tables, tmp_dir):
    airlines, feed = tables
    root = os.path.join(tmp_dir, "tables")
    airlines.write.parquet(os.path.join(root, "airlines.parquet"))
    feed.write.parquet(os.path.join(root, "airline_feed.parquet"))
    store, published = os.path.join(tmp_dir, "store"), os.path.join(tmp_dir, "published")
    for upto in (2, 2, 5, 5):
        out = R.registry_daily_refresh(spark, root, upto, store=store, published=published)
        assert registry_rows(out) == model(upto)
    assert R.committed_version(spark, store) == 5
    back = spark.read.parquet(os.path.join(published, "version=5"))
    assert sorted(tuple(r) for r in back.select(*R.REGISTRY).collect()) == model(5)
    landed = spark.read.parquet(os.path.join(store, "landed"))
    assert landed.count() == 10 and landed.select("change_id").distinct().count() == 10


def test_catching_up_reads_the_feed_few_times(spark, tables, tmp_dir, monkeypatch):
    airlines, feed = tables
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    given = {"airlines": airlines, "airline_feed": feed.mapInPandas(counted, feed.schema)}
    monkeypatch.setattr(R, "read_table", lambda spark, root, name: given[name])
    out = R.registry_daily_refresh(spark, "", 5, store=os.path.join(tmp_dir, "store"), days_a_commit=1)
    assert registry_rows(out) == model(5)
    assert read.value <= 3 * len(MESSAGES)  # repeated messages, sort ranges, values


def test_a_message_delivered_in_two_batches_lands_in_the_first(spark, tables, tmp_dir):
    _, feed = tables
    target = os.path.join(tmp_dir, "landed")
    again = feed.where("change_id IN (1, 5)").withColumn("batch_no", F.lit(4))
    R.land_batches(spark, feed.unionByName(again), target, 0, 5)
    landed = {(r.change_id, r.batch_no) for r in spark.read.parquet(target).collect()}
    assert landed == {(m[0], m[1]) for m in MESSAGES}


def test_changes_between_versions(spark, tables, tmp_dir):
    airlines, feed = tables
    store = os.path.join(tmp_dir, "reg")
    R.commit_batches(spark, store, airlines, feed)
    before, after = {r[0]: r for r in model(1)}, {r[0]: r for r in model(2)}
    expected = {}
    for aid in set(before) | set(after):
        if aid not in after:
            expected[aid] = "deleted"
        elif aid not in before:
            expected[aid] = "inserted"
        elif before[aid] != after[aid]:
            expected[aid] = "updated"
    got = {r.airline_id: r.change for r in R.changes_between(spark, store, 1, 2).collect()}
    assert got == expected and got


def data_files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_compaction_keeps_every_version(spark, tables, tmp_dir):
    airlines, feed = tables
    store = os.path.join(tmp_dir, "reg")
    for batch in (1, 2, 4):
        R.commit_batches(spark, store, airlines, feed, batch)
    log = registry_rows(R.read_audit(spark, store))
    spans = registry_rows(R.live_spans(R.read_states(spark, store)))
    before = data_files(R.states_path(spark, store))
    # What a compaction leaves that stops before its last step.
    spark.range(3).write.parquet(f"{store}/states-stopped")
    for _ in range(2):
        R.compact(spark, store)
        assert len(data_files(R.states_path(spark, store))) < len(before)
        assert registry_rows(R.live_spans(R.read_states(spark, store))) == spans
        assert registry_rows(R.read_audit(spark, store)) == log
    assert R.commit_batches(spark, store, airlines, feed) == 5
    for version in range(6):
        assert registry_rows(R.registry_at(spark, store, version)) == model(version)


def test_commits_read_the_current_state_only(spark, tables, tmp_dir):
    airlines, feed = tables
    store = os.path.join(tmp_dir, "reg")
    for batch in range(1, 6):
        R.commit_batches(spark, store, airlines, feed, batch)
        assert registry_rows(R.registry_at(spark, store, batch)) == model(batch)
    snapshots = [r.version for r in R.read_audit(spark, store).where("snapshot IS NOT NULL").collect()]
    assert 1 in snapshots and len(snapshots) < 5
    # States older than the newest snapshot are no longer read.
    newest = max(snapshots)
    kept = R.read_states(spark, store).where(F.col("valid_from") > newest)
    current = R.current_states(spark, store)
    assert current.where(F.col("valid_from") > newest).count() == kept.select("airline_id").distinct().count()
    assert R.write_audit(spark, store).count() == 6


def test_a_commit_reads_its_messages_few_times(spark, tables, tmp_dir):
    airlines, feed = tables
    store = os.path.join(tmp_dir, "reg")
    R.commit_batches(spark, store, airlines, feed, 1)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    assert R.commit_batches(spark, store, airlines, feed.mapInPandas(counted, feed.schema)) == 5
    assert read.value <= 3 * len(MESSAGES)  # commit times, touched airlines, values
    assert registry_rows(R.registry_at(spark, store, 5)) == model(5)
