"""The versioned airline registry, kept current from the airline change feed.

Rules.  Version 0 is the registry snapshot.  Feed rows sharing a ``change_id`` are
one message; ``op`` is read trimmed with case ignored.  At version v every airline
with messages in batches 1..v takes its *deciding* message, the one with the greatest
``(changed_at, change_id)`` among them: a delete removes the airline, an upsert sets
its values (NULLs included) and ``updated_at = changed_at``.  A late message therefore
never overrides a newer change, and replaying a batch changes nothing.

Storage.  The registry lives under one root folder:

* ``states*/`` - append-only state rows: the airline's columns, the deciding key
  ``(decided_at, change_id)``, ``deleted`` (a tombstone keeps the deciding key of a
  delete, so an older message delivered later cannot bring the airline back),
  ``valid_from`` (the version that produced the row) and the ``commit_token`` of the run
  that wrote it;
* ``audit/`` - the log: one row per committed version with its commit time, counts,
  the last feed batch merged so far (``feed_batch``), the stream input it came from
  (``source``, if any) and the token of the run that wrote its states.  Versions and
  batches are counted apart, because a restore adds a version without a batch.  The
  log is written last, so a run that
  stops early leaves only rows that no audit entry names, which readers ignore, and a
  rerun writes its own rows under a new token;
* ``current/`` - snapshots of every airline's last state, each named by the log entry of the
  version it belongs to.  A commit reads the newest one and the states since, never older versions.
  It writes a new one once the changes since outnumber the airlines, so all snapshots together
  take about as much room as the states;
* ``generations/`` - which folder holds the states, one row per compaction.  A compaction copies
  the committed rows into few files of a new folder and then names that folder here;
* ``landed/`` - the feed messages taken in, partitioned by ``batch_no``.

``valid_to`` is derived when reading (the next state of the same airline), so adding a
version never rewrites earlier ones and versions stay readable after a restore.

Scale.  Messages are reduced to one row per (airline, batch) by a partial
aggregation before any shuffle, so an airline holding a large share of the feed
costs at most one row per batch afterwards; windows then run per airline over at
most one row per version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.session import read_table, scratch_path
from tablekit.sinks.files import write

KEY = "airline_id"
VALUES = ["name", "alias", "iata", "icao", "callsign", "country", "active"]
REGISTRY = [KEY] + VALUES + ["updated_at"]
STATE = REGISTRY + ["decided_at", "change_id", "deleted"]
AUDIT_SCHEMA = (
    "version bigint, committed_at timestamp_ntz, operation string, inserted bigint, updated bigint, "
    "deleted bigint, live_rows bigint, written_rows bigint, feed_batch bigint, source string, commit_token string, "
    "snapshot string"
)
DEFAULT_AS_OF_TIME = dt.datetime(2024, 3, 15, 12, 0, 0)


# ---------------------------------------------------------------- messages


def messages(feed: DataFrame) -> DataFrame:
    """Feed rows with a normalized operation; unknown operations are ignored.

    Copies of a message (same change_id) are identical rows, and every use below takes
    a maximum over messages, which copies cannot change, so they are not removed here;
    that saves a shuffle of the whole feed."""
    op = F.lower(F.trim(F.col("op")))
    return feed.withColumn("_op", op).where(F.col("_op").isin("upsert", "delete"))


def latest_upserts(feed: DataFrame) -> DataFrame:
    """Per airline its latest upsert message (deletes ignored), as registry rows."""
    m = messages(feed).where(F.col("_op") == "upsert")
    best = m.groupBy(KEY).agg(
        F.max(F.struct("changed_at", "change_id", *VALUES)).alias("b")
    )
    return best.select(KEY, *[F.col(f"b.{c}").alias(c) for c in VALUES], F.col("b.changed_at").alias("updated_at"))


def latest_message(feed: DataFrame) -> DataFrame:
    """Per airline its latest message (greatest changed_at, then change_id), unchanged.
    Copies of a message are identical, so the maximum needs no dedup first."""
    others = [c for c in feed.columns if c not in ("changed_at", "change_id")]
    best = feed.groupBy(KEY).agg(F.max(F.struct("changed_at", "change_id", *[c for c in others if c != KEY])).alias("b"))
    return best.select(KEY, "b.*").select(*feed.columns)


def _packed(is_delete: Column) -> Column:
    """The deciding-order struct: (changed_at, change_id) first, then the payload."""
    return F.struct(
        F.col("changed_at"), F.col("change_id"), is_delete.alias("deleted"),
        *[F.col(c) for c in VALUES],
    )


# ---------------------------------------------------------------- version builder


def build_states(seed: DataFrame, msgs: DataFrame, seed_version: int) -> DataFrame:
    """New state rows for every version after ``seed_version``.

    ``seed`` holds the state at ``seed_version`` (STATE columns; ``change_id`` NULL
    for rows never touched by a message, which any message beats).  ``msgs`` are
    messages of later batches.  A state row is emitted for (airline, batch) when the
    batch's best message beats every earlier one, i.e. when the deciding message
    changes.  Output: STATE columns plus ``valid_from`` and ``change``.
    """
    return _seed_and_new_states(seed, msgs, seed_version).where(F.col("valid_from") > seed_version)


def _seed_and_new_states(seed: DataFrame, msgs: DataFrame, seed_version: int) -> DataFrame:
    """The rows of ``build_states`` together with those of ``seed``."""
    per_batch = msgs.groupBy(KEY, F.col("batch_no").cast("bigint").alias("version")).agg(
        F.max(_packed(F.col("_op") == "delete")).alias("m")
    )
    seeded = seed.select(
        KEY,
        F.lit(seed_version).cast("bigint").alias("version"),
        F.struct(
            F.col("decided_at").alias("changed_at"),
            F.col("change_id"), F.col("deleted"), *[F.col(c) for c in VALUES],
        ).alias("m"),
        "updated_at",
    )
    both = per_batch.withColumn("updated_at", F.col("m.changed_at")).unionByName(seeded)
    w = Window.partitionBy(KEY).orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    ranked = both.withColumn("_prev", F.max(F.struct("m.changed_at", "m.change_id")).over(w))
    newer = F.struct("m.changed_at", "m.change_id") > F.col("_prev")
    winners = ranked.where((F.col("version") == seed_version) | F.col("_prev").isNull() | newer)
    deleted = F.col("m.deleted")
    return with_change(winners.select(
        KEY,
        *[F.when(~deleted, F.col(f"m.{c}")).alias(c) for c in VALUES],
        "updated_at",
        F.col("m.changed_at").alias("decided_at"),
        F.col("m.change_id").alias("change_id"),
        deleted.alias("deleted"),
        F.col("version").alias("valid_from"),
    ))


def base_states(airlines: DataFrame) -> DataFrame:
    """Version 0: the snapshot rows, live, with no deciding message."""
    return airlines.select(
        *REGISTRY, F.lit(None).cast("timestamp_ntz").alias("decided_at"), F.lit(None).cast("bigint").alias("change_id"), F.lit(False).alias("deleted"),
    )


def with_valid_to(states: DataFrame) -> DataFrame:
    """Add ``valid_to``: the version of the airline's next state (NULL when current)."""
    w = Window.partitionBy(KEY).orderBy("valid_from")
    return states.withColumn("valid_to", F.lead("valid_from").over(w))


def with_change(states: DataFrame) -> DataFrame:
    """Add ``change``: whether a state row inserted, updated or deleted the airline relative to
    its previous state (NULL equals NULL when comparing values), or NULL if it did neither."""
    w = Window.partitionBy(KEY).orderBy("valid_from")
    values = F.struct(*VALUES, "updated_at")
    was_live = F.coalesce(~F.lag("deleted").over(w), F.lit(False))
    return states.withColumn("change", _change(was_live, ~F.col("deleted"), values.eqNullSafe(F.lag(values).over(w))))


def _change(was_live: Column, is_live: Column, same: Column) -> Column:
    return (F.when(is_live & ~was_live, F.lit("inserted")).when(is_live & ~same, F.lit("updated"))
            .when(~is_live & was_live, F.lit("deleted")))


def version_counts(written: DataFrame, commits: DataFrame, base_live: int = 0) -> DataFrame:
    """Audit rows for the versions in ``commits`` (version, committed_at) from the changes noted
    in the state rows written for them.  ``live_rows`` continues from ``base_live`` with a running
    sum over the new versions (one row per version, so the global window is bounded by the
    version count)."""
    t = written.groupBy(F.col("valid_from").alias("version")).agg(
        *[F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "updated", "deleted")])
    out = commits.join(t, "version", "left").fillna(0, subset=["inserted", "updated", "deleted"])
    run = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("live_rows", F.lit(base_live) + F.sum(F.col("inserted") - F.col("deleted")).over(run))
    return out.select(
        F.col("version").cast("bigint"),
        "committed_at",
        F.when(F.col("version") == 0, F.lit("CONVERT")).otherwise(F.lit("MERGE")).alias("operation"),
        F.col("inserted").cast("bigint"),
        F.col("updated").cast("bigint"),
        F.col("deleted").cast("bigint"),
        F.col("live_rows").cast("bigint"),
        F.when(F.col("version") == 0, F.col("live_rows"))
        .otherwise(F.col("inserted") + F.col("updated")).cast("bigint").alias("written_rows"),
    )


# ---------------------------------------------------------------- stored registry


def states_path(spark: SparkSession, root: str) -> str:
    """Folder of the registry's state rows: that of the last compaction, if there was one."""
    if not _exists(spark, f"{root}/generations"):
        return f"{root}/states"
    last = spark.read.parquet(f"{root}/generations").orderBy(F.col("number").desc()).first()
    return f"{root}/{last.folder}"


def audit_path(root: str) -> str:
    """Folder of the registry's audit log."""
    return f"{root}/audit"


def read_states(spark: SparkSession, root: str) -> DataFrame:
    """Committed state rows: those whose (valid_from, commit_token) the audit names."""
    states = spark.read.parquet(states_path(spark, root))
    log = read_audit(spark, root).select(
        F.col("version").alias("_v"), F.col("commit_token").alias("_t"))
    cond = (states["valid_from"] == log["_v"]) & (states["commit_token"] == log["_t"])
    return states.join(log, cond, "left_semi").select(*STATE, "valid_from")


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """The registry's audit log, one row per committed version."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path(root))


def history(spark: SparkSession, root: str) -> DataFrame:
    """The stored registry as a type-2 history (state rows with valid_from/valid_to)."""
    return with_valid_to(read_states(spark, root))


def committed_version(spark: SparkSession, root: str) -> int | None:
    """The last committed version (the audit row is written last), or None."""
    try:
        return read_audit(spark, root).agg(F.max("version")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def progress(spark: SparkSession, root: str) -> tuple[int | None, int]:
    """The last committed version (None for an empty store) and the last feed batch merged."""
    last = committed_version(spark, root)
    if last is None:
        return None, 0
    return last, read_audit(spark, root).agg(F.max("feed_batch")).first()[0] or 0


def state_at(spark: SparkSession, root: str, version: int, include_deleted: bool = False,
             only: DataFrame | None = None) -> DataFrame:
    """Each airline's state at a version (its latest state row at or before it).
    ``only`` (a frame of airline ids) restricts the airlines before the aggregation,
    so a commit shuffles only the state of the airlines its batches touch."""
    s = read_states(spark, root).where(F.col("valid_from") <= version)
    if only is not None:
        s = s.join(only.select(KEY).distinct(), KEY, "left_semi")
    best = s.groupBy(KEY).agg(F.max(F.struct("valid_from", *[c for c in STATE if c != KEY])).alias("b"))
    out = best.select(KEY, *[F.col(f"b.{c}").alias(c) for c in STATE if c != KEY])
    if not include_deleted:
        out = out.where(~F.col("deleted"))
    return out.select(*STATE)


def current_states(spark: SparkSession, root: str, only: DataFrame | None = None) -> DataFrame:
    """Each airline's last state, deleted airlines included, with the version that produced it.
    Read from the newest snapshot and the states committed since."""
    s = _since_snapshot(spark, root)
    if only is not None:
        s = s.join(only.select(KEY).distinct(), KEY, "left_semi")
    return _latest(s)


def _since_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest snapshot and of the states committed since."""
    newest = read_audit(spark, root).where(F.col("snapshot").isNotNull()).orderBy(F.col("version").desc()).first()
    s = read_states(spark, root)
    if newest is None:
        return s
    return s.where(F.col("valid_from") > newest.version).unionByName(spark.read.parquet(f"{root}/current/{newest.snapshot}"))


def _latest(states: DataFrame) -> DataFrame:
    """Each airline's last row of ``states``."""
    others = [c for c in STATE if c != KEY]
    best = states.groupBy(KEY).agg(F.max(F.struct("valid_from", *others)).alias("b"))
    return best.select(KEY, *[F.col(f"b.{c}").alias(c) for c in others], F.col("b.valid_from").alias("valid_from"))


def _snapshot_due(spark: SparkSession, root: str, new_rows: int) -> bool:
    """Whether the changes since the newest snapshot outnumber the airlines in it."""
    log = read_audit(spark, root)
    newest = log.where(F.col("snapshot").isNotNull()).orderBy(F.col("version").desc()).first()
    if newest is None:
        return True
    since = log.where(F.col("version") > newest.version).agg(F.sum(F.expr("inserted + updated + deleted"))).first()[0] or 0
    return since + new_rows > newest.live_rows


def registry_at(spark: SparkSession, root: str, version: int, last: int | None = None) -> DataFrame:
    """The live registry at a version; an unknown version raises ``ValueError``.
    ``last`` is the last committed version when the caller already knows it."""
    if last is None:
        last = committed_version(spark, root)
    if last is None or version < 0 or version > last:
        raise ValueError(f"unknown registry version {version} (last is {last})")
    if version == last:
        return current_states(spark, root).where(~F.col("deleted")).select(*REGISTRY)
    return state_at(spark, root, version).select(*REGISTRY)


def registry_at_time(spark: SparkSession, root: str, when: dt.datetime) -> DataFrame:
    """The registry at the last version committed at or before ``when`` (version 0 when
    the time is before the first merge)."""
    v = read_audit(spark, root).where((F.col("version") == 0) | (F.col("committed_at") <= F.lit(when)))
    version = v.agg(F.max("version")).first()[0]
    return registry_at(spark, root, 0 if version is None else version)


def _write_versions(states: DataFrame, root: str, token: str) -> DataFrame:
    """Append state rows under a run's commit token (visible once the audit names it) and
    return them as stored.  They come grouped by airline and are written that way, so a later
    search for each airline's last row combines most of them before its shuffle."""
    spark = states.sparkSession
    folder = states_path(spark, root)
    rows = states.select(*STATE, "valid_from", "change", F.lit(token).alias("commit_token"))
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder).where(F.col("commit_token") == token).drop("commit_token")


def _new_token() -> str:
    import uuid

    return uuid.uuid4().hex


def _recount(states: DataFrame, versions: DataFrame, first: int = 0, base_live: int = 0) -> DataFrame:
    """Live rows per version from ``first`` on, recounted from stored states.  These must include the
    state before ``first`` of each airline that changes; ``base_live`` counts all that were live then."""
    w = Window.partitionBy(KEY).orderBy("valid_from")
    live = (~F.col("deleted")).cast("int")
    deltas = states.select(F.col("valid_from").alias("version"), (live - F.lag(live, 1, 0).over(w)).alias("d")) \
        .where(F.col("version") >= first).groupBy("version").agg(F.sum("d").alias("d"))
    allv = versions.select("version").unionByName(deltas.select("version")).distinct()
    run = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    counted = allv.join(deltas, "version", "left").withColumn("live", base_live + F.sum(F.coalesce("d", F.lit(0))).over(run))
    return versions.select("version").join(counted.select("version", F.col("live").cast("bigint")), "version")


def _checked(audit_rows: DataFrame, recount: DataFrame) -> DataFrame:
    """Audit rows, failing the job where the recorded live rows differ from the recount.
    The check is a filter condition, so column pruning cannot drop it."""
    joined = audit_rows.join(recount, "version", "left")
    message = F.concat(F.lit("registry version "), F.col("version").cast("string"),
                       F.lit(" recorded "), F.col("live_rows").cast("string"),
                       F.lit(" rows but holds "), F.coalesce(F.col("live").cast("string"), F.lit("none")))
    guard = F.when(~F.col("live_rows").eqNullSafe(F.col("live")), F.raise_error(message)).otherwise(F.lit(True))
    return joined.where(guard).select(*audit_rows.columns)


def _live_at(spark: SparkSession, root: str, version: int) -> int:
    row = read_audit(spark, root).where(F.col("version") == version).select("live_rows").first()
    return 0 if row is None else row[0]


def commit_batches(spark: SparkSession, root: str, airlines: DataFrame, feed: DataFrame, upto: int | None = None) -> int:
    """Merge every pending feed batch up to ``upto`` into the registry, one version per
    batch, and return the last committed version.  The first run also commits the
    snapshot as version 0.

    Resumable: the audit rows of a run are written last and name the run's token, so
    a stopped run leaves nothing visible and a rerun starts from the last committed
    version.  Versions already committed are never recomputed.  Before the audit is
    written, the live rows recorded for each new version are checked against a
    recount of the stored states, and any difference fails the run.  A run reads its batches and the current registry, not its history.
    """
    last, merged = progress(spark, root)
    pending = feed.where(F.col("batch_no") > merged)
    if upto is not None:
        pending = pending.where(F.col("batch_no") <= upto)
    ahead = (last or 0) - merged
    return _commit(spark, root, airlines, pending.withColumn("batch_no", F.col("batch_no") + ahead), last,
                   F.col("version") - ahead, None)


def commit_messages(spark: SparkSession, root: str, airlines: DataFrame, feed: DataFrame, source: str) -> int:
    """Merge feed rows, whatever their batch, as one new version and return the last
    version.  ``source`` names this input for good: one that is committed already is
    skipped, so a repeated delivery adds no version."""
    last, merged = progress(spark, root)
    if last is not None and not read_audit(spark, root).where(F.col("source") == source).isEmpty():
        return last
    return _commit(spark, root, airlines, feed.withColumn("batch_no", F.lit((last or 0) + 1)), last,
                   F.lit(merged), source)


def _commit(spark: SparkSession, root: str, airlines: DataFrame, pending: DataFrame, last: int | None,
            feed_batch: Column, source: str | None) -> int:
    """Merge ``pending``, whose ``batch_no`` is the version that each row goes to."""
    commits = pending.groupBy(F.col("batch_no").cast("bigint").alias("version")).agg(
        F.max("delivered_at").alias("committed_at"))
    token = _new_token()
    if last is None:
        new_states = _seed_and_new_states(base_states(airlines), messages(pending), 0)
        commits = spark.createDataFrame([(0, None)], "version bigint, committed_at timestamp_ntz").unionByName(commits)
        earlier, first, base_live = None, 0, 0
    else:
        msgs = messages(pending)
        new_states = build_states(current_states(spark, root, only=msgs), msgs, last)
        earlier = _since_snapshot(spark, root).where(F.col(KEY).isNotNull())  # messages without a key match no state
        first, base_live = last + 1, _live_at(spark, root, last)
    written = _write_versions(new_states, root, token)
    audit = version_counts(written, commits, base_live).withColumns({
        "feed_batch": feed_batch.cast("bigint"), "source": F.lit(source).cast("string"), "commit_token": F.lit(token)})
    return _log(spark, root, audit, written, earlier, first, base_live)


def _log(spark: SparkSession, root: str, audit: DataFrame, written: DataFrame, earlier: DataFrame | None, first: int, base_live: int) -> int:
    """Check the new versions and make them visible, with a snapshot if one is due.  ``earlier`` holds
    the states before ``first`` that the recount goes on from.  Returns the last version."""
    audit = spark.createDataFrame(audit.collect(), audit.schema)  # one row per version
    written = written.drop("change")
    columns = [KEY, "valid_from", "deleted"]
    stored = written.select(columns) if earlier is None else earlier.select(columns).unionByName(written.select(columns))
    rows = _checked(audit, _recount(stored, audit.select("version"), first, base_live)).collect()
    if not rows:
        return committed_version(spark, root)
    last = max(r.version for r in rows)
    snapshot = None
    if first == 0 or _snapshot_due(spark, root, sum(r.inserted + r.updated + r.deleted for r in rows)):
        snapshot = rows[0].commit_token
        known = written if first == 0 else _since_snapshot(spark, root).unionByName(written)
        _latest(known).write.parquet(f"{root}/current/{snapshot}")
    entries = spark.createDataFrame(rows, audit.schema).withColumn("snapshot", F.when(F.col("version") == last, F.lit(snapshot).cast("string")))
    entries.coalesce(1).write.mode("append").parquet(audit_path(root))
    return last


def build_registry(spark: SparkSession, root_dir: str, store: str | None = None, upto: int | None = None) -> str:
    """Build the registry store from the snapshot and the whole feed; return its root."""
    store = store or scratch_path(spark, "registry")
    airlines = read_table(spark, root_dir, "airlines")
    feed = read_table(spark, root_dir, "airline_feed")
    commit_batches(spark, store, airlines, feed, upto)
    return store


def restore(spark: SparkSession, root: str, version: int) -> int:
    """Make the state at ``version`` current as a new version; return the new number.
    Only airlines whose state differs get a state row; earlier versions are untouched.
    Such a row keeps the airline's newest deciding key: messages merged before the restore
    don't undo it when they are delivered again, and newer ones apply as usual."""
    last, merged = progress(spark, root)
    if last is None or version < 0 or version > last:
        raise ValueError(f"unknown registry version {version}")
    new_version = last + 1
    old = state_at(spark, root, version, include_deleted=True)
    now = current_states(spark, root)
    o, n = old.alias("o"), now.alias("n")
    j = o.join(n, F.col(f"o.{KEY}") == F.col(f"n.{KEY}"), "full_outer")
    same = None
    for c in VALUES + ["updated_at", "deleted"]:
        part = F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
        same = part if same is None else same & part
    in_old = F.col(f"o.{KEY}").isNotNull()
    changed = j.where(~same | F.col(f"o.{KEY}").isNull() | F.col(f"n.{KEY}").isNull())
    rows = changed.select(
        F.coalesce(F.col(f"o.{KEY}"), F.col(f"n.{KEY}")).alias(KEY),
        *[F.when(in_old, F.col(f"o.{c}")).alias(c) for c in VALUES + ["updated_at"]],
        F.col("n.decided_at").alias("decided_at"),
        F.col("n.change_id").alias("change_id"),
        F.when(in_old, F.col("o.deleted")).otherwise(F.lit(True)).alias("deleted"),
        F.lit(new_version).cast("bigint").alias("valid_from"),
        _change(F.coalesce(~F.col("n.deleted"), F.lit(False)), in_old & F.coalesce(~F.col("o.deleted"), F.lit(False)), F.lit(False)).alias("change"),
    )
    token = _new_token()
    written = _write_versions(rows, root, token)
    commit = spark.createDataFrame([(new_version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                                   "version bigint, committed_at timestamp_ntz")
    live = _live_at(spark, root, last)
    audit = version_counts(written, commit, live).withColumns(
        {"operation": F.lit("RESTORE"), "feed_batch": F.lit(merged).cast("bigint"),
         "source": F.lit(None).cast("string"), "commit_token": F.lit(token)})
    return _log(spark, root, audit, written, now, new_version, live)


def compact(spark: SparkSession, root: str) -> None:
    """Merge the state files of all commits into few files.  No version changes.

    The rows are copied to a new folder, which takes over when the last step names it; a run that
    stops before leaves the registry as it was.  The old files stay, for readers that still use
    them; nothing reads them afterwards."""
    number = spark.read.parquet(f"{root}/generations").count() + 1 if _exists(spark, f"{root}/generations") else 1
    folder = f"states-{_new_token()}"
    log = F.broadcast(read_audit(spark, root).select(F.col("version").alias("valid_from"), "commit_token"))  # one row per version
    states = spark.read.parquet(states_path(spark, root))
    states.join(log, ["valid_from", "commit_token"], "left_semi").select(states.columns).hint("rebalance", KEY).write.parquet(f"{root}/{folder}")
    spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1).write.mode("append").parquet(f"{root}/generations")


def live_spans(states: DataFrame) -> DataFrame:
    """One row per airline and unbroken run of versions in which it is live with the same values,
    with the run's first version (valid_from) and the version after its last (valid_to, NULL if it
    goes on)."""
    w = Window.partitionBy(KEY).orderBy("valid_from")
    same = F.coalesce(~F.lag("deleted").over(w), F.lit(False)) & ~F.col("deleted")
    for c in VALUES + ["updated_at"]:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    changes = states.withColumn("_same", same).where(~F.col("_same"))
    return with_valid_to(changes).where(~F.col("deleted")).select(*REGISTRY, "valid_from", "valid_to")


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """Versions 1.. newest first: commit time, operation and rows inserted, updated and
    deleted, and the live rows after the version."""
    return (
        read_audit(spark, root).where(F.col("version") >= 1)
        .select("version", "committed_at", "operation", "inserted", "updated", "deleted", "live_rows")
        .orderBy(F.col("version").desc())
    )


def write_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every version newest first: live rows recounted from storage and rows written;
    the job fails if any recorded count differs from the recount."""
    audit = read_audit(spark, root)
    recount = _recount(read_states(spark, root), audit.select("version"))
    checked = _checked(audit.drop("commit_token"), recount)
    return checked.select("version", "live_rows", "written_rows").orderBy(F.col("version").desc())


def publish(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Publish the current registry partitioned by ``active`` into
    ``<target>/version=<v>``, a new folder per version, and return it as read back.
    Publishing a version that is already published reuses that folder (writes are
    atomic per job, so an existing folder is complete); nothing is deleted."""
    last = committed_version(spark, root)
    folder = f"{target}/version={last}"
    current = registry_at(spark, root, last, last)
    if not _exists(spark, folder):
        current.write.mode("error").partitionBy("active").parquet(folder)
    return spark.read.schema(current.schema).parquet(folder).select(*REGISTRY)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# ---------------------------------------------------------------- jobs


def airline_registry_merge(spark: SparkSession, root_dir: str) -> DataFrame:
    """Apply all feed batches in order; the registry after the last version."""
    store = scratch_path(spark, "registry")
    last = commit_batches(spark, store, read_table(spark, root_dir, "airlines"),
                          read_table(spark, root_dir, "airline_feed"))
    return registry_at(spark, store, last, last)


def airline_registry_change_log(spark: SparkSession, root_dir: str) -> DataFrame:
    """Every registry version with its counts, newest first."""
    return change_log(spark, build_registry(spark, root_dir))


def airline_registry_as_of_version(spark: SparkSession, root_dir: str, version: int = 91) -> DataFrame:
    """The registry as it stood at a version."""
    return registry_at(spark, build_registry(spark, root_dir), version)


def airline_registry_as_of_time(spark: SparkSession, root_dir: str,
                                when: dt.datetime = DEFAULT_AS_OF_TIME) -> DataFrame:
    """The registry at the last version committed at or before a time."""
    return registry_at_time(spark, build_registry(spark, root_dir), when)


def airline_registry_restore(spark: SparkSession, root_dir: str, version: int = 30) -> DataFrame:
    """The registry restored to an earlier version as a new version."""
    store = build_registry(spark, root_dir)
    new_version = restore(spark, store, version)
    return registry_at(spark, store, new_version)


def airline_registry_write_audit(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recorded and recounted rows of every registry version, newest first."""
    return write_audit(spark, build_registry(spark, root_dir))


def changes_between(spark: SparkSession, root: str, before: int, after: int) -> DataFrame:
    """Airlines whose registry row differs between two versions: ``change`` is
    'inserted', 'deleted' or 'updated' (any column different, NULL equal to NULL), with
    the name and last update on each side."""
    last = committed_version(spark, root)
    a = registry_at(spark, root, before, last).alias("a")
    b = registry_at(spark, root, after, last).alias("b")
    j = a.join(b, F.col(f"a.{KEY}") == F.col(f"b.{KEY}"), "full_outer")
    same = None
    for c in VALUES + ["updated_at"]:
        part = F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        same = part if same is None else same & part
    in_a, in_b = F.col(f"a.{KEY}").isNotNull(), F.col(f"b.{KEY}").isNotNull()
    change = (F.when(in_a & ~in_b, F.lit("deleted")).when(~in_a & in_b, F.lit("inserted"))
              .when(~same, F.lit("updated")))
    return j.select(
        F.coalesce(F.col(f"a.{KEY}"), F.col(f"b.{KEY}")).alias(KEY),
        change.alias("change"),
        F.col("a.name").alias("name_before"), F.col("b.name").alias("name_after"),
        F.col("a.updated_at").alias("updated_before"), F.col("b.updated_at").alias("updated_after"),
    ).where(F.col("change").isNotNull())


def registry_changes_between_versions(spark: SparkSession, root_dir: str, before: int = 90,
                                      after: int = 91) -> DataFrame:
    """What one day's merge changed: the registry rows that differ between two versions."""
    return changes_between(spark, build_registry(spark, root_dir), before, after)


def registry_daily_refresh(spark: SparkSession, root_dir: str, upto: int = 182, store: str | None = None,
                           published: str | None = None, days_a_commit: int = 30) -> DataFrame:
    """The daily entry point: land pending feed batches (each once), merge each as a
    new version, validate recorded against recounted rows, and publish the current
    registry partitioned by ``active`` under ``<published>/version=<v>``.

    Called every day, it merges that day's batch.  A run that has many days to catch up with
    lands them together, so it does not read the feed for each commit, and commits
    ``days_a_commit`` of them at a time; one that is stopped resumes after its last
    commit.  Rerunning a finished day changes nothing."""
    store = store or scratch_path(spark, "registry")
    published = published or f"{store}/published"
    airlines, feed = (read_table(spark, root_dir, name) for name in ("airlines", "airline_feed"))
    last, merged = progress(spark, store)
    if last is None or merged < upto:
        land_batches(spark, feed, f"{store}/landed", merged, upto)
        landed = spark.read.schema(feed.schema).parquet(f"{store}/landed")
    while last is None or merged < upto:
        until = min(merged + days_a_commit, upto)
        last = commit_batches(spark, store, airlines, landed, until)
        merged = until
    publish(spark, store, published)
    return registry_at(spark, store, last, last)


def registry_compaction(spark: SparkSession, root_dir: str, batches_a_commit: int = 30) -> DataFrame:
    """Commit all feed batches, some at a time as a job that catches up would, then merge the many
    state files.  Returns, from the merged files, when each airline was live with which values."""
    store = scratch_path(spark, "registry")
    airlines, feed = (read_table(spark, root_dir, name) for name in ("airlines", "airline_feed"))
    last = feed.agg(F.max("batch_no")).first()[0] or 0
    for upto in [*range(batches_a_commit, last, batches_a_commit), last]:
        commit_batches(spark, store, airlines, feed, upto)
    compact(spark, store)
    return live_spans(read_states(spark, store))


def registry_active_by_country(spark: SparkSession, root_dir: str) -> DataFrame:
    """Live and active airlines of every country at every version of the registry.

    Each span of versions in which an airline is unchanged counts up at its first version and down
    after its last, so the work follows the changes; sums over the versions give the counts."""
    store = build_registry(spark, root_dir)
    spans = live_spans(read_states(spark, store)).select(
        F.upper(F.trim("country")).alias("country"), (F.upper(F.trim("active")).eqNullSafe("Y")).cast("long").alias("active"),
        F.explode(F.array(F.struct(F.col("valid_from").alias("version"), F.lit(1).alias("d")),
                          F.struct(F.col("valid_to").alias("version"), F.lit(-1).alias("d")))).alias("e"))
    changes = spans.where("e.version IS NOT NULL").groupBy("country", "e.version").agg(
        F.sum("e.d").alias("airlines"), F.sum(F.col("e.d") * F.col("active")).alias("active"))
    last = committed_version(spark, store)
    every = changes.select("country").distinct().select("country", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))).alias("version"))
    nothing = F.lit(0).cast("long")
    both = changes.unionByName(every.withColumns({"airlines": nothing, "active": nothing})).groupBy("country", "version").agg(
        F.sum("airlines").alias("airlines"), F.sum("active").alias("active"))
    run = Window.partitionBy("country").orderBy("version")  # one row per version
    return both.select("version", "country", F.sum("airlines").over(run).alias("airlines"), F.sum("active").over(run).alias("active"))


def land_batches(spark: SparkSession, feed: DataFrame, target: str, after: int, upto: int) -> None:
    """Land the messages of batches ``after+1..upto`` once each (copies dropped; a message that came
    in several of them lands in the first).
    Messages already in ``target`` are skipped one by one, so rows that reach a batch late
    still land; nothing is ever rewritten or deleted.

    Sorting by batch and message brings copies together and each batch into few files, so whole
    messages are shuffled once."""
    inside = (F.col("batch_no") > after) & (F.col("batch_no") <= upto)
    batch = feed.where(inside)
    if _exists(spark, target):
        landed = spark.read.schema(feed.schema).parquet(target).where(inside)
        batch = batch.join(landed.select("change_id"), "change_id", "left_anti").select(feed.columns)
    again = batch.groupBy(F.col("change_id").alias("_id")).agg(F.min("batch_no").alias("_first"), F.max("batch_no").alias("_last")) \
        .where(F.col("_first") < F.col("_last"))
    if not again.isEmpty():
        batch = batch.join(again, F.col("change_id").eqNullSafe(F.col("_id")) & (F.col("batch_no") > F.col("_first")), "left_anti")
    copies = Window.partitionBy("batch_no", "change_id").orderBy("delivered_at")
    once = batch.repartitionByRange("batch_no", "change_id").withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1)
    write(once.drop("_copy"), target, mode="append", partition_by=["batch_no"])


# ---------------------------------------------------------------- equivalent SQL (DuckDB)
# The registry rules restated per version over the raw tables (views by name).

_MESSAGES = """
m AS (SELECT *, lower(trim(op)) AS o FROM (SELECT DISTINCT * FROM airline_feed)
      WHERE lower(trim(op)) IN ('upsert', 'delete'))"""

_STATE_AT = """
WITH """ + _MESSAGES + """,
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airline_id ORDER BY changed_at DESC, change_id DESC) AS rn
                          FROM m WHERE batch_no <= {version}) WHERE rn = 1)
SELECT * FROM airlines WHERE airline_id NOT IN (SELECT airline_id FROM latest)
UNION ALL
SELECT airline_id, name, alias, iata, icao, callsign, country, active, changed_at FROM latest WHERE o = 'upsert'
"""

REGISTRY_AFTER_ALL_BATCHES_SQL = _STATE_AT.format(version=182)
REGISTRY_AT_VERSION_91_SQL = _STATE_AT.format(version=91)
REGISTRY_AT_VERSION_30_SQL = _STATE_AT.format(version=30)
REGISTRY_AT_MARCH_15_NOON_SQL = _STATE_AT.format(version="""(
  SELECT coalesce(max(batch_no), 0) FROM (SELECT batch_no, max(delivered_at) AS t FROM airline_feed GROUP BY batch_no)
  WHERE t <= TIMESTAMP '2024-03-15 12:00:00')""")

_VERSION_STATES = """
WITH """ + _MESSAGES + """,
vs AS (SELECT DISTINCT batch_no AS version FROM airline_feed UNION SELECT 0),
d AS (SELECT * FROM (SELECT vs.version, m.*, row_number() OVER (
        PARTITION BY vs.version, m.airline_id ORDER BY m.changed_at DESC, m.change_id DESC) AS rn
      FROM vs JOIN m ON m.batch_no <= vs.version) WHERE rn = 1),
s AS (SELECT vs.version, a.* FROM vs, airlines a
      WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.version = vs.version AND d.airline_id = a.airline_id)
      UNION ALL
      SELECT version, airline_id, name, alias, iata, icao, callsign, country, active, changed_at FROM d WHERE o = 'upsert'),
t AS (SELECT vs.version,
        count(*) FILTER (WHERE c.airline_id IS NOT NULL AND p.airline_id IS NULL) AS inserted,
        count(*) FILTER (WHERE c.airline_id IS NOT NULL AND p.airline_id IS NOT NULL AND (
          c.name IS DISTINCT FROM p.name OR c.alias IS DISTINCT FROM p.alias OR c.iata IS DISTINCT FROM p.iata
          OR c.icao IS DISTINCT FROM p.icao OR c.callsign IS DISTINCT FROM p.callsign
          OR c.country IS DISTINCT FROM p.country OR c.active IS DISTINCT FROM p.active
          OR c.updated_at IS DISTINCT FROM p.updated_at)) AS updated,
        count(*) FILTER (WHERE c.airline_id IS NULL AND p.airline_id IS NOT NULL) AS deleted
      FROM vs LEFT JOIN (s c FULL JOIN s p ON c.airline_id = p.airline_id AND c.version = p.version + 1)
        ON vs.version = coalesce(c.version, p.version + 1)
      GROUP BY vs.version),
live AS (SELECT version, count(*) AS live_rows FROM s GROUP BY version),
commits AS (SELECT batch_no AS version, max(delivered_at) AS committed_at FROM airline_feed GROUP BY batch_no)
"""

CHANGE_LOG_SQL = _VERSION_STATES + """
SELECT CAST(t.version AS BIGINT) AS version, c.committed_at, 'MERGE' AS operation,
       t.inserted, t.updated, t.deleted, l.live_rows
FROM t JOIN commits c USING (version) JOIN live l USING (version)
WHERE t.version >= 1
ORDER BY version DESC
"""

WRITE_AUDIT_SQL = _VERSION_STATES + """
SELECT CAST(l.version AS BIGINT) AS version, l.live_rows,
       CASE WHEN l.version = 0 THEN l.live_rows ELSE t.inserted + t.updated END AS written_rows
FROM live l LEFT JOIN t USING (version)
ORDER BY version DESC
"""

_SPANS = _VERSION_STATES + """,
i AS (SELECT *, version - row_number() OVER (
        PARTITION BY airline_id, name, alias, iata, icao, callsign, country, active, updated_at ORDER BY version) AS island FROM s),
spans AS (SELECT airline_id, name, alias, iata, icao, callsign, country, active, updated_at,
                 CAST(min(version) AS BIGINT) AS valid_from, CAST(nullif(max(version), 182) + 1 AS BIGINT) AS valid_to
          FROM i GROUP BY airline_id, name, alias, iata, icao, callsign, country, active, updated_at, island)
"""
LIVE_SPANS_SQL = _SPANS + "SELECT * FROM spans"

ACTIVE_BY_COUNTRY_SQL = _VERSION_STATES + """,
c AS (SELECT version, upper(trim(country)) AS country, count(*) AS airlines,
             count(*) FILTER (WHERE upper(trim(active)) = 'Y') AS active FROM s GROUP BY ALL)
SELECT CAST(vs.version AS BIGINT) AS version, k.country, coalesce(c.airlines, 0) AS airlines, coalesce(c.active, 0) AS active
FROM vs CROSS JOIN (SELECT DISTINCT country FROM c) k
LEFT JOIN c ON c.version = vs.version AND c.country IS NOT DISTINCT FROM k.country
"""

CHANGES_BETWEEN_90_AND_91_SQL = """
SELECT coalesce(a.airline_id, b.airline_id) AS airline_id,
       CASE WHEN b.airline_id IS NULL THEN 'deleted' WHEN a.airline_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       a.name AS name_before, b.name AS name_after, a.updated_at AS updated_before, b.updated_at AS updated_after
FROM (""" + _STATE_AT.format(version=90) + """) a
FULL JOIN (""" + _STATE_AT.format(version=91) + """) b ON a.airline_id = b.airline_id
WHERE a.airline_id IS NULL OR b.airline_id IS NULL
   OR a.name IS DISTINCT FROM b.name OR a.alias IS DISTINCT FROM b.alias OR a.iata IS DISTINCT FROM b.iata
   OR a.icao IS DISTINCT FROM b.icao OR a.callsign IS DISTINCT FROM b.callsign OR a.country IS DISTINCT FROM b.country
   OR a.active IS DISTINCT FROM b.active OR a.updated_at IS DISTINCT FROM b.updated_at
"""
