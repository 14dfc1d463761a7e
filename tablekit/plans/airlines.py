"""Jobs over the airline registry snapshot (``airlines``) and its change feed
(``airline_feed``): filters, projections, sorts, sets, joins, file layouts, catalog
tables and row changes.  Each job reads the tables from ``root`` and writes, where it
writes at all, under a fresh scratch folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import functions as F

from tablekit.catalog import tables
from tablekit.functions.cleaning import normalized_flag
from tablekit.functions.lineage import split_part
from tablekit.functions.text import register_swap_case
from tablekit.history import scd
from tablekit.operators import aggregate, relational as rel
from tablekit.operators.joins import join, with_lookup_literal
from tablekit.operators.relational import rename_columns
from tablekit.plans.api_status import latest_fleet
from tablekit.plans.registry import latest_message, latest_upserts
from tablekit.session import read_table, scratch_database, scratch_path, unique_name
from tablekit.sinks.files import file_inventory, fingerprint, partition_inventory, write, write_csv
from tablekit.sources.files import read_csv, sql_on_files, view_over_files

REGISTRY_COLUMNS = ["airline_id", "name", "alias", "iata", "icao", "callsign", "country", "active", "updated_at"]


def _is_upsert():
    return F.lower(F.trim(F.col("op"))) == "upsert"


def _airlines(spark, root):
    return read_table(spark, root, "airlines")


def _feed(spark, root):
    return read_table(spark, root, "airline_feed")


def _messages(spark, root):
    """Feed rows once per message (rows sharing a change_id are copies)."""
    return _feed(spark, root).dropDuplicates(["change_id"])


# ---------------------------------------------------------------- filters and projections


def airlines_filter_country_eq(spark, root, country="Valdoria"):
    """Airlines whose country equals the given text exactly."""
    return rel.keep_equal(_airlines(spark, root), "country", country)


def airlines_filter_country_ne(spark, root, country="Valdoria"):
    """Airlines whose country is known and differs from the given text."""
    return rel.keep_not_equal(_airlines(spark, root), "country", country)


def airlines_filter_name_or_country(spark, root, name="Nord Air", country="Valdoria"):
    """Airlines matching the given name or the given country."""
    return rel.keep_any(_airlines(spark, root), {"name": name, "country": country})


def airlines_filter_name_and_country(spark, root, name="Sky Airways", country="Valdoria"):
    """Airlines matching both the given name and the given country."""
    return rel.keep_all(_airlines(spark, root), {"name": name, "country": country})


def airlines_renamed_projection(spark, root):
    """Registry columns under display names, a constant source and an IATA/ICAO pair."""
    a = _airlines(spark, root)
    return rel.select_renamed(a, {
        "airline_id": "airline_id",
        "Airline_Name": "name",
        "IATA": "iata",
        "Status": "active",
        "source": F.lit("registry"),
        "code_pair": F.concat(F.col("iata"), F.lit("/"), F.col("icao")),
    })


def airlines_sorted_by_country_name(spark, root):
    """Airlines numbered by country (NULL first), name descending (NULL last), id."""
    a = _airlines(spark, root).select("airline_id", "country", "name")
    order = [F.col("country").asc_nulls_first(), F.col("name").desc_nulls_last(), F.col("airline_id").asc()]
    return rel.with_position(a, order, "position").select("position", "airline_id", "country", "name")


def airlines_any_rows(spark, root, n=20):
    """Any n registry rows, for inspection."""
    return rel.head(_airlines(spark, root), n)


def airlines_count_columns(spark, root):
    """Each airline with n - 1 and (n - 1) div 2 for the registry's row count n."""
    a = _airlines(spark, root).select("airline_id", "name")
    return aggregate.with_row_count_constants(a, "n_minus_one", "half")


# ---------------------------------------------------------------- sets and joins


def _feed_upserts_as_registry(spark, root):
    f = _feed(spark, root).where(_is_upsert())
    return f.select("airline_id", "name", "alias", "iata", "icao", "callsign", "country", "active", "changed_at")


def airlines_union_feed(spark, root):
    """Registry rows stacked with feed upserts by position, repeats kept."""
    return rel.union_all(_airlines(spark, root), _feed_upserts_as_registry(spark, root))


def airlines_union_distinct(spark, root):
    """Registry rows and feed upserts stacked by position, each distinct row once."""
    return rel.union_distinct(_airlines(spark, root), _feed_upserts_as_registry(spark, root))


def _registry_names(spark, root):
    return _airlines(spark, root).select("airline_id", F.col("name").alias("registry_name"))


def feed_join_registry_inner(spark, root):
    """Each feed message of a known airline with the feed and registry names."""
    m = _messages(spark, root).select("change_id", "airline_id", "op", F.col("name").alias("feed_name"))
    return join(m, _registry_names(spark, root), "airline_id", "inner").select(
        "change_id", "airline_id", "op", "feed_name", "registry_name")


def feed_join_registry_left(spark, root):
    """Each feed message with the registry name, NULL for unknown airlines."""
    m = _messages(spark, root).select("change_id", "airline_id", "op", F.col("name").alias("feed_name"))
    return join(m, _registry_names(spark, root), "airline_id", "left").select(
        "change_id", "airline_id", "op", "feed_name", "registry_name")


def registry_join_first_batch_right(spark, root, batch_no=1):
    """Every registry airline with its first-batch messages, or one row without."""
    m = _messages(spark, root).where(F.col("batch_no") == batch_no).select("change_id", "airline_id", "op")
    names = _registry_names(spark, root)
    # An outer join can't split the messages of a hot airline; an inner join can.
    matched = join(m, names, "airline_id", "inner")
    return matched.unionByName(join(names, m, "airline_id", "left_anti"), allowMissingColumns=True).select(
        "change_id", "airline_id", "op", "registry_name")


# Active-flag codes and their labels.
STATUS_LABELS = [("Y", "active"), ("N", "inactive")]


def feed_status_labels(spark, root):
    """Each feed message's active flag labelled from a small literal lookup."""
    m = _messages(spark, root).select("change_id", "active")
    out = with_lookup_literal(m, STATUS_LABELS, ["code", "label"], "active", "left")
    return out.select("change_id", "active", "label")


def feed_batch_sizes(spark, root, first: int | None = None, last: int | None = None):
    """Rows and distinct messages per batch over a range of batch numbers, zero (and
    ``is_empty``) for batches without rows.  By default the range runs from one before
    the first batch to one after the last."""
    f = _feed(spark, root)
    if first is None or last is None:
        lo, hi = f.agg(F.min("batch_no"), F.max("batch_no")).first()
        lo, hi = (0, 0) if lo is None else (lo, hi)
        first = lo - 1 if first is None else first
        last = hi + 1 if last is None else last
    counts = aggregate.counts_over_range(
        spark, f, "batch_no", first, last,
        {"rows": F.count(F.lit(1)), "messages": F.count_distinct("change_id")},
    )
    return counts.withColumn("is_empty", F.col("rows") == 0)


def airline_feed_latest_per_airline(spark, root):
    """The latest feed message of each airline, unchanged."""
    return latest_message(_feed(spark, root))


def airline_feed_schema_report(spark, root):
    """The feed's column positions, names, types and nullability."""
    return tables.schema_report(_feed(spark, root))


# ---------------------------------------------------------------- functions


def airlines_swap_case_sql(spark, root):
    """Registry flags and names case-swapped by a SQL-registered function."""
    view = unique_name("airlines")
    _airlines(spark, root).createOrReplaceTempView(view)
    fn = register_swap_case(spark, "swap_case")
    return spark.sql(
        f"SELECT airline_id, active, {fn}(active) AS active_swapped, {fn}(name) AS name_swapped FROM `{view}`"
    )


def airlines_temp_view_sql(spark, root):
    """Per country: airlines, active ones and the last update, in SQL over a view."""
    view = unique_name("airlines")
    _airlines(spark, root).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT country, count(*) AS airlines, count_if(active = 'Y') AS active_y, max(updated_at) AS last_update
        FROM `{view}` GROUP BY country""")


# ---------------------------------------------------------------- files


def airlines_sql_on_files(spark, root):
    """Airlines per active flag, in SQL over the Parquet path itself."""
    path = write(_airlines(spark, root), scratch_path(spark, "airlines-parquet"))
    return sql_on_files(spark, "parquet", path,
                        "SELECT active, count(*) AS airlines FROM {files} GROUP BY active")


def airlines_csv_header_roundtrip(spark, root):
    """The registry written as CSV with a header and read back exactly."""
    a = _airlines(spark, root)
    path = write_csv(a, scratch_path(spark, "airlines-csv"), header=True)
    return read_csv(spark, path, schema=a.schema, header=True, multiline=True, keep_empty=True)


def airlines_json_view(spark, json_path, schema):
    """A temporary view over JSON-lines files with a declared schema."""
    return view_over_files(spark, unique_name("airlines_json"), json_path, "json", schema,
                           {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"})


def airlines_partition_dir_read(spark, root, value="Y"):
    """One partition folder of the registry written by active flag, read alone."""
    a = _airlines(spark, root)
    path = write(a, scratch_path(spark, "airlines-by-active"), partition_by=["active"])
    schema = a.drop("active").schema
    return spark.read.schema(schema).parquet(f"{path}/active={value}")


def airlines_append_twice(spark, root):
    """The registry written to a folder and appended again; every row twice."""
    a = _airlines(spark, root)
    path = write(a, scratch_path(spark, "airlines-append"))
    write(a, path, mode="append")
    return spark.read.schema(a.schema).parquet(path)


def airlines_overwrite(spark, root):
    """A folder holding the feed overwritten by the registry, layout included."""
    a = _airlines(spark, root)
    path = write(_feed(spark, root), scratch_path(spark, "airlines-overwrite"), partition_by=["batch_no"])
    write(a, path, mode="overwrite")
    return spark.read.parquet(path)


def airlines_repartitioned_files(spark, root, files=3):
    """The registry written as exactly three files, listed with rows and bytes."""
    path = write(_airlines(spark, root), scratch_path(spark, "airlines-3"), files=files)
    return file_inventory(spark, path)


def feed_partition_inventory(spark, root):
    """The feed written by batch and operation; files, rows and bytes per folder."""
    f = _feed(spark, root)
    path = write(f, scratch_path(spark, "feed-by-batch-op"), partition_by=["batch_no", "op"], cluster=True)
    return partition_inventory(spark, path, ["batch_no", "op"], schema=f.schema).select(
        "batch_no", "op", "files", "rows", "bytes")


# ---------------------------------------------------------------- catalog


def airlines_describe_table(spark, root):
    """Column positions, names and types of the registry saved as a catalog table."""
    db = scratch_database(spark, "registry")
    tables.save_as_table(_airlines(spark, root), db, "airlines")
    return tables.describe(spark, db, "airlines")


# The two literal rows appended to the typed registry table.
PROBE_ROWS = [
    (0, "Test Carrier", None, "ZZ", "ZZZ", None, "Nowhere", "N", dt.datetime(2024, 1, 1)),
    (-1, "Probe Air", None, None, None, None, None, "Y", dt.datetime(2024, 1, 2)),
]


def airlines_insert_values(spark, root):
    """A typed registry table loaded from the registry plus two literal rows."""
    a = _airlines(spark, root)
    db = scratch_database(spark, "registry")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in a.schema.fields)
    tables.create_table(spark, db, "airlines", ddl)
    tables.insert_by_position(a, db, "airlines")
    return tables.insert_values(spark, db, "airlines",
                                [[tables.sql_literal(v) for v in row] for row in PROBE_ROWS])


def airline_registry_publish(spark, root):
    """Save the registry as a catalog table and as a folder partitioned by ``active``,
    read both back, fail if their row counts or row-hash sums differ, and return the
    catalog table."""
    a = _airlines(spark, root)
    db = scratch_database(spark, "registry")
    table = tables.save_as_table(a, db, "airlines")
    folder = write(a, scratch_path(spark, "airlines-published"), partition_by=["active"])
    back = spark.read.schema(a.schema).parquet(folder).select(*REGISTRY_COLUMNS)
    if fingerprint(table) != fingerprint(back):
        raise RuntimeError("published folder differs from the catalog table")
    return table


# Further columns of the public directory, as SQL over its other columns.
FLEET_COLUMNS = ("fleet_size * fleet_age AS fleet_years",)


def airline_directory_publish(spark, root, more: Sequence[str] = FLEET_COLUMNS):
    """Publish the registry under its public column names, with each airline's latest fleet figures
    and the service that gave them, as a catalog table.  ``more`` adds columns written as SQL."""
    fleet = latest_fleet(read_table(spark, root, "api_calls"))
    directory = rename_columns(_airlines(spark, root), {"name": "Airline_Name", "active": "Status"}).join(fleet, "airline_id", "left")
    service = {"service": split_part(F.col("url"), "/", 2), "api_version": split_part(F.col("url"), "/", 3)}
    table = directory.selectExpr("*", *more).withColumns(service).drop("url")
    return tables.save_as_table(table, scratch_database(spark, "directory"), "airline_directory")


# ---------------------------------------------------------------- row changes


def registry_delete_inactive(spark, root):
    """The registry without airlines whose active flag is exactly 'N'."""
    return scd.delete(_airlines(spark, root), F.col("active") == "N")


def registry_update_flags(spark, root):
    """The registry with active flags trimmed and upper-cased where that gives Y or N."""
    a = _airlines(spark, root)
    cleaned = F.upper(F.trim(F.col("active")))
    return scd.update(a, cleaned.isin("Y", "N"), {"active": normalized_flag(F.col("active"))})


def registry_merge_names(spark, root):
    """The registry with names taken from each airline's latest feed upsert."""
    source = latest_upserts(_feed(spark, root)).select("airline_id", "name")
    return scd.update_from(_airlines(spark, root), source, ["airline_id"], ["name"])


def registry_upsert_latest(spark, root):
    """The registry with each airline's latest feed upsert replacing or adding its row."""
    source = latest_upserts(_feed(spark, root))
    return scd.upsert(_airlines(spark, root), source, ["airline_id"])


def registry_adopt_history(spark, root):
    """Start a history from the registry files: version 0 holds every row, and the
    audit records a CONVERT of that many rows."""
    a = _airlines(spark, root)
    h = scd.adopt(a, 0)
    if not scd.is_history(h):
        raise RuntimeError("adopted table is not a history")
    store = scratch_path(spark, "registry-history")
    write(h, f"{store}/history")
    added = spark.read.parquet(f"{store}/history").count()
    write(scd.audit_rows(spark, [(0, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), "CONVERT", added, 0)]),
          f"{store}/audit")
    return spark.read.schema(h.schema).parquet(f"{store}/history")


def generate_fake_prices(spark, root, seed: int = 7):
    """Two seeded prices per airline, in cents then as doubles with two decimals:
    1.00 <= sale_price <= list_price <= 10000.00."""
    from tablekit.functions.generate import cents_between

    ids = _airlines(spark, root).select(F.col("airline_id").alias("id"))
    key = F.col("id")
    list_cents = cents_between(key, seed, "list", F.lit(100), F.lit(1_000_000))
    with_list = ids.withColumn("_list", list_cents)
    sale_cents = cents_between(key, seed, "sale", F.lit(100), F.col("_list"))
    return with_list.select(
        "id",
        (F.col("_list").cast("decimal(12,0)") / 100).cast("decimal(12,2)").cast("double").alias("list_price"),
        (sale_cents.cast("decimal(12,0)") / 100).cast("decimal(12,2)").cast("double").alias("sale_price"),
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB)
# Each statement restates a job over the raw tables, registered as views by name.

AIRLINES_SQL = "SELECT * FROM airlines"
COUNTRY_EQ_SQL = "SELECT * FROM airlines WHERE country = 'Valdoria'"
COUNTRY_NE_SQL = "SELECT * FROM airlines WHERE country <> 'Valdoria'"
NAME_OR_COUNTRY_SQL = "SELECT * FROM airlines WHERE name = 'Nord Air' OR country = 'Valdoria'"
NAME_AND_COUNTRY_SQL = "SELECT * FROM airlines WHERE name = 'Sky Airways' AND country = 'Valdoria'"
RENAMED_PROJECTION_SQL = """
SELECT airline_id, name AS Airline_Name, iata AS IATA, active AS Status, 'registry' AS source,
       iata || '/' || icao AS code_pair
FROM airlines
"""
SORTED_BY_COUNTRY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY country ASC NULLS FIRST, name DESC NULLS LAST, airline_id) AS position,
       airline_id, country, name
FROM airlines
"""
COUNT_COLUMNS_SQL = """
SELECT airline_id, name, (SELECT count(*) FROM airlines) - 1 AS n_minus_one,
       ((SELECT count(*) FROM airlines) - 1) // 2 AS half
FROM airlines
"""
UNION_FEED_SQL = """
SELECT * FROM airlines
UNION ALL
SELECT airline_id, name, alias, iata, icao, callsign, country, active, changed_at
FROM airline_feed WHERE lower(trim(op)) = 'upsert'
"""
UNION_DISTINCT_SQL = """
SELECT * FROM airlines
UNION
SELECT airline_id, name, alias, iata, icao, callsign, country, active, changed_at
FROM airline_feed WHERE lower(trim(op)) = 'upsert'
"""
JOIN_INNER_SQL = """
SELECT f.change_id, f.airline_id, f.op, f.name AS feed_name, a.name AS registry_name
FROM (SELECT DISTINCT * FROM airline_feed) f JOIN airlines a ON f.airline_id = a.airline_id
"""
JOIN_LEFT_SQL = """
SELECT f.change_id, f.airline_id, f.op, f.name AS feed_name, a.name AS registry_name
FROM (SELECT DISTINCT * FROM airline_feed) f LEFT JOIN airlines a ON f.airline_id = a.airline_id
"""
JOIN_FIRST_BATCH_RIGHT_SQL = """
SELECT f.change_id, a.airline_id, f.op, a.name AS registry_name
FROM (SELECT DISTINCT * FROM airline_feed WHERE batch_no = 1) f RIGHT JOIN airlines a ON f.airline_id = a.airline_id
"""
STATUS_LABELS_SQL = """
SELECT change_id, active, CASE WHEN active = 'Y' THEN 'active' WHEN active = 'N' THEN 'inactive' END AS label
FROM (SELECT DISTINCT * FROM airline_feed)
"""
BATCH_SIZES_SQL = """
SELECT CAST(b.range AS INTEGER) AS batch_no, count(f.batch_no) AS rows, count(DISTINCT f.change_id) AS messages,
       count(f.batch_no) = 0 AS is_empty
FROM range(0, 184) b LEFT JOIN airline_feed f ON f.batch_no = b.range
GROUP BY b.range
"""
LATEST_PER_AIRLINE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY airline_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM airline_feed)) WHERE rn = 1
"""
TEMP_VIEW_SQL = """
SELECT country, count(*) AS airlines, count(*) FILTER (WHERE active = 'Y') AS active_y, max(updated_at) AS last_update
FROM airlines GROUP BY country
"""
SQL_ON_FILES_SQL = "SELECT active, count(*) AS airlines FROM airlines GROUP BY active"
PARTITION_DIR_SQL = "SELECT * EXCLUDE (active) FROM airlines WHERE active = 'Y'"
APPEND_TWICE_SQL = "SELECT * FROM airlines UNION ALL SELECT * FROM airlines"
INSERT_VALUES_SQL = """
SELECT * FROM airlines
UNION ALL
SELECT * FROM (VALUES
  (0::BIGINT, 'Test Carrier', NULL, 'ZZ', 'ZZZ', NULL, 'Nowhere', 'N', TIMESTAMP '2024-01-01 00:00:00'),
  (-1::BIGINT, 'Probe Air', NULL, NULL, NULL, NULL, NULL, 'Y', TIMESTAMP '2024-01-02 00:00:00'))
"""
DELETE_INACTIVE_SQL = "SELECT * FROM airlines WHERE active IS DISTINCT FROM 'N'"
UPDATE_FLAGS_SQL = """
SELECT * REPLACE (CASE WHEN upper(trim(active)) IN ('Y', 'N') THEN upper(trim(active)) ELSE active END AS active)
FROM airlines
"""
_LATEST_UPSERT = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY airline_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM airline_feed) WHERE lower(trim(op)) = 'upsert') WHERE rn = 1)
"""
MERGE_NAMES_SQL = "WITH " + _LATEST_UPSERT + """
SELECT a.* REPLACE (CASE WHEN l.airline_id IS NOT NULL THEN l.name ELSE a.name END AS name)
FROM airlines a LEFT JOIN latest l ON a.airline_id = l.airline_id
"""
UPSERT_LATEST_SQL = "WITH " + _LATEST_UPSERT + """
SELECT * FROM airlines WHERE airline_id NOT IN (SELECT airline_id FROM latest)
UNION ALL
SELECT airline_id, name, alias, iata, icao, callsign, country, active, changed_at FROM latest
"""
ADOPT_HISTORY_SQL = "SELECT *, CAST(0 AS BIGINT) AS valid_from, CAST(NULL AS BIGINT) AS valid_to FROM airlines"

DIRECTORY_SQL = """
WITH good AS (SELECT * FROM (SELECT *, CASE WHEN json_valid(body) THEN body ELSE replace(body, chr(39), '"') END AS j
                             FROM api_calls WHERE status_code = 200) WHERE json_valid(j)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airline_id ORDER BY requested_at DESC, call_id DESC) AS n
                     FROM good WHERE json_extract(j, '$.airline_id') IS NOT NULL) WHERE n = 1),
d AS (SELECT a.*, CAST(json_extract(j, '$.fleet.size') AS INTEGER) AS fleet_size,
             CAST(json_extract(j, '$.fleet.avg_age_years') AS DOUBLE) AS fleet_age, url
      FROM airlines a LEFT JOIN f ON f.airline_id = a.airline_id)
SELECT airline_id, name AS Airline_Name, alias, iata, icao, callsign, country, active AS Status, updated_at, fleet_size, fleet_age,
       fleet_size * fleet_age AS fleet_years, nullif(split_part(url, '/', 3), '') AS service, nullif(split_part(url, '/', 4), '') AS api_version
FROM d
"""
