"""Jobs over traffic collision reports (``collisions``), published with exact
re-publications and revised copies: cleaning and publishing, per-district summaries,
factor counts, top-k, counters gathered during a write, and file-format round trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.catalog.tables import derive_schema
from tablekit.functions.cleaning import fill_strings
from tablekit.functions.dates import hour_of, parse_day, year_of
from tablekit.history import loads
from tablekit.operators import aggregate, relational as rel
from tablekit.operators.nearest import is_position, nearest_label
from tablekit.operators.reuse import persisted, with_counters
from tablekit.operators.window import rank_by_measures
from tablekit.session import checkpoint_root, read_table, scratch_path
from tablekit.sinks.files import fingerprint, write
from tablekit.sources.files import read_json, read_parquet, read_xml_records

UNKNOWN = "Unknown"
ISO_FORM = r"^\d{4}-\d{2}-\d{2}T00:00:00\.000$"
US_FORM = r"^\d{2}/\d{2}/\d{4}$"
FACTOR_SLOTS = ["contributing_factor_vehicle_1", "contributing_factor_vehicle_2", "contributing_factor_vehicle_3"]


def _collisions(spark, root):
    return read_table(spark, root, "collisions")


def _distinct(spark, root):
    return _collisions(spark, root).distinct()


def clean(df: DataFrame) -> DataFrame:
    """NULL top-level text becomes 'Unknown'; numbers, nested fields and empty text stay."""
    return fill_strings(df, UNKNOWN)


def collisions_clean_publish(spark, root, targets=None):
    """Clean, write two Parquet copies, check that both hold the same rows (row count
    and row-hash sum), and return the first copy read back."""
    c = _collisions(spark, root)
    targets = targets or [scratch_path(spark, "collisions-clean-a"), scratch_path(spark, "collisions-clean-b")]
    cleaned = clean(c)
    for t in targets:
        write(cleaned, t)
    copies = [read_parquet(spark, t, schema=c.schema) for t in targets]
    if len({fingerprint(copy) for copy in copies}) != 1:
        raise RuntimeError("the written copies differ")
    return copies[0]


def collisions_read_without_location(spark, root):
    """The reports read with their own schema minus the nested location."""
    source = f"{root.rstrip('/')}/collisions.parquet"
    schema = derive_schema(read_parquet(spark, source).schema, drop=["location"])
    return read_parquet(spark, source, schema=schema)


def collisions_json_lines_load(spark, root):
    """Write the reports as JSON lines and read them back with their own schema."""
    c = _collisions(spark, root)
    path = write(c, scratch_path(spark, "collisions-json"), fmt="json", options={"ignoreNullFields": "true"})
    return read_json(spark, path, schema=c.schema)


def load_multiline_json(spark, path: str, like: T.StructType | None = None) -> DataFrame:
    """Read pretty-printed JSON documents with an inferred schema; with ``like``, put the
    columns (and nested fields) in that schema's order, keeping the inferred types."""
    df = read_json(spark, path, multiline=True)
    if like is None:
        return df
    cols = []
    inferred = {f.name: f.dataType for f in df.schema.fields}
    for f in like.fields:
        if f.name not in inferred:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StructType) and isinstance(inferred[f.name], T.StructType):
            inner = [F.col(f"`{f.name}`.`{g.name}`").alias(g.name) for g in f.dataType.fields]
            cols.append(F.when(F.col(f"`{f.name}`").isNotNull(), F.struct(*inner)).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def load_xml(spark, path: str, schema: T.StructType, row_tag: str = "collision") -> DataFrame:
    """Read XML records with a declared schema; surrounding blanks in text are kept."""
    return read_xml_records(spark, path, row_tag, schema)


def with_crash_year(df: DataFrame) -> DataFrame:
    """Add the crash year read from either date form."""
    return df.withColumn("crash_year", F.year(parse_day(F.col("crash_date"))))


def collisions_by_district_year(spark, root, target=None):
    """Per district and crash year: reports, injury and death sums, injury extremes and
    mean.  The distinct reports are written in folders nested by district then year,
    and the summary is read from that folder, so the dedup runs once."""
    c = with_crash_year(_distinct(spark, root))
    path = write(c, target or scratch_path(spark, "collisions-by-district"), partition_by=["borough", "crash_year"],
                 cluster=True)
    written = read_parquet(spark, path, schema=c.schema)
    inj = F.col("number_of_persons_injured")
    return aggregate.aggregate(written, ["borough", "crash_year"], {
        "reports": F.count(F.lit(1)),
        "persons_injured": F.sum(inj).cast("bigint"),
        "persons_killed": F.sum("number_of_persons_killed").cast("bigint"),
        "max_injured": F.max(inj),
        "min_injured": F.min(inj),
        "avg_injured": F.avg(inj),
    })


def collision_factor_counts(spark, root):
    """Per factor text: citations in each vehicle slot and in total."""
    c = _distinct(spark, root)
    slots = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("slot"), F.col(name).alias("factor")) for i, name in enumerate(FACTOR_SLOTS)
    ])).alias("s")
    cited = c.select(slots).select("s.slot", "s.factor").where(F.col("factor").isNotNull())
    counts = cited.groupBy("factor").agg(
        *[F.count_if(F.col("slot") == i).alias(f"slot{i}") for i in (1, 2, 3)]
    )
    return counts.withColumn("total", F.col("slot1") + F.col("slot2") + F.col("slot3"))


def collisions_top_injuries(spark, root, k: int = 50):
    """The 50 distinct reports with the most persons injured, numbered."""
    c = _distinct(spark, root).select("collision_id", "crash_date", "borough",
                                      "number_of_persons_injured", "number_of_persons_killed")
    order = [
        F.col("number_of_persons_injured").desc_nulls_last(),
        F.col("number_of_persons_killed").desc_nulls_last(),
        F.col("collision_id").asc(),
        F.col("crash_date").asc(),
        F.col("borough").asc(),
    ]
    out = rel.top_k(c, order, k, position="position")
    return out.select(F.col("position").cast("int"), "collision_id", "crash_date", "borough",
                      "number_of_persons_injured", "number_of_persons_killed")


def collisions_write_with_counters(spark, root, target=None):
    """Write every report unchanged and count rows and rule failures in the same pass
    (the counters are observed while the write runs)."""
    c = _collisions(spark, root)
    lat, lon = F.col("latitude"), F.col("longitude")
    observed, obs = with_counters(c, {
        "no_position": lat.isNull() | lon.isNull() | (lat == 0.0) | (lon == 0.0),
        "no_borough": F.col("borough").isNull(),
        "no_injury_count": F.col("number_of_persons_injured").isNull(),
        "bad_date": ~(F.col("crash_date").rlike(ISO_FORM) | F.col("crash_date").rlike(US_FORM)),
    }, "collision_rules")
    write(observed, target or scratch_path(spark, "collisions-counted"))
    m = obs.get
    row = [(m["rows"], m["no_position"], m["no_borough"], m["no_injury_count"], m["bad_date"])]
    return spark.createDataFrame(row, "rows bigint, no_position bigint, no_borough bigint, "
                                      "no_injury_count bigint, bad_date bigint")


def collisions_distinct_reports(spark, root):
    """Each distinct report once."""
    return rel.distinct_rows(_collisions(spark, root))


def collision_location_fields(spark, root):
    """Each report's nested location fields as text columns."""
    c = _collisions(spark, root)
    return c.select("collision_id",
                    F.col("location.latitude").alias("loc_latitude"),
                    F.col("location.longitude").alias("loc_longitude"),
                    F.col("location.human_address").alias("human_address"))


def collisions_crash_hour(spark, root):
    """Each report's crash day and hour as typed values."""
    c = _collisions(spark, root)
    return c.select("collision_id", parse_day(F.col("crash_date")).alias("crash_day"),
                    hour_of(F.col("crash_time")).alias("crash_hour"))


def collisions_shared_summary(spark, root):
    """Two summaries (by district, by vehicle type) from one cleaned set built once.

    The cleaned set is persisted for the two aggregates; the combined result is
    checkpointed to the shared checkpoint folder (which also cuts the lineage) before
    the cleaned set is released.
    """
    checkpoint_root(spark)
    cleaned = _distinct(spark, root).select("borough", "vehicle_type_code1", "number_of_persons_injured")
    with persisted(cleaned) as shared:
        def summary(dim, column):
            return shared.groupBy(F.col(column).alias("value")).agg(
                F.count(F.lit(1)).alias("reports"),
                F.sum("number_of_persons_injured").cast("bigint").alias("injured"),
            ).select(F.lit(dim).alias("dimension"), "value", "reports", "injured")

        return summary("borough", "borough").unionByName(summary("vehicle", "vehicle_type_code1")).checkpoint(eager=True)


def collisions_approx_street_counts(spark, root, rsd: float = 0.01):
    """Per district: reports and an estimate of distinct streets."""
    c = _collisions(spark, root)
    street = F.trim(F.col("on_street_name"))
    street = F.when(street != "", street)
    return c.groupBy("borough").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct(street, rsd).alias("streets_est"),
    )


def collisions_history_load(spark, root, store=None):
    """Append each crash year's reports to a versioned table, then replace its contents with the
    distinct reports.  Returns every loaded row with the versions between which it was live."""
    store = store or scratch_path(spark, "collisions-history")
    c = _collisions(spark, root)
    loads.create(spark, store, c.schema)
    loads.append(spark, store, c, each=year_of(F.col("crash_date")))
    loads.replace(spark, store, c.distinct())
    return loads.history(spark, store)


def publish_by_year(spark, reports: DataFrame, store: str) -> None:
    """Publish reports in a versioned table with a directory per crash year."""
    dated = reports.withColumn("crash_year", year_of(F.col("crash_date")))
    loads.create(spark, store, dated.schema, partition_by="crash_year")
    loads.append(spark, store, dated)


def reload_year(spark, store: str, delivery: DataFrame, year: int) -> DataFrame:
    """Load a corrected delivery of one year into the published table, replacing that year only,
    and return the table.  The files of all other years stay as they are."""
    loads.replace_partitions(spark, store, delivery.withColumn("crash_year", year_of(F.col("crash_date"))), [year])
    return loads.as_of(spark, store)


def collision_crossing_ranking(spark, root):
    """Street crossings per district, ranked by persons injured, then killed.  The two streets of a
    crossing count in either order, and republished reports count once, at their highest."""
    on, cross = (F.upper(F.trim(c)) for c in ("on_street_name", "cross_street_name"))
    reports = _collisions(spark, root).where((on != "") & (cross != "")).groupBy(
        "borough", F.least(on, cross).alias("street_1"), F.greatest(on, cross).alias("street_2"), "collision_id").agg(
        F.max(F.coalesce("number_of_persons_injured", F.lit(0))).alias("injured"),
        F.max(F.coalesce("number_of_persons_killed", F.lit(0))).alias("killed"))
    crossings = reports.groupBy("borough", "street_1", "street_2").agg(
        F.count(F.lit(1)).alias("collisions"), F.sum("injured").alias("injured"), F.sum("killed").alias("killed"))
    return rank_by_measures(crossings, ["borough"], ["injured", "killed"], "danger_rank")


def fill_district(reports: DataFrame) -> DataFrame:
    """Every report with a district: its own (``source`` 'report'), else that of the nearest report
    with a district and a position ('position', with the distance in metres), else 'Unknown' ('none')."""
    reports = reports.select("collision_id", "borough", F.col("latitude").cast("double"), F.col("longitude").cast("double"))
    located = is_position(F.col("latitude"), F.col("longitude"))
    lacking = reports.where(F.col("borough").isNull() & located)
    nearest = nearest_label(lacking, reports.where(F.col("borough").isNotNull() & located).withColumnRenamed("borough", "label"))
    found = lacking.drop("borough").join(nearest, ["latitude", "longitude"], "left").select(
        "collision_id", F.coalesce("label", F.lit(UNKNOWN)).alias("borough"),
        F.when(F.col("label").isNull(), "none").otherwise("position").alias("source"), "distance_m")
    rest = reports.where(F.col("borough").isNotNull() | ~located).select(
        "collision_id", F.coalesce("borough", F.lit(UNKNOWN)).alias("borough"),
        F.when(F.col("borough").isNull(), "none").otherwise("report").alias("source"), F.lit(None).cast("double").alias("distance_m"))
    return rest.union(found)


def collisions_fill_district(spark, root):
    """Collision reports with missing districts taken from the nearest report, so that district
    figures cover them too."""
    return fill_district(_collisions(spark, root))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)
# Each statement restates a job over the raw tables, registered as views by name.

COLLISIONS_SQL = "SELECT * FROM collisions"
_TEXT = ["crash_date", "crash_time", "borough", "zip_code", "on_street_name", "cross_street_name", "off_street_name",
         "contributing_factor_vehicle_1", "contributing_factor_vehicle_2", "contributing_factor_vehicle_3",
         "vehicle_type_code1", "vehicle_type_code2"]
CLEANED_SQL = ("SELECT * REPLACE (" + ", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in _TEXT)
               + ") FROM collisions")
STREAM_CLEANED_SQL = """
SELECT collision_id, crash_date, coalesce(borough, 'Unknown') AS borough, coalesce(zip_code, 'Unknown') AS zip_code,
       coalesce(on_street_name, 'Unknown') AS on_street_name, number_of_persons_injured,
       coalesce(contributing_factor_vehicle_1, 'Unknown') AS contributing_factor_vehicle_1
FROM collisions
"""
WITHOUT_LOCATION_SQL = "SELECT * EXCLUDE (location) FROM collisions"
MULTILINE_TYPES_SQL = """
SELECT * REPLACE (CAST(number_of_persons_injured AS BIGINT) AS number_of_persons_injured,
  CAST(number_of_persons_killed AS BIGINT) AS number_of_persons_killed,
  CAST(number_of_pedestrians_injured AS BIGINT) AS number_of_pedestrians_injured,
  CAST(number_of_cyclist_injured AS BIGINT) AS number_of_cyclist_injured,
  CAST(number_of_motorist_injured AS BIGINT) AS number_of_motorist_injured)
FROM collisions
"""
_DAY = """CASE WHEN regexp_matches(crash_date, '^\\d{4}-\\d{2}-\\d{2}') THEN CAST(try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d') AS DATE)
     WHEN regexp_matches(crash_date, '^\\d{2}/\\d{2}/\\d{4}$') THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END"""
BY_DISTRICT_YEAR_SQL = f"""
SELECT borough, CAST(year({_DAY}) AS INTEGER) AS crash_year, count(*) AS reports,
       CAST(sum(number_of_persons_injured) AS BIGINT) AS persons_injured,
       CAST(sum(number_of_persons_killed) AS BIGINT) AS persons_killed,
       max(number_of_persons_injured) AS max_injured, min(number_of_persons_injured) AS min_injured,
       avg(number_of_persons_injured) AS avg_injured
FROM (SELECT DISTINCT * FROM collisions) GROUP BY 1, 2
"""
FACTOR_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM collisions),
s AS (SELECT 1 AS slot, contributing_factor_vehicle_1 AS factor FROM c
      UNION ALL SELECT 2, contributing_factor_vehicle_2 FROM c
      UNION ALL SELECT 3, contributing_factor_vehicle_3 FROM c)
SELECT factor, count(*) FILTER (WHERE slot = 1) AS slot1, count(*) FILTER (WHERE slot = 2) AS slot2,
       count(*) FILTER (WHERE slot = 3) AS slot3, count(*) AS total
FROM s WHERE factor IS NOT NULL GROUP BY factor
"""
TOP_INJURIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY number_of_persons_injured DESC NULLS LAST, number_of_persons_killed DESC NULLS LAST,
         collision_id, crash_date, borough) AS INTEGER) AS position,
       collision_id, crash_date, borough, number_of_persons_injured, number_of_persons_killed
FROM (SELECT DISTINCT * FROM collisions)
ORDER BY position LIMIT 50
"""
WRITE_COUNTERS_SQL = """
SELECT count(*) AS rows,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR latitude = 0.0 OR longitude = 0.0) AS no_position,
  count(*) FILTER (WHERE borough IS NULL) AS no_borough,
  count(*) FILTER (WHERE number_of_persons_injured IS NULL) AS no_injury_count,
  count(*) FILTER (WHERE NOT (regexp_matches(crash_date, '^\\d{4}-\\d{2}-\\d{2}T00:00:00\\.000$')
                              OR regexp_matches(crash_date, '^\\d{2}/\\d{2}/\\d{4}$'))) AS bad_date
FROM collisions
"""
DISTINCT_REPORTS_SQL = "SELECT DISTINCT * FROM collisions"
LOCATION_FIELDS_SQL = """
SELECT collision_id, location.latitude AS loc_latitude, location.longitude AS loc_longitude,
       location.human_address AS human_address
FROM collisions
"""
CRASH_HOUR_SQL = f"""
SELECT collision_id, {_DAY} AS crash_day,
       CASE WHEN TRY_CAST(regexp_extract(crash_time, '^\\s*([0-9]{{1,2}}):', 1) AS INTEGER) BETWEEN 0 AND 23
            THEN TRY_CAST(regexp_extract(crash_time, '^\\s*([0-9]{{1,2}}):', 1) AS INTEGER) END AS crash_hour
FROM collisions
"""
SHARED_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT * FROM collisions)
SELECT 'borough' AS dimension, borough AS value, count(*) AS reports,
       CAST(sum(number_of_persons_injured) AS BIGINT) AS injured FROM c GROUP BY borough
UNION ALL
SELECT 'vehicle', vehicle_type_code1, count(*), CAST(sum(number_of_persons_injured) AS BIGINT) FROM c
GROUP BY vehicle_type_code1
"""

CRASH_YEAR = r"""CAST(coalesce(nullif(regexp_extract(crash_date, '^(\d{4})-\d{2}-\d{2}', 1), ''),
  nullif(regexp_extract(crash_date, '^\d{2}/\d{2}/(\d{4})$', 1), '')) AS INTEGER)"""
HISTORY_LOAD_SQL = f"""
WITH years AS (SELECT y, row_number() OVER (ORDER BY y NULLS LAST) AS version
               FROM (SELECT DISTINCT {CRASH_YEAR} AS y FROM collisions)),
last AS (SELECT count(*) + 1 AS version FROM years)
SELECT c.*, years.version AS valid_from, last.version AS valid_to
FROM collisions c JOIN years ON years.y IS NOT DISTINCT FROM {CRASH_YEAR}, last
UNION ALL
SELECT d.*, last.version, NULL FROM (SELECT DISTINCT * FROM collisions) d, last
"""
CROSSING_RANKING_SQL = """
WITH r AS (SELECT borough, least(a, b) AS street_1, greatest(a, b) AS street_2, collision_id,
             max(coalesce(number_of_persons_injured, 0)) AS injured, max(coalesce(number_of_persons_killed, 0)) AS killed
           FROM (SELECT *, upper(trim(on_street_name)) AS a, upper(trim(cross_street_name)) AS b FROM collisions)
           WHERE a <> '' AND b <> '' GROUP BY ALL),
c AS (SELECT borough, street_1, street_2, count(*) AS collisions, CAST(sum(injured) AS BIGINT) AS injured,
             CAST(sum(killed) AS BIGINT) AS killed FROM r GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY borough ORDER BY injured DESC, killed DESC) AS INTEGER) AS danger_rank FROM c
"""
