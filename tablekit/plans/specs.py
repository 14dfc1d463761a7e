"""Look at raw tables before a load, and create tables from a list of specs (name and DDL column list)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.catalog.tables import create_tables_from_specs
from tablekit.operators.profile import profile_columns
from tablekit.session import read_table, scratch_database


def table_specs_create(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """One outcome row per spec; tables are created in ``database`` (a fresh scratch
    database by default) and never replaced."""
    database = database or scratch_database(spark, "specs")
    return create_tables_from_specs(spark, read_table(spark, root, "table_specs"), database)


RAW_TABLES = ("airlines", "airline_feed", "collisions", "passenger_lines", "employees", "table_specs", "api_calls")


def raw_tables_profile(spark: SparkSession, root: str, names: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Missing, blank and distinct values and the range of every column of the raw tables."""
    profiles = [profile_columns(read_table(spark, root, name)).select(F.lit(name).alias("table_name"), "*") for name in names]
    return reduce(DataFrame.unionByName, profiles)
