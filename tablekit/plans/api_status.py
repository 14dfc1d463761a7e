"""Airline status calls: parse stored responses, or ask the service live."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import read_table
from tablekit.sources.api import fetch_json, http_get, parse_status

PARSED_COLUMNS = ["error", "iata", "active", "fleet_size", "n_routes"]


def parse_calls(calls: DataFrame) -> DataFrame:
    """Parsed status fields and an error reason for each stored call."""
    p = calls.withColumn("_p", parse_status(F.col("status_code"), F.col("body")))
    return p.select("call_id", "airline_id", *[F.col(f"_p.{c}").alias(c) for c in PARSED_COLUMNS])


def api_calls_parse(spark: SparkSession, root: str) -> DataFrame:
    """The stored status calls parsed into typed columns."""
    return parse_calls(read_table(spark, root, "api_calls"))


def latest_fleet(calls: DataFrame) -> DataFrame:
    """Per airline, from its latest good call: fleet_size (NULL unless a whole number), fleet_age
    (NULL unless a number) and the call's url.  The latest is found by partial aggregation."""
    parsed = F.from_json("body", "fleet struct<size: variant, avg_age_years: variant>", {"allowSingleQuotes": "true"})
    good = calls.where(parse_status(F.col("status_code"), F.col("body"))["error"].isNull())
    best = good.groupBy("airline_id").agg(F.max(F.struct("requested_at", "call_id", "url", "body")).alias("call")).select("airline_id", "call.*")
    size, age = (F.to_json(parsed["fleet"][name]) for name in ("size", "avg_age_years"))
    return best.select(
        "airline_id", F.when(size.rlike(r"^-?\d+$"), size.try_cast("int")).alias("fleet_size"),
        F.when(age.rlike(r"^-?\d"), age.try_cast("double")).alias("fleet_age"), "url")


STATUS_URL = "https://registry.example.invalid/v2/airlines/{id}?fields=status,fleet,routes"


def live_status(airlines: DataFrame, url_template: str = STATUS_URL,
                fetch: Callable[[str], tuple] = http_get) -> DataFrame:
    """Call the status service once per airline on the executors and parse each answer;
    failed calls keep their error."""
    urls = airlines.select("airline_id", F.replace(F.lit(url_template), F.lit("{id}"),
                                                   F.col("airline_id").cast("string")).alias("url"))
    answers = fetch_json(urls, "url", fetch)
    p = answers.withColumn("_p", parse_status(F.col("status_code"), F.col("body")))
    return p.select("airline_id", "url", "status_code", "elapsed_ms",
                    F.coalesce(F.col("error"), F.col("_p.error")).alias("error"),
                    *[F.col(f"_p.{c}").alias(c) for c in PARSED_COLUMNS[1:]])
