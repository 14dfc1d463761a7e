"""JSON over HTTP as a distributed source, and lenient parsing of stored responses.

``fetch_json`` calls a URL per row on the executors (``mapInPandas`` batches), never
on the driver; each call's status, body, elapsed time and error are kept as columns,
so one failing call does not fail the job.  The fetch function is injectable: the
default uses ``urllib`` with a timeout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_SCHEMA = "status_code int, body string, elapsed_ms int, error string"

# Fields read from a status response.  The last one stands only in the element that
# parse_status puts behind the response.
STATUS_SCHEMA = """array<struct<
    airline_id: bigint, iata: string, active: variant, fleet: struct<size: int>, routes: array<string>, after_body: int>>"""


def http_get(url: str, timeout: float = 10.0) -> tuple[int | None, str | None, str | None]:
    """One GET: (status, body, error).  Network errors become an error text."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", "replace"), None
    except Exception as exc:
        return None, None, type(exc).__name__


def fetch_json(df: DataFrame, url_column: str, fetch: Callable[[str], tuple] = http_get,
               concurrency: int = 8) -> DataFrame:
    """Add ``status_code, body, elapsed_ms, error`` by calling ``fetch(url)`` per row on
    the executors.  ``fetch`` returns (status, body, error).  Calls are I/O-bound, so
    each Arrow batch runs up to ``concurrency`` of them at once; the per-call time is
    measured around each call.  Spread the input over more partitions for more
    parallelism across executors."""

    def timed(url):
        import time

        t0 = time.monotonic()
        s, b, e = fetch(url)
        return s, b, int((time.monotonic() - t0) * 1000), e

    def run(batches):
        from concurrent.futures import ThreadPoolExecutor

        import pandas as pd

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                results = list(pool.map(timed, pdf[url_column].tolist()))
                pdf = pdf.copy()
                pdf["status_code"] = pd.array([r[0] for r in results], dtype="Int32")
                pdf["body"] = [r[1] for r in results]
                pdf["elapsed_ms"] = pd.array([r[2] for r in results], dtype="Int32")
                pdf["error"] = [r[3] for r in results]
                yield pdf

    full = T.StructType(df.schema.fields + [
        T.StructField("status_code", T.IntegerType()), T.StructField("body", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()), T.StructField("error", T.StringType()),
    ])
    return df.mapInPandas(run, full)


def flag(value: Column) -> Column:
    """JSON true/false, or text Y/N, as a boolean; anything else NULL."""
    json = F.to_json(value)
    return (F.when(json.isin("true", '"Y"'), F.lit(True))
            .when(json.isin("false", '"N"'), F.lit(False)))


def parse_status(status: Column, body: Column) -> Column:
    """A struct ``error, iata, active, fleet_size, n_routes`` for one response.

    error: 'timeout' when there is no status, 'http_<code>' when it is not 200,
    'parse' when the body is not a JSON object (single quotes are accepted, Python
    literals are not) or has no airline_id; otherwise NULL, and the fields are filled.

    Spark's parser stops behind the first value of a text.  The body is therefore read as
    the first of two array elements: with anything behind the object, the second isn't found.
    """
    wrapped = F.concat(F.lit("["), body, F.lit(', {"after_body": 1}]'))

    def fields(parsed: Column) -> Column:
        answer = parsed[0]
        is_object = (F.size(parsed) == 2) & (parsed[1]["after_body"] == 1) & answer["airline_id"].isNotNull()
        error = (F.when(status.isNull(), F.lit("timeout"))
                 .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
                 .when(~F.coalesce(is_object, F.lit(False)), F.lit("parse")))
        good = error.isNull()
        return F.struct(
            error.alias("error"),
            F.when(good, answer["iata"]).alias("iata"),
            F.when(good, flag(answer["active"])).alias("active"),
            F.when(good, answer["fleet"]["size"]).alias("fleet_size"),
            F.when(good, F.coalesce(F.size(answer["routes"]), F.lit(0))).cast("int").alias("n_routes"),
        )

    # As a lambda's argument the parsed body is computed once for all fields.
    return F.transform(F.array(F.from_json(wrapped, STATUS_SCHEMA, {"allowSingleQuotes": "true"})), fields)[0]
