"""Bounded batches of texts on their way to Python.

Spark hands rows to Python in batches of up to 64 MB.  A task holds several copies of a batch
(in the JVM, in the worker, and as Python objects), so batches of long texts would take most
of an executor's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Let the session hand at most BATCH_BYTES (or one row) to Python at once, unless it was
    started with a limit of its own."""
    if not spark.sparkContext.getConf().contains(BATCH_LIMIT):
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``; nothing is copied."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
