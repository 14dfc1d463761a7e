"""Tokenizer files: found on the driver, sent to the executors once."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_text(spark: SparkSession, path: str) -> Broadcast[str]:
    """The content of a vocabulary file for all executors, which need not have the file.
    Such files have a few megabytes and don't grow with the data."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
