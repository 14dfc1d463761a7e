"""Written intermediate tables.

Results that several later steps read are written once to the shared scratch folder, so
that a lost executor costs a re-read instead of a recomputation of everything before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablekit.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df under the shared scratch folder and read it back."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
