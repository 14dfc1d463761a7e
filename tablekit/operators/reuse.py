"""Reusing one computed DataFrame for several outputs, and counting during a pass."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablekit.session import checkpoint_root


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep df at a storage level while the block runs, then release it.  Use it when
    several actions read the same expensive result; results that must outlive the
    block should be written or checkpointed inside it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def pinned(df: DataFrame) -> DataFrame:
    """df as computed once, written to the shared checkpoint folder.  Everything derived
    from it sees the same rows in the same partitions and order, also after an executor
    is lost; sampled range boundaries, for one, may differ each time they are computed."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def with_counters(df: DataFrame, rules: Mapping[str, Column], name: str = "counters") -> tuple[DataFrame, Observation]:
    """Attach counters to df: ``rows`` plus, per rule, the rows where it is true.  The
    counts are gathered by whatever action runs next (a write, say) without a second
    pass; read them from the returned Observation afterwards."""
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")] + [F.count_if(rule).alias(n) for n, rule in rules.items()]
    return df.observe(obs, *metrics), obs
