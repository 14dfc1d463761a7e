"""Seeded fake data computed from keys with Spark's hash functions.

Values depend only on (key, seed, salt), never on partitioning or task order, so the
same input and seed give the same rows on any cluster and after any retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Invented given names and family names used for placeholder people.
FIRST_NAMES = (
    "Alder", "Brisa", "Calder", "Dunya", "Elowen", "Farid", "Galen", "Hollis", "Ilse", "Jarek",
    "Kaia", "Lorcan", "Marit", "Nilo", "Odile", "Perrin", "Quilla", "Rasmus", "Saoirse", "Tamsin",
    "Ulric", "Vesna", "Wren", "Xavi", "Yara", "Zoltan", "Anouk", "Bastian", "Cosima", "Dorian",
)
LAST_NAMES = (
    "Ashgrove", "Bellweather", "Cobbleridge", "Dunmere", "Eastwick", "Fairhollow", "Greystone",
    "Harrowgate", "Ivybrook", "Juniper", "Kettleby", "Larkspur", "Marlow", "Netherby", "Oakhurst",
    "Pennyworth", "Quarrington", "Rookwood", "Stonebridge", "Thornbury", "Underhill", "Valeport",
    "Whitlock", "Yarrowfield", "Zennor", "Birchley", "Copperfield", "Dovecote", "Elmstead", "Foxley",
)


def seeded_index(key: Column, seed: int, salt: str, size: int) -> Column:
    """A stable pseudo-random integer in ``0..size-1`` for each key."""
    return F.pmod(F.xxhash64(key, F.lit(seed), F.lit(salt)), F.lit(size))


def pick(key: Column, seed: int, salt: str, choices: Sequence[str]) -> Column:
    """A stable pseudo-random choice from a fixed list."""
    arr = F.array(*[F.lit(c) for c in choices])
    return F.element_at(arr, (seeded_index(key, seed, salt, len(choices)) + 1).cast("int"))


def cents_between(key: Column, seed: int, salt: str, low: Column, high: Column) -> Column:
    """A stable pseudo-random whole number in ``low..high`` (inclusive)."""
    span = high - low + 1
    return low + F.pmod(F.xxhash64(key, F.lit(seed), F.lit(salt)), span)


def fake_rows(spark, n: int, seed: int, columns: dict) -> DataFrame:
    """``n`` rows of seeded fake data: ``columns`` maps each output name to a function
    from the row key (``id``, 0..n-1) to a Column, e.g.
    ``{"first_name": lambda k: pick(k, seed, "first", FIRST_NAMES)}``.  Rows come from
    ``spark.range``, so they are generated in parallel and identical on any cluster."""
    ids = spark.range(n)
    return ids.select("id", *[fn(F.col("id")).alias(name) for name, fn in columns.items()])
