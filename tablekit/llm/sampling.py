"""Choosing rows by a hash, so that every run chooses the same ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_fraction(column: str) -> Column:
    """A number from 0 up to 1 that follows from the column's value, in 2^50 steps: rows below a
    share are a sample of that share, also of many billions of rows."""
    h = F.xxhash64(column)
    coarse, fine = F.pmod(h, F.lit(1 << 20)), F.pmod(F.shiftrightunsigned(h, 20), F.lit(1 << 30))
    return (coarse + fine / float(1 << 30)) / float(1 << 20)
