"""Name an intermediate array inside a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row.

    An expression that is used inside a lambda function is computed again for every element;
    as a lambda's own argument it is computed once.
    """
    return F.transform(F.array(value), then)[0]
