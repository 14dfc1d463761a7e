"""Case swapping, the one text rule Spark has no built-in for.

The rule works one character at a time: a lower-case character becomes its
upper-case form (which may be longer: 'ß' -> 'SS'), every other character becomes its
lower-case form (title-case 'ǅ' -> 'ǆ', capital sigma -> 'σ' regardless of position).
It runs as an Arrow-batched pandas UDF; the function is built inside a factory so that
it is shipped by value and executors need no copy of this package.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def swap_case_text(text: str | None) -> str | None:
    """The per-character rule on one Python string (NULL gives NULL)."""
    if text is None:
        return None
    return "".join(ch.upper() if ch.islower() else ch.lower() for ch in text)


def make_swap_case():
    """Build the vectorized UDF (string -> string)."""

    @pandas_udf("string")
    def swap_case(values):
        def one(text):
            if text is None:
                return None
            return "".join(ch.upper() if ch.islower() else ch.lower() for ch in text)

        return values.map(one, na_action="ignore")

    return swap_case


def swap_case(column: Column | str) -> Column:
    """Swap the case of a string column character by character."""
    c = F.col(column) if isinstance(column, str) else column
    return make_swap_case()(c)


def register_swap_case(spark: SparkSession, name: str = "swap_case") -> str:
    """Register the case swap for SQL as ``name(text)``."""
    spark.udf.register(name, make_swap_case())
    return name
