"""Tag rows with facts taken from the path of the file they were read from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def source_path() -> Column:
    """The source file URI of each row (file sources only)."""
    return F.col("_metadata.file_path")


def file_name(path: Column) -> Column:
    """Last path segment, indexed from the end so the URI form does not matter."""
    return F.element_at(F.split(path, "/"), -1)


def path_key(path: Column, key: str, cast: str = "bigint") -> Column:
    """The value of a ``key=value`` path segment."""
    return F.regexp_extract(path, f"(?:^|/){key}=([^/]*)", 1).try_cast(cast)


def relative_to(path: Column, root: str) -> Column:
    """The part of a file URI after ``root`` (given as a path or URI)."""
    from tablekit.session import local_path

    marker = local_path(root).rstrip("/") + "/"
    return F.substring_index(path, marker, -1)


def with_lineage(df: DataFrame, keys: dict[str, str] | None = None) -> DataFrame:
    """Add ``file_name`` and the given ``{column: path key}`` values from each row's file."""
    path = source_path()
    cols = {"file_name": file_name(path)}
    for name, key in (keys or {}).items():
        cols[name] = path_key(path, key)
    return df.withColumns(cols)


def split_part(text: Column, pattern: str, index: int) -> Column:
    """The ``index``-th piece (zero-based; negative counts from the end) of text split
    on a regular expression, or NULL when there are fewer pieces."""
    parts = F.split(text, pattern)
    if index >= 0:
        return F.get(parts, index)
    return F.get(parts, F.size(parts) + index)
