"""Keyed upsert and insert-or-ignore between DataFrames, with a key-uniqueness check.

Both are one equi-join on the key (an anti join of the side that loses) plus a union, so the work is
a single shuffle of each side on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    pass


def assert_unique(df: DataFrame, keys: list[str], what: str = "input") -> None:
    """Raise when some key occurs more than once (checked with a grouped count, never collected)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what}: key {dict(zip(keys, dup[0][:len(keys)]))} occurs {dup[0]['count']} times")


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` replace target rows with the same key; new keys are added; others stay."""
    if target is None:
        return source
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_ignore(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key the target lacks are added; existing keys are kept as they are."""
    if target is None:
        return source
    new = source.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))
