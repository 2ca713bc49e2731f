"""Looking at tables: the first rows in key order."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the lowest ``key`` (a per-partition top-n, then a merge; no full sort)."""
    return df.orderBy(key).limit(n)
