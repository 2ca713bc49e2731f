"""De-duplication that keeps the first occurrence in source order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_occurrence(df: DataFrame, cols: Sequence[str], position: str = "ord") -> DataFrame:
    """One row per distinct ``cols`` tuple with ``position`` = its first position.

    Nulls compare equal to nulls and doubles by value, as in SQL ``GROUP BY``. The aggregate combines
    map-side, so a tuple repeated a billion times costs one row per map task in the shuffle.
    """
    return df.groupBy(*cols).agg(F.min(position).alias(position))


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], rank_col: str = "_first"
) -> DataFrame:
    """The first row of each ``keys`` group in ``order``.

    ``row_number() = 1`` plans as a partial ``WindowGroupLimit`` before the shuffle, so each map task
    forwards at most one row per key and a hot key cannot swamp one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)
