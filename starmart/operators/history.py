"""Changes of records that arrive in successive extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.dedup import first_occurrence


def record_changes(records: DataFrame, key: str, values: Sequence[str], at: str, position: str = "ord") -> DataFrame:
    """Each ``key``'s first row in ``at`` order, and every later one that differs in ``values`` from the row just before.

    Returns ``key, at, *values, position``. Values compare exactly and nulls equal each other. Repeated rows of one
    ``at`` are one row, combined before the shuffle; a key then has one row per extract, so its window stays small.
    Values that return after a change are a change again, and a key's absence from an extract is none.
    """
    rows = first_occurrence(records, [key, at, *values], position)
    before = F.lag(F.struct(*values)).over(Window.partitionBy(key).orderBy(at, position))
    return rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct(*values))).drop("_before")
