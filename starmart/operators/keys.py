"""Dense surrogate keys 1..N.

A global ``row_number()`` window sorts the whole table in one task, and
``monotonically_increasing_id`` leaves gaps. ``dense_key`` instead splits the ordering column into
fixed-width buckets, counts rows per bucket, prefix-sums the counts into offsets (one row per bucket) and
numbers rows inside each bucket. Every step is distributed; the only single-partition step is the prefix
sum over the bucket counts, one row per ``bucket_width`` positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import written

DEFAULT_BUCKET_WIDTH = 1 << 20


def dense_key(
    df: DataFrame,
    key: str,
    position: str,
    tiebreak: Sequence[str | Column] = (),
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    key_type: str = "int",
    materialize: bool = False,
) -> DataFrame:
    """Add ``key`` = 1..N in ``(position, *tiebreak)`` order, without gaps.

    ``position`` must be a non-negative long such as a source row position: rows per bucket are then
    bounded by ``bucket_width`` times the fan-out of equal positions, so no task holds an unbounded group.
    The key column is placed first.

    Numbering reads the rows twice (bucket counts, then numbering). With ``materialize`` the rows are
    first written to ``spark.checkpoint.dir`` as Parquet, so an expensive upstream plan (joins, shuffles)
    runs once instead of twice; this also cuts the lineage and survives lost executors.
    """
    bucket = F.floor(F.col(position) / F.lit(bucket_width)).cast("long")
    staged = df.withColumn("_key_bucket", bucket)
    if materialize:
        staged = written(staged, "to-number")
    counts = staged.groupBy("_key_bucket").agg(F.count(F.lit(1)).alias("_key_rows"))
    earlier = Window.orderBy("_key_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_key_bucket", F.coalesce(F.sum("_key_rows").over(earlier), F.lit(0)).alias("_key_offset")
    )
    within = Window.partitionBy("_key_bucket").orderBy(F.col(position), *tiebreak)
    numbered = staged.join(offsets, "_key_bucket").withColumn(
        key, (F.col("_key_offset") + F.row_number().over(within)).cast(key_type)
    )
    rest = [c for c in df.columns if c != key]
    return numbered.select(key, *rest)


def small_domain_key(
    df: DataFrame, key: str, order: Sequence[str | Column], key_type: str = "int"
) -> DataFrame:
    """Add ``key`` = 1..N in ``order`` for a table bounded by a vocabulary (statuses, currencies).

    Uses one global window, which is right only because the table does not grow with the data.
    """
    numbered = df.withColumn(key, F.row_number().over(Window.orderBy(*order)).cast(key_type))
    return numbered.select(key, *[c for c in df.columns if c != key])
