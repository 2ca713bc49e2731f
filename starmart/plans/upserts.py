"""Merging a new extract into an existing dimension, keeping existing keys.

Records compare exactly, nulls equal to nulls. Records already present keep their key and values; new
distinct records get keys continuing from the existing maximum, in file order of first occurrence.
The merge appends only the new rows to the dimension's folder, so applying the same extract again
appends nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.operators.dedup import first_occurrence
from starmart.operators.keys import dense_key


def new_dimension_rows(existing: DataFrame, incoming: DataFrame, key: str, cols: Sequence[str], position: str = "ord") -> DataFrame:
    """Distinct ``cols`` records of ``incoming`` absent from ``existing``, keyed after its maximum key."""
    cols = list(cols)
    fresh = first_occurrence(incoming.select(*cols, position), cols, position)
    old = existing.select(*cols).distinct()
    cond = [fresh[c].eqNullSafe(old[c]) for c in cols]
    missing = fresh.join(old, cond, "left_anti")
    base = existing.select(F.coalesce(F.max(key), F.lit(0))).scalar()
    keyed = dense_key(missing, "_new_key", position)
    return keyed.select((F.col("_new_key") + base).cast(existing.schema[key].dataType).alias(key), *cols)


def merge_into(existing_path: str, incoming: DataFrame, key: str, cols: Sequence[str], position: str = "ord") -> int:
    """Append the new records of ``incoming`` to the dimension stored at ``existing_path``; returns their count.

    The dimension's files are listed when the merge is planned, so the appended files are never read
    back by the same merge.
    """
    spark = incoming.sparkSession
    existing = spark.read.parquet(existing_path)
    new_rows = new_dimension_rows(existing, incoming, key, cols, position).select(*existing.columns)
    obs = Observation()
    new_rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(existing_path)
    return int(obs.get["rows"])


CUSTOMER_COLUMNS = ("customer_id", "zip", "city", "state")


def customer_records(customers: DataFrame) -> DataFrame:
    """Customer extract rows in dimension column names, with ``ord``."""
    return customers.select(
        "customer_id",
        F.col("customer_zip_code_prefix").alias("zip"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        "ord",
    )
