"""Positioned reads of the raw extracts.

Several rules of the star schema depend on file order: surrogate keys follow the first occurrence of a
record, and the facts keep the first line of an order line. Spark scans have no order, so every extract
is read with an explicit ``ord`` column: the 0-based position of the row in the table's file order
(files in path order, rows in file order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The eleven raw extracts, in the order the jobs receive them.
EXTRACT_TABLES = (
    "order_headers",
    "order_items",
    "payments",
    "reviews",
    "customers",
    "geolocation",
    "products",
    "sellers",
    "category_names",
    "inflation",
    "rate_payloads",
)

# Above this many input files the per-file offset table is joined by shuffle instead of broadcast.
MAX_BROADCAST_FILES = 200_000


def read_positioned(spark: SparkSession, path: str, position: str = "ord") -> DataFrame:
    """Read a Parquet table and add ``position``: the row's 0-based index in file order.

    For one file the position is the Parquet row index. For many files, per-file row counts are
    prefix-summed into offsets. Counting reads only row-group footers, and the offset table has one
    row per file; its size is checked against ``MAX_BROADCAST_FILES`` before it is broadcast.
    """
    df = spark.read.parquet(path)
    cols = [F.col(c) for c in df.columns]
    files = df.inputFiles()
    if len(files) <= 1:
        return df.select(*cols, F.col("_metadata.row_index").cast("long").alias(position))

    located = df.select(
        *cols,
        F.col("_metadata.file_path").alias("_src_file"),
        F.col("_metadata.row_index").alias("_src_row"),
    )
    counts = located.groupBy("_src_file").agg(F.count(F.lit(1)).alias("_src_rows"))
    before = Window.orderBy("_src_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_src_file", F.coalesce(F.sum("_src_rows").over(before), F.lit(0)).alias("_src_offset")
    )
    if len(files) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return located.join(offsets, "_src_file").select(
        *cols, (F.col("_src_offset") + F.col("_src_row")).cast("long").alias(position)
    )


class Extracts:
    """The raw extracts of one delivery, stored as ``<root>/<table>.parquet``.

    ``table(name)`` returns the extract with its ``ord`` column. Reads are lazy and cheap to repeat:
    Catalyst prunes unused columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str, position: str = "ord"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.position = position

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str, positioned: bool = True) -> DataFrame:
        if positioned:
            return read_positioned(self.spark, self.path(name), self.position)
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in EXTRACT_TABLES:
            return self.table(name)
        raise AttributeError(name)
