"""Raw extracts delivered as delimited text files.

Files are headed, UTF-8 (a byte-order mark is allowed and belongs to the header), with text quoted and
inner quotes doubled. An empty unquoted field is null; a quoted empty field is empty text. Each table is
read with its declared schema and gets ``ord``, its 0-based record position in file order.

Text scans have no row index, so the position is rebuilt from each record's split (file and block
start) and its order inside the split: rows are counted per split, the counts are prefix-summed into
split offsets (one row per split), and rows are numbered as their split is read, without a shuffle.
Any quoted text may hold line breaks, which keeps each file in one split: deliver large tables as many
files, or promise that there are none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.sources.extracts import MAX_BROADCAST_FILES
from starmart.sources.schemas import EXTRACT_SCHEMAS

# Never found in the data, so only empty *unquoted* fields read as null.
_NULL_SENTINEL = "\u0000"

# Field separators that differ from a comma.
SEPARATORS = {"inflation": ";"}


def csv_options(table: str, line_breaks: bool = True) -> dict[str, str]:
    return {
        "header": "true",
        "sep": SEPARATORS.get(table, ","),
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "multiLine": "true" if line_breaks else "false",
        "nullValue": _NULL_SENTINEL,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        "dateFormat": "yyyy-MM-dd",
        "mode": "FAILFAST",
    }


def read_csv_positioned(
    spark: SparkSession, path: str, table: str, position: str = "ord", null_tokens: tuple[str, ...] = (), line_breaks: bool = True
) -> DataFrame:
    """Read one extract's text file(s) with the declared schema and add its record position.

    ``null_tokens`` (such as ``("NA", "N/A")``) turns those exact text values into nulls, for
    deliveries that write missing values as tokens; by default text is kept exactly as delivered.
    ``line_breaks=False`` promises that no quoted text holds a line break, so that large files can be split.
    """
    schema = EXTRACT_SCHEMAS[table]
    df = spark.read.options(**csv_options(table, line_breaks)).schema(schema).csv(path)
    cols = [
        F.when(F.col(f.name).isin(*null_tokens), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if null_tokens and f.dataType.simpleString() == "string"
        else F.col(f.name)
        for f in schema.fields
    ]
    located = df.select(*cols, F.col("_metadata.file_path").alias("_src_file"), F.col("_metadata.file_block_start").alias("_src_block"))
    counts = located.groupBy("_src_file", "_src_block").agg(F.count(F.lit(1)).alias("_src_rows"))
    earlier = Window.orderBy("_src_file", "_src_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_src_file", "_src_block", F.coalesce(F.sum("_src_rows").over(earlier), F.lit(0)).alias("_src_offset")
    )
    if len(df.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    numbered = located.mapInArrow(_number_in_split, StructType([*located.schema, StructField("_src_row", LongType())]))
    return numbered.join(offsets, ["_src_file", "_src_block"]).select(
        *schema.names, (F.col("_src_offset") + F.col("_src_row")).cast("long").alias(position)
    )


def _number_in_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's place in its split, from 0. A task reads its splits one after another, each in file order."""
    last, held = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        files, blocks = batch.column("_src_file"), batch.column("_src_block")
        codes, starts = files.dictionary_encode().indices.to_numpy(), blocks.to_numpy()
        first = np.concatenate(([0], 1 + np.flatnonzero((np.diff(codes) != 0) | (np.diff(starts) != 0))))
        sizes = np.diff(first, append=batch.num_rows)
        before = np.zeros(len(first), np.int64)
        before[0] = held if last == (files[0].as_py(), starts[0]) else 0
        place = np.arange(batch.num_rows) + np.repeat(before - first, sizes)
        last, held = (files[-1].as_py(), starts[-1]), int(place[-1]) + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=[*batch.schema.names, "_src_row"])


def stage_csv_extracts(spark: SparkSession, csv_root: str, staging_root: str, tables) -> dict[str, DataFrame]:
    """Read ``<csv_root>/<table>.csv`` for each table and stage it as typed Parquet with ``ord``."""
    staged = {}
    for t in tables:
        path = f"{staging_root.rstrip('/')}/{t}"
        read_csv_positioned(spark, f"{csv_root.rstrip('/')}/{t}.csv", t).write.mode("overwrite").parquet(path)
        staged[t] = spark.read.parquet(path)
    return staged


def round_trip_report(originals: dict[str, DataFrame], reread: dict[str, DataFrame], position: str = "ord") -> DataFrame:
    """Per table: rows read back and rows that differ from the original at the same position.

    A row differs when it is missing on either side or any column is not null-safe equal.
    """
    out = None
    for t, back in reread.items():
        cols = [c for c in EXTRACT_SCHEMAS[t].names]
        a = originals[t].select(*cols, position).alias("a")
        b = back.select(*cols, position).alias("b")
        same = F.lit(True)
        for c in cols:
            same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        joined = a.join(b, F.col(f"a.{position}") == F.col(f"b.{position}"), "full_outer")
        part = joined.agg(
            F.count(F.col(f"b.{position}")).alias("rows"),
            F.count_if(F.col(f"a.{position}").isNull() | F.col(f"b.{position}").isNull() | ~same).alias("mismatches"),
        ).select(F.lit(t).alias("table_name"), F.col("rows").cast("bigint"), F.col("mismatches").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out
