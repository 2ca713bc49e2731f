"""Stream sources, the first-seen aggregate and running a stream to completion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmart.sources.schemas import EXTRACT_SCHEMAS

# Stream order of a row: files in arrival order (modification time if that counts, then path), rows in file order.
ARRIVAL = ("_arrived_at", "_src_file", "_src_row")


def stream_extract(
    spark: SparkSession, folder: str, table: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read an extract as a stream of Parquet files.

    By default it is ``<folder>/<table>.parquet``, one file or a folder of part files, whose rows come in file
    order. With ``file_glob`` it is every file in ``folder`` that matches, in the order in which the files arrived.
    Every row carries its position in that order (``ARRIVAL`` columns).
    """
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make the path a pattern, which a stream needs to read a single file.
    df = reader.option("pathGlobFilter", file_glob).parquet(folder) if file_glob else reader.parquet(f"{folder.rstrip('/')}/{{{table}.parquet}}")
    arrived = F.col("_metadata.file_modification_time") if file_glob else F.lit(None).cast("timestamp")
    return df.select(
        *EXTRACT_SCHEMAS[table].names,
        arrived.alias("_arrived_at"),
        F.col("_metadata.file_path").alias("_src_file"),
        F.col("_metadata.row_index").alias("_src_row"),
    )


def first_seen_updates(stream: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[str] = ARRIVAL) -> DataFrame:
    """A streaming aggregate that remembers each key's first row, for ``outputMode("update")``.

    Per key the state holds the first row by ``order`` (``min_by``) and the first and latest
    micro-batch times the key was seen (``current_timestamp()`` is the batch time in a stream, and is
    restored on replay). Each batch emits the keys it touched; ``new_in_batch`` keeps those whose
    first row arrived in that batch. Everything runs in the JVM state store.
    """
    stamped = stream.withColumn("_seen_at", F.current_timestamp())
    return stamped.groupBy(*keys).agg(
        F.min_by(F.struct(*values), F.struct(*order)).alias("_first"),
        F.min("_seen_at").alias("_first_seen"),
        F.max("_seen_at").alias("_last_seen"),
    )


def new_in_batch(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of an update batch of ``first_seen_updates`` whose key was first seen in this batch."""
    return batch.where(F.col("_first_seen") == F.col("_last_seen")).select(*keys, "_first.*")


def run_to_completion(writer: DataStreamWriter, checkpoint: str, sink: str | None = None) -> None:
    """Process everything available now, then stop; a later run resumes from ``checkpoint``."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(sink) if sink else w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last epoch written as ``<folder>/epoch=<n>`` by a complete-mode stream."""
    df = spark.read.parquet(folder)
    last = df.select(F.max("epoch")).scalar()
    return df.where(F.col("epoch") == last).drop("epoch")


def write_epoch(folder: str):
    """A ``foreachBatch`` function writing each epoch's full result to its own folder (replays overwrite it)."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")

    return write


__all__ = [
    "ARRIVAL",
    "first_seen_updates",
    "latest_epoch",
    "new_in_batch",
    "run_to_completion",
    "stream_extract",
    "write_epoch",
]
