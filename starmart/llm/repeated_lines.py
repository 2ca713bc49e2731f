"""Drop lines that many documents share, such as menus and legal notices.

Lines are compared by 128-bit hashes of their trimmed, lower-cased text. The hashes are dealt to ranges and
sorted, with the largest document id first, so that reading them in order meets a line's first occurrence,
which stays, before its repeats. What leaves the readers is one compressed bitmap per document, not its text.

A range may end within a line's occurrences, and so may a batch inside it. Where a batch alone can't tell whether
a line stays, its totals over all batches decide. That concerns two lines a batch, and of a frequent line only the
first document in each batch: a line in a third of all documents fills many ranges and meets in no task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import written


def _line_hashes(shortest: int):
    """One row for every line whose trimmed text has at least ``shortest`` characters."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, lines, counts = [], [], []
            for text in batch.column(2).cast(pa.binary()).to_pylist():
                before = len(lines)
                for number, line in enumerate((text or b"").lower().split(b"\n")):
                    key = line.strip()
                    if len(key) >= shortest and (key.isascii() or len(key.decode()) >= shortest):
                        hashes.append(xxhash.xxh3_128_digest(key))
                        lines.append(number)
                counts.append(len(lines) - before)
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            row = pa.array(np.repeat(np.arange(len(counts)), counts))
            arrays = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(row), batch.column(1).take(row), pa.array(lines, pa.int32())]
            yield pa.RecordBatch.from_arrays(arrays, names=["high", "low", "doc_id", "digest", "line"])

    return find


def _repeats(documents: int):
    """Lines to drop, without hashes, and undecided ones, with hashes; their ``held`` adds up to each line's documents."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            known = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column(2).fill_null(0).to_numpy()
            starts = np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
            fresh = starts.copy()
            fresh[1:] |= (ids[1:] != ids[:-1]) | (known[1:] != known[:-1])
            if last == (high[0], low[0], ids[0], known[0]):
                fresh[0] = False
            last = (high[-1], low[-1], ids[-1], known[-1])
            line = np.cumsum(starts) - 1
            held = np.add.reduceat(fresh.astype(np.int64), np.flatnonzero(starts))
            seen = np.cumsum(fresh)
            later = seen > seen[np.flatnonzero(starts)][line]  # not in the first document of its line
            gone = later & (held[line] >= documents)
            out = np.flatnonzero(gone | (line == 0) | (line == line[-1]))
            hidden = gone[out]
            yield pa.RecordBatch.from_arrays(
                [pa.array(high[out], mask=hidden), pa.array(low[out], mask=hidden), *(batch.column(i).take(pa.array(out)) for i in (2, 3, 4)), pa.array(np.where(starts, held[line], 0)[out])],
                names=["high", "low", "doc_id", "digest", "line", "held"],
            )

    return stream


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for lines in batch.column(2):
            dropped = lines.values.to_numpy()
            keep = np.ones(dropped.max() // 8 * 8 + 8, bool)  # whole bytes
            keep[dropped] = False
            found.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], names=["doc_id", "digest", "keep"])


def line_bitmaps(docs: DataFrame, shortest: int = 40, documents: int = 5) -> DataFrame:
    """Which lines to keep of each document that has lines to drop: ``doc_id, digest, keep``.

    A line with at least ``shortest`` characters, outer white space aside, that at least ``documents`` documents
    hold stays only in the one with the largest id, there as often as it occurs. ``keep`` has one bit per line up
    to the last dropped one or a little further, lowest bit first, compressed with zlib; later lines stay. ``digest`` is the text's
    ``xxhash64``, so that rows with one id and different texts have bitmaps of their own. Rows that share an
    id count as one document, and so do all rows without an id, which comes after all others. Null and empty texts have
    nothing to drop; an empty table gives no bitmaps.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), F.col("text").cast("string").alias("text"))
    hashes = named.mapInArrow(_line_hashes(shortest), "high long, low long, doc_id long, digest long, line int")
    order = ["high", "low", F.desc_nulls_last("doc_id")]
    ranges = hashes.repartitionByRange(*order).sortWithinPartitions(*order, "digest", "line")
    found = written(
        ranges.mapInArrow(_repeats(documents), "high long, low long, doc_id long, digest long, line int, held long"), "repeated-lines"
    )
    open_ = found.where(F.col("high").isNotNull())
    totals = open_.groupBy("high", "low").agg(F.sum("held").alias("total"), F.max("doc_id").alias("largest")).where(F.col("total") >= documents)
    late = open_.join(totals, ["high", "low"]).where(~F.col("doc_id").eqNullSafe(F.col("largest")))
    dropped = found.where(F.col("high").isNull()).select("doc_id", "digest", "line").unionByName(late.select("doc_id", "digest", "line"))
    # Equal rows report the same lines, so a line may come more than once.
    lists = dropped.groupBy("doc_id", "digest").agg(F.collect_list("line").alias("lines"))
    return lists.mapInArrow(_bitmaps, "doc_id long, digest long, keep binary")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, gone = [], [], []
        for text, keep in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
            total, kept = (text or b"").count(b"\n") + 1, text
            if keep is not None:
                lines = text.split(b"\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")[:total].tolist()
                stay = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :]
                kept = b"\n".join(stay)
                gone.append(total - len(stay))
            else:
                gone.append(0)
            texts.append(kept), totals.append(total)
        arrays = [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "text", "n_lines", "n_dropped"])


def without_repeated_lines(docs: DataFrame, shortest: int = 40, documents: int = 5) -> DataFrame:
    """The texts without the lines that ``line_bitmaps`` drops: ``doc_id, text, n_lines, n_dropped``.

    One row per row of ``docs``; ``n_lines`` counts lines before dropping, 1 for null and empty texts.
    """
    bitmaps = line_bitmaps(docs, shortest, documents).withColumnsRenamed({"doc_id": "_id", "digest": "_digest"})
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_digest"))
    joined = named.join(bitmaps, same, "left").select("doc_id", "text", "keep")
    return joined.mapInArrow(_apply, "doc_id long, text string, n_lines long, n_dropped long")
