"""Near-duplicate documents by SetSketch registers, banding and exact verification.

A document is its set of word shingles. Its sketch has registers that hold exponentially spaced, truncated
minima of hashed shingles: sketches of unions are register-wise maxima, and two registers agree with a
probability close to the sets' Jaccard similarity. Documents that agree in all registers of a band meet in
one bucket. There, similarities are estimated from how many registers are greater, smaller and equal, by
maximum likelihood for the known set sizes; pairs that may reach the threshold are verified on their full
sets. Only links that connect something new leave a bucket, so large groups don't produce all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import mix, shingle_sets, utf8
from starmart.operators.graph import connected_components
from starmart.session import written

_SPACING = 1.001
_RATE = 20.0
_TOP = (1 << 16) - 1


def registers(shingles: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """SetSketch registers of several non-empty sets that lie one after the other: sets x ``count``.

    A register is floor(1 - log(h) / log(1.001)), cut to 16 bits, where h is the least of the set's hash
    values, exponentially distributed with rate 20.
    """
    rng = np.random.default_rng(2021)
    factors = rng.integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, count, dtype=np.uint32)
    first = np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(sizes), count), np.uint32)
    for i in range(count if len(sizes) else 0):
        least[:, i] = np.minimum.reduceat((short ^ shifts[i]) * factors[i], first)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / _RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(_SPACING)), 0, _TOP).astype(np.uint16)


def likely_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set with others, as most likely for their registers and known sizes.

    The closed form holds for registers spaced as finely as these.
    """
    greater, smaller = (one > others).sum(axis=1), (one < others).sum(axis=1)
    equal = others.shape[1] - greater - smaller
    u, v = size / (size + sizes), sizes / (size + sizes)
    a, b = u * u * (equal + smaller), v * v * (equal + greater)
    root = np.sqrt((a - b) ** 2 + 4.0 * greater * smaller * u * u * v * v)
    return np.clip((a + b - root) / (2 * others.shape[1] * u * v), 0, 1)


def bands_for(threshold: float, rows: int, missed: float = 1e-5) -> int:
    """Bands of ``rows`` registers that miss a pair at the threshold with a probability of at most ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - threshold**rows))


def _signatures(width: int, rows: int, bands: int):
    """Per document: set size, a digest of its set, and one key per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            for at in range(0, len(texts), 256):
                shingles, sizes = shingle_sets(texts[at : at + 256], width)
                some = sizes > 0
                keys = np.zeros((len(sizes), bands), np.uint64)
                own = registers(shingles, sizes[some], rows * bands).astype(np.uint64).reshape(-1, bands, rows)
                key = np.arange(bands, dtype=np.uint64)[None, :].repeat(len(own), 0)
                for i in range(rows):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + own[:, :, i])
                keys[some] = key
                digests = np.zeros((2, len(sizes)), np.uint64)
                first = np.concatenate(([0], np.cumsum(sizes[some])[:-1])).astype(np.int64)
                if some.any():
                    digests[0, some] = np.bitwise_xor.reduceat(mix(shingles + np.uint64(1)), first)
                    digests[1, some] = np.add.reduceat(mix(shingles ^ np.uint64(0xABCDEF)), first)
                flat = pa.array(keys.reshape(-1).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands), flat)
                columns = [batch.column(0).slice(at, 256), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "digest2", "bands"])

    return sign


def _links(width: int, threshold: tuple[int, int], rows: int, bands: int, margin: float):
    """Links that connect one bucket's documents, found on their whole texts."""
    part, whole = threshold

    def link(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        shingles, sizes = shingle_sets(utf8(table["text"].combine_chunks()), width)
        order = np.lexsort((ids, sizes))
        ends = np.cumsum(sizes)
        sets = [shingles[ends[i] - sizes[i] : ends[i]] for i in order]
        ids, sizes = ids[order], sizes[order]
        sketches = registers(np.concatenate(sets), sizes, rows * bands)
        group = np.arange(len(ids))
        pairs = []
        for i in range(len(ids) - 1):
            # Sets of very different sizes can't be similar; sizes rise, so candidates follow one another.
            last = np.searchsorted(sizes, sizes[i] * whole // part, side="right")
            later = np.arange(i + 1, last)
            later = later[group[later] != group[i]]
            if not len(later):
                continue
            likely = likely_similarity(sketches[i], sizes[i], sketches[later], sizes[later])
            for j in later[np.argsort(-likely, kind="stable")][: (likely >= part / whole - margin).sum()]:
                if group[i] != group[j]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if whole * shared >= part * (sizes[i] + sizes[j] - shared):
                        group[group == group[j]] = group[i]
                        pairs.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([int(a) for a, _ in pairs], pa.int64()), "b": pa.array([int(b) for _, b in pairs], pa.int64())})

    return link


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: tuple[int, int] = (80, 100),
    rows: int = 6,
    margin: float = 0.13,
    block: int = 2000,
    block_shingles: int = 4_000_000,
) -> DataFrame:
    """Groups of documents connected by similar sets of ``width``-word shingles.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``. Two documents are linked if
    shared / all shingles is at least ``threshold``, a fraction of whole numbers. ``component_id`` is the smallest
    id that a document reaches by links, and ``kept`` marks the document with that id.

    A text with fewer words than ``width`` has one shingle; null, empty and blank texts have none and stand
    alone. Rows that share an id count as one document for links. Rows without an id get a null
    ``component_id``, are kept and link nothing. A bucket with more than ``block`` documents or ``block_shingles``
    shingles is compared block by block in separate tasks.
    """
    bands = bands_for(threshold[0] / threshold[1], rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = written(
        texts.mapInArrow(
            _signatures(width, rows, bands), "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>"
        ),
        "signatures",
    )
    same = ["n_shingles", "digest", "digest2"]
    linked = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    # Equal sets form a class, and its smallest id stands for it from here on.
    classes = linked.groupBy(*same).agg(F.min("doc_id").alias("doc_id"))
    first = linked.join(classes.select("doc_id", *same), ["doc_id", *same], "left_semi").dropDuplicates(["doc_id", *same])
    keyed = written(first.select("doc_id", "n_shingles", F.explode("bands").alias("band")), "bands")
    buckets = (
        keyed.groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.sum("n_shingles").alias("shingles"),
            F.bit_xor(F.xxhash64("doc_id")).alias("who"),
            F.min("doc_id").alias("least"),
        )
        .where(F.col("members") > 1)
        .groupBy("members", "shingles", "who", "least")  # buckets with the same members need one visit
        .agg(F.min("band").alias("band"))
    )
    parts = F.ceil(F.greatest(F.col("members") / block, F.col("shingles") / block_shingles)).cast("int")
    members = keyed.select("doc_id", "band").join(buckets.select("band", parts.alias("parts")), "band")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.select("doc_id", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    found = (
        members.join(texts, "doc_id")
        .groupBy("band", "i", "j")
        .applyInArrow(_links(width, threshold, rows, bands, margin), "a long, b long")
    )
    classes_of = linked.join(classes.withColumnRenamed("doc_id", "class_id"), same).select("doc_id", "class_id")
    repeats = classes_of.where(F.col("doc_id") != F.col("class_id")).select(F.col("class_id").alias("a"), F.col("doc_id").alias("b"))
    components = connected_components(found.unionByName(repeats))
    component = F.coalesce("component", "doc_id")
    return signed.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
