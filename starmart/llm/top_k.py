"""Exact top-k search by inner product, by distributed histogram selection.

Every query is scored against every vector, in packed blocks that a task multiplies as matrices. Only
histograms of scores are merged: each pass narrows the range that holds a query's k-th best score by a
factor of 256, until that score is known exactly. A last pass returns the scores above it and, among equal
ones, the smallest ids. No task or driver ever holds all vectors or all scores of a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import written

BINS = 256
_QUERIES = "block long, length int, query_ids binary, queries binary, lowest binary, wanted binary"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector`` with every component x as floor(scale * x), one row per id.

    Null vectors, null ids and vectors with null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(vectors: pd.Series) -> bytes:
    return np.stack(vectors.to_list()).astype(np.int64).tobytes()


def _pack(rows: int):
    """Pack a partition's vectors of equal length into rows of up to ``rows`` vectors."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(part), rows):
                    some = part.iloc[at : at + rows]
                    yield pd.DataFrame({"length": [length], "ids": [some["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [_matrix(some["vector"])]})

    return pack


def _scores(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and inner products; a query's own id is marked with the lowest integer."""
    ids, own = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
    x = np.frombuffer(row.vectors, np.int64).reshape(len(ids), -1)
    q = np.frombuffer(row.queries, np.int64).reshape(len(own), -1)
    largest = float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * x.shape[1]
    # Doubles hold these sums exactly below 2**53 and multiply much faster than integers.
    products = (q.astype(float) @ x.T.astype(float)).astype(np.int64) if largest < 2**53 else q @ x.T
    products[own[:, None] == ids[None, :]] = np.iinfo(np.int64).min
    return own, ids, products


def _histograms(width: int):
    """Per query, how many scores fall into each bin of ``width`` above its lowest candidate score."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                _, _, scores = _scores(row)
                lowest, wanted = np.frombuffer(row.lowest, np.int64), np.frombuffer(row.wanted, np.int64)
                inside = scores >= lowest[:, None]
                query, which = np.nonzero(inside)
                bins = (scores[query, which] - lowest[query]) // width
                low = bins < BINS
                counts = np.bincount(query[low] * BINS + bins[low], minlength=len(lowest) * BINS).reshape(-1, BINS)
                above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                # Bins below this block's own k-th score can't hold the k-th score of all blocks.
                query, bins = np.nonzero((counts > 0) & (above < wanted[:, None]))
                yield pd.DataFrame({"block": row.block, "length": row.length, "query": query, "bin": bins, "n": counts[query, bins]})

    return count


def _narrow(width: int):
    """Move each query's lowest candidate score up to the bin that holds its k-th best."""

    def narrow(asked: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        lowest, wanted = (np.frombuffer(asked[c].iloc[0], np.int64).copy() for c in ("lowest", "wanted"))
        found = np.zeros((len(lowest), BINS), np.int64)
        found[counts["query"], counts["bin"]] = counts["n"]
        down = found[:, ::-1].cumsum(axis=1)
        total = down[:, -1]
        target = np.minimum(wanted, total)
        at = (down < target[:, None]).sum(axis=1)
        some = total > 0
        at[~some] = BINS - 1
        above = np.where(at > 0, down[np.arange(len(at)), np.maximum(at - 1, 0)], 0)
        lowest += (BINS - 1 - at) * width
        wanted = np.where(some, target - above, 0)
        return asked.assign(lowest=[lowest.tobytes()], wanted=[wanted.astype(np.int64).tobytes()])

    return narrow


def _best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scores above each query's k-th best, and of those equal to it the wanted number of smallest ids."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            own, ids, scores = _scores(row)
            lowest, wanted = np.frombuffer(row.lowest, np.int64), np.frombuffer(row.wanted, np.int64)
            order = np.argsort(ids, kind="stable")
            ids, scores = ids[order], scores[:, order]
            equal = scores == lowest[:, None]
            keep = (scores > lowest[:, None]) | (equal & (equal.cumsum(axis=1) <= wanted[:, None]))
            query, which = np.nonzero(keep & (scores != np.iinfo(np.int64).min))
            yield pd.DataFrame({"query_id": own[query], "vec_id": ids[which], "score": scores[query, which]})


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, block: int = 1024) -> DataFrame:
    """The ``k`` best-scoring other vectors of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries by ``vec_id``. Scores are inner
    products of the vectors with components floor(``scale`` * x); equal scores rank by smaller id. Null vectors,
    null ids and vectors with null or non-finite components take no part. A repeated id counts once, with its
    smallest vector, and only vectors of equal length are compared. Queries with fewer than ``k`` others
    return all of them; an empty table gives an empty result. ``block`` is the number of queries, and a
    quarter of the number of vectors, that one task multiplies at a time.
    """
    every = whole_vectors(vectors, scale)
    queries = every.where(is_query)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    seen = every.agg(F.count(F.when(is_query, 1)).alias("queries"), F.max(square).alias("largest")).first()
    limit = int(seen["largest"] or 0) + 2  # no inner product exceeds the largest square norm
    passes = max(1, math.ceil(math.log(2 * limit + 1, BINS)))
    blocks = max(1, -(-seen["queries"] // block))

    def pack_queries(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        n = len(part)
        return pd.DataFrame(
            {
                "block": [part["block"].iloc[0]],
                "length": [part["length"].iloc[0]],
                "query_ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                "queries": [_matrix(part["vector"])],
                "lowest": [np.full(n, -limit, np.int64).tobytes()],
                "wanted": [np.full(n, k, np.int64).tobytes()],
            }
        )

    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    asked = written(
        queries.select(number, F.size("vector").alias("length"), "vec_id", "vector").groupBy("block", "length").applyInPandas(pack_queries, _QUERIES),
        "top-k-queries",
    )
    packed = written(every.mapInPandas(_pack(4 * block), "length int, ids binary, vectors binary"), "top-k-vectors")
    packed = packed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    for i in reversed(range(passes)):
        width = BINS**i
        counts = packed.join(asked, ["block", "length"]).mapInPandas(_histograms(width), "block long, length int, query long, bin long, n long")
        counts = counts.groupBy("block", "length", "query", "bin").agg(F.sum("n").alias("n"))
        narrowed = asked.groupBy("block", "length").cogroup(counts.groupBy("block", "length")).applyInPandas(_narrow(width), _QUERIES)
        asked = written(narrowed, "top-k-queries")
    best = packed.join(asked, ["block", "length"]).mapInPandas(_best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
