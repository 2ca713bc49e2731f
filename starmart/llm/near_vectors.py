"""Near-duplicate embeddings by comparing all of them.

Vectors are dealt into blocks by a hash of their id, and every pair of blocks is multiplied as matrices in a
task of its own, so no link is missed however dense the vectors lie. From each pair of blocks come only the
number of links per vector and as many links as it takes to connect the same vectors; these give the groups.
Work grows with the square of the number of vectors, and data sent between tasks with the number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.session import written


def _unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors as bytes of doubles of length 1; vectors that can't be compared are left out."""
    for batch in batches:
        kept, ids = [], []
        for vec_id, values in zip(batch["vec_id"], batch["embedding"], strict=True):
            if values is None or not len(values):
                continue
            x = np.asarray(values, dtype=np.float64)
            top = np.abs(x).max()
            if np.isfinite(top) and top > 0:
                x = x / top
                kept.append((x / math.sqrt(x @ x)).tobytes()), ids.append(vec_id)
        yield pd.DataFrame({"vec_id": ids, "unit": kept, "length": [len(k) // 8 for k in kept]})


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "length": [rows["length"].iloc[0]],
            "part": [rows["part"].iloc[0]],
            "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
            "units": [b"".join(rows["unit"])],
        }
    )


def _compare(threshold: float, strip: int = 256):
    """Compare two blocks, or one with itself.

    Returns each linked vector with itself and its number of links, and links with 0 that connect what is linked.
    """

    def compare(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        if len(blocks) == 1 and key[1] != key[2]:  # the other block has no vectors of this length
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        own = [np.frombuffer(i, np.int64) for i in blocks["ids"]]
        x, y = (np.frombuffer(blocks["units"].iloc[k], np.float64).reshape(len(own[k]), -1) for k in (0, -1))
        ids = np.concatenate(own)
        first = len(ids) - len(y)  # place of the second block; 0 if there is one
        group, n, links = np.arange(len(ids)), np.zeros(len(ids), np.int64), []
        for at in range(0, len(x), strip):
            close = x[at : at + strip] @ y.T >= threshold
            if not first:
                close = np.tril(close, at - 1)  # each pair once
            for one in np.flatnonzero(close.any(axis=1)):
                others = np.flatnonzero(close[one]) + first
                one += at
                n[one] += len(others)
                n[others] += 1
                new = others[group[others] != group[one]]
                if len(new):
                    groups, which = np.unique(group[new], return_index=True)
                    links += [(ids[one], ids[k], 0) for k in new[which]]
                    group[np.isin(group, groups)] = group[one]
        some = n > 0
        counts = pd.DataFrame({"a": ids[some], "b": ids[some], "n": n[some]})
        return pd.concat([counts, pd.DataFrame(links, columns=["a", "b", "n"], dtype="int64")])

    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.95, block: int = 8192) -> DataFrame:
    """Groups of vectors connected by a cosine of at least ``threshold``, computed in double precision.

    Returns one row per row of ``vectors`` (``vec_id, embedding``): ``vec_id, n_links, component_id, kept``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id within reach, and
    ``kept`` marks the vector with that id. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, and neither do vectors of different lengths. A repeated id counts once, with
    its smallest vector; rows without an id get a null ``component_id`` and are kept.

    ``block`` is about how many vectors of up to 64 components a task compares with as many others; of longer
    vectors it takes fewer. It changes no result.
    """
    named = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = named.where(F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull()))
    units = usable.mapInPandas(_unit, "vec_id long, unit binary, length int").groupBy("vec_id").agg(F.min(F.struct("unit", "length")).alias("v"))
    units = written(units.select("vec_id", "v.unit", "v.length"), "units")
    size = units.agg(F.sum(F.greatest("length", F.lit(64)).cast("long"))).first()[0] or 0
    parts = max(1, -(-size // (64 * block)))
    dealt = units.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    blocks = written(dealt.groupBy("length", "part").applyInPandas(_pack, "length int, part long, ids binary, units binary"), "blocks")
    met = blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    both = met.groupBy("length", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    links = written(both.applyInPandas(_compare(threshold), "a long, b long, n long"), "links")

    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("links"))
    components = connected_components(links.select("a", "b")).select(F.col("node").alias("vec_id"), F.col("component").alias("found"))
    component = F.coalesce("found", "vec_id")
    return named.select("vec_id").join(counts.join(components, "vec_id"), "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
