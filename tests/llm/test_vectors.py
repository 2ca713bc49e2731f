"""Operators on embeddings against brute force, with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.near_vectors import near_vectors
from starmart.llm.top_k import top_k

ODD = [(900, None), (901, []), (902, [0.0] * 8), (903, [None] * 8), (904, [float("nan")] * 8), (905, [float("inf")] * 8), (906, [1.0, 2.0])]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((20, 8))
    rows = [(i, (centres[i % 20] + rng.standard_normal(8) * 0.15).tolist()) for i in range(400)]
    return rows, spark.createDataFrame([*rows, *ODD, (None, [1.0] * 8)], "vec_id long, embedding array<double>")


def test_links_match_all_pairs(vectors):
    rows, table = vectors
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    group = np.arange(len(x))
    while (new := np.where(linked, group[None, :], len(x)).min(axis=1, initial=len(x))).min() >= 0 and (new < group).any():
        group = np.minimum(group, new)
    got = {r.vec_id: r for r in near_vectors(table, block=16).collect()}
    assert [got[i].component_id for i in range(400)] == group.tolist()
    assert [got[i].n_links for i in range(400)] == linked.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept and got[i].component_id == i for i, _ in ODD)
    assert got[None].component_id is None
    assert near_vectors(table.limit(0)).count() == 0


def test_no_link_is_lost_among_crowded_vectors(spark):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    # Half of 8,000 vectors have a cosine of about 0.8 with each other; the last 1,000 are each close to one of them.
    x = unit(rng.standard_normal((8000, 64)))
    x[3000:] = unit(2 * unit(rng.standard_normal(64)) + x[3000:])
    x[7000:] = unit(x[3000:4000] + 0.322 * unit(rng.standard_normal((1000, 64))))
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    assert linked.sum() > 1000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(8000 + i, [1.0, 2.0, i / 100]) for i in range(3)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=3000).collect()}
    assert [got[i].n_links for i in range(8003)] == [*linked.sum(axis=1).tolist(), 2, 2, 2]
    assert all(got[i].component_id == got[j].component_id for i, j in np.argwhere(linked).tolist())


def test_top_k_matches_sorting(vectors):
    rows, table = vectors
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int)
    got = {}
    for r in top_k(table, F.col("vec_id") % 50 == 0, k=7, block=3).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = {q: x @ x[q] for q in range(0, 400, 50)}
    assert {q: v for q, v in got.items() if q < 400} == {
        q: sorted(((i, int(s[i])) for i in range(400) if i != q), key=lambda p: (-p[1], p[0]))[:7] for q, s in scores.items()
    }
    few = table.where("vec_id < 4")
    assert [r.rank for r in top_k(few, F.col("vec_id") == 0).collect()] == [1, 2, 3]
    assert top_k(table.limit(0), F.col("vec_id") == 0).count() == 0
