import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators import dense_key, fill_forward_backward, first_occurrence, keep_first, preview, running_product
from starmart.operators.graph import bipartite_components
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.series import date_spine


def test_dense_key_is_one_to_n_in_position_order_across_buckets(spark):
    positions = random.Random(7).sample(range(10_000), 500)
    df = spark.createDataFrame([(p, f"v{p}") for p in positions], "ord long, v string").repartition(7)
    got = dense_key(df, "k", "ord", bucket_width=64).collect()
    assert sorted(r.k for r in got) == list(range(1, 501))
    by_pos = sorted(got, key=lambda r: r.ord)
    assert [r.k for r in by_pos] == list(range(1, 501))


def test_dense_key_tiebreak_orders_equal_positions(spark):
    df = spark.createDataFrame([(5, 2), (5, 1), (1, 9)], "ord long, c int")
    got = {(r.ord, r.c): r.k for r in dense_key(df, "k", "ord", tiebreak=["c"]).collect()}
    assert got == {(1, 9): 1, (5, 1): 2, (5, 2): 3}


def test_first_occurrence_keeps_first_position_and_treats_nulls_equal(spark):
    rows = [(0, "b", None), (1, "a", "x"), (2, "b", None), (3, "a", "x"), (4, "a", None)]
    df = spark.createDataFrame(rows, "ord long, k string, v string")
    got = {tuple(r) for r in first_occurrence(df, ["k", "v"]).collect()}
    assert got == {("b", None, 0), ("a", "x", 1), ("a", None, 4)}
    again = first_occurrence(first_occurrence(df, ["k", "v"]), ["k", "v"])
    assert {tuple(r) for r in again.collect()} == got


def test_keep_first_takes_lowest_order(spark):
    df = spark.createDataFrame([("o1", 3, 2), ("o1", 1, 5), ("o2", 2, 1), ("o1", 1, 4)], "k string, o int, t int")
    got = sorted(tuple(r) for r in keep_first(df, ["k"], ["o", "t"]).collect())
    assert got == [("o1", 1, 4), ("o2", 2, 1)]


def test_fill_forward_then_backward(spark):
    # Sunday..Thursday with quotes on Monday (1.2) and Wednesday (1.3).
    days = [dt.date(2017, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    quotes = {days[1]: 1.2, days[3]: 1.3}
    df = spark.createDataFrame([(d, quotes.get(d)) for d in days], "d date, rate double")
    got = [r.rate for r in fill_forward_backward(df, ["rate"], "d").orderBy("d").collect()]
    assert got == [1.2, 1.2, 1.2, 1.3, 1.3]


def test_running_product_matches_sequential_product(spark):
    df = spark.createDataFrame([(1, 1.1), (2, 1.1), (3, 0.5)], "p int, f double")
    got = [r.c for r in df.select("p", running_product("f", "p").alias("c")).orderBy("p").collect()]
    assert got == [1.1, 1.1 * 1.1, 1.1 * 1.1 * 0.5]


def test_date_spine_rejects_reversed_bounds(spark):
    assert date_spine(spark, "2020-01-01", "2020-01-03").count() == 3
    try:
        date_spine(spark, "2020-01-03", "2020-01-01")
    except ValueError:
        pass
    else:
        raise AssertionError("reversed bounds accepted")


def _nearest_rank(values, num, den):
    v = sorted(values)
    k = -(-len(v) * num // den)
    return v[k - 1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.floats(-50, 500, allow_nan=False)), min_size=1, max_size=60))
def test_exact_quantiles_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90) for r in exact_quantiles(df, ["g"], "v", [("p50", 1, 2), ("p90", 9, 10)], 7.0).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    want = {g: (len(vs), _nearest_rank(vs, 1, 2), _nearest_rank(vs, 9, 10)) for g, vs in groups.items()}
    assert got == want


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, p in edges:
        parent[find(("s", s))] = find(("p", p))
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        label = min(n[1] for n in members if n[0] == "s")
        for n in members:
            out[n] = label
    return out


def test_bipartite_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"s{rnd.randrange(30)}", f"p{rnd.randrange(60)}") for _ in range(70)]
    edges += [("s99", "p99"), ("s98", "p99"), ("s98", "p97"), ("s0", "s0")]  # a chain and an id shared by both sides
    df = spark.createDataFrame(edges, "seller string, product string")
    left, right = bipartite_components(df, "seller", "product")
    got = {("s", r.node_id): r.component for r in left.collect()}
    got.update({("p", r.node_id): r.component for r in right.collect()})
    assert got == _union_find_components(edges)


def test_preview_takes_lowest_keys(spark):
    df = spark.range(1000).selectExpr("(id * 7919) % 1000 AS k").repartition(5)
    assert [r.k for r in preview(df, "k", 5).collect()] == [0, 1, 2, 3, 4]
