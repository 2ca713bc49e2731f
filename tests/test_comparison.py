"""Differences between versions of the warehouse, against a plain comparison of all rows."""

import os
import tempfile

import pytest

from starmart.plans import warehouse as WH
from starmart.plans.comparison import FACT_KEYS, compare_versions
from starmart.plans.schema import DIMENSIONS, FACTS, FOREIGN_KEYS, TABLES, primary_key


@pytest.fixture(scope="module")
def versions(spark, data_dir):
    """A published warehouse, and one with other surrogate keys for sellers, without some lines and with new prices."""
    root = tempfile.mkdtemp(prefix="starmart-compared-")
    WH.refresh(spark, os.path.join(data_dir, "sf0.001"), root, audit=False)
    published = WH.Warehouse(spark, root)
    old = {n: published.table(n) for n in (*DIMENSIONS, *FACTS)}
    new = dict(old)
    new["dim_seller"] = old["dim_seller"].selectExpr("seller_sk + 1000 AS seller_sk", "seller_id", "zip", "if(seller_sk = 3, 'elsewhere', city) AS city", "state")
    changed = old["fact_order_item"].where("order_item_sk % 10 != 0")
    new["fact_order_item"] = changed.selectExpr(*(
        {"seller_sk": "seller_sk + 1000 AS seller_sk", "price": "CAST(if(order_item_sk % 7 = 0, price + 1, price) AS DECIMAL(12,2)) AS price", "delay_days": "if(order_item_sk % 11 = 0, NULL, delay_days) AS delay_days"}.get(c, c)
        for c in changed.columns
    ))
    new["fact_review"] = old["fact_review"].where("score > 1")
    return old, new


def by_hand(old, new):
    counts = {}
    values = {side: {} for side in ("old", "new")}
    for side, tables in (("old", old), ("new", new)):
        for name in DIMENSIONS:
            values[side][name] = {r[0]: tuple(r)[1:] for r in tables[name].collect()}
    for name in DIMENSIONS:
        a, b = (list(values[side][name].values()) for side in ("old", "new"))
        counts[name, "added", "*"], counts[name, "removed", "*"] = len([r for r in b if r not in set(a)]), len([r for r in a if r not in set(b)])
    for name in FACTS:
        named = {c: d for f, c, d in FOREIGN_KEYS if f == name}
        sides = []
        for side, tables in (("old", old), ("new", new)):
            rows = [{c: values[side][named[c]][v] if c in named else v for c, v in r.asDict().items()} for r in tables[name].collect()]
            sides.append({tuple(r[k] for k in FACT_KEYS[name]): r for r in rows})
        a, b = sides
        counts[name, "added", "*"], counts[name, "removed", "*"] = len(b.keys() - a.keys()), len(a.keys() - b.keys())
        columns = [c.name for c in TABLES[name] if c.name not in (primary_key(name), *FACT_KEYS[name])]
        for c in columns:
            counts[name, "changed", c] = sum(a[k][c] != b[k][c] for k in a.keys() & b.keys())
        counts[name, "changed", "*"] = sum(any(a[k][c] != b[k][c] for c in columns) for k in a.keys() & b.keys())
    return counts


def compared(old, new):
    folder = tempfile.mkdtemp(prefix="starmart-changes-")
    return {tuple(r)[:3]: r.rows for r in compare_versions(old, new, folder).collect()}, folder


def test_counts_match_a_plain_comparison(spark, versions):
    found, folder = compared(*versions)
    assert found == by_hand(*versions)
    assert found["dim_seller", "added", "*"] == 1 and found["fact_order_item", "changed", "price"] > 0 < found["fact_order_item", "changed", "seller_sk"]
    changes = spark.read.parquet(f"{folder}/fact_order_item")
    assert changes.where("change = 'removed' AND old.order_item_sk % 10 = 0 AND new IS NULL").count() == found["fact_order_item", "removed", "*"]


def test_swapped_and_equal_versions(versions):
    old, new = versions
    forth, back = compared(old, new)[0], compared(new, old)[0]
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert forth == {(t, swap[k], c): n for (t, k, c), n in back.items()}
    assert set(compared(old, old)[0].values()) == {0}


def test_only_keys_that_changed_are_looked_up_for_facts(versions):
    from starmart.plans.comparison import _dimension, _renamed

    old, new = versions
    renamed = {n: _renamed(n, _dimension(n, old[n], new[n])) for n in ("dim_product", "dim_seller")}
    assert renamed["dim_product"].count() == 0
    assert renamed["dim_seller"].where("in_new").count() == renamed["dim_seller"].count() == new["dim_seller"].count()
