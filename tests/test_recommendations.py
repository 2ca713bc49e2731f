"""Recommendations recover groups of products that the same people buy."""

import contextlib
import io

import numpy as np
import pytest

from starmart.plans.recommendations import product_recommendations, purchases


@pytest.fixture(scope="module")
def bought(spark):
    """Made-up buyers: each buys 5 of the 12 products of one of four groups; one only bought what they disliked."""
    rng = np.random.default_rng(3)
    rows = [(f"u{i}", f"p{i % 4}-{k}", 1.0, 5 * i + j) for i in range(240) for j, k in enumerate(rng.choice(12, 5, replace=False))]
    rows.append(("sad", "p0-1", -1.0, 5 * 240))
    return spark.createDataFrame(rows, "customer_unique_id string, product_id string, liking float, ord long")


def test_people_are_offered_new_products_of_their_group(bought):
    found = product_recommendations(bought, count=3, segments=6, shortlist=24).collect()
    own = {(r.customer_unique_id, r.product_id) for r in bought.collect()}
    assert not own & {(r.customer_unique_id, r.product_id) for r in found}
    people = {r.customer_unique_id for r in found}
    assert len(people) >= 240 and len({(r.customer_unique_id, r["rank"]) for r in found}) == len(found)
    fits = [int(r.customer_unique_id[1:]) % 4 == int(r.product_id[1]) for r in found if r.customer_unique_id != "sad"]
    assert np.mean(fits) > 0.95
    scores = {(r.customer_unique_id, r["rank"]): r.score for r in found}
    assert all(scores[u, r] >= scores.get((u, r + 1), 0) > -1 for u, r in scores)


def test_persons_are_not_shuffled_with_their_shortlist(spark, bought):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            product_recommendations(bought, count=3, segments=6, shortlist=24).explain(mode="formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [part for part in plan.getvalue().split("\n\n") if ") Exchange\n" in part]
    assert any("taste#" in part for part in shuffles)
    assert not any("taste#" in part and "offers#" in part for part in shuffles)


def test_no_purchases_give_no_recommendations(bought):
    assert product_recommendations(bought.limit(0)).count() == 0


def test_purchases_count_lines_once_and_turn_with_bad_reviews(spark):
    orders = spark.createDataFrame([("o1", "c1"), ("o2", "c2"), ("o3", "c1")], "order_id string, customer_id string")
    items = spark.createDataFrame(
        [("o1", 1, "a", 0), ("o1", 1, "a", 1), ("o1", 2, "a", 2), ("o2", 1, "a", 3), ("o3", 1, "b", 4), ("gone", 1, "b", 5)],
        "order_id string, order_item_id int, product_id string, ord long",
    )
    customers = spark.createDataFrame([("c1", "u", 0), ("c1", "other", 1), ("c2", "v", 2)], "customer_id string, customer_unique_id string, ord long")
    reviews = spark.createDataFrame([("o2", 1), ("o2", 3), ("o1", 3)], "order_id string, review_score int")
    found = {tuple(r) for r in purchases(orders, items, customers, reviews).collect()}
    assert found == {("u", "a", 2.0, 0), ("v", "a", -1.0, 3), ("u", "b", 1.0, 4)}
