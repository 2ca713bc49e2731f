"""Models beat simple guesses on rows they haven't learnt from, and never look ahead."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs as J
from starmart.plans.features import order_features_asof
from starmart.plans.models import demand_forecast, late_delivery_model, review_text_sentiment
from starmart.sources.extracts import Extracts


def rank_quality(rows, label):
    """Share of (1, 0) pairs that the scores put in the right order."""
    ones = np.array([r.score for r in rows if r[label] == 1])
    zeros = np.sort([r.score for r in rows if r[label] == 0])
    return (np.searchsorted(zeros, ones) + np.searchsorted(zeros, ones, "right")).mean() / 2 / len(zeros)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_late_orders_of_later_months_get_higher_chances(spark, folder):
    rows = J.late_delivery_model(spark, folder).collect()
    later = [r for r in rows if r.held_out and r.late is not None]
    assert len({r.order_id for r in rows}) == len(rows) and len(later) > 100
    assert rank_quality(later, "late") > 0.75
    base = np.mean([r.late for r in rows if not r.held_out and r.late is not None])
    loss = lambda p: -np.mean([np.log(q if r.late else 1 - q) for r, q in zip(later, p, strict=True)])
    assert loss([r.score for r in later]) < 0.9 * loss([base] * len(later))


def test_later_orders_change_no_feature(spark, data_dir):
    x = Extracts(spark, os.path.join(data_dir, "sf0.001"))
    moment = "timestamp_ntz'2018-03-01'"
    orders, lines, reviews = (x.table(n, positioned=False) for n in ("order_headers", "order_items", "reviews"))
    known = orders.where(f"order_purchase_timestamp < {moment}")
    delivered = F.col("order_delivered_customer_date")
    as_then = known.withColumn("order_delivered_customer_date", F.when(delivered < F.expr(moment), delivered))
    whole = order_features_asof(orders, lines, x.customers, reviews).join(known.select("order_id"), "order_id", "left_semi")
    then = order_features_asof(as_then, lines, x.customers, reviews.where(f"review_creation_date < {moment}"))
    assert sorted(map(str, whole.collect())) == sorted(map(str, then.collect()))


def test_nothing_to_learn_gives_no_scores(spark, folder):
    reviews = Extracts(spark, folder).table("reviews", positioned=False)
    assert {r.score for r in review_text_sentiment(reviews.where("review_score = 5")).collect()} == {None}
    assert review_text_sentiment(reviews.limit(0)).count() == 0
    examples = J.WH.session_warehouse(spark, folder)[0].table("delivery_examples")
    assert {r.score for r in late_delivery_model(examples.where("late = 0")).collect()} == {None}
    assert late_delivery_model(examples.limit(0)).count() == 0


def test_review_texts_tell_their_mood(spark):
    good, bad, plain = ["ótimo", "adorei", "perfeito"], ["péssimo", "quebrado", "devolução"], ["produto", "chegou", "ontem", "caixa", "loja"]
    rng = np.random.default_rng(5)
    rows = []  # made-up reviews: four in five are positive, and one word in each tells the mood
    for i in range(600):
        score = int(rng.choice([5, 4, 5, 4, 1]))
        words = [*rng.choice(plain, 4), rng.choice(good if score > 2 else bad)]
        rows.append((f"r{i}", f"o{i}", score, None, " ".join(rng.permutation(words)).capitalize() + "!"))
    schema = "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string"
    found = review_text_sentiment(spark.createDataFrame([*rows, ("x", "x", 5, None, None), ("y", "y", 3, "", "produto")], schema)).collect()
    held = [r for r in found if r.held_out and r.positive is not None]
    assert len(found) == 601 and np.mean([(r.score > 0.5) == r.positive for r in held]) > 0.95


def test_forecast_beats_last_week(spark, folder):
    J.category_demand_forecast(spark, folder).count()
    daily = J.WH.session_warehouse(spark, folder)[0].table("daily_category_lines")
    sold = {(r.category, r.day): r.lines for r in daily.collect()}
    error = {"forecast": 0.0, "last week": 0.0}
    for cut in (dt.date(2018, 6, 1), dt.date(2018, 8, 1)):
        for r in demand_forecast(daily.where(F.col("day") <= cut)).collect():
            truth = sold.get((r.category, r.day), 0)
            week_before = r.day - dt.timedelta(days=7 * -(-(r.day - cut).days // 7))
            error["forecast"] += (r.forecast - truth) ** 2
            error["last week"] += (sold.get((r.category, week_before), 0) - truth) ** 2
    assert error["forecast"] < 0.8 * error["last week"]


def test_forecast_of_regular_short_and_empty_series(spark):
    start = dt.date(2018, 1, 1)
    rows = [("mondays", start + dt.timedelta(7 * w), 14) for w in range(10)] + [("new", start + dt.timedelta(62), 3), ("mondays", start + dt.timedelta(64), 0)]
    found = demand_forecast(spark.createDataFrame(rows, "category string, day date, lines long"), days=7).collect()
    assert {(r.category, r.day.weekday()): round(r.forecast, 9) for r in found} == {
        **{("mondays", d): 14.0 if d == 0 else 0.0 for d in range(7)}, **{("new", d): 1.0 for d in range(7)}
    }
    assert demand_forecast(spark.createDataFrame([], "category string, day date, lines long")).count() == 0
