"""Predictions: late deliveries, the mood of review texts, and demand per product category.

Models are Spark's own distributed ones, or sums that Spark forms, so they learn from all rows.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.facts import delivery_measures
from starmart.session import scratch_root

DELIVERY_INPUTS = ("lead_days", "lead_root", "short_lead", "lines", "price", "freight", "same_state", "seller_late_share", "seller_orders", "person_orders", "december")


def _fitted(steps: list, examples: DataFrame) -> PipelineModel:
    """Fit ``steps`` and return the model as stored: a fresh one still refers to its session, which tasks can't receive."""
    path = scratch_root(examples.sparkSession, "models", uuid.uuid4().hex)
    Pipeline(stages=steps).fit(examples).write().save(path)
    return PipelineModel.load(path)


def delivery_examples(orders: DataFrame, order_items: DataFrame, features: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order with lines: what is known at its purchase, and ``late`` (0 or 1; null until delivered).

    ``features`` are those of ``order_features_asof``. An order of several sellers takes the worst late share among
    them, which starts at one late delivery in eight for new sellers and follows their own record from there.
    """
    is_delivered, delay, is_late = delivery_measures(F.col("order_status"), F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    lead = F.greatest(F.datediff("order_estimated_delivery_date", "order_purchase_timestamp"), F.lit(0)).cast("double")
    headers = orders.select(
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.when(is_delivered, F.col("order_delivered_customer_date")).alias("known_at"),
        F.when(delay.isNotNull(), is_late.cast("int")).alias("late"),
        lead.alias("lead_days"),
        F.sqrt(lead).alias("lead_root"),
        (1 / (1 + lead)).alias("short_lead"),
        (F.month("order_purchase_timestamp") == 12).cast("double").alias("december"),
    )
    homes = customers.groupBy("customer_id").agg(F.min_by("customer_state", "ord").alias("customer_state"))
    origins = sellers.groupBy("seller_id").agg(F.min_by("seller_state", "ord").alias("seller_state"))
    lines = order_items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    share = (F.col("seller_late") + 1) / (F.col("seller_delivered") + 8)
    per_order = (
        lines.join(features, ["order_id", "seller_id"]).join(origins, "seller_id", "left")
        .groupBy("order_id").agg(
            F.sum("lines").cast("double").alias("lines"),
            F.log1p(F.sum("price")).alias("price"),
            F.log1p(F.sum("freight")).alias("freight"),
            F.max(share).alias("seller_late_share"),
            F.log1p(F.min("seller_orders")).alias("seller_orders"),
            F.log1p(F.coalesce(F.max("person_orders"), F.lit(0))).alias("person_orders"),
            F.min("seller_state").alias("seller_state"),
        )
    )
    joined = headers.join(per_order, "order_id").join(homes, "customer_id", "left")
    same = F.coalesce(F.col("customer_state") == F.col("seller_state"), F.lit(False)).cast("double")
    return joined.withColumn("same_state", same).select("order_id", "purchased_at", "known_at", "late", *DELIVERY_INPUTS)


def late_delivery_model(examples: DataFrame, held_out_days: int = 90) -> DataFrame:
    """Chance that each order arrives after its estimate: ``order_id, purchase_day, held_out, late, score``.

    Orders of the last ``held_out_days`` days are held out. The model learns from earlier ones, and only from those
    delivered by then, as it would have to on that day. Without both kinds of outcome to learn from, scores are null.
    """
    last = examples.agg(F.max(F.to_date("purchased_at"))).first()[0]
    held_out = F.to_date("purchased_at") > F.date_sub(F.lit(last).cast("date"), held_out_days)
    told = examples.select("*", F.to_date("purchased_at").alias("purchase_day"), held_out.alias("held_out"))
    known = told.where(~F.col("held_out") & F.col("late").isNotNull() & (F.to_date("known_at") <= F.date_sub(F.lit(last).cast("date"), held_out_days)))
    result = ["order_id", "purchase_day", "held_out", "late"]
    if known.select("late").distinct().count() < 2:
        return told.select(*result, F.lit(None).cast("double").alias("score"))
    steps = [VectorAssembler(inputCols=list(DELIVERY_INPUTS), outputCol="features"), LogisticRegression(labelCol="late", regParam=1e-4)]
    return _fitted(steps, known).transform(told).select(*result, vector_to_array("probability")[1].alias("score"))


def review_text_sentiment(reviews: DataFrame, folds: int = 5) -> DataFrame:
    """Chance that a review's text is positive: ``review_id, order_id, held_out, positive, score``.

    Scores of 4 and 5 count as positive, 1 and 2 as negative, and 3 as neither (null). One review id in ``folds`` is
    held out. Words are hashed, so no vocabulary is collected; both kinds weigh the same in training. Reviews
    without a title and message are left out; repeated rows are one. Without both kinds, scores are null.
    """
    text = F.trim(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    score = F.col("review_score")
    told = reviews.select(
        "review_id", "order_id",
        (F.crc32(F.col("review_id").cast("binary")) % folds == 0).alias("held_out"),
        F.when(score >= 4, 1).when(score <= 2, 0).alias("positive"),
        text.alias("text"),
    ).where(F.col("text") != "").distinct()
    known = told.where(~F.col("held_out") & F.col("positive").isNotNull())
    counts = dict(known.groupBy("positive").count().collect())
    result = ["review_id", "order_id", "held_out", "positive"]
    if len(counts) < 2:
        return told.select(*result, F.lit(None).cast("double").alias("score"))
    weight = F.when(F.col("positive") == 1, 0.5 / counts[1]).otherwise(0.5 / counts[0]) * sum(counts.values())
    steps = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 16, binary=True),
        LogisticRegression(labelCol="positive", weightCol="weight", regParam=0.01, maxIter=50),
    ]
    return _fitted(steps, known.withColumn("weight", weight)).transform(told).select(*result, vector_to_array("probability")[1].alias("score"))


def daily_category_lines(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines per product category (null included) and purchase day: ``category, day, lines``."""
    categories = products.groupBy("product_id").agg(F.min("product_category_name").alias("category"))
    bought = orders.select("order_id", F.to_date("order_purchase_timestamp").alias("day"))
    per_product = order_items.distinct().join(bought, "order_id").groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("lines"))
    return per_product.join(categories, "product_id", "left").groupBy("category", "day").agg(F.sum("lines").alias("lines"))


def demand_forecast(daily: DataFrame, days: int = 30, smoothing: float = 0.12) -> DataFrame:
    """Expected lines per category on each of the ``days`` days after the last one in ``daily``: ``category, day, forecast``.

    Each weekday of a category carries a level that moves by ``smoothing`` towards every new value: recent weeks count
    most, and days without lines count as 0. The level is a weighted sum over the weeks, so no series is walked
    through. A category starts with its first sale, and one sold for less than a week shares its few days' mean among
    the weekdays. An empty table gives no forecast.
    """
    whole = Window.partitionBy()
    per_weekday = (
        daily.withColumns({"last": F.max("day").over(whole), "first": F.min("day").over(Window.partitionBy("category"))})
        .withColumn("ago", F.datediff("last", "day"))
        .groupBy("category", "first", "last", (F.col("ago") % 7).alias("weekday"))
        .agg(F.sum(F.col("lines") * F.pow(F.lit(1 - smoothing), F.floor(F.col("ago") / 7))).alias("weighted"), F.sum("lines").alias("lines"))
    )
    series = per_weekday.groupBy("category", "first", "last").agg(F.map_from_entries(F.collect_list(F.struct("weekday", "weighted"))).alias("weighted"), F.sum("lines").alias("lines"))
    ahead = series.withColumn("day", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", days))))
    age = F.datediff("last", "first") + 1
    weekday = F.pmod(-F.datediff("day", "last"), F.lit(7))
    weeks = F.floor((age - 1 - weekday) / 7) + 1  # how often the weekday came since the first sale
    level = F.coalesce(F.element_at("weighted", weekday), F.lit(0.0)) * smoothing / (1 - F.pow(F.lit(1 - smoothing), weeks))
    return ahead.select("category", "day", F.when(age < 7, F.col("lines") / age).otherwise(level).alias("forecast"))
