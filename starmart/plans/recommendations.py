"""Products that a person may like, from what similar buyers bought and how they rated it.

Spark's alternating least squares describes persons and products by a few numbers each, learnt from all purchases
without listing pairs of products. Persons are then grouped into segments of similar taste. Each segment has a
shortlist of products, and only those are scored for its members, so the work per person stays the same however many
products there are.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import dense_key
from starmart.plans.models import _fitted
from starmart.session import ensure_checkpoint_dir, written

RECOMMENDATIONS = "customer_unique_id string, rank int, product_id string, score double"


def _product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def purchases(orders: DataFrame, order_items: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """What each person bought and liked: ``customer_unique_id, product_id, liking, ord``.

    ``liking`` adds 1 for each order line, or takes 1 off if the order's reviews average 2 or less. ``ord`` is the place of
    the first such line. ``order_items`` and ``customers`` carry their file position ``ord``; a customer record
    that comes again with another person keeps the first one.
    """
    persons = customers.groupBy("customer_id").agg(F.min_by("customer_unique_id", "ord").alias("customer_unique_id"))
    scores = reviews.groupBy("order_id").agg((F.avg("review_score") <= 2).alias("disliked"))
    lines = order_items.groupBy("order_id", "product_id").agg(F.count_distinct("order_item_id").alias("lines"), F.min("ord").alias("ord"))
    liking = F.when(F.coalesce("disliked", F.lit(False)), -F.col("lines")).otherwise(F.col("lines"))
    return (
        lines.join(orders.select("order_id", "customer_id"), "order_id").join(scores, "order_id", "left").join(persons, "customer_id")
        .where(F.col("customer_unique_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_unique_id", "product_id").agg(F.sum(liking).cast("float").alias("liking"), F.min("ord").alias("ord"))
    )


def product_recommendations(
    bought: DataFrame, count: int = 5, segments: int = 40, shortlist: int = 100, traits: int = 16, seed: int = 7
) -> DataFrame:
    """The ``count`` best products for each person in ``bought``, none of which they bought before.

    Returns ``customer_unique_id, rank, product_id, score``, higher scores first. Persons get fewer products if their
    segment's shortlist has no more that suit them, and none if they disliked all they bought. An empty table gives no rows.
    """
    spark = bought.sparkSession
    bought = written(bought, "purchases")
    if bought.isEmpty():
        return spark.createDataFrame([], RECOMMENDATIONS)
    ensure_checkpoint_dir(spark)

    def numbered(name: str, number: str) -> DataFrame:
        first = bought.groupBy(name).agg(F.min("ord").alias("ord"))
        return written(dense_key(first, number, "ord", tiebreak=[name]).drop("ord"), number)

    persons, products = numbered("customer_unique_id", "person"), numbered("product_id", "product")
    likings = written(bought.join(persons, "customer_unique_id").join(products, "product_id").select("person", "product", "liking"), "likings")
    learner = ALS(userCol="person", itemCol="product", ratingCol="liking", implicitPrefs=True, rank=traits, alpha=20.0, regParam=0.05, seed=seed)
    model = learner.fit(likings)
    tastes = written(model.userFactors.select(F.col("id").alias("person"), F.col("features").alias("taste")), "tastes")
    traits_of = written(model.itemFactors.select(F.col("id").alias("product"), F.col("features").alias("traits")), "traits")

    vectors = tastes.withColumn("vector", array_to_vector("taste"))
    grouping = _fitted([Normalizer(inputCol="vector", outputCol="direction"), KMeans(k=segments, seed=seed, featuresCol="direction", predictionCol="segment")], vectors)
    members = written(grouping.transform(vectors).select("person", "taste", "segment"), "segments")
    centres = F.lit([[float(v) for v in centre] for centre in grouping.stages[-1].clusterCenters()])

    fits = traits_of.select("product", "traits", F.posexplode(centres).alias("segment", "centre")).withColumn("fit", _product("traits", F.col("centre")))
    best_first = Window.partitionBy("segment").orderBy(F.desc("fit"), "product")
    listed = written(fits.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= shortlist).select("segment", "product", "traits"), "shortlists")

    # Shortlists hold at most segments * shortlist products in all, so they can be sent to every executor.
    own = (
        likings.join(members.select("person", "segment"), "person").join(F.broadcast(listed.select("segment", "product")), ["segment", "product"])
        .groupBy("person").agg(F.collect_set("product").alias("own"))
    )
    offers = listed.groupBy("segment").agg(F.collect_list(F.struct("product", "traits")).alias("offers"))
    known = F.coalesce("own", F.array().cast("array<int>"))
    scored = F.transform(
        F.filter("offers", lambda o: ~F.array_contains(known, o["product"])),
        lambda o: F.struct(_product(F.col("taste"), o["traits"]).alias("score"), (-o["product"]).alias("product")),
    )
    best = F.slice(F.sort_array(F.filter(scored, lambda s: s["score"] > 0), asc=False), 1, count)
    # Offers come last: a person's row with a whole shortlist on it is never shuffled.
    chosen = members.join(own, "person", "left").join(F.broadcast(offers), "segment").select("person", F.posexplode(best).alias("place", "best"))
    named = chosen.select("person", (F.col("place") + 1).alias("rank"), (-F.col("best.product")).alias("product"), F.col("best.score").alias("score"))
    return named.join(products, "product").join(persons, "person").select("customer_unique_id", "rank", "product_id", "score")
