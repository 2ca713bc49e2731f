"""Every source row is accounted for: kept, rejected by a lookup, or removed as a duplicate."""

import os

from pyspark.sql import functions as F

from starmart.plans import facts as FF
from starmart.sources import Extracts


def test_order_lines_are_kept_rejected_or_duplicates(spark, data_dir):
    x = Extracts(spark, os.path.join(data_dir, "sf0.01"))
    dims = FF.build_dimensions(x)
    orders = x.table("order_headers", positioned=False)
    lines = x.order_items.count()
    rejects = FF.lookup_rejects(x, dims).where(F.col("source_table") == "order_items")
    cands = FF.order_item_candidates(x.order_items, orders, dims)
    with_candidate = cands.select("ord").distinct().count()
    assert with_candidate + rejects.count() == lines
    assert cands.join(rejects.select(F.col("row_index").alias("ord")), "ord", "left_semi").count() == 0
    fact = FF.fact_order_item(x.order_items, orders, dims)
    assert fact.count() == cands.select("order_id", "item_no").distinct().count()


def test_reviews_are_kept_rejected_or_duplicates(spark, data_dir):
    x = Extracts(spark, os.path.join(data_dir, "sf0.01"))
    dims = FF.build_dimensions(x)
    orders = x.table("order_headers", positioned=False)
    rejected = FF.lookup_rejects(x, dims).where(F.col("source_table") == "reviews").count()
    kept_ids = FF.fact_review(x.reviews, orders, dims).count()
    accepted = x.reviews.count() - rejected
    surviving = x.reviews.join(
        FF.lookup_rejects(x, dims).where(F.col("source_table") == "reviews").select(F.col("row_index").alias("ord")),
        "ord",
        "left_anti",
    )
    assert surviving.count() == accepted
    assert kept_ids == surviving.select("review_id").distinct().count()
