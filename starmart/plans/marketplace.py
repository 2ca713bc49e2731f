"""Marketplace structure: seller-product clusters and heavy-hitter products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import bipartite_components


def seller_product_components(order_items: DataFrame) -> DataFrame:
    """Every seller and product node with the smallest seller id of its connected component.

    An edge joins a seller and a product when some order line has both.
    """
    sellers, products = bipartite_components(order_items, "seller_id", "product_id")
    return sellers.select(F.lit("seller").alias("node_type"), "node_id", "component").unionByName(
        products.select(F.lit("product").alias("node_type"), "node_id", "component")
    )


def heavy_hitter_products(order_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products that take at least ``min_share`` of all order lines, with their line counts.

    Counting per product is an aggregate that combines map-side, so its cost is one pass plus one row
    per product and map task; the counts are exact, which is within any sketch's error bound.
    """
    total = order_items.select(F.count(F.lit(1))).scalar()
    counts = order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(min_share) * total).select(
        "product_id", F.col("_n").cast("double").alias("lines_estimate")
    )


# Reference SQL (DuckDB): exact line counts of products with at least one percent of all lines.
HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS DOUBLE) AS lines_estimate FROM order_items GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_items)"""

# Reference SQL (DuckDB): components by transitive closure over shared products (fine at test sizes).
SELLER_PRODUCT_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT seller_id AS s, product_id AS p FROM order_items),
reach(s, root) AS (
  SELECT DISTINCT s, s FROM edges
  UNION
  SELECT e2.s, r.root FROM reach r JOIN edges e1 ON e1.s = r.s JOIN edges e2 ON e2.p = e1.p),
seller_comp AS (SELECT s, min(root) AS component FROM reach GROUP BY s)
SELECT 'seller' AS node_type, s AS node_id, component FROM seller_comp
UNION ALL
SELECT 'product', e.p, min(c.component) FROM edges e JOIN seller_comp c ON c.s = e.s GROUP BY e.p"""
