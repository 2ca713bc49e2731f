"""Connected components by alternating large-star and small-star steps.

A large-star step links every node's larger neighbours to the smallest node in its neighbourhood; a
small-star step does the same for the node itself and its smaller neighbours. Repeating both turns each
component into a star around its smallest node, in a number of rounds that grows with the logarithm of the
longest chain. Minima combine map-side, so a node with millions of links costs one row per map task, and
each round's links are written to the shared folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import written


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.where(F.col("b") > F.col("a"))
        .join(nearest, "a")
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from the larger to the smaller node."""
    nearest = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(nearest, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(nearest.withColumnRenamed("least", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: ``node, component``.

    ``links`` has two columns of one comparable type, in any direction; repeated links, links of a node to
    itself and links with a null end change nothing. Nodes without links to others are not in the result.
    """
    a, b = (F.col(c) for c in links.columns)
    current = written(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "components"
    )
    mark = None
    while True:
        found = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if found == mark or not found[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = found
        current = written(_small_star(_large_star(current)), "components")


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node with the smallest ``left`` id of its component.

    ``edges`` has one row per link (duplicates are fine). Returns ``(left_labels, right_labels)`` with
    columns ``node_id, component``.
    """
    ends = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).where("l is not null and r is not null")
    node = lambda side, name: F.struct(F.lit(side).alias("side"), F.col(name).cast("string").alias("id"))
    labels = connected_components(ends.select(node(0, "l").alias("a"), node(1, "r").alias("b")))
    sides = labels.select("node.side", F.col("node.id").alias("node_id"), F.col("component.id").alias("component"))
    kinds = dict(ends.dtypes)
    return tuple(
        sides.where(F.col("side") == side).select(F.col("node_id").cast(kinds[name]), F.col("component").cast(kinds["l"]))
        for side, name in enumerate("lr")
    )
