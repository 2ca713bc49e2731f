"""Mix document sources to target weights by weighted fair queueing.

Documents of each source queue in a random but repeatable order. A document's virtual finish time is the
number of words its source has queued so far, divided by the source's target: all sources reach time 1
together, which is where the mix has used up its budget. Sources that are small for their weight queue again
after their last document, up to ``max_repeats`` times.

Running totals are kept per source and hash bucket, so a source with a third of all rows is spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import written

WHITE_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D; 0 for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has one row per source: ``source, source_size``. Sources take ``weights`` in turn, ordered by
    code point with null last, and share ``share`` times all words by weight. No target exceeds
    ``max_repeats`` times its source; what a capped source leaves goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    weighted = weighted.withColumn("cap", F.col("source_size") * float(max_repeats))
    # In order of cap per weight, the first source that stays below its cap fixes the level for all later ones.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(Window.partitionBy()) * float(share)
    level = (budget - before) / open_weight
    levels = weighted.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    reached = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(float("inf")))
    return levels.select("source", "source_size", F.least("cap", reached * F.col("weight")).alias("target"))


ADDED = ("size", "source_size", "target", "copies", "finish")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 17,
    buckets: int = 1024,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns every row of ``docs`` with ``size`` (words), ``source_size``, ``target`` (words the source should
    give), ``copies`` (times the mix takes the document) and ``finish`` (its first virtual finish time);
    input columns of these names are replaced. A source's queue ends before the document that would exceed the target;
    of all documents that can still be taken, the one whose size comes nearest to what is left then fills the gap, if it leaves
    a smaller one. Documents with null text have size 0, null sources form one source, repeated rows
    queue one by one, and an empty table gives an empty result. The same input gives the same mix.
    """
    columns = [c for c in docs.columns if c not in ADDED]
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source"))
    rows = docs.select(
        *columns, word_count(F.col("text")).alias("size"), key.alias("_key"), F.pmod(key, F.lit(buckets)).alias("_bucket")
    )
    per_bucket = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    queue = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.withColumn("_start", F.coalesce(F.sum("_words").over(queue), F.lit(0)))
    targets = source_targets(per_bucket.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, max_repeats)
    starts = starts.join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).select(
        F.col("source").alias("_source"), F.col("_bucket").alias("_number"), "_start", "source_size", "target"
    )
    within = Window.partitionBy("source", "_bucket").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.withColumn("_run", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_number"))
    )
    end = F.col("_start") + F.col("_run")
    copies = sum((F.when(end + F.col("source_size") * i <= F.col("target"), 1).otherwise(0) for i in range(max_repeats)), F.lit(0))
    queued = queued.withColumn("_end", end).withColumn("copies", copies)
    # Documents with words have places of their own in the queue, so this join finds one document per source.
    here = F.col("source").eqNullSafe(F.col("_gap_source")) & (F.col("_end") == F.col("_gap_end")) & (F.col("size") > 0)
    queued = queued.join(_gap_fillers(queued, max_repeats), here, "left")
    fills = F.col("_gap_end").isNotNull().cast("int")
    finish = F.when(F.col("target") > 0, F.col("_end") / F.col("target")).otherwise(0.0)
    return queued.select(*columns, "size", "source_size", "target", (F.col("copies") + fills).alias("copies"), finish.alias("finish"))


def _gap_fillers(queued: DataFrame, max_repeats: int) -> DataFrame:
    """``_gap_source, _gap_end``: per source, the place in the queue of the document that best fills what is left of its target.

    One row per source. Only ids of sources, sizes and places are kept for this, never texts.
    """
    placed = written(queued.select("source", "size", "target", "copies", "_end"), "queue")
    left = placed.groupBy(F.col("source").alias("_of")).agg((F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("left"))
    open_ones = placed.where((F.col("copies") < max_repeats) & (F.col("size") > 0)).join(left, F.col("source").eqNullSafe(F.col("_of")))
    gap = F.abs(F.col("left") - F.col("size"))
    return open_ones.where(gap < F.col("left")).groupBy(F.col("source").alias("_gap_source")).agg(F.min_by("_end", F.struct(gap, "_end")).alias("_gap_end"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as it is taken, in order of virtual finish time.

    Takes the settings of ``mix_sources`` and returns the columns of ``docs``, whatever their names, with their own values.
    """
    aside = {c: f"_own_{c}" for c in docs.columns if c in ADDED}
    columns = [aside.get(c, c) for c in docs.columns]
    plan = mix_sources(docs.withColumnsRenamed(aside), **settings)
    lap = F.col("source_size") / F.col("target")
    again = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("_lap")
    taken = plan.where(F.col("copies") > 0).select(*columns, "finish", lap.alias("_length"), again)
    time = F.when(F.col("_length").isNotNull(), F.col("finish") + F.col("_lap") * F.col("_length")).otherwise(0.0)
    return taken.withColumn("_time", time).orderBy("_time", "doc_id").select(*columns).toDF(*docs.columns)
