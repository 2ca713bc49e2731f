"""Building the order-line fact in daily purchase batches, appended in date order and resumable.

The line candidates (lines joined to their orders and all dimension lookups, before keeping the first
line) are staged once, partitioned by purchase day. Then each purchase day after the last committed one
is a batch: its partition is read (partition pruning), the first line per (order_id, item_no) is kept
(an order has a single purchase day, so a day's batch is exact), keys continue from the last committed
key, the rows are written to a new attempt folder, and the day is committed to an append-only log. A
restart reads the log and resumes after the last committed day; attempts never committed are ignored
and their keys were never published, so no key is reused.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import dense_key
from starmart.plans import facts as FF
from starmart.plans.schema import TABLES
from starmart.session import read_if_present

COMMIT_SCHEMA = "purchase_day date, path string, rows bigint, last_key bigint, committed_at timestamp_ntz"


class DailyFactTable:
    """An append-only fact table of daily batches under ``root`` with its commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> list[tuple]:
        log = read_if_present(self.spark, f"{self.root}/_commits", COMMIT_SCHEMA)
        if log is None:
            return []
        return sorted(tuple(r) for r in log.select(*[c.split()[0] for c in COMMIT_SCHEMA.split(", ")]).collect())

    def commit_many(self, entries: list[tuple[dt.date, str, int, int]]) -> None:
        """Commit days ``(purchase_day, path, rows, last_key)`` in one log append."""
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(*e, at) for e in entries], COMMIT_SCHEMA).coalesce(1).write.parquet(
            f"{self.root}/_commits/batch={uuid.uuid4().hex}"
        )

    def read(self) -> DataFrame | None:
        """The committed rows (days whose batch kept no row have no folder)."""
        paths = [c[1] for c in self.commits() if c[2] > 0]
        return self.spark.read.parquet(*paths) if paths else None


def stage_candidates(order_items: DataFrame, orders: DataFrame, dims: FF.Dimensions, path: str) -> DataFrame:
    """Stage the line candidates partitioned by purchase day; returns them read back."""
    cands = FF.order_item_candidates(order_items, orders, dims)
    cands.write.mode("overwrite").partitionBy("purchase_day").parquet(path)
    return order_items.sparkSession.read.parquet(path)


def run_daily_batches(
    table: DailyFactTable, candidates: DataFrame, stop_after: int | None = None, days_per_job: int = 1
) -> DataFrame | None:
    """Append one batch per purchase day after the last committed day, in date order.

    ``days_per_job`` consecutive days may be computed by one Spark job; each day is still its own
    batch with its own folder, row count and key range, and the days of a job are committed together
    after its write, so a stop never leaves a day half committed. ``stop_after`` ends the run after
    that many days (a planned stop; a later call resumes).
    """
    commits = table.commits()
    last_day = commits[-1][0] if commits else None
    last_key = max((c[3] for c in commits), default=0)
    days = [r[0] for r in candidates.select("purchase_day").distinct().orderBy("purchase_day").collect()]
    todo = [d for d in days if last_day is None or d > last_day]
    if stop_after is not None:
        todo = todo[:stop_after]
    for i in range(0, len(todo), max(1, days_per_job)):
        group = todo[i : i + max(1, days_per_job)]
        first = FF.first_order_item_candidates(candidates.where(F.col("purchase_day").isin(group)))
        keyed = dense_key(FF.order_item_measures(first, keep=("purchase_day",)), "_k", "ord", key_type="bigint")
        rows = keyed.withColumn("order_item_sk", F.col("_k") + F.lit(last_key))
        attempt = f"{table.root}/attempt={uuid.uuid4().hex}"
        typed = rows.select(*[F.col(c.name).cast(c.type) for c in TABLES["fact_order_item"]], "purchase_day")
        typed.write.partitionBy("purchase_day").parquet(attempt)
        per_day = {
            r[0]: r[1]
            for r in table.spark.read.parquet(attempt).groupBy("purchase_day").agg(F.count(F.lit(1))).collect()
        }
        last_key += sum(per_day.values())
        table.commit_many([(d, f"{attempt}/purchase_day={d.isoformat()}", per_day.get(d, 0), last_key) for d in group])
    return table.read()
