"""Streams against their batch equivalents, over several arriving files and a restart."""

import os
import tempfile
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starmart.functions.money import money
from starmart.operators.dedup import keep_first
from starmart.plans import dimensions as D
from starmart.sources import Extracts
from starmart.streaming import jobs as S


def _split(data_dir, table, parts, dest):
    """Copy an extract as ``parts`` part files with increasing modification times."""
    t = pq.read_table(os.path.join(data_dir, "sf0.001", f"{table}.parquet"))
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), p)
        os.utime(p, (time.time() - 1000 + i, time.time() - 1000 + i))
        paths.append(p)
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_review_dedup_keeps_first_seen_row_across_batches_and_restart(spark, data_dir):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    paths = _split(data_dir, "reviews", 4, src)
    hidden = paths[-1] + ".later"
    os.rename(paths[-1], hidden)
    S.review_dedup(spark, src, out, glob="*.parquet", max_files=1)
    os.rename(hidden, paths[-1])
    os.utime(paths[-1])
    got = S.review_dedup(spark, src, out, glob="*.parquet", max_files=1)
    x = Extracts(spark, os.path.join(data_dir, "sf0.001"))
    want = keep_first(x.reviews, ["review_id"], ["ord"]).select("review_id", "order_id", "review_score", "review_creation_date")
    assert _rows(got) == _rows(want)


def test_daily_revenue_counts_late_lines_once(spark, data_dir):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    folder = os.path.join(data_dir, "sf0.001")
    orders = spark.read.parquet(os.path.join(folder, "order_headers.parquet"))
    paths = _split(data_dir, "order_items", 3, src)
    hidden = paths[-1] + ".later"
    os.rename(paths[-1], hidden)
    S.daily_line_revenue(spark, src, orders, out, glob="*.parquet", max_files=1)
    S.daily_line_revenue(spark, src, orders, out, glob="*.parquet", max_files=1)  # restart, nothing new
    os.rename(hidden, paths[-1])
    os.utime(paths[-1])
    got = S.daily_line_revenue(spark, src, orders, out, glob="*.parquet", max_files=1)
    x = Extracts(spark, folder)
    firsts = keep_first(x.order_items, ["order_id", "order_item_id"], ["ord"])
    want = (
        firsts.join(orders.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date")), "order_id")
        .groupBy("purchase_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(money("price")).cast("decimal(22,2)").alias("revenue"))
    )
    assert _rows(got) == _rows(want)


def test_rate_upsert_equals_the_rate_dimension(spark, data_dir):
    out = tempfile.mkdtemp()
    folder = os.path.join(data_dir, "sf0.001")
    got = S.rate_upsert(spark, folder, out)
    dim = D.dim_fx_rate(spark.read.parquet(os.path.join(folder, "rate_payloads.parquet")))
    assert _rows(got) == _rows(dim.select("rate_date", F.col("rate").cast("decimal(10,6)")))
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1


def _delivered_in_parts(data_dir, *tables):
    """An extract folder whose ``tables`` are folders of part files; later parts are older files."""
    root = tempfile.mkdtemp()
    for table in tables:
        os.mkdir(os.path.join(root, f"{table}.parquet"))
        for i, path in enumerate(_split(data_dir, table, 3, os.path.join(root, f"{table}.parquet"))):
            os.utime(path, (1_000_000_000 - i, 1_000_000_000 - i))
    return root


def test_late_alerts_and_reviews_of_tables_in_part_files(spark, data_dir):
    whole, parts = os.path.join(data_dir, "sf0.001"), _delivered_in_parts(data_dir, "order_headers", "reviews")
    for job in (S.late_delivery_alerts, S.review_dedup):
        want = _rows(job(spark, whole, tempfile.mkdtemp()))
        assert want and _rows(job(spark, parts, tempfile.mkdtemp())) == want


def test_daily_revenue_of_lines_in_part_files(spark, data_dir):
    whole, parts = os.path.join(data_dir, "sf0.001"), _delivered_in_parts(data_dir, "order_items")
    orders = spark.read.parquet(os.path.join(whole, "order_headers.parquet"))
    want = _rows(S.daily_line_revenue(spark, whole, orders, tempfile.mkdtemp()))
    assert want and _rows(S.daily_line_revenue(spark, parts, orders, tempfile.mkdtemp())) == want


def test_rate_upsert_of_payloads_in_part_files(spark, data_dir):
    whole, parts = os.path.join(data_dir, "sf0.001"), _delivered_in_parts(data_dir, "rate_payloads")
    want = _rows(S.rate_upsert(spark, whole, tempfile.mkdtemp()))
    assert want and _rows(S.rate_upsert(spark, parts, tempfile.mkdtemp())) == want
