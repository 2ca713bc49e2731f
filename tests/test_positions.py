"""Source positions survive multi-file tables and split text files."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.csv_extracts import read_csv_positioned
from starmart.sources.extracts import read_positioned


def test_parquet_positions_span_files_in_path_order(spark):
    root = tempfile.mkdtemp()
    folder = os.path.join(root, "sellers.parquet")
    os.makedirs(folder)
    ids = [f"s{i:04d}" for i in range(250)]
    for part, (lo, hi) in enumerate([(0, 100), (100, 130), (130, 250)]):
        t = pa.table({"seller_id": ids[lo:hi]})
        pq.write_table(t, os.path.join(folder, f"part-{part:03d}.parquet"), row_group_size=40)
    got = {r.seller_id: r.ord for r in read_positioned(spark, folder).collect()}
    assert got == {s: i for i, s in enumerate(ids)}


def test_text_positions_survive_many_splits(spark):
    root = tempfile.mkdtemp()
    folder = os.path.join(root, "sellers.csv")
    os.makedirs(folder)
    rows = [(f"id{i:05d}", f"{i % 100000:05d}", f"city {i}", "SP") for i in range(3000)]
    for part, (lo, hi) in enumerate([(0, 1700), (1700, 3000)]):
        with open(os.path.join(folder, f"part-{part}.csv"), "w", encoding="utf-8") as f:
            f.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\n")
            for r in rows[lo:hi]:
                f.write(",".join(f'"{v}"' for v in r) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_csv_positioned(spark, folder, "sellers")
        got = {r.seller_id: r.ord for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {r[0]: i for i, r in enumerate(rows)}
