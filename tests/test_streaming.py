"""Streaming over a landing folder: the load, restarts, new files; the monitors."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from saleslake.operators.clean import clean_sales, skip_unfinished_files
from saleslake.streaming import loads


def _land(raw, folder, name, stamp):
    path = os.path.join(folder, name)
    raw.coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def test_stream_load_restart_and_new_files(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/raw_transactions.parquet").filter(F.col("arrived_at") >= F.lit("2024-09-01").cast("timestamp"))
    landing, target, ckpt = (os.path.join(scratch, p) for p in ("landing", "zone", "ckpt"))
    os.makedirs(landing)
    now = time.time() - 3600
    early = raw.filter(F.col("arrived_at") < F.lit("2024-11-01").cast("timestamp"))
    late = raw.filter(F.col("arrived_at") >= F.lit("2024-11-01").cast("timestamp"))
    _land(early, landing, "a", now)
    loads.run_to_end(loads.stream_load(spark, loads.raw_stream(spark, landing), target, ckpt, since="2024-09-01 00:00:00"))
    first = spark.read.parquet(target).count()
    # a restart with nothing new adds nothing
    loads.run_to_end(loads.stream_load(spark, loads.raw_stream(spark, landing), target, ckpt, since="2024-09-01 00:00:00"))
    assert spark.read.parquet(target).count() == first
    _land(late, landing, "b", now + 60)
    loads.run_to_end(loads.stream_load(spark, loads.raw_stream(spark, landing), target, ckpt, since="2024-09-01 00:00:00"))
    zone = spark.read.parquet(target)
    assert zone.count() == zone.select("transaction_id").distinct().count()
    # every id the rule keeps is loaded exactly once; the earliest arrival wins
    expected = clean_sales(skip_unfinished_files(raw), first=("arrived_at",))
    assert sorted(tuple(r) for r in zone.select(*expected.columns).collect()) == sorted(tuple(r) for r in expected.collect())


def test_monitors_track_each_file(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/raw_transactions.parquet")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(raw, landing, "all", time.time() - 60)
    cats = spark.read.parquet(f"{small_dir}/categories.parquet")
    loads.run_to_end(loads.file_quality(spark, loads.raw_stream(spark, landing), cats, os.path.join(scratch, "q"), os.path.join(scratch, "c1")))
    per_file = spark.read.parquet(os.path.join(scratch, "q"))
    finished = skip_unfinished_files(raw)
    assert per_file.agg(F.sum("rows")).first()[0] == finished.count()
    assert per_file.count() == finished.select("file_name").distinct().count()
    loads.run_to_end(loads.hourly_arrivals(spark, loads.raw_stream(spark, landing), os.path.join(scratch, "h"), os.path.join(scratch, "c2")))
    hourly = loads.hourly_totals(spark.read.parquet(os.path.join(scratch, "h")))
    assert hourly.agg(F.sum("rows")).first()[0] == finished.count()


def test_csv_landing_folder_streams_with_file_metadata(spark, scratch):
    landing, target, ckpt = (os.path.join(scratch, p) for p in ("landing", "zone", "ckpt"))
    folder = os.path.join(landing, "2024", "10")
    os.makedirs(folder)
    header = "transaction_id,date,customer_id,gender,age,product_category,quantity,price_per_unit,total_amount,channel\n"
    # made-up rows for the test; T2 repeats in the later file with another total
    files = {
        "transactions_20241002.csv": "T1,2024-10-02,C1,Male,30,Fitness,1,5.00,5.00,store\nT2,2024-10-02,C2,Female,41,Cookware,2,3.00,6.00,\n",
        "transactions_20241003.csv": "T2,2024-10-02,C2,Female,41,Cookware,2,3.00,5.50,online\nT3,2024-10-03,C3,,,Fitness,1,9.99,9.99,mobile\n",
        "transactions_20241004.csv.tmp": "T9,2024-10-04,C9,Male,30,Fitness,1,5.00,5.00,store\n",
    }
    stamp = time.time() - 600
    for i, (name, body) in enumerate(files.items()):
        path = os.path.join(folder, name)
        with open(path, "w") as f:
            f.write(header + body)
        os.utime(path, (stamp + i, stamp + i))
    stream = loads.raw_stream(spark, landing, fmt="csv", files_per_trigger=1)
    loads.run_to_end(loads.stream_load(spark, stream, target, ckpt, since="2000-01-01 00:00:00"))
    zone = {r["transaction_id"]: r for r in spark.read.parquet(target).collect()}
    assert sorted(zone) == ["T1", "T2", "T3"]
    assert str(zone["T2"]["total_amount"]) == "6.00"


def test_ingest_new_files_runs_once_per_file(spark, scratch):
    landing, target, ckpt = (os.path.join(scratch, p) for p in ("landing", "zone", "ckpt"))
    os.makedirs(landing)
    header = "transaction_id,date,customer_id,gender,age,product_category,quantity,price_per_unit,total_amount,channel\n"
    with open(os.path.join(landing, "transactions_20241005.csv"), "w") as f:
        f.write(header + "T5,2024-10-05,C5,Male,30,Fitness,1,5.00,5.00,store\n")  # made-up row
    loads.run_to_end(loads.ingest_new_files(spark, landing, target, ckpt))
    loads.run_to_end(loads.ingest_new_files(spark, landing, target, ckpt))
    assert [r["transaction_id"] for r in spark.read.parquet(target).collect()] == ["T5"]


def test_monitors_resume_from_their_checkpoint(spark, small_dir, scratch):
    raw = skip_unfinished_files(spark.read.parquet(f"{small_dir}/raw_transactions.parquet"))
    landing, state, ckpt = (os.path.join(scratch, p) for p in ("landing", "state", "ckpt"))
    os.makedirs(landing)
    now = time.time() - 600
    cut = F.lit("2024-06-01").cast("timestamp")
    _land(raw.filter(F.col("arrived_at") < cut), landing, "a", now)
    loads.run_to_end(loads.hourly_arrivals(spark, loads.raw_stream(spark, landing), state, ckpt))
    first = loads.hourly_totals(spark.read.parquet(state)).agg(F.sum("rows")).first()[0]
    assert first == raw.filter(F.col("arrived_at") < cut).count()
    _land(raw.filter(F.col("arrived_at") >= cut), landing, "b", now + 60)
    loads.run_to_end(loads.hourly_arrivals(spark, loads.raw_stream(spark, landing), state, ckpt))
    totals = loads.hourly_totals(spark.read.parquet(state))
    assert totals.agg(F.sum("rows")).first()[0] == raw.count()
    assert totals.count() == totals.select("window_start").distinct().count()
