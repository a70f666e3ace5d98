"""Conformed and rebuilt sales, restated revenue, repeat purchases and the merging of small files."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from saleslake.operators import conform
from saleslake.operators.repurchase import repeat_purchase_scores
from saleslake.plans import conform_jobs
from saleslake.schema import PROCESSED_SCHEMA, RAW_SCHEMA
from saleslake.sources.partitioned import append_partitioned
from tests.helpers import assert_matches_sql

DAY = dt.date(2024, 1, 5)


@pytest.mark.parametrize("name, sql", [("conform_sales", conform.CONFORM_SALES_SQL), ("revenue_restatements", conform.REVENUE_RESTATEMENTS_SQL)])
def test_jobs_match_sql(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(conform_jobs, name)(spark, odd_dir), sql, odd_dir)


def sale(spark, rows):
    """Made-up sales: (transaction_id, date, customer_id, gender, age, product_category)."""
    full = [(*r, 1, None, None, r[1].year, r[1].month, r[1].day, DAY, "raw_zone") for r in rows]
    return spark.createDataFrame(full, PROCESSED_SCHEMA)


def test_conforming(spark):
    rows = sale(spark, [
        ("T1", DAY, "C1", " m", 30, "toys "), ("T2", DAY, "C1", "Female", 0, "Odd "), ("T3", DAY, "C1", "FEMALE", -1, "TOYS"),
        ("T4", DAY, "C2", "f", 20, "Toys"), ("T5", DAY + dt.timedelta(1), "C2", "Male", 20, "Toys"), ("T6", DAY + dt.timedelta(2), "C2", "Unknown", None, "Toys"),
        ("T7", DAY, "CUST-00000000", "M", 20, "Toys"), ("T8", DAY, "CUST-00000000", "?", 20, "Toys"), ("T9", DAY, "", "F", 20, "Toys"),
    ])
    names = spark.createDataFrame([("Toys", "Play"), ("TOYS", "Other")], "category string, department string")
    once = conform.conform_sales(rows, names)
    got = {r.transaction_id: (r.gender, r.age, r.product_category, r.department) for r in once.collect()}
    assert got["T1"] == ("Female", 30, "TOYS", "Other")  # of equal names the first by code point
    assert got["T2"] == ("Female", None, "Odd", None)
    assert got["T3"][1] is None
    assert got["T4"][0] == got["T5"][0] == got["T6"][0] == "Male"  # a tie goes to the latest
    assert (got["T7"][0], got["T8"][0], got["T9"][0]) == ("Male", None, "Female")
    assert sorted(conform.conform_sales(once, names).collect()) == sorted(once.collect())


def test_restated_revenue(spark):
    at = lambda month, day: dt.datetime(2024, month, day, 2)
    row = lambda key, date, total, name, arrived: (key, date, "C1", None, None, "Toys", "1", None, total, None, name, arrived)
    raw = spark.createDataFrame([
        row("T1", "2024-01-03", "10.00", "a.csv", at(1, 4)), row("T1", "2024-01-03", "10.00", "a.csv", at(1, 4)),
        row("T1", "2024-01-03", "8.00", "b.csv", at(3, 1)), row("T1", "2024-01-03", "99.00", "c.csv.tmp", at(4, 9)),
        row("T2", "2024-01-31", "5.00", "d.csv", at(2, 1)), row("T2", "2024-02-01", "5.00", "e.csv", at(3, 2)),
    ], RAW_SCHEMA)
    got = {(r.sales_month, r.known_month): (r.transactions, float(r.revenue), None if r.change is None else float(r.change)) for r in conform.revenue_restatements(raw).collect()}
    assert got == {
        ("2024-01", "2024-01"): (1, 10.0, None), ("2024-01", "2024-02"): (2, 15.0, 5.0), ("2024-01", "2024-03"): (1, 8.0, -7.0), ("2024-02", "2024-03"): (1, 5.0, None),
    }
    assert conform.revenue_restatements(raw.limit(0)).count() == 0


def test_repeat_purchases(spark, data_root):
    sales, as_of = spark.read.parquet(f"{data_root}/sf0.01/sales_history.parquet"), dt.date(2024, 7, 1)
    scores = {r.customer_id: r.probability for r in repeat_purchase_scores(sales, as_of).collect()}
    within = F.col("date").between(F.lit(as_of), F.lit(as_of + dt.timedelta(89)))
    buyers = {r.customer_id for r in sales.where(within).select("customer_id").distinct().collect()}
    did, did_not = [p for c, p in scores.items() if c in buyers], [p for c, p in scores.items() if c not in buyers]
    wins = sum((a > b) + 0.5 * (a == b) for a in did for b in did_not)
    assert wins / (len(did) * len(did_not)) > 0.6
    assert abs(sum(scores.values()) / len(scores) - len(did) / len(scores)) < 0.1
    past = sales.where(F.col("date") < F.lit(as_of))
    again = {r.customer_id: r.probability for r in repeat_purchase_scores(past.unionByName(past.where("month = 3")), as_of).collect()}
    assert again == pytest.approx(scores, abs=1e-6)
    assert repeat_purchase_scores(sales.limit(0), as_of).count() == 0


def test_repeat_purchases_in_a_session_that_observed_rows(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(180)]
    rows = sale(spark, [(f"T{c}-{n}", day, f"C{c}", None, None, "Toys") for c in range(20) for n, day in enumerate(days) if (n * 7 + c) % 19 == 0 and (c % 2 or n < 60)])
    scores = {r.customer_id: r.probability for r in repeat_purchase_scores(rows).collect()}
    assert len(scores) == 20 and min(scores[f"C{c}"] for c in range(1, 20, 2)) > max(scores[f"C{c}"] for c in range(0, 20, 2))


def test_rebuilding_keeps_every_transaction_once(spark, small_dir):
    raw, files, history = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("raw_transactions", "raw_files", "sales_history"))
    uploads = conform_jobs.crawl_raw_files(files)
    zone = conform_jobs.rebuilt_sales(raw, uploads, history).cache()
    ids = [r.transaction_id for r in zone.select("transaction_id").collect()]
    assert len(ids) == len(set(ids)) and {r.transaction_id for r in history.select("transaction_id").collect()} <= set(ids)
    again = conform_jobs.rebuilt_sales(raw, uploads, zone)
    assert sorted(ids) == sorted(r.transaction_id for r in again.select("transaction_id").collect())
    assert {r.data_source for r in zone.select("data_source").distinct().collect()} == {"raw_zone", "raw_zone_backfill", "branch_uploads"}


def test_rebuilt_rows_are_stored_before_they_are_dealt_to_days(spark, small_dir, monkeypatch):
    plans = []

    def append(rows, path):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        append_partitioned(rows, path)

    monkeypatch.setattr(conform_jobs, "append_partitioned", append)
    assert conform_jobs.rebuild_processed_zone(spark, small_dir).count() > 0
    assert len(plans) == 1 and "Join" not in plans[0] and "Window" not in plans[0]
