"""Physical plans: partition filters reach the scan, columns are pruned, no Python in SQL paths."""

from __future__ import annotations

import os

from saleslake.operators import reports as r
from saleslake.operators.clean import clean_sales, quarantine_rejects, skip_unfinished_files
from saleslake.sources.partitioned import append_partitioned, scan_partitioned


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_prune_partitions_and_columns(spark, small_dir, scratch):
    root = os.path.join(scratch, "zone")
    append_partitioned(spark.read.parquet(f"{small_dir}/sales_history.parquet"), root)
    zone = scan_partitioned(spark, root)
    plan = _plan(r.category_sales_month(zone, 2024, 1))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan and "(month" in plan
    assert "ReadSchema: struct<product_category:string,total_amount:decimal(10,2)>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_uses_take_ordered(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/sales_history.parquet")
    assert "TakeOrderedAndProject" in _plan(r.top_customers(sales, 2024, 10))


def test_cleaning_shuffles_once_and_stays_in_the_jvm(spark, small_dir):
    raw = skip_unfinished_files(spark.read.parquet(f"{small_dir}/raw_transactions.parquet"))
    plan = _plan(clean_sales(raw))
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1


def test_filters_reach_the_parquet_scan(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/sales_history.parquet")
    plan = _plan(r.gender_summary(sales, 2024))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2024)]" in plan


def test_cleaning_cuts_copies_before_the_shuffle(spark, small_dir):
    raw = skip_unfinished_files(spark.read.parquet(f"{small_dir}/raw_transactions.parquet"))
    plan = _plan(clean_sales(raw))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_quarantine_ranks_only_repeated_ids_and_shuffles_rows_once(spark, small_dir):
    raw = skip_unfinished_files(spark.read.parquet(f"{small_dir}/raw_transactions.parquet"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows which shuffles are reused
    try:
        lines = [line for line in _plan(quarantine_rejects(raw)).splitlines() if "Exchange" in line]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    made = [line for line in lines if "ReusedExchange" not in line and "hashpartitioning(_id" in line]
    assert len(made) == 2  # the rows, and the count of each id
    assert sum("ReusedExchange" in line for line in lines) >= 3
