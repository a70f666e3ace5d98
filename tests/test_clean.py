"""The cleaning rule: edge cases, its SQL statement, and the quarantine law."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from saleslake.operators.clean import REJECT_REASONS, clean_sales, cleaned_raw_sql, normalize_columns, quarantine_rejects, skip_unfinished_files
from saleslake.schema import CLEAN_COLUMNS
from saleslake.sources.raw_files import read_raw_csv_files
from tests.helpers import assert_matches_sql

# Made-up transactions for the test: one per edge case, header spaced and title-cased.
EDGE_CSV = """Transaction ID,Date, Customer ID ,Gender,Age,Product Category,Quantity,Price per Unit,Total Amount
T01,2024-03-01,C1,Male,24,Beauty,2,10.00,20.00
 T01 ,2024-03-02,C1,Male,24,Beauty,3,10.00,30.00
,2024-03-01,C2,Female,25,Beauty,1,10.00,10.00
T03,2024-02-30,C2,Female,25,Beauty,1,10.00,10.00
T04,2024-3-1,C2,Female,25,Beauty,1,10.00,10.00
T05,2024-03-01,,Female,25,Beauty,1,10.00,10.00
T06,2024-03-01,C2,Female,25,,1,10.00,10.00
T07,2024-03-01,C2,Female,25,Beauty,1,10.00,
T08,2024-02-29,C2,Female,25,Clothing,0,-4.00,8.00
T09,2024-03-01,C3,Male,55,Clothing,1,8.00,0
T10,2024-03-01,C4,Female,17,Beauty,1,0.75,0.75
T11,2024-03-01,C5,,,Electronics,1,99.00,n/a
T12,2023-12-31,  ,Male,54,Electronics,2.0,50.00,100.00
"""


def _edge_rows(spark, scratch):
    folder = os.path.join(scratch, "landing", "2024", "03")
    os.makedirs(folder)
    with open(os.path.join(folder, "transactions_20240301.csv"), "w") as f:
        f.write(EDGE_CSV)
    with open(os.path.join(folder, "transactions_20240302.csv.tmp"), "w") as f:
        f.write(EDGE_CSV)
    return read_raw_csv_files(spark, os.path.join(scratch, "landing"))


def test_edge_cases(spark, scratch):
    raw = _edge_rows(spark, scratch)
    out = {r["transaction_id"]: r for r in clean_sales(raw).collect()}
    assert sorted(out) == ["T01", "T08", "T09", "T10", "T11", "T12"]
    assert out["T01"]["date"] == dt.date(2024, 3, 1) and out["T01"]["total_amount"] == Decimal("20.00")
    assert out["T08"]["quantity"] is None and out["T08"]["price_per_unit"] is None and out["T08"]["date"] == dt.date(2024, 2, 29)
    assert out["T09"]["total_amount"] is None
    assert out["T10"]["price_per_unit"] == Decimal("0.75") and out["T10"]["age"] == 17
    assert out["T11"]["gender"] is None and out["T11"]["age"] is None and out["T11"]["total_amount"] is None
    assert out["T12"]["customer_id"] == "" and out["T12"]["quantity"] is None
    assert [r["year"] for r in clean_sales(raw).filter("transaction_id = 'T12'").collect()] == [2023]


def test_edge_case_rejects_have_reasons(spark, scratch):
    raw = _edge_rows(spark, scratch)
    reasons = sorted(((r["transaction_id"], r["reason"]) for r in quarantine_rejects(raw).collect()), key=lambda x: (x[0] or "", x[1]))
    assert reasons == [
        (None, "missing_transaction_id"),
        (" T01 ", "duplicate"),
        ("T03", "bad_date"),
        ("T04", "bad_date"),
        ("T05", "missing_customer_id"),
        ("T06", "missing_product_category"),
        ("T07", "missing_total_amount"),
    ]


def test_load_matches_sql(spark, odd_dir):
    sql = f"SELECT {', '.join(CLEAN_COLUMNS)} FROM ({cleaned_raw_sql()})"
    raw = skip_unfinished_files(spark.read.parquet(f"{odd_dir}/raw_transactions.parquet"))
    assert_matches_sql(clean_sales(raw), sql, odd_dir)


def test_rejects_plus_loaded_rows_are_the_raw_rows(spark, odd_dir):
    raw = skip_unfinished_files(spark.read.parquet(f"{odd_dir}/raw_transactions.parquet"))
    loaded = clean_sales(raw).count()
    rejected = quarantine_rejects(raw)
    assert loaded + rejected.count() == raw.count()
    assert rejected.filter(F.col("reason").isNull()).count() == 0
    assert {r["reason"] for r in rejected.select("reason").distinct().collect()} <= set(REJECT_REASONS)


def test_cleaned_ids_unique_and_amounts_positive(spark, odd_dir):
    raw = skip_unfinished_files(spark.read.parquet(f"{odd_dir}/raw_transactions.parquet"))
    out = clean_sales(raw)
    assert out.count() == out.select("transaction_id").distinct().count()
    for c in ("quantity", "price_per_unit", "total_amount"):
        assert out.filter(F.col(c) <= 0).count() == 0


def test_result_ignores_input_order_and_partitioning(spark, small_dir):
    raw = skip_unfinished_files(spark.read.parquet(f"{small_dir}/raw_transactions.parquet"))
    a = sorted(tuple(r) for r in clean_sales(raw).collect())
    b = sorted(tuple(r) for r in clean_sales(raw.repartition(7).orderBy(F.rand(3))).collect())
    assert a == b


def test_column_names_normalised(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF(" Customer ID ", "Total Amount")
    assert normalize_columns(df).columns == ["customer_id", "total_amount"]


def test_numbers_and_dates_with_a_line_end_are_null(spark):
    from saleslake.functions import plain_decimal, plain_int, strict_date

    rows = spark.createDataFrame([("5\r", "5.00\n", "2024-01-01\n"), ("5", "5.00", "2024-01-01")], "a string, b string, c string")
    got = rows.select(plain_int("a"), plain_decimal("b"), strict_date("c")).collect()
    assert tuple(got[0]) == (None, None, None) and None not in tuple(got[1])
