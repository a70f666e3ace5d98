"""Every report against its SQL statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

from saleslake.operators import reports as r
from saleslake.plans import reports as jobs
from tests.helpers import assert_matches_sql

CASES = [
    ("category_sales_from_month", r.CATEGORY_SALES_FROM_MONTH_SQL),
    ("gender_summary", r.GENDER_SUMMARY_SQL),
    ("age_group_revenue", r.AGE_GROUP_REVENUE_SQL),
    ("category_performance", r.CATEGORY_PERFORMANCE_SQL),
    ("top_customers", r.TOP_CUSTOMERS_SQL),
    ("category_sales_year", r.CATEGORY_SALES_YEAR_SQL),
    ("top_spenders_month", r.TOP_SPENDERS_MONTH_SQL),
    ("gender_patterns", r.GENDER_PATTERNS_SQL),
    ("avg_age_by_category", r.AVG_AGE_BY_CATEGORY_SQL),
    ("category_sales_month", r.CATEGORY_SALES_MONTH_SQL),
    ("gender_month_range", r.GENDER_MONTH_RANGE_SQL),
    ("monthly_demographics", r.MONTHLY_DEMOGRAPHICS_SQL),
    ("record_count", r.RECORD_COUNT_SQL),
    ("gender_sales_this_month", r.GENDER_SALES_THIS_MONTH_SQL),
    ("top_categories_quarter", r.TOP_CATEGORIES_QUARTER_SQL),
    ("total_sales_this_month", r.TOTAL_SALES_THIS_MONTH_SQL),
    ("gender_by_category", r.GENDER_BY_CATEGORY_SQL),
    ("category_sales_last_month", r.CATEGORY_SALES_LAST_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


def test_ordered_reports_are_ordered(spark, small_dir):
    rows = jobs.age_group_revenue(spark, small_dir).collect()
    revenues = [x["revenue"] for x in rows if x["revenue"] is not None]
    assert revenues == sorted(revenues, reverse=True)


def test_report_columns_and_types(spark, small_dir):
    df = jobs.gender_summary(spark, small_dir)
    assert df.schema.simpleString() == (
        "struct<gender:string,transaction_count:bigint,revenue:decimal(20,2),avg_transaction:double>"
    )


def test_empty_month_total_is_null_and_count_zero(spark, small_dir):
    sales = spark.read.parquet(f"{small_dir}/sales_history.parquet")
    assert r.total_sales_this_month(sales, "1990-01-15").first()["total_sales"] is None
    assert r.record_count(sales, 1990).first()["total_records"] == 0


def test_month_arithmetic_crosses_year_end():
    assert r.previous_month("2024-01-15") == (2023, 12)
    assert r.previous_month("2024-03-01") == (2024, 2)
    assert r.quarter_months("2024-08-20") == (2024, 7, 9)
    assert r.quarter_months("2024-12-31") == (2024, 10, 12)
