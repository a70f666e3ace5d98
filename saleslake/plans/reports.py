"""The report catalogue as jobs over a folder of tables, with the default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslake.operators import reports as r
from saleslake.sources.tables import read_table


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_history")


def category_sales_from_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.category_sales_from_month(_sales(spark, tables_dir), 2024, 7)


def gender_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.gender_summary(_sales(spark, tables_dir), 2024)


def age_group_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.age_group_revenue(_sales(spark, tables_dir), 2024)


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.category_performance(_sales(spark, tables_dir), 2024)


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.top_customers(_sales(spark, tables_dir), 2024, 10)


def category_sales_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.category_sales_year(_sales(spark, tables_dir), 2024)


def top_spenders_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.top_spenders_month(_sales(spark, tables_dir), 2024, 9, 5)


def gender_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.gender_patterns(_sales(spark, tables_dir), 2024)


def avg_age_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.avg_age_by_category(_sales(spark, tables_dir), 2024)


def category_sales_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.category_sales_month(_sales(spark, tables_dir), 2024, 1)


def gender_month_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.gender_month_range(_sales(spark, tables_dir), 2024, 1, 3)


def monthly_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.monthly_demographics(_sales(spark, tables_dir), 2024, 6)


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.record_count(_sales(spark, tables_dir), 2024)


def gender_sales_this_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.gender_sales_this_month(_sales(spark, tables_dir), "2024-09-15")


def top_categories_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.top_categories_quarter(_sales(spark, tables_dir), "2024-08-20", 5)


def total_sales_this_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.total_sales_this_month(_sales(spark, tables_dir), "2024-09-15")


def gender_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.gender_by_category(_sales(spark, tables_dir), 2024)


def category_sales_last_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.category_sales_last_month(_sales(spark, tables_dir), "2024-01-15")
